"""Language identification by word frequency, backing off to character n-grams."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlake.llm.columns import with_fields

#: Prediction for texts without any letter.
UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the n-grams tried for an unseen word, in this order.
NGRAMS = (5, 4, 3, 2, 1)
#: Scores of unseen words that a worker remembers.
REMEMBERED = 300_000


def ngrams(word: str, size: int) -> list[str]:
    padded = f"<{word}>" if size > 1 else word
    return [padded[i : i + size] for i in range(len(padded) - size + 1)]


def word_counts(text: str) -> Counter[str]:
    """How often each run of letters occurs, in lower case. Signs like ½ and Ⅷ, which the pattern takes too, are no letters."""
    words = Counter(WORD.findall(text.lower()))
    for word in [w for w in words if not w.isalpha()]:
        count = words.pop(word)
        for part in "".join(c if c.isalpha() else " " for c in word).split():
            words[part] += count
    return words


class LanguageModel:
    """Per-language log frequencies of words and n-grams: a row of `logs` for each."""

    def __init__(self, counts: dict[str, dict[str, int]], smoothing: float = 0.5):
        self.languages = sorted(counts)
        self.tables: list[dict[str, int]] = []
        blocks = [np.zeros((1, len(counts)))]
        start = 1
        for size in (0, *NGRAMS):
            table: dict[str, int] = {}
            parts = [
                (table.setdefault(part, len(table)), column, count)
                for column, language in enumerate(self.languages)
                for word, count in counts[language].items()
                for part in (ngrams(word, size) if size else [word])
            ]
            row, column, count = np.array(parts or np.empty((0, 3)), np.int64).T
            block = np.bincount(row * len(counts) + column, count, len(table) * len(counts)).reshape(len(table), -1) if table else blocks[0][:0]
            blocks.append(np.log((block + smoothing) / (block.sum(0) + smoothing * len(table))))
            self.tables.append({part: start + i for part, i in table.items()})
            start += len(table)
        self.logs = np.concatenate(blocks)

    def reader(self) -> LanguageReader:
        return LanguageReader(self)


class LanguageReader:
    """Scores texts with a model and remembers the scores of unseen words."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.rows = dict(self.model.tables[0])
        self.used = len(self.model.logs)
        self.logs = np.concatenate([self.model.logs, np.empty((REMEMBERED, len(self.model.languages)))])

    def learn(self, words: list[str]) -> None:
        """Give unseen words the mean score of their longest known n-grams."""
        tables, parts, starts = self.model.tables, [], []
        for word in words:
            starts.append(len(parts))
            for size, table in zip(NGRAMS, tables[1:]):
                if found := [row for n in ngrams(word, size) if (row := table.get(n))]:
                    break
            parts += found or [0]
        if self.used + len(words) > len(self.logs):
            self.logs = np.concatenate([self.logs, np.empty((len(words), len(self.model.languages)))])
        sums = np.add.reduceat(self.logs[parts], starts)
        self.logs[self.used : self.used + len(words)] = sums / np.diff([*starts, len(parts)])[:, None]
        self.rows.update(zip(words, range(self.used, self.used + len(words))))
        self.used += len(words)

    def predict(self, text: str | None) -> tuple[str, float]:
        words = word_counts(text or "")
        if not words or not self.model.languages:
            return UNDETERMINED, 0.0
        if self.used > len(self.model.logs) + REMEMBERED - len(words):
            self.forget()
        if unseen := [w for w in words if w not in self.rows]:
            self.learn(unseen)
        logs = np.fromiter(words.values(), float, len(words)) @ self.logs[list(map(self.rows.__getitem__, words))]
        odds = np.exp(logs - logs.max())
        best = int(odds.argmax())
        return self.model.languages[best], float(odds[best] / odds.sum())


def fit_language_model(documents: DataFrame, text: str = "text", language: str = "lang", most_per_language: int = 1_000, most_words: int = 15_000) -> LanguageModel:
    """Count words in labelled documents.

    The fit reads at most about `most_per_language` documents of each language, spread
    evenly over the table by a hash of the text, and keeps the `most_words` most
    frequent words of each language (ties by spelling). Other words count as unseen.
    Rows without text or language are left out; without any left, everything is
    undetermined.
    """
    labelled = documents.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(F.col(text).alias("text"), F.col(language).alias("language"))
    sizes = {r["language"]: r["count"] for r in labelled.groupBy("language").count().collect()}
    if not sizes:
        return LanguageModel({})
    share = F.create_map(*(F.lit(x) for name, size in sizes.items() for x in (name, min(1.0, most_per_language / size))))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("language")] * 1_000_000)
    words = sample.select("language", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word != ''")
    ranked = words.groupBy("language", "word").count()
    top = ranked.groupBy("language").agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("n"), "word"))), 1, most_words).alias("top"))
    return LanguageModel({r["language"]: {x["word"]: -x["n"] for x in r["top"]} for r in top.collect()})


def with_language(documents: DataFrame, model: LanguageModel, text: str = "text", predicted: str = "lang_pred", score: str = "lang_score") -> DataFrame:
    """Add the most likely language of each text and its probability (0 to 1).

    Texts that are null or hold no letter are `und` with score 0. Ties go to the
    first language by name. Other columns stay; those named like the new ones are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = shared.value.reader()
        for texts in batches:
            found = [reader.predict(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["language", "score"])

    return with_fields(documents, F.arrow_udf(predict, "struct<language:string,score:double>")(F.col(text)), {predicted: "language", score: "score"})
