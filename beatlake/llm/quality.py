"""Quality grades by ordinal regression on hashed text features."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlake.llm.columns import with_fields

WORD = re.compile(r"[^\W\d_]+|[^\w\s]+")
#: Grades in ascending order, as `fit_grades` expects them.
TOXIC, POOR, GOOD = 0, 1, 2
SLOTS = 1 << 18


def features(text: str | None) -> np.ndarray:
    """Sorted distinct slots of a text's words and of its shares of capitals, marks and repetitions, in tenths."""
    text = text or ""
    words = WORD.findall(text)
    distinct = {w.lower() for w in words}
    letters = sum(map(str.isalpha, words))
    shares = (("capital", sum(map(str.isupper, words)), len(words)), ("mark", len(words) - letters, len(words)), ("distinct", len(distinct), len(words) ** 0.75))
    names = [*distinct, *(f" {name} {round(10 * part / max(1, whole))}" for name, part, whole in shares)]
    return np.unique(np.array([zlib.crc32(n.encode()) % SLOTS for n in names], np.int32))


@dataclass
class GradeModel:
    """P(grade > k) = logistic(weights · features − thresholds[k]), with thresholds ascending."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, slots: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(self.thresholds - self.weights[slots].sum(), -50, 50)))


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, levels: int, steps: int = 300, rate: float = 0.05, sparsity: float = 2e-4) -> GradeModel:
    """Minimize the cumulative-link loss with an L1 penalty by proximal Adam steps over all rows.

    Rows of each grade weigh equally in total. Slots seen in fewer than five rows keep weight 0.
    """
    slots, row = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    frequent = np.bincount(slots, minlength=SLOTS) >= min(5, max(1, len(rows) // 20))
    slots, row = slots[frequent[slots]], row[frequent[slots]]
    weigh = 1 / np.bincount(grades, minlength=levels)[grades]
    weigh /= weigh.sum()
    above = grades[:, None] > np.arange(levels - 1)
    used, slots = np.unique(slots, return_inverse=True)
    size = len(used)
    at = np.concatenate([np.zeros(size), np.linspace(-1, 1, levels - 1)])
    mean, square = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, steps + 1):
        score = np.bincount(row, at[slots], len(rows))
        error = (1 / (1 + np.exp(np.clip(at[size:] - score[:, None], -50, 50))) - above) * weigh[:, None]
        slope = np.concatenate([np.bincount(slots, error.sum(1)[row], size), -error.sum(0)])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        pace = rate / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        at -= pace * mean / (1 - 0.9**step)
        at[:size] = np.sign(at[:size]) * np.maximum(0, np.abs(at[:size]) - pace[:size] * sparsity)
        at[size:] = np.sort(at[size:])
    weights = np.zeros(SLOTS)
    weights[used] = at[:size]
    return GradeModel(weights, at[size:])


def fit_grades(documents: DataFrame, ratings: DataFrame, key: str = "doc_id", text: str = "text", grade: str = "grade", levels: int = 3, most_rows: int = 12_000) -> GradeModel:
    """Fit on documents with a rating from 0 to levels − 1.

    At most `most_rows` ratings are used, chosen evenly over the table by a hash of
    their key. Null keys and grades are left out; a key rated repeatedly has its
    lowest grade. Without any rating, every tail probability is one half.
    """
    rated = ratings.where(F.col(key).isNotNull() & F.col(grade).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.min(grade).cast("int").alias("grade"))
    share = most_rows / max(1, rated.count())
    chosen = rated.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share * 1_100_000).limit(most_rows)
    # At most `most_rows` keys: small enough to send to every task, so that no text is shuffled.
    found = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
    slots = F.arrow_udf(lambda texts: pa.array([features(t.as_py()) for t in texts], pa.list_(pa.int32())), "array<int>")
    rows = found.select("grade", slots("text").alias("slots")).toArrow().to_pydict()
    if not rows["grade"]:
        return GradeModel(np.zeros(SLOTS), np.zeros(levels - 1))
    return fit_ordinal([np.array(s, np.int32) for s in rows["slots"]], np.array(rows["grade"]), levels)


def with_grades(documents: DataFrame, model: GradeModel, text: str = "text", expected: str = "expected_grade", tails: str = "tail_probabilities") -> DataFrame:
    """Add the expected grade and the probabilities of exceeding grade 0, 1, and so on.

    A null text is graded like an empty one. Columns already named like the new ones are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [shared.value.tails(features(t.as_py())) for t in texts]
            yield pa.StructArray.from_arrays([pa.array([float(f.sum()) for f in found], pa.float64()), pa.array(found, pa.list_(pa.float64()))], ["expected", "tails"])

    return with_fields(documents, F.arrow_udf(grade, "struct<expected:double,tails:array<double>>")(F.col(text)), {expected: "expected", tails: "tails"})
