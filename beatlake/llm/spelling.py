"""Spelling variants of words: which common word a rarer one is a slip of.

Two words are near if one inserted, deleted or replaced letter tells them apart. All words
that a word could turn into by one such edit are generated as hashes and probed against
Bloom filters of the vocabulary, one for each word length, so that only edits that are
probably words are shuffled. A join with the vocabulary then removes the false ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlake.llm.tables import stored

WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Letters by which a word may be changed: those of `WORD`, in lower case only where A to Z are concerned.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint8)
#: Distinct words that a task counts before it passes them on.
COUNTED_AT_ONCE = 200_000
#: Letters whose edits a task looks up at once.
PROBED_AT_ONCE = 100_000
#: Words in the filters that are broadcast together: 32 MB. Larger vocabularies take several passes.
FILTERED_AT_ONCE = 16_000_000
#: Words of at least this length share a filter.
LONGEST = 40
#: Words for each block of a filter: four numbers of 64 bits, of which a word sets one each.
WORDS_PER_BLOCK, LANES = 16, 4

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = np.uint64(pow(_BASE, -1, 2**64))


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit numbers over all their bits."""
    numbers = (numbers ^ (numbers >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    numbers = (numbers ^ (numbers >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return numbers ^ (numbers >> np.uint64(32))


_WEIGHTS = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class Letters:
    """The letters of some words in one row, with what each adds to the polynomial hash of its word."""

    def __init__(self, words: list[str]):
        self.lengths = np.array([len(w) for w in words])
        self.codes = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.owners = np.repeat(np.arange(len(words)), self.lengths)
        powers = np.cumprod(np.full(self.lengths.max(), _BASE, np.uint64))
        self.powers = powers[np.arange(len(self.codes)) - self.starts[self.owners]]
        self.terms = _WEIGHTS[self.codes] * self.powers
        self.sums = np.add.reduceat(self.terms, self.starts)

    def keys(self) -> np.ndarray:
        return _mixed(self.sums)

    def edits(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(word number, hash, length) of each word with one letter deleted or replaced by a later one of the alphabet.

        The other edits lead from the other word of a pair to this one.
        """
        sums = self.sums[self.owners]
        before = np.cumsum(self.terms) - self.terms
        before -= before[self.starts][self.owners]
        first = np.ones(len(self.codes), bool)
        first[1:] = (self.codes[1:] != self.codes[:-1]) | (self.owners[1:] != self.owners[:-1])
        deleted = before + (sums - before - self.terms) * _BASE_INVERSE
        yield self.owners[first], _mixed(deleted[first]), self.lengths[self.owners[first]] - 1
        others = sums - self.terms
        for letter in LETTERS:
            at = np.flatnonzero(self.codes < letter)
            owners = self.owners[at]
            yield owners, _mixed(others[at] + _WEIGHTS[letter] * self.powers[at]), self.lengths[owners]


def word_keys(words: pd.Series) -> pd.Series:
    """Hash of each word, by which the edits of other words find it."""
    return pd.Series(Letters(list(words)).keys().view(np.int64))


@dataclass(frozen=True)
class Shard:
    """One part of a vocabulary's words of one length, and where its blocks lie in the broadcast filter."""

    length: int
    part: int
    parts: int
    start: int
    blocks: int


def plan_shards(words_by_length: dict[int, int], at_once: int = FILTERED_AT_ONCE) -> list[list[Shard]]:
    """Shards of all lengths, in groups of at most `at_once` words that are broadcast together."""
    groups, room = [[]], at_once
    for length, words in sorted(words_by_length.items()):
        parts = -(-words // at_once)
        share = -(-words // parts)
        for part in range(parts):
            if share > room or any(s.length == length for s in groups[-1]):
                groups.append([])
                room = at_once
            start = sum(s.blocks for s in groups[-1])
            groups[-1].append(Shard(length, part, parts, start, share // WORDS_PER_BLOCK + 1))
            room -= share
    return [g for g in groups if g]


class WordFilter:
    """Blocked Bloom filters of the words of several lengths."""

    def __init__(self, shards: list[Shard], rows: pa.Table):
        self.bits = np.zeros((sum(s.blocks for s in shards), LANES), np.uint64)
        block = rows["block"].to_numpy()
        for lane in range(LANES):
            self.bits[block, lane] = rows[f"lane{lane}"].to_numpy().view(np.uint64)
        self.start, self.blocks, self.part, self.parts = np.zeros((4, LONGEST + 1), np.uint64)
        self.parts[:] = 1
        for s in shards:
            self.start[s.length], self.blocks[s.length], self.part[s.length], self.parts[s.length] = s.start, s.blocks, s.part, s.parts

    def probable(self, keys: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Positions of the keys that are probably in the filter; none of those that are is missing."""
        lengths = np.minimum(lengths, LONGEST)
        high = keys >> np.uint64(32)
        here = np.flatnonzero((self.blocks[lengths] > 0) & (high % self.parts[lengths] == self.part[lengths]))
        keys, lengths = keys[here], lengths[here]
        blocks = self.start[lengths] + ((keys >> np.uint64(32)) * self.blocks[lengths] >> np.uint64(32))
        for lane in range(LANES):
            bit = (keys >> np.uint64(6 * lane)) & np.uint64(63)
            kept = np.flatnonzero((self.bits[blocks, lane] >> bit) & np.uint64(1))
            here, keys, blocks = here[kept], keys[kept], blocks[kept]
        return here


def _filter_rows(words: DataFrame, shards: list[Shard]) -> DataFrame:
    """The blocks of the filters that hold any word, with their bits."""
    high = F.shiftrightunsigned("key", 32)
    block = reduce(
        lambda rest, s: rest.when((F.col("length") == s.length) & (high % s.parts == s.part), F.shiftright(high * s.blocks, 32) + s.start),
        shards[1:],
        F.when((F.col("length") == shards[0].length) & (high % shards[0].parts == shards[0].part), F.shiftright(high * shards[0].blocks, 32) + shards[0].start),
    )

    def lane(number: int) -> Column:
        bit = F.shiftrightunsigned("key", 6 * number).bitwiseAND(63).cast("int")
        return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias(f"lane{number}")

    return words.select("key", block.alias("block")).where("block IS NOT NULL").groupBy("block").agg(*map(lane, range(LANES)))


def word_counts(texts: DataFrame, text: str = "text", *, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n) of the words that occur often enough, with A to Z in lower case. Null texts have no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            words = [w for w in counts if len(w) >= least_letters]
            return pa.record_batch({"word": pa.array(words, pa.string()), "n": pa.array([counts[w] for w in words], pa.int64())})

        for batch in batches:
            for value in batch.column(0):
                # Lower-casing bytes leaves all letters but A to Z alone.
                counts.update(WORD.findall((value.as_py() or "").encode().lower().decode()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield passed_on()
                    counts.clear()
        yield passed_on()

    words = texts.select(text).mapInArrow(count, "word string, n bigint")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _probe(words: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hashes of words with the hashes of their edits that are probably words too."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_pylist()
            ends = np.cumsum([len(w) for w in rows])
            bounds = [0, *(np.flatnonzero(np.diff(ends // PROBED_AT_ONCE)) + 1), len(rows)]
            for start, end in zip(bounds, bounds[1:]):
                if start == end:
                    continue
                letters = Letters(rows[start:end])
                keys = letters.keys()
                for owners, edits, lengths in letters.edits():
                    found = words.value.probable(edits, lengths)
                    if len(found):
                        yield pa.record_batch({"key": keys[owners[found]].view(np.int64), "edit": edits[found].view(np.int64)})

    return probe


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for both directions of each pair of near words in (word, n, key, length)."""
    spark = vocabulary.sparkSession
    lengths = {r["length"]: r["count"] for r in vocabulary.groupBy("length").count().collect()}
    found = []
    for shards in plan_shards(lengths):
        held = [s.length for s in shards]
        words = spark.sparkContext.broadcast(WordFilter(shards, _filter_rows(vocabulary.where(F.col("length").isin(held)), shards).toArrow()))
        edited = vocabulary.where(F.col("length").isin([*held, *(n + 1 for n in held)]))
        found.append(stored(edited.select("word").mapInArrow(_probe(words), "key bigint, edit bigint")))
        words.destroy()
    if not found:
        return vocabulary.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n"))
    near = vocabulary.select(F.col("key").alias("edit"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = reduce(DataFrame.union, found).join(near, "edit").join(vocabulary, "key").where(F.levenshtein("word", "near", 1) == 1)
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) at the end of each chain of (word, form). Each round doubles the steps taken."""
    reached = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = stored(reached.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        reached = step.select("word", "root")
        if step.where("moved").isEmpty():
            return reached


def spelling_variants(words: DataFrame, *, ratio: int = 2) -> DataFrame:
    """The commoner word that each word is probably a variant of.

    `words` holds distinct words of the letters in `WORD` with their counts (word, n). A
    word's `form` is its near word of largest `n` (of several, the first in code-point order), if
    that is at least `ratio` (2 or more) times its own; `form_n` is the form's count, `n_near` the number of
    near words. `root` is reached from the word by following forms to the last; a word
    without a form is its own root. Null and empty words are left out.
    """
    counted = words.where("word != ''").select("word", "n")
    vocabulary = stored(counted.withColumns({"key": F.pandas_udf(word_keys, "bigint")("word"), "length": F.least(F.length("word"), F.lit(LONGEST))}))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    fits = -F.col("best.rank") >= ratio * F.col("n")
    judged = stored(vocabulary.join(near, "word", "left").select(
        "word", F.when(fits, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, -F.col("best.rank")).alias("form_n")
    ))
    found = judged.join(_roots(judged.where("form IS NOT NULL")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
