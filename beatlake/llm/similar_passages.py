"""Near-duplicate passages of documents, found by compact windows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlake.llm.near_duplicates import WORDS_PER_SHINGLE, mixed, shingle_sequence
from beatlake.llm.repeated_bytes import OPEN, REPEATED, SCHEMA, Hashed, merged, settle, settled_runs
from beatlake.llm.tables import stored

#: Words of a passage at least, the shingles that they make, and hash functions by which passages are looked up.
PASSAGE, HASHES = 50, 3
SHINGLES = PASSAGE - WORDS_PER_SHINGLE + 1
#: Windows with the same lowest shingle that a task holds at most, halved: more are compared block by block.
BLOCK = 1_000
#: Shingles of a window at most, as all its passages hold the lowest one.
LONGEST = 2 * SHINGLES - 1
#: Earlier windows that a window is compared with at first; further steps take up to sixteen times as many.
FIRST = 16
#: Windows that are read at once at least, and pairs of them that are compared at once.
AT_ONCE, PAIRS = 4_000, 4_000


def compact_windows(values: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(left, lowest, right) of all nodes of the values' Cartesian tree that span `least` values or more.

    All sequences within a node's bounds that hold its lowest value share it as their min-hash.
    Of equal values, the first counts as the lowest.
    """
    found, todo = [], [(0, len(values))] if len(values) >= least else []
    while todo:
        left, right = todo.pop()
        low = left + int(values[left:right].argmin())
        found.append((left, low, right))
        if low - left >= least:
            todo.append((left, low))
        if right - low > least:
            todo.append((low + 1, right))
    return tuple(np.array(found, np.int64).reshape(-1, 3).T)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compact windows of all texts, cut to what a passage of least length around their lowest shingle can reach."""
    for batch in batches:
        found = []
        for id, text in zip(batch["id"].to_pylist(), batch["text"]):
            tokens = shingle_sequence(text.as_py())
            if len(tokens) < SHINGLES:
                continue
            hashed = Hashed(tokens)
            for function in range(HASHES):
                values = mixed(tokens + np.uint64(function))
                left, low, right = compact_windows(values, SHINGLES)
                left, right = np.maximum(left, low - SHINGLES + 1), np.minimum(right, low + SHINGLES)
                content = mixed(hashed.parts(left, right) + (low - left).astype(np.uint64))
                found.append((values[low].view(np.int64), content.view(np.int64), np.full(len(low), id), left, (right - left).astype(np.int16), (low - left).astype(np.int16)))
        if found:
            yield settled_runs(list(map(np.concatenate, zip(*found))))


def _gathered(small: Iterator[pa.RecordBatch], rows: int = 20_000) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer batches."""
    held, count = [], 0
    for batch in small:
        held.append(batch)
        count += len(batch)
        if count >= rows:
            yield pa.concat_batches(held)
            held, count = [], 0
    if held:
        yield pa.concat_batches(held)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for id, text, found in zip(batch["id"].to_pylist(), batch["text"], batch["runs"]):
            tokens, rows = shingle_sequence(text.as_py()).astype(np.uint32), pa.RecordBatch.from_struct_array(found.values)
            parts = [tokens[f : f + n].tobytes() for f, n in zip(rows["first"].to_pylist(), rows["last"].to_pylist())]
            yield pa.RecordBatch.from_pydict({"gram": rows["gram"], "id": pa.array([id] * len(rows), pa.int64()), "first": rows["first"], "place": rows["place"], "tokens": pa.array(parts, pa.binary())})


@cache
def _parts(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all passages in a window."""
    return np.triu_indices(length + 1, SHINGLES)


def _part_sets(part: np.ndarray, distinct: int, which: np.ndarray | slice = slice(None)) -> np.ndarray:
    """Which of the values 0 up to `distinct` each passage in a window holds, or each of some passages."""
    counts = np.zeros((len(part) + 1, distinct), np.int16)
    counts[np.arange(len(part)) + 1, part] = 1
    counts = counts.cumsum(axis=0, dtype=np.int16)
    start, end = _parts(len(part))
    return (counts[end[which]] > counts[start[which]]).astype(np.float32)


def _set_sizes(part: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many distinct values each passage in a window holds, and how many of them are wanted."""
    order, places = np.argsort(part, kind="stable"), np.arange(len(part))
    before = np.full(len(part), -1)
    before[order[1:]] = np.where(part[order[1:]] == part[order[:-1]], order[:-1], -1)
    begin = places[: len(part) - SHINGLES + 1, None]
    new = (before < begin) & (places >= begin)
    start, end = _parts(len(part))
    return tuple(found.cumsum(axis=1, dtype=np.int16)[start, end - 1].astype(np.float32) for found in (new, new & wanted[part]))


def _any_parts(a: np.ndarray, b: np.ndarray, similarity: float, known: tuple[int, int] | None = None) -> tuple[int, int] | None:
    """What `similar_part` returns, by comparing parts of a with parts of b.

    Parts that share too little with the whole other window are similar to none of its parts and left out.
    With `known` bounds, so are parts of a that don't reach beyond them.
    """
    distinct, values = np.unique(np.concatenate([a, b]), return_inverse=True)
    ours, theirs, weight = values[: len(a)], values[len(a) :], np.float32((1 + similarity) / similarity)
    in_both = (np.bincount(ours, minlength=len(distinct)) > 0) & (np.bincount(theirs, minlength=len(distinct)) > 0)
    (start, end), (size, most), (sizes, most_of_theirs) = _parts(len(a)), _set_sizes(ours, in_both), _set_sizes(theirs, in_both)
    able = most * weight >= size + np.maximum(most, sizes.min()) - 1e-3
    able &= (in_both[ours[start]] & in_both[ours[end - 1]]) | (most * weight / 2 >= size - 1e-3) | (end - start == SHINGLES)
    if known:
        able &= (start < known[0]) | (end > known[1])
    able = np.flatnonzero(able)
    others = np.flatnonzero(most_of_theirs * weight >= sizes + size[able].min(initial=len(a)) - 1e-3)
    if not len(able) or not len(others):
        return None
    start, end, size, sets = start[able], end[able], size[able], _part_sets(theirs, len(distinct), others)
    both = _part_sets(ours, len(distinct), able) @ sets.T * weight
    rows, columns = np.nonzero(both >= size[:, None] + (sizes[others] - np.float32(1e-3)))
    tight = (end - start == SHINGLES)[rows] | (both[rows, columns] / 2 >= size[rows] - 1e-3)
    tight |= (sets[columns, ours[start[rows]]] > 0) & (sets[columns, ours[end[rows] - 1]] > 0)
    rows = rows[tight]
    return (int(start[rows].min()), int(end[rows].max())) if len(rows) else None


def _ordered_parts(there: np.ndarray, lengths: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of what `similar_part` returns for each of many pairs of windows; where it is None, the end is 0.

    A row of `there` tells where the other window holds each shingle, or -1. Neither repeats any, and their order is the same.
    """
    low, high = np.full(len(there), LONGEST, np.int16), np.zeros(len(there), np.int16)
    counts = (there >= 0).sum(axis=1)
    for rows in np.array_split(np.argsort(counts), len(there) // 2_000 + 1):
        most_shared = int(counts[rows].max(initial=0))
        row, place = np.nonzero(there[rows] >= 0)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(counts[rows]) - counts[rows], counts[rows])
        # Places beyond the last shared one lie too far apart to be in one part.
        at = np.repeat(np.arange(most_shared, dtype=np.int16)[:, None] * np.int16(3 * LONGEST), len(rows), axis=1)
        other = np.zeros_like(at)
        at[nth, row], other[nth, row] = place, there[rows][row, place]
        for shared in range(1, most_shared + 1):
            # Size of both passages together, if they have that many shingles in common.
            both = int(shared * (1 + similarity) / similarity + 1e-9)
            if both < 2 * SHINGLES:
                continue
            first, last = at[: most_shared - shared + 1], at[shared - 1 :]
            own = last - first + 1
            most = both - np.maximum(other[shared - 1 :] - other[: most_shared - shared + 1] + 1, SHINGLES)
            more = np.maximum(np.minimum(most, max(both // 2, SHINGLES)) - own, 0)
            fits = most >= np.maximum(own, SHINGLES)
            low[rows] = np.minimum(low[rows], np.where(fits, first - more, LONGEST).min(axis=0))
            high[rows] = np.maximum(high[rows], np.where(fits, last + 1 + more, 0).max(axis=0))
    return np.maximum(low, 0), np.minimum(high, lengths)


def similar_part(a: np.ndarray, b: np.ndarray, similarity: float, known: tuple[int, int] | None = None) -> tuple[int, int] | None:
    """(start, end) of the passages in a that are similar to one in b, or None.

    Any two passages of a window overlap, so together they are one. A passage reaches beyond
    its shared shingles to its least length, or as far as half of the unmatched ones that the
    similarity allows both passages. Passages within `known` bounds may be left out.
    """
    places = {token: i for i, token in enumerate(b.tolist())}
    there = np.array([places.get(token, -1) for token in a.tolist()])
    if len(places) < len(b) or len(set(a.tolist())) < len(a) or (np.diff(there[there >= 0]) < 0).any():
        return _any_parts(a, b, similarity, known)
    (start,), (end,) = _ordered_parts(there[None], np.array([len(a)]), similarity)
    return (int(start), int(end)) if end else None


def _reach(window: np.ndarray, held: np.ndarray, least: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the parts of a window that can be similar to one in each of some others; where none can be, the end is 0.

    A row of `held` tells at which places another window holds a shingle that is not in the window before,
    and `least` is the smallest set of a passage there.
    """
    distinct, place, values = np.unique(window, return_index=True, return_inverse=True)
    (start, end), sets = _parts(len(window)), _part_sets(values, len(distinct))
    held, size = held[:, place], sets.sum(1)
    shared = held.astype(np.float32) @ sets.T
    both = shared * np.float32((1 + similarity) / similarity)
    alike = both >= size + np.maximum(shared, least[:, None].astype(np.float32)) - np.float32(1e-3)
    alike &= (held[:, values[start]] & held[:, values[end - 1]]) | (both / 2 >= size - np.float32(1e-3)) | (end - start == SHINGLES)
    return np.where(alike, start, len(window)).min(axis=1), np.where(alike, end, 0).max(axis=1)


def _comparable(window: np.ndarray, values: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(windows, values): which windows can be similar to another one, and which values of their sets two of those hold.

    Two similar passages share a least number of shingles. A window that has fewer in common
    with all others together is left out, until every window left has enough.
    """
    kept = np.ones(len(least), bool)
    while True:
        held = kept[window]
        held &= np.bincount(values[held], minlength=values.max() + 1)[values] > 1
        able = kept & (np.bincount(window[held], minlength=len(least)) >= np.maximum(least, 1))
        if able.sum() == kept.sum():
            return kept, held
        kept = able


def _whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of `AT_ONCE` windows or more that divide no part, from batches sorted by part."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while len(batch):
            missing = AT_ONCE - sum(map(len, held))
            if missing > len(batch):
                held.append(batch)
                break
            part = (batch["part"][missing - 1] if missing > 0 else held[-1]["part"][-1]).as_py()
            same = np.flatnonzero(batch["part"].to_numpy()[max(missing, 0) :] != part)
            if not len(same):
                held.append(batch)
                break
            cut = max(missing, 0) + int(same[0])
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, batch = [], batch.slice(cut)
    if held:
        yield pa.Table.from_batches(held)


class _Windows:
    """Windows of whole parts, without those that can't be similar to another of their part.

    Only a window's first occurrence of each shingle that others hold too is looked up: `values` has one row
    for each window and one column for each place, and tells the shingle's number within the part, or the part's `width`.
    """

    def __init__(self, table: pa.Table, similarity: float):
        raw = table["tokens"].to_pylist()
        sizes = np.array([len(r) for r in raw]) // 4
        part = np.cumsum(np.diff(table["part"].to_numpy(), prepend=table["part"][0].as_py()) != 0)
        window = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(window)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        tokens = np.frombuffer(b"".join(raw), np.uint32)
        _, values = np.unique(part[window].astype(np.uint64) << np.uint64(32) | tokens, return_inverse=True)
        once = np.unique(window * len(values) + values, return_index=True)[1]
        last = values[np.cumsum(sizes) - 1]
        window, place, values = window[once], place[once], values[once]
        repeats = sizes - np.bincount(window, minlength=len(sizes))
        smallest = np.maximum(SHINGLES - repeats, 1)
        lowest = np.full(part[-1] + 1, SHINGLES)
        np.minimum.at(lowest, part, smallest)
        kept, held = _comparable(window, values, similarity * (smallest + lowest[part]) / (1 + similarity) - 1e-9)
        self.tokens = [np.frombuffer(raw[i], np.uint32) for i in np.flatnonzero(kept)]
        self.id, self.first, self.block = (table[c].to_numpy()[kept] for c in ("id", "first", "block"))
        self.distinct = (sizes - repeats)[kept]
        self.sizes, self.repeats, self.least = sizes[kept], repeats[kept] > 0, smallest[kept]
        _, self.part, counts = np.unique(part[kept], return_inverse=True, return_counts=True)
        self.begin = (np.cumsum(counts) - counts)[self.part]
        self.rank = np.arange(len(self.part)) - self.begin
        self.mixed = np.bincount(self.part, self.block != self.block[self.begin])[self.part] > 0
        # Number the values that are left from 0 within each part.
        window, place = (np.cumsum(kept) - 1)[window[held]], place[held]
        distinct, values = np.unique(values[held], return_inverse=True)
        last, ends = last[kept], np.searchsorted(distinct, last[kept])
        lowest = np.full(len(counts), len(distinct))
        np.minimum.at(lowest, self.part[window], values)
        values -= lowest[self.part[window]]
        width = np.zeros(len(counts), np.int64)
        np.maximum.at(width, self.part[window], values + 1)
        self.width = width[self.part]
        self.values = np.repeat(self.width[:, None], LONGEST, axis=1)
        self.values[window, place] = values
        seen = np.zeros((len(self.id), 512), bool)
        seen[window, values % 512] = True
        self.bits = np.packbits(seen, axis=1).view(np.uint64)
        self.unseen = np.bincount(window, minlength=len(seen)) - seen.sum(axis=1)
        known = np.append(distinct, -1)[ends] == last
        self.last = np.where(known, ends - lowest[self.part], self.width)

    def share(self, a: np.ndarray, b: np.ndarray, shared: np.ndarray, similarity: float) -> np.ndarray:
        """Whether windows with so many shingles in common can hold similar passages: repeated shingles make their sets smaller."""
        return shared * (1 + similarity) >= similarity * (self.least[a] + self.least[b]) - 1e-9

    def candidates(self, a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
        """Pairs that may have enough shingles in common, by bits that stand for several shingles each."""
        shared = np.bitwise_count(self.bits[a] & self.bits[b]).sum(axis=1, dtype=np.int64)
        near = self.share(a, b, shared + np.minimum(self.unseen[a], self.unseen[b]), similarity)
        near &= (self.id[a] != self.id[b]) | (self.first[a] != self.first[b])
        return np.flatnonzero(near & (~self.mixed[a] | (self.block[a] != self.block[b])))

    def places(self, earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where some windows hold each value of their part, or -1, in one array; and at which index each window begins in it."""
        widths = self.width[earlier] + 1
        begin = np.zeros(len(self.id), np.int64)
        begin[earlier] = np.cumsum(widths) - widths
        found = np.full(widths.sum(), -1, np.int8)
        row, place = np.nonzero(self.values[earlier] < self.width[earlier, None])
        found[begin[earlier[row]] + self.values[earlier[row], place]] = place
        return found, begin


def _alike_as_a_whole(windows: _Windows, ours: np.ndarray, theirs: np.ndarray, there: np.ndarray, last: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs are similar from end to end of the first window, so that no parts have to be compared.

    `last` tells whether the other window holds the last shingle too. Without both ends, few enough others may be unmatched.
    """
    both = (there >= 0).sum(axis=1) * (1 + similarity) / similarity
    tight = (there[:, 0] >= 0) & last | (both / 2 >= windows.distinct[ours] - 1e-3)
    return tight & (both >= windows.distinct[ours] + windows.distinct[theirs] - 1e-3)


def _similar_windows(windows: _Windows, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, source) of what is similar in each window to earlier ones of its part; where nothing is, the end is 0.

    All windows are compared with the first few of their part, then those of which something
    may still be added with the next ones, and so on. The source is the earliest similar window.
    """
    count = len(windows.id)
    start, end, source = windows.sizes.copy(), np.zeros(count, np.int64), np.full(count, count)
    done, step = 0, FIRST
    while len(later := np.flatnonzero((windows.rank > done) & ((start > 0) | (end < windows.sizes)))):
        found, begin = windows.places(np.flatnonzero((windows.rank >= done) & (windows.rank < done + step)))
        number = np.minimum(windows.rank[later] - done, step)
        for some in np.split(np.arange(len(later)), np.flatnonzero(np.diff(np.cumsum(number) // PAIRS)) + 1):
            ours = np.repeat(later[some], number[some])
            theirs = np.arange(len(ours)) - np.repeat(np.cumsum(number[some]) - number[some], number[some]) + windows.begin[ours] + done
            near = windows.candidates(ours, theirs, similarity)
            ours, theirs = ours[near], theirs[near]
            there = found[windows.values[ours] + begin[theirs, None]]
            near = windows.share(ours, theirs, (there >= 0).sum(axis=1), similarity)
            ours, theirs, there = ours[near], theirs[near], there[near]
            # Windows of one passage each have been compared as sets already.
            whole = (windows.sizes[ours] == SHINGLES) & (windows.sizes[theirs] == SHINGLES)
            whole |= _alike_as_a_whole(windows, ours, theirs, there, found[windows.last[ours] + begin[theirs]] >= 0, similarity)
            reached = np.maximum.accumulate(there, axis=1)
            ordered = ~whole & ~windows.repeats[ours] & ~windows.repeats[theirs] & ((there < 0) | (there == reached)).all(axis=1)
            low, high = np.zeros(len(ours), np.int64), np.where(whole, windows.sizes[ours], 0)
            low[ordered], high[ordered] = _ordered_parts(there[ordered], windows.sizes[ours[ordered]], similarity)
            hit = high > 0
            np.minimum.at(start, ours[hit], low[hit])
            np.maximum.at(end, ours[hit], high[hit])
            np.minimum.at(source, ours[hit], theirs[hit])
            rest = np.flatnonzero(~whole & ~ordered)
            for rows in np.split(rest, np.flatnonzero(np.diff(ours[rest])) + 1) if len(rest) else []:
                own = ours[rows[0]]
                rows = rows[(theirs[rows] < source[own]) | (start[own] > 0) | (end[own] < windows.sizes[own])]
                if not len(rows):
                    continue
                low, high = _reach(windows.tokens[own], there[rows] >= 0, windows.least[theirs[rows]], similarity)
                for other, lowest, highest in zip(theirs[rows].tolist(), low.tolist(), high.tolist()):
                    known = (start[own], end[own]) if source[own] < other else None
                    if not highest or known and known[0] <= lowest and highest <= known[1]:
                        continue
                    if part := similar_part(windows.tokens[own], windows.tokens[other], similarity, known):
                        start[own], end[own], source[own] = min(start[own], part[0]), max(end[own], part[1]), min(source[own], other)
        done, step = done + step, min(4 * step, 16 * FIRST)
    return start, end, source


def _compare(similarity: float):
    """Compare each window with the earlier ones of its part, until nothing can be added to what is found in it."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_parts(batches):
            windows = _Windows(table, similarity)
            start, end, source = _similar_windows(windows, similarity)
            hit = end > 0
            id, first = windows.id[hit], windows.first[hit]
            yield pa.RecordBatch.from_pydict({"id": id, "start": first + start[hit], "end": first + end[hit], "source": windows.id[source[hit]]})

    return compare


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join overlapping hits of a document into passages; the smallest source stands for all."""
    for batch in batches:
        for id, hits in zip(batch["id"].to_pylist(), batch["hits"]):
            start, end, source = (c.to_numpy() for c in pa.RecordBatch.from_struct_array(hits.values).columns)
            starts, ends = merged(start, end)
            sources = np.full(len(starts), np.iinfo(np.int64).max)
            np.minimum.at(sources, np.searchsorted(starts, start, "right") - 1, source)
            yield pa.RecordBatch.from_pydict({"id": np.full(len(starts), id), "start": starts, "end": ends + WORDS_PER_SHINGLE - 1, "source": sources})


def similar_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.75) -> DataFrame:
    """Find passages of fifty words or more that are similar to one in a smaller key, or earlier in the same text.

    Passages are similar if their sets of five-word shingles are; both have fifty words or more. Those that share a min-hash
    lie in compact windows with the same lowest shingle. Windows of equal shingles are settled
    by their hash; all others with the same lowest shingle are compared shingle by shingle.

    Returns (key, start_word, end_word, source_id): one row for each maximal passage, ends
    exclusive, with the smallest key found to hold a similar one. Documents without such a
    passage, shorter ones, null texts and null keys have no row. Repeated rows count once.
    """
    texts = documents.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text")).where("id is not null")
    settled = settle(texts.mapInArrow(_cut, SCHEMA))
    whole = settled.where(F.col("kind") == REPEATED).select("id", F.col("first").alias("start"), (F.col("first") + F.col("last")).alias("end"), F.col("gram").alias("source"))
    asked = settled.where(F.col("kind") == OPEN).groupBy("id").agg(F.collect_list(F.struct("gram", "first", "last", "place")).alias("runs"))
    contexts = texts.join(asked, "id").mapInArrow(lambda rows: _gathered(_contexts(rows)), "gram bigint, id bigint, first bigint, place smallint, tokens binary")
    large = stored(settled.where(F.col("kind") == OPEN).groupBy("gram").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1"))
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = contexts.join(large, "gram", "left").withColumn("block", F.pmod(F.xxhash64("id", "first"), blocks).cast("int"))
    dealt = dealt.select("gram", "id", "first", "tokens", "block", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    parts = dealt.select(F.xxhash64("gram", F.least("block", "other"), F.greatest("block", "other")).alias("part"), "id", "first", "block", "tokens")
    near = parts.repartition("part").sortWithinPartitions("part", "id", "first").mapInArrow(_compare(similarity), "id bigint, start bigint, end bigint, source bigint")
    hits = whole.unionByName(near).groupBy("id").agg(F.collect_list(F.struct("start", "end", "source")).alias("hits"))
    found = hits.mapInArrow(lambda rows: _gathered(_merge(rows)), "id bigint, start bigint, end bigint, source bigint")
    return found.select(F.col("id").alias(key), F.col("start").alias("start_word"), F.col("end").alias("end_word"), F.col("source").alias("source_id"))
