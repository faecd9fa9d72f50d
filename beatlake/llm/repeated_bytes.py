"""Removal of byte strings that occur earlier in a corpus, by sorting hashed suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlake.llm.near_duplicates import mixed, powers
from beatlake.llm.tables import stored

#: Bytes of a repeated string, and of the gram by which strings are looked up.
LENGTH, GRAM = 100, 20
#: Bytes of a text that are cut into runs at a time. Their places fit into PLACE bits.
SEGMENT, PLACE = 1_000_000, np.uint64(20)
#: Runs whose suffixes are sorted together, if no gram has more.
AT_ONCE = 8_000
#: Kinds of rows: a run to compare; windows that repeat earlier ones; a run whose windows must be compared.
RUN, REPEATED, OPEN = 0, 1, 2


class Hashed:
    """Bytes with the polynomial hashes of all their prefixes, which give the hash of any part."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=self.sums[1:])

    def parts(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.down[starts]


def runs(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut the starts of all 100-byte windows into runs that share their least gram.

    Returns (gram, content, first start, last start, gram's place) of each run. Which gram is
    a window's least depends on its bytes alone, so equal windows are in runs of equal grams,
    at the same distance from it. `content` hashes all bytes that the run's windows cover.
    """
    if len(data) < LENGTH:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 3
    hashed = Hashed(data)
    grams = mixed((hashed.sums[GRAM:] - hashed.sums[:-GRAM]) * hashed.down[: len(data) - GRAM + 1])
    low = (grams >> PLACE << PLACE) | np.arange(len(grams), dtype=np.uint64)
    width, wanted = 1, LENGTH - GRAM + 1
    while 2 * width <= wanted:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[: len(data) - LENGTH + 1], low[wanted - width :])
    place = (low & np.uint64((1 << int(PLACE)) - 1)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(place[1:] != place[:-1]) + 1])
    last = np.concatenate([first[1:] - 1, [len(place) - 1]])
    place = place[first]
    content = mixed(hashed.parts(first, last + LENGTH) + ((place - first) * 256 + last - first).astype(np.uint64))
    return grams[place], content, first, last, place


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _batch(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(dict(zip(("kind", "gram", "content", "id", "first", "last", "place"), columns)))


SCHEMA = "kind tinyint, gram bigint, content bigint, id bigint, first bigint, last smallint, place smallint"


def settled_runs(columns: list[np.ndarray]) -> pa.RecordBatch:
    """Sort runs (gram, content, id, first, …) and settle those whose content lies earlier among them.

    A settled run holds the key of that earlier text in place of its gram.
    """
    order = np.lexsort((columns[3], columns[2], columns[1], columns[0]))
    columns = [c[order] for c in columns]
    begins = np.ones(len(order), bool)
    begins[1:] = (columns[0][1:] != columns[0][:-1]) | (columns[1][1:] != columns[1][:-1])
    origin = np.maximum.accumulate(np.where(begins, np.arange(len(order)), 0))
    repeated = (columns[2] != columns[2][origin]) | (columns[3] != columns[3][origin])
    columns[0] = np.where(repeated, columns[2][origin], columns[0])
    return _batch(np.where(repeated, REPEATED, RUN).astype(np.int8), *columns)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of all texts. What repeats within a batch is settled here, so that no content is sent more than once."""
    for batch in batches:
        found = []
        for id, text in zip(batch["id"].to_pylist(), batch["text"]):
            data = _bytes(text.as_py())
            for start in range(0, max(1, len(data) - LENGTH + 1), SEGMENT):
                gram, content, first, last, place = runs(data[start : start + SEGMENT + LENGTH - 1])
                found.append((gram.view(np.int64), content.view(np.int64), np.full(len(gram), id), first + start, (last - first).astype(np.int16), (place - first).astype(np.int16)))
        if found:
            yield settled_runs(list(map(np.concatenate, zip(*found))))


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell runs whose whole content lies earlier from those of which parts may, given rows sorted by gram, content and place.

    The first run of the last content is carried over to the next batch.
    """
    carried, shares = None, False
    for batch in _then_none(batches):
        if batch is None:
            if carried is not None and shares:
                yield carried
            return
        done = batch.filter(pc.equal(batch["kind"], REPEATED))
        if len(done):
            yield done
        batch = batch.filter(pc.equal(batch["kind"], RUN))
        if not len(batch):
            continue
        rows = pa.Table.from_batches([carried, batch] if carried is not None else [batch]).combine_chunks().to_batches()[0]
        gram, content, id, first = (rows[c].to_numpy() for c in ("gram", "content", "id", "first"))
        begins = np.ones(len(rows), bool)
        begins[1:] = (gram[1:] != gram[:-1]) | (content[1:] != content[:-1])
        starts = np.flatnonzero(begins)
        origin = np.repeat(starts, np.diff([*starts, len(rows)]))
        repeated = (id != id[origin]) | (first != first[origin])
        same = np.zeros(len(starts) + 1, bool)
        same[1:-1] = gram[starts[1:]] == gram[starts[:-1]]
        same[0] = carried is not None and shares
        open_ = np.zeros(len(rows), bool)
        open_[starts[:-1]] = (same[:-1] | same[1:])[:-1]
        kind = np.where(repeated, REPEATED, OPEN).astype(np.int8)
        out = rows.set_column(0, "kind", pa.array(kind)).set_column(1, "gram", pa.array(np.where(repeated, id[origin], gram)))
        out = out.filter(pa.array(repeated | open_))
        if len(out):
            yield out
        carried = rows.slice(int(starts[-1]), 1)
        carried = carried.set_column(0, "kind", pa.array([OPEN], pa.int8()))
        shares = bool(same[len(starts) - 1])


def settle(runs: DataFrame) -> DataFrame:
    """Bring runs of the same gram together: those that repeat an earlier one, and those that may in part.

    Settled rows have no need to meet: they stay spread over all tasks.
    """
    dealt = runs.repartition(F.when(F.col("kind") == RUN, F.col("gram")).otherwise(F.xxhash64("id", "first")))
    return stored(dealt.sortWithinPartitions("gram", "content", "id", "first").mapInArrow(_settle, SCHEMA))


def _then_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def common(hashed: Hashed, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """Bytes that the suffixes at a and b have in common, up to a limit, by binary search over prefix hashes."""
    sums, before_a, before_b = hashed.sums, hashed.sums[a], hashed.sums[b]
    scale_a, scale_b = hashed.down[a], hashed.down[b]
    low, step = np.zeros(len(a), np.int64), 1 << (limit.bit_length() - 1)
    while step:
        longer = np.minimum(low + step, limit)
        same = (sums[a + longer] - before_a) * scale_a == (sums[b + longer] - before_b) * scale_b
        low = np.where(same, longer, low)
        step //= 2
    return low


def sorted_suffixes(data: np.ndarray, starts: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Order the suffixes at `starts` by their first `limit` bytes; also each one's bytes in common with the one before.

    A merge sort that merges all pairs of sorted blocks at once: each suffix finds its place in
    the other block by binary search. Suffixes are compared at the byte after their common part.
    The common bytes returned are counted byte by byte, so no hash collision can join two suffixes.
    """
    hashed, count = Hashed(data), len(starts)
    order, width = np.arange(count), 1
    while width < count:
        place = np.arange(count)
        block = place // width
        left = block % 2 == 0
        low = np.minimum((block + np.where(left, 1, -1)) * width, count)
        begin, high = low.copy(), np.minimum(low + width, count)
        while (busy := np.flatnonzero(low < high)).size:
            middle = (low[busy] + high[busy]) // 2
            own, other = starts[order[busy]], starts[order[middle]]
            same = common(hashed, own, other, limit)
            at = np.minimum(same, limit - 1)
            before = np.where(same == limit, ~left[busy], data[other + at] < data[own + at])
            low[busy] = np.where(before, middle + 1, low[busy])
            high[busy] = np.where(before, high[busy], middle)
        merged = np.empty_like(order)
        merged[place - np.where(left, 0, width) + low - begin] = order
        order, width = merged, 2 * width
    shared = np.zeros(count, np.int64)
    for start in range(1, count, 10_000):
        part = order[start - 1 : start + 10_000]
        rows = data[starts[part][:, None] + np.arange(limit)]
        differ = rows[1:] != rows[:-1]
        shared[start : start + len(differ)] = np.where(differ.any(axis=1), differ.argmax(axis=1), limit)
    return order, shared


def repeated_windows(contexts: list[bytes], first: np.ndarray, last: np.ndarray, place: np.ndarray, id: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(run, start) of windows that occur in an earlier run at the same distance from its gram.

    A window is what lies before its gram and what follows. Runs with the same bytes after the
    gram are neighbours among the sorted suffixes, and those with the same bytes before it are
    neighbours among the sorted suffixes of the reversed text.
    """
    # Bytes beyond a context only pad: no window of the run reaches them.
    data = np.frombuffer(b"".join(c + bytes(LENGTH) for c in contexts), np.uint8)
    sizes = np.array([len(c) + LENGTH for c in contexts])
    gram = np.cumsum(sizes) - sizes + place
    back = np.concatenate([data[::-1], np.zeros(LENGTH, np.uint8)])
    after, after_shared = sorted_suffixes(np.concatenate([data, np.zeros(LENGTH, np.uint8)]), gram, LENGTH)
    before, before_shared = sorted_suffixes(back, len(data) - gram, LENGTH - GRAM)
    age = np.empty(len(id), np.int64)
    age[np.lexsort((first + place, id))] = np.arange(len(id))
    ends = np.empty(len(id), np.int64)
    heads = np.empty(len(id), np.int64)
    for distance in range(LENGTH - GRAM + 1):
        ends[after] = np.cumsum(after_shared < LENGTH - distance)
        heads[before] = np.cumsum(before_shared < distance) if distance else 0
        held = np.flatnonzero((distance <= place) & (distance >= place - last))
        if not len(held):
            continue
        held = held[np.lexsort((age[held], heads[held], ends[held]))]
        begins = np.ones(len(held), bool)
        begins[1:] = (ends[held][1:] != ends[held][:-1]) | (heads[held][1:] != heads[held][:-1])
        origin = held[np.maximum.accumulate(np.where(begins, np.arange(len(held)), 0))]
        later = held[(id[held] != id[origin]) | (first[held] + place[held] != first[origin] + place[origin])]
        yield later, first[later] + place[later] - distance


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs covered by intervals."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    cuts = np.flatnonzero(starts[1:] > reach[:-1])
    return starts[np.concatenate([[0], cuts + 1])], reach[np.concatenate([cuts, [len(reach) - 1]])]


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for id, text, found in zip(batch["id"].to_pylist(), batch["text"], batch["runs"]):
            data, rows = _bytes(text.as_py()).tobytes(), pa.RecordBatch.from_struct_array(found.values)
            bytes_ = [data[f : f + n + LENGTH] for f, n in zip(rows["first"].to_pylist(), rows["last"].to_pylist())]
            yield pa.RecordBatch.from_pydict({"gram": rows["gram"], "id": pa.array([id] * len(rows), pa.int64()), "first": rows["first"], "last": rows["last"], "place": rows["place"], "context": pa.array(bytes_, pa.binary())})


def _whole_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of about AT_ONCE rows or more that part no gram, from batches sorted by gram."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if held and sum(map(len, held)) >= AT_ONCE:
            gram = held[-1]["gram"][-1].as_py()
            cut = int(np.searchsorted(batch["gram"].to_numpy(), gram, "right"))
            held.append(batch.slice(0, cut))
            if cut == len(batch):
                continue
            yield pa.Table.from_batches(held).combine_chunks()
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _whole_grams(batches):
        id, first, last, place = (table[c].to_numpy().astype(np.int64) for c in ("id", "first", "last", "place"))
        found = list(repeated_windows(table["context"].to_pylist(), first, last, place, id))
        run, start = (np.concatenate([f[i] for f in found]) for i in (0, 1))
        order = np.lexsort((start, id[run]))
        owner, start = id[run][order], start[order]
        if len(start):
            cuts = np.flatnonzero((owner[1:] != owner[:-1]) | (start[1:] > start[:-1] + 1)) + 1
            begin, end = np.concatenate([[0], cuts]), np.concatenate([cuts - 1, [len(start) - 1]])
            yield pa.RecordBatch.from_pydict({"id": owner[begin], "start": start[begin], "end": start[end] + LENGTH})


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, found in zip(batch["text"], batch["spans"]):
            data = _bytes(text.as_py())
            keep = np.ones(len(data), bool)
            count = 0
            if found.is_valid:
                rows = pa.RecordBatch.from_struct_array(found.values)
                for start, end in zip(*merged(rows["start"].to_numpy(), rows["end"].to_numpy())):
                    keep[start:end] = False
                    count += 1
            kept.append(data[keep].tobytes())
            removed.append(len(data) - len(kept[-1]))
            spans.append(count)
        yield pa.RecordBatch.from_pydict({"id": batch["id"], "n_bytes": pa.array(map(len, kept), pa.int64()), "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary())})


def without_repeated_bytes(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte of a 100-byte string that also starts earlier: in a smaller key, or before it in the same text.

    Texts are taken as UTF-8. Strings may overlap, and are judged on the texts as given.
    Windows of 100 bytes are cut into runs around their least gram. Of runs with equal
    bytes, all but the first are settled by their hash of 128 bits. First runs that share
    their gram with others are compared by the order of their suffixes.

    Returns (key, n_bytes, n_removed, n_spans, kept) for every row: kept holds the remaining
    bytes, which may begin or end within a character. A null text is an empty one. Rows with a
    null key keep everything and are compared with nothing. Repeated rows don't count as earlier
    than each other; keys whose rows differ in text lose what is repeated in any of them.
    """
    rows = documents.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    texts = rows.where("id is not null")
    cut = texts.mapInArrow(_cut, SCHEMA)
    settled = settle(cut)
    asked = settled.where(F.col("kind") == OPEN).groupBy("id").agg(F.collect_list(F.struct("gram", "first", "last", "place")).alias("runs"))
    contexts = texts.join(asked, "id").mapInArrow(_contexts, "gram bigint, id bigint, first bigint, last smallint, place smallint, context binary")
    compared = contexts.repartition("gram").sortWithinPartitions("gram").mapInArrow(_compare, "id bigint, start bigint, end bigint")
    whole = settled.where(F.col("kind") == REPEATED).select("id", F.col("first").alias("start"), (F.col("first") + F.col("last") + LENGTH).alias("end"))
    spans = whole.unionByName(compared).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    out = rows.join(spans, "id", "left").mapInArrow(_remove, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return out.select(F.col("id").alias(key), (F.col("n_bytes") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans", "kept")
