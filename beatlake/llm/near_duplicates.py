"""Near-duplicate documents by a chosen-path similarity join of their word shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlake.llm.components import connected_components
from beatlake.llm.tables import stored

WORDS_PER_SHINGLE = 5
#: Minwise tokens in a sketch; independent trees; documents that a node compares at most before it branches.
TOKENS, TREES, NODE = 64, 8, 400
#: Branches of each document below a large node, and levels of branching.
BRANCHES, LEVELS = 2, 3
#: Documents of one cluster that a task holds at most, halved: larger clusters are compared block by block.
BLOCK = 500

_MULTIPLIER = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range."""
    values = values ^ (values >> np.uint64(32))
    for _ in range(2):
        values *= np.uint64(0xD6E8FEB86659FD93)
        values ^= values >> np.uint64(32)
    return values


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd multiplier and of its inverse, modulo 2^64."""
    if len(_powers[0]) < count:
        size = 1 << count.bit_length()
        for i, base in enumerate((_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64))):
            _powers[i] = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, base, np.uint64)]))
    return _powers[0][:count], _powers[1][:count]


def shingle_sequence(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's runs of five words in their order, A-Z lower-cased.

    Words are parted by ASCII white space. A text of fewer words is one shingle; one without words has none.
    """
    data = np.frombuffer(b" " + (text or "").encode("utf-8", "surrogatepass").lower() + b" ", np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = powers(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up)])
    words = mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    size = min(WORDS_PER_SHINGLE, len(words))
    found = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        found = mixed(found * np.uint64(_MULTIPLIER) + words[i : len(words) - size + 1 + i])
    return found


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles."""
    return np.unique(shingle_sequence(text))


def sketch(found: np.ndarray) -> np.ndarray:
    """The minwise token of a shingle set under each of the `TOKENS` hash functions."""
    seeds = mixed(np.arange(1, TOKENS + 1, dtype=np.uint64) * np.uint64(_MULTIPLIER)) | np.uint64(1)
    low = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), 4096):
        part = found[start : start + 4096] * seeds[:, None]
        low = np.minimum(low, (part ^ (part >> np.uint64(29))).min(axis=1))
    return mixed(low)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(t.as_py()) for t in batch["text"]]
        tokens = [sketch(s) if len(s) else None for s in sets]
        yield pa.RecordBatch.from_pydict({
            "id": batch["id"],
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "content": pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
            "paths": pa.array([None if t is None else t[:TREES].astype(np.int64) for t in tokens], pa.list_(pa.int64())),
            "tokens": pa.array([None if t is None else t.astype(np.uint16).tobytes() for t in tokens], pa.binary()),
        })


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of whole groups of two rows or more from batches sorted by an integer key."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if not len(keys):
            continue
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if rest and rest[-1][key][-1].as_py() != keys[0]:
            cuts = np.concatenate([[0], cuts])
        for start, end in zip(cuts, [*cuts[1:], None]):
            if start == cuts[0] and (rest or start):
                whole = [*rest, batch.slice(0, start)]
                if sum(map(len, whole)) > 1:
                    yield pa.Table.from_batches(whole)
                rest = []
            if end is None:
                rest = [batch.slice(start)]
            elif end - start > 1:
                yield pa.Table.from_batches([batch.slice(start, end - start)])
        if not len(cuts):
            rest.append(batch)
    if sum(map(len, rest)) > 1:
        yield pa.Table.from_batches(rest)


def walk(size: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[np.ndarray]:
    """Components of rows 0 to size − 1, where alike(row, others) tells which others are linked with a row.

    Every row is compared with all rows not reached yet, so that no component is split and dense ones cost little.
    """
    left = np.arange(size)
    while len(left):
        members, left = [left[0]], left[1:]
        for row in members:
            if not len(left):
                break
            hit = alike(row, left)
            members += left[hit].tolist()
            left = left[~hit]
        yield np.array(members)


def _stars(found: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for ids, members in found:
        own = np.unique(ids[members])
        if len(own) > 1:
            yield pa.RecordBatch.from_pydict({"a": own[1:], "b": np.full(len(own) - 1, own[0])})


def _gathered(batches: Iterator[pa.RecordBatch], rows: int = 20_000) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if len(held) >= rows:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held = []
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _compare_nodes(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for node in groups(batches, "path"):
                tokens = np.frombuffer(b"".join(node["tokens"].to_pylist()), np.uint16).reshape(-1, TOKENS)
                ids = node["id"].to_numpy()
                for members in walk(len(ids), lambda row, others: (tokens[others] == tokens[row]).sum(1) >= least * TOKENS):
                    yield ids, members
        yield from _gathered(_stars(found()))

    return compare


def _candidates(sketches: DataFrame, least: float) -> DataFrame:
    """Links between documents that may be similar: stars over the alike documents of each node of each tree."""
    level = sketches.select("id", "tokens", F.posexplode("paths").alias("tree", "token")).select("id", "tokens", F.xxhash64("tree", "token").alias("path"))
    links = []
    for depth in range(LEVELS + 1):
        large = stored(level.groupBy("path").agg(F.count("*").alias("size"), F.min("id").alias("first")).where(F.col("size") > NODE))
        small = level.join(large, "path", "left_anti") if large.count() else level
        links.append(small.repartition("path").sortWithinPartitions("path").mapInArrow(_compare_nodes(least), "a bigint, b bigint"))
        if small is level:
            break
        level = level.join(large, "path")
        if depth == LEVELS:
            # These share a token at every level. The exact comparison decides, so all become candidates.
            links.append(level.select(F.col("id").alias("a"), F.col("first").alias("b")).where("a != b"))
            break
        level = level.select("id", "tokens", "path", F.explode(F.array(*map(F.lit, range(BRANCHES)))).alias("branch"))
        place = F.pmod(F.xxhash64("path", "branch"), F.lit(TOKENS)).cast("int")
        level = stored(level.select("id", "tokens", F.xxhash64("path", "branch", F.substring("tokens", 2 * place + 1, F.lit(2))).alias("path")))
    found = links[0]
    for more in links[1:]:
        found = found.unionByName(more)
    return found.distinct()


def _compare_clusters(similarity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for cluster in groups(batches, "part"):
                sets = [shingles(t.as_py()) for t in cluster["text"]]
                ids, sizes = cluster["id"].to_numpy(), np.array(list(map(len, sets)))
                starts = np.cumsum([0, *sizes[:-1]])
                distinct, values = np.unique(np.concatenate(sets), return_inverse=True)

                def alike(row: int, others: np.ndarray) -> np.ndarray:
                    own = np.zeros(len(distinct), np.int32)
                    own[values[starts[row] : starts[row] + sizes[row]]] = 1
                    # Sets of too different a size cannot be similar enough.
                    near = (100 * np.minimum(sizes[others], sizes[row]) >= similarity * np.maximum(sizes[others], sizes[row])).nonzero()[0]
                    hit = np.zeros(len(others), bool)
                    if len(near):
                        chosen = others[near]
                        ends = np.cumsum(sizes[chosen])
                        places = np.arange(ends[-1]) + np.repeat(starts[chosen] - ends + sizes[chosen], sizes[chosen])
                        shared = np.add.reduceat(own[values[places]], ends - sizes[chosen])
                        hit[near] = 100 * shared >= similarity * (sizes[chosen] + sizes[row] - shared)
                    return hit

                for members in walk(len(ids), alike):
                    yield ids, members
        yield from _gathered(_stars(found()))

    return compare


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", similarity: int = 75) -> DataFrame:
    """Group documents whose sets of five-word shingles are similar, directly or through others.

    Two documents are linked if 100 · |A ∩ B| ≥ similarity · |A ∪ B|. Equal sets are
    grouped first. Then each tree sends every distinct set along a path of its minwise
    tokens, branching until few sets are left in a node; sets alike there by their
    sketches become candidates, and clusters of candidates are compared exactly.

    Returns (key, n_shingles, component_id, kept), one row for each row of documents:
    component_id is the smallest key reachable, and the document with that key is kept.
    Texts that are null or without words are linked with nothing. Rows with the same
    key count as one document. A null key is never a component's smallest unless all its keys are null.
    """
    rows = documents.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    sketches = stored(rows.mapInArrow(_sketches, "id bigint, n_shingles bigint, content binary, paths array<bigint>, tokens binary"))
    distinct = sketches.where("content is not null and id is not null").groupBy("content").agg(F.min("id").alias("id"), F.first("paths").alias("paths"), F.first("tokens").alias("tokens"))
    distinct = stored(distinct)
    # A sketch strays from the true similarity by about 0.054; four times that loses next to nothing.
    clusters = connected_components(_candidates(distinct, similarity / 100 - 0.22))
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    clusters = stored(clusters.join(sizes, "component").select(F.col("node").alias("id"), "component", "blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    parts = clusters.select("id", "component", block.alias("own"), others.alias("other"), "blocks").where("blocks = 1 or own != other")
    parts = parts.select("id", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("part"))
    compared = rows.join(parts, "id").repartition("part").sortWithinPartitions("part").mapInArrow(_compare_clusters(similarity), "a bigint, b bigint")
    found = connected_components(compared)
    members = distinct.select("content", "id").join(found, F.col("id") == F.col("node"), "left").select("content", F.coalesce("component", "id").alias("component"))
    own = sketches.select("id", "n_shingles", "content").join(members, "content", "left")
    component = F.coalesce("component", "id")
    return own.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
