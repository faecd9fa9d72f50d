"""Prefixes that conversations share, as the nodes of a trie over turns.

Conversations are sorted by their turns and cut into shards. Each shard builds a ternary
search tree over its numbered turns. Only nodes on the edge of a shard can have members in
others too; their parts are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatlake.llm.tables import stored

#: Turns in a shard, on average.
TURNS_AT_ONCE = 50_000

NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
#: A node as one shard sees it. `key` and `parent_key` name nodes that other shards may see too; `ends` lists members of such nodes.
PART = f"{NODE}, key binary, parent_key binary, shard int, ends binary"
_MEASURES = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
_ROOT = b""


def _schema(fields: str) -> pa.Schema:
    return pa.schema([(name, _ARROW[kind]) for name, kind in (f.split() for f in fields.split(", "))])


class PrefixTree:
    """A ternary search tree over sequences of turn numbers; node 0 is the empty prefix."""

    def __init__(self):
        self.turn, self.lower, self.higher, self.longer = [-1], [0], [0], [0]
        self.parent, self.depth = [0], [0]

    def insert(self, turns: list[int]) -> list[int]:
        """Add a sequence; returns the nodes of its prefixes, from the empty one on."""
        path = [0]
        for turn in turns:
            above = path[-1]
            links, at, node = self.longer, above, self.longer[above]
            while node and self.turn[node] != turn:
                links, at = (self.lower if turn < self.turn[node] else self.higher), node
                node = links[node]
            if not node:
                node = links[at] = len(self.turn)
                for column, value in ((self.turn, turn), (self.lower, 0), (self.higher, 0), (self.longer, 0), (self.parent, above), (self.depth, len(path))):
                    column.append(value)
            path.append(node)
        return path


def medians_first(count: int) -> Iterator[int]:
    """Positions of sorted values, the middle of each stretch before its halves: inserted so, they make a balanced tree."""
    stretches = [(0, count)]
    while stretches:
        start, end = stretches.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            stretches += [(start, middle), (middle + 1, end)]


def _numbered(turns: pa.Array) -> tuple[np.ndarray, list[bytes]]:
    """Turn keys as numbers in the same order, and the key of each number."""
    encoded = turns.dictionary_encode()
    order = pc.array_sort_indices(encoded.dictionary).to_numpy()
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    return ranks[encoded.indices.to_numpy()], encoded.dictionary.take(pa.array(order)).to_pylist()


def shard_nodes(rows: pa.Table) -> pa.Table:
    """The nodes of one shard's conversations.

    `before` and `after` say how many turns its first conversation shares with the shard before, and its last
    one with the shard after (-1: there is none). What a node of both shards has only once is counted
    in the first of them, and whether it is a leaf is decided in the last.
    """
    rows = rows.combine_chunks()
    turns, words = (rows[c].combine_chunks() for c in ("turns", "words"))
    numbers, keys = _numbered(turns.flatten())
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(turns).to_numpy())])
    members: dict[tuple, list[int]] = {}
    for row, conversation in enumerate(rows["conv_id"].to_pylist()):
        members.setdefault(tuple(numbers[bounds[row]:bounds[row + 1]].tolist()), []).append(conversation)
    words_of = np.zeros(len(keys) + 1, np.int64)
    words_of[numbers] = words.flatten().to_numpy()

    tree, ends = PrefixTree(), {}
    sequences = sorted(members)
    for position in medians_first(len(sequences)):
        ends[tree.insert(sequences[position])[-1]] = sorted(members[sequences[position]])
    before, after, shard = (rows[c][0].as_py() for c in ("before", "after", "shard"))
    earlier, later = set(tree.insert(sequences[0])[:before + 1]), set(tree.insert(sequences[-1])[:after + 1])
    shared = {0: _ROOT} if 0 in earlier | later else {}
    for node in sorted(earlier | later - {0}):
        if node:
            shared[node] = hashlib.blake2b(shared[tree.parent[node]] + keys[tree.turn[node]], digest_size=16).digest()

    count = len(tree.turn)
    lowest = [min(ends[n]) if n in ends else None for n in range(count)]
    convs = [len(ends.get(n, ())) for n in range(count)]
    children, leaves, saved = [0] * count, [0] * count, [0] * count
    # Every node comes after its parent, so going backwards completes each node before it is added to its parent.
    for node in range(count - 1, -1, -1):
        if not tree.longer[node] and node not in later:
            leaves[node] = 1
        saved[node] += (convs[node] - (node not in earlier)) * int(words_of[tree.turn[node]])
        if node:
            above = tree.parent[node]
            convs[above] += convs[node]
            children[above] += node not in earlier
            leaves[above] += leaves[node]
            saved[above] += saved[node]
            lowest[above] = lowest[node] if lowest[above] is None else min(lowest[above], lowest[node])

    listed = [",".join(map(str, ends.get(n, ()))).encode() for n in range(count)]
    parents = [tree.parent[n] if n else None for n in range(count)]
    return pa.table([
        lowest, tree.depth, [None if p is None or p in shared else lowest[p] for p in parents], convs, children, leaves, saved,
        [None if n in shared else hashlib.sha256(text).hexdigest() for n, text in enumerate(listed)],
        [shared.get(n) for n in range(count)], [shared.get(p) for p in parents], [shard] * count,
        [text if n in shared else None for n, text in enumerate(listed)],
    ], schema=_schema(PART))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of each node, which follow each other in the order of their shards."""
    schema = _schema(PART)

    def finished(node: dict, digest) -> dict:
        return node | {"ends_sha256": digest.hexdigest(), "ends": None}

    node, digest, listed = None, None, False
    for batch in batches:
        done = []
        for part in batch.to_pylist():
            if node is None or part["key"] != node["key"]:
                if node is not None:
                    done.append(finished(node, digest))
                node, digest, listed = part, hashlib.sha256(), False
            else:
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for measure in _MEASURES:
                    node[measure] += part[measure]
            if part["ends"]:
                digest.update(b"," * listed + part["ends"])
                listed = True
        yield pa.RecordBatch.from_pylist(done, schema)
    if node is not None:
        yield pa.RecordBatch.from_pylist([finished(node, digest)], schema)


def _shared_turns(one: Column, other: Column) -> Column:
    """Number of turns at which two sequences begin alike; -1 if there is no other."""
    size = F.least(F.size(one), F.size(other))
    unlike = F.array_position(F.zip_with(F.slice(one, 1, size), F.slice(other, 1, size), lambda a, b: a == b), False)
    return F.when(other.isNull(), -1).when(unlike == 0, size).otherwise(unlike - 1).cast("int")


def _in_shards(conversations: DataFrame) -> DataFrame:
    """Conversations with the number of their shard, and what it shares with its neighbours."""
    shards = (conversations.agg(F.sum(F.size("turns"))).first()[0] or 0) // TURNS_AT_ONCE + 1
    placed = stored(conversations.repartitionByRange(shards, "turns", "conv_id").withColumn("shard", F.spark_partition_id()))
    # One row per shard.
    ends = placed.groupBy("shard").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    order = Window.orderBy("shard")
    neighbours = ends.withColumns({"previous": F.lag("last").over(order), "next": F.lead("first").over(order)})
    common = neighbours.select("shard", _shared_turns(F.col("first"), F.col("previous")).alias("before"), _shared_turns(F.col("last"), F.col("next")).alias("after"))
    return placed.join(common, "shard")


def shared_prefixes(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations (conv_id bigint, turns array of (role, text)).

    A node is a sequence of first turns, from the empty one (depth 0) on; its members are the conversations that begin so.
    It is named by its smallest member (`conv_id`) and its `depth`, its parent by `parent_conv_id`. `n_leaves` counts
    the childless nodes under it, itself included, and `saved_tokens` the words that need no second reading if each prefix
    under it is read once for all its members. `ends_sha256` is the digest of the comma-joined ids, in order, of the
    members that end there; the ids aren't listed, as very many may end at one node.

    Null roles and texts equal empty ones, and null turns are no turns. Rows without an id are left out; rows that repeat one count
    as further members. Without conversations there is no node. One conversation must fit into the memory of a task, with 24 bytes a turn.
    """
    role, text = (lambda t, f=f: F.coalesce(t[f], F.lit("")) for f in ("role", "text"))
    read = conversations.where("conv_id IS NOT NULL").select("conv_id", F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType)).alias("said"))
    read = read.withColumn("said", F.filter("said", lambda t: t.isNotNull()))
    coded = read.select(
        "conv_id",
        F.transform("said", lambda t: F.unhex(F.left(F.sha2(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t)), 256), F.lit(32)))).alias("turns"),
        F.transform("said", lambda t: F.regexp_count(text(t), F.lit(r"[^\x20\x09-\x0D]+"))).alias("words"),
    )
    parts = stored(_in_shards(coded).groupBy("shard").applyInArrow(shard_nodes, PART))
    shared = stored(parts.where("key IS NOT NULL").repartition("key").sortWithinPartitions("key", "shard").mapInArrow(_merged, PART))
    nodes = parts.where("key IS NULL").unionByName(shared)
    names = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent"))
    named = nodes.join(names, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "shared_parent"))
    return named.select(*_schema(NODE).names)
