"""Approximate nearest neighbours of vectors by cross-polytope hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatlake.llm.near_duplicates import groups
from beatlake.llm.tables import stored

#: Rotations of a hash, and rows of a bucket that a task compares at a time: larger buckets are split.
ROTATIONS, PART = 3, 4_000


def rotated(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Pseudo-random rotation: signs flipped at random, then a fast Hadamard transform, three times.

    Vectors are padded with zeros to a power of two.
    """
    size = 1 << (vectors.shape[1] - 1).bit_length()
    out = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (ROTATIONS, size))
    for row in signs:
        out = out * row
        width = 1
        while width < size:
            pairs = out.reshape(len(out), -1, 2, width)
            out = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], axis=2).reshape(len(out), size)
            width *= 2
    return out


def nearest_axes(vectors: np.ndarray, seed: int, count: int) -> np.ndarray:
    """The signed axes nearest to each rotated vector, nearest first."""
    turned = rotated(vectors, seed)
    return np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1, kind="stable")[:, :count]


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, count: int = 10, key: str = "vec_id", vector: str = "embedding", tables: int = 8, probes: int = 14
) -> DataFrame:
    """For each query the `count` nearest vectors found, by Euclidean distance, without the query's own key.

    Each table turns all vectors by its own rotation and puts them in the bucket of their
    nearest signed axis; a query looks into the buckets of its `probes` nearest axes. Buckets
    hold directions, so recall is best for vectors of similar length. A query that finds fewer
    than `count` there is compared with all vectors. Distances are those of the original
    vectors in double precision.

    Returns (query_id, rank, vec_id, score), ranks from 1, ties to the smaller key. Rows
    whose key or vector is null, and vectors that are zero or hold nulls, NaN or infinity,
    take no part; vectors of another length are never compared. Of rows with equal keys,
    the nearest counts.
    """

    def index(found: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lengths = np.array([len(v) for v in batch["vector"]])
                for length in np.unique(lengths):
                    rows = batch.filter(pa.array(lengths == length))
                    values = rows["vector"].flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, length)
                    values = values / np.abs(values).max(axis=1, keepdims=True)
                    values /= np.linalg.norm(values, axis=1, keepdims=True)
                    for table in range(tables):
                        for axes in nearest_axes(values, table, found).T:
                            yield pa.RecordBatch.from_pydict({"id": rows["id"], "vector": rows["vector"], "bucket": (axes + (table << 20) + (int(length) << 32)).astype(np.int64)})

        return place

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        bad = F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
        return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists("vector", lambda v: v != 0))

    schema = "id bigint, vector array<double>, bucket bigint"
    placed = usable(vectors).mapInArrow(index(1), schema)
    asked = usable(queries).mapInArrow(index(probes), schema)

    def in_parts(placed: DataFrame, asked: DataFrame) -> DataFrame:
        """Vectors and queries of the same buckets, with large buckets split and queries sent to each part."""
        # One row for each table and axis at most, whatever the number of vectors.
        parts = stored(placed.groupBy("bucket").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts")))
        own = F.xxhash64("bucket", F.pmod(F.xxhash64("id"), "parts").cast("int")).alias("part")
        numbers = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("number")
        asking = asked.join(parts, "bucket").select("id", "vector", "bucket", numbers)
        return placed.join(parts, "bucket").select("id", "vector", own, F.lit(False).alias("asks")).unionByName(
            asking.select("id", "vector", F.xxhash64("bucket", "number").alias("part"), F.lit(True).alias("asks")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "part"):
            asks, ids = group["asks"].to_numpy(), group["id"].to_numpy()
            if asks.all() or not asks.any():
                continue
            values = group["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            # Rows with equal keys must not crowd out others: the nearest stands for all.
            order = np.argsort(ids[~asks], kind="stable")
            others = values[~asks][order]
            other_ids, starts = np.unique(ids[~asks][order], return_index=True)
            found = []
            for query, own in zip(values[asks], ids[asks]):
                away = np.minimum.reduceat(np.sqrt(((others - query) ** 2).sum(axis=1)), starts)
                away[other_ids == own] = np.inf
                near = np.flatnonzero(away <= np.partition(away, min(count, len(away)) - 1)[min(count, len(away)) - 1])
                near = near[np.lexsort((other_ids[near], away[near]))]
                near = near[np.isfinite(away[near])][:count]
                found.append((np.full(len(near), own), other_ids[near], away[near]))
            yield pa.RecordBatch.from_pydict(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    def nearest(placed: DataFrame, asked: DataFrame) -> DataFrame:
        met = in_parts(placed, asked).repartition("part").sortWithinPartitions("part").mapInArrow(compare, "query_id bigint, vec_id bigint, score double")
        best = met.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
        return ranked.where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")

    found = stored(nearest(placed, asked))
    complete = found.where(F.col("rank") == count).select("query_id")
    short = stored(usable(queries).join(complete, F.col("id") == F.col("query_id"), "left_anti"))
    if short.isEmpty():
        return found
    everything = F.size("vector").cast("bigint").alias("bucket")
    exact = nearest(usable(vectors).select("id", "vector", everything), short.select("id", "vector", everything))
    return found.join(complete, "query_id", "left_semi").unionByName(exact)
