"""Partitioned Parquet tables addressed by path.

Tables are partitioned by a UTC date column derived from a time column.
Streaming writes add a batch-id partition and overwrite it dynamically, so a
replayed micro-batch replaces its own output instead of adding a copy.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatlake.functions.clocks import utc_date


def work_dir(spark: SparkSession) -> str:
    """Shared folder for run outputs and checkpoints: the session's ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("spark.checkpoint.dir must name a shared folder for job outputs")
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared work folder."""
    return os.path.join(work_dir(spark), "beatlake-runs", f"{label}-{uuid.uuid4().hex}")


def with_date_partition(df: DataFrame, time_col: str, date_col: str) -> DataFrame:
    """Add the UTC date of ``time_col`` as the partition column ``date_col``."""
    return df.withColumn(date_col, utc_date(F.col(time_col)))


def append_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Append rows to a partitioned table, creating it on first write."""
    df.write.mode("append").partitionBy(*partition_cols).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace exactly the partitions present in ``df``; other partitions stay."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table with a known schema; a table never written reads as empty."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath))


KEY_BUCKET = "key_bucket"


def key_bucket(key: "F.Column", buckets: int) -> "F.Column":
    """Stable hash bucket of a key column (xxHash64 modulo ``buckets``)."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def upsert_keyed(
    spark: SparkSession,
    path: str,
    fresh: DataFrame,
    key: str,
    schema: T.StructType,
    merge,
    buckets: int = 64,
) -> int:
    """Merge ``fresh`` rows into a table hash-bucketed on ``key``, rewriting only touched buckets.

    ``merge(stored, fresh)`` returns the new rows of the touched buckets; it
    must keep every key it receives.  The touched-bucket list is at most
    ``buckets`` long.  The merged rows are checkpointed to the shared
    checkpoint folder before the buckets are overwritten, since they are
    computed from those same files.  Returns the number of rows written.
    """
    tagged = fresh.withColumn(KEY_BUCKET, key_bucket(F.col(key), buckets))
    touched = [r[0] for r in tagged.select(KEY_BUCKET).distinct().collect()]
    if not touched:
        return 0
    stored_schema = T.StructType(schema.fields + [T.StructField(KEY_BUCKET, T.IntegerType())])
    stored = read_or_empty(spark, path, stored_schema).where(F.col(KEY_BUCKET).isin(touched)).drop(KEY_BUCKET)
    merged = merge(stored, fresh).select(*schema.fieldNames())
    merged = merged.withColumn(KEY_BUCKET, key_bucket(F.col(key), buckets)).checkpoint(eager=True)
    overwrite_partitions(merged, path, [KEY_BUCKET])
    return merged.count()


def read_keyed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A hash-bucketed keyed table without its bucket column."""
    stored_schema = T.StructType(schema.fields + [T.StructField(KEY_BUCKET, T.IntegerType())])
    return read_or_empty(spark, path, stored_schema).drop(KEY_BUCKET)


def seed_keyed(path: str, rows: DataFrame, key: str, buckets: int = 64) -> None:
    """Store existing rows of a keyed table in its bucketed layout."""
    overwrite_partitions(rows.withColumn(KEY_BUCKET, key_bucket(F.col(key), buckets)), path, [KEY_BUCKET])
