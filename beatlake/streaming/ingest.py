"""Stream a topic into bronze and dead-letter tables.

Each micro-batch is classified once (persisted), then its valid rows go to
the bronze table and its invalid ones to the dead-letter table, both
partitioned by UTC day of arrival and by batch id.  The batch-id partition is
overwritten dynamically, so when a batch is replayed after a failure (between
the table write and the checkpoint commit) it replaces its own output: no
delivery is lost or repeated.

Last of all, a micro-batch is entered in a manifest with the offsets it holds. Later jobs
read only batches found there, so they neither see half-written ones nor search the table for new rows.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from beatlake.functions.payload import Topic, classify
from beatlake.operators.ingest import bronze_rows, dead_letters
from beatlake.sinks.tables import overwrite_partitions, read_or_empty, with_date_partition

DATE_COL = "ingest_date"
BATCH_COL = "_batch_id"
PARTITIONS = [DATE_COL, BATCH_COL]

#: Tasks over which a micro-batch is dealt out, for each core of the cluster.
TASKS_PER_CORE = 4

DEAD_LETTER_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("raw_value", T.StringType()),
    ]
)


#: What each micro-batch landed, per arrival day and broker partition.
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField(DATE_COL, T.DateType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("first_offset", T.LongType()),
        T.StructField("last_offset", T.LongType()),
        T.StructField("valid_count", T.LongType()),
        T.StructField("dead_count", T.LongType()),
        T.StructField("last_arrival", T.TimestampType()),
        T.StructField(BATCH_COL, T.LongType()),
    ]
)


@dataclass(frozen=True)
class BronzePaths:
    """Where one topic's ingest writes: bronze, dead letters and the stream checkpoint."""

    bronze: str
    dead_letters: str
    checkpoint: str

    @property
    def manifest(self) -> str:
        """Table of the micro-batches that are written completely."""
        return f"{self.bronze}_batches"


def bronze_schema(topic: Topic, extra: tuple[tuple[str, T.DataType], ...] = ()) -> T.StructType:
    """Stored bronze schema: payload and broker columns, then the partition columns."""
    types = dict(topic.fields + extra)
    types.update(
        {"kafka_partition": T.IntegerType(), "kafka_offset": T.LongType(), "ingested_at": T.TimestampType()}
    )
    names = topic.bronze_columns + [n for n, _ in extra]
    fields = [T.StructField(n, types[n]) for n in names]
    return T.StructType(fields + [T.StructField(DATE_COL, T.DateType()), T.StructField(BATCH_COL, T.LongType())])


def write_batch(batch: DataFrame, batch_id: int, topic: Topic, paths: BronzePaths, extra=()) -> None:
    """Route one micro-batch into bronze and dead letters, replacing any earlier attempt.

    Deliveries are dealt out before they are parsed: a file or a broker partition may hold very many.
    Of valid ones the raw value isn't kept, as only dead letters need it.
    """
    tasks = TASKS_PER_CORE * batch.sparkSession.sparkContext.defaultParallelism
    classified = classify(batch.repartition(tasks, "partition", "offset"), topic, extra)
    classified = classified.withColumn("value", F.when(~F.col("_valid"), F.col("value"))).persist()
    try:
        for rows, path in (
            (bronze_rows(classified, topic, extra), paths.bronze),
            (dead_letters(classified, topic), paths.dead_letters),
        ):
            tagged = with_date_partition(rows, "ingested_at", DATE_COL).withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
            overwrite_partitions(tagged, path, PARTITIONS)
        entries = with_date_partition(classified, "ingested_at", DATE_COL).groupBy(DATE_COL, "kafka_partition").agg(
            F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"),
            F.count_if("_valid").alias("valid_count"), F.count_if(~F.col("_valid")).alias("dead_count"), F.max("ingested_at").alias("last_arrival"),
        )
        overwrite_partitions(entries.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).coalesce(1), paths.manifest, [BATCH_COL])
    finally:
        classified.unpersist()


def start_ingest(
    envelopes: DataFrame,
    topic: Topic,
    paths: BronzePaths,
    *,
    trigger_seconds: int | None = 10,
    extra: tuple[tuple[str, T.DataType], ...] = (),
) -> StreamingQuery:
    """Start the checkpointed ingest of one topic stream.

    ``trigger_seconds=None`` drains what is available and stops
    (``availableNow``), which is how a catch-up or a test runs it.
    """
    writer = (
        envelopes.writeStream.queryName(f"bronze_{topic.name}")
        .foreachBatch(lambda df, bid: write_batch(df, bid, topic, paths, extra))
        .option("checkpointLocation", paths.checkpoint)
    )
    if trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def _arrived_since(table: DataFrame, since: dt.datetime | None) -> DataFrame:
    return table if since is None else table.where(F.col(DATE_COL) >= F.lit(since.date()))


def read_bronze(spark: SparkSession, path: str, topic: Topic, extra=(), since: dt.datetime | None = None) -> DataFrame:
    """Bronze rows of a topic in their declared column order, from the day of ``since`` on if given."""
    df = _arrived_since(read_or_empty(spark, path, bronze_schema(topic, extra)), since)
    return df.select(*topic.bronze_columns, *[n for n, _ in extra])


def read_manifest(spark: SparkSession, paths: BronzePaths, after: int = -1) -> DataFrame:
    """What the micro-batches after a given one landed."""
    return read_or_empty(spark, paths.manifest, MANIFEST_SCHEMA).where(F.col(BATCH_COL) > after)


def read_batches(spark: SparkSession, paths: BronzePaths, topic: Topic, batches: Sequence[tuple[dt.date | None, int]]) -> DataFrame:
    """Bronze rows of some (arrival day, micro-batch) partitions; no other folder is even listed."""
    folders = [os.path.join(paths.bronze, f"{DATE_COL}={day or '__HIVE_DEFAULT_PARTITION__'}", f"{BATCH_COL}={batch}") for day, batch in batches]
    rows = spark.read.schema(bronze_schema(topic)).option("basePath", paths.bronze).parquet(*folders)
    return rows.select(*topic.bronze_columns)


def read_dead_letters(spark: SparkSession, path: str, since: dt.datetime | None = None) -> DataFrame:
    """Dead letters of a topic, from the day of ``since`` on if given."""
    schema = T.StructType(DEAD_LETTER_SCHEMA.fields + [T.StructField(DATE_COL, T.DateType()), T.StructField(BATCH_COL, T.LongType())])
    return _arrived_since(read_or_empty(spark, path, schema), since).select(*[f.name for f in DEAD_LETTER_SCHEMA.fields])
