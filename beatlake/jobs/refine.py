"""Bronze-to-silver refinement job for one topic.

Steps: read the marker of (bronze, topic); fix the increment as bronze rows
that arrived after it and at most at the run clock; keep the latest row per
identity and leave out identities already in silver; refresh the identity vault;
append refined rows to silver partitioned by day of ``_processed_at``; then log
success with bounds and row count.  Any failure is logged and re-raised.  The log is written after the data, so a crash in between makes
the next run repeat the increment, and the silver anti-join keeps that
repeat from adding rows.

``refine_topic`` finds its increment by arrival time in a given bronze frame.
``refine_landings`` takes the micro-batches that have landed since the last run,
however old their records, and reads nothing else of bronze.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatlake.functions.clocks import utc_literal
from beatlake.functions.payload import ALL_TOPICS, Topic
from beatlake.jobs.runlog import RunLog
from beatlake.operators import refine as ops
from beatlake.operators import runlog
from beatlake.operators import vault
from beatlake.sinks.tables import append_partitioned, exists, read_keyed, read_or_empty, upsert_keyed, with_date_partition
from beatlake.streaming.ingest import BATCH_COL, DATE_COL, BronzePaths, bronze_schema, read_batches, read_manifest

BUCKET = "bronze"
SILVER_DATE = "processed_date"

# Topics that are refined at the same time take turns at the vault.
_VAULT_TURN = Lock()


@dataclass(frozen=True)
class RefineRun:
    """What one run did: its bounds, the rows it refined, and how many rows had landed and were late.

    A refined record is late if it isn't newer than all that earlier runs refined.
    """

    lower: dt.datetime
    upper: dt.datetime | None
    rows: int
    landed: int = 0
    late: int = 0


class BatchProgress:
    """Which micro-batch of each topic was refined last."""

    SCHEMA = T.StructType([T.StructField("topic", T.StringType()), T.StructField(BATCH_COL, T.LongType()), T.StructField("refined_at", T.TimestampType())])

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self._turn = spark, path, Lock()

    def last(self, topic: Topic) -> int:
        """The last refined batch; -1 before the first."""
        done = read_or_empty(self.spark, self.path, self.SCHEMA).where(F.col("topic") == topic.name)
        return done.agg(F.coalesce(F.max(BATCH_COL), F.lit(-1))).first()[0]

    def record(self, topic: Topic, batch: int, refined_at: dt.datetime) -> None:
        with self._turn:
            self.spark.createDataFrame([(topic.name, batch, refined_at)], self.SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


def vault_ready(topic: Topic) -> bool:
    """Whether a topic carries every identifying field the vault keeps."""
    return all(topic.has(f) for f in vault.VAULT_FIELDS)


def refresh_vault_table(spark: SparkSession, path: str, fresh: DataFrame) -> None:
    """Bring the users in ``fresh`` up to their newest identity and keep the others.

    The vault is hash-bucketed on ``userId``; only the buckets holding this
    run's users are read, merged and rewritten.
    """
    with _VAULT_TURN:
        upsert_keyed(spark, path, fresh, "userId", vault.STORED_SCHEMA, vault.refresh_vault)


def read_vault(spark: SparkSession, path: str) -> DataFrame:
    """The identity vault without its storage columns."""
    return read_keyed(spark, path, vault.STORED_SCHEMA).drop(vault.ORDER.name)


def remember_identities(spark: SparkSession, increment: DataFrame, topic: Topic, vault_path: str | None, salt: str, as_of: dt.datetime) -> None:
    """Bring the vault up to date with a topic's increment, if the topic identifies its users.

    This comes before the increment is appended to silver: that write makes Spark evaluate a cached
    increment anew, and its rows would then count as already refined.
    """
    if vault_path is not None and vault_ready(topic):
        fresh = vault.identity_vault([vault.identity_candidates(increment, ALL_TOPICS.index(topic))], salt=salt, as_of=as_of, with_order=True)
        refresh_vault_table(spark, vault_path, fresh)


def refine_topic(
    spark: SparkSession,
    topic: Topic,
    bronze: DataFrame,
    *,
    silver_path: str,
    vault_path: str | None,
    log: RunLog,
    salt: str,
    run_id: str,
    as_of: dt.datetime,
) -> RefineRun:
    """Refine one increment of a topic's bronze table into silver and log the run.

    Silver is searched for identities already refined only within the increment's
    range of offsets, so file statistics skip what cannot hold any of them.
    """
    lower = log.marker(BUCKET, topic.name)
    try:
        if not exists(spark, silver_path):
            increment = ops.latest_per_identity(bronze.where(runlog.between("ingested_at", lower, as_of)))
        else:
            silver = spark.read.parquet(silver_path)
            # A slower broker partition may land records after the marker that are stamped before it.
            arrived = ops.beyond_refined(bronze.where(F.col("ingested_at") <= utc_literal(as_of)), silver, runlog.between("ingested_at", lower, as_of))
            lowest, highest = arrived.agg(F.min("kafka_offset"), F.max("kafka_offset")).first()
            same_offsets = silver.where(F.col("kafka_offset").between(lowest, highest))
            increment = ops.not_yet_refined(ops.latest_per_identity(arrived), same_offsets)
        increment = increment.persist()
        upper, n = runlog.increment_stats(increment, "ingested_at")
        if n == 0:
            increment.unpersist()
            return RefineRun(lower, None, 0)
        remember_identities(spark, increment, topic, vault_path, salt, as_of)
        rows = ops.refine(increment, topic, salt=salt, run_id=run_id, as_of=as_of)
        append_partitioned(with_date_partition(rows, "_processed_at", SILVER_DATE), silver_path, [SILVER_DATE])
        increment.unpersist()
        log.record(bucket=BUCKET, table=topic.name, lower=lower, upper=upper, row_count=n,
                   status=runlog.SUCCESS, processed_at=as_of)
        return RefineRun(lower, upper, n)
    except Exception as exc:
        log.record(bucket=BUCKET, table=topic.name, lower=None, upper=None, row_count=0,
                   status=runlog.FAILED, processed_at=as_of, error=str(exc))
        raise


def refine_landings(
    spark: SparkSession,
    topic: Topic,
    paths: BronzePaths,
    *,
    silver_path: str,
    vault_path: str | None,
    log: RunLog,
    progress: BatchProgress,
    salt: str,
    run_id: str,
    as_of: dt.datetime,
) -> RefineRun:
    """Refine the micro-batches of a topic that no earlier run has refined, and log the run.

    Silver is searched for redelivered records only within the offsets that the manifest gives for
    these batches. The batches count as refined only after everything else is written; a run
    repeated after a failure meets its own rows in silver and adds none of them again.
    """
    lower = log.marker(BUCKET, topic.name)
    entries = read_manifest(spark, paths, progress.last(topic)).persist()
    try:
        newest, landed, lowest, highest = entries.agg(F.max(BATCH_COL), F.sum("valid_count"), F.min("first_offset"), F.max("last_offset")).first()
        if newest is None:
            return RefineRun(lower, None, 0)
        if not landed:
            progress.record(topic, newest, as_of)
            return RefineRun(lower, None, 0)
        partitions = entries.where("valid_count > 0").select(DATE_COL, BATCH_COL).distinct().collect()
        increment = ops.latest_per_identity(read_batches(spark, paths, topic, partitions))
        if exists(spark, silver_path):
            silver = spark.read.parquet(silver_path)
            increment = ops.not_yet_refined(increment, silver.where(F.col("kafka_offset").between(lowest, highest)))
        increment = increment.persist()
        remember_identities(spark, increment, topic, vault_path, salt, as_of)
        seen = Observation(f"refine {topic.name}")
        rows = ops.refine(increment, topic, salt=salt, run_id=run_id, as_of=as_of).observe(
            seen, F.count(F.lit(1)).alias("rows"), F.unix_micros(F.max("ingested_at")).alias("upper"),
            F.count_if(F.col("ingested_at") <= utc_literal(log.greatest(BUCKET, topic.name))).alias("late"),
        )
        append_partitioned(with_date_partition(rows, "_processed_at", SILVER_DATE), silver_path, [SILVER_DATE])
        count, upper = seen.get["rows"], seen.get["upper"]
        increment.unpersist()
        reached = max(lower, dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=upper)) if count else lower
        log.record(bucket=BUCKET, table=topic.name, lower=lower, upper=reached, row_count=count, status=runlog.SUCCESS, processed_at=as_of)
        progress.record(topic, newest, as_of)
        return RefineRun(lower, reached, count, landed, seen.get["late"])
    except Exception as exc:
        log.record(bucket=BUCKET, table=topic.name, lower=None, upper=None, row_count=0, status=runlog.FAILED, processed_at=as_of, error=str(exc))
        raise
    finally:
        entries.unpersist()


def silver_schema(spark: SparkSession, topic: Topic) -> T.StructType:
    """Declared columns of a topic's silver table, whether or not it has been written."""
    bronze = spark.createDataFrame([], bronze_schema(topic)).select(*topic.bronze_columns)
    rows = ops.refine(bronze, topic, salt="", run_id="", as_of=runlog.DEFAULT_MARKER)
    return with_date_partition(rows, "_processed_at", SILVER_DATE).schema


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Silver rows, with the day of processing by which they are stored."""
    return spark.read.parquet(path)


