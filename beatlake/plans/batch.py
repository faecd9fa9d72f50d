"""Run-log driven plans: a refinement run, a resumed refinement and catch-up runs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from beatlake.functions.clocks import parse_marker_text, utc_literal
from beatlake.functions.payload import CONSUMED, PAGE_VIEWS
from beatlake.jobs.refine import refine_topic
from beatlake.jobs.runlog import RunLog
from beatlake.operators import refine, runlog
from beatlake.operators.ingest import bronze_rows
from beatlake.plans.common import RUN_CLOCK, RUN_ID, SALT, classified, events
from beatlake.plans.monitoring import run_log
from beatlake.sinks.tables import new_run_dir
from beatlake.sources.topics import read_topic

CATCH_UP_STEP = dt.timedelta(minutes=5)


def refine_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """The run-log rows one refinement run of the consumed topics appends.

    The stored run log is copied into a fresh run folder, the refinement job
    runs there against bronze rows of each topic, and the rows it logged are
    read back with their bounds as timestamps.
    """
    run_dir = new_run_dir(spark, "refine")
    log = RunLog(spark, os.path.join(run_dir, "run_history"))
    log.append(run_log(spark, folder))
    for topic in CONSUMED:
        bronze = bronze_rows(classified(spark, folder, topic), topic)
        refine_topic(
            spark, topic, bronze,
            silver_path=os.path.join(run_dir, "silver", topic.name),
            vault_path=os.path.join(run_dir, "silver", "pii_mapping"),
            log=log, salt=SALT, run_id=RUN_ID, as_of=RUN_CLOCK,
        )
    appended = log.read().where((F.col("processed_at") == utc_literal(RUN_CLOCK)) & (F.col("bucket_name") == "bronze"))
    return appended.select(
        "bucket_name", "table_name",
        parse_marker_text(F.col("min_timestamp")).alias("min_timestamp"),
        parse_marker_text(F.col("max_timestamp")).alias("max_timestamp"),
        "row_count", "status", "error_message", "processed_at",
    )


def resume_refine_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Silver page views of the records that arrived after the logged refinement marker.

    Identities delivered at or before the marker were refined by earlier runs
    and stay out even when delivered again later.
    """
    marker = runlog.resume_marker(run_log(spark, folder), "bronze", PAGE_VIEWS.name)
    after = events(spark, folder, PAGE_VIEWS).where(runlog.between("ingested_at", marker))
    earlier = read_topic(spark, folder, PAGE_VIEWS).where(F.col("timestamp") <= utc_literal(marker))
    before = earlier.select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"))
    fresh = refine.not_yet_refined(after, before)
    return refine.refine(fresh, PAGE_VIEWS, salt=SALT, run_id=RUN_ID, as_of=RUN_CLOCK)


def catch_up_plan(increment: DataFrame, marker: dt.datetime, step: dt.timedelta = CATCH_UP_STEP) -> DataFrame:
    """Split what arrived after ``marker`` into fixed-step runs ``(b(k-1), b(k)]``.

    ``b(k)`` is the marker rounded down to the step plus k steps, so run k
    holds records with ``ceil((t - base) / step) = k``.  One row per
    non-empty run; a run's lower bound is the previous non-empty run's upper
    bound (the marker for the first).  Computed in one aggregation instead of
    one job per run.
    """
    step_us = int(step.total_seconds() * 1_000_000)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    marker_us = (marker - epoch) // dt.timedelta(microseconds=1)
    base_us = marker_us - marker_us % step_us
    run_no = F.ceil((F.unix_micros("ingested_at") - F.lit(base_us)) / F.lit(float(step_us))).cast("long")
    runs = (
        increment.where(runlog.between("ingested_at", marker))
        .groupBy(run_no.alias("run_no"))
        .agg(F.max("ingested_at").alias("max_timestamp"), F.count(F.lit(1)).alias("row_count"))
    )
    prev = F.lag("max_timestamp").over(Window.orderBy("run_no"))
    return runs.select(
        "run_no",
        F.coalesce(prev, utc_literal(marker)).alias("min_timestamp"),
        "max_timestamp",
        "row_count",
    )


def catch_up_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute refinement runs from the logged page-view marker until nothing is left."""
    marker = runlog.resume_marker(run_log(spark, folder), "bronze", PAGE_VIEWS.name)
    return catch_up_plan(events(spark, folder, PAGE_VIEWS, ["ingested_at"]), marker)
