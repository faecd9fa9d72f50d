"""Run log: where each batch job resumes, and the rows a run appends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlake.functions.clocks import DEFAULT_MARKER, parse_marker_text, utc_literal
from beatlake.sources.tables import RUN_LOG_SCHEMA

SUCCESS = "SUCCESS"
FAILED = "FAILED"


def resume_markers(run_log: DataFrame, default: dt.datetime = DEFAULT_MARKER) -> DataFrame:
    """Per (bucket_name, table_name): the bound of the most recently logged success.

    The latest *logged* success wins even when an earlier one logged a later
    bound; ties on ``processed_at`` go to the greater marker.  Pairs without a
    success resume from ``default``.
    """
    ok = F.col("status") == SUCCESS
    marker = parse_marker_text(F.col("max_timestamp"))
    order = F.when(ok, F.struct(F.col("processed_at"), marker.alias("m")))
    picked = run_log.groupBy("bucket_name", "table_name").agg(
        F.max_by(F.when(ok, F.struct(marker.alias("marker"), F.col("processed_at").alias("logged_at"))), order).alias("v")
    )
    return picked.select(
        "bucket_name",
        "table_name",
        F.when(F.col("v").isNull(), utc_literal(default)).otherwise(F.col("v.marker")).alias("marker"),
        F.col("v.logged_at").alias("marker_logged_at"),
    )


def resume_marker(run_log: DataFrame, bucket: str, table: str, default: dt.datetime = DEFAULT_MARKER) -> dt.datetime:
    """One job's resume marker as a Python value (a one-row summary)."""
    rows = (
        resume_markers(run_log.where((F.col("bucket_name") == bucket) & (F.col("table_name") == table)), default)
        .select(F.unix_micros("marker").alias("us"))
        .collect()
    )
    if not rows or rows[0].us is None:
        return default
    return dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=rows[0].us)


def greatest_bound(run_log: DataFrame, bucket: str, table: str, default: dt.datetime = DEFAULT_MARKER) -> dt.datetime:
    """The greatest upper bound among a job's successful runs (a one-row summary)."""
    runs = run_log.where((F.col("bucket_name") == bucket) & (F.col("table_name") == table) & (F.col("status") == SUCCESS))
    micros = runs.agg(F.unix_micros(F.max(parse_marker_text(F.col("max_timestamp"))))).first()[0]
    return default if micros is None else dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=micros)


def marker_text(value: dt.datetime) -> str:
    """A marker as run-log text, ``yyyy-MM-dd HH:mm:ss.ffffff`` in UTC."""
    return value.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


def run_record(
    spark: SparkSession,
    *,
    bucket: str,
    table: str,
    lower: dt.datetime | None,
    upper: dt.datetime | None,
    row_count: int,
    status: str,
    processed_at: dt.datetime,
    error: str | None = None,
) -> DataFrame:
    """One run-log row, with bounds stored as marker text."""
    row = (
        bucket,
        table,
        marker_text(lower) if lower else "",
        marker_text(upper) if upper else "",
        int(row_count),
        status,
        error,
        processed_at,
    )
    return spark.createDataFrame([row], RUN_LOG_SCHEMA)


def increment_stats(increment: DataFrame, time_col: str) -> tuple[dt.datetime | None, int]:
    """Greatest ``time_col`` and row count of an increment, in one pass (a one-row summary)."""
    r = increment.agg(F.unix_micros(F.max(time_col)).alias("hi"), F.count(F.lit(1)).alias("n")).collect()[0]
    hi = None if r.hi is None else dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=r.hi)
    return hi, int(r.n)


def between(col: str, lower: dt.datetime, upper: dt.datetime | None = None) -> Column:
    """Rows strictly after ``lower`` and, when given, at most ``upper``."""
    cond = F.col(col) > utc_literal(lower)
    if upper is not None:
        cond = cond & (F.col(col) <= utc_literal(upper))
    return cond
