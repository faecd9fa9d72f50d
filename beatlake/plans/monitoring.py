"""Monitoring plans: dead-letter rates, lateness, intake rate, markers and backlog."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from beatlake.functions.payload import ALL_TOPICS, CONSUMED, LISTENS, LOGINS, PAGE_VIEWS, STATUS_CHANGES, Topic
from beatlake.operators import dead_letters, monitoring, runlog
from beatlake.plans.bronze import ingest
from beatlake.plans.common import classified, events
from beatlake.sinks.tables import new_run_dir
from beatlake.sources.tables import RUN_LOG_SCHEMA, read_widened
from beatlake.sources.topics import read_topic
from beatlake.streaming.ingest import read_manifest

# Instant the dead-letter alert looks back from.
ALERT_CLOCK = dt.datetime(2026, 3, 5, 12, 0, 0, tzinfo=dt.timezone.utc)
ALERT_THRESHOLD = 20.0


def dlq_rate_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Dead-letter share of the last hour per consumed topic, with the blocking alert."""
    parts = {t.name: classified(spark, folder, t) for t in CONSUMED}
    return monitoring.dlq_rate(parts, as_of=ALERT_CLOCK, hours=1, threshold=ALERT_THRESHOLD)


def dlq_rate_alert_all_topics(spark: SparkSession, folder: str) -> DataFrame:
    """The dead-letter alert over all four topics."""
    parts = {t.name: classified(spark, folder, t) for t in (LISTENS, PAGE_VIEWS, LOGINS, STATUS_CHANGES)}
    return monitoring.dlq_rate(parts, as_of=ALERT_CLOCK, hours=1, threshold=ALERT_THRESHOLD)


def dlq_rate_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly dead-letter rate per consumed topic."""
    parts = {t.name: classified(spark, folder, t) for t in CONSUMED}
    return monitoring.dlq_rate_hourly(parts, threshold=ALERT_THRESHOLD)


def late_event_share(spark: SparkSession, folder: str) -> DataFrame:
    """Late and early valid events per topic and arrival date."""
    return monitoring.late_event_share({t.name: events(spark, folder, t, ["ts", "ingested_at"]) for t in ALL_TOPICS})


def ingest_rate_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries and distinct records per topic and arrival minute."""
    return monitoring.ingest_rate({t.name: read_topic(spark, folder, t) for t in ALL_TOPICS})


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    """The stored run log with its declared schema."""
    return read_widened(spark, folder, "run_history", RUN_LOG_SCHEMA)


def batch_resume_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Where each logged batch job resumes."""
    return runlog.resume_markers(run_log(spark, folder))


def refine_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per consumed topic and partition: deliveries and records after the refinement marker."""
    log = run_log(spark, folder)
    parts = []
    for t in CONSUMED:
        marker = runlog.resume_marker(log, "bronze", t.name)
        parts.append(monitoring.refine_backlog(classified(spark, folder, t), t.name, marker))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def consumer_lag(spark: SparkSession, folder: str, files: dict[Topic, int] | None = None) -> DataFrame:
    """By how many offsets the ingest stream trailed each consumed topic after each of its micro-batches.

    A micro-batch holds so many landed ``files`` of a topic, one by default.
    """
    run_dir = new_run_dir(spark, "lag")
    parts = []
    for topic in CONSUMED:
        paths = ingest(spark, folder, topic, run_dir, {"maxFilesPerTrigger": str((files or {}).get(topic, 1))})
        parts.append(monitoring.consumer_lag(read_topic(spark, folder, topic), read_manifest(spark, paths), topic.name))
    return reduce(DataFrame.union, parts)


def dead_letter_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Why the deliveries of all topics were rejected, per hour, with the fields at fault."""
    return dead_letters.causes_by_hour({t: classified(spark, folder, t) for t in ALL_TOPICS})
