"""Operational checks: dead-letter rates, quality gate, lateness, intake rate and backlog."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatlake.functions.clocks import utc_date, utc_literal


def _rate(dead: Column, valid: Column) -> Column:
    return F.try_divide(dead * F.lit(100.0), (valid + dead).cast("double"))


def dlq_rate(
    classified: Mapping[str, DataFrame], *, as_of: dt.datetime, hours: int = 1, threshold: float = 20.0
) -> DataFrame:
    """Per topic, dead-letter share of deliveries with arrival in ``[as_of - hours, as_of]``.

    Every topic gets a row (a global aggregate returns one row even without
    traffic); the alert is raised only when the rate is strictly above the
    threshold.  ``classified`` maps topic name to ``classify`` output.
    """
    hi = utc_literal(as_of)
    lo = utc_literal(as_of - dt.timedelta(hours=hours))
    parts = []
    for name, df in classified.items():
        parts.append(
            df.where((F.col("ingested_at") >= lo) & (F.col("ingested_at") <= hi))
            .agg(F.count_if(F.col("_valid")).alias("valid_count"), F.count_if(~F.col("_valid")).alias("dead_count"))
            .select(F.lit(name).alias("topic"), "valid_count", "dead_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rate = _rate(F.col("dead_count"), F.col("valid_count"))
    return out.select(
        "topic", "valid_count", "dead_count", rate.alias("error_rate"),
        F.coalesce(rate > F.lit(threshold), F.lit(False)).alias("alert"),
    )


def dlq_rate_hourly(classified: Mapping[str, DataFrame], *, threshold: float = 20.0) -> DataFrame:
    """Dead-letter rate per topic and UTC hour of arrival holding a delivery."""
    parts = []
    for name, df in classified.items():
        parts.append(
            df.groupBy(F.window("ingested_at", "1 hour").start.alias("hour_start"))
            .agg(F.count_if(F.col("_valid")).alias("valid_count"), F.count_if(~F.col("_valid")).alias("dead_count"))
            .select(F.lit(name).alias("topic"), "hour_start", "valid_count", "dead_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rate = _rate(F.col("dead_count"), F.col("valid_count"))
    return out.select(
        "topic", "hour_start", "valid_count", "dead_count", rate.alias("error_rate"),
        F.coalesce(rate > F.lit(threshold), F.lit(False)).alias("alert"),
    )


def quality_gate(silver: Mapping[str, DataFrame], *, min_rows: int = 1, max_null_pct: float = 10.0) -> DataFrame:
    """Per refined topic: row count, rows without pseudonym, their share, and whether the topic passes."""
    parts = []
    for name, df in silver.items():
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(F.col("user_pseudo_id").isNull()).alias("null_pseudo_rows"),
            ).select(F.lit(name).alias("topic"), "row_count", "null_pseudo_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    pct = F.try_divide(F.col("null_pseudo_rows") * F.lit(100.0), F.col("row_count").cast("double"))
    passed = (F.col("row_count") >= F.lit(min_rows)) & F.coalesce(pct <= F.lit(max_null_pct), F.lit(False))
    return out.select("topic", "row_count", "null_pseudo_rows", pct.alias("null_pct"), passed.alias("passed"))


def late_event_share(valid: Mapping[str, DataFrame], *, lateness_seconds: int = 60) -> DataFrame:
    """Per topic and UTC arrival date: events arriving more than a minute late, or early."""
    parts = []
    for name, df in valid.items():
        arrival_us = F.unix_micros("ingested_at").cast("double")
        event_us = F.col("ts").cast("double") * F.lit(1000.0)
        parts.append(
            df.where(F.col("ts").isNotNull())
            .groupBy(utc_date(F.col("ingested_at")).alias("arrival_date"))
            .agg(
                F.count(F.lit(1)).alias("records"),
                F.count_if(arrival_us - event_us > F.lit(lateness_seconds * 1e6)).alias("late_records"),
                F.count_if(arrival_us < event_us).alias("early_records"),
            )
            .select(F.lit(name).alias("topic"), "arrival_date", "records", "late_records", "early_records")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("late_pct", F.col("late_records") * F.lit(100.0) / F.col("records"))


def ingest_rate(envelopes: Mapping[str, DataFrame], window: str = "1 minute") -> DataFrame:
    """Deliveries and distinct records per topic and arrival minute.

    Counted in two levels (per record identity, then per minute) so the
    distinct count needs no expand and combines map-side.
    """
    parts = []
    for name, df in envelopes.items():
        per_record = df.groupBy(F.window("timestamp", window).alias("w"), "partition", "offset").agg(
            F.count(F.lit(1)).alias("n")
        )
        parts.append(
            per_record.groupBy("w")
            .agg(F.sum("n").alias("deliveries"), F.count(F.lit(1)).alias("distinct_records"))
            .select(
                F.lit(name).alias("topic"),
                F.col("w.start").alias("window_start"),
                F.col("w.end").alias("window_end"),
                F.col("deliveries").cast("long").alias("deliveries"),
                "distinct_records",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refine_backlog(classified: DataFrame, topic: str, marker: dt.datetime) -> DataFrame:
    """Per broker partition: what arrived after the refinement marker and the latest offset.

    Two-level: per (partition, offset), then per partition, so the distinct
    offset count combines map-side.
    """
    after = F.col("ingested_at") > utc_literal(marker)
    per_record = classified.groupBy("kafka_partition", "kafka_offset").agg(
        F.count_if(after).alias("n_after"),
        F.max(after & F.col("_valid")).alias("valid_after"),
        F.min(F.when(after, F.col("ingested_at"))).alias("first_after"),
    )
    return per_record.groupBy("kafka_partition").agg(
        F.count_if(F.coalesce(F.col("valid_after"), F.lit(False))).alias("pending_records"),
        F.sum("n_after").cast("long").alias("pending_deliveries"),
        F.min("first_after").alias("oldest_pending"),
        F.max("kafka_offset").alias("latest_offset"),
    ).select(F.lit(topic).alias("topic"), "kafka_partition", "pending_records", "pending_deliveries", "oldest_pending", "latest_offset")


def consumer_lag(envelope: DataFrame, manifest: DataFrame, topic: str) -> DataFrame:
    """Per micro-batch and broker partition: by how many offsets the ingest stream trailed the broker after it.

    ``manifest`` lists the micro-batches with the last offset that they hold of each partition. A
    partition's lag is above 0 until its newest record is stored.
    """
    latest = envelope.groupBy(F.col("partition").alias("kafka_partition")).agg(F.max("offset").alias("latest_offset"))
    batches = manifest.groupBy("_batch_id", "kafka_partition").agg(F.max("last_offset").alias("last_offset"))
    so_far = Window.partitionBy("kafka_partition").orderBy("_batch_id")
    reached = batches.withColumn("stored_offset", F.max("last_offset").over(so_far))
    return reached.join(latest, "kafka_partition").select(
        F.lit(topic).alias("topic"),
        "kafka_partition",
        F.col("_batch_id").alias("batch_id"),
        "latest_offset",
        "stored_offset",
        F.greatest(F.lit(0), F.col("latest_offset") - F.col("stored_offset")).alias("offset_lag"),
    )
