"""Batch forms of the live listening KPIs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from beatlake.functions.payload import LISTENS
from beatlake.operators import kpis
from beatlake.sources.topics import read_topic

# Instant at which the latest complete window is looked up.
COMPLETE_AS_OF = dt.datetime(2026, 3, 5, 12, 0, 0, tzinfo=dt.timezone.utc)


def sliding_kpis_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding 5-minute KPIs by arrival time with exact distinct counts."""
    return kpis.sliding_kpis(kpis.listen_fields(read_topic(spark, folder, LISTENS)), "arrival", exact=True)


def sliding_kpis_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding 5-minute KPIs placed by each event's own ts."""
    fields = kpis.listen_fields(read_topic(spark, folder, LISTENS), with_event_time=True)
    return kpis.sliding_kpis(fields, "event_time", exact=True)


def _one_window(spark: SparkSession, folder: str, as_of: dt.datetime | None) -> DataFrame:
    envelope = read_topic(spark, folder, LISTENS)
    end = kpis.latest_window_end(envelope, as_of)
    if end is None:
        return kpis.zero_missing(kpis.sliding_kpis(kpis.listen_fields(envelope), "arrival").limit(0))
    return kpis.window_at(envelope, end)


def latest_kpi_window(spark: SparkSession, folder: str) -> DataFrame:
    """The youngest sliding window, as the live job publishes it."""
    return _one_window(spark, folder, None)


def latest_complete_kpi_window(spark: SparkSession, folder: str) -> DataFrame:
    """The latest sliding window that had fully elapsed at the lookup instant."""
    return _one_window(spark, folder, COMPLETE_AS_OF)
