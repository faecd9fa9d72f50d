"""Shared inputs of the plans: valid, once-per-identity events of each topic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from beatlake.functions.payload import Topic, classify
from beatlake.operators.ingest import valid_events
from beatlake.sources.topics import read_topic

# Salt of the pseudonym, run id and run clock used by the plans.
SALT = "test-salt"
RUN_ID = "run-0001"
RUN_CLOCK = dt.datetime(2026, 3, 7, 0, 0, 0, tzinfo=dt.timezone.utc)


def events(spark: SparkSession, folder: str, topic: Topic, columns: list[str] | None = None) -> DataFrame:
    """Valid events of a topic, each (partition, offset) once, as bronze rows.

    Pass the payload ``columns`` a plan uses so the deduplicating shuffle
    moves only those (the broker identity is always kept).
    """
    return valid_events(read_topic(spark, folder, topic), topic, once=True, columns=columns)


def classified(spark: SparkSession, folder: str, topic: Topic) -> DataFrame:
    """Deliveries of a topic with parsed payload and validity flag."""
    return classify(read_topic(spark, folder, topic), topic)
