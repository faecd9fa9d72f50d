"""Bronze ingest: split deliveries into typed bronze rows and dead letters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatlake.functions.payload import Topic, classify, raw_text

DEAD_LETTER_COLUMNS = ("topic", "kafka_partition", "kafka_offset", "ingested_at", "raw_value")


def bronze_rows(
    classified: DataFrame, topic: Topic, extra: tuple[tuple[str, T.DataType], ...] = ()
) -> DataFrame:
    """Valid deliveries as bronze rows: payload fields by name plus broker identity."""
    payload = F.col("_payload")
    cols = []
    for name in topic.bronze_columns:
        if name in ("kafka_partition", "kafka_offset", "ingested_at"):
            cols.append(F.col(name))
        else:
            cols.append(payload.getField(name).alias(name))
    cols += [payload.getField(n).alias(n) for n, _ in extra]
    return classified.where(F.col("_valid")).select(*cols)


def dead_letters(classified: DataFrame, topic: Topic) -> DataFrame:
    """Invalid deliveries with their raw text, one row per delivery."""
    return classified.where(~F.col("_valid")).select(
        F.lit(topic.name).alias("topic"),
        "kafka_partition",
        "kafka_offset",
        "ingested_at",
        raw_text(F.col("value")).alias("raw_value"),
    )


def valid_events(
    envelope: DataFrame, topic: Topic, *, once: bool = True, columns: list[str] | None = None
) -> DataFrame:
    """Bronze rows of a topic's deliveries; ``once`` keeps each (partition, offset) once.

    Deliveries are parsed before any shuffle, and only ``columns`` (plus the
    broker identity) are kept, so deduplication moves narrow typed rows
    instead of raw JSON text.  Copies of a record parse to equal rows, so a
    hash ``distinct`` over identity and columns keeps one row per record.
    """
    rows = bronze_rows(classify(envelope, topic), topic)
    if columns is not None:
        keep = list(dict.fromkeys(["kafka_partition", "kafka_offset", *columns]))
        rows = rows.select(*keep)
    return rows.distinct() if once else rows
