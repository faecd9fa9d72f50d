"""Silver refinement: drop redeliveries, convert epochs, mask identity, add lineage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatlake.functions.clocks import epoch_millis, utc_literal
from beatlake.functions.payload import Topic
from beatlake.functions.privacy import DIRECT_IDENTIFIERS, coarsen_coordinate, generalize_zip, pseudonym

PROCESSED_BY = "bronze_to_silver_v1.0"
LINEAGE_COLUMNS = ("_from_bucket", "_processed_by", "_processed_at", "_pipeline_run_id")


def latest_per_identity(bronze: DataFrame) -> DataFrame:
    """Keep the latest-ingested row per (kafka_partition, kafka_offset).

    ``row_number() == 1`` is planned with a partial window group limit before
    the shuffle, so a replayed stretch is cut down map-side.
    """
    w = Window.partitionBy("kafka_partition", "kafka_offset").orderBy(F.col("ingested_at").desc())
    return bronze.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def beyond_refined(bronze: DataFrame, silver: DataFrame, recent: Column) -> DataFrame:
    """Bronze rows that are recent, or past the greatest offset that silver holds of their broker partition."""
    reached = silver.groupBy("kafka_partition").agg(F.max("kafka_offset").alias("_reached"))
    past = F.col("kafka_offset") > F.coalesce("_reached", F.lit(-1))
    return bronze.join(reached, "kafka_partition", "left").where(recent | past).select(*bronze.columns)


def not_yet_refined(increment: DataFrame, silver: DataFrame | None) -> DataFrame:
    """Leave out identities that an earlier run already wrote to silver."""
    if silver is None:
        return increment
    done = silver.select("kafka_partition", "kafka_offset")
    return increment.join(done, ["kafka_partition", "kafka_offset"], "left_anti").select(*increment.columns)


def refine(
    bronze: DataFrame,
    topic: Topic,
    *,
    salt: str,
    run_id: str,
    as_of: dt.datetime,
) -> DataFrame:
    """Silver rows for already-deduplicated bronze rows of one topic.

    Epoch milliseconds become timestamps (milliseconds kept); the user becomes
    a salted SHA-256 pseudonym; ZIP keeps three characters; coordinates are
    rounded to one decimal; direct identifiers are dropped; lineage columns
    record topic, processor, run clock and run id.
    """
    out = []
    for name in bronze.columns:
        if name in DIRECT_IDENTIFIERS:
            continue
        c = F.col(name)
        if name in ("ts", "registration"):
            c = epoch_millis(c)
        elif name == "zip":
            c = generalize_zip(c)
        elif name in ("lon", "lat"):
            c = coarsen_coordinate(c)
        out.append(c.alias(name))
    out += [
        F.lit(topic.name).alias("_from_bucket"),
        F.lit(PROCESSED_BY).alias("_processed_by"),
        utc_literal(as_of).alias("_processed_at"),
        F.lit(run_id).alias("_pipeline_run_id"),
        pseudonym(F.col("userId"), salt).alias("user_pseudo_id"),
    ]
    return bronze.select(*out)
