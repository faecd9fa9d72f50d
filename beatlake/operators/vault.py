"""Identity vault: one row per user linking raw identity to its pseudonym."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlake.functions.clocks import utc_literal
from beatlake.functions.privacy import pseudonym

from pyspark.sql import types as T

VAULT_FIELDS = ("userId", "firstName", "lastName", "zip", "lon", "lat")
VAULT_COLUMNS = VAULT_FIELDS + ("user_pseudo_id", "updated_at")

VAULT_SCHEMA = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("zip", T.StringType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)


#: What the stored vault also holds: the place of each identity in the order that picks the newest.
ORDER = T.StructField(
    "_order",
    T.StructType([
        T.StructField("has_ts", T.BooleanType()),
        T.StructField("ts", T.LongType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("topic_rank", T.IntegerType()),
    ]),
)
STORED_SCHEMA = T.StructType(VAULT_SCHEMA.fields + [ORDER])


def identity_candidates(bronze: DataFrame, topic_rank: int) -> DataFrame:
    """Vault candidates of one topic's bronze rows, with the ordering that picks the winner.

    ``topic_rank`` breaks exact ties between topics: the greater rank wins.
    """
    return bronze.where(F.col("userId").isNotNull()).select(
        *VAULT_FIELDS,
        F.struct(
            F.col("ts").isNotNull().alias("has_ts"),
            F.col("ts"),
            F.col("kafka_partition"),
            F.col("kafka_offset"),
            F.lit(topic_rank).alias("topic_rank"),
        ).alias("_order"),
    )


def identity_vault(candidates: Sequence[DataFrame], *, salt: str, as_of: dt.datetime, with_order: bool = False) -> DataFrame:
    """Latest identity per user across topics: greatest ts (null lowest), then partition, offset, topic.

    ``max_by`` reduces each user map-side before the shuffle, so a very active
    user costs one row per input partition, not one per event.
    """
    union = candidates[0]
    for c in candidates[1:]:
        union = union.unionByName(c)
    picked = union.groupBy("userId").agg(
        F.max_by(F.struct(*[F.col(c) for c in VAULT_FIELDS[1:]]), F.col("_order")).alias("v"),
        F.max("_order").cast(ORDER.dataType).alias("_order"),
    )
    return picked.select(
        "userId",
        *[F.col("v").getField(c).alias(c) for c in VAULT_FIELDS[1:]],
        pseudonym(F.col("userId"), salt).alias("user_pseudo_id"),
        utc_literal(as_of).alias("updated_at"),
        *(["_order"] if with_order else []),
    )


def refresh_vault(existing: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """Keep the newest identity of each user, stored or fresh; both carry their order."""
    if existing is None:
        return fresh
    columns = STORED_SCHEMA.fieldNames()
    both = existing.select(*columns).unionByName(fresh.select(*columns))
    newest = both.groupBy("userId").agg(F.max_by(F.struct(*columns[1:]), F.col("_order")).alias("v"))
    return newest.select("userId", "v.*")
