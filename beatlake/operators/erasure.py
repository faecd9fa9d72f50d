"""Right-to-be-forgotten: find a user's rows in every layer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlake.functions.privacy import pseudonym

# A user id inside raw dead-letter text: the JSON key, the digits, then a non-digit.
DEAD_LETTER_USER_PATTERN = r'"userId":(-?[0-9]+)(?=[^0-9])'

REPORT_COLUMNS = ("user_id", "user_pseudo_id", "bronze_rows", "dead_letter_rows", "silver_rows", "vault_rows")


def requested_users(requests: DataFrame, salt: str) -> DataFrame:
    """Distinct non-null requested user ids with their pseudonyms."""
    ids = requests.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return ids.select("user_id", pseudonym(F.col("user_id"), salt).alias("user_pseudo_id"))


def dead_letter_user_ids(dead: DataFrame) -> Column:
    """Distinct user-id texts named in a dead letter's raw value."""
    return F.array_distinct(F.regexp_extract_all(F.col("raw_value"), F.lit(DEAD_LETTER_USER_PATTERN), F.lit(1)))


def _count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def erasure_report(
    users: DataFrame, bronze: DataFrame, dead: DataFrame, silver: DataFrame, vault: DataFrame
) -> DataFrame:
    """Rows each layer holds for each requested user.

    Every layer is first semi-joined to the requested users, so only their
    rows are grouped; dead letters are matched on the id text found in the
    raw value (an exploded equi-join, not a pattern join).
    """
    ids = users.select("user_id")
    b = _count_by(bronze.join(ids, bronze["userId"] == ids["user_id"], "inner"), "user_id", "bronze_rows")
    named = dead.select(F.explode(dead_letter_user_ids(dead)).alias("id_text"))
    texts = users.select("user_id", F.col("user_id").cast("string").alias("id_text"))
    d = _count_by(named.join(texts, "id_text", "inner"), "user_id", "dead_letter_rows")
    pseudo = users.select("user_id", "user_pseudo_id")
    s = _count_by(silver.join(pseudo, "user_pseudo_id", "inner"), "user_id", "silver_rows")
    v = _count_by(vault.join(ids, vault["userId"] == ids["user_id"], "inner"), "user_id", "vault_rows")
    out = users
    for part in (b, d, s, v):
        out = out.join(part, "user_id", "left")
    return out.select(
        "user_id", "user_pseudo_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in REPORT_COLUMNS[2:]],
    )


def doomed_dead_letters(dead: DataFrame, users: DataFrame) -> DataFrame:
    """Identities (kafka_partition, kafka_offset) of dead letters naming a requested user."""
    named = dead.select("kafka_partition", "kafka_offset", F.explode(dead_letter_user_ids(dead)).alias("id_text"))
    texts = users.select(F.col("user_id").cast("string").alias("id_text"))
    return named.join(texts, "id_text", "left_semi").select("kafka_partition", "kafka_offset").distinct()


def audit(requests: DataFrame, erased: DataFrame, beyond: DataFrame) -> DataFrame:
    """Per request, the rows still held of its user; null counts where the request names none.

    ``erased`` and ``beyond`` are reports over the layers that the erasure cleans, and over
    account topics (as bronze and dead letters) and gold tables (as silver) that it leaves alone.
    """
    left = erased.select("user_id", sum(F.col(c) for c in REPORT_COLUMNS[2:]).alias("erased_layer_rows"))
    outside = beyond.select(
        "user_id", (F.col("bronze_rows") + F.col("dead_letter_rows")).alias("account_rows"), F.col("silver_rows").alias("gold_rows")
    )
    counts = ["erased_layer_rows", "account_rows", "gold_rows"]
    return requests.join(left.join(outside, "user_id"), "user_id", "left").select(
        "request_id", "user_id", "requested_at", "channel", *counts, (sum(F.col(c) for c in counts) == 0).alias("is_free")
    )
