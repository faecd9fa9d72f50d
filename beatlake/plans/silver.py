"""Silver plans: refined topics, the identity vault and the quality gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatlake.functions.payload import ALL_TOPICS, LISTENS, LOGINS, PAGE_VIEWS, STATUS_CHANGES, Topic
from beatlake.operators import monitoring, refine, vault
from beatlake.plans.common import RUN_CLOCK, RUN_ID, SALT, events


def refined(spark: SparkSession, folder: str, topic: Topic) -> DataFrame:
    """Silver rows of one topic: valid events once per identity, masked, with lineage."""
    return refine.refine(events(spark, folder, topic), topic, salt=SALT, run_id=RUN_ID, as_of=RUN_CLOCK)


def refine_listen_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Refined listens."""
    return refined(spark, folder, LISTENS)


def refine_page_view_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Refined page views."""
    return refined(spark, folder, PAGE_VIEWS)


def account_auth_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Refined logins; failed logins have no pseudonym."""
    return refined(spark, folder, LOGINS)


def account_status_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Refined plan changes and cancellations."""
    return refined(spark, folder, STATUS_CHANGES)


def _vault(spark: SparkSession, folder: str, topics: tuple[Topic, ...]) -> DataFrame:
    fields = list(vault.VAULT_FIELDS) + ["ts"]
    candidates = [vault.identity_candidates(events(spark, folder, t, fields), rank) for rank, t in enumerate(topics)]
    return vault.identity_vault(candidates, salt=SALT, as_of=RUN_CLOCK)


def pii_vault_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Identity vault from the two consumed topics (a listen wins an exact tie)."""
    return _vault(spark, folder, (PAGE_VIEWS, LISTENS))


def pii_vault_all_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Identity vault from all four topics (ties: page views, listens, logins, status changes)."""
    return _vault(spark, folder, ALL_TOPICS)


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Row-count and missing-pseudonym checks of the refined consumed topics."""
    silver = {t.name: refined(spark, folder, t) for t in (LISTENS, PAGE_VIEWS)}
    return monitoring.quality_gate(silver, min_rows=1, max_null_pct=10.0)


