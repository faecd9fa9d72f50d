"""Account plans: login failures, plan changes and session summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatlake.functions.payload import LOGINS, PAGE_VIEWS, STATUS_CHANGES
from beatlake.operators import accounts
from beatlake.plans.common import SALT, events


def login_failure_rate_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Login attempts and failures per UTC hour of arrival, from valid logins once per record."""
    return accounts.login_failures(events(spark, folder, LOGINS, ["success", "ingested_at"]))


def plan_changes_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Upgrades, downgrades and cancellations per UTC event date."""
    return accounts.plan_changes(events(spark, folder, STATUS_CHANGES, ["ts", "auth", "level", "userId"]))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per user session from page views: span, page views, songs started, errors."""
    cols = ["userId", "sessionId", "ts", "page", "status"]
    return accounts.session_summary(events(spark, folder, PAGE_VIEWS, cols), SALT)


def account_funnels_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions that open the upgrade, downgrade or cancel page, and how many go through with it."""
    return accounts.account_funnels(events(spark, folder, PAGE_VIEWS, ["userId", "sessionId", "ts", "page"]))
