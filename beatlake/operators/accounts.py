"""Account activity: login failures, plan changes and listening sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlake.functions.clocks import epoch_millis, utc_date
from beatlake.functions.privacy import pseudonym


def login_failures(logins: DataFrame, time_col: str = "ingested_at") -> DataFrame:
    """Per UTC hour: login attempts, failed ones (``success`` false), ones without outcome, failure share."""
    return (
        logins.groupBy(F.window(time_col, "1 hour").start.alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("success") == F.lit(False)).alias("failures"),
            F.count_if(F.col("success").isNull()).alias("unknown"),
        )
        .withColumn("failure_pct", F.col("failures") * F.lit(100.0) / F.col("attempts"))
    )


def plan_changes(status_changes: DataFrame) -> DataFrame:
    """Per UTC event date: upgrades, downgrades, cancellations and distinct users changing plan.

    A cancellation has ``auth`` = ``Cancelled``; any other status change moves
    the user to ``level`` (trimmed and lower-cased): ``paid`` is an upgrade,
    ``free`` a downgrade.  Events without ts are left out.
    """
    level = F.lower(F.trim(F.col("level")))
    cancelled = F.coalesce(F.col("auth") == "Cancelled", F.lit(False))
    return (
        status_changes.where(F.col("ts").isNotNull())
        .groupBy(utc_date(epoch_millis(F.col("ts"))).alias("event_date"))
        .agg(
            F.count_if(~cancelled & (level == "paid")).alias("upgrades"),
            F.count_if(~cancelled & (level == "free")).alias("downgrades"),
            F.count_if(cancelled).alias("cancellations"),
            F.count_distinct("userId").alias("users"),
        )
    )


def session_summary(page_views: DataFrame, salt: str) -> DataFrame:
    """Per (user, session): first and last event time, page views, songs started and errors.

    Guests have no user; their sessions are keyed by session id alone (null
    user).  Events without session id or ts are left out.  One grouping,
    combined map-side, so a long session costs one row per input partition.
    """
    sessions = (
        page_views.where(F.col("sessionId").isNotNull() & F.col("ts").isNotNull())
        .groupBy("userId", "sessionId")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count(F.lit(1)).alias("page_views"),
            F.count_if(F.col("page") == "NextSong").alias("songs_started"),
            F.count_if(F.col("status") >= 400).alias("errors"),
        )
    )
    return sessions.select(
        pseudonym(F.col("userId"), salt).alias("user_pseudo_id"),
        "sessionId",
        epoch_millis(F.col("first_ts")).alias("session_start"),
        epoch_millis(F.col("last_ts")).alias("session_end"),
        ((F.col("last_ts") - F.col("first_ts")) / F.lit(1000.0)).alias("duration_seconds"),
        "page_views",
        "songs_started",
        "errors",
    )


#: Account changes that users go through with in two pages: the opening and the confirming one.
FUNNELS = {
    "upgrade": ("Upgrade", "Submit Upgrade"),
    "downgrade": ("Downgrade", "Submit Downgrade"),
    "cancel": ("Cancel", "Cancellation Confirmation"),
}


def account_funnels(page_views: DataFrame) -> DataFrame:
    """Per funnel and UTC date of entry: sessions that open the change and those that confirm it.

    A session (user and session id) enters at its earliest view of the opening page and
    completes with a confirmation at that time or later. All funnels come from one grouping.
    """
    ts, page = F.col("ts"), F.col("page")
    known = F.col("userId").isNotNull() & F.col("sessionId").isNotNull() & epoch_millis(ts).isNotNull()
    pages = [name for steps in FUNNELS.values() for name in steps]
    sessions = page_views.where(known & page.isin(pages)).groupBy("userId", "sessionId").agg(
        *[F.min(F.when(page == opening, ts)).alias(f"{funnel}_opened") for funnel, (opening, _) in FUNNELS.items()],
        *[F.max(F.when(page == confirming, ts)).alias(f"{funnel}_confirmed") for funnel, (_, confirming) in FUNNELS.items()],
    )
    steps = [
        F.struct(F.lit(f).alias("funnel"), F.col(f"{f}_opened").alias("opened"), F.col(f"{f}_confirmed").alias("confirmed"))
        for f in FUNNELS
    ]
    entered = sessions.select(F.inline(F.array(*steps))).where(F.col("opened").isNotNull())
    return (
        entered.groupBy("funnel", utc_date(epoch_millis(F.col("opened"))).alias("entry_date"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("confirmed") >= F.col("opened")).alias("completed"))
        .withColumn("completed_pct", F.lit(100.0) * F.col("completed") / F.col("sessions"))
    )
