"""Gold 5-minute facts: user activity, platform health and song plays.

Windows are epoch-aligned and half-open, ``[window_start, window_start + 5
minutes)``, on a time column given by the caller (arrival time by default,
event time for the event-time variants).  Aggregations are two-level where a
distinct count is involved: first per (window, user), which combines
map-side, then per window on the much smaller per-user rows.  Pseudonyms are
hashed per group, not per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlake.functions.clocks import utc_date
from beatlake.functions.keys import song_id
from beatlake.functions.privacy import pseudonym

FACT_WINDOW = "5 minutes"

HEALTH_MEASURES = ("active_users", "paid_users", "free_users", "total_listens", "total_page_views", "total_errors")
ACTIVITY_MEASURES = ("songs_played", "listen_duration", "page_views")


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _window(time_col: Column | str, duration: str = FACT_WINDOW) -> Column:
    return F.window(_as_col(time_col), duration).alias("w")


def _bounds() -> list[Column]:
    return [F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")]


def platform_health(
    page_views: DataFrame, time_col: Column | str = "ingested_at", user_col: str = "userId"
) -> DataFrame:
    """Per window: distinct active, paid and free users; listens, page views and errors.

    ``level`` compares exactly (a user may count as both paid and free);
    anonymous rows count in the totals only; null status is no error.
    ``user_col`` is the raw id on bronze rows or the pseudonym on silver rows
    (one pseudonym per id, so the distinct counts agree).
    """
    per_user = (
        page_views.where(_as_col(time_col).isNotNull())
        .groupBy(_window(time_col), F.col(user_col).alias("userId"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("page") == "NextSong").alias("listens"),
            F.count_if(F.col("status") >= 400).alias("errors"),
            F.max(F.col("level") == "paid").alias("is_paid"),
            F.max(F.col("level") == "free").alias("is_free"),
        )
    )
    known = F.col("userId").isNotNull()
    return per_user.groupBy("w").agg(
        F.count("userId").alias("active_users"),
        F.count_if(known & F.coalesce(F.col("is_paid"), F.lit(False))).alias("paid_users"),
        F.count_if(known & F.coalesce(F.col("is_free"), F.lit(False))).alias("free_users"),
        F.sum("listens").alias("total_listens"),
        F.sum("rows").alias("total_page_views"),
        F.sum("errors").alias("total_errors"),
    ).select(*_bounds(), *HEALTH_MEASURES)


#: Sketches of the distinct users per window, which can be combined; their estimates are off by about 2%.
USER_SKETCHES = ("active_sketch", "paid_sketch", "free_sketch")
HEALTH_TOTALS = HEALTH_MEASURES[3:]


def platform_health_sketches(page_views: DataFrame, user_col: str = "userId") -> DataFrame:
    """Per 5-minute arrival window the totals of ``platform_health``, and a mergeable sketch in place of each user count."""

    def sketch(users: Column, name: str) -> Column:
        return F.hll_sketch_agg(users, 12).alias(name)

    user = F.col(user_col)
    return page_views.where("ingested_at IS NOT NULL").groupBy(_window("ingested_at")).agg(
        sketch(user, "active_sketch"),
        sketch(F.when(F.col("level") == "paid", user), "paid_sketch"),
        sketch(F.when(F.col("level") == "free", user), "free_sketch"),
        F.count_if(F.col("page") == "NextSong").alias("total_listens"),
        F.count(F.lit(1)).alias("total_page_views"),
        F.count_if(F.col("status") >= 400).alias("total_errors"),
    ).select(*_bounds(), *USER_SKETCHES, *HEALTH_TOTALS)


def health_by_period(fact: DataFrame) -> DataFrame:
    """Platform health per UTC hour and day from the 5-minute windows alone; a user counts once per period."""
    grains = [F.struct(F.lit(grain).alias("grain"), F.window("window_start", f"1 {grain}").start.alias("period_start")) for grain in ("hour", "day")]
    hours, days = (fact.select(g.alias("period"), *USER_SKETCHES, *HEALTH_TOTALS) for g in grains)
    users = [F.hll_sketch_estimate(F.hll_union_agg(s)).alias(m) for s, m in zip(USER_SKETCHES, HEALTH_MEASURES)]
    totals = [F.sum(t).alias(t) for t in HEALTH_TOTALS]
    return hours.unionByName(days).groupBy("period").agg(*users, *totals).select("period.grain", "period.period_start", *HEALTH_MEASURES)


def user_activity(
    listens: DataFrame,
    page_views: DataFrame,
    salt: str,
    listen_time: Column | str = "ingested_at",
    view_time: Column | str = "ingested_at",
) -> DataFrame:
    """Per window and user: distinct titles heard, seconds listened, page views.

    Anonymous rows of a window form one group (null matches null).  The two
    inputs are unioned and grouped once instead of aggregated separately and
    outer-joined, which saves a shuffle.
    """
    return user_activity_by(listens, page_views, salt, listen_time, view_time)


def user_activity_by(
    listens: DataFrame,
    page_views: DataFrame,
    salt: str | None,
    listen_time: Column | str = "ingested_at",
    view_time: Column | str = "ingested_at",
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """``user_activity`` with additional grouping keys carried by both inputs.

    With ``salt`` the inputs are bronze rows keyed by ``userId`` and the
    pseudonym is computed per group; with ``salt=None`` they are silver rows
    that already carry ``user_pseudo_id``.
    """
    lt, vt = _as_col(listen_time), _as_col(view_time)
    keys = list(extra_keys)
    user = F.col("userId") if salt is not None else F.col("user_pseudo_id").alias("userId")
    heard = listens.where(lt.isNotNull()).select(
        _window(lt), *keys, user, "song", "duration", F.lit(0).alias("is_view")
    )
    viewed = page_views.where(vt.isNotNull()).select(
        _window(vt),
        *keys,
        user,
        F.lit(None).cast("string").alias("song"),
        F.lit(None).cast("double").alias("duration"),
        F.lit(1).alias("is_view"),
    )
    grouped = heard.unionByName(viewed).groupBy("w", *keys, "userId").agg(
        F.count_distinct("song").alias("songs_played"),
        F.coalesce(F.sum("duration"), F.lit(0.0)).alias("listen_duration"),
        F.sum("is_view").cast("long").alias("page_views"),
    )
    return grouped.select(
        *_bounds(),
        *keys,
        (pseudonym(F.col("userId"), salt) if salt is not None else F.col("userId")).alias("user_pseudo_id"),
        F.col("songs_played").cast("long").alias("songs_played"),
        "listen_duration",
        "page_views",
    )


def song_plays(listens: DataFrame, time_col: Column | str = "ingested_at") -> DataFrame:
    """Per window and song key: plays of listens that name both artist and title."""
    t = _as_col(time_col)
    return (
        listens.where(F.col("artist").isNotNull() & F.col("song").isNotNull() & t.isNotNull())
        .groupBy(_window(t), song_id(F.col("artist"), F.col("song")).alias("song_id"))
        .agg(F.count(F.lit(1)).alias("play_count"))
        .select(*_bounds(), "song_id", "play_count")
    )


def sum_by_key(rows: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Add measures of rows with equal keys (null matches null); window_end is carried."""
    return rows.groupBy(*keys).agg(
        F.max("window_end").alias("window_end"), *[F.sum(m).alias(m) for m in measures]
    ).select(keys[0], "window_end", *keys[1:], *measures)


def additive_merge(delta: DataFrame, existing: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Fold a delta into an existing fact by adding measures on equal keys (null matches null).

    Rows of either side whose key is absent on the other side pass through;
    repeated keys on the existing side are all added.  Expressed as a union
    and one grouping, so both sides share one shuffle on the keys.
    """
    cols = list(keys) + ["window_end"] + list(measures)
    aligned = existing.select(*[existing[c].cast(delta.schema[c].dataType).alias(c) for c in cols])
    return sum_by_key(delta.select(*cols).unionByName(aligned), keys, measures)


def health_ratios(health: DataFrame) -> DataFrame:
    """Paid-to-free user ratio (null without free users) and error rate in percent."""
    return health.select(
        "window_start",
        "window_end",
        "paid_users",
        "free_users",
        F.try_divide(F.col("paid_users").cast("double"), F.col("free_users").cast("double")).alias("paid_free_ratio"),
        F.try_divide(F.col("total_errors") * F.lit(100.0), F.col("total_page_views").cast("double")).alias("error_rate"),
    )


def activity_by_plan(activity: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Per UTC date, plan and gender that users had at the time: active users and their activity.

    Of several dimension versions valid at a window, the latest start wins, then the smallest
    level and gender (nulls last). Windows without user or valid version have neither. Rows are added per
    user and window before the join, so one user's windows, and the anonymous ones, stay few.
    """
    keys = ["user_pseudo_id", "window_start"]
    per_window = activity.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in ACTIVITY_MEASURES])
    versions = dim_user.select(F.col("user_pseudo_id").alias("_user"), "level", "gender", "start_date", "end_date").distinct()
    valid = (F.col("start_date") <= F.col("window_start")) & (F.col("end_date").isNull() | (F.col("end_date") > F.col("window_start")))
    preference = F.struct(
        -F.unix_micros("start_date"), F.col("level").isNull(), F.col("level"), F.col("gender").isNull(), F.col("gender")
    )
    described = (
        per_window.join(versions, (F.col("user_pseudo_id") == F.col("_user")) & valid, "left")
        .groupBy(*keys)
        .agg(F.min_by(F.struct("level", "gender"), preference).alias("v"), *[F.first(m).alias(m) for m in ACTIVITY_MEASURES])
    )
    return described.groupBy(
        utc_date(F.col("window_start")).alias("activity_date"), F.col("v.level").alias("level"), F.col("v.gender").alias("gender")
    ).agg(F.count_distinct("user_pseudo_id").alias("active_users"), *[F.sum(m).alias(m) for m in ACTIVITY_MEASURES])


def window_totals(activity: DataFrame, health: DataFrame, plays: DataFrame) -> DataFrame:
    """One row per window that any of the three facts holds; measures of an absent fact are 0."""
    counted = F.count(F.lit(1))
    parts = [
        activity.groupBy("window_start").agg(counted.alias("activity_rows"), *[F.sum(m).alias(m) for m in ACTIVITY_MEASURES]),
        health.select("window_start", "active_users", "paid_users", "free_users", "total_errors"),
        plays.groupBy("window_start").agg(counted.alias("songs"), F.sum("play_count").alias("play_count")),
    ]
    measures = [c for part in parts for c in part.columns[1:]]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.groupBy("window_start").agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])
