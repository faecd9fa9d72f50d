"""Fact plans: recomputed 5-minute facts, event-time variants and additive merges."""

from __future__ import annotations

import datetime as dt
import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlake.functions.clocks import epoch_millis, utc_literal
from beatlake.functions.keys import song_id
from beatlake.functions.payload import CONSUMED, LISTENS, PAGE_VIEWS, Topic
from beatlake.jobs.gold import read_fact, seed_fact
from beatlake.jobs.increment import Lake, recompute_facts
from beatlake.jobs.refine import refine_topic
from beatlake.jobs.runlog import RunLog, run_together
from beatlake.operators import dimensions, facts, plays, ranking
from beatlake.plans.common import RUN_CLOCK, SALT, events
from beatlake.sinks.tables import new_run_dir
from beatlake.sources.tables import (
    DIM_SONG_SCHEMA,
    DIM_USER_SCHEMA,
    HEALTH_SKETCH_SCHEMA,
    PLATFORM_HEALTH_SCHEMA,
    SONG_PLAYS_SCHEMA,
    USER_ACTIVITY_SCHEMA,
    read_widened,
)
from beatlake.sources.topics import read_topic
from beatlake.streaming.ingest import read_bronze, write_batch


# Payload columns each fact reads (the broker identity is always kept).
HEALTH_FIELDS = ["userId", "level", "page", "status", "ts", "ingested_at"]
LISTEN_FIELDS = ["userId", "song", "duration", "ts", "ingested_at"]
VIEW_FIELDS = ["userId", "ts", "ingested_at"]
SONG_FIELDS = ["artist", "song", "ts", "ingested_at"]


def platform_health_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Platform health per 5-minute arrival window, from the page-view topic alone."""
    return facts.platform_health(events(spark, folder, PAGE_VIEWS, HEALTH_FIELDS))


def platform_health_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Platform health per hour and day, from a stored 5-minute fact whose user counts can be combined."""
    path = os.path.join(new_run_dir(spark, "health-rollup"), "fact_platform_health_sketches_5min")
    seed_fact(path, facts.platform_health_sketches(events(spark, folder, PAGE_VIEWS, HEALTH_FIELDS)), HEALTH_SKETCH_SCHEMA)
    return facts.health_by_period(read_fact(spark, path, HEALTH_SKETCH_SCHEMA))


def platform_health_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Platform health per 5-minute window of event time; events without ts are left out."""
    pv = events(spark, folder, PAGE_VIEWS, HEALTH_FIELDS).withColumn("event_time", epoch_millis(F.col("ts")))
    return facts.platform_health(pv, "event_time")


def _time(col: str):
    return epoch_millis(F.col(col))


def user_activity_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user 5-minute activity recomputed from both topics by arrival time."""
    return facts.user_activity(events(spark, folder, LISTENS, LISTEN_FIELDS), events(spark, folder, PAGE_VIEWS, VIEW_FIELDS), SALT)


def user_activity_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user 5-minute activity placed by event time; events without ts are left out."""
    return facts.user_activity(
        events(spark, folder, LISTENS, LISTEN_FIELDS),
        events(spark, folder, PAGE_VIEWS, VIEW_FIELDS),
        SALT,
        _time("ts"),
        _time("ts"),
    )


# Arrival instants at which the additive variant cuts the topics into increments.
SPLIT_CUTS = (
    dt.datetime(2026, 3, 3, 12, 2, tzinfo=dt.timezone.utc),
    dt.datetime(2026, 3, 4, 12, 2, tzinfo=dt.timezone.utc),
)


def user_activity_split_additive(spark: SparkSession, folder: str) -> DataFrame:
    """Activity as repeated additive runs build it: per-increment facts summed per key.

    Each increment is aggregated on its own (an increment tag joins the
    grouping key), then the increments are added, so a song heard on both
    sides of a cut inside one window counts twice.
    """
    listens = events(spark, folder, LISTENS, LISTEN_FIELDS)
    views = events(spark, folder, PAGE_VIEWS, VIEW_FIELDS)
    part = F.lit(0)
    for i, cut in enumerate(SPLIT_CUTS, start=1):
        part = F.when(F.col("ingested_at") >= utc_literal(cut), F.lit(i)).otherwise(part)
    tagged_l = listens.withColumn("_increment", part)
    tagged_v = views.withColumn("_increment", part)
    per_increment = facts.user_activity_by(tagged_l, tagged_v, SALT, extra_keys=["_increment"])
    return facts.sum_by_key(per_increment, ["window_start", "user_pseudo_id"], facts.ACTIVITY_MEASURES)


def song_plays_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per 5-minute arrival window and song key."""
    return facts.song_plays(events(spark, folder, LISTENS, SONG_FIELDS))


def song_plays_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per 5-minute event-time window and song key; listens without ts are left out."""
    return facts.song_plays(events(spark, folder, LISTENS, SONG_FIELDS), _time("ts"))


def fact_user_activity_merge(spark: SparkSession, folder: str) -> DataFrame:
    """This increment's user activity added into the stored fact on equal keys."""
    prior = read_widened(spark, folder, "user_activity_prior", USER_ACTIVITY_SCHEMA)
    return facts.additive_merge(
        user_activity_windows(spark, folder), prior, ["window_start", "user_pseudo_id"], facts.ACTIVITY_MEASURES
    )


def fact_platform_health_merge(spark: SparkSession, folder: str) -> DataFrame:
    """This increment's platform health added into the stored fact per window."""
    prior = read_widened(spark, folder, "platform_health_prior", PLATFORM_HEALTH_SCHEMA)
    return facts.additive_merge(
        platform_health_windows(spark, folder), prior, ["window_start"], facts.HEALTH_MEASURES
    )


def fact_top_content_merge(spark: SparkSession, folder: str) -> DataFrame:
    """This increment's song plays added into the stored top-content fact."""
    prior = read_widened(spark, folder, "song_plays_prior", SONG_PLAYS_SCHEMA)
    return facts.additive_merge(song_plays_windows(spark, folder), prior, ["window_start", "song_id"], ["play_count"])


def health_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Paid-to-free ratio and request error rate per 5-minute arrival window."""
    return facts.health_ratios(platform_health_windows(spark, folder))


def trending_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten songs per 5-minute arrival window, named from the song dimension.

    Songs the dimension lacks are named from their first play; that lookup
    runs only for ranked songs missing from the dimension (a semi-join on
    the short list of ranked keys), not for the whole catalogue.
    """
    listens = events(spark, folder, LISTENS, SONG_FIELDS + ["duration"])
    dim = read_widened(spark, folder, "dim_song_prior", DIM_SONG_SCHEMA)
    ranked = ranking.rank_songs(facts.song_plays(listens), k=10)
    return ranking.name_ranked(ranked, _names(listens, dim, ranked.select("song_id")))


def _names(listens: DataFrame, dim: DataFrame, songs: DataFrame) -> DataFrame:
    """Names of the dimension's songs, and of those ``songs`` that it lacks from their first play."""
    missing = songs.distinct().join(dim.select("song_id"), "song_id", "left_anti")
    keyed = listens.withColumn("song_id", song_id(F.col("artist"), F.col("song")))
    first_plays = dimensions.song_catalog(keyed.join(missing, "song_id", "left_semi").drop("song_id"))
    return ranking.song_names(dim, first_plays)


def up_next_songs(spark: SparkSession, folder: str) -> DataFrame:
    """For each song, the ten songs that listeners most often play right after it."""
    listens = events(spark, folder, LISTENS, ["userId", "sessionId", *SONG_FIELDS, "duration"])
    dim = read_widened(spark, folder, "dim_song_prior", DIM_SONG_SCHEMA)
    ranked = plays.rank_next(plays.transitions(listens), k=10)
    names = _names(listens, dim, ranked.select(F.col("next_song_id").alias("song_id")))
    names = names.select(F.col("song_id").alias("next_song_id"), F.col("song_name").alias("next_song_name"), F.col("artist_name").alias("next_artist_name"))
    return ranked.join(names, "next_song_id", "left").select(
        "song_id", F.col("rank").cast("int").alias("rank"), "next_song_id", "next_song_name", "next_artist_name", "transitions", "share_pct")


def play_reconciliation_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per hour that only one of the two topics reports."""
    fields = ["userId", "sessionId", "ts"]
    return plays.reconcile_plays(events(spark, folder, LISTENS, fields), events(spark, folder, PAGE_VIEWS, [*fields, "page"]))


def song_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Artist-title pairs that share a song key with another pair, with their plays."""
    return ranking.song_key_collisions(events(spark, folder, LISTENS, ["artist", "song"]))


def top_artists_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most played artists per UTC event date, with their distinct listeners."""
    return ranking.top_artists_daily(events(spark, folder, LISTENS, ["artist", "userId", "ts"]), k=10)


def activity_by_plan_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily activity by the plan and gender that each user had at the time, from the stored star schema."""
    activity = read_widened(spark, folder, "user_activity_prior", USER_ACTIVITY_SCHEMA)
    return facts.activity_by_plan(activity, read_widened(spark, folder, "dim_user_prior", DIM_USER_SCHEMA))


def gold_facts_repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per window of the three facts after two runs that cut through the same windows.

    Even broker partitions land before the first run and odd ones, often with earlier stamps,
    before the second. The second run is then repeated, which changes nothing.
    """
    lake = Lake(new_run_dir(spark, "repeated-runs"))
    log = RunLog(spark, lake.run_log)
    even = F.col("partition") % 2 == 0
    for run, (landing, delay) in enumerate([(even, 0), (~even, 5), (None, 10)], start=1):
        as_of = RUN_CLOCK + dt.timedelta(minutes=delay)

        def land_and_refine(topic: Topic) -> None:
            paths = lake.ingest_paths(topic)
            if landing is not None:
                write_batch(read_topic(spark, folder, topic).where(landing), run, topic, paths)
            refine_topic(spark, topic, read_bronze(spark, paths.bronze, topic), silver_path=lake.silver(topic), vault_path=None, log=log,
                         salt=SALT, run_id=f"run-{run:04}", as_of=as_of)

        run_together({t.name: partial(land_and_refine, t) for t in CONSUMED})
        recompute_facts(spark, lake, log, as_of)
    stored = {"fact_user_activity_5min": USER_ACTIVITY_SCHEMA, "fact_platform_health_5min": PLATFORM_HEALTH_SCHEMA,
              "fact_top_content_5min": SONG_PLAYS_SCHEMA}
    return facts.window_totals(*[read_fact(spark, lake.gold(name), schema) for name, schema in stored.items()])
