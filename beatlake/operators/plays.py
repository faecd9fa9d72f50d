"""Song plays as listeners made them: whether both topics report them, and what follows what."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatlake.functions.clocks import epoch_millis
from beatlake.functions.keys import song_id

_HOUR_MILLIS = 3_600_000


def reconcile_plays(listens: DataFrame, page_views: DataFrame) -> DataFrame:
    """Per UTC hour of ts, the distinct plays and which topic failed to report them.

    Reports that agree in user, session and ts are one play, so redeliveries and retries change
    nothing. The topics are united and grouped once, which costs one shuffle instead of a join's two.
    """
    play = ["userId", "sessionId", "ts"]
    heard = listens.select(*play, F.lit(True).alias("heard"))
    viewed = page_views.where(F.col("page") == "NextSong").select(*play, F.lit(False).alias("heard"))
    reports = heard.unionByName(viewed).where(F.col("userId").isNotNull() & F.col("sessionId").isNotNull() & epoch_millis(F.col("ts")).isNotNull())
    plays = reports.groupBy(*play).agg(F.max("heard").alias("listened"), F.max(~F.col("heard")).alias("viewed"))
    return plays.groupBy(F.window(epoch_millis(F.col("ts")), "1 hour").start.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("listened") & F.col("viewed")).alias("matched"),
        F.count_if(~F.col("listened")).alias("missing_listens"),
        F.count_if(~F.col("viewed")).alias("missing_page_views"),
    )


def transitions(listens: DataFrame) -> DataFrame:
    """(song_id, next_song_id, transitions): how often one song was played right after another in a session.

    Plays are ordered by ts, then song key. They are put in order hour by hour, and only the first and last play of each hour
    meet those of other hours, so that no task has to hold all plays of an endless session.
    """
    named = F.col("userId").isNotNull() & F.col("sessionId").isNotNull() & F.col("ts").isNotNull() & F.col("artist").isNotNull() & F.col("song").isNotNull()
    plays = listens.where(named).select("userId", "sessionId", "ts", song_id(F.col("artist"), F.col("song")).alias("song_id")).distinct()
    session = ["userId", "sessionId"]
    plays = plays.withColumn("hour", F.floor(F.col("ts") / _HOUR_MILLIS))
    within = plays.select("song_id", F.lead("song_id").over(Window.partitionBy(*session, "hour").orderBy("ts", "song_id")).alias("next_song_id"))
    play = F.struct("ts", "song_id")
    hours = plays.groupBy(*session, "hour").agg(F.min(play).alias("first"), F.max(play).alias("last"))
    across = hours.select(F.col("last.song_id").alias("song_id"), F.lead("first.song_id").over(Window.partitionBy(*session).orderBy("hour")).alias("next_song_id"))
    # A comparison with null leaves out the last play of an hour or session.
    return within.unionByName(across).where("song_id != next_song_id").groupBy("song_id", "next_song_id").agg(F.count(F.lit(1)).alias("transitions"))


def rank_next(counted: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` songs that most often follow each song (ties by key), with their share of all that follow it."""
    best = Window.partitionBy("song_id").orderBy(F.col("transitions").desc(), "next_song_id")
    share = F.col("transitions") * 100.0 / F.sum("transitions").over(Window.partitionBy("song_id"))
    return counted.withColumns({"share_pct": share, "rank": F.row_number().over(best)}).where(F.col("rank") <= k)
