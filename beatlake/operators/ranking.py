"""Song rankings and key audits built on the song-play fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatlake.functions.keys import song_id


def rank_songs(plays: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played songs of each window (ties by song_id), ranked from 1.

    The rank filter is planned as a window group limit, applied before the
    shuffle as well as after it, so only k rows per window and input
    partition move.
    """
    w = Window.partitionBy("window_start").orderBy(F.col("play_count").desc(), F.col("song_id").asc())
    return plays.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def name_ranked(ranked: DataFrame, names: DataFrame) -> DataFrame:
    """Ranked songs with song and artist names (song_id, song_name, artist_name)."""
    return ranked.join(names.select("song_id", "song_name", "artist_name"), "song_id", "left").select(
        "window_start", "window_end", F.col("rank").cast("int").alias("rank"), "song_id", "song_name", "artist_name",
        F.col("play_count").cast("long").alias("play_count"),
    )


def top_songs(plays: DataFrame, names: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` songs of each window by plays (ties by song_id), with names."""
    return name_ranked(rank_songs(plays, k), names)


def song_names(dimension: DataFrame, catalog: DataFrame) -> DataFrame:
    """Names from the dimension where it holds the key, else from the catalogue."""
    extra = catalog.join(dimension.select("song_id"), "song_id", "left_anti")
    cols = ["song_id", "song_name", "artist_name"]
    return dimension.select(*cols).unionByName(extra.select(*cols))


def song_key_collisions(listens: DataFrame) -> DataFrame:
    """Distinct (artist, song) pairs whose song key is shared with another pair, with plays."""
    pairs = (
        listens.where(F.col("artist").isNotNull() & F.col("song").isNotNull())
        .groupBy("artist", "song")
        .agg(F.count(F.lit(1)).alias("plays"))
        .withColumn("song_id", song_id(F.col("artist"), F.col("song")))
    )
    shared = pairs.groupBy("song_id").agg(F.count(F.lit(1)).alias("pairs")).where(F.col("pairs") > 1)
    return pairs.join(shared.select("song_id"), "song_id", "left_semi").select(
        "song_id", F.col("artist").alias("artist_name"), F.col("song").alias("song_name"), "plays"
    )


def top_artists_daily(listens: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` artists per UTC event date by plays (ties by artist), with distinct listeners.

    Two levels: per (date, artist, user) first, which combines map-side and
    bounds a hit artist to its listeners, then per (date, artist).  The rank
    filter is planned as a window group limit before and after the shuffle.
    """
    from beatlake.functions.clocks import epoch_millis, utc_date

    per_listener = (
        listens.where(F.col("artist").isNotNull() & F.col("ts").isNotNull())
        .groupBy(utc_date(epoch_millis(F.col("ts"))).alias("event_date"), "artist", "userId")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    per_artist = per_listener.groupBy("event_date", "artist").agg(
        F.sum("plays").cast("long").alias("plays"), F.count("userId").alias("listeners")
    )
    w = Window.partitionBy("event_date").orderBy(F.col("plays").desc(), F.col("artist").asc())
    return (
        per_artist.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("event_date", F.col("rank").cast("int").alias("rank"), F.col("artist").alias("artist_name"),
                "plays", "listeners")
    )
