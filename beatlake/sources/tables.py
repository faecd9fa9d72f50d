"""Readers for stored lakehouse tables (run log, dimensions, facts, requests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from beatlake.sources.topics import table_path

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("bucket_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("min_timestamp", T.StringType()),
        T.StructField("max_timestamp", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)

DIM_USER_SCHEMA = T.StructType(
    [
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("zip", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("start_date", T.TimestampType()),
        T.StructField("end_date", T.TimestampType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)

DIM_SONG_SCHEMA = T.StructType(
    [
        T.StructField("song_id", T.StringType()),
        T.StructField("song_name", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("song_duration", T.DoubleType()),
    ]
)

_WINDOW = [T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType())]

USER_ACTIVITY_SCHEMA = T.StructType(
    _WINDOW
    + [
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("songs_played", T.LongType()),
        T.StructField("listen_duration", T.DoubleType()),
        T.StructField("page_views", T.LongType()),
    ]
)

PLATFORM_HEALTH_SCHEMA = T.StructType(
    _WINDOW
    + [
        T.StructField(n, T.LongType())
        for n in ("active_users", "paid_users", "free_users", "total_listens", "total_page_views", "total_errors")
    ]
)

HEALTH_SKETCH_SCHEMA = T.StructType(
    _WINDOW
    + [T.StructField(n, T.BinaryType()) for n in ("active_sketch", "paid_sketch", "free_sketch")]
    + [T.StructField(n, T.LongType()) for n in ("total_listens", "total_page_views", "total_errors")]
)

SONG_PLAYS_SCHEMA = T.StructType(
    _WINDOW + [T.StructField("song_id", T.StringType()), T.StructField("play_count", T.LongType())]
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table of the folder, as written."""
    return spark.read.parquet(table_path(folder, name))


def read_widened(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """A stored table cast to ``schema`` (counters widen from int to bigint)."""
    df = read_table(spark, folder, name)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
