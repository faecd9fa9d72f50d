"""Merge the many small files of closed days into few, without losing or repeating a row.

A day is first copied into files of the planned size, beside its table, and the copy is entered
in a log. Only then does the copy replace the day. If a run stops in between, the next
one finds the copy in the log and finishes the replacement, so the day is whole again.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlake.sinks.tables import read_or_empty
from beatlake.streaming.ingest import BATCH_COL, DATE_COL

TARGET_BYTES = 128 * 1024 * 1024
STAGED, REPLACED = "staged", "replaced"
_LOG = "day date, copy string, state string"
#: Days that are merged at the same time: a day of few files keeps few cores busy.
DAYS_AT_ONCE = 8
# Days that are merged at the same time take turns at the log.
_LOG_TURN = Lock()


@dataclass(frozen=True)
class DayFiles:
    """Data files of one day: how many, how large, and which."""

    day: dt.date
    names: frozenset[str]
    bytes: int

    def planned(self, target_bytes: int) -> int:
        return max(1, -(-self.bytes // target_bytes))


def _folder(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def _day_path(path: str, day: dt.date) -> str:
    return os.path.join(path, f"{DATE_COL}={day}")


def _files_of(spark: SparkSession, path: str, day: dt.date) -> DayFiles:
    """The data files of one day."""
    files, folder = _folder(spark, _day_path(path, day))
    names, size, listed = set(), 0, files.listFiles(folder, True)
    while listed.hasNext():
        file = listed.next()
        if file.getPath().getName().startswith("part-"):
            names.add(file.getPath().toString())
            size += file.getLen()
    return DayFiles(day, frozenset(names), size)


def day_files(spark: SparkSession, path: str) -> dict[dt.date, DayFiles]:
    """The data files of every day of a table partitioned by day, whatever partitions lie below."""
    files, root = _folder(spark, path)
    names = [status.getPath().getName() for status in files.listStatus(root)]
    days = [dt.date.fromisoformat(n.split("=")[1]) for n in names if n.startswith(f"{DATE_COL}=") and not n.endswith("__HIVE_DEFAULT_PARTITION__")]
    return {day: _files_of(spark, path, day) for day in days}


def _log(spark: SparkSession, path: str, day: dt.date, copy: str, state: str) -> None:
    with _LOG_TURN:
        spark.createDataFrame([(day, copy, state)], _LOG).coalesce(1).write.mode("append").parquet(f"{path}_compactions")


def _replace(spark: SparkSession, path: str, day: dt.date, copy: str) -> None:
    """Put a day's copy in the place of what the table holds of that day."""
    rows = spark.read.parquet(copy)
    partitions = [c for c in (BATCH_COL,) if c in rows.columns]
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partitions).parquet(_day_path(path, day))
    _log(spark, path, day, copy, REPLACED)


def _copied(rows: DataFrame, files: int) -> DataFrame:
    """A day's rows in the planned number of files. Its batches become one, under the number of the last."""
    if BATCH_COL in rows.columns:
        rows = rows.withColumn(BATCH_COL, F.lit(rows.agg(F.max(BATCH_COL)).first()[0]).cast("long"))
    return rows.coalesce(1) if files == 1 else rows.repartition(files)


def _merge_day(spark: SparkSession, path: str, files: DayFiles, planned: int) -> bool:
    """Replace a day by a copy in the planned number of files, unless somebody appended to it meanwhile."""
    copy = f"{path}_compacting/{uuid.uuid4().hex}"
    _copied(spark.read.parquet(_day_path(path, files.day)), planned).write.parquet(copy)
    unchanged = _files_of(spark, path, files.day) == files
    if unchanged:
        _log(spark, path, files.day, copy, STAGED)
        _replace(spark, path, files.day, copy)
    system, folder = _folder(spark, copy)
    system.delete(folder, True)
    return unchanged


def compact_days(
    spark: SparkSession, path: str, *, before: dt.date, unread: frozenset[dt.date] = frozenset(), target_bytes: int = TARGET_BYTES
) -> list[dt.date]:
    """Merge the files of the days before a date; returns the days that were rewritten.

    A day whose data fits in ``target_bytes`` gets one file, others get files of about that size. Days that have no more
    files than that aren't touched, nor are ``unread`` days, whose micro-batches are still to be read one by one. A day to which
    somebody appends while it is copied is left for the next run.
    """
    states = read_or_empty(spark, f"{path}_compactions", spark.createDataFrame([], _LOG).schema)
    started = states.groupBy("day", "copy").agg(F.count_if(F.col("state") == REPLACED).alias("done")).where("done = 0").collect()
    for entry in started:
        _replace(spark, path, entry["day"], entry["copy"])
    closed = [files for day, files in sorted(day_files(spark, path).items()) if day < before and day not in unread]
    crowded = [files for files in closed if len(files.names) > files.planned(target_bytes)]
    with ThreadPoolExecutor(DAYS_AT_ONCE) as pool:
        merged = list(pool.map(lambda files: _merge_day(spark, path, files, files.planned(target_bytes)), crowded))
    return [entry["day"] for entry in started] + [files.day for files, done in zip(crowded, merged) if done]
