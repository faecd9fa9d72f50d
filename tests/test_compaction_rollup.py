"""Compaction of closed days and platform health over longer periods."""

import datetime as dt
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from beatlake.functions.payload import PAGE_VIEWS
from beatlake.jobs import compaction
from beatlake.plans import facts as fact_plans
from beatlake.plans.common import events
from beatlake.sinks.tables import new_run_dir
from beatlake.streaming.ingest import BATCH_COL, DATE_COL
from tests.helpers import rows_of

CLOSED, OPEN = dt.date(2026, 3, 2), dt.date(2026, 3, 3)


def table(spark, partitions, rows=400):
    """A day of many files and one still open, with repeated rows."""
    path = new_run_dir(spark, "test-compact")
    made = spark.range(rows).select((F.col("id") % 90).alias("kafka_offset"), F.when(F.col("id") % 4 == 0, F.lit(OPEN)).otherwise(F.lit(CLOSED)).alias(DATE_COL),
                                    (F.col("id") % 3).alias(BATCH_COL), F.sha2(F.col("id").cast("string"), 512).alias("text"))
    made.select("kafka_offset", "text", *partitions).repartition(5).write.partitionBy(*partitions).parquet(path)
    return path


@pytest.mark.parametrize("partitions", [[DATE_COL], [DATE_COL, BATCH_COL]])
def test_closed_days_get_few_files_and_keep_their_rows(spark, partitions):
    path = table(spark, partitions)
    kept = ["kafka_offset", "text", DATE_COL]
    rows, before = rows_of(spark.read.parquet(path), kept), compaction.day_files(spark, path)
    assert compaction.compact_days(spark, path, before=OPEN, unread=frozenset([CLOSED])) == []
    assert compaction.compact_days(spark, path, before=OPEN) == [CLOSED]
    after = compaction.day_files(spark, path)
    assert len(before[CLOSED].names) > 4 and len(after[CLOSED].names) == 1 and after[OPEN] == before[OPEN]
    assert rows_of(spark.read.parquet(path), kept) == rows
    assert compaction.compact_days(spark, path, before=OPEN) == [] and compaction.day_files(spark, path) == after


def test_large_days_get_files_of_the_planned_size(spark):
    path = table(spark, [DATE_COL], rows=20_000)
    size = compaction.day_files(spark, path)[CLOSED].bytes
    compaction.compact_days(spark, path, before=OPEN, target_bytes=size // 3 + 1)
    assert len(compaction.day_files(spark, path)[CLOSED].names) == 3


def test_closed_days_are_merged_at_the_same_time(spark, monkeypatch):
    path, both, copied = table(spark, [DATE_COL]), Barrier(2, timeout=120), compaction._copied
    rows = rows_of(spark.read.parquet(path))

    def copied_with_another(day, files):
        both.wait()
        return copied(day, files)

    monkeypatch.setattr(compaction, "_copied", copied_with_another)
    assert compaction.compact_days(spark, path, before=dt.date(2026, 3, 4)) == [CLOSED, OPEN]
    assert [len(files.names) for files in compaction.day_files(spark, path).values()] == [1, 1]
    assert rows_of(spark.read.parquet(path)) == rows


def test_a_stopped_replacement_is_finished_by_the_next_run(spark, monkeypatch):
    path = table(spark, [DATE_COL, BATCH_COL])
    rows = rows_of(spark.read.parquet(path), ["kafka_offset", "text"])
    with monkeypatch.context() as stopped:
        def stop(session, table_path, day, copy):
            session.createDataFrame([], "kafka_offset bigint, text string").write.mode("overwrite").parquet(f"{table_path}/{DATE_COL}={day}")
            raise KeyboardInterrupt

        stopped.setattr(compaction, "_replace", stop)
        with pytest.raises(KeyboardInterrupt):
            compaction.compact_days(spark, path, before=OPEN)
    assert compaction.compact_days(spark, path, before=OPEN) == [CLOSED]
    assert rows_of(spark.read.parquet(path), ["kafka_offset", "text"]) == rows


def test_users_count_once_per_period(spark, folder):
    found = {(r.grain, r.period_start): r for r in fact_plans.platform_health_rollup(spark, folder).collect()}
    views = events(spark, folder, PAGE_VIEWS, fact_plans.HEALTH_FIELDS)
    checked = 0
    for grain in ("hour", "day"):
        exact = views.groupBy(F.window("ingested_at", f"1 {grain}").start.alias("start")).agg(
            F.count_distinct("userId").alias("active_users"), F.count_distinct(F.when(F.col("level") == "paid", F.col("userId"))).alias("paid_users"),
            F.count_distinct(F.when(F.col("level") == "free", F.col("userId"))).alias("free_users"), F.count_if(F.col("page") == "NextSong").alias("total_listens"),
            F.count("*").alias("total_page_views"), F.count_if(F.col("status") >= 400).alias("total_errors"))
        for r in exact.collect():
            period = found[grain, r.start]
            assert all(period[c] == r[c] for c in ("total_listens", "total_page_views", "total_errors"))
            assert all(abs(period[c] - r[c]) <= max(1, 0.1 * r[c]) and bool(period[c]) == bool(r[c]) for c in ("active_users", "paid_users", "free_users"))
            checked += 1
    assert checked == len(found)
