"""Jobs that write tables: streaming ingest, refinement, erasure, export and live KPIs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from beatlake.functions.payload import LISTENS, PAGE_VIEWS, classify
from beatlake.jobs.erasure import erase_from_table
from beatlake.jobs.refine import refine_topic
from beatlake.jobs.runlog import RunLog
from beatlake.operators.ingest import bronze_rows, dead_letters
from beatlake.plans import batch, silver
from beatlake.sinks.tables import new_run_dir
from beatlake.sources.topics import read_topic
from beatlake.streaming.ingest import  BronzePaths, read_bronze, read_dead_letters, write_batch
from tests.helpers import rows_of

CLOCK = dt.datetime(2026, 3, 7, tzinfo=dt.timezone.utc)


def test_replayed_batch_replaces_itself(spark, folder):
    run_dir = new_run_dir(spark, "test-replay")
    paths = BronzePaths(*(os.path.join(run_dir, p) for p in ("bronze", "dlq", "ckpt")))
    env = read_topic(spark, folder, LISTENS)
    write_batch(env, 0, LISTENS, paths)
    write_batch(env, 0, LISTENS, paths)
    n = bronze_rows(classify(env, LISTENS), LISTENS).count()
    assert read_bronze(spark, paths.bronze, LISTENS).count() == n


def test_refine_job_is_repeatable_and_logs(spark, folder):
    run_dir = new_run_dir(spark, "test-refine")
    log = RunLog(spark, os.path.join(run_dir, "log"))
    bronze = bronze_rows(classify(read_topic(spark, folder, LISTENS), LISTENS), LISTENS)
    kw = dict(silver_path=os.path.join(run_dir, "silver"), vault_path=os.path.join(run_dir, "vault"),
              log=log, salt="test-salt", run_id="run-0001", as_of=CLOCK)
    first = refine_topic(spark, LISTENS, bronze, **kw)
    second = refine_topic(spark, LISTENS, bronze, **kw)
    assert second.rows == 0
    got = spark.read.parquet(kw["silver_path"]).drop("processed_date")
    assert got.count() == first.rows == silver.refine_listen_silver(spark, folder).count()
    assert rows_of(got, ["kafka_partition", "kafka_offset", "user_pseudo_id"]) == rows_of(
        silver.refine_listen_silver(spark, folder), ["kafka_partition", "kafka_offset", "user_pseudo_id"])
    logged = log.read().collect()
    assert [r.status for r in logged] == ["SUCCESS"] and logged[0].row_count == first.rows
    from beatlake.jobs.refine import read_vault

    vault = read_vault(spark, kw["vault_path"])
    assert vault.count() == vault.select("userId").distinct().count()


def test_refine_job_logs_failure(spark, folder):
    run_dir = new_run_dir(spark, "test-refine-fail")
    log = RunLog(spark, os.path.join(run_dir, "log"))
    broken = spark.createDataFrame([(1,)], "kafka_partition int")
    with pytest.raises(Exception):
        refine_topic(spark, LISTENS, broken, silver_path=os.path.join(run_dir, "s"), vault_path=None, log=log,
                     salt="x", run_id="r", as_of=CLOCK)
    rows = log.read().collect()
    assert len(rows) == 1 and rows[0].status == "FAILED" and rows[0].error_message


def test_erasure_from_one_large_partition_is_written_by_many_tasks(spark):
    path = os.path.join(new_run_dir(spark, "test-erase-spread"), "table")
    rows = spark.range(4_000).select(F.col("id").alias("userId"), F.lit(1).alias("day"))
    rows.repartition(4).write.partitionBy("day").parquet(path)
    assert erase_from_table(spark, path, ["day"], spark.range(3).withColumnRenamed("id", "userId"), ["userId"]) == 3
    left = spark.read.parquet(path)
    assert left.count() == 3_997
    assert left.select(F.input_file_name()).distinct().count() == 4


def test_forget_users_report_matches_layers(spark, folder):
    import re

    import pyarrow.parquet as pq
    from beatlake.plans.erasure import forget_users
    from tests import brute

    requested = {r["user_id"] for r in pq.read_table(os.path.join(folder, "erasure_requests.parquet")).to_pylist()
                 if r["user_id"] is not None}
    tables = ("listen_topic", "page_view_topic")
    valid = [v for t in tables for v in brute.valid_rows(folder, t)]
    once = {t: brute.valid_rows(folder, t, once=True) for t in tables}
    dead_texts = [
        d["value"].decode("utf-8", errors="replace") if d["value"] is not None else None
        for t in tables for d in brute.deliveries(folder, t) if brute.parse(d["value"], brute.TYPES[t]) is None
    ]
    pattern = re.compile(r'"userId":(-?[0-9]+)(?=[^0-9])')
    report = {r.user_id: r for r in forget_users(spark, folder).collect()}
    assert set(report) == requested
    for uid, r in report.items():
        assert r.user_pseudo_id == brute.pseudo(uid)
        assert r.bronze_rows == sum(v["userId"] == uid for v in valid)
        assert r.silver_rows == sum(v["userId"] == uid for t in tables for v in once[t])
        assert r.dead_letter_rows == sum(1 for x in dead_texts if x is not None and str(uid) in set(pattern.findall(x)))
        assert r.vault_rows == (1 if r.bronze_rows else 0)


def test_catch_up_runs_cover_everything_after_marker(spark, folder):
    plan = batch.catch_up_runs(spark, folder).orderBy("run_no").collect()
    resumed = batch.resume_refine_page_views(spark, folder).count()
    assert sum(r.row_count for r in plan) >= resumed
    for prev, cur in zip(plan, plan[1:]):
        assert cur.min_timestamp == prev.max_timestamp and cur.run_no > prev.run_no


def test_redelivery_after_marker_is_not_refined_twice(spark):
    """The same identity delivered again in a later increment stays one silver row."""
    run_dir = new_run_dir(spark, "test-redelivery")
    log = RunLog(spark, os.path.join(run_dir, "log"))
    t1 = dt.datetime(2026, 3, 3, 10, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2026, 3, 4, 10, tzinfo=dt.timezone.utc)
    schema = "ts long, userId long, zip string, lon double, lat double, kafka_partition int, kafka_offset long, ingested_at timestamp"
    # A made-up listen, delivered once and then again a day later.
    first = spark.createDataFrame([(1, 7, "12345", 1.0, 2.0, 0, 5, t1)], schema)
    again = spark.createDataFrame([(1, 7, "12345", 1.0, 2.0, 0, 5, t2)], schema)
    kw = dict(silver_path=os.path.join(run_dir, "silver"), vault_path=None, log=log, salt="s", run_id="r")
    refine_topic(spark, LISTENS, first, as_of=t1 + dt.timedelta(hours=1), **kw)
    second = refine_topic(spark, LISTENS, first.unionByName(again), as_of=t2 + dt.timedelta(hours=1), **kw)
    assert second.rows == 0
    assert spark.read.parquet(kw["silver_path"]).count() == 1


def test_forget_users_leaves_no_rows(spark, folder):
    import pyarrow.parquet as pq

    from beatlake.functions.privacy import pseudonym
    from beatlake.jobs.refine import read_vault
    from beatlake.operators.erasure import dead_letter_user_ids
    from beatlake.plans.erasure import forget_users

    run_dir = new_run_dir(spark, "test-forget")
    report = forget_users(spark, folder, run_dir=run_dir).collect()
    ids = [r["user_id"] for r in pq.read_table(os.path.join(folder, "erasure_requests.parquet")).to_pylist()
           if r["user_id"] is not None]
    texts = [str(i) for i in ids]
    for topic in (LISTENS, PAGE_VIEWS):
        bronze = read_bronze(spark, os.path.join(run_dir, "bronze", topic.name), topic)
        assert bronze.where(F.col("userId").isin(ids)).count() == 0
        dead = read_dead_letters(spark, os.path.join(run_dir, "bronze", f"dlq_{topic.name}"))
        named = dead.select(F.explode(dead_letter_user_ids(dead)).alias("t"))
        assert named.where(F.col("t").isin(texts)).count() == 0
        silver_rows = spark.read.parquet(os.path.join(run_dir, "silver", topic.name))
        pseudos = [r.p for r in spark.createDataFrame([(i,) for i in ids], "u long").select(
            pseudonym(F.col("u"), "test-salt").alias("p")).collect()]
        assert silver_rows.where(F.col("user_pseudo_id").isin(pseudos)).count() == 0
    vault = read_vault(spark, os.path.join(run_dir, "silver", "pii_mapping"))
    assert vault.where(F.col("userId").isin(ids)).count() == 0
    before = sum(r.bronze_rows for r in report)
    total_valid = sum(bronze_rows(classify(read_topic(spark, folder, t), t), t).count() for t in (LISTENS, PAGE_VIEWS))
    after = sum(read_bronze(spark, os.path.join(run_dir, "bronze", t.name), t).count() for t in (LISTENS, PAGE_VIEWS))
    assert after == total_valid - before
