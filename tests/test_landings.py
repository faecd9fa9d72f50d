"""Refinement of landed micro-batches, scheduled attempts, published tables and late stream records, on made-up deliveries."""

import datetime as dt
import glob
import json

import pytest
from pyspark.sql import functions as F

from beatlake.functions.payload import ALL_TOPICS, ENVELOPE_SCHEMA, LISTENS, PAGE_VIEWS, classify
from beatlake.jobs import refine as refine_job
from beatlake.jobs.increment import Lake
from beatlake.jobs.refine import BatchProgress, read_vault, refine_landings
from beatlake.jobs.runlog import RunLog
from beatlake.jobs.schedule import run_schedule
from beatlake.plans import facts as fact_plans
from beatlake.sinks.tables import new_run_dir
from beatlake.sources.topics import table_path
from beatlake.streaming.ingest import  read_batches, read_bronze, read_dead_letters, write_batch

NOON = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


def deliveries(spark, rows):
    """Envelopes from (partition, offset, minutes after noon, payload); a text payload is sent as it is."""
    sent = [(p, o, NOON + dt.timedelta(minutes=m), (v if isinstance(v, str) else json.dumps(v)).encode()) for p, o, m, v in rows]
    return spark.createDataFrame(sent, ENVELOPE_SCHEMA)


def listen(user, minute=0, **more):
    at = NOON + dt.timedelta(minutes=minute)
    return {"userId": user, "ts": int(at.timestamp() * 1000), "song": f"s{user}", "artist": "a", "duration": 10.0, "level": "free",
            "firstName": "F", "lastName": "L", "zip": "12345", "lon": 1.0, "lat": 2.0, **more}


def test_only_unread_batches_are_refined(spark, monkeypatch):
    lake = Lake(new_run_dir(spark, "test-landed"))
    paths, log, progress = lake.ingest_paths(LISTENS), RunLog(spark, lake.run_log), BatchProgress(spark, lake.refined_batches)
    read = []
    monkeypatch.setattr(refine_job, "read_batches", lambda *args: read.append(args[3]) or read_batches(*args))

    def refine(run):
        return refine_landings(spark, LISTENS, paths, silver_path=lake.silver(LISTENS), vault_path=lake.vault, log=log, progress=progress,
                               salt="s", run_id=f"r{run}", as_of=NOON + dt.timedelta(days=run))

    assert refine(0).rows == 0
    write_batch(deliveries(spark, [(0, 5, 60, listen(1)), (0, 6, 61, "{"), (0, 5, 62, listen(1))]), 0, LISTENS, paths)
    first = refine(1)
    assert (first.landed, first.rows, first.late) == (2, 1, 0)
    # An older record of another partition, one of an earlier offset, and a redelivery land later.
    write_batch(deliveries(spark, [(1, 0, -90, listen(2)), (0, 4, 63, listen(3)), (0, 5, 64, listen(1))]), 1, LISTENS, paths)
    write_batch(deliveries(spark, [(0, 7, 70, "null")]), 2, LISTENS, paths)
    second = refine(2)
    assert (second.landed, second.rows, second.late) == (3, 2, 1)
    assert refine(3).rows == 0
    assert [sorted({batch for _, batch in batches}) for batches in read] == [[0], [1]]
    assert spark.read.parquet(lake.silver(LISTENS)).count() == 3 and read_vault(spark, lake.vault).count() == 3


def test_a_run_repeated_after_a_failure_adds_nothing(spark, monkeypatch):
    lake = Lake(new_run_dir(spark, "test-repeat"))
    log, progress = RunLog(spark, lake.run_log), BatchProgress(spark, lake.refined_batches)
    write_batch(deliveries(spark, [(0, 0, 0, listen(1)), (0, 1, 1, listen(2))]), 0, LISTENS, lake.ingest_paths(LISTENS))
    settings = dict(silver_path=lake.silver(LISTENS), vault_path=lake.vault, log=log, progress=progress, salt="s", run_id="r", as_of=NOON)
    with monkeypatch.context() as broken:
        broken.setattr(refine_job, "refresh_vault_table", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refine_landings(spark, LISTENS, lake.ingest_paths(LISTENS), **settings)
    assert log.read().where("status = 'FAILED'").count() == 1
    refine_landings(spark, LISTENS, lake.ingest_paths(LISTENS), **settings)
    assert spark.read.parquet(lake.silver(LISTENS)).count() == 2


def test_blocked_attempts_wait_and_are_made_up_for(spark):
    lake = Lake(new_run_dir(spark, "test-schedule"))
    day = 24 * 60
    # Day 1 has an anonymous page view too many for the quality gate; on day 2 broken logins block the retry as well.
    arrivals = {
        0: {LISTENS: [(0, 0, -5, listen(1))], PAGE_VIEWS: [(0, 0, -5, listen(1, page="NextSong")), (0, 1, -4, {"page": "Home"})]},
        day: {LISTENS: [(0, 1, day - 5, listen(2))], ALL_TOPICS[2]: [(0, 0, day - 1, "broken")]},
        day + 5: {},
        2 * day: {PAGE_VIEWS: [(0, o, 2 * day - 5, listen(3, page="Home")) for o in range(2, 22)]},
    }
    waited = []

    def arrive(clock):
        minute = int((clock - NOON).total_seconds() // 60)
        for topic in ALL_TOPICS:
            write_batch(deliveries(spark, arrivals[minute].get(topic, [])), len(waited), topic, lake.ingest_paths(topic))
        waited.append(minute)

    runs = run_schedule(spark, lake, [NOON + dt.timedelta(days=d) for d in range(3)], wait=arrive, salt="s").collect()
    assert waited == [0, day, day + 5, 2 * day] and len(runs) == 4 * len(ALL_TOPICS)
    found = {(int((r.run_at.replace(tzinfo=dt.timezone.utc) - NOON).total_seconds() // 60), r.topic): (r.blocked, r.refined_records, r.null_pct, r.loaded_records) for r in runs}
    assert found[0, "listen_events"] == (False, 1, 0.0, 0) and found[0, "page_view_events"] == (False, 2, 50.0, 0)
    assert found[day, "listen_events"] == found[day + 5, "auth_events"] == (True, 0, None, 0)
    assert found[2 * day, "listen_events"] == (False, 1, 0.0, 2)
    assert found[2 * day, "page_view_events"] == (False, 20, pytest.approx(100 / 22), 22)
    plays = spark.read.parquet(lake.gold("fact_top_content_5min"))
    assert plays.agg(F.sum("play_count")).first()[0] == 2


def test_a_delivery_is_checked_once_however_many_fields_are_read(spark, capsys):
    classify(deliveries(spark, [(0, 0, 0, listen(1))]), LISTENS).where("_valid").select("_payload.song", "_payload.artist", "_payload.userId").explain()
    assert capsys.readouterr().out.count("isValid()") == 1


def test_one_large_partition_is_parsed_by_many_tasks(spark):
    paths = Lake(new_run_dir(spark, "test-dealt")).ingest_paths(LISTENS)
    write_batch(deliveries(spark, [(0, offset, 0, listen(offset)) for offset in range(200)] + [(0, 200, 0, "{")]).coalesce(1), 0, LISTENS, paths)
    assert len(glob.glob(f"{paths.bronze}/*/*/*.parquet")) > 4
    assert read_bronze(spark, paths.bronze, LISTENS).count() == 200
    assert [r.raw_value for r in read_dead_letters(spark, paths.dead_letters).collect()] == ["{"]


def test_repeated_runs_parse_each_delivery_once(spark, monkeypatch):
    folder, landed = new_run_dir(spark, "test-repeated"), []
    for topic in (LISTENS, PAGE_VIEWS):
        deliveries(spark, [(p, 0, p, listen(p)) for p in range(4)]).write.parquet(table_path(folder, topic.table))
    monkeypatch.setattr(fact_plans, "write_batch", lambda rows, *args: landed.append(rows.count()) or write_batch(rows, *args))
    totals = fact_plans.gold_facts_repeated_runs(spark, folder).collect()
    assert landed == [2, 2, 2, 2]
    assert [(r.active_users, r.play_count) for r in totals] == [(4, 4)]
