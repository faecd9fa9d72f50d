"""Run-log driven queries against plain-Python recomputation."""

import datetime as dt
import math
import os

import pyarrow.parquet as pq

from beatlake.plans import batch, monitoring
from tests import brute
from tests.helpers import expected, rows_of

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 3, 7, tzinfo=UTC)


def _marker(folder, bucket, table):
    rows = [r for r in pq.read_table(os.path.join(folder, "run_history.parquet")).to_pylist()
            if r["bucket_name"] == bucket and r["table_name"] == table and r["status"] == "SUCCESS"]
    if not rows:
        return dt.datetime(1900, 2, 3, tzinfo=UTC)
    best = max(rows, key=lambda r: (r["processed_at"], r["max_timestamp"]))
    return dt.datetime.fromisoformat(best["max_timestamp"]).replace(tzinfo=UTC)


def test_refine_run_log(spark, folder):
    want = []
    for table, name in (("listen_topic", "listen_events"), ("page_view_topic", "page_view_events")):
        m = _marker(folder, "bronze", name)
        inc = [r for r in brute.valid_rows(folder, table, once=True) if m < r["ingested_at"] <= AS_OF]
        if inc:
            want.append({"bucket_name": "bronze", "table_name": name, "min_timestamp": m,
                         "max_timestamp": max(r["ingested_at"] for r in inc), "row_count": len(inc),
                         "status": "SUCCESS", "error_message": None, "processed_at": AS_OF})
    df = batch.refine_run_log(spark, folder)
    assert rows_of(df) == expected(want, df.columns)


def test_resume_refine_page_views(spark, folder):
    m = _marker(folder, "bronze", "page_view_events")
    rows = brute.valid_rows(folder, "page_view_topic", once=True)
    done = {(r["kafka_partition"], r["kafka_offset"]) for r in rows if r["ingested_at"] <= m}
    want = sorted((r["kafka_partition"], r["kafka_offset"]) for r in rows
                  if r["ingested_at"] > m and (r["kafka_partition"], r["kafka_offset"]) not in done)
    got = sorted((r.kafka_partition, r.kafka_offset) for r in batch.resume_refine_page_views(spark, folder).collect())
    assert got == want


def test_catch_up_runs(spark, folder):
    m = _marker(folder, "bronze", "page_view_events")
    base = brute.floor_to(m, 300)
    runs = {}
    for r in brute.valid_rows(folder, "page_view_topic", once=True):
        t = r["ingested_at"]
        if t > m:
            k = math.ceil((t - base) / dt.timedelta(minutes=5))
            runs.setdefault(k, []).append(t)
    want, prev = [], m
    for k in sorted(runs):
        hi = max(runs[k])
        want.append({"run_no": k, "min_timestamp": prev, "max_timestamp": hi, "row_count": len(runs[k])})
        prev = hi
    df = batch.catch_up_runs(spark, folder)
    assert rows_of(df) == expected(want, df.columns)


def test_refine_backlog(spark, folder):
    want = []
    for table, name in (("listen_topic", "listen_events"), ("page_view_topic", "page_view_events")):
        m = _marker(folder, "bronze", name)
        per = {}
        for d in brute.deliveries(folder, table):
            p = per.setdefault(d["partition"], {"valid": set(), "n": 0, "oldest": None, "latest": -1})
            p["latest"] = max(p["latest"], d["offset"])
            if d["timestamp"] > m:
                p["n"] += 1
                p["oldest"] = d["timestamp"] if p["oldest"] is None else min(p["oldest"], d["timestamp"])
                if brute.parse(d["value"], brute.TYPES[table]) is not None:
                    p["valid"].add(d["offset"])
        for part, p in per.items():
            want.append({"topic": name, "kafka_partition": part, "pending_records": len(p["valid"]),
                         "pending_deliveries": p["n"], "oldest_pending": p["oldest"], "latest_offset": p["latest"]})
    df = monitoring.refine_backlog(spark, folder)
    assert rows_of(df) == expected(want, df.columns)
