"""Dead-letter rates, markers, lateness, intake and KPIs against plain Python."""

import collections
import datetime as dt
import json
import os

import pyarrow.parquet as pq

from beatlake.operators import monitoring as operators
from beatlake.plans import kpis, monitoring
from tests import brute
from tests.helpers import expected, rows_of

TOPICS = {"listen_topic": "listen_events", "page_view_topic": "page_view_events",
          "auth_topic": "auth_events", "status_change_topic": "status_change_events"}


def test_dlq_rate_alert(spark, folder):
    as_of = monitoring.ALERT_CLOCK
    lo = as_of - dt.timedelta(hours=1)
    want = []
    for table in ("listen_topic", "page_view_topic", "auth_topic", "status_change_topic"):
        v = d = 0
        for r in brute.deliveries(folder, table):
            if lo <= r["timestamp"] <= as_of:
                ok = brute.parse(r["value"], brute.TYPES[table]) is not None
                v, d = v + ok, d + (not ok)
        rate = None if v + d == 0 else 100.0 * d / (v + d)
        want.append({"topic": TOPICS[table], "valid_count": v, "dead_count": d, "error_rate": rate,
                     "alert": rate is not None and rate > 20.0})
    df = monitoring.dlq_rate_alert_all_topics(spark, folder)
    assert rows_of(df) == expected(want, df.columns)
    assert rows_of(monitoring.dlq_rate_alert(spark, folder)) == expected(want[:2], df.columns)


def test_batch_resume_markers(spark, folder):
    rows = pq.read_table(os.path.join(folder, "run_history.parquet")).to_pylist()
    pairs = {(r["bucket_name"], r["table_name"]) for r in rows}
    want = []
    for b, t in pairs:
        ok = [r for r in rows if (r["bucket_name"], r["table_name"]) == (b, t) and r["status"] == "SUCCESS"]
        if not ok:
            want.append({"bucket_name": b, "table_name": t, "marker": dt.datetime(1900, 2, 3, tzinfo=dt.timezone.utc),
                         "marker_logged_at": None})
            continue
        best = max(ok, key=lambda r: (r["processed_at"], r["max_timestamp"]))
        text = best["max_timestamp"]
        marker = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
        want.append({"bucket_name": b, "table_name": t, "marker": marker, "marker_logged_at": best["processed_at"]})
    df = monitoring.batch_resume_markers(spark, folder)
    assert rows_of(df) == expected(want, df.columns)


def test_late_event_share(spark, folder):
    groups = collections.defaultdict(lambda: [0, 0, 0])
    for table, name in TOPICS.items():
        for r in brute.valid_rows(folder, table, once=True):
            if r["ts"] is None:
                continue
            g = groups[(name, r["ingested_at"].date())]
            ev = brute.from_ms(r["ts"])
            g[0] += 1
            g[1] += (r["ingested_at"] - ev) > dt.timedelta(seconds=60)
            g[2] += r["ingested_at"] < ev
    want = [{"topic": k[0], "arrival_date": k[1], "records": g[0], "late_records": g[1], "early_records": g[2],
             "late_pct": 100.0 * g[1] / g[0]} for k, g in groups.items()]
    df = monitoring.late_event_share(spark, folder)
    assert rows_of(df) == expected(want, df.columns)


def test_ingest_rate(spark, folder):
    groups = collections.defaultdict(lambda: [0, set()])
    for table, name in TOPICS.items():
        for r in brute.deliveries(folder, table):
            g = groups[(name, brute.floor_to(r["timestamp"], 60))]
            g[0] += 1
            g[1].add((r["partition"], r["offset"]))
    want = [{"topic": k[0], "window_start": k[1], "window_end": k[1] + dt.timedelta(minutes=1),
             "deliveries": g[0], "distinct_records": len(g[1])} for k, g in groups.items()]
    df = monitoring.ingest_rate_per_minute(spark, folder)
    assert rows_of(df) == expected(want, df.columns)


def _kpi_fields(folder):
    out = []
    for r in brute.deliveries(folder, "listen_topic"):
        obj = None
        if r["value"] is not None:
            try:
                obj = json.loads(r["value"].decode("utf-8"))
            except (UnicodeDecodeError, ValueError):
                obj = None
        if not isinstance(obj, dict):
            obj = {}

        def text(v):
            return None if v is None else (v if isinstance(v, str) else json.dumps(v, separators=(",", ":")))

        dur = obj.get("duration")
        try:
            dur = None if dur is None or isinstance(dur, bool) else float(dur)
        except (TypeError, ValueError):
            dur = None
        lvl = obj.get("level")
        ts = obj.get("ts")
        event = brute.from_ms(ts) if type(ts) is int and -(2**63) <= ts < 2**63 else None
        out.append({"event": event, "t": r["timestamp"], "userId": text(obj.get("userId")), "song": text(obj.get("song")),
                    "duration": dur, "level": text(lvl).strip().lower() if lvl is not None else None})
    return out


def _sliding(fields, clock="t"):
    groups = collections.defaultdict(list)
    for f in fields:
        if f[clock] is None:
            continue
        last = brute.floor_to(f[clock], 30)
        for k in range(10):
            groups[last - dt.timedelta(seconds=30 * k)].append(f)
    out = []
    for ws, fs in groups.items():
        durs = [f["duration"] for f in fs if f["duration"] is not None]
        out.append({"window_start": ws, "window_end": ws + dt.timedelta(minutes=5),
                    "active_user": len({f["userId"] for f in fs if f["userId"] is not None}),
                    "avg_duration": sum(durs) / len(durs) if durs else None,
                    "paid_users_ratio": 100.0 * sum(f["level"] == "paid" for f in fs) / len(fs),
                    "total_songs": len({f["song"] for f in fs if f["song"] is not None})})
    return out


def test_sliding_kpis_exact_and_latest(spark, folder):
    want = _sliding(_kpi_fields(folder))
    df = kpis.sliding_kpis_exact(spark, folder)
    assert rows_of(df) == expected(want, df.columns)
    latest = max(want, key=lambda r: r["window_end"])
    latest = {**latest, "avg_duration": latest["avg_duration"] or 0.0}
    assert rows_of(kpis.latest_kpi_window(spark, folder)) == expected([latest], df.columns)
    done = [r for r in want if r["window_end"] <= kpis.COMPLETE_AS_OF]
    if done:
        best = max(done, key=lambda r: r["window_end"])
        best = {**best, "avg_duration": best["avg_duration"] or 0.0}
        assert rows_of(kpis.latest_complete_kpi_window(spark, folder)) == expected([best], df.columns)


def test_sliding_kpis_event_time(spark, folder):
    want = _sliding(_kpi_fields(folder), clock="event")
    df = kpis.sliding_kpis_event_time(spark, folder)
    assert rows_of(df) == expected(want, df.columns)


def test_consumer_lag_shrinks_with_each_batch(spark):
    envelope = spark.createDataFrame([(0, 3), (0, 9), (1, 4), (2, 7)], "partition int, offset long")
    manifest = spark.createDataFrame([(0, 0, 5), (0, 0, 3), (1, 0, 4), (2, 0, 9), (1, 1, 4)], "_batch_id long, kafka_partition int, last_offset long")
    lag = {(r.batch_id, r.kafka_partition): (r.stored_offset, r.offset_lag) for r in operators.consumer_lag(envelope, manifest, "t").collect()}
    assert lag == {(0, 0): (5, 4), (1, 0): (5, 4), (2, 0): (9, 0), (1, 1): (4, 0)}


def test_consumer_lag_ends_at_zero(spark, folder):
    latest = {}
    for topic, table in (("listen_events", "listen_topic"), ("page_view_events", "page_view_topic")):
        for d in brute.deliveries(folder, table):
            key = topic, d["partition"]
            latest[key] = max(latest.get(key, -1), d["offset"])
    last = {(r.topic, r.kafka_partition): r for r in monitoring.consumer_lag(spark, folder).orderBy("batch_id").collect()}
    assert {key: r.latest_offset for key, r in last.items()} == latest
    assert all(r.offset_lag == 0 for r in last.values())
