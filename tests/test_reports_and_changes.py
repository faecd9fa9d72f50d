"""Funnels, dead-letter causes, the star-schema report, plan changes and repeated runs against plain recomputation."""

import collections
import datetime as dt
import json
import os

import pyarrow.parquet as pq

from beatlake.functions.payload import ALL_TOPICS, PAGE_VIEWS, classify
from beatlake.operators import dead_letters, facts
from beatlake.plans import accounts, erasure, monitoring
from beatlake.plans import facts as fact_plans
from tests import brute
from tests.helpers import expected, rows_of

DAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
FUNNELS = [("upgrade", "Upgrade", "Submit Upgrade"), ("downgrade", "Downgrade", "Submit Downgrade"),
           ("cancel", "Cancel", "Cancellation Confirmation")]


def stored(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def funnel_rows(views):
    groups = collections.defaultdict(lambda: [0, 0])
    for funnel, opening, confirming in FUNNELS:
        sessions = collections.defaultdict(lambda: ([], []))
        for v in views:
            if None not in (v["userId"], v["sessionId"], v["ts"]) and v["page"] in (opening, confirming):
                sessions[v["userId"], v["sessionId"]][v["page"] == confirming].append(v["ts"])
        for opened, confirmed in sessions.values():
            if opened:
                g = groups[funnel, brute.from_ms(min(opened)).date()]
                g[0] += 1
                g[1] += any(t >= min(opened) for t in confirmed)
    return [{"funnel": f, "entry_date": d, "sessions": n, "completed": c, "completed_pct": 100.0 * c / n} for (f, d), (n, c) in groups.items()]


def test_account_funnels_daily(spark, folder):
    df = accounts.account_funnels_daily(spark, folder)
    assert rows_of(df) == expected(funnel_rows(brute.valid_rows(folder, "page_view_topic", once=True)), df.columns)


def test_funnels_count_a_confirmation_only_after_the_opening(spark):
    rows = [(1, 1, 100, "Upgrade"), (1, 1, 50, "Submit Upgrade"), (2, 1, 100, "Upgrade"), (2, 1, 100, "Submit Upgrade"),
            (2, 1, 300, "Upgrade"), (3, 1, 5, "Submit Upgrade"), (None, 1, 5, "Upgrade"), (4, 1, 2**62, "Cancel")]
    columns = ["userId", "sessionId", "ts", "page"]
    df = accounts.accounts.account_funnels(spark.createDataFrame(rows, columns))
    assert [(r.funnel, r.sessions, r.completed) for r in df.collect()] == [("upgrade", 2, 1)]


def test_causes_of_rejected_values(spark):
    # Values deliberately broken for this test.
    cases = {
        None: [("missing", None)], b"\xff{}": [("not_utf8", None)], b"": [("blank", None)], b" \t\r\n": [("blank", None)],
        b'{"ts": 1': [("malformed", None)], b'{"ts": 1} x': [("malformed", None)], b'{"ts":1}{"ts":2}': [("malformed", None)],
        b"{'ts': 1}": [("malformed", None)], b'1],"x":[2': [("malformed", None)], b"1],[2": [("malformed", None)], b"NaN": [("malformed", None)],
        b'{"ts":1},"x":2': [("malformed", None)], b"42": [("not_object", None)], b" [1] ": [("not_object", None)],
        b"null": [("not_object", None)], b'"{}"': [("not_object", None)],
        b'{"ts": "soon", "itemInSession": 3000000000, "city": null, "other": []}': [("bad_field", "ts"), ("bad_field", "itemInSession")],
        b'{"city": {"name": "X"}, "userId": 1, "song": "{x"}': [("bad_field", "city")],
    }
    rows = [(0, i, DAY, None if value is None else bytearray(value)) for i, value in enumerate(cases)]
    deliveries = spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, value binary")
    got = dead_letters.causes_by_hour({PAGE_VIEWS: classify(deliveries.union(deliveries), PAGE_VIEWS)})
    want = collections.Counter(pair for pairs in cases.values() for pair in pairs)
    assert {(r.cause, r.field): (r.dead_letters, r.distinct_records) for r in got.collect()} == {k: (2 * n, n) for k, n in want.items()}


def blamed(value, types):
    if value is None:
        return [("missing", None)]
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return [("not_utf8", None)]
    if not text.strip(" \t\r\n"):
        return [("blank", None)]
    try:
        parsed = json.loads(text, parse_constant=brute._reject_constant)
    except ValueError:
        return [("malformed", None)]
    if not isinstance(parsed, dict):
        return [("not_object", None)]
    return [("bad_field", name) for name, kind in types.items() if brute.parse(value, {name: kind}) is None]


def test_dead_letter_causes(spark, folder):
    groups = collections.defaultdict(list)
    for topic in ALL_TOPICS:
        types = brute.TYPES[topic.table]
        for d in brute.deliveries(folder, topic.table):
            if brute.parse(d["value"], types) is None:
                for cause, field in blamed(d["value"], types):
                    groups[topic.name, brute.floor_to(d["timestamp"], 3600), cause, field].append((d["partition"], d["offset"]))
    keys = ["topic", "hour_start", "cause", "field"]
    want = [dict(zip(keys, k)) | {"dead_letters": len(v), "distinct_records": len(set(v))} for k, v in groups.items()]
    df = monitoring.dead_letter_causes(spark, folder)
    assert rows_of(df) == expected(want, df.columns)


def last(value):
    return (value is None, value or "")


def test_activity_by_plan_daily(spark, folder):
    versions = collections.defaultdict(list)
    for v in stored(folder, "dim_user_prior"):
        versions[v["user_pseudo_id"]].append(v)
    groups = collections.defaultdict(lambda: [set(), 0, 0.0, 0])
    for row in stored(folder, "user_activity_prior"):
        at, user = row["window_start"], row["user_pseudo_id"]
        valid = [v for v in versions[user] if user is not None and v["start_date"] <= at and (v["end_date"] is None or v["end_date"] > at)]
        best = min(valid, key=lambda v: (-v["start_date"].timestamp(), last(v["level"]), last(v["gender"])), default={"level": None, "gender": None})
        g = groups[brute.utc(at).date(), best["level"], best["gender"]]
        g[0] |= {user} - {None}
        for i, measure in enumerate(facts.ACTIVITY_MEASURES, start=1):
            g[i] += row[measure]
    want = [{"activity_date": d, "level": lv, "gender": ge, "active_users": len(g[0]), **dict(zip(facts.ACTIVITY_MEASURES, g[1:]))}
            for (d, lv, ge), g in groups.items()]
    df = fact_plans.activity_by_plan_daily(spark, folder)
    assert rows_of(df) == expected(want, df.columns)


def replay(changes, dimension):
    """Apply plan changes one after the other to a list of dimension rows."""
    rows = [dict(r) for r in dimension]
    level = lambda r: None if r["level"] is None else r["level"].strip(" ").lower()
    for e in sorted((e for e in changes if e["ts"] is not None), key=lambda e: (e["ts"], e["kafka_partition"], e["kafka_offset"])):
        if e["userId"] is None or e["auth"] == "Cancelled" or level(e) not in ("free", "paid"):
            continue
        at, user = brute.from_ms(e["ts"]), brute.pseudo(e["userId"])
        current = [r for r in rows if r["user_pseudo_id"] == user and r["is_current"]]
        if any(level(r) == level(e) or brute.utc(r["start_date"]) > at for r in current):
            continue
        for r in current:
            r.update(is_current=False, end_date=at)
        rows.append({"user_pseudo_id": user, "level": level(e), "zip": None if e["zip"] is None else e["zip"][:3] + "**",
                     "gender": e["gender"], "start_date": at, "end_date": None, "is_current": True})
    return rows


def test_facts_after_repeated_runs_equal_one_computation(spark, folder):
    whole = facts.window_totals(fact_plans.user_activity_windows(spark, folder), fact_plans.platform_health_windows(spark, folder),
                                fact_plans.song_plays_windows(spark, folder))
    assert rows_of(fact_plans.gold_facts_repeated_runs(spark, folder)) == rows_of(whole)


def test_erasure_audit(spark, folder):
    gold_users = collections.Counter(r["user_pseudo_id"] for name in ("dim_user_prior", "user_activity_prior") for r in stored(folder, name))
    accounts_of = collections.Counter()
    for table in ("auth_topic", "status_change_topic"):
        for d in brute.deliveries(folder, table):
            event = brute.parse(d["value"], brute.TYPES[table])
            if event is not None:
                accounts_of[event["userId"]] += 1
            elif d["value"] is not None:
                text = d["value"].decode("utf-8", "replace")
                for r in {r["user_id"] for r in stored(folder, "erasure_requests")} - {None}:
                    accounts_of[r] += any(rest and not rest[0].isdigit() for rest in text.split(f'"userId":{r}')[1:])
    want = []
    for r in stored(folder, "erasure_requests"):
        known = r["user_id"] is not None
        account, held = accounts_of[r["user_id"]], gold_users[brute.pseudo(r["user_id"])]
        want.append({**r, "erased_layer_rows": 0 if known else None, "account_rows": account if known else None,
                     "gold_rows": held if known else None, "is_free": account + held == 0 if known else None})
    df = erasure.erasure_audit(spark, folder)
    assert rows_of(df) == expected(want, df.columns)
