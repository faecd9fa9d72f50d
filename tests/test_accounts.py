"""Account queries against plain-Python recomputation."""

import collections

from beatlake.plans import accounts
from tests import brute
from tests.helpers import expected, rows_of


def test_login_failure_rate_hourly(spark, folder):
    groups = collections.defaultdict(lambda: [0, 0, 0])
    for r in brute.valid_rows(folder, "auth_topic", once=True):
        g = groups[brute.floor_to(r["ingested_at"], 3600)]
        g[0] += 1
        g[1] += r["success"] is False
        g[2] += r["success"] is None
    want = [{"hour_start": h, "attempts": a, "failures": f, "unknown": u, "failure_pct": 100.0 * f / a}
            for h, (a, f, u) in groups.items()]
    df = accounts.login_failure_rate_hourly(spark, folder)
    assert rows_of(df) == expected(want, df.columns)


def test_plan_changes_daily(spark, folder):
    groups = collections.defaultdict(lambda: [0, 0, 0, set()])
    for r in brute.valid_rows(folder, "status_change_topic", once=True):
        if r["ts"] is None:
            continue
        g = groups[brute.from_ms(r["ts"]).date()]
        lvl = (r["level"] or "").strip().lower() if r["level"] is not None else None
        cancelled = r["auth"] == "Cancelled"
        g[0] += (not cancelled) and lvl == "paid"
        g[1] += (not cancelled) and lvl == "free"
        g[2] += cancelled
        if r["userId"] is not None:
            g[3].add(r["userId"])
    want = [{"event_date": d, "upgrades": g[0], "downgrades": g[1], "cancellations": g[2], "users": len(g[3])}
            for d, g in groups.items()]
    df = accounts.plan_changes_daily(spark, folder)
    assert rows_of(df) == expected(want, df.columns)


def test_session_summary(spark, folder):
    groups = {}
    for r in brute.valid_rows(folder, "page_view_topic", once=True):
        if r["sessionId"] is None or r["ts"] is None:
            continue
        g = groups.setdefault((r["userId"], r["sessionId"]), [r["ts"], r["ts"], 0, 0, 0])
        g[0], g[1] = min(g[0], r["ts"]), max(g[1], r["ts"])
        g[2] += 1
        g[3] += r["page"] == "NextSong"
        g[4] += r["status"] is not None and r["status"] >= 400
    want = [{"user_pseudo_id": brute.pseudo(u), "sessionId": s, "session_start": brute.from_ms(g[0]),
             "session_end": brute.from_ms(g[1]), "duration_seconds": (g[1] - g[0]) / 1000.0,
             "page_views": g[2], "songs_started": g[3], "errors": g[4]} for (u, s), g in groups.items()]
    df = accounts.session_summary(spark, folder)
    assert rows_of(df) == expected(want, df.columns)
