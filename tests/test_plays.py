"""Reconciled plays and song transitions against plain Python over the landed topics."""

import collections
import hashlib

from beatlake.plans import facts as fact_plans
from tests import brute
from tests.helpers import expected, rows_of


def test_play_reconciliation(spark, folder):
    seen = {}
    for table in ("listen_topic", "page_view_topic"):
        rows = brute.valid_rows(folder, table)
        seen[table] = {(r["userId"], r["sessionId"], r["ts"]) for r in rows
                       if None not in (r["userId"], r["sessionId"], r["ts"]) and (table == "listen_topic" or r["page"] == "NextSong")}
    hours = collections.defaultdict(lambda: [0, 0, 0, 0])
    for play in seen["listen_topic"] | seen["page_view_topic"]:
        heard, viewed = play in seen["listen_topic"], play in seen["page_view_topic"]
        for i, counted in enumerate((True, heard and viewed, not heard, not viewed)):
            hours[brute.floor_to(brute.from_ms(play[2]), 3600)][i] += counted
    df = fact_plans.play_reconciliation_hourly(spark, folder)
    assert rows_of(df) == expected([dict(zip(df.columns, (hour, *n))) for hour, n in hours.items()], df.columns)


def test_up_next(spark, folder):
    sessions = collections.defaultdict(set)
    for r in brute.valid_rows(folder, "listen_topic"):
        if None not in (r["userId"], r["sessionId"], r["ts"], r["artist"], r["song"]):
            key = hashlib.md5(f"{r['artist']}||{r['song']}".encode()).hexdigest()
            sessions[r["userId"], r["sessionId"]].add((r["ts"], key))
    counts = collections.defaultdict(collections.Counter)
    for plays in map(sorted, sessions.values()):
        for (_, song), (_, after) in zip(plays, plays[1:]):
            if song != after:
                counts[song][after] += 1
    want = []
    for song, after in counts.items():
        for rank, (other, n) in enumerate(sorted(after.items(), key=lambda x: (-x[1], x[0]))[:10], 1):
            want.append({"song_id": song, "rank": rank, "next_song_id": other, "transitions": n, "share_pct": 100.0 * n / after.total()})
    df = fact_plans.up_next_songs(spark, folder)
    assert rows_of(df, list(want[0])) == expected(want, list(want[0]))
    names = df.select("next_song_id", "next_song_name", "next_artist_name").distinct().collect()
    stored = {r.song_id: (r.song_name, r.artist_name) for r in spark.read.parquet(f"{folder}/dim_song_prior.parquet").collect()}
    for r in names:
        name = r.next_song_name, r.next_artist_name
        assert name == stored.get(r.next_song_id, name) and hashlib.md5(f"{name[1]}||{name[0]}".encode()).hexdigest() == r.next_song_id
    assert len(names) == len({r.next_song_id for r in names})
