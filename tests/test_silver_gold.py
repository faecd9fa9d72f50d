"""Silver refinement, identity vault, dimensions and plan history against plain Python."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from beatlake.plans import silver
from tests import brute
from tests.helpers import expected, rows_of


def test_pseudonym_known_value(spark):
    from pyspark.sql import functions as F
    from beatlake.functions.privacy import pseudonym

    df = spark.createDataFrame([(265,), (None,)], "u long")
    got = [r.p for r in df.select(pseudonym(F.col("u"), "test-salt").alias("p")).collect()]
    assert got == ["46ff0149557eac1fe74c56bc40279d9fad3d1aae668970d3bd569cf4e5613720", None]


def test_zip_and_coordinates(spark):
    from pyspark.sql import functions as F
    from beatlake.functions.privacy import coarsen_coordinate, generalize_zip

    df = spark.createDataFrame([("02896", -71.55, 41.25), ("12", None, None), (None, 0.05, -0.05)], "z string, lon double, lat double")
    got = df.select(generalize_zip(F.col("z")).alias("z"), coarsen_coordinate(F.col("lon")).alias("lon"),
                    coarsen_coordinate(F.col("lat")).alias("lat")).collect()
    assert [tuple(r) for r in got] == [("028**", -71.6, 41.3), ("12**", None, None), (None, 0.1, -0.1)]


@pytest.mark.parametrize("query, table", [
    (silver.refine_listen_silver, "listen_topic"),
    (silver.refine_page_view_silver, "page_view_topic"),
    (silver.account_auth_silver, "auth_topic"),
    (silver.account_status_silver, "status_change_topic"),
])
def test_refined_rows_drop_identifiers(spark, folder, query, table):
    df = query(spark, folder)
    assert not {"userId", "firstName", "lastName"} & set(df.columns)
    want = []
    for r in brute.valid_rows(folder, table, once=True):
        want.append({"kafka_partition": r["kafka_partition"], "kafka_offset": r["kafka_offset"],
                     "user_pseudo_id": brute.pseudo(r["userId"]),
                     "zip": None if r["zip"] is None else r["zip"][:3] + "**",
                     "ts": brute.from_ms(r["ts"]), "registration": brute.from_ms(r["registration"])})
    cols = ["kafka_partition", "kafka_offset", "user_pseudo_id", "zip", "ts", "registration"]
    assert rows_of(df, cols) == expected(want, cols)


def _vault(folder, tables):
    best = {}
    for rank, table in enumerate(tables):
        for r in brute.valid_rows(folder, table, once=True):
            if r["userId"] is None:
                continue
            order = (r["ts"] is not None, r["ts"] or 0, r["kafka_partition"], r["kafka_offset"], rank)
            if r["userId"] not in best or order > best[r["userId"]][0]:
                best[r["userId"]] = (order, r)
    return [{**{c: r[c] for c in ("userId", "firstName", "lastName", "zip", "lon", "lat")},
             "user_pseudo_id": brute.pseudo(uid)} for uid, (_, r) in best.items()]


def test_vaults(spark, folder):
    cols = ["userId", "firstName", "lastName", "zip", "lon", "lat", "user_pseudo_id"]
    df = silver.pii_vault_refresh(spark, folder)
    assert rows_of(df, cols) == expected(_vault(folder, ["page_view_topic", "listen_topic"]), cols)
    df = silver.pii_vault_all_topics(spark, folder)
    want = _vault(folder, ["page_view_topic", "listen_topic", "auth_topic", "status_change_topic"])
    assert rows_of(df, cols) == expected(want, cols)


def _scd2(prior, updates, as_of):
    out = []
    by_user = {}
    for r in prior:
        by_user.setdefault(r["user_pseudo_id"], []).append(dict(r))
    for uid, rows in by_user.items():
        if uid not in updates:
            out += rows
    for uid, u in updates.items():
        rows = by_user.get(uid, [])
        same = [r for r in rows if r["is_current"] and all(r[a] == u[a] for a in ("level", "zip", "gender"))]
        keep = min(same, key=lambda r: r["start_date"]) if same else None
        for r in rows:
            if r["is_current"] and r is not keep:
                r["is_current"], r["end_date"] = False, as_of
            out.append(r)
        if keep is None:
            out.append({"user_pseudo_id": uid, **u, "start_date": as_of, "end_date": None, "is_current": True})
    return out


def _latest_state(folder):
    best = {}
    for r in brute.valid_rows(folder, "listen_topic", once=True):
        if r["userId"] is None:
            continue
        order = (r["ts"] is not None, r["ts"] or 0, r["kafka_partition"], r["kafka_offset"])
        if r["userId"] not in best or order > best[r["userId"]][0]:
            best[r["userId"]] = (order, r)
    return {brute.pseudo(u): {"level": r["level"], "zip": None if r["zip"] is None else r["zip"][:3] + "**",
                              "gender": r["gender"]} for u, (_, r) in best.items()}
