"""The incremental batch: gates stop it, otherwise refinement and gold follow."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from beatlake.operators import refine, vault
from beatlake.functions.payload import CONSUMED, LISTENS
from beatlake.jobs.increment import GateFailed, Lake, run_increment, start_ingest
from beatlake.sources.topics import topic_stream
from beatlake.sinks.tables import exists, new_run_dir

UTC = dt.timezone.utc


def _lake(spark, folder):
    lake = Lake(new_run_dir(spark, "test-lake"))
    streams = {t: topic_stream(spark, folder, t) for t in CONSUMED}
    for query in start_ingest(lake, streams, trigger_seconds=None):
        query.awaitTermination()
    return lake


def test_dead_letter_alert_stops_refinement(spark, data_root):
    import os

    lake = _lake(spark, os.path.join(data_root, "sf0.001"))
    with pytest.raises(GateFailed):
        run_increment(spark, lake, salt="test-salt", run_id="r1", as_of=dt.datetime(2026, 3, 5, 12, tzinfo=UTC),
                      alert_threshold=0.0)
    assert not exists(spark, lake.silver(LISTENS))


def test_quality_gate_blocks_gold(spark, data_root):
    import os

    lake = _lake(spark, os.path.join(data_root, "sf0.001"))
    with pytest.raises(GateFailed):
        run_increment(spark, lake, salt="test-salt", run_id="r1", as_of=dt.datetime(2026, 3, 7, tzinfo=UTC),
                      max_null_pct=-1.0)
    assert not exists(spark, lake.gold("fact_top_content_5min"))


def test_blocked_rows_stay_blocked_on_a_rerun(spark, data_root):
    import os

    lake = _lake(spark, os.path.join(data_root, "sf0.001"))
    for run, limits in (("r1", {"max_null_pct": -1.0}), ("r2", {"max_null_pct": -1.0}), ("r3", {"min_rows": 10**9})):
        with pytest.raises(GateFailed):
            run_increment(spark, lake, salt="test-salt", run_id=run, as_of=dt.datetime(2026, 3, 7, tzinfo=UTC), **limits)
    assert not exists(spark, lake.gold("fact_top_content_5min"))


def test_newest_identity_stays_in_the_vault(spark):
    # Made-up people.
    def identity(ts, name):
        rows = [(7, name, "Doe", "12345", 1.0, 2.0, ts, 0, ts)]
        bronze = spark.createDataFrame(rows, "userId long, firstName string, lastName string, zip string, lon double, lat double, ts long, kafka_partition int, kafka_offset long")
        return vault.identity_vault([vault.identity_candidates(bronze, 0)], salt="s", as_of=dt.datetime(2026, 3, 7, tzinfo=UTC), with_order=True)

    for stored, fresh in ((identity(2000, "New"), identity(1000, "Old")), (identity(1000, "Old"), identity(2000, "New"))):
        assert [r.firstName for r in vault.refresh_vault(stored, fresh).collect()] == ["New"]


def test_late_landing_records_are_selected(spark):
    columns = "kafka_partition int, kafka_offset long, recent boolean"
    bronze = spark.createDataFrame([(0, 5, False), (0, 6, False), (0, 2, True), (1, 0, False)], columns)
    silver = spark.createDataFrame([(0, 5)], "kafka_partition int, kafka_offset long")
    found = refine.beyond_refined(bronze, silver, F.col("recent")).collect()
    assert sorted(tuple(r)[:2] for r in found) == [(0, 2), (0, 6), (1, 0)]
