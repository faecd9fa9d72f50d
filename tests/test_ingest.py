"""Validity routing, bronze rows and dead letters against a plain-Python parser."""

import pytest
from pyspark.sql import functions as F

from beatlake.functions.clocks import epoch_millis
from beatlake.functions.payload import ALL_TOPICS, ENVELOPE_SCHEMA, LISTENS, PAGE_VIEWS, classify
from beatlake.operators.ingest import bronze_rows, dead_letters, valid_events
from beatlake.sources.topics import read_topic
from tests import brute
from tests.helpers import expected, rows_of


@pytest.mark.parametrize("topic", ALL_TOPICS, ids=lambda t: t.name)
def test_validity_matches_plain_parser(spark, folder, topic):
    got = classify(read_topic(spark, folder, topic), topic).select("value", "_valid").collect()
    for r in got:
        value = bytes(r.value) if r.value is not None else None
        assert (brute.parse(value, brute.TYPES[topic.table]) is not None) == r._valid, value


@pytest.mark.parametrize("topic", ALL_TOPICS, ids=lambda t: t.name)
def test_bronze_rows_hold_typed_payload(spark, folder, topic):
    df = bronze_rows(classify(read_topic(spark, folder, topic), topic), topic)
    assert df.columns == topic.bronze_columns
    want = brute.valid_rows(folder, topic.table)
    assert rows_of(df) == expected(want, df.columns)


def test_valid_plus_dead_is_every_delivery(spark, folder):
    for topic in ALL_TOPICS:
        c = classify(read_topic(spark, folder, topic), topic)
        n = read_topic(spark, folder, topic).count()
        assert bronze_rows(c, topic).count() + dead_letters(c, topic).count() == n


def test_once_keeps_each_identity_once(spark, folder):
    df = valid_events(read_topic(spark, folder, LISTENS), LISTENS, once=True)
    assert df.count() == df.select("kafka_partition", "kafka_offset").distinct().count()
    assert df.count() == len(brute.valid_rows(folder, LISTENS.table, once=True))


def test_hand_written_payloads(spark):
    # Payloads made up for the test: one per routing case.
    cases = [
        (b'{"ts": 1, "zip": 2896}', True),
        (b"{}", True),
        (b'{"appVersion": "9", "userId": null}', True),
        (b'{"ts": "7"}', False),
        (b'{"itemInSession": 3000000000}', False),
        (b'{"lon": "NaN"}', False),
        (b"null", False),
        (b"42", False),
        (b'[{"ts": 1}]', False),
        (b"   ", False),
        (b"", False),
        (None, False),
        (b'{"ts": 1', False),
        (b'{"city": "\xff\xfe"}', False),
    ]
    env = spark.createDataFrame(
        [(0, i, None, bytearray(v) if v is not None else None) for i, (v, _) in enumerate(cases)],
        "partition int, offset long, timestamp timestamp, value binary",
    )
    got = {r.kafka_offset: r._valid for r in classify(env, PAGE_VIEWS).collect()}
    assert [got[i] for i in range(len(cases))] == [ok for _, ok in cases]
    dead = dead_letters(classify(env, PAGE_VIEWS), PAGE_VIEWS).where(F.col("kafka_offset") == 13).first()
    assert dead.raw_value == '{"city": "��"}'
    zips = bronze_rows(classify(env, PAGE_VIEWS), PAGE_VIEWS).where(F.col("kafka_offset") == 0).first()
    assert zips.zip == "2896"


def test_dead_letter_raw_text(spark, folder):
    for topic in ALL_TOPICS:
        want = []
        for d in brute.deliveries(folder, topic.table):
            if brute.parse(d["value"], brute.TYPES[topic.table]) is None:
                raw = None if d["value"] is None else d["value"].decode("utf-8", errors="replace")
                want.append({"topic": topic.name, "kafka_partition": d["partition"], "kafka_offset": d["offset"],
                             "ingested_at": d["timestamp"], "raw_value": raw})
        df = dead_letters(classify(read_topic(spark, folder, topic), topic), topic)
        assert rows_of(df) == expected(want, df.columns)


def test_only_a_lone_well_formed_object_is_valid(spark):
    texts = {'{"ts": 1}': True, ' {} ': True, '{"ts": 1} xyz': False, '{"ts": 1}{"ts": 2}': False, "{'ts': 1}": False, '{"ts": 1},{"ts": 2}': False,
             '{"ts": "a"}': False, "": False, " ": False, "null": False, "42": False, "[]": False, "[{}]": False, '{"ts": 1': False,
             '{"city": {"name": "Bath"}}': False, '{"city": ["Bath"]}': False, '{"city": []}': False, '{"city": "{Bath}"}': True, '{"city": "[1]"}': True,
             '{"city": true}': True, '{"other": {"city": "Bath"}}': True, '{"ts":1}],"end":1,"x":[{}': False, '{"ts": 1, "other": [{}]}': True,
             '{"lon": 1e999}': False, '{"lat": -1e999}': False, '{"lon": 1e9}': True, '{"zip": 1.5.5}': False}
    rows = spark.createDataFrame([(0, i, None, t.encode()) for i, t in enumerate(texts)], ENVELOPE_SCHEMA)
    found = {r.kafka_offset: r._valid for r in classify(rows, LISTENS).collect()}
    assert {t: found[i] for i, t in enumerate(texts)} == texts


def test_numbers_in_text_fields_keep_their_digits(spark):
    texts = {'{"zip": 1.50, "city" :1E5}': ("1.50", "1E5"), '{"zip": 2896, "city": "1.50"}': ("2896", "1.50"),
             '{"city": "a \\"zip\\": 2.50, b"}': (None, 'a "zip": 2.50, b'), '{"x": {"zip": 1.50}, "zip": 3.10}': ("3.10", None)}
    rows = spark.createDataFrame([(0, i, None, t.encode()) for i, t in enumerate(texts)], ENVELOPE_SCHEMA)
    found = {r.kafka_offset: (r.zip, r.city) for r in bronze_rows(classify(rows, LISTENS), LISTENS).collect()}
    assert {t: found[i] for i, t in enumerate(texts)} == texts


def test_event_times_out_of_range_are_null(spark):
    row = spark.range(1).select(epoch_millis(F.lit(2**62)).alias("far"), epoch_millis(F.lit(0)).alias("epoch")).first()
    assert row.far is None and row.epoch is not None
