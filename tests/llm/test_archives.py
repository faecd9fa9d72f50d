"""Web archives: what is written is read back, by ranges of bytes."""

import gzip
import hashlib
import os

from pyspark.sql import functions as F

from beatlake.llm import archives, queries
from beatlake.llm.tables import new_folder

PAGES = "page_id bigint, url string, html string, id string, payload int"


def test_records_hold_the_pages(spark):
    long, small, huge = "é" * 600, "s" * 999, "<p>\r\n\r\n" * 200_000
    texts = [long, small, long, small, None, "", huge, long, "x" * 1000, long]
    rows = [(i, f"http://a.example/{i}\r\nx: y", t, "id", 1) for i, t in enumerate(texts)]
    rows += [rows[6], (None, None, "alone" * 300, None, None), (None, None, long, None, None)]
    index = archives.write_archives(spark.createDataFrame(rows, PAGES).repartition(3), new_folder(spark))
    found = archives.read_records(index).collect()
    assert len(found) == len(rows) == index.count()
    largest = "9"
    for r in found:
        text = long if r.record_type == "revisit" else r.payload.decode()
        assert r.payload_bytes == len(text.encode()) and r.payload_digest == hashlib.sha1(text.encode()).hexdigest()
        if r.id is not None:
            assert text == (texts[int(r.id)] or "") and r.url == f"http://a.example/{r.id}%0D%0Ax:%20y"
        revisits = text == long and r.id != largest
        assert (r.record_type, r.refers_to) == (("revisit", largest) if revisits else ("response", None))
    place = index.where("id = '8'").first()
    with open(place.archive.removeprefix("file:"), "rb") as archive:
        assert gzip.decompress(archive.read()).count(b"WARC/1.1\r\n") == index.where(F.col("archive") == place.archive).count()
    chosen = archives.read_records(index.where("id IN ('6', '8')"))
    assert sorted(r.id for r in chosen.collect()) == ["6", "6", "8"]


def test_no_pages(spark):
    index = archives.write_archives(spark.createDataFrame([], PAGES), new_folder(spark))
    assert archives.read_records(index).count() == 0


def test_near_records_are_read_at_once():
    places = [("a", 0, 10), ("a", 10, 10), ("a", 50_000, 5), ("a", 50_005 + archives.GAP_BYTES + 1, 5), ("b", 60_000, 9), ("b", 60_009, archives.RANGE_BYTES)]
    assert [len(records) for _, records in archives.byte_ranges(iter(places))] == [3, 1, 1, 1]


def test_archived_pages_equal_the_table(spark, data_root):
    for name in ("odd", "sf0.001"):
        folder = os.path.join(data_root, name)
        pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
        last = {}
        for page, payload in pages.items():
            if len(payload) >= 1000:
                last[payload] = max(page, last.get(payload, page))
        expected = {}
        for page, payload in pages.items():
            other = last.get(payload, page)
            expected[page] = (len(payload), hashlib.sha1(payload).hexdigest(), *(("revisit", other) if other != page else ("response", None)))
        assert {r[0]: tuple(r[1:]) for r in queries.archived_pages(spark, folder).collect()} == expected
