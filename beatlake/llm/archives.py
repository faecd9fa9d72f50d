"""Web archives in WARC files, with an index by which single records are read.

Each record is a gzip member of its own. The index, a table written together with the
archives, holds where each one lies, so that a selection of records is read by ranges of
bytes, without scanning the archives. A page whose payload equals another's is stored as a
revisit, which only refers to that other page.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
from collections.abc import Callable, Iterator
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlake.llm.tables import stored

RESPONSE, REVISIT = "response", "revisit"
#: Smaller payloads are stored again rather than referred to.
LEAST_SHARED_BYTES = 1000
#: A task begins another archive after this many bytes.
ARCHIVE_BYTES = 1_000_000_000
#: Records closer to each other than `GAP_BYTES` are read at once, up to `RANGE_BYTES`.
GAP_BYTES, RANGE_BYTES = 64_000, 8_000_000
#: Payload bytes that a task holds before it passes records on.
HELD_BYTES = 16_000_000
#: Payloads are common if more than one page in this many has them, so there are fewer common ones than this.
COMMON_SHARE = 1000

INDEX = "id string, url string, payload_digest string, record_type string, refers_to string, archive string, offset bigint, length bigint"
RECORD = "id string, url string, payload_digest string, record_type string, refers_to string, payload_bytes bigint, payload binary"

_RECORD_ID = "<urn:x-record:{}>"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Hadoop path, and the path within it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", re.sub("^s3[an]:", "s3:", path)))


def record_bytes(page: dict, date: str) -> bytes:
    """One compressed WARC record of a page with the columns of the index and a payload."""
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}\r\n\r\n".encode()
    block = answer + page["payload"] if page["record_type"] == RESPONSE else answer
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _RECORD_ID.format(quote(page["id"] or "")),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7F]", lambda c: quote(c[0]), page["url"] or ""),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page["payload_digest"])).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["record_type"] == REVISIT:
        fields |= {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": _RECORD_ID.format(quote(page["refers_to"]))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value != "")
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 6)


def parse_record(member: bytes) -> dict:
    """The columns of `RECORD` from one compressed record. A payload that doesn't match its digest is an error."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    answer, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    response = fields["WARC-Type"] == RESPONSE
    if response and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def identity(name: str) -> str | None:
        return unquote(fields[name].removeprefix("<urn:x-record:").removesuffix(">")) or None if name in fields else None

    return {
        "id": identity("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": identity("WARC-Refers-To"),
        "payload_bytes": int(re.search(rb"\r\nContent-Length: (\d+)", answer)[1]),
        "payload": payload if response else None,
    }


def _with_originals(pages: DataFrame) -> DataFrame:
    """Add to each page the greatest id among those with its payload, if several pages share it.

    Payloads of very many pages are looked up in a table of less than `COMMON_SHARE` rows on every
    executor. Only the others meet in a join, where no payload has more than its share of pages.
    """
    shared = F.col("payload_bytes") >= LEAST_SHARED_BYTES
    groups = stored(pages.where(shared).groupBy("payload_digest").agg(F.max("page").alias("original"), F.count("*").alias("copies")).where("copies > 1"))
    most = (groups.agg(F.sum("copies")).first()[0] or 0) / COMMON_SHARE
    common = groups.where(F.col("copies") > most).select("payload_digest", F.col("original").alias("common_original"))
    rare = groups.where(F.col("copies") <= most).select(F.col("payload_digest").alias("looked_up"), F.col("original").alias("rare_original"))
    alone = F.concat_ws(" ", F.lit("page"), "page", "url")
    looked_up = F.when(shared & F.col("common_original").isNull(), F.col("payload_digest")).otherwise(alone)
    marked = pages.join(F.broadcast(common), "payload_digest", "left").withColumn("looked_up", looked_up)
    found = marked.join(rare, "looked_up", "left")
    return found.withColumn("original", F.when(shared, F.coalesce("common_original", "rare_original"))).drop("looked_up", "common_original", "rare_original")


def _archive(folder: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Write pages to archives of their own for each task and attempt; only the last attempt's rows reach the index."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        out, name, offset = None, "", 0
        for batch in batches:
            places = []
            for row in range(batch.num_rows):
                page = {field: batch.column(field)[row].as_py() for field in batch.schema.names}
                if out is None or offset > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid4().hex}.warc.gz", 0
                    files.create_dir(root, recursive=True)
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                member = record_bytes(page, date)
                out.write(member)
                places.append({"archive": f"{folder}/{name}", "offset": offset, "length": len(member)})
                offset += len(member)
            kept = [batch.column(field) for field in ("id", "url", "payload_digest", "record_type", "refers_to")]
            located = pa.RecordBatch.from_pylist(places, pa.schema({"archive": pa.string(), "offset": pa.int64(), "length": pa.int64()}))
            yield pa.record_batch([*kept, *located.columns], ["id", "url", "payload_digest", "record_type", "refers_to", *located.schema.names])
        if out is not None:
            out.close()

    return write


def write_archives(pages: DataFrame, folder: str, *, page: str = "page_id", url: str = "url", payload: str = "html", date: dt.datetime | None = None) -> DataFrame:
    """Write pages as WARC files into `folder` and return their index, which lies in `folder`/index.

    Of pages with equal payloads of `LEAST_SHARED_BYTES` or more, the one with the greatest id is
    stored as a response, and the others are revisits of it; all other pages are responses. Rows that repeat an
    id are stored like others. A null payload is empty; null ids and URLs stay null and are never referred to.
    `date` is when the pages were fetched, by default now. All executors must reach `folder`, which must be new.
    """
    text = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    read = pages.select(F.col(page).alias("page"), F.col(url).alias("url"), text.cast("binary").alias("payload"))
    digested = read.withColumns({"payload_digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload")})
    revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page"))
    records = _with_originals(digested).select(
        F.col("page").cast("string").alias("id"), "url", "payload", "payload_digest",
        F.when(revisit, REVISIT).otherwise(RESPONSE).alias("record_type"), F.when(revisit, F.col("original").cast("string")).alias("refers_to"),
    )
    fetched = (date or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records.mapInArrow(_archive(f"{folder}/archives", fetched), INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def byte_ranges(places: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Group sorted (archive, offset, length) into stretches worth reading at once."""
    archive, records = "", []
    for name, offset, length in places:
        if records and (name != archive or offset - sum(records[-1]) > GAP_BYTES or offset + length - records[0][0] > RANGE_BYTES):
            yield archive, records
            records = []
        archive = name
        records.append((offset, length))
    if records:
        yield archive, records


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({name: {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[kind] for name, kind in (f.split() for f in RECORD.split(", "))})
    places = (tuple(place.values()) for batch in batches for place in batch.to_pylist())
    opened, source, held, size = "", None, [], 0
    for archive, records in byte_ranges(places):
        if archive != opened:
            if source is not None:
                source.close()
            files, path = file_system(archive)
            opened, source = archive, files.open_input_file(path)
        first = records[0][0]
        stretch = source.read_at(sum(records[-1]) - first, first)
        for offset, length in records:
            held.append(parse_record(stretch[offset - first:offset - first + length]))
            size += len(held[-1]["payload"] or b"")
            if size > HELD_BYTES:
                yield pa.RecordBatch.from_pylist(held, schema)
                held, size = [], 0
    if source is not None:
        source.close()
    yield pa.RecordBatch.from_pylist(held, schema)


def read_records(index: DataFrame) -> DataFrame:
    """The records that these rows of an index name, as their archives hold them; revisits have no payload of their own.

    The payload of a revisit is that of the response whose id is its `refers_to`. Rows are dealt to
    tasks by place, so that each task reads its part of an archive from front to back.
    """
    places = index.select("archive", "offset", "length")
    return places.repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset").mapInArrow(_read, RECORD)
