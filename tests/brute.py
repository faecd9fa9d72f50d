"""Plain-Python restatements of the event rules, used as independent oracles.

They read the landed topics with pyarrow and the json module, so they share
no code with the Spark operators under test.
"""

from __future__ import annotations

import json
import math
import os

import pyarrow.parquet as pq

LONG = "long"
INT = "int"
NUM = "num"
TEXT = "text"
BOOL = "bool"

SHARED = {
    "ts": LONG, "sessionId": LONG, "level": TEXT, "itemInSession": INT, "city": TEXT, "zip": TEXT,
    "state": TEXT, "userAgent": TEXT, "lon": NUM, "lat": NUM, "userId": LONG, "lastName": TEXT,
    "firstName": TEXT, "gender": TEXT, "registration": LONG,
}
SONG = {"artist": TEXT, "song": TEXT, "duration": NUM}
TYPES = {
    "listen_topic": {**SHARED, "auth": TEXT, **SONG},
    "page_view_topic": {**SHARED, "auth": TEXT, **SONG, "page": TEXT, "method": TEXT, "status": INT},
    "auth_topic": {**SHARED, "success": BOOL},
    "status_change_topic": {**SHARED, "auth": TEXT},
}


def _reject_constant(name):
    raise ValueError(name)


def parse(value: bytes | None, types: dict) -> dict | None:
    """The typed payload of a valid delivery, or None when it is not valid."""
    if value is None:
        return None
    try:
        text = value.decode("utf-8")
        obj = json.loads(text, parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for name, kind in types.items():
        v = obj.get(name)
        if v is None:
            out[name] = None
            continue
        if kind in (LONG, INT):
            bits = 63 if kind == LONG else 31
            if type(v) is not int or not (-(2**bits) <= v < 2**bits):
                return None
        elif kind == NUM:
            if type(v) not in (int, float) or (isinstance(v, float) and not math.isfinite(v)):
                return None
            v = float(v)
        elif kind == BOOL:
            if type(v) is not bool:
                return None
        else:
            if isinstance(v, (dict, list)):
                return None
            if not isinstance(v, str):
                v = json.dumps(v, separators=(",", ":"))
        out[name] = v
    return out


def deliveries(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def valid_rows(folder: str, table: str, once: bool = False) -> list[dict]:
    """Valid deliveries with their parsed payload and broker identity."""
    seen = set()
    out = []
    for d in deliveries(folder, table):
        key = (d["partition"], d["offset"])
        if once:
            if key in seen:
                continue
            seen.add(key)
        p = parse(d["value"], TYPES[table])
        if p is not None:
            out.append({**p, "kafka_partition": d["partition"], "kafka_offset": d["offset"], "ingested_at": d["timestamp"]})
    return out


import datetime as dt
import hashlib

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def pseudo(user_id, salt="test-salt"):
    return None if user_id is None else hashlib.sha256(f"{user_id}{salt}".encode()).hexdigest()


def song_key(artist, song):
    return hashlib.md5(f"{artist}||{song}".encode()).hexdigest()


def floor_to(t: dt.datetime, seconds: int) -> dt.datetime:
    us = (t - EPOCH) // dt.timedelta(microseconds=1)
    step = seconds * 1_000_000
    return EPOCH + dt.timedelta(microseconds=us - us % step)


def from_ms(ms):
    return None if ms is None else EPOCH + dt.timedelta(milliseconds=ms)


def utc(t):
    """Normalize a datetime read back from Spark (naive, UTC session) to aware UTC."""
    if t is None:
        return None
    return t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t.astimezone(dt.timezone.utc)
