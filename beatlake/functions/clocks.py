"""Clock helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000

# Start used when a job has never logged a successful run.
DEFAULT_MARKER = dt.datetime(1900, 2, 3, tzinfo=dt.timezone.utc)

# Marker text as the run log stores it: date, time and up to six fraction digits.
MARKER_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def epoch_millis(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds; null outside the years 1 to 9999."""
    return F.when(ms.between(-62_135_596_800_000, 253_402_300_799_999), F.timestamp_millis(ms))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast("int"))


def utc_literal(value: dt.datetime) -> Column:
    """A timestamp literal for an aware datetime (naive values are taken as UTC)."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def parse_marker_text(text: Column) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text as a UTC timestamp; anything else is null."""
    strict = text.rlike(MARKER_TEXT_PATTERN)
    parsed = F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"))
    return F.when(strict, parsed)


def as_utc(value: dt.datetime | str) -> dt.datetime:
    """Accept an aware datetime, a naive one (UTC) or ISO text, and return an aware UTC datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)
