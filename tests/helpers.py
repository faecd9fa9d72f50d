"""Comparison helpers for DataFrames against plain-Python expectations."""

from __future__ import annotations

import datetime as dt
import math


class Approx:
    """A float that equals another within a relative 1e-9 (sums differ by evaluation order)."""

    def __init__(self, v: float):
        self.v = v

    def __eq__(self, other):
        return isinstance(other, Approx) and math.isclose(self.v, other.v, rel_tol=1e-9, abs_tol=1e-9)

    def __repr__(self):
        return f"{self.v:.3f}"


def norm(v):
    if isinstance(v, dt.datetime):
        return (v.replace(tzinfo=dt.timezone.utc) if v.tzinfo is None else v.astimezone(dt.timezone.utc)).isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else Approx(v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def expected(rows, cols):
    return sorted((tuple(norm(r[c]) for c in cols) for r in rows), key=repr)
