"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unused_name(rows: DataFrame, stem: str) -> str:
    """A column name that the rows don't have yet, whatever its case."""
    taken = {c.lower() for c in rows.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def with_fields(rows: DataFrame, struct: Column, fields: dict[str, str]) -> DataFrame:
    """Evaluate a struct once per row and add its fields under the given names, replacing columns of that name."""
    held = unused_name(rows, "held")
    return rows.withColumn(held, struct).withColumns({name: F.col(held)[field] for name, field in fields.items()}).drop(held)
