"""Privacy transforms applied on the way from bronze to silver."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Direct identifiers that never reach silver.
DIRECT_IDENTIFIERS = ("userId", "firstName", "lastName")


def pseudonym(user_id: Column, salt: str) -> Column:
    """Lowercase hex SHA-256 of the decimal user id followed by the salt; null stays null."""
    return F.sha2(F.concat(user_id.cast("string"), F.lit(salt)), 256)


def generalize_zip(zip_code: Column) -> Column:
    """Keep the first three characters of a ZIP code and append ``**``; null stays null."""
    return F.concat(F.substring(zip_code, 1, 3), F.lit("**"))


def coarsen_coordinate(degrees: Column) -> Column:
    """Round a coordinate to one decimal, halves away from zero."""
    return F.round(degrees, 1)
