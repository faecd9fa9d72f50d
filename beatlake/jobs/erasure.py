"""Erase users from partitioned layer tables, rewriting only the partitions that held them.

A table is read, the partitions holding doomed rows are found (one small row
per partition), the rows to keep from those partitions are checkpointed to
the shared checkpoint folder (the table is read and rewritten by the same
job), and written back with dynamic partition overwrite.  A partition left
with no rows is overwritten with an empty file, so it reads as empty; the
library deletes no folder it did not create itself.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlake.sinks.tables import exists, overwrite_partitions


def _partition_dir(path: str, cols: list[str], row) -> str:
    return os.path.join(path, *[f"{c}={row[c]}" for c in cols])


def _flag(table: DataFrame, doomed_keys: DataFrame, key_cols: list[str]) -> DataFrame:
    marks = doomed_keys.select(*key_cols).distinct().withColumn("_doomed", F.lit(True))
    flagged = table.join(marks, key_cols, "left")
    return flagged.withColumn("_doomed", F.coalesce(F.col("_doomed"), F.lit(False)))


def erase_from_table(
    spark: SparkSession,
    path: str,
    partition_cols: list[str],
    doomed_keys: DataFrame,
    key_cols: list[str],
) -> int:
    """Remove rows whose ``key_cols`` appear in ``doomed_keys`` from a partitioned table.

    Returns the number of rows removed.
    """
    if not exists(spark, path):
        return 0
    table = spark.read.parquet(path)
    flagged = _flag(table, doomed_keys, key_cols)
    affected = flagged.where("_doomed").groupBy(*partition_cols).agg(F.count(F.lit(1)).alias("n")).collect()
    if not affected:
        return 0
    removed = sum(r.n for r in affected)
    keys = spark.createDataFrame([tuple(r[c] for c in partition_cols) for r in affected],
                                 table.select(*partition_cols).schema)
    # Sorted by partition, the rows of a whole day would meet in one task.
    kept = flagged.join(F.broadcast(keys), partition_cols, "left_semi").where(~F.col("_doomed"))
    kept = kept.select(*table.columns).checkpoint(eager=True)
    still = {tuple(r) for r in kept.select(*partition_cols).distinct().collect()}
    overwrite_partitions(kept, path, partition_cols)
    data_cols = [c for c in table.columns if c not in partition_cols]
    empty = spark.createDataFrame([], table.select(*data_cols).schema)
    for r in affected:
        if tuple(r[c] for c in partition_cols) not in still:
            empty.write.mode("overwrite").parquet(_partition_dir(path, partition_cols, r))
    return removed
