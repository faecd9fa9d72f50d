"""A run log stored as a Parquet table partitioned by UTC day of ``processed_at``."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from threading import Lock
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatlake.operators import runlog
from beatlake.sinks.tables import append_partitioned, read_or_empty, with_date_partition
from beatlake.sources.tables import RUN_LOG_SCHEMA

DATE_COL = "processed_date"

Result = TypeVar("Result")


def run_together(jobs: Mapping[str, Callable[[], Result]]) -> dict[str, Result]:
    """Run independent jobs at the same time, so that small ones share the cluster; the first failure is raised once all have ended."""
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        running = {name: pool.submit(job) for name, job in jobs.items()}
    return {name: job.result() for name, job in running.items()}


class RunLog:
    """Append-only log of job runs; a job's resume marker is read from it.

    Jobs that run together share one object, whose appends take turns.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._turn = Lock()

    def read(self) -> DataFrame:
        schema = T.StructType(RUN_LOG_SCHEMA.fields + [T.StructField(DATE_COL, T.DateType())])
        return read_or_empty(self.spark, self.path, schema).select(*RUN_LOG_SCHEMA.fieldNames())

    def append(self, rows: DataFrame) -> None:
        aligned = rows.select(*[F.col(f.name).cast(f.dataType) for f in RUN_LOG_SCHEMA.fields])
        with self._turn:
            append_partitioned(with_date_partition(aligned, "processed_at", DATE_COL), self.path, [DATE_COL])

    def marker(self, bucket: str, table: str) -> dt.datetime:
        return runlog.resume_marker(self.read(), bucket, table)

    def greatest(self, bucket: str, table: str) -> dt.datetime:
        """The greatest bound that any successful run of a job reached, whenever it was logged."""
        return runlog.greatest_bound(self.read(), bucket, table)

    def record(self, **kwargs) -> None:
        self.append(runlog.run_record(self.spark, **kwargs))
