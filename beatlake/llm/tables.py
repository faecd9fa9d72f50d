"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def new_folder(spark: SparkSession) -> str:
    """A path that no table has yet, in the folder that the session's `spark.checkpoint.dir` names.

    It lies under the application's id and may be deleted when the application has ended.
    A session without that setting gets a temporary folder if it runs on one machine.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="tables-")
        spark.sparkContext.setCheckpointDir(folder)
    return f"{folder}/{spark.sparkContext.applicationId}/{uuid4().hex}"


def stored(rows: DataFrame) -> DataFrame:
    """The same rows, written as a table and read back.

    A lost executor then costs no recomputation, and joins know the true size.
    """
    spark = rows.sparkSession
    path = new_folder(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
