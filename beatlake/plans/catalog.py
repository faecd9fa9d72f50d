"""Catalog plan: build every layer of a lake and publish its tables by name."""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from beatlake.functions.payload import ALL_TOPICS, Topic
from beatlake.jobs.increment import Lake, refine_landed
from beatlake.jobs.refine import SILVER_DATE, read_vault, silver_schema
from beatlake.jobs.runlog import RunLog, run_together
from beatlake.operators.vault import VAULT_SCHEMA
from beatlake.plans.common import RUN_CLOCK, RUN_ID, SALT
from beatlake.plans.serving import GOLD_TABLES
from beatlake.sinks.catalog import PublishedTable, create_namespaces, publish, store_for_publishing
from beatlake.sinks.tables import new_run_dir
from beatlake.sources.tables import RUN_LOG_SCHEMA, read_table
from beatlake.sources.topics import read_topic
from beatlake.streaming.ingest import DEAD_LETTER_SCHEMA, PARTITIONS, bronze_schema, write_batch

_DAY = T.StructField("day", T.DateType())
#: Columns by whose UTC day the gold tables are stored; the user dimension is stored by the flag itself.
_GOLD_PARTITIONS = {"dim_user": "is_current", "dim_song": None}


def topic_tables(spark: SparkSession, lake: Lake, topic: Topic) -> list[PublishedTable]:
    """The bronze, dead-letter and silver tables that the jobs keep of a topic."""
    partitions = [f for f in bronze_schema(topic).fields if f.name in PARTITIONS]
    dead_letters = T.StructType(DEAD_LETTER_SCHEMA.fields + partitions)
    return [
        PublishedTable("bronze", topic.name, lake.bronze(topic), bronze_schema(topic), "ingested_at", tuple(PARTITIONS)),
        PublishedTable("bronze", f"dlq_{topic.name}", lake.dead_letters(topic), dead_letters, "ingested_at", tuple(PARTITIONS)),
        PublishedTable("silver", topic.name, lake.silver(topic), silver_schema(spark, topic), "_processed_at", (SILVER_DATE,)),
    ]


def lakehouse_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every table of the lakehouse as SQL users find it: namespace, name, rows and partitioning.

    The topics are ingested and refined into a fresh lake, whose tables are published where they
    lie. The vault, the gold tables and the run log are stored beside them, partitioned for readers.
    """
    lake = Lake(new_run_dir(spark, "catalog"))
    run_together({t.name: partial(write_batch, read_topic(spark, folder, t), 0, t, lake.ingest_paths(t)) for t in ALL_TOPICS})
    refine_landed(spark, lake, RunLog(spark, lake.run_log), salt=SALT, run_id=RUN_ID, as_of=RUN_CLOCK)
    tables = [table for topic in ALL_TOPICS for table in topic_tables(spark, lake, topic)]

    def stored(namespace: str, name: str, rows: DataFrame, schema: T.StructType, partitioned_by: str | None) -> PublishedTable:
        by_day = partitioned_by is not None and isinstance(schema[partitioned_by].dataType, T.TimestampType)
        columns = [f for f in schema.fields if by_day or f.name != partitioned_by]
        columns += [_DAY] if by_day else [schema[partitioned_by]] if partitioned_by else []
        path = os.path.join(lake.root, "published", namespace, name)
        table = PublishedTable(namespace, name, path, T.StructType(columns), partitioned_by, (columns[-1].name,) if partitioned_by else ())
        store_for_publishing(rows, table)
        return table

    tables.append(stored("silver", "pii_mapping", read_vault(spark, lake.vault), VAULT_SCHEMA, "updated_at"))
    for name, source, schema in GOLD_TABLES:
        tables.append(stored("gold", name, read_table(spark, folder, source), schema, _GOLD_PARTITIONS.get(name, "window_start")))
    tables.append(stored("metadata", "job_run_history", read_table(spark, folder, "run_history"), RUN_LOG_SCHEMA, "processed_at"))
    create_namespaces(spark)
    for table in tables:
        publish(spark, table)
    rows = [(t.namespace, t.name, spark.table(t.full_name).count(), t.partitioned_by) for t in tables]
    return spark.createDataFrame(rows, "namespace string, table_name string, row_count bigint, partitioned_by string")
