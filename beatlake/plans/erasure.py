"""Erasure plan: build every layer for the consumed topics, report and erase requested users."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlake.functions.payload import CONSUMED, LOGINS, STATUS_CHANGES, Topic
from beatlake.jobs.erasure import erase_from_table
from beatlake.jobs.refine import SILVER_DATE, read_vault, refine_topic
from beatlake.jobs.runlog import RunLog, run_together
from beatlake.operators import erasure
from beatlake.operators.ingest import bronze_rows, dead_letters
from beatlake.plans.bronze import ingest
from beatlake.plans.common import RUN_CLOCK, RUN_ID, SALT, classified
from beatlake.sinks.tables import KEY_BUCKET, new_run_dir
from beatlake.sources.tables import read_table
from beatlake.streaming.ingest import BATCH_COL, DATE_COL, BronzePaths, read_bronze, read_dead_letters


@dataclass(frozen=True)
class Layers:
    """Where one run keeps the tables that hold personal data."""

    topics: dict[Topic, tuple[BronzePaths, str]]
    vault: str


def build_layers(spark: SparkSession, folder: str, run_dir: str) -> Layers:
    """Ingest and refine the consumed topics into a run folder."""
    log = RunLog(spark, os.path.join(run_dir, "run_history"))
    vault = os.path.join(run_dir, "silver", "pii_mapping")

    def build(topic: Topic) -> tuple[BronzePaths, str]:
        paths = ingest(spark, folder, topic, run_dir)
        silver_path = os.path.join(run_dir, "silver", topic.name)
        refine_topic(spark, topic, read_bronze(spark, paths.bronze, topic), silver_path=silver_path,
                     vault_path=vault, log=log, salt=SALT, run_id=RUN_ID, as_of=RUN_CLOCK)
        return paths, silver_path

    built = run_together({t.name: partial(build, t) for t in CONSUMED})
    return Layers({t: built[t.name] for t in CONSUMED}, vault)


def report_layers(spark: SparkSession, layers: Layers, users: DataFrame) -> DataFrame:
    """Rows that each layer holds of each user now."""
    bronze = [read_bronze(spark, paths.bronze, topic).select("userId") for topic, (paths, _) in layers.topics.items()]
    dead = [read_dead_letters(spark, paths.dead_letters) for paths, _ in layers.topics.values()]
    silver = [spark.read.parquet(path).select("user_pseudo_id") for _, path in layers.topics.values()]
    frames = [reduce(DataFrame.unionByName, parts) for parts in (bronze, dead, silver)]
    return erasure.erasure_report(users, *frames, read_vault(spark, layers.vault).select("userId"))


def erase_from_layers(spark: SparkSession, layers: Layers, users: DataFrame) -> None:
    """Remove the users from every layer."""
    by_id = users.select(F.col("user_id").alias("userId"))

    def erase_dead_letters(path: str) -> int:
        doomed = erasure.doomed_dead_letters(read_dead_letters(spark, path), users).checkpoint(eager=True)
        return erase_from_table(spark, path, [DATE_COL, BATCH_COL], doomed, ["kafka_partition", "kafka_offset"])

    jobs = {layers.vault: partial(erase_from_table, spark, layers.vault, [KEY_BUCKET], by_id, ["userId"])}
    for paths, silver_path in layers.topics.values():
        jobs[paths.bronze] = partial(erase_from_table, spark, paths.bronze, [DATE_COL, BATCH_COL], by_id, ["userId"])
        jobs[paths.dead_letters] = partial(erase_dead_letters, paths.dead_letters)
        jobs[silver_path] = partial(erase_from_table, spark, silver_path, [SILVER_DATE], users.select("user_pseudo_id"), ["user_pseudo_id"])
    run_together(jobs)


def forget_users(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Rows each layer held for each requested user, after erasing them from every layer.

    The report is checkpointed before the erasure so it shows what was removed.
    """
    layers = build_layers(spark, folder, run_dir or new_run_dir(spark, "forget"))
    users = erasure.requested_users(read_table(spark, folder, "erasure_requests"), SALT)
    report = report_layers(spark, layers, users).checkpoint(eager=True)
    erase_from_layers(spark, layers, users)
    return report


def erasure_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each request's user after the erasure, in its layers and in the tables it doesn't clean."""
    requests = read_table(spark, folder, "erasure_requests")
    users = erasure.requested_users(requests, SALT)
    layers = build_layers(spark, folder, new_run_dir(spark, "erasure-audit"))
    erase_from_layers(spark, layers, users)
    accounts = {t: classified(spark, folder, t) for t in (LOGINS, STATUS_CHANGES)}
    valid = reduce(DataFrame.unionByName, [bronze_rows(rows, t).select("userId") for t, rows in accounts.items()])
    dead = reduce(DataFrame.unionByName, [dead_letters(rows, t) for t, rows in accounts.items()])
    gold = [read_table(spark, folder, name).select("user_pseudo_id") for name in ("dim_user_prior", "user_activity_prior")]
    beyond = erasure.erasure_report(users, valid, dead, reduce(DataFrame.unionByName, gold), users.select(F.col("user_id").alias("userId")).limit(0))
    return erasure.audit(requests, report_layers(spark, layers, users), beyond)
