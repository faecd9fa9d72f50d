"""One incremental batch over the lake: gates, refinement and gold, in order.

1. Dead-letter gate: per topic, the dead-letter share of the last
   hour of bronze and dead-letter rows; any alert stops the run before
   refinement.
2. Refinement of what has landed of each topic since the last run into silver, with the identity vault.
3. Quality gate over the consumed topics' silver rows that it has not yet let pass; a failure
   stops the run before any gold job.
4. Gold jobs: song and user dimensions, then the three facts.

Every step logs to the run log and resumes from its own marker, so a run
stopped by a gate can simply be run again once the cause is fixed.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beatlake.functions.payload import ALL_TOPICS, CONSUMED, LISTENS, PAGE_VIEWS, Topic
from beatlake.jobs import gold
from beatlake.jobs.refine import SILVER_DATE, BatchProgress, read_silver, refine_landings
from beatlake.jobs.runlog import RunLog, run_together
from beatlake.operators import monitoring, runlog
from beatlake.sinks.tables import exists
from beatlake.streaming.ingest import BronzePaths, read_bronze, read_dead_letters
from beatlake.streaming.ingest import start_ingest as start_topic_ingest

#: Name under which the run log keeps how far the quality gate has let rows pass.
QUALITY_GATE = "quality_gate"


class GateFailed(RuntimeError):
    """A gate found a problem; ``failures`` holds the rows that failed."""

    def __init__(self, gate: str, failures: list):
        super().__init__(f"{gate} failed for: " + ", ".join(str(v["topic"]) for v in failures))
        self.failures = failures


@dataclass(frozen=True)
class Lake:
    """Table locations of one lake: bronze, dead letters, silver, vault, gold and the run log."""

    root: str

    def bronze(self, topic: Topic) -> str:
        return os.path.join(self.root, "bronze", topic.name)

    def dead_letters(self, topic: Topic) -> str:
        return os.path.join(self.root, "bronze", f"dlq_{topic.name}")

    def silver(self, topic: Topic) -> str:
        return os.path.join(self.root, "silver", topic.name)

    @property
    def vault(self) -> str:
        return os.path.join(self.root, "silver", "pii_mapping")

    def gold(self, table: str) -> str:
        return os.path.join(self.root, "gold", table)

    @property
    def run_log(self) -> str:
        return os.path.join(self.root, "metadata", "job_run_history")

    @property
    def refined_batches(self) -> str:
        return os.path.join(self.root, "metadata", "refined_batches")

    def ingest_paths(self, topic: Topic) -> BronzePaths:
        return BronzePaths(
            self.bronze(topic), self.dead_letters(topic), os.path.join(self.root, "checkpoints", f"bronze_{topic.name}")
        )


def start_ingest(
    lake: Lake, streams: dict[Topic, DataFrame], *, trigger_seconds: int | None = 10
) -> list[StreamingQuery]:
    """Start one checkpointed bronze ingest per topic stream into the lake's bronze and dead-letter tables."""
    return [
        start_topic_ingest(stream, topic, lake.ingest_paths(topic), trigger_seconds=trigger_seconds)
        for topic, stream in streams.items()
    ]


def deliveries(spark: SparkSession, lake: Lake, topic: Topic, since: dt.datetime) -> DataFrame:
    """Arrival time and validity of a topic's deliveries (bronze and dead letters) from the day of ``since`` on."""
    valid = read_bronze(spark, lake.bronze(topic), topic, since=since).select("ingested_at", F.lit(True).alias("_valid"))
    dead = read_dead_letters(spark, lake.dead_letters(topic), since=since).select("ingested_at", F.lit(False).alias("_valid"))
    return valid.unionByName(dead)


def require(outcomes: list[dict], failed: Callable[[dict], bool], gate: str) -> None:
    """Raise ``GateFailed`` when any topic's outcome counts as failed."""
    if bad := [outcome for outcome in outcomes if failed(outcome)]:
        raise GateFailed(gate, bad)


def unjudged(spark: SparkSession, path: str, passed: dt.datetime, as_of: dt.datetime) -> DataFrame:
    """Pseudonyms of the silver rows processed since the quality gate last let rows pass; none without a table."""
    if not exists(spark, path):
        return spark.createDataFrame([], "user_pseudo_id string")
    recent = spark.read.parquet(path).where(F.col(SILVER_DATE).between(F.lit(passed.date()), F.lit(as_of.date())))
    return recent.where(runlog.between("_processed_at", passed, as_of)).select("user_pseudo_id")


def dead_letter_rates(spark: SparkSession, lake: Lake, as_of: dt.datetime, threshold: float) -> list[dict]:
    """The dead-letter share of each topic's last hour, and whether it is an alert."""
    last_hour = {t.name: deliveries(spark, lake, t, as_of - dt.timedelta(hours=1)) for t in ALL_TOPICS}
    return [r.asDict() for r in monitoring.dlq_rate(last_hour, as_of=as_of, hours=1, threshold=threshold).collect()]


def refine_landed(spark: SparkSession, lake: Lake, log: RunLog, *, salt: str, run_id: str, as_of: dt.datetime) -> dict[str, int]:
    """Refine what has landed of every topic since the last run; returns the rows refined of each."""
    progress = BatchProgress(spark, lake.refined_batches)

    def refined(topic: Topic) -> int:
        return refine_landings(spark, topic, lake.ingest_paths(topic), silver_path=lake.silver(topic), vault_path=lake.vault, log=log,
                               progress=progress, salt=salt, run_id=run_id, as_of=as_of).rows

    return run_together({t.name: partial(refined, t) for t in ALL_TOPICS})


def judge_pending(spark: SparkSession, lake: Lake, log: RunLog, as_of: dt.datetime, *, min_rows: int, max_null_pct: float) -> list[dict]:
    """Quality of each consumed topic's rows that gold hasn't loaded; rows of a blocked run stay under judgement."""
    passed = log.marker(gold.BUCKET, QUALITY_GATE)
    pending = {t.name: unjudged(spark, lake.silver(t), passed, as_of) for t in CONSUMED}
    return [r.asDict() for r in monitoring.quality_gate(pending, min_rows=min_rows, max_null_pct=max_null_pct).collect()]


def load_gold(spark: SparkSession, lake: Lake, log: RunLog, as_of: dt.datetime, judged: int) -> dict[str, int]:
    """Let the pending rows pass the quality gate and bring dimensions and facts up to date with them."""
    if judged:
        log.record(bucket=gold.BUCKET, table=QUALITY_GATE, lower=log.marker(gold.BUCKET, QUALITY_GATE), upper=as_of, row_count=judged,
                   status=runlog.SUCCESS, processed_at=as_of)
    listens, views = (read_silver(spark, lake.silver(t)) if exists(spark, lake.silver(t)) else None for t in (LISTENS, PAGE_VIEWS))
    settings = {"log": log, "as_of": as_of}
    jobs = {}
    if listens is not None:
        jobs["dim_song"] = partial(gold.load_dim_song, spark, listens, path=lake.gold("dim_song"), **settings)
        jobs["dim_user"] = partial(gold.load_dim_user, spark, listens, path=lake.gold("dim_user"), **settings)
    return run_together(jobs | fact_jobs(spark, lake, listens, views, settings))


def run_increment(
    spark: SparkSession,
    lake: Lake,
    *,
    salt: str,
    run_id: str,
    as_of: dt.datetime,
    alert_threshold: float = 20.0,
    min_rows: int = 1,
    max_null_pct: float = 10.0,
) -> dict[str, int]:
    """Run gates, refinement and gold jobs for everything that has landed since the last run."""
    log = RunLog(spark, lake.run_log)
    require(dead_letter_rates(spark, lake, as_of, alert_threshold), lambda rate: rate["alert"], "dead-letter gate")
    refined = refine_landed(spark, lake, log, salt=salt, run_id=run_id, as_of=as_of)
    outcomes = judge_pending(spark, lake, log, as_of, min_rows=min_rows, max_null_pct=max_null_pct)
    judged = sum(outcome["row_count"] for outcome in outcomes)
    if judged:
        require(outcomes, lambda outcome: not outcome["passed"], "quality gate")
    return refined | load_gold(spark, lake, log, as_of, judged)


def fact_jobs(spark: SparkSession, lake: Lake, listens: DataFrame | None, views: DataFrame | None, settings: dict) -> dict[str, Callable[[], int]]:
    """The jobs that bring the facts up to date with the silver tables that exist; each returns the rows it writes."""
    jobs = {}
    if listens is not None:
        jobs["fact_top_content_5min"] = partial(gold.recompute_top_content, spark, listens, path=lake.gold("fact_top_content_5min"), **settings)
    if views is not None:
        sketches = "fact_platform_health_sketches_5min"
        jobs[sketches] = partial(gold.recompute_health_sketches, spark, views, path=lake.gold(sketches), **settings)
        jobs["fact_platform_health_5min"] = partial(gold.recompute_platform_health, spark, views, path=lake.gold("fact_platform_health_5min"), **settings)
    if listens is not None and views is not None:
        jobs["fact_user_activity_5min"] = partial(gold.recompute_user_activity, spark, listens, views, path=lake.gold("fact_user_activity_5min"), **settings)
    return jobs


def recompute_facts(spark: SparkSession, lake: Lake, log: RunLog, as_of: dt.datetime) -> dict[str, int]:
    """Bring the three facts up to date with silver; returns the rows written of each."""
    listens, views = (read_silver(spark, lake.silver(t)) if exists(spark, lake.silver(t)) else None for t in (LISTENS, PAGE_VIEWS))
    return run_together(fact_jobs(spark, lake, listens, views, {"log": log, "as_of": as_of}))
