"""Scheduled attempts of the whole batch: a blocked one is tried again once, and its work is made up for later."""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from beatlake.jobs.increment import Lake, dead_letter_rates, judge_pending, load_gold, refine_landed
from beatlake.jobs.runlog import RunLog

RETRY_AFTER = dt.timedelta(minutes=5)


@dataclass(frozen=True)
class Outcome:
    """What one attempt did for one topic."""

    run_at: dt.datetime
    topic: str
    error_rate: float | None
    blocked: bool
    refined_records: int = 0
    null_pct: float | None = None
    loaded_records: int = 0


OUTCOMES = "run_at timestamp, topic string, error_rate double, blocked boolean, refined_records bigint, null_pct double, loaded_records bigint"


def attempt(
    spark: SparkSession, lake: Lake, run_at: dt.datetime, *, salt: str, alert_threshold: float = 20.0, min_rows: int = 1, max_null_pct: float = 10.0
) -> list[Outcome]:
    """One attempt of the batch. Neither gate raises: what one of them holds back waits for a later attempt.

    An alert on any topic's dead letters ends the attempt before refinement. If a consumed topic
    fails the quality gate, gold loads nothing, and the next attempt judges the same rows again.
    """
    log = RunLog(spark, lake.run_log)
    rates = {r["topic"]: r for r in dead_letter_rates(spark, lake, run_at, alert_threshold)}
    if any(r["alert"] for r in rates.values()):
        return [Outcome(run_at, topic, r["error_rate"], True) for topic, r in rates.items()]
    refined = refine_landed(spark, lake, log, salt=salt, run_id=f"batch-{run_at:%Y%m%dT%H%M}", as_of=run_at)
    judged = {q["topic"]: q for q in judge_pending(spark, lake, log, run_at, min_rows=min_rows, max_null_pct=max_null_pct)}
    passed = all(q["passed"] for q in judged.values())
    if passed:
        load_gold(spark, lake, log, run_at, sum(q["row_count"] for q in judged.values()))
    quality = {topic: (q["null_pct"], q["row_count"] if passed else 0) for topic, q in judged.items()}
    return [Outcome(run_at, topic, r["error_rate"], False, refined[topic], *quality.get(topic, (None, 0))) for topic, r in rates.items()]


def wait_until(clock: dt.datetime) -> None:
    """Sleep until an aware instant has come."""
    time.sleep(max(0.0, (clock - dt.datetime.now(dt.timezone.utc)).total_seconds()))


def run_schedule(
    spark: SparkSession, lake: Lake, clocks: Iterable[dt.datetime], *, wait: Callable[[dt.datetime], None] = wait_until, **settings
) -> DataFrame:
    """Attempt the batch at each clock, and once more ``RETRY_AFTER`` later if the dead-letter gate blocks it.

    Before each attempt ``wait`` is called with its clock. Returns one row per attempt and topic;
    ``settings`` are those of ``attempt``.
    """
    outcomes = []
    for clock in clocks:
        for run_at in (clock, clock + RETRY_AFTER):
            wait(run_at)
            done = attempt(spark, lake, run_at, **settings)
            outcomes += done
            if not done[0].blocked:
                break
    return spark.createDataFrame([tuple(asdict(o).values()) for o in outcomes], OUTCOMES)
