"""Run history kept as state-change rows in an append-only runs table.

A run moves pending (seq 1) -> running (seq 2) -> completed or failed
(seq 3).  Each change appends one row, so failed runs are stored as well as
completed ones.  Readers take, per task id, the row with the highest seq;
neither row order nor ``logged_at`` decides.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.schema import RUN_RECORD_COLUMNS, RUN_STATES
from ledgerflow.sources.tables import ParquetTable


def latest_states(runs: DataFrame) -> DataFrame:
    """One record per task id: the columns of its highest-seq state row."""
    latest = runs.groupBy("task_id").agg(
        F.max_by(F.struct(*[c for c in RUN_RECORD_COLUMNS if c != "task_id"]), "seq").alias("r")
    )
    return latest.select("task_id", "r.*")


def completed_runs(runs: DataFrame) -> DataFrame:
    """Runs whose latest state is exactly 'completed'."""
    return (
        latest_states(runs)
        .where(F.col("status") == "completed")
        .select("task_id", "type", "execution_time_sec", "finished_at")
    )


def run_status(runs: DataFrame, task_ids: DataFrame) -> DataFrame:
    """Current state of each requested id; ``found`` is false for unknown ids.

    ``task_ids`` has one column ``task_id``.  The lookup is a left join of
    the distinct requested ids with the latest states.
    """
    wanted = task_ids.select("task_id").distinct()
    latest = latest_states(runs).withColumn("found", F.lit(True))
    joined = wanted.join(latest, "task_id", "left")
    return joined.select(
        "task_id",
        F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        "status",
        "type",
        "execution_time_sec",
        "finished_at",
        "error",
    )


@dataclass
class RunLog:
    """The runs table at ``path``, in Parquet or as JSON records (``format="json"``)."""

    path: str
    format: str = "parquet"

    @property
    def table(self) -> ParquetTable:
        return ParquetTable(self.path, RUN_STATES, format=self.format)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)

    def record(self, spark: SparkSession, task_id: str, seq: int, status: str, kind: str, **extra) -> None:
        row = {
            "task_id": task_id,
            "seq": seq,
            "status": status,
            "type": kind,
            "execution_time_sec": extra.get("execution_time_sec"),
            "finished_at": extra.get("finished_at"),
            "error": extra.get("error"),
            "logged_at": datetime.now(timezone.utc),
        }
        self.table.append(spark.createDataFrame([row], RUN_STATES))


def run_tracked(spark: SparkSession, log: RunLog, task_id: str, kind: str, job: Callable[[], object]):
    """Run ``job`` as run ``task_id`` and record each state change in ``log``.

    The job's Spark work carries the run id as a session tag, so
    ``spark.interruptTag(task_id)`` cancels the run.  A failure is recorded
    with its message and raised again; the job itself leaves its target and
    mark untouched then.
    """
    log.record(spark, task_id, 1, "pending", kind)
    tag = task_id.replace(",", "_")  # tags cannot hold commas
    started = time.monotonic()
    try:
        log.record(spark, task_id, 2, "running", kind)
        spark.addTag(tag)
        try:
            result = job()
        finally:
            spark.removeTag(tag)
    except Exception as exc:
        log.record(spark, task_id, 3, "failed", kind, error=str(exc))
        raise
    duration = round(max(time.monotonic() - started, 0.0), 2)
    finished = datetime.now().isoformat()
    log.record(spark, task_id, 3, "completed", kind, execution_time_sec=duration, finished_at=finished)
    return result
