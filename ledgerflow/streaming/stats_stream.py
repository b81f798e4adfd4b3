"""Fraud statistics and CSV cleansing over streams of landed files.

All three jobs read a watched folder with Structured Streaming and keep
their progress in a checkpoint folder, so a stop and restart processes each
file exactly once.  Sinks are written from ``foreachBatch`` in an idempotent
way: a replayed micro-batch overwrites what its first attempt wrote.

* ``run_stats_stream`` keeps the running per-type statistics as streaming
  state (one row per type, so no watermark is needed) and replaces the
  target with the complete result after every trigger.
* ``run_stats_per_trigger`` appends one statistics batch per trigger, tagged
  with its batch id, the streaming counterpart of an incremental load.
* ``run_csv_quality_stream`` parses landed CSV files, appends valid rows,
  and quarantines malformed lines and gate-rejected rows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerflow.functions import measures as M
from ledgerflow.functions import rules as R
from ledgerflow.operators.quality import rejected_rows
from ledgerflow.operators.stats import fraud_stats
from ledgerflow.schema import TRANSACTIONS
from ledgerflow.sources.landed_csv import line_source_columns, parse_numbered, with_row_ids
from ledgerflow.sources.tables import ParquetTable


def run_stream(writer, trigger_available_now: bool, timeout_sec: float | None):
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    finished = query.awaitTermination(timeout_sec) if timeout_sec else query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if finished is False:
        query.stop()
        raise TimeoutError(f"the stream did not finish within {timeout_sec} seconds; a restart goes on where it stopped")
    return query


def transaction_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TRANSACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def running_stats(stream: DataFrame) -> DataFrame:
    """The flagship statistics as a streaming aggregate over valid rows."""
    return stream.where(R.gate()).groupBy("type").agg(*M.stats_measures())


def run_stats_stream(
    spark: SparkSession,
    folder: str,
    target: ParquetTable,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger_available_now: bool = True,
    timeout_sec: float | None = None,
):
    """Keep ``target`` equal to fraud statistics over every file seen in ``folder``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        target.replace(batch)

    writer = (
        running_stats(transaction_stream(spark, folder, max_files_per_trigger))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return run_stream(writer, trigger_available_now, timeout_sec)


def run_stats_per_trigger(
    spark: SparkSession,
    folder: str,
    target_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 1,
    trigger_available_now: bool = True,
    timeout_sec: float | None = None,
):
    """Append one statistics batch per trigger under ``target_path/batch_id=N``."""

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        stats = fraud_stats(batch, ordered=False)
        stats.write.mode("overwrite").parquet(f"{target_path}/batch_id={batch_id}")

    writer = (
        transaction_stream(spark, folder, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(append_batch)
    )
    return run_stream(writer, trigger_available_now, timeout_sec)


def landed_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw lines of landed files as they arrive, with the split each was read from.

    Quarantined lines are numbered per micro-batch from the split they were
    read from: a file arrives whole in one micro-batch, and its splits are
    read by separate tasks like any text scan, so no file is gathered in
    one task.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(*line_source_columns())


def run_csv_quality_stream(
    spark: SparkSession,
    folder: str,
    valid_path: str,
    quarantine_path: str,
    rejects_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger_available_now: bool = True,
    timeout_sec: float | None = None,
):
    """Parse arriving landed files into valid rows, quarantined lines and rejected rows."""

    def split_batch(batch: DataFrame, batch_id: int) -> None:
        numbered = with_row_ids(batch).persist()
        kept = [numbered]
        try:
            parsed = parse_numbered(numbered, folder)
            parsed = replace(parsed, classified=parsed.classified.persist())
            kept.append(parsed.classified)
            rows = parsed.rows
            rows.where(R.gate()).write.mode("overwrite").parquet(f"{valid_path}/batch_id={batch_id}")
            rejected_rows(rows).write.mode("overwrite").parquet(f"{rejects_path}/batch_id={batch_id}")
            parsed.quarantine.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        finally:
            for frame in kept:
                frame.unpersist()

    writer = (
        landed_line_stream(spark, folder, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(split_batch)
    )
    return run_stream(writer, trigger_available_now, timeout_sec)


def read_batches(spark: SparkSession, path: str, schema: T.StructType = TRANSACTIONS) -> DataFrame:
    """Rows of a folder of ``batch_id=N`` parts, without the batch column."""
    table = ParquetTable(path, schema)
    return table.read(spark).select(*schema.fieldNames())

