"""Alerts for accounts that send several transactions in quick succession, over a stream of postings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.streaming.stats_stream import run_stream

GAP_MINUTES = 60
LEAST = 3
#: How much later than younger postings one may arrive.
LATE = "1 hour"
POSTINGS = T.StructType([T.StructField("txn_id", T.LongType()), T.StructField("nameOrig", T.StringType()), T.StructField("posted_at", T.TimestampType())])
ALERTS = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("first_posted_at", T.TimestampType()),
        T.StructField("last_posted_at", T.TimestampType()),
        T.StructField("transactions", T.LongType()),
    ]
)


def find_bursts(postings: DataFrame, gap_minutes: int = GAP_MINUTES, least: int = LEAST, late: str = LATE) -> DataFrame:
    """One row for each burst of ``least`` or more postings of one sender, each at most ``gap_minutes`` after the one before.

    Works on a stream, where a burst appears once no posting can join it any more, and
    on a whole table.  Rows that share a ``txn_id`` count once.  State holds open bursts
    and recent ids only.
    """
    session = F.session_window("posted_at", f"{gap_minutes} minutes")  # a posting right at a session's end still joins it
    timed = postings.select("txn_id", "nameOrig", "posted_at").withWatermark("posted_at", late)
    once = timed.dropDuplicatesWithinWatermark(["txn_id"]) if postings.isStreaming else timed.dropDuplicates(["txn_id"])
    bursts = once.groupBy(session, "nameOrig").agg(
        F.min("posted_at").alias("first_posted_at"), F.max("posted_at").alias("last_posted_at"), F.count("nameOrig").alias("transactions")
    )
    return bursts.where(F.col("transactions") >= least).select(F.col("nameOrig").alias("account"), *ALERTS.fieldNames()[1:])


def end_of_feed(spark: SparkSession, at: datetime) -> DataFrame:
    """A posting without a sender: when it arrives, bursts that ended well before ``at`` are complete."""
    return spark.createDataFrame([(None, None, at)], POSTINGS)


def run_alert_stream(
    spark: SparkSession, folder: str, alerts: str, checkpoint: str, trigger_available_now: bool = True, timeout_sec: float | None = None, **rule
) -> None:
    """Watch ``folder`` for files of postings and write bursts under ``alerts/batch_id=N``.

    Stopped and started again with the same ``checkpoint``, the stream goes on with the
    bursts that were open; a batch that is repeated overwrites its first attempt.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{alerts}/batch_id={batch_id}")

    stream = spark.readStream.schema(POSTINGS).parquet(folder)
    writer = find_bursts(stream, **rule).writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    run_stream(writer, trigger_available_now, timeout_sec)
