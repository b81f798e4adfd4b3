"""Statistics tables that are updated in part: by day when rows arrive late, by type when a batch is merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions import derive as D
from ledgerflow.operators.stats import fraud_stats_by, merge_stats
from ledgerflow.plans.ingest import unseen_rows
from ledgerflow.schema import FRAUD_STATS
from ledgerflow.sources.tables import ParquetTable, stage
from ledgerflow.storage import new_work_dir

DAILY_STATS = T.StructType([T.StructField("transaction_day", T.LongType()), *FRAUD_STATS.fields])
TYPE_STATS = T.StructType([*FRAUD_STATS.fields, T.StructField("type_key", T.StringType())])


def daily_stats_table(path: str) -> ParquetTable:
    """Fraud statistics per day and type, stored by day."""
    return ParquetTable(path, DAILY_STATS, partition_by=("transaction_day",))


def refresh_daily_stats(spark: SparkSession, table: ParquetTable, target: ParquetTable, arrivals: DataFrame) -> DataFrame:
    """Append the arrivals that ``table`` lacks, and redo the statistics of their days only; returns these days.

    The statistics are written before the rows are appended.  A run that stops in
    between is simply repeated: its rows still count as new, so their days are
    redone.  The other way round, these days would stay out of date.
    """
    fresh = unseen_rows(spark, table, arrivals)
    day = D.transaction_day()
    touched = stage(spark, fresh.select(day.alias("day")).distinct(), new_work_dir(spark, "touched-days"))
    if touched.isEmpty():
        return touched
    # The join below picks the days; this range, which the scan knows, lets it skip files of all others.
    first, last = touched.agg(F.min("day"), F.max("day")).first()
    near = F.col("step").isNull()
    if first is not None:
        near |= F.col("step").between(24 * first, 24 * last + 23)
    grown = table.read(spark).filter(near).unionByName(fresh)
    redone = grown.join(touched, day.eqNullSafe(F.col("day")), "left_semi")
    # Stored first, so that a failure in the computation leaves the old days in place.
    stats = stage(spark, fraud_stats_by(redone, "transaction_day"), new_work_dir(spark, "daily-stats"))
    target.replace_partitions(stats)
    table.append(fresh)
    return touched


def type_stats_table(path: str) -> ParquetTable:
    """Fraud statistics with one row per type, each stored by its ``type_key``."""
    return ParquetTable(path, TYPE_STATS, partition_by=("type_key",))


def with_type_key(stats: DataFrame) -> DataFrame:
    """Add a folder name for each type: of fixed length, and different for NULL and empty text."""
    return stats.withColumn("type_key", F.coalesce(F.sha2("type", 256), F.lit("null")))


def upsert_stats(spark: SparkSession, target: ParquetTable, batch: DataFrame) -> None:
    """Merge ``batch``, one row per type, into ``target``: only the types in the batch are rewritten.

    Merging the same batch again adds it again.
    """
    batch = stage(spark, with_type_key(batch), new_work_dir(spark, "batch"))
    touched = target.read(spark).join(batch.select("type_key"), "type_key", "left_semi")
    merged = merge_stats(touched.drop("type_key"), batch.drop("type_key"))
    # Stored first, as the merge reads what is about to be replaced.
    target.replace_partitions(stage(spark, with_type_key(merged), new_work_dir(spark, "merged")))
