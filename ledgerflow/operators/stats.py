"""Fraud statistics per transaction type, and operators over statistics tables.

``fraud_stats`` is the flagship: quality gate, derived columns, then one
grouped aggregate by ``type`` exactly as stored (NULL is a group) and an
order by the rounded fraud percentage.  The derived columns are not read by
the aggregate, so Catalyst prunes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import measures as M
from ledgerflow.functions import rules as R
from ledgerflow.operators.enrich import add_derived_columns
from ledgerflow.operators.quality import quality_gate
from ledgerflow.schema import STATS_COLUMNS


def aggregate_stats(df: DataFrame, keys: Sequence[str] = ("type",)) -> DataFrame:
    """Group valid rows by ``keys`` and compute the four measures."""
    return df.groupBy(*keys).agg(*M.stats_measures())


def fraud_rate_order(key: str = "type") -> list[Column]:
    """Highest rounded percentage first; ties by key ascending, NULL first."""
    return [F.col("fraud_percentage").desc(), F.col(key).asc_nulls_first()]


def fraud_stats(df: DataFrame, ordered: bool = True) -> DataFrame:
    """Fraud statistics per type over the rows the quality gate keeps."""
    stats = aggregate_stats(add_derived_columns(quality_gate(df)))
    return stats.orderBy(*fraud_rate_order()) if ordered else stats


def fraud_stats_by(df: DataFrame, derived: str) -> DataFrame:
    """Fraud statistics per (derived column, type), e.g. per day or per hour."""
    return aggregate_stats(add_derived_columns(quality_gate(df)), keys=(derived, "type"))


def rank_by_fraud_rate(stats: DataFrame) -> DataFrame:
    """type, fraud_percentage and a 1-based position in fraud-rate order.

    The input holds one row per type group, a small aggregated table, so
    the unpartitioned window runs over a handful of rows.
    """
    order = Window.orderBy(*fraud_rate_order())
    return stats.select("type", "fraud_percentage", F.row_number().over(order).alias("position"))


def per_type_load_counts(df: DataFrame, keys: Sequence[str] = ("type",), mark: str = "step") -> DataFrame:
    """One pass over the unfiltered source: rows read and the valid-row measures per group.

    ``rows_read`` counts every row, ``amount_count`` only valid ones; the
    other measures ignore invalid rows through ``when``.  Groups without a
    valid row keep ``amount_count`` 0.  ``max_mark`` is the largest value of the
    expression ``mark`` before cleansing, so a load can pin its mark from the same scan.
    """
    valid = R.is_valid()
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(valid).alias("amount_count"),
        F.round(F.sum(F.when(valid, F.col("amount"))), 2).alias("total_amount"),
        F.round(F.avg(F.when(valid, F.col("isFraud"))) * 100, 2).alias("fraud_percentage"),
        F.sum(F.when(valid, F.col("isFraud"))).cast("bigint").alias("fraud_count"),
        F.max(F.expr(mark)).alias("max_mark"),
    )


def stats_from_load_counts(counts: DataFrame) -> DataFrame:
    """The fraud statistics rows of a ``per_type_load_counts`` table."""
    return counts.where(F.col("amount_count") > 0).select(*STATS_COLUMNS)


def load_counts_by_type(df: DataFrame) -> DataFrame:
    """Per type: rows read, rows valid and rows rejected."""
    valid = R.is_valid()
    return (
        df.groupBy("type")
        .agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(valid).alias("rows_valid"))
        .withColumn("rows_rejected", F.col("rows_read") - F.col("rows_valid"))
    )


def stage_counts(counts: DataFrame) -> DataFrame:
    """One-row summary of a load from its per-type counts table.

    rows_read, rows_valid, rows_rejected, groups (types with a valid row),
    rows_written (groups, or 0 when the write is skipped) and skipped.
    """
    summary = counts.agg(
        F.coalesce(F.sum("rows_read"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum("amount_count"), F.lit(0)).cast("bigint").alias("rows_valid"),
        F.count_if(F.col("amount_count") > 0).alias("groups"),
    )
    return summary.select(
        "rows_read",
        "rows_valid",
        (F.col("rows_read") - F.col("rows_valid")).alias("rows_rejected"),
        "groups",
        F.when(F.col("groups") > 0, F.col("groups")).otherwise(F.lit(0)).cast("bigint").alias("rows_written"),
        (F.col("groups") == 0).alias("skipped"),
    )


def rollup_stats(stats: DataFrame) -> DataFrame:
    """Roll many appended statistics batches up to one row per type.

    Counts and totals are summed; the percentage is recomputed from the
    summed counts, never averaged from stored percentages.
    """
    summed = stats.groupBy("type").agg(
        F.sum("amount_count").cast("bigint").alias("amount_count"),
        F.round(F.sum("total_amount"), 2).alias("total_amount"),
        F.sum("fraud_count").cast("bigint").alias("fraud_count"),
    )
    return summed.select(
        "type",
        "amount_count",
        "total_amount",
        M.percentage(F.col("fraud_count"), F.col("amount_count")).alias("fraud_percentage"),
        "fraud_count",
    )


def merge_stats(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch into a one-row-per-type target, matching types NULL-safely.

    A type in both gets counts and totals summed and the percentage
    recomputed; a type on one side only is kept as it is.  Both sides hold
    one row per type, so the full outer join is between two small tables.
    """
    t = target.alias("t")
    b = batch.alias("b")
    joined = t.join(b, F.col("t.type").eqNullSafe(F.col("b.type")), "full_outer")
    both = F.col("t.amount_count").isNotNull() & F.col("b.amount_count").isNotNull()
    count = F.col("t.amount_count") + F.col("b.amount_count")
    frauds = F.col("t.fraud_count") + F.col("b.fraud_count")
    return joined.select(
        F.coalesce(F.col("t.type"), F.col("b.type")).alias("type"),
        F.when(both, count).otherwise(F.coalesce("t.amount_count", "b.amount_count")).alias("amount_count"),
        F.when(both, F.round(F.col("t.total_amount") + F.col("b.total_amount"), 2))
        .otherwise(F.coalesce("t.total_amount", "b.total_amount"))
        .alias("total_amount"),
        F.when(both, M.percentage(frauds, count))
        .otherwise(F.coalesce("t.fraud_percentage", "b.fraud_percentage"))
        .alias("fraud_percentage"),
        F.when(both, frauds).otherwise(F.coalesce("t.fraud_count", "b.fraud_count")).alias("fraud_count"),
    )


def reconcile_increments(batches: DataFrame, full: DataFrame) -> DataFrame:
    """Compare summed incremental batches with a full load's statistics per type.

    rows_outside is the valid rows no window holds (those with a NULL step);
    agree when there are none and the fraud counts match.
    """
    inc = batches.groupBy("type").agg(
        F.sum("amount_count").cast("bigint").alias("count_increments"),
        F.sum("fraud_count").cast("bigint").alias("frauds_increments"),
    )
    fl = full.select(
        "type",
        F.col("amount_count").alias("count_full"),
        F.col("fraud_count").alias("frauds_full"),
    )
    joined = inc.alias("i").join(fl.alias("f"), F.col("i.type").eqNullSafe(F.col("f.type")), "full_outer")
    out = joined.select(
        F.coalesce(F.col("i.type"), F.col("f.type")).alias("type"),
        F.coalesce("count_increments", F.lit(0)).cast("bigint").alias("count_increments"),
        F.coalesce("count_full", F.lit(0)).cast("bigint").alias("count_full"),
        F.coalesce("frauds_increments", F.lit(0)).cast("bigint").alias("frauds_increments"),
        F.coalesce("frauds_full", F.lit(0)).cast("bigint").alias("frauds_full"),
    )
    out = out.withColumn("rows_outside", F.col("count_full") - F.col("count_increments"))
    return out.withColumn(
        "agree", (F.col("rows_outside") == 0) & (F.col("frauds_increments") == F.col("frauds_full"))
    )


def flag_rule_quality(df: DataFrame, keys: Sequence[str] = ("type",)) -> DataFrame:
    """How well the rule flag ``isFlaggedFraud`` finds labelled fraud, per group of valid rows.

    rows, frauds, flagged and flagged_frauds are counts; flag_precision is
    the share of flagged rows that are fraud and flag_recall the share of
    frauds that are flagged, as percentages with two places (NULL when the
    denominator is 0).  One partial + final aggregate.
    """
    valid = quality_gate(df)
    counts = valid.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("isFraud") == 1).alias("frauds"),
        F.count_if(F.col("isFlaggedFraud") == 1).alias("flagged"),
        F.count_if((F.col("isFraud") == 1) & (F.col("isFlaggedFraud") == 1)).alias("flagged_frauds"),
    )
    return counts.select(
        *keys,
        "rows",
        "frauds",
        "flagged",
        "flagged_frauds",
        F.when(F.col("flagged") > 0, M.percentage(F.col("flagged_frauds"), F.col("flagged"))).alias("flag_precision"),
        F.when(F.col("frauds") > 0, M.percentage(F.col("flagged_frauds"), F.col("frauds"))).alias("flag_recall"),
    )


def merchant_daily_volume(df: DataFrame) -> DataFrame:
    """Per merchant recipient (``M`` prefix) and day: valid rows and their total amount.

    Grouping by (recipient, day) is decomposable, so the busiest merchant is
    pre-aggregated in every task before the shuffle.
    """
    valid = add_derived_columns(quality_gate(df)).where(F.col("nameDest").startswith("M"))
    return valid.groupBy("nameDest", "transaction_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.round(F.sum("amount"), 2).alias("total_amount"),
    )


def sender_daily_stats(df: DataFrame) -> DataFrame:
    """Fraud statistics per sender account and day over valid rows.

    Senders are skewed; the four measures are decomposable, so a sender with
    a large share of the rows is pre-aggregated in every task.
    """
    return aggregate_stats(add_derived_columns(quality_gate(df)), keys=("nameOrig", "transaction_day"))
