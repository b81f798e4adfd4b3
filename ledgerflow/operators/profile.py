"""Profiling and duplicate handling over transaction rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.schema import TRANSACTION_COLUMNS

# The transaction types the source is documented to hold, spelled exactly.
KNOWN_TYPES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")


def dedupe_exact(df: DataFrame, columns: Sequence[str] = TRANSACTION_COLUMNS) -> DataFrame:
    """One row per distinct row; NULL equals NULL and NaN equals NaN.

    A hash aggregate over every column: map tasks drop their local repeats
    before the shuffle, so even one row repeated a third of the time reaches
    the reducers as one row per task.
    """
    return df.select(*columns).dropDuplicates()


def duplicate_rows(df: DataFrame, columns: Sequence[str] = TRANSACTION_COLUMNS) -> DataFrame:
    """Distinct rows that occur at least twice, with ``copies``."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def type_value_profile(df: DataFrame, known: Sequence[str] = KNOWN_TYPES) -> DataFrame:
    """Per stored ``type`` spelling: rows, and whether it is exactly a known type."""
    return (
        df.groupBy("type")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("known", F.coalesce(F.col("type").isin(*known), F.lit(False)))
    )


def column_null_counts(df: DataFrame) -> DataFrame:
    """Per column: the row count, NULLs, and NaNs (0 for non-floating columns).

    One global aggregate computes every count in a single scan; the wide row
    is unpivoted to one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for field in df.schema.fields:
        c = F.col(field.name)
        aggs.append(F.count_if(c.isNull()).alias(f"{field.name}__nulls"))
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"{field.name}__nans"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{field.name}__nans"))
    wide = df.agg(*aggs)
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(field.name).alias("column_name"),
                    F.col("__rows").alias("rows"),
                    F.col(f"{field.name}__nulls").alias("nulls"),
                    F.col(f"{field.name}__nans").alias("nans"),
                )
                for field in df.schema.fields
            ]
        )
    )
    return wide.select(stacked)
