"""Aggregate measures of the fraud statistics.

All four are decomposable (count, sum, average), so Spark computes them as a
partial aggregate in every map task and a final aggregate after a shuffle of
one row per group and task: a hot transaction type costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def amount_count() -> Column:
    """Rows per group, despite the name."""
    return F.count(F.lit(1)).alias("amount_count")


def total_amount(amount: str = "amount") -> Column:
    """Sum of the amount, rounded to two places; NaN when any amount is NaN."""
    return F.round(F.sum(amount), 2).alias("total_amount")


def fraud_percentage(label: str = "isFraud") -> Column:
    """Mean of the fraud label, then times 100, then rounded to two places."""
    return F.round(F.avg(label) * 100, 2).alias("fraud_percentage")


def fraud_count(label: str = "isFraud") -> Column:
    """Sum of the fraud label, as a bigint."""
    return F.sum(label).cast("bigint").alias("fraud_count")


def stats_measures(amount: str = "amount", label: str = "isFraud") -> list[Column]:
    return [amount_count(), total_amount(amount), fraud_percentage(label), fraud_count(label)]


def percentage(part: Column, whole: Column) -> Column:
    """part / whole * 100 rounded to two places, dividing first."""
    return F.round(part / whole * 100, 2)
