"""Enrichment: add the derived balance and time columns in one projection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow.functions import derive as D


def add_derived_columns(df: DataFrame) -> DataFrame:
    """Every input column followed by the four derived columns."""
    return df.withColumns(D.derived_columns())


def with_derived(df: DataFrame, name: str) -> DataFrame:
    """Every input column plus one derived column."""
    return df.withColumn(name, D.derived_columns()[name])
