"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def number_within(spark: SparkSession, df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``df`` with its rows numbered from 0 within each value of ``group``, as column ``name``.

    A group may hold any share of the rows: it is numbered in parts, by hash of
    the ``order`` columns, and each part begins where the one before ends.
    """
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    counts = dealt.groupBy(group, "_part").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(group).orderBy("_part")) - F.col("_rows")
    firsts = counts.select(group, "_part", before.alias("_first"))
    own = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    numbered = dealt.withColumn("_own", own).join(firsts, [group, "_part"])
    return numbered.withColumn(name, F.col("_first") + F.col("_own") - 1).select(*[df[c] for c in df.columns if c != name], name)
