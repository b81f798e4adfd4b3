"""Leave out rows that cannot match a set of keys, before a join moves them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter has at most so many 64-bit words (4 MB with their numbers), whatever the number of keys.
WORDS = 1 << 18


def _word(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(WORDS))


def _bits(name: str) -> Column:
    return F.expr(" | ".join(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64(`{name}`, 1), {at}) & 63 as int))" for at in (0, 6)))


def mark_possible(df: DataFrame, column: str, keys: DataFrame, name: str = "_possible") -> DataFrame:
    """``df`` with a boolean that is true wherever ``column`` is in ``keys``, a frame with that one column, and rarely elsewhere.

    A Bloom filter of fixed size is sent to every task.  With very many keys it is
    true more often, but never false for a key.
    """
    words = keys.select(_word(F.col(column)).alias("_word"), _bits(column).alias("_bits")).groupBy("_word").agg(F.bit_or("_bits").alias("_filter"))
    probed = df.withColumn("_word", _word(F.col(column))).withColumn("_bits", _bits(column)).join(F.broadcast(words), "_word", "left")
    hit = F.coalesce(F.col("_filter").bitwiseAND(F.col("_bits")) == F.col("_bits"), F.lit(False))
    return probed.withColumn(name, hit).select(*df.columns, name)
