"""Keep a copy of a table equal to its source, edits and deletions included, which a load mark never sees.

The copy is stored in ranges of its key.  Both sides reduce each range to one digest
in the pass that reads them, so only ranges that differ are read again.  Within
these, digests of smaller ranges say where to compare row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.sources.tables import stage
from ledgerflow.sources.versions import VersionedTable
from ledgerflow.storage import new_work_dir

RANGE = "key_range"
#: Keys in one stored range.
RANGE_KEYS = 1_000_000
#: Smaller ranges that a differing one is split into.
SPLITS = 64
#: A source is asked for at most so many intervals of keys; the closest ones are joined.
INTERVALS = 100


def mirror_table(path: str, schema: T.StructType) -> VersionedTable:
    """A copy of a table with ``schema``, stored by ranges of its key."""
    return VersionedTable(path, T.StructType([*schema.fields, T.StructField(RANGE, T.LongType())]), partition_by=(RANGE,))


def with_ranges(rows: DataFrame, key: str, range_keys: int = RANGE_KEYS) -> DataFrame:
    return rows.where(F.col(key).isNotNull()).withColumn(RANGE, F.floor(F.col(key) / range_keys).cast("long"))


def _digests(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes of a row; NULLs are hashed as such, since Spark's hash passes over them."""
    missing = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return [F.xxhash64(F.lit(seed), missing, *columns).alias(f"digest{seed}") for seed in (1, 2)]


def differing(source: DataFrame, copy: DataFrame, place: Column, columns: Sequence[str]) -> DataFrame:
    """The values of ``place`` for which the two sides hold different rows, as column ``place``."""
    def reduced(side: DataFrame) -> DataFrame:
        rows = side.select(place.alias("place"), *_digests(columns))
        return rows.groupBy("place").agg(F.count("*").alias("n"), F.bit_xor("digest1").alias("x"), F.bit_xor("digest2").alias("y"))

    both = reduced(source).union(reduced(copy))
    same = (F.count("*") == 2) & (F.count_distinct("n", "x", "y") == 1)
    return both.groupBy("place").agg(same.alias("same")).where(~F.col("same")).select("place")


def key_intervals(ranges: Sequence[int], range_keys: int, most: int = INTERVALS) -> list[tuple[int, int]]:
    """Intervals [from, to) of keys that cover the ranges, joined across the smallest gaps until few are left."""
    ranges = sorted(ranges)
    gaps = sorted((b - a, i) for i, (a, b) in enumerate(zip(ranges, ranges[1:])) if b - a > 1)
    cuts = sorted(i for _, i in gaps[max(0, len(gaps) - most + 1) :])
    starts, ends = [0, *(i + 1 for i in cuts)], [*cuts, len(ranges) - 1]
    return [(ranges[a] * range_keys, (ranges[b] + 1) * range_keys) for a, b in zip(starts, ends)]


def sync_changes(spark: SparkSession, source: DataFrame, copy: VersionedTable, key: str, range_keys: int = RANGE_KEYS) -> DataFrame:
    """Make ``copy`` equal to ``source``; returns (key, change) of every row that differed.

    ``change`` is ``inserted``, ``deleted`` or ``updated``.  NULL equals NULL and NaN equals
    NaN.  ``key`` is a whole number that no two rows of a side share; rows without one are
    not copied.  Only stored ranges that differ are written anew, as one new version of
    the copy, from the same rows that were compared.  An empty source empties the copy.
    """
    columns = [name for name in copy.schema.fieldNames() if name != RANGE]
    offered, stored = with_ranges(source.select(*columns), key, range_keys), copy.read(spark)
    ranges = [row[0] for row in differing(offered, stored, F.col(RANGE), columns).collect()]  # one number for each stored range at most
    if not ranges:
        return spark.createDataFrame([], T.StructType([source.schema[key], T.StructField("change", T.StringType())]))
    within = F.lit(False)
    for low, high in key_intervals(ranges, range_keys):  # plain comparisons, which a file or database source uses to skip rows
        within = within | (F.col(key) >= low) & (F.col(key) < high)
    changed = F.broadcast(spark.createDataFrame([(r,) for r in ranges], f"{RANGE} long"))
    fresh = stage(spark, offered.where(within).join(changed, RANGE, "left_semi").select(*columns, RANGE), new_work_dir(spark, "changed-ranges"))
    old = stored.where(F.col(RANGE).isin(ranges) if len(ranges) <= INTERVALS else within).join(changed, RANGE, "left_semi")
    piece = F.floor(F.col(key) / max(1, range_keys // SPLITS)).cast("long")
    pieces = stage(spark, differing(fresh, old, piece, columns), new_work_dir(spark, "changed-pieces"))

    def doubtful(side: DataFrame, name: str) -> DataFrame:
        rows = side.withColumn("place", piece).join(pieces, "place", "left_semi")
        return rows.select(key, F.struct(*_digests(columns)).alias(name))

    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").when(F.col("old") != F.col("new"), "updated")
    compared = doubtful(fresh, "new").join(doubtful(old, "old"), key, "full").select(key, change.alias("change")).where("change is not null")
    changes = stage(spark, compared, new_work_dir(spark, "changes"))
    copy.replace_partitions(fresh, emptied=ranges)
    return changes
