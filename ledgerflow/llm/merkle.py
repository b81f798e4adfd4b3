"""A Merkle manifest of a table: one root digest that vouches for every row, and a proof for each.

Rows are leaves, and every eight consecutive digests have a parent, up to one root
for each group (such as a language); the group roots have a tree of their own.  All
digests of a level within an aligned block of leaves are kept as one hexadecimal
string, so parents are digests of its fixed-width substrings, and the siblings that
a proof needs are what flanks a row's own digest in its run.  The blocks' topmost
digests are the leaves of the next, smaller pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.sources.tables import stage
from ledgerflow.storage import new_work_dir

FANOUT = 8
HEX = 64
#: Levels that one block covers, and the leaves under it.
LEVELS = 2
BLOCK = FANOUT**LEVELS
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of the values, each with its length in bytes, so that no two rows read alike; null is ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(path, leaf, lambda digest, beside: F.sha2(F.concat(beside["left"], digest, beside["right"]), 256))


def siblings(path: Column) -> Column:
    """All digests of a proof as one string, level by level, from left to right."""
    return F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), "")


def _placed(spark: SparkSession, nodes: DataFrame, order: str) -> DataFrame:
    """``nodes`` with ``place``, their number from 0 in their ``tree``, and ``size``, the tree's number of nodes.

    After a sort over all trees, a tree's rows follow each other in every partition,
    so the few counts of each partition are enough to number trees of any size.
    """
    ordered = nodes.orderBy("tree", order, "digest").withColumn("at", F.monotonically_increasing_id())
    ordered = stage(spark, ordered, new_work_dir(spark, "leaves")).withColumn("part", F.shiftright("at", 33))
    runs = ordered.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return ordered.join(runs, ["tree", "part"]).select("tree", "size", (F.col("at") + F.col("shift")).alias("place"), "digest", "item")


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / (FANOUT * HEX)).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * FANOUT * HEX + 1, F.lit(FANOUT * HEX)), 256)), "")


def _beside(level: str, at: Column) -> Column:
    """The digests of a run on both sides of the one at place ``at`` of a level."""
    within = at % FANOUT
    left = F.substring(level, (at - within) * HEX + 1, within * HEX)
    right = F.substring(level, (at + 1) * HEX + 1, (FANOUT - 1 - within) * HEX)
    return F.struct(left.alias("left"), right.alias("right"))


def _climb(spark: SparkSession, nodes: DataFrame, largest: int, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(tree, place, item, digest, path, subroot, root) of all ``nodes``, whose largest tree has ``largest`` of them.

    ``crown`` says what stands above the trees' own roots.
    """
    member = F.struct(F.col("place"), "digest", "item")
    blocks = nodes.groupBy("tree", "size", F.floor(F.col("place") / BLOCK).alias("block")).agg(F.array_sort(F.collect_list(member)).alias("members"))
    blocks = blocks.withColumn("level0", F.array_join("members.digest", ""))
    for k in range(LEVELS):  # a tree ends at the level that has one digest
        blocks = blocks.withColumn(f"level{k + 1}", F.when(F.col("size") > FANOUT**k, _parents(F.col(f"level{k}"))))
    blocks = stage(spark, blocks, new_work_dir(spark, "blocks"))
    top = F.coalesce(*[f"level{k}" for k in range(LEVELS, -1, -1)])
    tops = blocks.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("place"), top.alias("digest"), F.lit(0).alias("item"))
    above = _climb(spark, tops, -(-largest // BLOCK), crown) if largest > BLOCK else crown(tops)
    above = above.select("tree", F.col("place").alias("block"), F.col("path").alias("above"), "subroot", "root")
    at = F.pmod("place", F.lit(BLOCK)).cast("int")
    steps = [F.when(F.col("size") > FANOUT**k, _beside(f"level{k}", F.floor(at / FANOUT**k).cast("int"))) for k in range(LEVELS)]
    rows = blocks.join(above, ["tree", "block"]).select("*", F.inline("members"))
    return rows.select("tree", "place", "item", "digest", F.concat(F.array_compact(F.array(*steps)), "above").alias("path"), "subroot", "root")


def build_manifest(
    spark: SparkSession, rows: DataFrame, columns: Sequence[str] = COLUMNS, group: str = "lang", order: str = "doc_id", keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The columns ``keep`` of every row with its ``leaf``, ``subroot``, ``root`` and ``path``.

    ``leaf`` is the digest of ``columns``.  Rows with the same ``group`` form a tree in
    the ``order`` column's ascending order, null first; rows equal in it follow their
    leaves' order, so the manifest does not depend on how the table is stored.  Group
    roots are ordered by the group's UTF-8 bytes, null first.  A group of one row has that
    row's leaf as its root.  ``path`` holds the ``left`` and ``right`` siblings from
    the leaf up to ``root``.  An empty table has no rows and no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    item = F.struct(F.col(order).alias("order"), F.struct(*[F.col(name).alias(f"c{i}") for i, name in enumerate(keep)]).alias("kept"))
    leaves = rows.select(tree.alias("tree"), row_digest([F.col(name) for name in columns]).alias("digest"), item.alias("item"))
    leaves = _placed(spark, leaves, "item.order")

    def nothing_above(roots: DataFrame) -> DataFrame:
        none = F.array().cast("array<struct<left:string,right:string>>")
        return roots.select("tree", "place", none.alias("path"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))

    def largest(placed: DataFrame) -> int:
        return placed.agg(F.max("size")).first()[0] or 0

    def group_roots(roots: DataFrame) -> DataFrame:
        inner = _placed(spark, roots.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("item")), "item")
        found = _climb(spark, inner, largest(inner), nothing_above)
        return found.select(F.col("item").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot"), "root")

    found = _climb(spark, leaves, largest(leaves), group_roots)
    kept = [F.col(f"item.kept.c{i}").alias(name) for i, name in enumerate(keep)]
    return found.select(*kept, F.col("digest").alias("leaf"), "subroot", "root", "path")
