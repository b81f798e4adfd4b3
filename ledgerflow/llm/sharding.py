"""Cut a corpus into shards of equal size that each hold similar documents.

A k-d tree over metadata: each node is split along its widest dimension at the
weighted median, until every leaf holds its share of the bytes.  All nodes of a
level are split together.  A median is found from histograms that Spark adds up,
each finer than the last, so that no node's rows ever meet in one place.

Copies of a text stay together, so the tree works on distinct texts.  Texts whose
copies take a noticeable part of a shard get their places first, and the leaves
take what room is left.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.ranks import number_within
from ledgerflow.sources.tables import stage
from ledgerflow.storage import new_work_dir

BIN_BITS = 12
BINS = 1 << BIN_BITS
#: Shares of a shard: how exactly cuts meet it, and from when on a text's copies are placed before the others.
TOLERANCE = 0.001
LARGE = 0.01
#: Texts are ordered within one step of a dimension by their checksum, with this many bits in whole bins.
KEY_BITS = 36
#: Copies that exceed a shard are dealt out by as many bits of their ids' hashes.
ID_BITS = 24


@dataclass
class Cut:
    """Where a node is split: left are smaller steps of the dimension, and in ``step`` smaller keys."""

    node: int
    first: int  # its leaves are a range of shards
    leaves: int
    dimension: int = 0
    low: float = 0.0
    width: float = 1.0
    step: int = -1  # not known yet
    key: int = 0
    bits: int = KEY_BITS  # of the key that are still open
    before: int = 0  # bytes left of the open range
    total: int = 0


def _table(spark: SparkSession, cuts: list[Cut]) -> DataFrame:
    """The cuts of a level, at most one for each leaf, as a table that every task gets."""
    rows = [(c.node, c.dimension, c.low, c.width, c.step, c.key, c.bits) for c in cuts]
    schema = "_node int, _dimension int, _low double, _width double, _step int, _key long, _open int"
    return F.broadcast(spark.createDataFrame(rows, schema))


def _step(dimensions: list[str]) -> Column:
    value = F.array(*dimensions)[F.col("_dimension")]
    return F.least(F.lit(BINS - 1), F.floor((value - F.col("_low")) / F.col("_width") * BINS)).cast("int")


def _split(spark: SparkSession, rows: DataFrame, dimensions: list[str], cuts: list[Cut], room: list[float], exact: float) -> None:
    """Find where to cut each node so that its leaves on either side get bytes by their ``room``, to within ``exact``."""
    spans = [F.min(d).alias(f"low{i}") for i, d in enumerate(dimensions)] + [F.max(d).alias(f"high{i}") for i, d in enumerate(dimensions)]
    extents = {row["_node"]: row for row in rows.groupBy("_node").agg(F.sum("bytes").alias("total"), *spans).collect()}
    open_ = []
    for cut in cuts:
        if (row := extents.get(cut.node)) is None:
            continue
        cut.total = row["total"]
        widths = [row[f"high{i}"] - row[f"low{i}"] for i in range(len(dimensions))]
        cut.dimension = max(range(len(widths)), key=widths.__getitem__)
        cut.low, cut.width = row[f"low{cut.dimension}"], max(widths[cut.dimension], 1e-300)
        open_.append(cut)
    while open_:
        joined = rows.join(_table(spark, open_), "_node").withColumn("_at", _step(dimensions))
        inside = (F.col("_step") < 0) | (F.col("_at") == F.col("_step")) & (F.expr("shiftrightunsigned(key, _open)") == F.expr("shiftrightunsigned(_key, _open)"))
        bin_ = F.when(F.col("_step") < 0, F.col("_at")).otherwise(F.expr(f"shiftrightunsigned(key, _open - {BIN_BITS}) & {BINS - 1}"))
        counts: dict[int, list] = {}
        for node, *bin_ in joined.filter(inside).groupBy("_node", bin_.alias("bin")).agg(F.sum("bytes"), F.min("key") == F.max("key")).collect():
            counts.setdefault(node, []).append(bin_)
        left = []
        for cut in open_:
            left_room, all_room = (sum(room[cut.first : cut.first + n]) for n in (cut.leaves // 2, cut.leaves))
            target = cut.total * left_room / all_room if all_room else cut.total / 2
            for at, size, alone in sorted(counts[cut.node]):
                if cut.before + size >= target:
                    break
                cut.before += size
            if cut.step < 0:
                cut.step = int(at)
            else:
                cut.bits -= BIN_BITS
                cut.key += int(at) << cut.bits
            if cut.bits and not alone and size > exact:
                left.append(cut)
            elif target - cut.before > size / 2:  # the last bin goes to the nearer side
                cut.key += 1 << cut.bits
        open_ = left


def place_large(groups: list[tuple[int, int]], shards: int, target: float) -> tuple[list[tuple[int, float, int]], list[float]]:
    """Where texts with many copies go, and the room that each shard has left.

    ``groups`` are (number, bytes).  Each goes whole into the emptiest shard, the
    largest first.  Only one that exceeds a shard is split.  A place is (number, share
    of the copies up to which it holds, shard).
    """
    room = [(-target, shard) for shard in range(shards)]
    heapq.heapify(room)
    places = []
    for number, size in sorted(groups, key=lambda group: (-group[1], group[0])):
        left = float(size)
        while left > 0:
            free, shard = heapq.heappop(room)
            part = left if size <= target or -free <= 0 else min(left, -free)
            left -= part
            places.append((number, 1 - left / size if left > 1e-6 * size else 1.0, shard))
            left = left if left > 1e-6 * size else 0.0
            heapq.heappush(room, (free + part, shard))
    return places, [max(0.0, -free) for free, _ in sorted(room, key=lambda at: at[1])]


def shard_documents(spark: SparkSession, documents: DataFrame, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of all ``documents``.

    Give the number of shards, or the bytes that each should hold.  ``size`` is the
    text's UTF-8 bytes plus 8 for the id; shards differ in it by about a thousandth
    of their size for each level of the tree, or by one long document.  The tree's
    dimensions are the text's length, language and source; unknown ones count as a
    value of their own.  Equal texts share a shard, unless together they exceed one.
    ``slot`` numbers a shard's documents from 0.  A null text has 8 bytes and
    checksum 0, like an empty one.  Join the result with ``documents`` by id to write
    the shards.
    """
    has = {name.lower() for name in documents.columns}

    def code(name: str) -> Column:
        """A number from 0 to 1 that stands for a text value."""
        return F.crc32(F.coalesce(F.col(name).cast("string"), F.lit(""))) / F.lit(2.0**32) if name in has else F.lit(0.0)

    crc = F.crc32(F.coalesce("text", F.lit("")))
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(8)).cast("long")
    # Few bytes a row from here on: the tree needs no texts.
    keyed = documents.select("doc_id", size.alias("size"), crc.alias("text_crc32"), code("lang").alias("_lang"), code("source").alias("_source"))
    keyed = stage(spark, keyed, new_work_dir(spark, "metadata"))
    # Copies of a text count as one point, that of the first of them.
    first = F.min(F.struct("doc_id", "_lang", "_source")).alias("_first")
    texts = keyed.groupBy("size", "text_crc32").agg(first, F.sum("size").alias("bytes"))
    texts = texts.select("size", "text_crc32", "bytes", F.col("text_crc32").alias("key"), "_first._lang", "_first._source", (F.log2("size") / 32).alias("_length"))
    texts = stage(spark, texts, new_work_dir(spark, "texts"))
    total = texts.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    leaves = shards or max(1, -(-total // target_bytes))
    is_large = F.col("bytes") > total / leaves * LARGE
    large = texts.filter(is_large).select("size", "text_crc32", "bytes").collect()  # at most 1 / LARGE for each shard
    places, room = place_large([(i, row["bytes"]) for i, row in enumerate(large)], leaves, total / leaves)
    rows = texts.filter(~is_large).withColumn("_node", F.lit(1))
    dimensions = ["_length", "_lang", "_source"]
    level, names = [Cut(1, 0, leaves)], {}
    next_node = 2
    while level:
        names |= {c.first: c.node for c in level if c.leaves == 1}
        level = [c for c in level if c.leaves > 1]
        if not level:
            break
        _split(spark, rows, dimensions, level, room, total / leaves * TOLERANCE)
        children, below = [], []
        for cut in level:
            few = cut.leaves // 2
            below += [Cut(next_node, cut.first, few), Cut(next_node + 1, cut.first + few, cut.leaves - few)]
            children.append((cut.node, next_node))
            next_node += 2
        left = F.broadcast(spark.createDataFrame(children, "_node int, _left int"))
        joined = rows.join(_table(spark, level), "_node", "left").withColumn("_at", _step(dimensions)).join(left, "_node", "left")
        is_left = (F.col("_at") < F.col("_step")) | (F.col("_at") == F.col("_step")) & (F.col("key") < F.col("_key"))
        node = F.coalesce(F.when(is_left, F.col("_left")).otherwise(F.col("_left") + 1), F.col("_node"))
        rows = joined.withColumn("_node", node).select("size", "text_crc32", "bytes", "key", *dimensions, "_node")
        rows = stage(spark, rows, new_work_dir(spark, "nodes"))
        level = below
    shard_of = F.broadcast(spark.createDataFrame([(node, leaf) for leaf, node in names.items()], "_node int, shard int"))
    few_copies = rows.join(shard_of, "_node").select("size", "text_crc32", "shard")
    parts: dict[int, list[tuple[float, int]]] = {}
    for number, until, shard in places:
        parts.setdefault(number, []).append((until, shard))
    listed = [(row["size"], row["text_crc32"], parts[i]) for i, row in enumerate(large)]
    many_copies = spark.createDataFrame(listed, "size long, text_crc32 long, _parts array<struct<until:double,shard:int>>")
    marked = keyed.join(F.broadcast(many_copies), ["size", "text_crc32"], "left")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << ID_BITS)) / (1 << ID_BITS)
    own_part = F.filter("_parts", lambda part: chance < part["until"])[0]["shard"]
    columns = ["doc_id", "size", "text_crc32", "shard"]
    placed = marked.filter("_parts is not null").withColumn("shard", own_part).select(*columns)
    placed = placed.union(marked.filter("_parts is null").join(few_copies, ["size", "text_crc32"]).select(*columns))
    return number_within(spark, placed, "shard", ["text_crc32", "doc_id"], "slot")
