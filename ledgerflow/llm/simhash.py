"""Group documents whose SimHash fingerprints differ in few bits.

A fingerprint's 64 bits are cut into 32 segments, and each segment is mapped to its
number of ones.  The Manhattan distance between two such count vectors is at most the
number of bits in which the fingerprints differ.  So if three bits differ, the counts
of one half of the vector are at most one step apart: each fingerprint stands in the
grid cell of either half's counts, and also looks into the cells one step up.  Only
fingerprints that meet in a cell are compared bit by bit.

Equal fingerprints are one from the start, and a cell hands on how its fingerprints
hang together rather than all linked pairs.  Cells with many fingerprints are compared
in blocks, in tasks of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from ledgerflow.llm.arrow import add_columns
from ledgerflow.llm.words import LOWER
from ledgerflow.operators.graph import connected_components
from ledgerflow.sources.tables import stage
from ledgerflow.storage import new_work_dir

SHINGLE = 3
SEED = 42
#: Fingerprints are linked up to this many differing bits; two halves of the counts allow for no more.
BITS = 3
#: A cell with more fingerprints of its own is compared in blocks, whose number grows with the root of the cell.
CELL = 1024
#: Words hashed, and pairs compared, at a time.
WORDS_AT_ONCE, PAIRS_AT_ONCE = 1 << 16, 1 << 20

_lower = bytes(LOWER)


def fingerprint(text: str | None) -> int:
    """The bits set in over half of the hashes of a text's three-word shingles; 0 without words."""
    words = (text or "").encode().translate(_lower).split()
    starts = max(1, len(words) - SHINGLE + 1) if words else 0
    ones = np.zeros(64, np.int64)
    for at in range(0, starts, WORDS_AT_ONCE):
        some = words[at : min(at + WORDS_AT_ONCE, starts) + SHINGLE - 1]
        shingles = map(b" ".join, zip(*[some[i:] for i in range(SHINGLE)])) if len(words) >= SHINGLE else [b" ".join(words)]
        hashes = np.fromiter((xxh64_intdigest(shingle, SEED) for shingle in shingles), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > starts, bitorder="little").view(np.uint64)[0])


def _cells(bits: Column) -> Column:
    """The cells that a fingerprint looks into: its own ones first, then those one step up."""
    cells = []
    for half in (0, 1):
        segments = F.shiftrightunsigned(bits, 32 * half).bitwiseAND(F.lit(0xFFFFFFFF))
        own = segments - F.shiftright(segments, 1).bitwiseAND(F.lit(0x55555555))  # two bits for each segment's count
        # The number 2 * cell + half names a cell of one half.
        cells.append(F.array(F.struct((own * 2 + half).alias("cell"), F.lit(True).alias("own"))))
        up = [F.when(F.shiftright(own, 2 * i).bitwiseAND(F.lit(3)) < 2, F.struct(((own + (1 << 2 * i)) * 2 + half).alias("cell"), F.lit(False).alias("own"))) for i in range(16)]
        cells.append(F.array_compact(F.array(*up)))
    return F.concat(*cells)


def _hang_together(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` items the smallest one that the links between ``a`` and ``b`` connect it to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (a, b):
            np.minimum.at(new, end, low)
            np.minimum.at(new, label[end], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def compare_cells(groups: np.ndarray, own: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """For each row the first row that it is connected to, over links within a group.

    Rows are sorted by group, those in their own cell first.  Only these are compared
    with all that follow in the group, as two strangers to a cell meet elsewhere.
    """
    ends = np.searchsorted(groups, groups, "right")
    left = np.flatnonzero(own & (ends - np.arange(len(groups)) > 1))
    partners = ends[left] - left - 1
    until = np.cumsum(partners)
    label, at = np.arange(len(groups)), 0
    while at < len(left):
        done = until[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(until, done + PAIRS_AT_ONCE, "right")))
        some = partners[at:end]
        a = np.repeat(left[at:end], some)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(some) - some, some)
        near = np.bitwise_count(bits[a] ^ bits[b]) <= BITS
        if near.any():
            a, b, rows = a[near], b[near], np.arange(len(groups))
            known = np.flatnonzero(label != rows)
            label = _hang_together(np.concatenate([a, known]), np.concatenate([b, label[known]]), len(groups))
        at = end
    return label


def _link_rows(rows: pa.Table) -> pa.RecordBatch:
    """(a, b): leaders of linked fingerprints in whole groups."""
    groups, bits, leader = (rows[name].to_numpy() for name in ("group", "bits", "leader"))
    first = leader[compare_cells(groups, rows["own"].to_numpy(), bits.view(np.uint64))]
    linked = first != leader
    return pa.RecordBatch.from_pydict({"a": leader[linked], "b": first[linked]})


def link_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each group of sorted rows; a group that goes on in the next batch waits for it."""
    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([waiting, rows]) if waiting else rows
        groups = rows["group"].to_numpy()
        whole = int(np.searchsorted(groups, groups[-1])) if len(groups) else 0
        if whole:
            yield _link_rows(rows[:whole])
        waiting = rows[whole:]
    if waiting:
        yield _link_rows(waiting)


def simhash_groups(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) of all ``documents``.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case; a text of one or two words is one shingle.  ``fingerprint`` has 16
    hexadecimal digits.  Documents are linked if three bits or fewer differ, and
    ``component_id`` is the smallest id that links lead to.  Null, empty and blank
    texts have fingerprint 0 and are linked like any other.  Rows that repeat an id
    are linked each by its own text.  A row without an id is linked with nothing,
    and its ``component_id`` is null.  Other columns are left out.
    """
    ids = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def sign(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [fingerprint(text) for text in batch["text"].to_pylist()]
        return [pa.array(np.array(found, np.uint64).view(np.int64))]

    signed = add_columns(ids, T.StructType([T.StructField("bits", T.LongType())]), sign).drop("text")
    signed = stage(spark, signed, new_work_dir(spark, "fingerprints"))
    leaders = signed.filter("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("leader"))
    leaders = stage(spark, leaders, new_work_dir(spark, "distinct-fingerprints"))
    looked = leaders.select("bits", "leader", F.inline(_cells(F.col("bits"))))
    # Work in a cell grows with the square of its fingerprints; blocks of a large one spread it over many tasks.
    blocks = F.ceil(F.sqrt("fingerprints") / CELL**0.5).cast("int")
    large = looked.filter("own").groupBy("cell").agg(F.count("*").alias("fingerprints")).filter(F.col("fingerprints") > CELL)
    large = stage(spark, large.select("cell", blocks.alias("blocks")), new_work_dir(spark, "large-cells"))
    block, each = F.pmod(F.xxhash64("bits"), F.col("blocks")), F.sequence(F.lit(0), F.col("blocks") - 1)

    def place(own: bool, *key: Column) -> Column:
        return F.struct(F.xxhash64("cell", *key).alias("group"), F.lit(own).alias("own"))

    as_own = F.when(F.col("own"), F.transform(each, lambda other: place(True, block, other.cast("long"))))
    as_other = F.transform(each, lambda other: place(False, other.cast("long"), block))
    alone = F.array(F.struct(F.xxhash64("cell").alias("group"), F.col("own").alias("own")))
    places = F.when(F.col("blocks").isNull(), alone).otherwise(F.concat(F.coalesce(as_own, F.array().cast("array<struct<group:bigint,own:boolean>>")), as_other))
    dealt = looked.join(large, "cell", "left").select("bits", "leader", F.inline(places))
    links = dealt.repartition("group").sortWithinPartitions("group", F.desc("own")).mapInArrow(link_cells, "a long, b long")
    components = connected_components(spark, links)
    named = leaders.join(components, leaders.leader == components.node, "left").select("bits", F.coalesce("component", "leader").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return signed.join(named, "bits", "left").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), component.alias("component_id"))
