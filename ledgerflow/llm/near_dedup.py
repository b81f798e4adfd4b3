"""Group near-duplicate documents by the words they share, and keep one of each group.

Two documents are linked if the Jaccard similarity of their sets of five-word
shingles reaches a threshold.  MinHash signatures propose candidates by banding.
A candidate pair's signatures are then compared a batch at a time, and the pair
is dropped as soon as the posterior probability of reaching the threshold falls
below the chosen miss probability.  Survivors are verified on the full sets.

Documents with equal sets are treated as one from the start.  All documents that
share a band with the same smallest document are compared in one task, where
documents already connected need no further comparison; so a large group sends
one row a document, not one a pair.  A group beyond ``BLOCK`` documents is first
compared in blocks, each together with the group's smallest document.  Only
documents not yet connected to that one are then compared with the other blocks.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.arrow import add_columns, text_bytes
from ledgerflow.llm.membership import mark_possible
from ledgerflow.llm.words import BETWEEN_SPACES, LOWER, U64, find_words, hash_sequences, hash_words, mix
from ledgerflow.operators.graph import connected_components
from ledgerflow.sources.tables import stage
from ledgerflow.storage import new_work_dir

SHINGLE = 5
PERCENT = 75
BANDS, BAND_ROWS = 24, 4
HASHES = BANDS * BAND_ROWS
#: Signature values compared before each look at the posterior.
BATCH = 16
MISS = 1e-4
BLOCK = 4096

_factors = mix(np.arange(HASHES, dtype=U64), 31) | U64(1)
_shifts = mix(np.arange(HASHES, dtype=U64), 32)

FIELDS = T.StructType(
    [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("set_a", T.LongType()),
        T.StructField("set_b", T.LongType()),
        T.StructField("signature", T.BinaryType()),
    ]
)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, and where each text's begin.

    A text of fewer than five words has one shingle, all its words.
    """
    data, offsets = text_bytes(column)
    data = LOWER[data]
    words = find_words(data, offsets, BETWEEN_SPACES)
    hashes, rows = hash_words(data, words), words.rows
    found, owners = [], []
    for n in range(1, SHINGLE + 1):
        shingles = hash_sequences(hashes, n, n)
        if n < SHINGLE:
            short = np.flatnonzero(words.counts == n)
            found.append(shingles[words.first[short]])
            owners.append(short)
        elif len(shingles):
            whole = rows[: len(shingles)] == rows[n - 1 :]
            found.append(shingles[whole])
            owners.append(rows[: len(shingles)][whole])
    found, owners = np.concatenate(found), np.concatenate(owners)
    order = np.lexsort((found, owners))
    found, owners = found[order], owners[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owners[1:] != owners[:-1])
    return found[new], np.searchsorted(owners[new], np.arange(len(column) + 1))


def signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """16 bits of the smallest of each hash function over each non-empty set; rows of zeros for empty ones."""
    out = np.zeros((len(first) - 1, HASHES), np.uint16)
    filled = np.flatnonzero(np.diff(first))
    for i in range(HASHES if len(filled) else 0):
        smallest = np.minimum.reduceat(shingles * _factors[i] + _shifts[i], first[filled])
        out[filled, i] = mix(smallest) >> U64(48)
    return out


@cache
def least_matches(compared: int, percent: int, miss: float) -> int:
    """Fewest equal values among ``compared`` with which a pair stays a candidate.

    With a uniform prior, the probability that the similarity is at least t after
    k matches of n equals that of at most k successes in n + 1 trials of chance t.
    """
    chance, total = percent / 100, 0.0
    for k in range(compared + 1):
        total += math.comb(compared + 1, k) * chance**k * (1 - chance) ** (compared + 1 - k)
        if total >= miss:
            return k
    return compared


def link_within(column: pa.Array, joined: np.ndarray, percent: int, miss: float) -> np.ndarray:
    """A component number for each text, connecting those linked directly or through others.

    Texts marked in ``joined`` are known to be connected and not compared with each other.
    """
    shingles, first = shingle_sets(column)
    signature, sizes = signatures(shingles, first), np.diff(first)
    labels = np.where(joined, np.argmax(joined), np.arange(len(sizes)))
    for pivot in range(len(sizes) - 1):
        others = np.arange(pivot + 1, len(sizes))
        apart = labels[others] != labels[pivot]
        small, large = np.minimum(sizes[others], sizes[pivot]), np.maximum(sizes[others], sizes[pivot])
        others = others[apart & (100 * small >= percent * large) & (small > 0)]
        matches = np.zeros(len(others), int)
        for at in range(0, HASHES, BATCH):
            if not len(others):
                break
            matches += (signature[others, at : at + BATCH] == signature[pivot, at : at + BATCH]).sum(1)
            likely = matches >= least_matches(at + BATCH, percent, miss)
            others, matches = others[likely], matches[likely]
        if not len(others):
            continue
        own = shingles[first[pivot] : first[pivot + 1]]
        ends = np.cumsum(sizes[others])
        theirs = shingles[np.arange(ends[-1]) + np.repeat(first[others] - (ends - sizes[others]), sizes[others])]
        at = np.minimum(np.searchsorted(own, theirs), len(own) - 1)
        both = np.add.reduceat((own[at] == theirs).astype(int), ends - sizes[others])
        linked = others[100 * both >= percent * (sizes[pivot] + sizes[others] - both)]
        labels[np.isin(labels, labels[linked])] = labels[pivot]
    return labels


def _compared(texts: DataFrame, dealt: DataFrame, percent: int, miss: float) -> DataFrame:
    """(smallest, a, b): documents connected within one ``part`` and ``block`` of their group, ``b`` being the first of them."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id").combine_chunks()
        joined = table["joined"].to_numpy(zero_copy_only=False)
        labels = link_within(table["text"].combine_chunks(), joined, percent, miss)
        own = table["doc_id"].to_numpy()
        _, first, which = np.unique(labels, return_index=True, return_inverse=True)
        # One of the joined documents stands for all.
        linked = (own[first][which] != own) & (~joined | (np.arange(len(own)) == np.argmax(joined)))
        return pa.table({"smallest": table["smallest"].filter(pa.array(linked)), "a": own[linked], "b": own[first][which][linked]})

    wanted = mark_possible(texts, "doc_id", dealt.select("doc_id")).filter("_possible").drop("_possible")
    return dealt.join(wanted, "doc_id").groupBy("smallest", "part", "block").applyInArrow(compare, "smallest long, a long, b long")


def _links(spark: SparkSession, texts: DataFrame, groups: DataFrame, percent: int, miss: float) -> DataFrame:
    """Links (a, b) that connect the documents of each group as all links between them would."""
    counts = groups.groupBy("smallest").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    groups = groups.join(counts, "smallest").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    first = groups.withColumn("block", F.explode(F.when(F.col("doc_id") == F.col("smallest"), every).otherwise(F.array("own"))))
    first = first.select("smallest", "doc_id", "block", F.lit(0).alias("part"), F.lit(False).alias("joined"))
    near = stage(spark, _compared(texts, first, percent, miss), new_work_dir(spark, "near"))

    joined = near.filter("b = smallest").select("smallest", F.col("a").alias("doc_id"))
    apart = groups.filter("blocks > 1 and doc_id != smallest").join(joined, ["smallest", "doc_id"], "left_anti")
    apart = stage(spark, apart, new_work_dir(spark, "apart"))
    if apart.isEmpty():
        return near.select("a", "b")
    # Each part of the documents still apart meets every block of joined documents and of later parts.
    parts = apart.groupBy("smallest").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    apart = apart.join(parts, "smallest").withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("parts")).cast("int"))
    here = apart.select("smallest", "doc_id", F.explode(every).alias("block"), "part", F.lit(False).alias("joined"))
    places = apart.select("smallest", "doc_id", F.col("part").alias("later"))
    there = groups.join(parts, "smallest").join(places, ["smallest", "doc_id"], "left")
    there = there.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).filter("later is null or later > part")
    there = there.select("smallest", "doc_id", F.col("own").alias("block"), "part", F.col("later").isNull().alias("joined"))
    far = stage(spark, _compared(texts, here.union(there), percent, miss), new_work_dir(spark, "far"))
    return near.union(far).select("a", "b")


def near_duplicate_groups(spark: SparkSession, documents: DataFrame, percent: int = PERCENT, miss: float = MISS) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): the group of each document, named by its smallest id, which is kept.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case.  A document without words has no shingles and is linked with nothing, as
    is one without an id, whose ``component_id`` is null.  Rows that repeat an id
    are judged alike.  ``percent`` is the least similarity of linked documents.
    """
    ids = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def sign(batch: pa.RecordBatch) -> list[pa.Array]:
        shingles, first = shingle_sets(batch["text"])
        sums = []
        for seed in (1, 2):  # a set's identity: sums over its members do not depend on order
            running = np.concatenate([np.zeros(1, U64), np.cumsum(mix(shingles, seed))])
            sums.append(pa.array((running[first[1:]] - running[first[:-1]]).view(np.int64)))
        packed = [row.tobytes() for row in signatures(shingles, first)]
        return [pa.array(np.diff(first), pa.int64()), *sums, pa.array(packed, pa.binary())]

    signed = stage(spark, add_columns(ids, FIELDS, sign).drop("text"), new_work_dir(spark, "signatures"))
    sets = signed.filter("n_shingles > 0 and doc_id is not null")
    classes = sets.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("leader"))
    classes = stage(spark, classes, new_work_dir(spark, "classes"))
    leaders = sets.select("doc_id", "signature").join(classes.select(F.col("leader").alias("doc_id")), "doc_id", "left_semi")
    width = 2 * BAND_ROWS
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("signature", width * i + 1, width)) for i in range(BANDS)])
    members = stage(spark, leaders.select("doc_id", F.explode(bands).alias("band")), new_work_dir(spark, "bands"))
    shared = members.groupBy("band").agg(F.min("doc_id").alias("smallest"), F.max("doc_id").alias("largest")).filter("smallest < largest")
    groups = members.join(shared, "band").select("smallest", "doc_id").distinct()
    groups = stage(spark, groups, new_work_dir(spark, "candidates"))
    components = connected_components(spark, _links(spark, ids, groups, percent, miss))
    named = classes.join(components, classes.leader == components.node, "left").select("set_a", "set_b", F.coalesce("component", "leader").alias("_group"))
    found = signed.join(named, (signed.set_a == named.set_a) & (signed.set_b == named.set_b) & (signed.n_shingles > 0), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("_group", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row of each group of near duplicates in ``documents``, directly or through others: one with the smallest id.

    Rows that share an id are judged each by its own text.  Rows without an id stay.
    """
    columns, key = documents.columns, "doc_id"
    if not documents.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").isEmpty():
        # Numbers in the order of the ids tell the rows apart; they are written, so that they stay the same.
        ordered = documents.orderBy(F.col("doc_id").cast("long"), F.xxhash64("text"))
        key = "_row"
        documents = stage(spark, ordered.withColumn(key, F.monotonically_increasing_id()), new_work_dir(spark, "numbered"))
    judged = documents.select(F.when(F.col("doc_id").isNotNull(), F.col(key)).alias("doc_id"), "text")
    gone = near_duplicate_groups(spark, judged, percent).filter(~F.col("kept")).select(F.col("doc_id").alias(key)).distinct()
    gone = stage(spark, gone, new_work_dir(spark, "duplicates"))
    # Most texts stay where they are; only those that may have to go meet the list of ids.
    marked = mark_possible(documents, key, gone)
    staying, doubtful = (marked.filter(F.col("_possible") == possible).drop("_possible") for possible in (False, True))
    return staying.select(*columns).union(doubtful.join(gone, key, "left_anti").select(*columns))
