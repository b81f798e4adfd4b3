"""Exact nearest neighbours: every query is compared with every vector.

Vectors without structure in many dimensions have no shortcut: to find nine in ten of
their neighbours, an index has to look at most of the table.  So queries and vectors
are packed into blocks, and each task compares blocks of queries with its part of the
vectors.  A matrix product gives a lower bound of each distance; only pairs whose
bound is within the nearest found so far are measured, on the original vectors.

Work grows with queries times vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.sources.tables import stage
from ledgerflow.storage import new_work_dir

#: Vectors in a block, and the most bytes they may have.
BLOCK = 2_048
BLOCK_BYTES = 1 << 20


def hilbert_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on a Hilbert curve of points given by ``bits``-bit coordinates, one row each.

    Walks from the coarsest bit to the finest, turning the remaining bits of the
    coordinates into the frame of the sub-cube that the curve has reached.
    """
    x = cells.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for axis in x:
            upper = (axis >> bit) & 1 == 1
            swapped = np.where(upper, 0, (x[0] ^ axis) & finer)
            x[0] ^= np.where(upper, finer, swapped)
            axis ^= swapped
    for before, axis in zip(x, x[1:]):
        axis ^= before
    turn = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    position = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            position = position << 1 | (axis >> bit) & 1
    return position


def matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dimensions)


def is_usable(vector: Column) -> Column:
    """Not null, not zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def in_blocks(vectors: DataFrame, kind: type, block: int) -> DataFrame:
    """Blocks of at most ``block`` vectors of one length, as bytes, from rows of (id, embedding)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False)
            for length in np.unique(lengths):
                alike = batch.filter(pa.array(lengths == length))
                most = max(1, min(block, BLOCK_BYTES // (int(length) * np.dtype(kind).itemsize)))
                for start in range(0, alike.num_rows, most):
                    ids, rows = alike.slice(start, most).columns
                    packed = [ids.to_numpy().tobytes(), matrix(rows, length).astype(kind).tobytes()]
                    yield pa.RecordBatch.from_arrays([pa.array([part], pa.binary()) for part in packed], names=["ids", "rows"])

    return vectors.mapInArrow(pack, "ids binary, rows binary")


def improve(ids: np.ndarray, scores: np.ndarray, wanted: np.ndarray, others: np.ndarray, there: np.ndarray) -> None:
    """Put nearer vectors of a block into the nearest found so far, one row of ``ids`` and ``scores`` a query.

    Places not yet taken have the score NaN, which is within no bound and sorts last.
    """
    # The share taken off the squares exceeds all rounding errors of the product and of the distances.
    error = 4 * (wanted.shape[1] + 4) * np.finfo(float).eps
    squares = np.square(wanted).sum(1)[:, None] + np.square(there).sum(1)
    bounds = (1 - error) * squares - 2 * (wanted @ there.T)
    places = ids.shape[1]
    for query in np.flatnonzero((~(bounds > np.square(scores[:, -1:]))).any(1)):
        measure = lambda rows: np.sqrt(np.square(there[rows] - wanted[query]).sum(1))
        bound = bounds[query]
        close = np.flatnonzero(~(bound > np.square(scores[query, -1])))
        if len(close) > places:
            likely = close[np.argpartition(bound[close], places - 1)[:places]]
            close = close[~(bound[close] > np.square(measure(likely).max()))]
        all_ids = np.concatenate([ids[query], others[close]])
        all_scores = np.concatenate([scores[query], measure(close)])
        best = np.lexsort((all_ids, all_scores))[:places]
        ids[query], scores[query] = all_ids[best], all_scores[best]


def nearest_vectors(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 10, block: int = BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` nearest other vectors, by Euclidean distance.

    ``vectors`` has an integer ``vec_id`` and an array ``embedding``; ``is_query``
    chooses the queries among its rows.  Equal distances are ranked by ``vec_id``.
    Vectors that are null, zero or hold null or non-finite components take no part,
    nor do rows without an id.  Vectors of different lengths are never neighbours.
    A query with no more than ``k`` others of its length gets all of them.
    """
    known = vectors.filter(is_usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    known = known.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query"))
    known = known.dropDuplicates(["vec_id"])
    # Of equal vectors only the k + 1 with the smallest ids can be among the nearest of any query;
    # equal queries are searched for once.
    same = Window.partitionBy("embedding")
    points = known.withColumn("copy", F.row_number().over(same.orderBy("vec_id"))).filter(F.col("copy") <= k + 1)
    asked = known.filter("is_query").groupBy("embedding").agg(F.min("vec_id").alias("first_query"))
    kind = np.float32 if isinstance(known.schema["embedding"].dataType.elementType, T.FloatType) else np.float64
    points = in_blocks(points.select("vec_id", "embedding"), kind, block)
    points = stage(spark, points, new_work_dir(spark, "points"))
    asked = stage(spark, asked, new_work_dir(spark, "queries"))
    queries = in_blocks(asked.select("first_query", "embedding"), kind, block)
    queries = stage(spark, queries.toDF("query_ids", "query_rows"), new_work_dir(spark, "query-blocks"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The nearest of the task's vectors for each of its queries."""
        found = {}
        for batch in batches:
            for row in range(batch.num_rows):
                names, wanted, others, there = (
                    np.frombuffer(column[row].as_buffer(), of) for column, of in zip(batch.columns, (np.int64, kind) * 2)
                )
                wanted, there = wanted.reshape(len(names), -1).astype(float), there.reshape(len(others), -1).astype(float)
                if wanted.shape[1] != there.shape[1]:
                    continue
                if names[0] not in found:
                    found[names[0]] = names, np.zeros((len(names), k + 1), np.int64), np.full((len(names), k + 1), np.nan)
                improve(*found[names[0]][1:], wanted, others, there)
        for names, ids, scores in found.values():
            taken = ~np.isnan(scores)
            columns = [np.repeat(names, taken.sum(1)), ids[taken], scores[taken]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query", "vec_id", "score"])

    pairs = queries.crossJoin(points).select("query_ids", "query_rows", "ids", "rows")
    found = pairs.mapInArrow(search, "query long, vec_id long, score double")
    best = F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id"))
    found = found.withColumn("place", best).filter(F.col("place") <= k + 1).drop("place")
    every = known.filter("is_query").select(F.col("vec_id").alias("query_id"), "embedding").join(asked, "embedding").select("query_id", F.col("first_query").alias("query"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    answers = every.join(found, "query").filter("query_id != vec_id").withColumn("rank", rank.cast("int"))
    return answers.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
