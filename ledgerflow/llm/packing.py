"""Pack tokenized documents into training sequences of fixed length.

Documents are cut into pieces of at most one sequence.  Only the histogram of
piece lengths, at most ``size`` numbers, is needed to plan the packing: lengths
are placed longest first, each into the shortest packs that have room, and
packs with equal content are counted together as one pattern.  The patterns
then meet the pieces again by length and by rank among pieces of that length.
"""

from __future__ import annotations

import heapq
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.arrow import add_columns
from ledgerflow.llm.ranks import number_within
from ledgerflow.llm.tokens import word_tokenizer
from ledgerflow.sources.tables import stage
from ledgerflow.storage import new_work_dir

SIZE = 4096
END = 2
PIECE = T.StructType(
    [
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
        T.StructField("ids", T.BinaryType()),
    ]
)


def cut_documents(documents: DataFrame, tokenizer_path: str, size: int, end: int, keep_ids: bool) -> DataFrame:
    """One row for each piece: its document's id and token count, its start, length, checksum and ids."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        tokenizer, last = word_tokenizer(tokenizer_path), np.array([end], "<u4").tobytes()
        totals, offsets, pieces = [], [0], []
        for tokens in tokenizer.encode([text or "" for text in batch["text"].to_pylist()]):
            ids = tokens + last
            totals.append(len(ids) // 4)
            for start in range(0, len(ids), 4 * size):
                piece = ids[start : start + 4 * size]
                pieces.append((start // 4, len(piece) // 4, zlib.crc32(piece), piece if keep_ids else None))
            offsets.append(len(pieces))
        structs = pa.StructArray.from_arrays(
            [pa.array([p[i] for p in pieces], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
            names=PIECE.fieldNames(),
        )
        return [pa.array(totals, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)]

    fields = T.StructType([T.StructField("doc_tokens", T.LongType()), T.StructField("pieces", T.ArrayType(PIECE))])
    cut = add_columns(documents.select("doc_id", "text"), fields, compute)
    return cut.select("doc_id", "doc_tokens", F.inline("pieces")).drop(*[] if keep_ids else ["ids"])


def plan_packs(histogram: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """(lengths in a pack, number of such packs), placing each length into the shortest packs with room."""
    packs: list[tuple[int, int, list[int], int]] = []  # tokens, order of making, lengths, number of packs
    made = 0

    def add(lengths: list[int], tokens: int, number: int) -> None:
        nonlocal made
        if number:
            made += 1
            heapq.heappush(packs, (tokens, made, lengths, number))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if packs and packs[0][0] + length <= size:
                tokens, _, lengths, number = heapq.heappop(packs)
                used = min(number, left)
                add(lengths, tokens, number - used)
                add([*lengths, length], tokens + length, used)
                left -= used
            else:  # new packs, each filled with this length
                each = min(left, size // length)
                add([length] * each, each * length, left // each)
                left %= each
    return [(lengths, number) for _, _, lengths, number in packs]


def pack_runs(plan: list[tuple[list[int], int]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset in the sequence), sorted: where pieces of a length go by rank."""
    next_rank: dict[int, int] = {}
    runs, sequence = [], 0
    for lengths, packs in plan:
        offset = 0
        for length in lengths:
            runs.append((length, next_rank.get(length, 0), sequence, offset))
            next_rank[length] = next_rank.get(length, 0) + packs
            offset += length
        sequence += packs
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def pack_documents(
    spark: SparkSession, documents: DataFrame, tokenizer_path: str, size: int = SIZE, end: int = END, keep_ids: bool = True
) -> DataFrame:
    """One row for each piece of a document with its place: ``sequence_id`` and ``offset``.

    Every document is tokenized whole, followed by the token ``end``; a null or
    empty text is that token alone.  Pieces of one sequence fill it from offset 0
    without gaps and have at most ``size`` tokens together.  ``ids`` holds a piece's
    tokens as little-endian unsigned 32-bit numbers, unless ``keep_ids`` is off.
    Documents that repeat are packed each time.  Columns of ``documents`` other
    than ``doc_id`` and ``text`` are left out.
    """
    cut = cut_documents(documents, tokenizer_path, size, end, keep_ids)
    pieces = stage(spark, cut, new_work_dir(spark, "pieces"))
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # at most `size` rows
    runs = pack_runs(plan_packs(histogram, size))
    keys = (runs[:, 0] << 48) + runs[:, 1]

    def place(batches):
        for batch in batches:
            length, rank = (batch[name].to_numpy(zero_copy_only=False) for name in ("length", "rank"))
            run = np.searchsorted(keys, (length << 48) + rank, "right") - 1
            columns = {name: batch[name] for name in batch.schema.names if name != "rank"}
            yield pa.RecordBatch.from_pydict(
                columns | {"sequence_id": pa.array(runs[run, 2] + rank - runs[run, 1]), "offset": pa.array(runs[run, 3])}
            )

    ranked = number_within(spark, pieces, "length", ["doc_id", "start", "ids_crc32"], "rank")
    schema = T.StructType(
        [ranked.schema[c] for c in ranked.columns if c != "rank"]
        + [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    )
    return ranked.mapInArrow(place, schema)
