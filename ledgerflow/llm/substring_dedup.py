"""Remove passages that already occurred earlier in the corpus.

A passage is any run of ``window`` consecutive words.  The first pass counts
passages approximately: each task builds a count-min sketch, and the merged
sketch never undercounts.  The second pass groups exactly only the passages
that the sketch says may repeat, so that no repeat is lost and the others are
never shuffled.

To keep the sketch small, a passage is counted by its anchor, the short word
sequence in it with the smallest hash.  Equal passages have equal anchors, so
an anchor occurs at least as often as its passage.  Only about one sequence in
seven is an anchor.  Counters stop at two, as only "more than once" matters.
The merged sketch has a fixed size (``cells`` bits a row, 32 MB by default); in
a corpus too large for it more passages are grouped exactly, none are missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.arrow import slices, text_bytes
from ledgerflow.llm.words import BETWEEN_SPACES, U64, Words, find_words, hash_sequences, hash_words, mix, sequence_starts

WINDOW = 20
ANCHOR = 8
SKETCH_ROWS = 2
SKETCH_CELLS = 1 << 27
CELLS_PER_BLOCK = 1 << 16
#: Text whose windows are sent together; less makes more and smaller messages.
MESSAGE_BYTES = 4 << 20
NO_ANCHOR = np.iinfo(U64).max


def window_anchors(hashes: np.ndarray, words: Words, window: int, anchor: int) -> np.ndarray:
    """For each window the smallest hash of the ``anchor``-word sequences in it."""
    grams = hash_sequences(hashes, anchor)
    count = len(hashes) - window + 1
    smallest = np.full(max(count, 0), NO_ANCHOR, U64)
    for shift in range(window - anchor + 1 if count > 0 else 0):
        np.minimum(smallest, grams[shift : shift + count], out=smallest)
    return smallest


def chosen_anchors(hashes: np.ndarray, words: Words, window: int, anchor: int) -> np.ndarray:
    """Hashes of the word sequences that are the anchor of a window, one for each place."""
    smallest = window_anchors(hashes, words, window, anchor)
    smallest[~sequence_starts(words, window)] = 0
    grams = hash_sequences(hashes, anchor)
    largest = np.zeros(len(grams), U64)
    for shift in range(window - anchor + 1 if len(smallest) else 0):
        here = largest[shift : shift + len(smallest)]
        np.maximum(here, smallest, out=here)
    return grams[largest == grams]


def _cells(anchors: np.ndarray, row: int, cells: int) -> np.ndarray:
    return mix(anchors, 101 + row) % U64(cells)


def _hashed(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, Words, np.ndarray]:
    data, offsets = text_bytes(batch.column(batch.schema.get_field_index("text")))
    words = find_words(data, offsets, BETWEEN_SPACES)
    return data, offsets, words, hash_words(data, words)


def repeated_cells(documents: DataFrame, window: int, anchor: int, cells: int) -> np.ndarray:
    """Merged sketch: for each row, a bit for each cell that counted two or more anchors."""
    blocks = cells // CELLS_PER_BLOCK
    groups = min(128, blocks)

    def partition_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.empty(0, U64)]
        for batch in slices(batches, "text"):
            _, _, words, hashes = _hashed(batch)
            found.append(chosen_anchors(hashes, words, window, anchor))
        anchors = np.concatenate(found)
        for row in range(SKETCH_ROWS if len(anchors) else 0):
            cell, count = np.unique(_cells(anchors, row, cells), return_counts=True)
            edges = np.searchsorted(cell, np.arange(blocks + 1, dtype=U64) * U64(CELLS_PER_BLOCK))
            low = (cell % U64(CELLS_PER_BLOCK)).astype(np.uint16)
            filled = np.flatnonzero(np.diff(edges))
            parts = [(low[a:b], count[a:b] > 1) for a, b in zip(edges[filled], edges[filled + 1])]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(filled % groups, pa.int32()),
                    pa.array(filled + row * blocks, pa.int32()),
                    pa.array([x.tobytes() for x, _ in parts], pa.binary()),
                    pa.array([x[twice].tobytes() for x, twice in parts], pa.binary()),
                ],
                names=["shard", "block", "seen", "seen_again"],
            )

    def merge(table: pa.Table) -> pa.Table:
        block = table["block"].to_numpy()
        seen, again = table["seen"].to_pylist(), table["seen_again"].to_pylist()
        order = np.argsort(block, kind="stable")
        out = []
        for rows in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
            cells_seen = np.frombuffer(b"".join(seen[i] + again[i] for i in rows), np.uint16)
            out.append((int(block[rows[0]]), np.packbits(np.bincount(cells_seen, minlength=CELLS_PER_BLOCK) > 1).tobytes()))
        return pa.table({"block": pa.array([x for x, _ in out], pa.int32()), "bits": pa.array([x for _, x in out], pa.binary())})

    sketches = documents.select("text").mapInArrow(partition_sketch, "shard int, block int, seen binary, seen_again binary")
    merged = sketches.groupBy("shard").applyInArrow(merge, "block int, bits binary")
    bits = np.zeros((SKETCH_ROWS * blocks, CELLS_PER_BLOCK // 8), np.uint8)
    for block, packed in merged.collect():  # of a fixed size
        bits[block] = np.frombuffer(packed, np.uint8)
    return bits.reshape(SKETCH_ROWS, -1)


def may_repeat(bits: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Whether the smallest of an anchor's counters is two or more."""
    result = np.ones(len(anchors), bool)
    for row, packed in enumerate(bits):
        cell = _cells(anchors, row, packed.size * 8)
        result &= (packed[cell >> U64(3)] >> (U64(7) - (cell & U64(7))).astype(np.uint8) & 1).astype(bool)
    return result


def _bucket(doc_id: Column, buckets: int) -> Column:
    """Documents by id into buckets of near equal count; ``_bucket_of`` is the same for arrays."""
    known = F.coalesce(doc_id.cast("long"), F.lit(-1))
    return F.pmod(known.bitwiseXOR(F.shiftright(known, 15)).bitwiseXOR(F.shiftright(known, 32)), F.lit(buckets)).cast("int")


def _bucket_of(ids: np.ndarray, buckets: int) -> np.ndarray:
    return (ids ^ (ids >> 15) ^ (ids >> 32)) % buckets


def _group_edges(sorted_keys: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(np.diff(sorted_keys)) + 1, [len(sorted_keys)]]) if len(sorted_keys) else np.zeros(1, int)


WINDOW_TYPE = np.dtype([("low", "<u8"), ("high", "<u4")])


def repeated_windows(documents: DataFrame, bits, window: int, anchor: int, shards: int, buckets: int) -> DataFrame:
    """Start positions of all windows that occurred before, packed by bucket of documents.

    A task sends only the first place of each of its windows to be compared
    with other tasks; later ones are known to repeat.  So a passage that a
    third of all documents share reaches its shard once a slice.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = bits.value
        for batch in slices(batches, "text", MESSAGE_BYTES):
            _, _, words, hashes = _hashed(batch)
            valid = np.flatnonzero(sequence_starts(words, window))
            valid = valid[may_repeat(sketch, window_anchors(hashes, words, window, anchor)[valid])]
            if not len(valid):
                continue
            low, high = hash_sequences(hashes, window, 1)[valid], hash_sequences(hashes, window, 2)[valid]
            rows = words.rows[valid]
            ids = batch.column(batch.schema.get_field_index("doc_id")).fill_null(-1).to_numpy(zero_copy_only=False)[rows]
            places = valid - words.first[rows]
            order = np.lexsort((places, ids, high, low))
            low, high, ids, places = low[order], high[order], ids[order], places[order]
            later = np.zeros(len(low), bool)
            later[1:] = (low[1:] == low[:-1]) & (high[1:] == high[:-1]) & ((ids[1:] != ids[:-1]) | (places[1:] != places[:-1]))
            # Once a window is later than another of its kind, so are all behind it.
            shard = np.where(later, mix(ids.astype(U64)), low) % U64(shards)
            order = np.lexsort((places, ids, later, shard))
            low, high, ids, places, later, shard = (x[order] for x in (low, high, ids, places, later, shard))
            key = np.empty(len(low), WINDOW_TYPE)
            key["low"], key["high"] = low, high >> U64(32)
            edges = _group_edges(shard)
            middle = [a + int(np.searchsorted(later[a:b], True)) for a, b in zip(edges, edges[1:])]
            parts = list(zip(edges, middle, edges[1:]))
            places = places.astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard[edges[:-1]].astype(np.int32))]
                + [pa.array([x[a:b].tobytes() for a, b, _ in parts], pa.binary()) for x in (key, ids, places)]
                + [pa.array([x[a:b].tobytes() for _, a, b in parts], pa.binary()) for x in (ids, places)],
                names=["shard", "keys", "ids", "places", "later_ids", "later_places"],
            )

    def compare(table: pa.Table) -> pa.Table:
        def joined(name, kind):
            return np.frombuffer(b"".join(table[name].to_pylist()), kind)

        keys, ids, places = joined("keys", WINDOW_TYPE), joined("ids", np.int64), joined("places", np.int32)
        order = np.lexsort((places, ids, keys["high"], keys["low"]))
        keys, ids, places = keys[order], ids[order], places[order]
        same = keys[1:] == keys[:-1]
        first = np.concatenate([[0], np.flatnonzero(~same) + 1]) if len(keys) else np.empty(0, int)
        leader = np.repeat(first, np.diff(np.append(first, len(keys))))
        repeated = (ids != ids[leader]) | (places != places[leader])
        ids = np.concatenate([ids[repeated], joined("later_ids", np.int64)])
        places = np.concatenate([places[repeated], joined("later_places", np.int32)])
        bucket = _bucket_of(ids, buckets)
        order = np.lexsort((places, ids, bucket))
        bucket, ids, places = bucket[order], ids[order], places[order]
        edges = _group_edges(bucket)
        return pa.table(
            {
                "bucket": pa.array(bucket[edges[:-1]].astype(np.int32) if len(bucket) else [], pa.int32()),
                "ids": pa.array([ids[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
                "places": pa.array([places[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
            }
        )

    sent = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        send, "shard int, keys binary, ids binary, places binary, later_ids binary, later_places binary"
    )
    return sent.groupBy("shard").applyInArrow(compare, "bucket int, ids binary, places binary")


def remove_repeated_passages(
    spark: SparkSession, documents: DataFrame, window: int = WINDOW, anchor: int = ANCHOR, cells: int = SKETCH_CELLS
) -> DataFrame:
    """``documents`` without the words of passages that start earlier, with ``n_words`` and ``n_removed``.

    Needs integer ``doc_id`` and ``text``; other columns pass through, and input
    columns named ``n_words`` or ``n_removed`` are replaced.  Earlier means a
    smaller ``doc_id``, or an earlier start in the same document.  All passages
    are judged on the input texts.  White space between the kept words stays as
    it was.  A null text stays null with no words.  Rows with one ``doc_id``
    count as copies of one document and are cut alike; so do rows without an id,
    which come first.
    """
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets, shards = 2 * partitions + 1, partitions
    bits = spark.sparkContext.broadcast(repeated_cells(documents, window, anchor, cells))
    repeats = repeated_windows(documents, bits, window, anchor, shards, buckets)
    names = [c for c in documents.columns if c.lower() not in ("n_words", "n_removed")]
    schema = T.StructType([documents.schema[c] for c in names] + [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def cut(texts: pa.Table, places: pa.Table) -> pa.Table:
        ids = np.frombuffer(b"".join(places["ids"].to_pylist()), np.int64)
        starts = np.frombuffer(b"".join(places["places"].to_pylist()), np.int32)
        order = np.lexsort((starts, ids))
        ids, starts = ids[order], starts[order]
        out = []
        for batch in slices(iter(texts.combine_chunks().to_batches()), "text"):
            data, offsets = text_bytes(batch["text"])
            words = find_words(data, offsets, BETWEEN_SPACES)
            own = batch["doc_id"].cast(pa.int64()).fill_null(-1).to_numpy(zero_copy_only=False)
            low, high = np.searchsorted(ids, own), np.searchsorted(ids, own, "right")
            change = np.zeros(len(words.starts) + window + 1, np.int32)
            rows = np.repeat(np.arange(len(own)), high - low)
            at = np.arange(len(rows)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[rows]
            begin = words.first[rows] + starts[at]
            begin = begin[begin + window <= words.first[rows + 1]]
            np.add.at(change, begin, 1)
            np.add.at(change, begin + window, -1)
            gone = np.cumsum(change)[: len(words.starts)] > 0
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
            kept = batch["text"].to_pylist()
            for row in np.flatnonzero(removed):
                a, b = words.first[row], words.first[row + 1]
                edges = np.append(words.starts[a:b], offsets[row + 1])
                keep = np.repeat(~gone[a:b], np.diff(edges))
                kept[row] = (data[offsets[row] : edges[0]].tobytes() + data[edges[0] : edges[-1]][keep].tobytes()).decode()
            columns = {name: batch[name] for name in names} | {"text": pa.array(kept, pa.string()), "n_words": pa.array(words.counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
            out.append(pa.RecordBatch.from_pydict(columns))
        return pa.Table.from_batches(out) if out else pa.table({f.name: [] for f in schema}).cast(_arrow_schema(schema))

    key = "_bucket" + "_" * max(len(name) for name in names)  # longer than any name in use
    dealt = documents.select(*names).withColumn(key, _bucket(F.col("doc_id"), buckets))
    return dealt.groupBy(key).cogroup(repeats.groupBy("bucket")).applyInArrow(cut, schema)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)
