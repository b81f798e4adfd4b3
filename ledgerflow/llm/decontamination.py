"""Find benchmark texts in a corpus with suffix arrays, and drop the documents that hold them.

Each slice of the corpus becomes a shard with a suffix array over its words.
Every benchmark suffix is looked up by binary search, which gives all places
where at least ``window`` of its words stand; each is then extended to its
longest verbatim match.  Only suffixes that begin like a benchmark suffix enter
the array, as no other can match.  The work on a shard needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.arrow import add_columns, text_bytes
from ledgerflow.llm.words import LETTERS_AND_DIGITS, LOWER, U64, find_words, hash_sequences, hash_words

WINDOW = 13
START = 4
BLOCK_BYTES = 8 << 20
MATCH = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("item_start", T.IntegerType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("length", T.IntegerType()),
    ]
)
FIELDS = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("matches", T.ArrayType(MATCH))])


def _hashed(column: pa.Array):
    data, offsets = text_bytes(column)
    data = LOWER[data]
    words = find_words(data, offsets, LETTERS_AND_DIGITS)
    return words, hash_words(data, words)


@dataclass
class Suffixes:
    """Suffixes of benchmark items: word hashes of all items, and the suffixes to look up."""

    names: list[str]
    hashes: np.ndarray
    rows: np.ndarray
    ends: np.ndarray  # of the item of each word
    item_starts: np.ndarray
    starts: np.ndarray  # of the suffixes
    depths: np.ndarray  # words that must match
    beginnings: dict[int, np.ndarray]  # for each length, a table of hashes of beginnings

    @classmethod
    def of(cls, names: list[str], texts: list[str], window: int) -> Suffixes:
        words, hashes = _hashed(pa.array(texts, pa.string()))
        rows, ends = words.rows, np.repeat(words.first[1:], words.counts)
        depths = np.minimum(window, words.counts)[rows]
        starts = np.flatnonzero(np.arange(len(rows)) + depths <= ends)
        beginnings = {}
        for n in np.unique(np.minimum(depths, START)):
            table = np.zeros(1 << 20, bool)
            table[hash_sequences(hashes, int(n))[starts[np.minimum(depths[starts], START) == n]] >> U64(44)] = True
            beginnings[int(n)] = table
        return cls(names, hashes, rows, ends, words.first[rows], starts, depths[starts], beginnings)


def benchmark_blocks(benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[Suffixes]:
    """The benchmark's suffixes, a bounded number of items at a time."""
    names, texts, size = [], [], 0
    for name, text in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        if text:
            names.append(name)
            texts.append(text)
            size += len(text)
        if size >= block_bytes:
            yield Suffixes.of(names, texts, window)
            names, texts, size = [], [], 0
    yield Suffixes.of(names, texts, window)


def suffix_array(hashes: np.ndarray, ends: np.ndarray, suffixes: Suffixes, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes that begin like a benchmark suffix, and their first ``depth`` words; 0 stands behind a text's end."""
    wanted = np.zeros(len(hashes), bool)
    for n, table in suffixes.beginnings.items():
        found = table[hash_sequences(hashes, n) >> U64(44)]
        wanted[: len(found)] |= found
    places = np.flatnonzero(wanted)
    at = places[:, None] + np.arange(depth)
    first = np.where(at < ends[places][:, None], hashes[np.minimum(at, len(hashes) - 1)], 0) if len(places) else np.empty((0, depth), U64)
    order = np.lexsort(first.T[::-1]) if len(places) else places
    return places[order], first[order]


def search(first: np.ndarray, queries: np.ndarray, depths: np.ndarray, after: bool) -> np.ndarray:
    """For each query, the number of sorted rows below it, or with ``after`` not above it, by its first words."""
    low, high = np.zeros(len(queries), int), np.full(len(queries), len(first))
    compared = np.arange(queries.shape[1]) < depths[:, None]
    every = np.arange(len(queries))
    while (open_ := low < high).any():
        middle = np.where(open_, (low + high) // 2, 0)
        rows = first[middle]
        differ = (rows != queries) & compared
        at = differ.argmax(1)
        below = np.where(differ.any(1), rows[every, at] < queries[every, at], after)
        low = np.where(open_ & below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


def longest_matches(hashes: np.ndarray, ends: np.ndarray, text_starts: np.ndarray, suffixes: Suffixes, window: int) -> tuple[np.ndarray, ...]:
    """(place in the texts, place in the items, length) of every verbatim match that cannot be extended."""
    places, first = suffix_array(hashes, ends, suffixes, window)
    at = suffixes.starts[:, None] + np.arange(window)
    queries = suffixes.hashes[np.minimum(at, len(suffixes.hashes) - 1)] if len(suffixes.starts) else np.empty((0, window), U64)
    low, high = (search(first, queries, suffixes.depths, after) for after in (False, True))
    count = high - low
    query = np.repeat(np.arange(len(count)), count)
    here = places[np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count) + low[query]]
    there, length = suffixes.starts[query], suffixes.depths[query].astype(int)
    # A match whose words before are equal too is part of the one that starts there.
    inner = (here > text_starts[here]) & (there > suffixes.item_starts[there]) if len(here) else np.empty(0, bool)
    inner &= hashes[here - 1] == suffixes.hashes[there - 1]
    here, there, length = here[~inner], there[~inner], length[~inner]
    growing = np.arange(len(here))
    while len(growing):
        a, b = here[growing] + length[growing], there[growing] + length[growing]
        inside = (a < ends[here[growing]]) & (b < suffixes.ends[there[growing]])
        growing, a, b = growing[inside], a[inside], b[inside]
        growing = growing[hashes[a] == suffixes.hashes[b]]
        length[growing] += 1
    return here, there, length


def find_benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``documents`` with ``n_words`` and ``matches``: the longest verbatim matches with benchmark items.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case.  A match has at least ``window`` words, or all words of a shorter
    item.  Positions count words from 0.  Null and empty texts have no words and
    match nothing; an item without an id is named by the empty string.  Input
    columns named ``n_words`` or ``matches`` are replaced.  The benchmark is read
    in blocks of ``block_bytes`` of text, with one pass over the corpus for each.
    """
    result = documents
    for number, block in enumerate(benchmark_blocks(benchmark, window, block_bytes)):

        def compute(batch: pa.RecordBatch, suffixes: Suffixes = block) -> list[pa.Array]:
            words, hashes = _hashed(batch["text"])
            ends, begins = np.repeat(words.first[1:], words.counts), np.repeat(words.first[:-1], words.counts)
            here, there, length = longest_matches(hashes, ends, begins, suffixes, window)
            rows = words.rows[here]
            order = np.lexsort((here, rows))
            here, there, length, rows = here[order], there[order], length[order], rows[order]
            structs = pa.StructArray.from_arrays(
                [
                    pa.array([suffixes.names[i] for i in suffixes.rows[there]], pa.string()),
                    pa.array((there - suffixes.item_starts[there]).astype(np.int32)),
                    pa.array((here - begins[here]).astype(np.int32)),
                    pa.array(length.astype(np.int32)),
                ],
                fields=[pa.field("item_id", pa.string()), *(pa.field(name, pa.int32()) for name in ("item_start", "start", "length"))],
            )
            offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
            return [pa.array(words.counts, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), structs)]

        if number:
            result = result.withColumnRenamed("matches", "_earlier_matches")
        result = add_columns(result, FIELDS, compute)
        if number:
            result = result.withColumn("matches", F.concat("_earlier_matches", "matches")).drop("_earlier_matches")
    return result


def words_hit(matches: Column) -> Column:
    """Number of document words that lie in a match; words in several count once."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), (m["start"] + m["length"]).alias("end"))))
    none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
    return F.aggregate(
        spans,
        none,
        lambda done, span: F.struct(
            F.greatest(done["end"], span["end"]).alias("end"),
            (done["total"] + F.greatest(F.lit(0), span["end"] - F.greatest(done["end"], span["start"]))).alias("total"),
        ),
        lambda done: done["total"].cast("long"),
    )


def is_contaminated(n_words: Column, n_hit: Column, share: int = 20) -> Column:
    """Whether at least one word in ``share`` lies in a benchmark match."""
    return (n_hit > 0) & (n_hit * share >= n_words)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, share: int = 20) -> DataFrame:
    """The documents of which less than one word in ``share`` stands in a benchmark match, with their own columns."""
    own = [name if name == "text" else f"_own_{number}" for number, name in enumerate(documents.columns)]
    found = find_benchmark_matches(documents.toDF(*own), benchmark, window)
    clean = found.filter(~is_contaminated(F.col("n_words"), words_hit(F.col("matches")), share))
    return clean.select(*own).toDF(*documents.columns)
