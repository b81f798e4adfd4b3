"""Adding computed columns to a frame batch by batch, with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, one after another, and where each row starts; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[ends[0] : ends[-1]], ends - ends[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches holding at most ``limit`` bytes of ``column``, or one row.

    Memory of batches that are done goes back to the system, as Python workers
    live on between tasks, next to those of other stages.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(column))), 0)
        total, start = np.cumsum(lengths.to_numpy(zero_copy_only=False)), 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + limit, "right")))
            yield batch.slice(start, end - start)
            start = end
        pa.default_memory_pool().release_unused()


def add_columns(df: DataFrame, fields: T.StructType, compute: Callable[[pa.RecordBatch], list], text: str = "text") -> DataFrame:
    """``df`` with the columns that ``compute`` returns for each batch.

    An input column named like a new one is replaced, whatever its case.
    """
    new = {name.lower() for name in fields.fieldNames()}
    kept = [name for name in df.columns if name.lower() not in new]
    schema = T.StructType([df.schema[name] for name in kept] + fields.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            columns = [batch.column(batch.schema.get_field_index(name)) for name in kept]
            yield pa.RecordBatch.from_arrays([*columns, *compute(batch)], names=schema.fieldNames())

    return df.mapInArrow(run, schema)
