"""Parquet tables as sources and sinks: read, replace, append, skip when empty.

A table is a folder of Parquet files.  Replacing a table is Spark's
``overwrite`` save mode, from rows that were written aside first.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerflow.storage import new_work_dir

log = logging.getLogger("ledgerflow.tables")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a data folder that holds ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class WriteResult:
    """What a sink write did: rows written and whether it was skipped."""

    rows: int
    skipped: bool
    mode: str


@dataclass
class ParquetTable:
    """A folder of files with a declared schema; reads as empty before the first write.

    Parquet by default; ``format`` may name another file source with a
    schema-on-read (``json``, ``orc``), e.g. for run records kept as JSON.
    """

    path: str
    schema: T.StructType
    partition_by: Sequence[str] = field(default_factory=tuple)
    format: str = "parquet"

    def exists(self, spark: SparkSession) -> bool:
        try:
            spark.read.format(self.format).schema(self.schema).load(self.path).schema
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return False
        return True

    def read(self, spark: SparkSession) -> DataFrame:
        if not self.exists(spark):
            return spark.createDataFrame([], self.schema)
        return spark.read.format(self.format).schema(self.schema).load(self.path)

    def _writer(self, df: DataFrame, mode: str):
        writer = df.select(*self.schema.fieldNames()).write.format(self.format).mode(mode)
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        return writer

    def replace(self, df: DataFrame) -> None:
        """Replace the whole content with ``df``.

        ``df`` is computed and written aside first, so that a failure in it leaves
        the old rows in place; only the copying of finished rows replaces them.
        """
        complete = stage(df.sparkSession, df.select(*self.schema.fieldNames()), new_work_dir(df.sparkSession, "replacement"))
        self._writer(complete, "overwrite").save(self.path)

    def append(self, df: DataFrame) -> None:
        """Add the rows of ``df``; existing rows are untouched, nothing is merged."""
        self._writer(df, "append").save(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Replace only the partitions that ``df`` has rows for; all others stay as they are.

        Re-publishing a few days of a day-partitioned table (after late rows
        arrive) rewrites those days only, not the whole table.
        """
        if not self.partition_by:
            raise ValueError("replace_partitions needs a partitioned table")
        self._writer(df, "overwrite").option("partitionOverwriteMode", "dynamic").save(self.path)


def write_unless_empty(table, df: DataFrame, mode: str, rows: int | None = None) -> WriteResult:
    """Write ``df`` in ``replace`` or ``append`` mode, or skip when it has no rows.

    ``df`` should be materialized (a written staging table) so the emptiness
    check and the write read the same rows.  ``rows``, when the caller
    already knows it, saves the count.  A skipped write leaves the target
    exactly as it was, in both modes.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"unknown write mode {mode!r}")
    if rows is None:
        rows = 0 if df.isEmpty() else df.count()
    if rows == 0:
        log.info("no rows to %s: write skipped, target left as it was", mode)
        return WriteResult(rows=0, skipped=True, mode=mode)
    if mode == "replace":
        table.replace(df)
    else:
        table.append(df)
    return WriteResult(rows=rows, skipped=False, mode=mode)


def stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and return the written rows.

    Cuts the lineage: later actions (an emptiness check, a write, a count)
    read these files instead of recomputing the plan, and a lost executor
    costs a re-read rather than a recompute.
    """
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_V1_SOURCES = "spark.sql.sources.useV1SourceList"
_AGG_PUSHDOWN = "spark.sql.parquet.aggregatePushdown"


def parquet_column_max(spark: SparkSession, path: str, column: str):
    """Maximum of ``column`` over a Parquet table, answered from file footers.

    Reading through the DataSource V2 Parquet scan with aggregate pushdown
    turns ``MAX`` into a read of each file's column statistics, so pinning a
    load's upper bound costs one footer read per file instead of a column
    scan of the whole table.  Files written without statistics make Spark
    refuse the pushdown; the plain scan answers then.
    """
    from pyspark.sql import functions as F

    saved = {key: spark.conf.get(key) for key in (_V1_SOURCES, _AGG_PUSHDOWN)}
    v1 = [s for s in saved[_V1_SOURCES].split(",") if s.strip().lower() != "parquet"]
    try:
        spark.conf.set(_V1_SOURCES, ",".join(v1))
        spark.conf.set(_AGG_PUSHDOWN, "true")
        return spark.read.parquet(path).agg(F.max(column)).collect()[0][0]
    except Exception:
        for key, value in saved.items():
            spark.conf.set(key, value)
        return spark.read.parquet(path).agg(F.max(column)).collect()[0][0]
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)
