"""Full and incremental loads of fraud statistics.

Both loads make one pass over the source: the unfiltered rows are grouped
by ``type`` with the valid-row measures computed conditionally next to the
rows-read count, so a single scan and a single small shuffle give the
statistics, the stage counts and the skip decision.  That per-type table is
written to a staging folder (cutting lineage), and the sink is written from
it, so the source is never scanned twice even if it changes mid-run.

Incremental loads read the current mark *before* the source, pin ``hi`` once
with a MAX over the source, read the window ``lo < step <= hi`` (pushed into
the scan), append the batch and only then commit the mark: a crash between
the write and the commit replays the batch (at-least-once), which
``ReplaySafeStats`` hides from readers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.stats import per_type_load_counts, stage_counts, stats_from_load_counts
from ledgerflow.schema import FRAUD_STATS, STATS_COLUMNS
from ledgerflow.sources.tables import ParquetTable, WriteResult, write_unless_empty
from ledgerflow.sources.versions import VersionedTable
from ledgerflow.state.marks import ConcurrentLoadError, MarkStore, parse_value, type_name_of
from ledgerflow.storage import new_work_dir

DEFAULT_MARK = "money_txns_step_mark"


@dataclass
class LoadResult:
    """Counts and decisions of one load."""

    rows_read: int
    rows_valid: int
    groups: int
    write: WriteResult
    lo: object = None
    hi: object = None
    mark: dict | None = None
    extra: dict = field(default_factory=dict)

    @property
    def rows_rejected(self) -> int:
        return self.rows_read - self.rows_valid


def _literal(value):
    """A point in time names its zone, so that an hour that a clock change repeats stays clear."""
    return F.lit(value.astimezone() if isinstance(value, datetime) else value)


def window_filter(column: str, lo, hi):
    """``lo < column <= hi``, or ``column <= hi`` when ``lo`` is None; NULLs never match."""
    col = F.expr(column)
    cond = col <= _literal(hi)
    if lo is not None:
        cond = (col > _literal(lo)) & cond
    return cond


def scan_window(source: DataFrame, column: str, lo, hi) -> DataFrame:
    """Source rows inside the load window, whole and unchanged."""
    if hi is None:
        return source.limit(0)
    return source.where(window_filter(column, lo, hi))


def stage_load_counts(spark: SparkSession, source: DataFrame, name: str, mark: str = "step") -> DataFrame:
    """Compute the per-type counts of ``source`` once and keep them as a written table."""
    path = new_work_dir(spark, name)
    per_type_load_counts(source, mark=mark).write.parquet(path)
    return spark.read.parquet(path)


def _summary(counts: DataFrame) -> dict:
    return stage_counts(counts).collect()[0].asDict()


def parquet_stats_target(path: str) -> ParquetTable:
    return ParquetTable(path, FRAUD_STATS)


def full_load(
    spark: SparkSession,
    source: DataFrame,
    target,
    marks: MarkStore | None = None,
    sync_mark: bool = False,
    mark_name: str = DEFAULT_MARK,
    expression: str = "step",
    task_id: str | None = None,
) -> LoadResult:
    """Replace the target with fraud statistics over every source row.

    An empty or all-invalid source skips the write and keeps the old target.
    The mark store is untouched unless ``sync_mark`` is set; then the maximum
    of ``expression`` over the whole source is committed after the write (or
    skip), so a following incremental load does not count the rows again.
    """
    counts = stage_load_counts(spark, source, "full-load", expression if sync_mark else "step")
    summary = _summary(counts)
    batch = stats_from_load_counts(counts)
    write = write_unless_empty(target, batch, "replace", rows=summary["groups"])
    mark = None
    if sync_mark:
        if marks is None:
            raise ValueError("sync_mark needs a mark store")
        hi = _max_of(counts, "max_mark")
        if hi is not None:
            mark = marks.commit(spark, mark_name, expression, hi, task_id, summary["rows_read"])
    return LoadResult(
        rows_read=summary["rows_read"],
        rows_valid=summary["rows_valid"],
        groups=summary["groups"],
        write=write,
        hi=mark["value"] if mark else None,
        mark=mark,
    )


def _max_of(source: DataFrame, expression: str):
    return source.agg(F.max(F.expr(expression))).collect()[0][0]


@dataclass
class IncrementalLoad:
    """One incremental run, split into its steps so each can be observed.

    ``prepare`` reads the mark and pins ``hi``; ``write`` stages the window's
    statistics and appends them; ``commit`` appends the new mark.  ``run``
    does all three in order.  The mark only moves after a completed write
    or skip.  ``hi_query`` computes ``hi`` another way than a MAX over the
    source, e.g. from Parquet footers (``parquet_column_max``).  Several loads
    may run at once: a commit that finds the mark moved since ``prepare`` raises
    ``ConcurrentLoadError`` instead.  With ``ReplaySafeStats`` as the target,
    readers never see the refused load's rows.
    """

    spark: SparkSession
    source: DataFrame
    target: object
    marks: MarkStore
    mark_name: str = DEFAULT_MARK
    expression: str = "step"
    task_id: str | None = None
    lo: object = None
    hi: object = None
    summary: dict | None = None
    write_result: WriteResult | None = None
    hi_query: Callable[[], object] | None = None

    base_seq: int | None = None

    def prepare(self) -> "IncrementalLoad":
        current = self.marks.current_row(self.spark, self.mark_name)
        self.base_seq = None if current is None else current["seq"]
        self.lo = None if current is None else parse_value(current["value"], current["value_type"])
        self.hi = self.hi_query() if self.hi_query else _max_of(self.source, self.expression)
        return self

    def window(self) -> DataFrame:
        return scan_window(self.source, self.expression, self.lo, self.hi)

    def batch_rows(self, counts: DataFrame) -> DataFrame:
        return stats_from_load_counts(counts)

    def write(self) -> WriteResult:
        if (value := self.new_mark()) is not None:
            type_name_of(value)  # a mark that cannot be stored must fail before rows are appended
        counts = stage_load_counts(self.spark, self.window(), "incremental-load")
        self.summary = _summary(counts)
        target = self.target.after(self.base_seq) if isinstance(self.target, ReplaySafeStats) else self.target
        self.write_result = write_unless_empty(
            target, self.batch_rows(counts), "append", rows=self.summary["groups"]
        )
        return self.write_result

    def new_mark(self):
        if self.hi is None:
            return self.lo
        if self.lo is not None and self.lo > self.hi:
            return self.lo
        return self.hi

    def commit(self) -> dict | None:
        if self.write_result is None:
            raise RuntimeError("commit before write: the mark only moves after the write")
        value = self.new_mark()
        if value is None:
            return None
        return self.marks.commit(
            self.spark,
            self.mark_name,
            self.expression,
            value,
            self.task_id,
            self.summary["rows_read"],
            value_type=type_name_of(value),
            unless_moved=True,
            base_seq=self.base_seq,
        )

    def run(self) -> LoadResult:
        self.prepare()
        self.write()
        mark = self.commit()
        return LoadResult(
            rows_read=self.summary["rows_read"],
            rows_valid=self.summary["rows_valid"],
            groups=self.summary["groups"],
            write=self.write_result,
            lo=self.lo,
            hi=self.hi,
            mark=mark,
        )


def incremental_load(
    spark: SparkSession,
    source: DataFrame,
    target,
    marks: MarkStore,
    mark_name: str = DEFAULT_MARK,
    expression: str = "step",
    task_id: str | None = None,
    hi_query: Callable[[], object] | None = None,
) -> LoadResult:
    """Append statistics of the rows above the current mark, then advance the mark."""
    return IncrementalLoad(
        spark, source, target, marks, mark_name, expression, task_id, hi_query=hi_query
    ).run()


# Statistics rows tagged with the run and the write that brought them, for replay-safe reading.
TAGGED_STATS = T.StructType(
    FRAUD_STATS.fields
    + [
        T.StructField("run_id", T.StringType()),
        T.StructField("load_type", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("after_seq", T.LongType()),
    ]
)


@dataclass
class ReplaySafeStats:
    """A statistics table whose batches carry their run id and time of writing.

    Writers append every batch, full loads included.  Readers see an
    incremental batch only when its run committed the mark that follows the one
    it read, and of a run that was retried under one id only the last such batch.  A full load needs
    no mark: its rows appear in one write, and they hide everything written
    before.  Untagged rows (``run_id`` NULL) are legacy batches and count as
    committed before any tagged run.  Hidden batches stay stored.
    """

    path: str
    run_id: str | None = None
    load_type: str = "incremental"
    base_seq: int | None = None

    @property
    def table(self) -> VersionedTable:
        return VersionedTable(self.path, TAGGED_STATS)

    def after(self, base_seq: int | None) -> "ReplaySafeStats":
        """The same table for a load that read the mark with ``base_seq``."""
        return replace(self, base_seq=base_seq)

    def for_run(self, run_id: str, load_type: str) -> "ReplaySafeStats":
        return ReplaySafeStats(self.path, run_id, load_type)

    def _tag(self, df: DataFrame) -> DataFrame:
        return df.select(
            *STATS_COLUMNS,
            F.lit(self.run_id).cast("string").alias("run_id"),
            F.lit(self.load_type).alias("load_type"),
            F.lit(datetime.now(timezone.utc)).alias("written_at"),
            F.lit(self.base_seq or 0).cast("long").alias("after_seq"),
        )

    def append(self, df: DataFrame) -> None:
        self.table.append(self._tag(df))

    def replace(self, df: DataFrame) -> None:
        # A full load is appended too: readers hide what came before it.
        self.table.append(self._tag(df))

    def read_all(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)

    def visible(self, spark: SparkSession, marks: DataFrame) -> DataFrame:
        """The last batch of every committed run, from the latest full load on."""
        rows = self.read_all(spark)
        before = F.lag("seq", 1, 0).over(Window.partitionBy("name").orderBy("seq"))
        commits = marks.select("name", "seq", "task_id").distinct().select(F.col("task_id").alias("run_id"), before.alias("after_seq"))
        committed = commits.where("run_id is not null").distinct().withColumn("committed", F.lit(True))
        attempt = ["run_id", "after_seq"]
        last = rows.groupBy(*attempt).agg(F.max("written_at").alias("last_written")).join(committed, attempt, "left")
        shown = rows.join(last, attempt).where((F.col("written_at") == F.col("last_written")) & (F.col("committed") | (F.col("load_type") == "full")))
        last_full = shown.where(F.col("load_type") == "full").agg(F.max("written_at")).collect()[0][0]
        if last_full is None:
            return shown.select(*STATS_COLUMNS).union(rows.where(F.col("run_id").isNull()).select(*STATS_COLUMNS))
        return shown.where(F.col("written_at") >= F.lit(last_full)).select(*STATS_COLUMNS)
