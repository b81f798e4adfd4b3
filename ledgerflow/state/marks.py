"""High-water marks kept in an append-only table.

Every commit appends one row ``(name, seq, expression, value, value_type,
task_id, rows_read)``; nothing is updated or deleted.  The current mark of a
name is the row with the highest ``seq`` for that exact name, never the
largest value text.  Values are stored as text with their type so that any
orderable column can carry a mark; points in time are stored in UTC.

A commit is a file named by its ``seq`` that only one writer can create.  So
loads that commit at the same moment get different numbers, and a load whose mark
another one moved meanwhile is refused.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.schema import MARKS
from ledgerflow.sources.commits import CommitLog
from ledgerflow.sources.tables import ParquetTable

MARK_COLUMNS = tuple(MARKS.fieldNames())


class ConcurrentLoadError(RuntimeError):
    """Another run committed the same mark while this load ran."""


def _local_time(text: str) -> datetime:
    """A point in time as Spark returns it: in this process's zone, without naming it."""
    value = datetime.fromisoformat(text)
    return value if value.tzinfo is None else value.astimezone().replace(tzinfo=None)


def value_text(value) -> str | None:
    """How a mark's value is stored."""
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).isoformat()
    return None if value is None else str(value)


# Spark types a mark value may be stored as, and how its text is read back.
VALUE_TYPES = {
    "int": int,
    "bigint": int,
    "long": int,
    "double": float,
    "string": str,
    "decimal": Decimal,
    "date": date.fromisoformat,
    "timestamp": _local_time,
}


def current_marks(marks: DataFrame) -> DataFrame:
    """One row per exact name: the highest-seq commit; a stored duplicate counts once."""
    latest = marks.groupBy("name").agg(F.max_by(F.struct(*MARK_COLUMNS), "seq").alias("m"))
    return latest.select("m.*")


def detect_mark(source: DataFrame, name: str, expression: str) -> DataFrame:
    """The new mark: maximum of ``expression`` over every source row, NULLs ignored."""
    return source.agg(F.max(F.expr(expression)).alias("value")).select(
        F.lit(name).alias("name"), "value"
    )


def parse_value(value: str | None, value_type: str):
    if value is None:
        return None
    try:
        cast = VALUE_TYPES[value_type]
    except KeyError:
        raise ValueError(f"unsupported mark value type {value_type!r}") from None
    if cast is int:
        return int(float(value)) if any(ch in value for ch in ".eE") else int(value)
    return cast(value)


def type_name_of(value) -> str:
    if isinstance(value, bool):
        raise ValueError("a mark cannot be boolean")
    if isinstance(value, int):
        return "int"
    for kind, name in ((float, "double"), (Decimal, "decimal"), (datetime, "timestamp"), (date, "date"), (str, "string")):
        if isinstance(value, kind):
            return name
    raise ValueError(f"a mark cannot be a {type(value).__name__}")


@dataclass
class MarkStore:
    """The marks at ``path``: commit files, next to a table of marks from elsewhere if there is one."""

    path: str

    @property
    def table(self) -> ParquetTable:
        return ParquetTable(self.path, MARKS)

    @property
    def log(self) -> CommitLog:
        return CommitLog(f"{self.path}/_commits")

    def read(self, spark: SparkSession) -> DataFrame:
        stored, commits = self.table.read(spark), self.log.numbers(spark)
        if not commits:
            return stored
        return stored.unionByName(spark.read.schema(MARKS).json([self.log.path_of(seq) for seq in commits]))

    def current(self, spark: SparkSession) -> DataFrame:
        return current_marks(self.read(spark))

    def current_row(self, spark: SparkSession, name: str) -> dict | None:
        """The current commit of ``name`` as a dict, or None when there is none."""
        rows = self.current(spark).where(F.col("name") == name).collect()
        return rows[0].asDict() if rows else None

    def current_value(self, spark: SparkSession, name: str):
        """The typed value of the current mark of ``name``, or None when there is none."""
        row = self.current_row(spark, name)
        return None if row is None else parse_value(row["value"], row["value_type"])

    def commit(
        self,
        spark: SparkSession,
        name: str,
        expression: str,
        value,
        task_id: str | None,
        rows_read: int | None,
        value_type: str | None = None,
        unless_moved: bool = False,
        base_seq: int | None = None,
    ) -> dict:
        """Add one commit with a seq above every stored seq; returns the row.

        With ``unless_moved``, raises ``ConcurrentLoadError`` if the current commit of
        ``name`` is another than ``base_seq`` (None: there was none).
        """
        value_type = value_type or type_name_of(value)
        while True:
            seen, top = self.read(spark).agg(F.max(F.when(F.col("name") == name, F.col("seq"))), F.max("seq")).first()
            if unless_moved and seen != base_seq:
                raise ConcurrentLoadError(f"mark {name!r} moved from seq {base_seq} to {seen} during this load")
            row = {
                "name": name,
                "seq": (top or 0) + 1,
                "expression": expression,
                "value": value_text(value),
                "value_type": value_type,
                "task_id": task_id,
                "rows_read": None if rows_read is None else int(rows_read),
            }
            if self.log.add(spark, row["seq"], row):
                return row
