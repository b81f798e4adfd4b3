"""Ingestion of landed CSV files into the transactions table.

Every file of a folder is parsed with the declared schema; malformed lines
are kept out of the table (and can go to a quarantine table).  All rows are
kept unless the caller asks for a cap.  Errors are raised as they are, never swallowed.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.schema import TRANSACTION_COLUMNS, TRANSACTIONS
from ledgerflow.sources.landed_csv import ParsedCsv, read_transactions_csv
from ledgerflow.sources.tables import ParquetTable, stage
from ledgerflow.storage import new_work_dir

log = logging.getLogger("ledgerflow.ingest")


def transactions_table(path: str) -> ParquetTable:
    return ParquetTable(path, TRANSACTIONS)


def cap_rows(df: DataFrame, limit_rows: int | None, order_by: list[str] | None = None) -> DataFrame:
    """At most ``limit_rows`` rows; ``None`` keeps every row.

    Without ``order_by`` any rows may be kept (a plain limit).  With it the
    same rows are kept on every run: Spark keeps the first ``limit_rows``
    per task and merges those, so no task holds more than the cap.  Either
    way the kept rows end in one task, which is what a cap means; leave it
    off for bulk loads.
    """
    if limit_rows is None:
        return df
    if order_by:
        return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(limit_rows)
    return df.limit(limit_rows)


@dataclass(frozen=True)
class IngestResult:
    quarantined_per_reason: dict | None


def ingest_csv(
    spark: SparkSession,
    folder: str,
    table,
    mode: str = "overwrite",
    limit_rows: int | None = None,
    quarantine: ParquetTable | None = None,
    header_order: str = "declared",
) -> IngestResult:
    """Parse every landed file under ``folder`` and replace or append the table.

    ``mode`` is ``overwrite`` (the table's old content is gone) or ``append``
    (no deduplication: the same files appended twice are there twice).
    ``header_order="per_file"`` maps each file's columns by its own header (see ``landed_csv.classify``).
    """
    parsed: ParsedCsv = read_transactions_csv(spark, folder, header_order=header_order)
    rows = cap_rows(parsed.rows, limit_rows).select(*TRANSACTION_COLUMNS)
    if mode == "overwrite":
        table.replace(rows)
    elif mode == "append":
        table.append(rows)
    else:
        raise ValueError(f"unknown ingest mode {mode!r}")
    per_reason = None
    if quarantine is not None:
        per_reason = _put_aside(spark, parsed, quarantine)
    return IngestResult(quarantined_per_reason=per_reason)


def quarantine_counts(quarantine: DataFrame) -> DataFrame:
    """Rejected lines per reason."""
    return quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


def quarantine_csv(spark: SparkSession, folder: str, quarantine: ParquetTable) -> dict[str, int]:
    """Append the malformed lines of every landed file to ``quarantine``; returns lines per reason.

    The counts are taken from the lines just written, so a re-run that
    appends the same lines again reports only its own lines.
    """
    return _put_aside(spark, read_transactions_csv(spark, folder), quarantine)


def _put_aside(spark: SparkSession, parsed: ParsedCsv, quarantine: ParquetTable) -> dict[str, int]:
    staged = new_work_dir(spark, "quarantine-batch")
    parsed.quarantine.write.parquet(staged)
    batch = spark.read.schema(quarantine.schema).parquet(staged)
    quarantine.append(batch)
    per_reason = {r["reason"]: r["lines"] for r in quarantine_counts(batch).collect()}
    log.info("quarantined lines per reason: %s", per_reason)
    return per_reason


def _same_row(left: str, right: str):
    cond = None
    for c in TRANSACTION_COLUMNS:
        eq = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = eq if cond is None else cond & eq
    return cond


def unseen_rows(spark: SparkSession, table, new_rows: DataFrame) -> DataFrame:
    """Each distinct new row without an equal one in ``table``, as a written table.

    Equality covers all columns with NULL equal to NULL and NaN equal to NaN.
    Equal rows have equal hashes, so the stored table is first asked for the new
    rows' hashes only, which ships eight bytes a row.  Whole rows are compared only
    where a hash is found; these are few unless much is delivered twice.
    """
    row_hash = F.xxhash64(*TRANSACTION_COLUMNS).alias("__hash")
    distinct_new = new_rows.select(*TRANSACTION_COLUMNS).dropDuplicates().select("*", row_hash)
    arrived = stage(spark, distinct_new, new_work_dir(spark, "arrived-rows"))
    existing = table.read(spark).select(*TRANSACTION_COLUMNS)
    # Copies of a stored row collapse in their task, before the hashes are shuffled.
    stored_hashes = existing.select(row_hash).distinct()
    known = stage(spark, arrived.select("__hash").join(stored_hashes, "__hash", "left_semi").distinct(), new_work_dir(spark, "known-hashes"))
    doubtful = arrived.join(known, "__hash", "left_semi")
    stored = existing.select("*", row_hash).join(known, "__hash", "left_semi").dropDuplicates()
    same = _same_row("n", "m") & (F.col("n.__hash") == F.col("m.__hash"))
    fresh = arrived.join(known, "__hash", "left_anti").union(doubtful.alias("n").join(stored.alias("m"), same, "left_anti"))
    return stage(spark, fresh.select(*TRANSACTION_COLUMNS), new_work_dir(spark, "new-rows"))


def append_new_rows(spark: SparkSession, table, new_rows: DataFrame) -> None:
    """Append each distinct new row once, unless an equal row is already stored."""
    table.append(unseen_rows(spark, table, new_rows))
