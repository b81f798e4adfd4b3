"""Command-line jobs: ingest landed CSV files, run loads, audit and roll up their output, read run history.

Run with ``python -m ledgerflow`` or through spark-submit, e.g.::

    spark-submit --py-files ledgerflow.zip ledgerflow/__main__.py full \\
        --source /warehouse/money_txns --target /warehouse/fraud_stats \\
        --marks /warehouse/hwm_marks --runs /warehouse/run_states

Every load is recorded in the runs table as pending, running, then completed
or failed; a failed load exits non-zero after its state is stored.
"""

from __future__ import annotations

import argparse
import json
import os
import sys
import uuid

from pyspark.sql import SparkSession

from ledgerflow.operators.stats import rollup_stats
from ledgerflow.plans import ingest as I
from ledgerflow.plans import loads as L
from ledgerflow.plans.reports import audit_windows
from ledgerflow.schema import TRANSACTIONS
from ledgerflow.sources.jdbc import JdbcTable, column_max
from ledgerflow.sources.landed_csv import QUARANTINE
from ledgerflow.sources.tables import ParquetTable, parquet_column_max, stage
from ledgerflow.state import runs as RH
from ledgerflow.state.marks import MarkStore
from ledgerflow.storage import new_work_dir


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerflow")
    sub = parser.add_subparsers(dest="command", required=True)
    for kind in ("full", "incremental"):
        p = sub.add_parser(kind, help=f"{kind} load of fraud statistics")
        p.add_argument("--source", required=True, help="transactions table: a Parquet folder, or a table of --source-url")
        p.add_argument("--target", required=True, help="statistics table: a Parquet folder, or a table of --target-url")
        p.add_argument("--source-url", default=None, help="JDBC URL of the database that holds the source")
        p.add_argument("--target-url", default=None, help="JDBC URL of the database that holds the target")
        p.add_argument("--jdbc-option", action="append", default=[], metavar="KEY=VALUE",
                       help="JDBC option, e.g. driver=...; a value env:NAME is read from that environment variable")
        p.add_argument("--partition-column", default=None, help="numeric source column by which a database is read in parallel")
        p.add_argument("--mark-column", default="step", help="source column that tells new rows")
        p.add_argument("--marks", required=True, help="Parquet mark store")
        p.add_argument("--runs", required=True, help="Parquet runs table")
        p.add_argument("--mark-name", default=L.DEFAULT_MARK)
        p.add_argument("--task-id", default=None)
        if kind == "full":
            p.add_argument("--sync-mark", action="store_true", help="commit the highest mark after the load")
    p = sub.add_parser("ingest", help="landed CSV files into the transactions table")
    p.add_argument("--landing", required=True, help="folder of landed CSV files")
    p.add_argument("--table", required=True, help="Parquet transactions table")
    p.add_argument("--quarantine", default=None, help="Parquet table for malformed lines")
    p.add_argument("--append", action="store_true", help="append instead of replacing the table")
    p.add_argument("--limit-rows", type=int, default=None, help="keep at most this many rows")
    p.add_argument("--header-order", choices=("declared", "per_file"), default="declared",
                   help="per_file reads each file's columns in its own header's order")
    p = sub.add_parser("audit", help="recount each committed window of a mark over the source")
    p.add_argument("--source", required=True, help="Parquet transactions table")
    p.add_argument("--marks", required=True, help="Parquet mark store")
    p.add_argument("--mark-name", default=L.DEFAULT_MARK)
    p = sub.add_parser("rollup", help="roll appended statistics batches up to one row per type")
    p.add_argument("--target", required=True, help="Parquet statistics table with appended batches")
    p.add_argument("--output", required=True, help="Parquet table to replace with the roll-up")
    for name in ("history", "status"):
        p = sub.add_parser(name, help=f"run {name} from the runs table")
        p.add_argument("--runs", required=True)
        if name == "status":
            p.add_argument("task_ids", nargs="+")
    return parser


def _jdbc_options(pairs: list[str]) -> dict[str, str]:
    options = dict(pair.split("=", 1) for pair in pairs)
    return {key: os.environ[value[4:]] if value.startswith("env:") else value for key, value in options.items()}


def _load(spark: SparkSession, args) -> int:
    task_id = args.task_id or str(uuid.uuid4())
    options = _jdbc_options(args.jdbc_option)
    target = JdbcTable(args.target_url, args.target, options, num_partitions=1) if args.target_url else L.parquet_stats_target(args.target)
    marks = MarkStore(args.marks)

    def highest_mark():
        if args.source_url:
            return column_max(spark, args.source_url, args.source, args.mark_column, options)
        return parquet_column_max(spark, args.source, args.mark_column)

    def job():
        if args.source_url:
            source = JdbcTable(args.source_url, args.source, options, args.partition_column).read(spark)
        elif args.mark_column in TRANSACTIONS.fieldNames():
            source = spark.read.schema(TRANSACTIONS).parquet(args.source)
        else:
            source = spark.read.parquet(args.source)
        mark = args.mark_column if args.mark_column.isidentifier() else f"`{args.mark_column}`"
        if args.command == "full":
            return L.full_load(spark, source, target, marks, args.sync_mark, args.mark_name, mark, task_id)
        return L.incremental_load(spark, source, target, marks, args.mark_name, mark, task_id, hi_query=highest_mark)

    try:
        result = RH.run_tracked(spark, RH.RunLog(args.runs), task_id, args.command, job)
    except Exception as exc:
        print(json.dumps({"task_id": task_id, "status": "failed", "error": str(exc)}))
        return 1
    print(json.dumps({
        "task_id": task_id, "status": "completed", "rows_read": result.rows_read,
        "rows_valid": result.rows_valid, "groups": result.groups, "skipped": result.write.skipped,
        "mark": result.mark["value"] if result.mark else None,
    }))
    return 0


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgerflow-{args.command}").getOrCreate()
    if args.command in ("full", "incremental"):
        return _load(spark, args)
    if args.command == "ingest":
        quarantine = ParquetTable(args.quarantine, QUARANTINE) if args.quarantine else None
        result = I.ingest_csv(
            spark, args.landing, I.transactions_table(args.table),
            mode="append" if args.append else "overwrite",
            limit_rows=args.limit_rows, quarantine=quarantine, header_order=args.header_order,
        )
        print(json.dumps({"quarantined": result.quarantined_per_reason}))
        return 0
    if args.command == "audit":
        source = spark.read.schema(TRANSACTIONS).parquet(args.source)
        for r in audit_windows(source, MarkStore(args.marks).read(spark), args.mark_name).toLocalIterator():
            print(json.dumps(r.asDict()))
        return 0
    if args.command == "rollup":
        rolled = stage(spark, rollup_stats(L.parquet_stats_target(args.target).read(spark)), new_work_dir(spark, "rollup"))
        L.parquet_stats_target(args.output).replace(rolled)
        print(json.dumps({"types": rolled.count()}))
        return 0
    runs = RH.RunLog(args.runs).read(spark)
    if args.command == "history":
        records = RH.latest_states(runs)
    else:
        wanted = spark.createDataFrame([(t,) for t in args.task_ids], "task_id string")
        records = RH.run_status(runs, wanted)
    for r in records.toLocalIterator():
        print(json.dumps(r.asDict()))
    return 0


if __name__ == "__main__":
    sys.exit(main())
