"""The command-line jobs against made-up tables in a scratch folder."""

import json
import os
import uuid

from edge_rows import row

from ledgerflow import cli
from ledgerflow.schema import TRANSACTIONS


def test_full_then_incremental_then_history(spark, scratch_dir, capsys):
    paths = {k: os.path.join(scratch_dir, k) for k in ("source", "target", "marks", "runs")}
    spark.createDataFrame([row({"step": s}) for s in (1, 2, 3)], TRANSACTIONS).write.parquet(paths["source"])
    common = ["--source", paths["source"], "--target", paths["target"], "--marks", paths["marks"], "--runs", paths["runs"]]
    assert cli.main(["full", *common, "--task-id", "t-full", "--sync-mark"]) == 0
    assert cli.main(["incremental", *common, "--task-id", "t-inc"]) == 0
    out = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert out[0]["groups"] == 1 and out[0]["mark"] == "3"
    assert out[1]["rows_read"] == 0 and out[1]["skipped"] is True
    assert cli.main(["status", "--runs", paths["runs"], "t-full", "t-missing"]) == 0
    status = {r["task_id"]: r for r in map(json.loads, capsys.readouterr().out.splitlines())}
    assert status["t-full"]["status"] == "completed" and status["t-missing"]["found"] is False


def test_ingest_with_quarantine(spark, scratch_dir, capsys):
    from ledgerflow.sources.landed_csv import header_line

    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    # A made-up landed file with one valid and one malformed line.
    with open(os.path.join(landing, "f.csv"), "w", encoding="utf-8") as out:
        out.write("\n".join([header_line(), "1,PAYMENT,1,C1,5,4,M1,0,0,0,0", "oops"]))
    table, quarantine = os.path.join(scratch_dir, "txns"), os.path.join(scratch_dir, "q")
    assert cli.main(["ingest", "--landing", landing, "--table", table, "--quarantine", quarantine]) == 0
    assert json.loads(capsys.readouterr().out.splitlines()[-1]) == {"quarantined": {"field_count": 1}}
    assert spark.read.parquet(table).count() == 1


def test_audit_and_rollup(spark, scratch_dir, capsys):
    paths = {k: os.path.join(scratch_dir, k) for k in ("source", "target", "marks", "runs", "rolled")}
    spark.createDataFrame([row({"step": s}) for s in (1, 2)], TRANSACTIONS).write.parquet(paths["source"])
    common = ["--source", paths["source"], "--target", paths["target"], "--marks", paths["marks"], "--runs", paths["runs"]]
    assert cli.main(["incremental", *common, "--task-id", "a"]) == 0
    spark.createDataFrame([row({"step": 2}), row({"step": 3})], TRANSACTIONS).write.mode("append").parquet(paths["source"])
    assert cli.main(["incremental", *common, "--task-id", "b"]) == 0
    capsys.readouterr()
    assert cli.main(["audit", "--source", paths["source"], "--marks", paths["marks"]]) == 0
    audit = sorted((json.loads(line) for line in capsys.readouterr().out.splitlines()), key=lambda r: r["seq"])
    assert [(r["lo"], r["hi"], r["rows_read"], r["rows_now"], r["missed"]) for r in audit] == [
        (None, 2, 2, 3, 1), (2, 3, 1, 1, 0)
    ]
    assert cli.main(["rollup", "--target", paths["target"], "--output", paths["rolled"]]) == 0
    rolled = spark.read.parquet(paths["rolled"]).collect()
    assert [(r.type, r.amount_count) for r in rolled] == [("TRANSFER", 3)]
