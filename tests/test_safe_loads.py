"""Whole ingestion, odd CSV cells, failing writes, typed marks and retried runs, on made-up rows."""

import datetime
import decimal
import os

import pytest
from pyspark.sql import functions as F

from edge_rows import row
from ledgerflow.plans import ingest as I
from ledgerflow.plans import loads as L
from ledgerflow.plans import refresh as RF
from ledgerflow.schema import FRAUD_STATS, TRANSACTIONS
from ledgerflow.sources import landed_csv as C
from ledgerflow.sources.tables import ParquetTable
from ledgerflow.state import runs as R
from ledgerflow.state.marks import MarkStore

LINE = "1,PAYMENT,10.50,C1,100.00,89.50,M1,0.00,0.00,0,0"


def land(folder, lines):
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8", newline="") as out:
        out.write("\n".join([C.header_line(), *lines]))


def test_ingestion_keeps_every_row_unless_capped(spark, scratch_dir):
    folder, table = os.path.join(scratch_dir, "landing"), I.transactions_table(os.path.join(scratch_dir, "txns"))
    land(folder, [LINE] * 100_001)
    I.ingest_csv(spark, folder, table)
    assert table.read(spark).count() == 100_001
    I.ingest_csv(spark, folder, table, limit_rows=7)
    assert table.read(spark).count() == 7


@pytest.mark.parametrize(
    ("cell", "value"),
    [
        ('"' + "x" * 100_000 + '"', "x" * 100_000),
        ('"PAYMENT"xyz', "PAYMENTxyz"),
        ('"a b"', "a b"),
        ('ab"c,d"e', "abc,de"),
        ('"say ""hi"""', 'say "hi"'),
        ('a"b', 'a"b'),
    ],
)
def test_quoted_cells(spark, cell, value):
    text = spark.createDataFrame([(f"1,{cell},2",)], "text string")
    assert text.select(C.split_fields(F.col("text"))).first()[0] == ["1", value, "2"]


def test_one_carriage_return_is_removed_and_only_the_folder_is_cut(spark):
    df = spark.createDataFrame([("x\r\r", "file:///landing/landing/2024/x.csv")], "line string, path string")
    assert df.select(C.clean_line(F.col("line")), C.relative_path(F.col("path"), "/landing")).first()[:] == ("x\r", "landing/2024/x.csv")


def test_each_line_is_split_once(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    land(folder, [LINE])
    plan = C.read_transactions_csv(spark, folder).rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_a_failing_replacement_keeps_the_old_rows(spark, scratch_dir):
    table = ParquetTable(os.path.join(scratch_dir, "stats"), FRAUD_STATS)
    table.replace(spark.createDataFrame([("DEBIT", 1, 1.0, 0.0, 0), ("PAYMENT", 2, 2.0, 0.0, 0)], FRAUD_STATS))
    broken = table.read(spark).withColumn("type", F.raise_error(F.lit("made up for the test")).cast("string"))
    with pytest.raises(Exception, match="made up for the test"):
        table.replace(broken)
    assert table.read(spark).count() == 2


@pytest.mark.parametrize(
    ("expression", "later"),
    [
        ("cast(step as decimal(10, 2))", decimal.Decimal("3.00")),
        ("date_add(date'2024-01-01', step)", datetime.date(2024, 1, 4)),
        ("timestamp'2024-01-01' + make_interval(0, 0, 0, step)", datetime.datetime(2024, 1, 4)),
    ],
)
def test_marks_of_other_types(spark, scratch_dir, expression, later):
    marks, target = MarkStore(os.path.join(scratch_dir, "marks")), L.parquet_stats_target(os.path.join(scratch_dir, "stats"))
    rows = [row({"step": 1}), row({"step": 2}), row({"step": 3})]
    L.incremental_load(spark, spark.createDataFrame(rows[:2], TRANSACTIONS), target, marks, "m", expression)
    second = L.incremental_load(spark, spark.createDataFrame(rows, TRANSACTIONS), target, marks, "m", expression)
    assert second.rows_read == 1
    assert marks.current_value(spark, "m") == later


def test_a_mark_that_cannot_be_stored_fails_before_the_write(spark, scratch_dir):
    marks, target = MarkStore(os.path.join(scratch_dir, "marks")), L.parquet_stats_target(os.path.join(scratch_dir, "stats"))
    with pytest.raises(ValueError):
        L.incremental_load(spark, spark.createDataFrame([row({})], TRANSACTIONS), target, marks, "m", "step > 0")
    assert target.read(spark).count() == 0


def test_a_retry_under_one_id_counts_once_and_a_plain_full_load_hides_the_past(spark, scratch_dir):
    stats, marks = L.ReplaySafeStats(os.path.join(scratch_dir, "tagged")), MarkStore(os.path.join(scratch_dir, "marks"))
    source = spark.createDataFrame([row({})], TRANSACTIONS)
    L.IncrementalLoad(spark, source, stats.for_run("daily", "incremental"), marks, task_id="daily").prepare().write()
    assert stats.visible(spark, marks.read(spark)).count() == 0
    L.incremental_load(spark, source, stats.for_run("daily", "incremental"), marks, task_id="daily")
    assert stats.visible(spark, marks.read(spark)).count() == 1
    L.full_load(spark, spark.createDataFrame([row({"type": "DEBIT"})], TRANSACTIONS), stats.for_run("all", "full"))
    assert [r.type for r in stats.visible(spark, marks.read(spark)).collect()] == ["DEBIT"]


def test_run_ids_may_hold_commas(spark, scratch_dir):
    log = R.RunLog(os.path.join(scratch_dir, "runs"))
    R.run_tracked(spark, log, "a,b", "full", lambda: None)
    assert [r.status for r in R.latest_states(log.read(spark)).collect()] == ["completed"]


def test_a_merged_batch_rewrites_only_its_own_types(spark, scratch_dir):
    path = os.path.join(scratch_dir, "by-type")
    target = RF.type_stats_table(path)
    old = [("A", 4, 10.0, 25.0, 1), (None, 1, 1.0, 0.0, 0), ("", 1, 2.0, 0.0, 0)]
    target.replace(RF.with_type_key(spark.createDataFrame(old, FRAUD_STATS)))
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}
    before = files()
    RF.upsert_stats(spark, target, spark.createDataFrame([(None, 1, 0.5, 100.0, 1), ("B", 1, 3.0, 0.0, 0)], FRAUD_STATS))
    stored = {tuple(r) for r in target.read(spark).select(*FRAUD_STATS.fieldNames()).collect()}
    assert stored == {("A", 4, 10.0, 25.0, 1), (None, 2, 1.5, 50.0, 1), ("", 1, 2.0, 0.0, 0), ("B", 1, 3.0, 0.0, 0)}
    assert len(before & files()) == 2
