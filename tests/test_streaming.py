"""Streams over arriving files: complete results, per-trigger batches, restarts without repeats."""

import os

from edge_rows import row
from ledgerflow.operators.stats import fraud_stats
from ledgerflow.schema import FRAUD_STATS, TRANSACTIONS
from ledgerflow.sources.tables import ParquetTable
from ledgerflow.streaming import stats_stream as ST
from ledgerflow.testing.compare import spark_rows


def _wave(spark, k):
    rows = [row({"step": k * 10 + i, "type": t, "isFraud": i % 2}) for i in range(1, 6) for t in ("CASH_IN", "TRANSFER")]
    rows.append(row({"step": k, "amount": -1.0}))
    return spark.createDataFrame(rows, TRANSACTIONS)


def test_complete_stats_stream_survives_restarts(spark, scratch_dir):
    incoming, checkpoint = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "chk")
    target = ParquetTable(os.path.join(scratch_dir, "out"), FRAUD_STATS)
    waves = [_wave(spark, k) for k in range(3)]
    for k, wave in enumerate(waves):
        wave.coalesce(1).write.mode("append").parquet(incoming)
        ST.run_stats_stream(spark, incoming, target, checkpoint)
        so_far = waves[0]
        for w in waves[1 : k + 1]:
            so_far = so_far.unionByName(w)
        assert spark_rows(target.read(spark)) == spark_rows(fraud_stats(so_far, ordered=False))
    ST.run_stats_stream(spark, incoming, target, checkpoint)
    assert spark_rows(target.read(spark).select("amount_count")) == spark_rows(
        fraud_stats(waves[0].unionByName(waves[1]).unionByName(waves[2]), ordered=False).select("amount_count")
    )


def test_one_batch_per_trigger_and_no_repeat_after_restart(spark, scratch_dir):
    incoming, checkpoint = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "chk")
    out = os.path.join(scratch_dir, "out")
    for k in range(2):
        _wave(spark, k).coalesce(1).write.mode("append").parquet(incoming)
    ST.run_stats_per_trigger(spark, incoming, out, checkpoint, max_files_per_trigger=1)
    ST.run_stats_per_trigger(spark, incoming, out, checkpoint, max_files_per_trigger=1)
    batches = spark.read.parquet(out)
    assert sorted(r.batch_id for r in batches.select("batch_id").distinct().collect()) == [0, 1]
    assert batches.groupBy().sum("amount_count").collect()[0][0] == 20


def test_csv_stream_appends_each_file_once(spark, scratch_dir):
    from ledgerflow.sources.landed_csv import header_line

    incoming = os.path.join(scratch_dir, "landing")
    paths = {name: os.path.join(scratch_dir, name) for name in ("valid", "quarantine", "rejects", "chk")}
    os.makedirs(incoming)

    def land(name, lines):
        with open(os.path.join(incoming, name), "w", encoding="utf-8") as out:
            out.write("\n".join([header_line()] + lines))

    def run():
        ST.run_csv_quality_stream(
            spark, incoming, paths["valid"], paths["quarantine"], paths["rejects"], paths["chk"]
        )

    # Made-up landed lines: one valid, one failing the amount rule, one malformed.
    land("a.csv", ["1,PAYMENT,10,C1,100,90,M1,0,0,0,0", "2,PAYMENT,-1,C1,100,90,M1,0,0,0,0", "bad"])
    run()
    run()
    land("b.csv", ["3,DEBIT,5,C1,100,95,C2,0,5,0,0"])
    run()
    valid = ST.read_batches(spark, paths["valid"]).collect()
    assert sorted(r.step for r in valid) == [1, 3]
    rejects = spark.read.parquet(paths["rejects"]).collect()
    assert [(r.step, r.failed_rules) for r in rejects] == [(2, ["rule_amount"])]
    quarantine = spark.read.parquet(paths["quarantine"]).collect()
    assert [(r.file_name, r.line_no, r.reason) for r in quarantine] == [("a.csv", 4, "field_count")]


class FailsOnce:
    """A target whose second write fails once, as a crash in the middle of a stream."""

    def __init__(self, inner):
        self.inner, self.calls = inner, 0

    def replace(self, df):
        self.calls += 1
        if self.calls == 2:
            raise IOError("sink lost during the second micro-batch")
        self.inner.replace(df)


def test_a_crash_mid_stream_resumes_from_the_checkpoint(spark, scratch_dir):
    import pytest

    incoming, checkpoint = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "chk")
    target = ParquetTable(os.path.join(scratch_dir, "out"), FRAUD_STATS)
    waves = [_wave(spark, k) for k in range(3)]
    for wave in waves:
        wave.coalesce(1).write.mode("append").parquet(incoming)
    with pytest.raises(Exception):
        ST.run_stats_stream(spark, incoming, FailsOnce(target), checkpoint, max_files_per_trigger=1)
    ST.run_stats_stream(spark, incoming, target, checkpoint, max_files_per_trigger=1)
    everything = waves[0].unionByName(waves[1]).unionByName(waves[2])
    assert spark_rows(target.read(spark)) == spark_rows(fraud_stats(everything, ordered=False))
