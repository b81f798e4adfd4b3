"""Rules, gate, rejects and derived columns on hand-made edge rows."""

import math

import pytest
from pyspark.sql import functions as F

from edge_rows import CASES, row
from ledgerflow.operators import enrich as E
from ledgerflow.operators import quality as Q
from ledgerflow.operators import stats as S
from ledgerflow.schema import TRANSACTIONS
from ledgerflow.testing.compare import spark_rows


@pytest.fixture(scope="module")
def edge_df(spark):
    rows = [(name,) + row(changes) for name, (changes, _, _) in sorted(CASES.items())]
    schema = "case string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRANSACTIONS.fields)
    return spark.createDataFrame(rows, schema)


def test_gate_keeps_exactly_the_valid_cases(edge_df):
    kept = {r.case for r in Q.quality_gate(edge_df).select("case").collect()}
    assert kept == {name for name, (_, keep, _) in CASES.items() if keep}


def test_rejects_name_the_failed_rules(edge_df):
    got = {r.case: r.failed_rules for r in Q.rejected_rows(edge_df).select("case", "failed_rules").collect()}
    want = {name: failed for name, (_, keep, failed) in CASES.items() if not keep}
    assert got == want


def test_kept_plus_rejected_is_the_input(edge_df):
    assert Q.quality_gate(edge_df).count() + Q.rejected_rows(edge_df).count() == edge_df.count()


def test_gate_is_idempotent(edge_df):
    once = Q.quality_gate(edge_df)
    assert spark_rows(once) == spark_rows(Q.quality_gate(once))


@pytest.mark.parametrize("step,hour,day", [(1, 1, 0), (23, 23, 0), (24, 0, 1), (720, 0, 30), (-1, -1, -1), (None, None, None)])
def test_hour_and_day_boundaries(spark, step, hour, day):
    df = spark.createDataFrame([row({"step": step})], TRANSACTIONS)
    r = E.add_derived_columns(df).collect()[0]
    assert (r.transaction_hour, r.transaction_day) == (hour, day)


def test_balance_changes_of_the_base_row(spark):
    r = E.add_derived_columns(spark.createDataFrame([row({})], TRANSACTIONS)).collect()[0]
    assert (r.balance_change_orig, r.balance_change_dest) == (-10.0, 10.0)


def test_round_half_away_from_zero_on_shortest_decimal(spark):
    df = spark.createDataFrame([(1.005,), (0.285,), (-1.005,)], "x double")
    assert [r[0] for r in df.select(F.round("x", 2)).collect()] == [1.01, 0.29, -1.01]


def test_divide_before_multiplying(spark):
    rows = [row({"isFraud": 1})] * 23 + [row({})] * 137
    stats = S.fraud_stats(spark.createDataFrame(rows, TRANSACTIONS)).collect()
    assert [(s.amount_count, s.fraud_count, s.fraud_percentage) for s in stats] == [(160, 23, 14.37)]


def test_nan_amount_makes_the_total_nan(spark):
    rows = [row({}), row({"amount": float("nan")})]
    stats = S.fraud_stats(spark.createDataFrame(rows, TRANSACTIONS)).collect()
    assert len(stats) == 1 and math.isnan(stats[0].total_amount)


def test_types_group_exactly_and_null_first_on_ties(spark):
    rows = [row({"type": t}) for t in ["TRANSFER", "transfer", None, "TRANSFER "]]
    stats = S.fraud_stats(spark.createDataFrame(rows, TRANSACTIONS)).collect()
    assert [s.type for s in stats] == [None, "TRANSFER", "TRANSFER ", "transfer"]
    ranked = S.rank_by_fraud_rate(S.fraud_stats(spark.createDataFrame(rows, TRANSACTIONS), ordered=False))
    assert sorted((r.position, r.type) for r in ranked.collect())[0] == (1, None)


def test_type_with_only_invalid_rows_is_absent_but_counted(spark):
    rows = [row({}), row({"type": "DEBIT", "amount": -1.0})]
    df = spark.createDataFrame(rows, TRANSACTIONS)
    assert [s.type for s in S.fraud_stats(df).collect()] == ["TRANSFER"]
    counts = {r.type: (r.rows_read, r.rows_valid, r.rows_rejected) for r in S.load_counts_by_type(df).collect()}
    assert counts == {"TRANSFER": (1, 1, 0), "DEBIT": (1, 0, 1)}


def test_stage_counts_of_an_all_invalid_source(spark):
    df = spark.createDataFrame([row({"amount": -1.0})], TRANSACTIONS)
    r = S.stage_counts(S.per_type_load_counts(df)).collect()[0]
    assert (r.rows_read, r.rows_valid, r.rows_rejected, r.groups, r.rows_written, r.skipped) == (1, 0, 1, 0, 0, True)


def test_stage_counts_of_an_empty_source(spark):
    df = spark.createDataFrame([], TRANSACTIONS)
    r = S.stage_counts(S.per_type_load_counts(df)).collect()[0]
    assert (r.rows_read, r.rows_valid, r.groups, r.skipped) == (0, 0, 0, True)
