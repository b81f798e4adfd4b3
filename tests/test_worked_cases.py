"""Results worked out by hand for a few made-up rows."""

import pytest

from edge_rows import NAN, row
from ledgerflow.operators import profile as P
from ledgerflow.operators import quality as Q
from ledgerflow.operators import stats as S
from ledgerflow.schema import FRAUD_STATS, TRANSACTIONS

MERCHANT = {"nameDest": "M1", "newbalanceDest": 0.0}
ROWS = [
    {},  # day 0
    {},
    {"step": 25, "isFraud": 1, "isFlaggedFraud": 1, "amount": 5.5},  # day 1
    {"step": 26, "isFraud": 1, "type": "PAYMENT", **MERCHANT},
    {"step": 27, "isFlaggedFraud": 1, "type": "PAYMENT", "amount": 0.25, **MERCHANT},
    {"nameDest": "M1", "type": "payment"},  # breaks the merchant rule
    {"amount": None, "type": None},
    {"amount": NAN, "nameOrig": None, "isFraud": None},
]


@pytest.fixture(scope="module")
def txns(spark):
    return spark.createDataFrame([row(r) for r in ROWS], TRANSACTIONS)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_merge_stats(spark):
    old = spark.createDataFrame([("A", 3, 10.0, 33.33, 1), (None, 1, 1.0, 0.0, 0)], FRAUD_STATS)
    new = spark.createDataFrame([("A", 1, 2.5, 100.0, 1), ("B", 2, 4.0, 50.0, 1)], FRAUD_STATS)
    assert rows(S.merge_stats(old, new)) == [("A", 4, 12.5, 50.0, 2), ("B", 2, 4.0, 50.0, 1), (None, 1, 1.0, 0.0, 0)]


def test_repeated_rows(txns):
    assert P.dedupe_exact(txns).count() == 7
    assert [r.copies for r in P.duplicate_rows(txns).collect()] == [2]


def test_column_null_counts(txns):
    counts = {r.column_name: (r.rows, r.nulls, r.nans) for r in P.column_null_counts(txns).collect()}
    assert counts["amount"] == (8, 1, 1)
    assert counts["isFraud"] == (8, 1, 0)
    assert counts["step"] == (8, 0, 0)


def test_type_value_profile(txns):
    assert rows(P.type_value_profile(txns)) == [("PAYMENT", 2, True), ("TRANSFER", 4, True), ("payment", 1, False), (None, 1, False)]


def test_rule_failure_counts(txns):
    counts = {r.rule: (r.rows_true, r.rows_false, r.rows_null) for r in Q.rule_failure_counts(txns).collect()}
    assert counts["rule_merchant"] == (7, 1, 0)
    assert counts["rule_amount"] == (7, 0, 1)
    assert counts["rule_fraud_flags"] == (7, 0, 1)


def test_merchant_violations(txns):
    assert rows(Q.merchant_violation_counts(txns)) == [("M1", 3, 1, 0)]


def test_flag_rule_quality(txns):
    assert rows(S.flag_rule_quality(txns)) == [("PAYMENT", 2, 1, 1, 0, 0.0, 0.0), ("TRANSFER", 3, 1, 1, 1, 100.0, 100.0)]


def test_merchant_daily_volume(txns):
    assert rows(S.merchant_daily_volume(txns)) == [("M1", 1, 2, 10.25)]


def test_sender_daily_stats(txns):
    found = {(r.nameOrig, r.transaction_day): (r.amount_count, r.total_amount, r.fraud_count) for r in S.sender_daily_stats(txns).collect()}
    assert found == {("C0", 0): (2, 20.0, 0), ("C0", 1): (3, 15.75, 2)}
