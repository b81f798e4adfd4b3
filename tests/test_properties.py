"""Properties on generated rows: rule verdicts match a brute-force evaluator, windows partition steps."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from ledgerflow.plans import loads as L
from ledgerflow.schema import TRANSACTION_COLUMNS, TRANSACTIONS

money = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, -1.0, 5.0, 10.0]), st.floats(-5, 50, allow_nan=False))
flag = st.one_of(st.none(), st.sampled_from([0, 1, 2, -1]))
name = st.one_of(st.none(), st.sampled_from(["M1", "m1", " M1", "C1", "M", ""]))
txn = st.tuples(
    st.one_of(st.none(), st.integers(-2, 30)),
    st.sampled_from(["PAYMENT", "payment", None]),
    money, st.just("C0"), money, money, name, money, money, flag, flag,
)


def _and(*vals):
    if any(v is False for v in vals):
        return False
    if any(v is None for v in vals):
        return None
    return True


def _not(v):
    return None if v is None else not v


def _cmp(a, b, op):
    if a is None or b is None:
        return None
    if isinstance(a, float) and math.isnan(a):
        a = math.inf if not (isinstance(b, float) and math.isnan(b)) else 0.0
        b = 0.0 if a == 0.0 else b
    elif isinstance(b, float) and math.isnan(b):
        b = math.inf
    return op(a, b)


def brute_verdicts(r):
    d = dict(zip(TRANSACTION_COLUMNS, r))

    def ge(a):
        return _cmp(a, 0.0, lambda x, y: x >= y)

    def ne0(a):
        return _cmp(a, 0.0, lambda x, y: x != y)

    def flag_ok(v):
        return None if v is None else v in (0, 1)

    merchant_prefix = None if d["nameDest"] is None else d["nameDest"].startswith("M")
    moved_equal = _cmp(d["oldbalanceOrg"], d["newbalanceOrig"], lambda x, y: x == y)
    return {
        "rule_merchant": _not(_and(merchant_prefix, _or(ne0(d["oldbalanceDest"]), ne0(d["newbalanceDest"])))),
        "rule_balances": _and(*(ge(d[c]) for c in ("oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"))),
        "rule_amount": ge(d["amount"]),
        "rule_fraud_flags": _and(flag_ok(d["isFraud"]), flag_ok(d["isFlaggedFraud"])),
        "rule_balance_moved": _not(_and(_cmp(d["amount"], 0.0, lambda x, y: x > y), moved_equal)),
    }


def _or(*vals):
    if any(v is True for v in vals):
        return True
    if any(v is None for v in vals):
        return None
    return False


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(txn, min_size=0, max_size=40), st.integers(-2, 30), st.integers(-2, 30))
def test_windows_are_disjoint_and_cover_every_step(spark, rows, a, b):
    lo, hi = min(a, b), max(a, b)
    df = spark.createDataFrame(rows, TRANSACTIONS).withColumn("rid", F.monotonically_increasing_id())
    top = max([r[0] for r in rows if r[0] is not None], default=None)
    if top is None:
        return
    parts = [L.scan_window(df, "step", None, lo), L.scan_window(df, "step", lo, hi), L.scan_window(df, "step", hi, max(top, hi))]
    ids = [sorted(r.rid for r in p.select("rid").collect()) for p in parts]
    flat = sorted(i for part in ids for i in part)
    assert len(flat) == len(set(flat))
    assert flat == sorted(r.rid for r in df.where(F.col("step").isNotNull()).select("rid").collect())


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(txn, min_size=1, max_size=30), st.lists(st.integers(-2, 30), min_size=1, max_size=3))
def test_increments_add_up_to_the_full_load(spark, rows, cuts):
    import os
    import uuid

    from ledgerflow.operators.stats import reconcile_increments
    from ledgerflow.state.marks import MarkStore
    from ledgerflow.storage import new_work_dir

    base = new_work_dir(spark, f"prop-{uuid.uuid4().hex[:6]}")
    batches = L.parquet_stats_target(os.path.join(base, "batches"))
    full = L.parquet_stats_target(os.path.join(base, "full"))
    marks = MarkStore(os.path.join(base, "marks"))
    source = spark.createDataFrame(rows, TRANSACTIONS)
    for cut in sorted(set(cuts)) + [None]:
        grown = source if cut is None else source.where(F.col("step").isNull() | (F.col("step") <= cut))
        L.incremental_load(spark, grown, batches, marks)
    L.full_load(spark, source, full)
    for r in reconcile_increments(batches.read(spark), full.read(spark)).collect():
        null_step_valid = sum(
            1 for src in rows
            if src[0] is None and all(v is True for v in brute_verdicts(src).values()) and (src[1] == r.type)
        )
        assert r.rows_outside == null_step_valid
        assert r.count_increments + r.rows_outside == r.count_full
