"""Account reports against SQL over the tables, and on small made-up ledgers with expected values worked out by hand."""

import contextlib
import io
import os
import random

import pytest

from ledgerflow.operators.graph import connected_components
from ledgerflow.plans import accounts as A
from ledgerflow.testing.compare import diff, duckdb_rows, duckdb_views, spark_rows

PAIRS = {
    "balance_chain_gaps": (A.balance_chain_gaps, A.BALANCE_CHAIN_GAPS_SQL),
    "transfer_cash_out_chains": (A.transfer_cash_out_chains, A.TRANSFER_CASH_OUT_CHAINS_SQL),
    "fraud_rings": (A.fraud_rings, A.FRAUD_RINGS_SQL),
    "round_trip_money": (A.round_trip_money, A.ROUND_TRIP_MONEY_SQL),
    "daily_closing_balances": (A.daily_closing_balances, A.DAILY_CLOSING_BALANCES_SQL),
}
LEDGER = (
    "txn_id long, step int, type string, amount double, nameOrig string, oldbalanceOrg double, newbalanceOrig double, "
    "nameDest string, oldbalanceDest double, newbalanceDest double, isFraud int"
)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} folder")
    query, sql = PAIRS[name]
    actual = spark_rows(query(spark, path))
    expected = duckdb_rows(duckdb_views(path), sql)
    assert actual == expected, diff(expected, actual)


def test_balance_gaps_worked_by_hand(spark):
    rows = [
        (1, 1, "TRANSFER", 10.0, "A", 100.0, 90.0, "B", 0.0, 10.0, 0),
        (2, 1, "TRANSFER", 10.0, "A", 90.0, 80.0, "B", 15.0, 25.0, 0),  # B should have had 10
        (2, 1, "TRANSFER", 10.0, "A", 90.0, 80.0, "B", 15.0, 25.0, 0),  # a copy
        (3, 5, "TRANSFER", 10.0, "B", 25.0, 15.0, "A", 70.0, 80.0, 0),  # A should have had 80
        (4, 6, "TRANSFER", 10.0, "B", None, 5.0, None, 1.0, 2.0, 0),
        (5, 7, "TRANSFER", 0.0, "C", 1.0, 2.0, "C", 3.0, 3.0, 0),  # sender comes before recipient
    ]
    found = A.find_balance_gaps(spark.createDataFrame(rows, LEDGER)).collect()
    assert sorted(tuple(r) for r in found) == [
        ("A", 3, "recipient", 5, 80.0, 70.0, -10.0),
        ("B", 2, "recipient", 1, 10.0, 15.0, 5.0),
        ("C", 5, "recipient", 7, 2.0, 3.0, 1.0),
    ]


def test_cash_outs_worked_by_hand(spark):
    def move(txn_id, step, kind, amount, sender, recipient):
        return (txn_id, step, kind, amount, sender, 0.0, 0.0, recipient, 0.0, 0.0, 0)

    rows = [
        move(1, 23, "TRANSFER", 5.0, "X", "A"),
        move(2, 47, "CASH_OUT", 5.0, "A", "M"),  # 24 hours later, in the next block
        move(3, 47, "CASH_OUT", 5.0, "A", "M"),
        move(4, 22, "TRANSFER", 5.0, "X", "A"),  # 25 hours before
        move(5, 47, "TRANSFER", 5.0, "X", "A"),  # after both
        move(6, 1, "TRANSFER", float("nan"), "X", "B"),
        move(7, 2, "CASH_OUT", float("nan"), "B", "M"),
        move(8, 1, "TRANSFER", 5.0, "X", None),
        move(9, 2, "CASH_OUT", 5.0, None, "M"),
    ]
    found = A.find_cash_outs(spark.createDataFrame(rows, LEDGER)).collect()
    assert [tuple(r) for r in found] == [(1, 2, "A", 5.0, 24)]


def test_long_chains_end_in_one_component(spark):
    """Names that fall along the chain, but for the smallest at its start, are the slowest order for plain spreading."""
    falling = [0, *range(300, 0, -1)]
    shuffled = random.Random(3).sample(range(1000, 1400), 400)
    links = [*zip(falling, falling[1:]), *zip(shuffled[1:], shuffled), (2000, 2000), (None, 1)]
    found = connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()
    expected = {n: 0 for n in falling} | {n: 1000 for n in shuffled} | {2000: 2000}
    assert {r.node: r.component for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_proximity_scores_solve_their_equations(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} folder")
    once = {r.txn_id: r for r in spark.read.parquet(f"{path}/money_ledger.parquet").collect()}.values()
    once = [r for r in once if r.nameOrig is not None and r.nameDest is not None]
    scores = {r.account: r for r in A.fraud_proximity(spark, path).collect()}
    others, frauds = {}, set()
    for r in once:
        others.setdefault(r.nameOrig, []).append(r.nameDest)
        if r.nameDest != r.nameOrig:
            others.setdefault(r.nameDest, []).append(r.nameOrig)
        frauds |= {r.nameOrig, r.nameDest} if r.isFraud == 1 else set()
    assert set(scores) == set(others) and {a for a, r in scores.items() if r.in_fraud} == frauds
    exact = dict.fromkeys(others, 0.0)
    for _ in range(50):
        exact = {a: (a in frauds) / 2 + sum(exact[b] for b in near) / len(near) / 2 for a, near in others.items()}
    assert all(r.score == pytest.approx(exact[a], rel=1e-3, abs=1e-6) for a, r in scores.items())


def test_proximity_deals_scores_out_and_splits_busy_accounts(spark, monkeypatch):
    links = [("hub", f"a{i}", int(i == 3)) for i in range(30)] + [("a1", "a2", 0), ("a2", "a1", 0), ("hub", "hub", 0), ("x", "y", 0)]
    ledger = spark.createDataFrame([(i, *link) for i, link in enumerate(links)], "txn_id long, nameOrig string, nameDest string, isFraud int")
    plans, stage = io.StringIO(), A.stage

    def shown(spark, frame, path):
        with contextlib.redirect_stdout(plans):
            frame.explain()
        return stage(spark, frame, path)

    monkeypatch.setattr(A, "stage", shown)
    whole = {r.account: r.score for r in A.find_fraud_proximity(spark, ledger, rounds=3).collect()}
    assert "Join" in plans.getvalue() and "Broadcast" not in plans.getvalue()
    monkeypatch.setattr(A, "LINKS_PER_SLICE", 4)
    split = {r.account: r.score for r in A.find_fraud_proximity(spark, ledger, rounds=3).collect()}
    assert split == pytest.approx(whole) and len(whole) == 33 and whole["y"] == 0 < whole["a1"] < whole["hub"]


def test_new_frauds_join_stored_rings(spark):
    rings = spark.createDataFrame([("b", "b", 2), ("c", "b", 2), ("e", "e", 1), ("x", "x", 1)], A.RINGS)
    postings = spark.createDataFrame([("c", "d", 1), ("e", "d", 1), ("a", "e", 1), ("n", "n", 1), ("x", "a", 0), ("x", None, 1)], "nameOrig string, nameDest string, isFraud int")
    found = {tuple(r) for r in A.join_new_frauds(spark, rings, postings).collect()}
    assert found == {("a", "a", 5, None), ("b", "a", 5, "b"), ("c", "a", 5, "b"), ("d", "a", 5, None), ("e", "a", 5, "e"), ("n", "n", 1, None), ("x", "x", 1, "x")}
    again = A.join_new_frauds(spark, spark.createDataFrame([r[:3] for r in found], A.RINGS), postings)
    assert {r[:3] for r in again.collect()} == {r[:3] for r in found}


def test_round_trips_past_a_busy_merchant(spark):
    rng, moves = random.Random(3), []
    for i in range(400):  # one merchant takes half of all and sends a little
        a, b = rng.choice("abcdef"), rng.choice(["M"] * 6 + list("abcdef"))
        moves.append((i, rng.randrange(600), "CASH_IN" if rng.random() < 0.1 else "TRANSFER", float(rng.randrange(1, 9)), a, b))
    expected, later = {}, sorted((step, i, *((b, a) if kind == "CASH_IN" else (a, b)), amount) for i, step, kind, amount, a, b in moves)

    def go_on(trip, at):
        for k in range(at, len(later)):
            step, i, a, b, amount = later[k]
            if trip and step - trip[0][0] > 168:
                return
            if a != b and (not trip or a == trip[-1][3]) and b not in {m[2] for m in trip[1:]}:
                if trip and b == trip[0][2]:
                    whole = [*trip, later[k]]
                    expected[tuple(m[1] for m in whole)] = (b, min(m[4] for m in whole), step - trip[0][0])
                elif len(trip) < 3:
                    go_on([*trip, later[k]], k + 1)

    go_on([], 0)
    ledger = spark.createDataFrame(moves + moves[:9], "txn_id long, step int, type string, amount double, nameOrig string, nameDest string")
    found = {tuple(r.txn_ids): (r.account, r.amount, r.hours) for r in A.find_round_trips(spark, ledger).collect()}
    assert found == expected and {len(ids) for ids in found} == {2, 3, 4}
