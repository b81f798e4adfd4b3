"""Daily summaries against exact counts, and bursts of postings over cut-up streams."""

import math
import os

import pytest
from ledgerflow.plans import activity as AC
from ledgerflow.plans.reports import transactions
from ledgerflow.streaming import alerts as AL


def test_days_without_amounts_or_senders_and_late_summaries(spark):
    rows = spark.createDataFrame([(1, float("nan"), None), (30, 5.0, "a"), (31, 7.0, "a"), (200, 1.0, "b"), (None, 1.0, "c")], "step int, amount double, nameOrig string")
    late = spark.createDataFrame([(2, 3.0, "a"), (200, 1.0, "b")], "step int, amount double, nameOrig string")
    found = AC.recent_activity(AC.summarize_days(rows).union(AC.summarize_days(late))).collect()
    assert {tuple(r) for r in found} == {(0, 2, 1, 3.0, 3.0), (1, 4, 1, 5.0, 7.0), (8, 2, 1, 1.0, 1.0)}
    alone = AC.recent_activity(AC.summarize_days(rows.where("step = 1"))).collect()
    assert [tuple(r) for r in alone] == [(0, 1, 0, None, None)]
    assert AC.recent_activity(AC.summarize_days(rows.limit(0))).count() == 0


def test_a_posting_right_at_the_end_of_the_gap_belongs_to_the_burst(spark):
    times = ["10:00:00", "11:00:00", "12:00:00", "13:00:00.000001", "13:30:00", "14:00:00", "14:00:00"]
    rows = [(i, "a", f"2024-01-01 {t}") for i, t in enumerate(times)] + [(0, "a", "2024-01-01 10:00:00")] + [(9 + i, None, "2024-01-01 10:00:00") for i in range(4)]
    postings = spark.createDataFrame(rows, "txn_id long, nameOrig string, posted_at string").selectExpr("txn_id", "nameOrig", "timestamp(posted_at) posted_at")
    assert sorted((r.account, r.first_posted_at.hour, r.last_posted_at.hour, r.transactions) for r in AL.find_bursts(postings).collect()) == [("a", 10, 12, 3), ("a", 13, 14, 4)]
