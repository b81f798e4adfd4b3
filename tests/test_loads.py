"""Full and incremental load scenarios, mark store and run records on small made-up rows."""

import os

import pytest
from pyspark.sql import functions as F

from edge_rows import row
from ledgerflow.plans import loads as L
from ledgerflow.schema import MARKS, RUN_STATES, TRANSACTIONS
from ledgerflow.state import runs as RH
from ledgerflow.state.marks import MarkStore, current_marks


def txns(spark, rows):
    return spark.createDataFrame(rows, TRANSACTIONS)


def valid(step, type_="TRANSFER", fraud=0):
    return row({"step": step, "type": type_, "isFraud": fraud})


def invalid(step):
    return row({"step": step, "amount": -1.0})


@pytest.fixture()
def state(spark, scratch_dir):
    target = L.parquet_stats_target(os.path.join(scratch_dir, "target"))
    marks = MarkStore(os.path.join(scratch_dir, "marks"))
    return target, marks


def test_growing_source_loads_each_window_once(spark, state):
    target, marks = state
    rows = [valid(s, t) for s in (1, 100, 240, 241, 480, 481, 720) for t in ("CASH_IN", "DEBIT")] + [valid(None)]
    source = txns(spark, rows)
    for cut, mark in ((240, 240), (480, 480), (720, 720)):
        grown = source.where(F.col("step").isNull() | (F.col("step") <= cut))
        result = L.incremental_load(spark, grown, target, marks)
        assert result.hi == mark
        assert marks.current_value(spark, L.DEFAULT_MARK) == mark
    batches = target.read(spark)
    assert batches.count() == 6
    assert batches.agg(F.sum("amount_count")).collect()[0][0] == 14


def test_empty_window_writes_nothing_and_commits_again(spark, state):
    target, marks = state
    source = txns(spark, [valid(10)])
    L.incremental_load(spark, source, target, marks)
    again = L.incremental_load(spark, source, target, marks)
    assert again.write.skipped and again.rows_read == 0
    assert target.read(spark).count() == 1
    rows = marks.read(spark).where(F.col("name") == L.DEFAULT_MARK).collect()
    assert [r.value for r in sorted(rows, key=lambda r: r.seq)] == ["10", "10"]


def test_all_invalid_increment_still_advances_the_mark(spark, state):
    target, marks = state
    L.incremental_load(spark, txns(spark, [valid(720)]), target, marks)
    result = L.incremental_load(spark, txns(spark, [valid(720), invalid(721)]), target, marks)
    assert result.write.skipped and result.rows_read == 1 and result.rows_valid == 0
    assert target.read(spark).count() == 1
    assert marks.current_value(spark, L.DEFAULT_MARK) == 721


def test_late_rows_at_or_below_the_mark_are_missed(spark, state):
    target, marks = state
    L.incremental_load(spark, txns(spark, [valid(720)]), target, marks)
    result = L.incremental_load(spark, txns(spark, [valid(720), valid(720, "CASH_OUT")]), target, marks)
    assert result.rows_read == 0
    assert [r.type for r in target.read(spark).collect()] == ["TRANSFER"]


class FailingTarget:
    def __init__(self, inner):
        self.inner = inner

    def read(self, spark):
        return self.inner.read(spark)

    def append(self, df):
        raise IOError("sink unavailable")

    replace = append


def test_a_failed_write_leaves_the_mark_and_a_retry_loads(spark, state):
    target, marks = state
    L.incremental_load(spark, txns(spark, [valid(720)]), target, marks)
    source = txns(spark, [valid(720), valid(721)])
    with pytest.raises(IOError):
        L.incremental_load(spark, source, FailingTarget(target), marks)
    assert marks.current_value(spark, L.DEFAULT_MARK) == 720
    L.incremental_load(spark, source, target, marks)
    assert marks.current_value(spark, L.DEFAULT_MARK) == 721
    assert target.read(spark).count() == 2


def test_commit_before_write_is_refused(spark, state):
    target, marks = state
    load = L.IncrementalLoad(spark, txns(spark, [valid(1)]), target, marks).prepare()
    with pytest.raises(RuntimeError):
        load.commit()


def test_full_load_replaces_and_leaves_marks_alone(spark, state):
    target, marks = state
    L.incremental_load(spark, txns(spark, [valid(5, "DEBIT")]), target, marks)
    before = marks.read(spark).count()
    L.full_load(spark, txns(spark, [valid(5), valid(None, "CASH_IN")]), target, marks)
    assert sorted(r.type for r in target.read(spark).collect()) == ["CASH_IN", "TRANSFER"]
    assert marks.read(spark).count() == before


def test_empty_or_invalid_full_load_keeps_the_old_target(spark, state):
    target, marks = state
    L.full_load(spark, txns(spark, [valid(5)]), target)
    for source in (txns(spark, []), txns(spark, [invalid(5)])):
        result = L.full_load(spark, source, target)
        assert result.write.skipped
        assert [r.type for r in target.read(spark).collect()] == ["TRANSFER"]


def test_full_then_incremental_counts_twice_unless_synced(spark, scratch_dir):
    source_rows = [valid(s) for s in (1, 2, 3)]
    for sync, expected_rows in ((False, 2), (True, 1)):
        base = os.path.join(scratch_dir, f"sync-{sync}")
        target = L.parquet_stats_target(os.path.join(base, "target"))
        marks = MarkStore(os.path.join(base, "marks"))
        source = txns(spark, source_rows)
        L.full_load(spark, source, target, marks, sync_mark=sync, task_id="full-1")
        L.incremental_load(spark, source, target, marks, task_id="inc-1")
        assert target.read(spark).count() == expected_rows


def test_current_mark_is_chosen_by_seq_not_text(spark):
    rows = [
        ("m", 1, "step", "96", "int", None, 1),
        ("m", 2, "step", "480", "int", "t2", 2),
        ("m", 2, "step", "480", "int", "t2", 2),
        ("M", 3, "step", "999", "int", "t3", 3),
        ("m_dev", 4, "step", "5", "int", "t4", None),
    ]
    current = {r.name: r.value for r in current_marks(spark.createDataFrame(rows, MARKS)).collect()}
    assert current == {"m": "480", "M": "999", "m_dev": "5"}


def test_replay_safe_reader_hides_uncommitted_and_pre_full_batches(spark, scratch_dir):
    stats = L.ReplaySafeStats(os.path.join(scratch_dir, "tagged"))
    marks = MarkStore(os.path.join(scratch_dir, "marks"))
    source = txns(spark, [valid(1), valid(2, "DEBIT")])
    crashed = L.IncrementalLoad(spark, source, stats.for_run("crash", "incremental"), marks, task_id="crash").prepare()
    crashed.write()
    L.incremental_load(spark, source, stats.for_run("retry", "incremental"), marks, task_id="retry")
    assert stats.visible(spark, marks.read(spark)).count() == 2
    assert stats.read_all(spark).count() == 4
    bigger = txns(spark, [valid(1), valid(2, "DEBIT"), valid(3, "CASH_IN")])
    L.full_load(spark, bigger, stats.for_run("full", "full"), marks, sync_mark=True, task_id="full")
    visible = stats.visible(spark, marks.read(spark)).collect()
    assert sorted(r.type for r in visible) == ["CASH_IN", "DEBIT", "TRANSFER"]


# Run records with fixed ids and times, made up for the tests.
RUN_ROWS = [
    ("r1", 1, "pending", "full"), ("r1", 2, "running", "full"), ("r1", 3, "completed", "full"),
    ("r2", 1, "pending", "incremental"), ("r2", 2, "running", "incremental"), ("r2", 3, "failed", "incremental"),
    ("r3", 1, "pending", "incremental"), ("r3", 2, "running", "incremental"),
    ("r4", 1, "pending", "full"), ("r1", 3, "completed", "full"),
]


@pytest.fixture()
def runs(spark):
    from datetime import datetime

    rows = []
    for task, seq, status, kind in RUN_ROWS:
        done = status == "completed"
        rows.append((
            task, seq, status, kind,
            1.25 if done else None,
            "2024-02-01T10:00:00" if done else None,
            "boom" if status == "failed" else None,
            datetime(2024, 2, 1, 10, 0, 0),
        ))
    return spark.createDataFrame(rows, RUN_STATES)


def test_run_history_and_status(spark, runs):
    latest = {r.task_id: r.status for r in RH.latest_states(runs).collect()}
    assert latest == {"r1": "completed", "r2": "failed", "r3": "running", "r4": "pending"}
    assert [r.task_id for r in RH.completed_runs(runs).collect()] == ["r1"]
    ids = spark.createDataFrame([("r1",), ("r5",), ("r2",)], "task_id string")
    status = {r.task_id: (r.found, r.status, r.error) for r in RH.run_status(runs, ids).collect()}
    assert status == {"r1": (True, "completed", None), "r2": (True, "failed", "boom"), "r5": (False, None, None)}


def test_tracked_run_records_every_state_and_failures(spark, scratch_dir):
    log = RH.RunLog(os.path.join(scratch_dir, "runs"))
    RH.run_tracked(spark, log, "ok-1", "full", lambda: None)

    def broken():
        raise ValueError("source unreachable")

    with pytest.raises(ValueError):
        RH.run_tracked(spark, log, "bad-1", "incremental", broken)
    rows = sorted(log.read(spark).collect(), key=lambda r: (r.task_id, r.seq))
    assert [(r.task_id, r.seq, r.status) for r in rows] == [
        ("bad-1", 1, "pending"), ("bad-1", 2, "running"), ("bad-1", 3, "failed"),
        ("ok-1", 1, "pending"), ("ok-1", 2, "running"), ("ok-1", 3, "completed"),
    ]
    done = [r for r in rows if r.status == "completed"][0]
    assert done.execution_time_sec >= 0 and "T" in done.finished_at and done.error is None
    failed = [r for r in rows if r.status == "failed"][0]
    assert failed.error == "source unreachable" and failed.finished_at is None


def test_a_second_writer_of_the_same_mark_cannot_commit(spark, state):
    target, marks = state
    source = txns(spark, [valid(1), valid(2)])
    slow = L.IncrementalLoad(spark, source, target, marks, task_id="slow").prepare()
    L.incremental_load(spark, source, target, marks, task_id="fast")
    slow.write()
    with pytest.raises(L.ConcurrentLoadError):
        slow.commit()
    assert [r.task_id for r in marks.read(spark).collect()] == ["fast"]


def test_run_log_kept_as_json_records(spark, scratch_dir):
    log = RH.RunLog(os.path.join(scratch_dir, "history"), format="json")
    RH.run_tracked(spark, log, "json-1", "incremental", lambda: None)
    assert os.listdir(os.path.join(scratch_dir, "history"))
    latest = RH.latest_states(RH.RunLog(os.path.join(scratch_dir, "history"), format="json").read(spark)).collect()
    assert [(r.task_id, r.status, r.type) for r in latest] == [("json-1", "completed", "incremental")]


def test_appending_new_rows_twice_changes_nothing(spark, scratch_dir):
    from ledgerflow.plans.ingest import append_new_rows, transactions_table
    from ledgerflow.testing.compare import spark_rows

    table = transactions_table(os.path.join(scratch_dir, "txns"))
    stored = [row({"step": 1}), row({"step": 1}), row({"step": 2, "amount": float("nan")}), row({"step": None})]
    table.replace(txns(spark, stored))
    arriving = txns(spark, [row({"step": 1}), row({"step": 3}), row({"step": 3}), row({"step": 2, "amount": float("nan")})])
    append_new_rows(spark, table, arriving)
    once = spark_rows(table.read(spark))
    assert sum(once.values()) == 5
    append_new_rows(spark, table, arriving)
    assert spark_rows(table.read(spark)) == once


def test_ordered_cap_keeps_the_same_rows_every_time(spark):
    from ledgerflow.plans.ingest import cap_rows
    from ledgerflow.schema import TRANSACTION_COLUMNS

    df = txns(spark, [row({"step": s}) for s in (5, None, 3, 9, 1)]).repartition(3)
    kept = cap_rows(df, 3, order_by=list(TRANSACTION_COLUMNS))
    assert [r.step for r in kept.collect()] == [None, 1, 3]
    assert cap_rows(df, None) is df and cap_rows(df, 2).count() == 2


def test_first_run_over_an_empty_source_commits_nothing(spark, state):
    target, marks = state
    result = L.incremental_load(spark, txns(spark, []), target, marks)
    assert result.write.skipped and result.mark is None and result.rows_read == 0
    assert marks.read(spark).count() == 0 and target.read(spark).count() == 0
    only_null_steps = L.incremental_load(spark, txns(spark, [valid(None)]), target, marks)
    assert only_null_steps.mark is None and target.read(spark).count() == 0
