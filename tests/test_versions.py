"""Versioned tables, commits by several writers, and copies that follow their source, on made-up rows."""

import datetime
import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from edge_rows import row
from ledgerflow.plans import changes as C
from ledgerflow.plans import loads as L
from ledgerflow.schema import TRANSACTIONS
from ledgerflow.sources.commits import CommitLog
from ledgerflow.sources.tables import ParquetTable
from ledgerflow.sources.versions import VersionedTable
from ledgerflow.state.marks import ConcurrentLoadError, MarkStore
from ledgerflow.testing.compare import spark_rows

PLAIN = "id long, day int"


def frame(spark, ids, day=0):
    return spark.createDataFrame([(i, day) for i in ids], PLAIN)


def ids(df):
    return sorted(r.id for r in df.collect())


def files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_a_failed_replacement_takes_no_version_and_leaves_no_rows(spark, scratch_dir):
    schema = frame(spark, []).schema
    ParquetTable(scratch_dir, schema).append(frame(spark, [1]))
    table = VersionedTable(scratch_dir, schema)
    assert ids(table.read(spark)) == [1] and table.versions(spark) == []  # plain files are version 0
    assert table.append(frame(spark, [2])) == 1
    assert table.replace(frame(spark, [3, 3])) == 2
    before = files(scratch_dir)
    broken = frame(spark, range(50)).repartition(5).withColumn("day", F.when(F.col("id") == 49, F.raise_error(F.lit("made up"))).otherwise(0).cast("int"))
    with pytest.raises(Exception, match="made up"):
        table.replace(broken)
    assert files(scratch_dir) == before and table.versions(spark) == [1, 2] and ids(table.read(spark)) == [3, 3]
    assert table.restore(spark, 1) == 3 and files(scratch_dir) == before
    assert [ids(table.read(spark, v)) for v in (0, 1, 2, 3)] == [[1], [1, 2], [3, 3], [1, 2]]
    with pytest.raises(ValueError):
        table.read(spark, 9)


def test_replaced_partitions_leave_the_files_of_others(spark, scratch_dir):
    table = VersionedTable(scratch_dir, frame(spark, []).schema, partition_by=("day",))
    table.replace(frame(spark, [1], 1).union(frame(spark, [2], 2)).union(frame(spark, [3], None)).union(frame(spark, [4], 4)))
    table.replace_partitions(frame(spark, [20], 2).union(frame(spark, [30], None)), emptied=[4])
    assert ids(table.read(spark)) == [1, 20, 30] and table.read(spark).columns == ["id", "day"]
    assert ids(table.read(spark, 1)) == [1, 2, 3, 4]
    assert len([f for f in files(scratch_dir) if "day=1/" in f]) == 1
    table.replace_partitions(frame(spark, []), emptied=[None])
    assert ids(table.read(spark)) == [1, 20]


def test_writers_at_the_same_time_all_get_a_version(spark, scratch_dir):
    table = VersionedTable(scratch_dir, frame(spark, []).schema)
    with ThreadPoolExecutor(6) as pool:
        versions = list(pool.map(lambda i: table.append(frame(spark, [i])), range(6)))
    assert sorted(versions) == [1, 2, 3, 4, 5, 6] and ids(table.read(spark)) == list(range(6))


def test_a_number_is_committed_once(spark, scratch_dir):
    log = CommitLog(scratch_dir)
    with ThreadPoolExecutor(8) as pool:
        won = list(pool.map(lambda i: log.add(spark, 1, {"writer": i}), range(8)))
    assert won.count(True) == 1 and log.read(spark, 1) == {"writer": won.index(True)}
    hadoop, path, local = log._files(spark)
    rename = lambda number: log._add_by_rename(spark, hadoop, local, hadoop.Path(path, f".aside-{number}"), number, b'{"a": 1}')
    assert not rename(1) and rename(2) and log.numbers(spark) == [1, 2] and log.read(spark, 2) == {"a": 1}


def test_loads_at_the_same_time_count_no_row_twice(spark, scratch_dir):
    stats, marks = L.ReplaySafeStats(f"{scratch_dir}/stats"), MarkStore(f"{scratch_dir}/marks")
    source = spark.createDataFrame([row({"step": s}) for s in (1, 2, 3)], TRANSACTIONS)
    loads = [L.IncrementalLoad(spark, source, stats.for_run(f"r{i}", "incremental"), marks, name, task_id=f"r{i}").prepare() for i, name in enumerate("aaab")]

    def finish(load):
        load.write()
        try:
            return load.commit()["seq"]
        except ConcurrentLoadError:
            return None

    with ThreadPoolExecutor(4) as pool:
        seqs = list(pool.map(finish, loads))
    assert seqs[:3].count(None) == 2 and {s for s in seqs if s} == {1, 2}
    assert [r.amount_count for r in stats.visible(spark, marks.read(spark)).collect()] == [3, 3]


def test_a_crashed_run_under_a_used_id_changes_nothing(spark, scratch_dir):
    stats, marks = L.ReplaySafeStats(f"{scratch_dir}/stats"), MarkStore(f"{scratch_dir}/marks")
    rows = [row({"step": s}) for s in (1, 2, 2)]
    daily = stats.for_run("daily", "incremental")
    L.incremental_load(spark, spark.createDataFrame(rows[:1], TRANSACTIONS), daily, marks, task_id="daily")
    L.IncrementalLoad(spark, spark.createDataFrame(rows, TRANSACTIONS), daily, marks, task_id="daily").prepare().write()
    assert [r.amount_count for r in stats.visible(spark, marks.read(spark)).collect()] == [1]


def test_marks_in_time_mean_the_same_in_every_zone(spark, scratch_dir, monkeypatch):
    marks, target = MarkStore(f"{scratch_dir}/marks"), L.parquet_stats_target(f"{scratch_dir}/stats")
    start = datetime.datetime(2024, 10, 27, 0, 30, tzinfo=datetime.timezone.utc)  # summer time ends in Berlin half an hour later
    times = [(start + datetime.timedelta(hours=h),) for h in range(4)]
    rows = spark.createDataFrame(times, "at timestamp").crossJoin(spark.createDataFrame([row({})], TRANSACTIONS))
    try:
        read = []
        for zone, hours in (("Europe/Berlin", 1), ("Europe/Berlin", 2), ("Asia/Tokyo", 3), ("America/New_York", 4)):
            monkeypatch.setenv("TZ", zone)
            time.tzset()
            source = rows.where(F.col("at") < F.lit(start + datetime.timedelta(hours=hours)))
            read.append(L.incremental_load(spark, source, target, marks, "m", "at").rows_read)
        assert read == [1, 1, 1, 1]
    finally:
        monkeypatch.undo()
        time.tzset()


def test_a_copy_follows_every_edit_and_reads_only_ranges_that_differ(spark, scratch_dir):
    schema = "id long, a double, b string, c string"
    old = {i: (i, float(i), None, "x") for i in range(-50, 1000)} | {5: (5, float("nan"), None, "x"), 6: (6, None, "x", None)}
    new = dict(old) | {5: (5, float("nan"), None, "x"), 6: (6, None, None, "x"), 310: (310, float("nan"), None, "x"), 2000: (2000, 1.0, "", "y")}
    del new[311], new[-1]
    for i in range(900, 1000):
        del new[i]
    copy = C.mirror_table(f"{scratch_dir}/copy", spark.createDataFrame([], schema).schema)
    copy.replace(C.with_ranges(spark.createDataFrame(list(old.values()), schema), "id", 100))
    before = files(scratch_dir)
    source = spark.createDataFrame(list(new.values()), schema)
    found = {r.id: r.change for r in C.sync_changes(spark, source, copy, "id", 100).collect()}
    assert found == {6: "updated", 310: "updated", 311: "deleted", -1: "deleted", 2000: "inserted"} | {i: "deleted" for i in range(900, 1000)}
    assert spark_rows(copy.read(spark).drop(C.RANGE)) == spark_rows(source)
    written = {f.rsplit("key_range=", 1)[1].split("/")[0] for f in files(f"{scratch_dir}/copy") - before}
    assert written == {"-1", "0", "3", "20"}
    assert C.sync_changes(spark, source, copy, "id", 100).count() == 0 and len(copy.versions(spark)) == 2
    assert C.sync_changes(spark, source.limit(0), copy, "id", 100).count() == len(new) and copy.read(spark).count() == 0


def test_few_intervals_cover_all_ranges():
    assert C.key_intervals([5, 1, 2, 9], 10) == [(10, 30), (50, 60), (90, 100)]
    assert C.key_intervals([5, 1, 2, 9], 10, most=2) == [(10, 60), (90, 100)]
    assert C.key_intervals([7], 10, most=1) == [(70, 80)]
