"""Physical-plan checks: pushdown, column pruning, no Python UDFs, one scan per load."""

import contextlib
import io
import os
import re

from ledgerflow.operators.stats import per_type_load_counts
from ledgerflow.plans import loads as L
from ledgerflow.plans import reports as RP


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_flagship_pushes_rules_and_prunes_columns(spark, sf001):
    plan = _plan(RP.fraud_stats(spark, sf001))
    assert "GreaterThanOrEqual(amount,0.0)" in plan
    assert "In(isFraud, [0,1])" in plan
    read = plan.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    columns = {c.split(":")[0] for c in read.split(",")}
    assert columns == {
        "type", "amount", "oldbalanceOrg", "newbalanceOrig", "nameDest",
        "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud",
    }
    assert "step" not in columns and "nameOrig" not in columns


def test_flagship_has_partial_aggregation_and_no_python(spark, sf001):
    plan = _plan(RP.fraud_stats(spark, sf001))
    assert "partial_count" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_load_window_is_pushed_into_the_scan(spark, sf001):
    plan = _plan(L.scan_window(RP.transactions(spark, sf001), "step", 240, 480))
    assert "GreaterThan(step,240)" in plan and "LessThanOrEqual(step,480)" in plan


def test_one_pass_load_counts_scan_the_source_once(spark, sf001):
    plan = _plan(per_type_load_counts(RP.transactions(spark, sf001)))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == 1


def test_full_load_reads_the_source_once(spark, sf001, scratch_dir):
    calls = []
    source = RP.transactions(spark, sf001)
    target = L.parquet_stats_target(os.path.join(scratch_dir, "target"))
    original = L.per_type_load_counts

    def counting(df, **options):
        calls.append(df)
        return original(df, **options)

    L.per_type_load_counts = counting
    try:
        result = L.full_load(spark, source, target)
    finally:
        L.per_type_load_counts = original
    assert len(calls) == 1
    assert result.groups == target.read(spark).count()


def test_footer_max_matches_a_scan_and_restores_settings(spark, sf001):
    from ledgerflow.sources.tables import parquet_column_max

    before = spark.conf.get("spark.sql.sources.useV1SourceList")
    path = os.path.join(sf001, "money_txns.parquet")
    assert parquet_column_max(spark, path, "step") == spark.read.parquet(path).agg({"step": "max"}).collect()[0][0]
    assert spark.conf.get("spark.sql.sources.useV1SourceList") == before


def test_scale_settings_grow_with_the_input():
    from ledgerflow.session import scale_settings

    small = scale_settings(10 * 1024 * 1024)
    huge = scale_settings(100 * 1024**4)
    assert int(small["spark.sql.shuffle.partitions"]) == 8
    assert int(huge["spark.sql.shuffle.partitions"]) == 20000
    assert huge["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_day_partitioned_table_prunes_to_one_day(spark, sf001):
    from pyspark.sql import functions as F

    table = RP.daily_partitioned_write(spark, sf001)
    one_day = table.where(F.col("transaction_day") == 3)
    plan = _plan(one_day)
    assert "PartitionFilters: [isnotnull(transaction_day" in plan and "(transaction_day" in plan
    enriched = RP.enriched_transactions(spark, sf001).where(F.col("transaction_day") == 3)
    from ledgerflow.testing.compare import spark_rows

    assert spark_rows(one_day) == spark_rows(enriched)
    assert table.columns == RP.enriched_transactions(spark, sf001).columns


def test_replacing_partitions_leaves_other_days_alone(spark, scratch_dir):
    from edge_rows import row
    from ledgerflow.operators.enrich import add_derived_columns
    from ledgerflow.schema import TRANSACTIONS
    from ledgerflow.sources.tables import ParquetTable
    from ledgerflow.testing.compare import spark_rows

    first = add_derived_columns(spark.createDataFrame([row({"step": s}) for s in (1, 30, 60)], TRANSACTIONS))
    table = ParquetTable(os.path.join(scratch_dir, "daily"), first.schema, partition_by=("transaction_day",))
    table.replace(first)
    late = add_derived_columns(spark.createDataFrame([row({"step": 31, "type": "DEBIT"})], TRANSACTIONS))
    table.replace_partitions(late)
    got = {(r.transaction_day, r.step, r.type) for r in table.read(spark).collect()}
    assert got == {(0, 1, "TRANSFER"), (1, 31, "DEBIT"), (2, 60, "TRANSFER")}
    assert spark_rows(table.read(spark).where("transaction_day = 1")) == spark_rows(late)


def test_writing_the_day_table_again_replaces_it(spark, sf0001):
    first = RP.daily_partitioned_write(spark, sf0001)
    path = first.inputFiles()[0].rsplit("/transaction_day=", 1)[0]
    from ledgerflow.sources.tables import ParquetTable

    table = ParquetTable(path, first.schema, partition_by=("transaction_day",))
    table.replace(RP.enriched_transactions(spark, sf0001))
    assert table.read(spark).count() == RP.enriched_transactions(spark, sf0001).count()
