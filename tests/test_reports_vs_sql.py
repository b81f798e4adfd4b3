"""Every report equals its DuckDB statement over the same tables, at sf0.01 and on odd rows."""

import pytest

from ledgerflow.plans import reports as RP
from ledgerflow.testing.compare import diff, duckdb_rows, duckdb_views, spark_rows

PAIRS = {
    "rule_merchant": (RP.rule_merchant, RP.RULE_MERCHANT_SQL),
    "rule_balances": (RP.rule_balances, RP.RULE_BALANCES_SQL),
    "rule_amount": (RP.rule_amount, RP.RULE_AMOUNT_SQL),
    "rule_fraud_flags": (RP.rule_fraud_flags, RP.RULE_FRAUD_FLAGS_SQL),
    "rule_balance_moved": (RP.rule_balance_moved, RP.RULE_BALANCE_MOVED_SQL),
    "quality_gate": (RP.quality_gate, RP.QUALITY_GATE_SQL),
    "rejected_rows_with_reasons": (RP.rejected_rows_with_reasons, RP.REJECTED_ROWS_WITH_REASONS_SQL),
    "rule_failure_counts": (RP.rule_failure_counts, RP.RULE_FAILURE_COUNTS_SQL),
    "merchant_violation_counts": (RP.merchant_violation_counts, RP.MERCHANT_VIOLATION_COUNTS_SQL),
    "balance_change_orig": (RP.balance_change_orig, RP.BALANCE_CHANGE_ORIG_SQL),
    "balance_change_dest": (RP.balance_change_dest, RP.BALANCE_CHANGE_DEST_SQL),
    "transaction_hour": (RP.transaction_hour, RP.TRANSACTION_HOUR_SQL),
    "transaction_day": (RP.transaction_day, RP.TRANSACTION_DAY_SQL),
    "enriched_transactions": (RP.enriched_transactions, RP.ENRICHED_TRANSACTIONS_SQL),
    "daily_partitioned_write": (RP.daily_partitioned_write, RP.DAILY_PARTITIONED_WRITE_SQL),
    "fraud_stats": (RP.fraud_stats, RP.FRAUD_STATS_SQL),
    "amount_count": (RP.amount_count, RP.AMOUNT_COUNT_SQL),
    "total_amount": (RP.total_amount, RP.TOTAL_AMOUNT_SQL),
    "fraud_percentage": (RP.fraud_percentage, RP.FRAUD_PERCENTAGE_SQL),
    "fraud_count": (RP.fraud_count, RP.FRAUD_COUNT_SQL),
    "order_by_fraud_rate": (RP.order_by_fraud_rate, RP.ORDER_BY_FRAUD_RATE_SQL),
    "fraud_stats_by_day": (RP.fraud_stats_by_day, RP.FRAUD_STATS_BY_DAY_SQL),
    "fraud_stats_by_hour": (RP.fraud_stats_by_hour, RP.FRAUD_STATS_BY_HOUR_SQL),
    "load_counts_by_type": (RP.load_counts_by_type, RP.LOAD_COUNTS_BY_TYPE_SQL),
    "stage_counts": (RP.stage_counts, RP.STAGE_COUNTS_SQL),
    "stats_rollup": (RP.stats_rollup, RP.STATS_ROLLUP_SQL),
    "flag_rule_quality": (RP.flag_rule_quality, RP.FLAG_RULE_QUALITY_SQL),
    "merchant_daily_volume": (RP.merchant_daily_volume, RP.MERCHANT_DAILY_VOLUME_SQL),
    "sender_daily_stats": (RP.sender_daily_stats, RP.SENDER_DAILY_STATS_SQL),
    "dedupe_exact_rows": (RP.dedupe_exact_rows, RP.DEDUPE_EXACT_ROWS_SQL),
    "duplicate_rows_report": (RP.duplicate_rows_report, RP.DUPLICATE_ROWS_REPORT_SQL),
    "type_value_profile": (RP.type_value_profile, RP.TYPE_VALUE_PROFILE_SQL),
    "column_null_counts": (RP.column_null_counts, RP.COLUMN_NULL_COUNTS_SQL),
    "hwm_detect": (RP.hwm_detect, RP.HWM_DETECT_SQL),
    "hwm_current": (RP.hwm_current, RP.HWM_CURRENT_SQL),
    "late_row_audit": (RP.late_row_audit, RP.LATE_ROW_AUDIT_SQL),
    "run_history": (RP.run_history, RP.RUN_HISTORY_SQL),
    "run_history_completed": (RP.run_history_completed, RP.RUN_HISTORY_COMPLETED_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    import os

    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_report_matches_sql(spark, folder, name):
    query, sql = PAIRS[name]
    actual = spark_rows(query(spark, folder))
    expected = duckdb_rows(duckdb_views(folder), sql)
    assert actual == expected, diff(expected, actual)
