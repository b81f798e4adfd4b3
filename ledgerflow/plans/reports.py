"""Named reports over a data folder holding one ``<table>.parquet`` per table.

Each function takes a SparkSession and the folder, reads the tables it
needs and returns a lazy DataFrame.  The ``*_SQL`` constants state the same
results in DuckDB's SQL over views named after the tables; the tests compare
the two.  ``ROUND2`` spells Spark's rounding of a double (half away from
zero on its shortest decimal form) in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import rules as R
from ledgerflow.operators import enrich as E
from ledgerflow.operators import profile as P
from ledgerflow.operators import quality as Q
from ledgerflow.operators import stats as S
from ledgerflow.schema import TRANSACTION_COLUMNS, TRANSACTIONS
from ledgerflow.sources.tables import read_table
from ledgerflow.sources.versions import VersionedTable
from ledgerflow.state import marks as HM
from ledgerflow.state import runs as RH
from ledgerflow.storage import new_work_dir


def ROUND2(expr: str) -> str:
    """DuckDB text for Spark's ``round(expr, 2)`` on a double."""
    return (
        f"(CASE WHEN isnan({expr}) OR isinf({expr}) THEN ({expr}) "
        f"ELSE CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END)"
    )


COLS = ", ".join(TRANSACTION_COLUMNS)

# The five rule verdicts in DuckDB, in rule order.
RULE_SQL = {
    "rule_merchant": "(NOT (starts_with(nameDest, 'M') AND (oldbalanceDest <> 0 OR newbalanceDest <> 0)))",
    "rule_balances": "(oldbalanceOrg >= 0 AND newbalanceOrig >= 0 AND oldbalanceDest >= 0 AND newbalanceDest >= 0)",
    "rule_amount": "(amount >= 0)",
    "rule_fraud_flags": "(isFraud IN (0, 1) AND isFlaggedFraud IN (0, 1))",
    "rule_balance_moved": "(NOT (amount > 0 AND oldbalanceOrg = newbalanceOrig))",
}
GATE_SQL = "(" + " AND ".join(RULE_SQL.values()) + ")"

HOUR_SQL = "(step % 24)"
DAY_SQL = "CAST(floor(step / 24) AS BIGINT)"

STATS_SELECT_SQL = (
    "count(*) AS amount_count, "
    f"{ROUND2('sum(amount)')} AS total_amount, "
    f"{ROUND2('avg(isFraud) * 100')} AS fraud_percentage, "
    "CAST(sum(isFraud) AS BIGINT) AS fraud_count"
)


def transactions(spark: SparkSession, data_dir: str, table: str = "money_txns") -> DataFrame:
    """A transactions table of the folder, with the declared schema."""
    return read_table(spark, data_dir, table).select(*[F.col(f.name).cast(f.dataType) for f in TRANSACTIONS])


# --- rules -----------------------------------------------------------------


def _rule_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Q.with_rule(transactions(spark, data_dir), name)


def rule_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with its merchant-rule verdict."""
    return _rule_report(spark, data_dir, "rule_merchant")


def rule_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with its balance-rule verdict."""
    return _rule_report(spark, data_dir, "rule_balances")


def rule_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with its amount-rule verdict."""
    return _rule_report(spark, data_dir, "rule_amount")


def rule_fraud_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with its flag-rule verdict."""
    return _rule_report(spark, data_dir, "rule_fraud_flags")


def rule_balance_moved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with its movement-rule verdict."""
    return _rule_report(spark, data_dir, "rule_balance_moved")


RULE_MERCHANT_SQL = f"SELECT {COLS}, {RULE_SQL['rule_merchant']} AS rule_merchant FROM money_txns"
RULE_BALANCES_SQL = f"SELECT {COLS}, {RULE_SQL['rule_balances']} AS rule_balances FROM money_txns"
RULE_AMOUNT_SQL = f"SELECT {COLS}, {RULE_SQL['rule_amount']} AS rule_amount FROM money_txns"
RULE_FRAUD_FLAGS_SQL = f"SELECT {COLS}, {RULE_SQL['rule_fraud_flags']} AS rule_fraud_flags FROM money_txns"
RULE_BALANCE_MOVED_SQL = f"SELECT {COLS}, {RULE_SQL['rule_balance_moved']} AS rule_balance_moved FROM money_txns"


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions for which every rule is TRUE."""
    return Q.quality_gate(transactions(spark, data_dir))


QUALITY_GATE_SQL = f"SELECT {COLS} FROM money_txns WHERE {GATE_SQL}"


def rejected_rows_with_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the gate drops with the rules they fail, written to a quarantine table."""
    path = new_work_dir(spark, "rejected-rows")
    Q.rejected_rows(transactions(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


REJECTED_ROWS_WITH_REASONS_SQL = (
    f"SELECT {COLS}, list_filter(["
    + ", ".join(f"CASE WHEN {v} IS NOT TRUE THEN '{k}' END" for k, v in RULE_SQL.items())
    + f"], lambda x: x IS NOT NULL) AS failed_rules FROM money_txns WHERE {GATE_SQL} IS NOT TRUE"
)


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """TRUE, FALSE and NULL verdict counts per rule and for the gate."""
    return Q.rule_failure_counts(transactions(spark, data_dir))


RULE_FAILURE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS rule, count(*) FILTER (WHERE {v}) AS rows_true, "
    f"count(*) FILTER (WHERE NOT {v}) AS rows_false, count(*) FILTER (WHERE {v} IS NULL) AS rows_null "
    "FROM money_txns"
    for name, v in list(RULE_SQL.items()) + [(R.GATE_NAME, GATE_SQL)]
)


def merchant_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant recipient: rows, merchant-rule violations and undecided verdicts."""
    return Q.merchant_violation_counts(transactions(spark, data_dir))


MERCHANT_VIOLATION_COUNTS_SQL = (
    "SELECT nameDest, count(*) AS rows, "
    f"count(*) FILTER (WHERE NOT {RULE_SQL['rule_merchant']}) AS violations, "
    f"count(*) FILTER (WHERE {RULE_SQL['rule_merchant']} IS NULL) AS unknown "
    "FROM money_txns WHERE starts_with(nameDest, 'M') GROUP BY nameDest"
)


# --- derived columns -----------------------------------------------------------


def _derived_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return E.with_derived(transactions(spark, data_dir), name)


def balance_change_orig(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with the sender's balance change."""
    return _derived_report(spark, data_dir, "balance_change_orig")


def balance_change_dest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with the recipient's balance change."""
    return _derived_report(spark, data_dir, "balance_change_dest")


def transaction_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with its hour of day."""
    return _derived_report(spark, data_dir, "transaction_hour")


def transaction_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with its day number."""
    return _derived_report(spark, data_dir, "transaction_day")


BALANCE_CHANGE_ORIG_SQL = f"SELECT {COLS}, {ROUND2('newbalanceOrig - oldbalanceOrg')} AS balance_change_orig FROM money_txns"
BALANCE_CHANGE_DEST_SQL = f"SELECT {COLS}, {ROUND2('newbalanceDest - oldbalanceDest')} AS balance_change_dest FROM money_txns"
TRANSACTION_HOUR_SQL = f"SELECT {COLS}, {HOUR_SQL} AS transaction_hour FROM money_txns"
TRANSACTION_DAY_SQL = f"SELECT {COLS}, {DAY_SQL} AS transaction_day FROM money_txns"


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transactions with the four derived columns."""
    return E.add_derived_columns(Q.quality_gate(transactions(spark, data_dir)))


ENRICHED_TRANSACTIONS_SQL = (
    f"SELECT {COLS}, {ROUND2('newbalanceOrig - oldbalanceOrg')} AS balance_change_orig, "
    f"{ROUND2('newbalanceDest - oldbalanceDest')} AS balance_change_dest, "
    f"{HOUR_SQL} AS transaction_hour, {DAY_SQL} AS transaction_day FROM money_txns WHERE {GATE_SQL}"
)


def daily_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write enriched transactions partitioned by day and read the table back.

    No shuffle precedes the write: rows arrive roughly in step order, so each
    task holds few days and writes few files.  Reading with the declared
    schema keeps ``transaction_day`` a bigint and the column order intact;
    a filter on the day prunes to its folder.
    """
    enriched = enriched_transactions(spark, data_dir)
    table = VersionedTable(new_work_dir(spark, "daily"), enriched.schema, partition_by=("transaction_day",))
    table.replace(enriched)
    return table.read(spark)


DAILY_PARTITIONED_WRITE_SQL = ENRICHED_TRANSACTIONS_SQL


# --- statistics ------------------------------------------------------------


def fraud_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship: fraud statistics per type over valid rows, by fraud rate."""
    return S.fraud_stats(transactions(spark, data_dir))


FRAUD_STATS_SQL = (
    f"SELECT type, {STATS_SELECT_SQL} FROM money_txns WHERE {GATE_SQL} "
    "GROUP BY type ORDER BY fraud_percentage DESC, type ASC NULLS FIRST"
)


def _measure(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return S.fraud_stats(transactions(spark, data_dir), ordered=False).select("type", name)


def amount_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows per type."""
    return _measure(spark, data_dir, "amount_count")


def total_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total valid amount per type, two places."""
    return _measure(spark, data_dir, "total_amount")


def fraud_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of valid rows labelled fraud per type, as a percentage."""
    return _measure(spark, data_dir, "fraud_percentage")


def fraud_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows labelled fraud per type."""
    return _measure(spark, data_dir, "fraud_count")


AMOUNT_COUNT_SQL = f"SELECT type, count(*) AS amount_count FROM money_txns WHERE {GATE_SQL} GROUP BY type"
TOTAL_AMOUNT_SQL = f"SELECT type, {ROUND2('sum(amount)')} AS total_amount FROM money_txns WHERE {GATE_SQL} GROUP BY type"
FRAUD_PERCENTAGE_SQL = (
    f"SELECT type, {ROUND2('avg(isFraud) * 100')} AS fraud_percentage FROM money_txns WHERE {GATE_SQL} GROUP BY type"
)
FRAUD_COUNT_SQL = f"SELECT type, CAST(sum(isFraud) AS BIGINT) AS fraud_count FROM money_txns WHERE {GATE_SQL} GROUP BY type"


def order_by_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of every type group in fraud-rate order."""
    return S.rank_by_fraud_rate(S.fraud_stats(transactions(spark, data_dir), ordered=False))


ORDER_BY_FRAUD_RATE_SQL = (
    f"SELECT type, fraud_percentage, CAST(row_number() OVER (ORDER BY fraud_percentage DESC, type ASC NULLS FIRST) AS INTEGER) AS position "
    f"FROM (SELECT type, {ROUND2('avg(isFraud) * 100')} AS fraud_percentage FROM money_txns WHERE {GATE_SQL} GROUP BY type)"
)


def fraud_stats_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud statistics per day number and type."""
    return S.fraud_stats_by(transactions(spark, data_dir), "transaction_day")


def fraud_stats_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud statistics per hour of day and type."""
    return S.fraud_stats_by(transactions(spark, data_dir), "transaction_hour")


FRAUD_STATS_BY_DAY_SQL = (
    f"SELECT {DAY_SQL} AS transaction_day, type, {STATS_SELECT_SQL} FROM money_txns WHERE {GATE_SQL} GROUP BY 1, 2"
)
FRAUD_STATS_BY_HOUR_SQL = (
    f"SELECT {HOUR_SQL} AS transaction_hour, type, {STATS_SELECT_SQL} FROM money_txns WHERE {GATE_SQL} GROUP BY 1, 2"
)


def load_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, valid and rejected per type, in one pass."""
    return S.load_counts_by_type(transactions(spark, data_dir))


LOAD_COUNTS_BY_TYPE_SQL = (
    f"SELECT type, count(*) AS rows_read, count(*) FILTER (WHERE {GATE_SQL}) AS rows_valid, "
    f"count(*) - count(*) FILTER (WHERE {GATE_SQL}) AS rows_rejected FROM money_txns GROUP BY type"
)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts a full load reports: read, valid, rejected, groups, written, skipped."""
    return S.stage_counts(S.per_type_load_counts(transactions(spark, data_dir)))


STAGE_COUNTS_SQL = (
    "SELECT rows_read, rows_valid, rows_read - rows_valid AS rows_rejected, groups, "
    "CASE WHEN groups > 0 THEN groups ELSE 0 END AS rows_written, groups = 0 AS skipped FROM ("
    f"SELECT count(*) AS rows_read, count(*) FILTER (WHERE {GATE_SQL}) AS rows_valid, "
    f"(SELECT count(*) FROM (SELECT type FROM money_txns WHERE {GATE_SQL} GROUP BY type)) AS groups FROM money_txns)"
)


def flag_rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the rule flag against the fraud label, per type."""
    return S.flag_rule_quality(transactions(spark, data_dir))


FLAG_RULE_QUALITY_SQL = f"""
SELECT type, rows, frauds, flagged, flagged_frauds,
       CASE WHEN flagged > 0 THEN {ROUND2('flagged_frauds / flagged * 100')} END AS flag_precision,
       CASE WHEN frauds > 0 THEN {ROUND2('flagged_frauds / frauds * 100')} END AS flag_recall
FROM (
  SELECT type, count(*) AS rows, count(*) FILTER (WHERE isFraud = 1) AS frauds,
         count(*) FILTER (WHERE isFlaggedFraud = 1) AS flagged,
         count(*) FILTER (WHERE isFraud = 1 AND isFlaggedFraud = 1) AS flagged_frauds
  FROM money_txns WHERE {GATE_SQL} GROUP BY type
)
"""


def merchant_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows and total amount per merchant recipient and day."""
    return S.merchant_daily_volume(transactions(spark, data_dir))


MERCHANT_DAILY_VOLUME_SQL = (
    f"SELECT nameDest, {DAY_SQL} AS transaction_day, count(*) AS rows, {ROUND2('sum(amount)')} AS total_amount "
    f"FROM money_txns WHERE {GATE_SQL} AND starts_with(nameDest, 'M') GROUP BY 1, 2"
)


def sender_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud statistics per sender account and day."""
    return S.sender_daily_stats(transactions(spark, data_dir))


SENDER_DAILY_STATS_SQL = (
    f"SELECT nameOrig, {DAY_SQL} AS transaction_day, {STATS_SELECT_SQL} FROM money_txns WHERE {GATE_SQL} GROUP BY 1, 2"
)


def stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appended statistics batches rolled up to one row per type."""
    return S.rollup_stats(read_table(spark, data_dir, "fraud_stats_appends"))


STATS_ROLLUP_SQL = (
    "SELECT type, CAST(sum(amount_count) AS BIGINT) AS amount_count, "
    f"{ROUND2('sum(total_amount)')} AS total_amount, "
    f"{ROUND2('sum(fraud_count) / sum(amount_count) * 100')} AS fraud_percentage, "
    "CAST(sum(fraud_count) AS BIGINT) AS fraud_count FROM fraud_stats_appends GROUP BY type"
)


# --- profiling and duplicates ------------------------------------------------------


def dedupe_exact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct transaction row."""
    return P.dedupe_exact(transactions(spark, data_dir))


DEDUPE_EXACT_ROWS_SQL = f"SELECT DISTINCT {COLS} FROM money_txns"


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction rows that occur more than once, with their copies."""
    return P.duplicate_rows(transactions(spark, data_dir))


DUPLICATE_ROWS_REPORT_SQL = f"SELECT {COLS}, count(*) AS copies FROM money_txns GROUP BY ALL HAVING count(*) > 1"


def type_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored spelling of ``type`` with its rows and whether it is known."""
    return P.type_value_profile(transactions(spark, data_dir))


TYPE_VALUE_PROFILE_SQL = (
    "SELECT type, count(*) AS rows, coalesce(type IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER'), false) AS known "
    "FROM money_txns GROUP BY type"
)


def column_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs and NaNs per column of the transactions source."""
    return P.column_null_counts(transactions(spark, data_dir))


COLUMN_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {f.name} IS NULL) AS nulls, "
    + (
        f"count(*) FILTER (WHERE isnan({f.name})) AS nans "
        if f.dataType.typeName() == "double"
        else "CAST(0 AS BIGINT) AS nans "
    )
    + "FROM money_txns"
    for f in TRANSACTIONS.fields
)


def row_limit(spark: SparkSession, data_dir: str, n: int = 100_000) -> DataFrame:
    """At most ``n`` transaction rows with no ordering (the ingestion cap)."""
    return transactions(spark, data_dir).limit(n)


# --- marks ---------------------------------------------------------------


def hwm_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """The step mark a load would reach: maximum step over the whole source."""
    return HM.detect_mark(transactions(spark, data_dir), "money_txns_step_mark", "step")


HWM_DETECT_SQL = "SELECT 'money_txns_step_mark' AS name, max(step) AS value FROM money_txns"


def hwm_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value of every named mark in the mark store."""
    return HM.current_marks(read_table(spark, data_dir, "hwm_marks"))


HWM_CURRENT_SQL = (
    "SELECT name, seq, expression, value, value_type, task_id, rows_read FROM hwm_marks "
    "QUALIFY row_number() OVER (PARTITION BY name ORDER BY seq DESC) = 1"
)


def late_row_audit(spark: SparkSession, data_dir: str, mark_name: str = "money_txns_step_mark") -> DataFrame:
    """Recount each committed window of a mark over the grown source.

    The source is first reduced to rows per step (a partial aggregate, one
    row per distinct step), and only that small table meets the commits in
    the range join, so the audit costs one scan of the source.
    """
    source = transactions(spark, data_dir).unionByName(transactions(spark, data_dir, "money_txns_new"))
    return audit_windows(source, read_table(spark, data_dir, "hwm_marks"), mark_name)


def audit_windows(source: DataFrame, marks: DataFrame, mark_name: str, column: str = "step") -> DataFrame:
    """Per distinct commit of ``mark_name``: its window, rows recorded, rows now and missed."""
    commits = marks.where(F.col("name") == mark_name).dropDuplicates(["name", "seq"])
    order = Window.partitionBy("name").orderBy("seq")
    commits = commits.select(
        "name",
        "seq",
        F.col("value").try_cast("int").alias("hi"),
        "rows_read",
    ).withColumn("lo", F.lag("hi").over(order))
    per_step = source.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("__key")).agg(
        F.count(F.lit(1)).alias("__rows")
    )
    # Rows up to each bound, from a running total over the per-step counts: one row per step and commit.
    bounds = commits.where(F.col("hi").isNotNull()).select(F.col("hi").alias("__key")).distinct().withColumn("__rows", F.lit(0))
    running = F.sum("__rows").over(Window.orderBy("__key").rangeBetween(Window.unboundedPreceding, 0))
    up_to = per_step.union(bounds).select("__key", running.alias("__total")).distinct()
    up_to_hi = up_to.select(F.col("__key").alias("hi"), F.col("__total").alias("__hi"))
    up_to_lo = up_to.select(F.col("__key").alias("lo"), F.col("__total").alias("__lo"))
    now = F.greatest(F.lit(0), F.coalesce("__hi", F.lit(0)) - F.coalesce("__lo", F.lit(0)))
    counted = commits.join(up_to_hi, "hi", "left").join(up_to_lo, "lo", "left").withColumn("rows_now", now.cast("bigint"))
    return counted.select(
        "name",
        "seq",
        "lo",
        "hi",
        "rows_read",
        "rows_now",
        (F.col("rows_now") - F.col("rows_read")).alias("missed"),
    )


LATE_ROW_AUDIT_SQL = (
    "WITH src AS (SELECT step FROM money_txns UNION ALL SELECT step FROM money_txns_new), "
    "c AS (SELECT DISTINCT name, seq, CAST(value AS INTEGER) AS hi, rows_read FROM hwm_marks WHERE name = 'money_txns_step_mark'), "
    "w AS (SELECT *, lag(hi) OVER (PARTITION BY name ORDER BY seq) AS lo FROM c) "
    "SELECT name, seq, lo, hi, rows_read, "
    "(SELECT count(*) FROM src WHERE src.step <= w.hi AND (w.lo IS NULL OR src.step > w.lo)) AS rows_now, "
    "(SELECT count(*) FROM src WHERE src.step <= w.hi AND (w.lo IS NULL OR src.step > w.lo)) - rows_read AS missed "
    "FROM w"
)


# --- runs --------------------------------------------------------------------


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recorded run with its latest state."""
    return RH.latest_states(read_table(spark, data_dir, "run_states"))


RUN_HISTORY_SQL = (
    "SELECT task_id, status, type, execution_time_sec, finished_at, error FROM run_states "
    "QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY seq DESC) = 1"
)


def run_history_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose latest state is completed."""
    return RH.completed_runs(read_table(spark, data_dir, "run_states"))


RUN_HISTORY_COMPLETED_SQL = (
    f"SELECT task_id, type, execution_time_sec, finished_at FROM ({RUN_HISTORY_SQL}) WHERE status = 'completed'"
)

