"""Declared schemas of the tables the library reads and writes.

Column names keep the uneven spelling of the mobile-money transaction data
(``oldbalanceOrg`` next to ``newbalanceOrig``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Transaction columns, in file and table order.
TRANSACTION_COLUMNS = (
    "step",
    "type",
    "amount",
    "nameOrig",
    "oldbalanceOrg",
    "newbalanceOrig",
    "nameDest",
    "oldbalanceDest",
    "newbalanceDest",
    "isFraud",
    "isFlaggedFraud",
)

TRANSACTIONS = T.StructType(
    [
        T.StructField("step", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("nameOrig", T.StringType()),
        T.StructField("oldbalanceOrg", T.DoubleType()),
        T.StructField("newbalanceOrig", T.DoubleType()),
        T.StructField("nameDest", T.StringType()),
        T.StructField("oldbalanceDest", T.DoubleType()),
        T.StructField("newbalanceDest", T.DoubleType()),
        T.StructField("isFraud", T.IntegerType()),
        T.StructField("isFlaggedFraud", T.IntegerType()),
    ]
)

DERIVED_COLUMNS = (
    "balance_change_orig",
    "balance_change_dest",
    "transaction_hour",
    "transaction_day",
)

STATS_COLUMNS = ("type", "amount_count", "total_amount", "fraud_percentage", "fraud_count")

FRAUD_STATS = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("amount_count", T.LongType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("fraud_percentage", T.DoubleType()),
        T.StructField("fraud_count", T.LongType()),
    ]
)

# The append-only high-water-mark store; the highest seq per name is current.
MARKS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("expression", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("value_type", T.StringType()),
        T.StructField("task_id", T.StringType()),
        T.StructField("rows_read", T.LongType()),
    ]
)

# One row per state change of a load run.
RUN_STATES = T.StructType(
    [
        T.StructField("task_id", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("execution_time_sec", T.DoubleType()),
        T.StructField("finished_at", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

RUN_RECORD_COLUMNS = ("task_id", "status", "type", "execution_time_sec", "finished_at", "error")
