"""Activity over the last days, answered from one small stored summary a day.

A summary holds two sketches that can be merged: of the day's distinct senders and
of its amounts.  So a window of any length reads a few kilobytes a day, and no transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions import derive as D
from ledgerflow.operators.quality import quality_gate
from ledgerflow.plans.reports import transactions
from ledgerflow.sources.versions import VersionedTable
from ledgerflow.storage import new_work_dir

DAYS = 7
#: 2^14 registers count distinct senders to within about 2.5 percent in 99 of 100 cases.
SENDER_BITS = 14
#: Quantiles are off by about 0.2 percentage points.
AMOUNT_ITEMS = 2000
SUMMARIES = T.StructType(
    [
        T.StructField("transaction_day", T.LongType()),
        T.StructField("amount_count", T.LongType()),
        T.StructField("senders", T.BinaryType()),
        T.StructField("amounts", T.BinaryType()),
    ]
)


def summaries_table(path: str) -> VersionedTable:
    return VersionedTable(path, SUMMARIES)


def summarize_days(valid: DataFrame) -> DataFrame:
    """One summary for each day number with rows; rows without a step are left out."""
    plain_amount = F.when(~F.isnan("amount"), F.col("amount"))
    return valid.where("step is not null").groupBy(D.transaction_day().alias("transaction_day")).agg(
        F.count("*").alias("amount_count"),
        F.hll_sketch_agg("nameOrig", SENDER_BITS).alias("senders"),
        F.kll_sketch_agg_double(plain_amount, AMOUNT_ITEMS).alias("amounts"),
    )


def recent_activity(summaries: DataFrame, days: int = DAYS) -> DataFrame:
    """For each summarized day, the counts of it and the ``days - 1`` day numbers before.

    Several summaries of one day, such as that of rows that came late, are added up.
    ``median_amount`` and ``p95_amount`` leave NaN out, and are NULL without amounts.
    """
    covered = summaries.withColumn("transaction_day", F.explode(F.sequence("transaction_day", F.col("transaction_day") + days - 1)))
    merged = covered.groupBy("transaction_day").agg(
        F.sum("amount_count").alias("amount_count"), F.hll_union_agg("senders").alias("senders"), F.kll_merge_agg_double("amounts").alias("amounts")
    )

    def quantile(rank: float):
        return F.when(F.kll_sketch_get_n_double("amounts") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(rank)))

    return merged.join(summaries.select("transaction_day").distinct(), "transaction_day", "left_semi").select(
        "transaction_day", "amount_count", F.hll_sketch_estimate("senders").alias("senders"), quantile(0.5).alias("median_amount"), quantile(0.95).alias("p95_amount")
    )


def rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transactions, distinct senders and typical amounts of the last seven days, for each day."""
    stored = summaries_table(new_work_dir(spark, "daily-summaries"))
    stored.replace(summarize_days(quality_gate(transactions(spark, data_dir))))
    return recent_activity(stored.read(spark))
