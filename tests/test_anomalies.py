"""Unusual transactions score highest, whatever their labels say, and every row gets a score."""

import math

import numpy as np
from pyspark.sql import functions as F

from edge_rows import row
from ledgerflow.plans import anomalies as A
from ledgerflow.plans.reports import transactions
from ledgerflow.schema import TRANSACTIONS

LABELS = ("isFraud", "isFlaggedFraud")


def test_outliers_rank_first_and_labels_do_not_matter(spark, sf0001):
    # Made-up outliers: a huge transfer, and a small one to a huge account.
    huge = {"amount": 1e10, "oldbalanceOrg": 1e10, "newbalanceOrig": 0.0, "oldbalanceDest": 0.0, "newbalanceDest": 1e10}
    rich = {"amount": 100.0, "oldbalanceOrg": 1000.0, "newbalanceOrig": 900.0, "oldbalanceDest": 1e10, "newbalanceDest": 1e10}
    planted = spark.createDataFrame([row(values | {"isFraud": i % 2}) for values in (huge, rich) for i in range(5)], TRANSACTIONS)
    rows = transactions(spark, sf0001).filter("amount < 1e8").unionByName(planted)
    scored = A.rank_anomalies(spark, rows).cache()
    assert scored.count() == rows.count()
    assert scored.filter("anomaly_score is null or isnan(anomaly_score) or not anomaly_score between 0 and 1").isEmpty()
    found = scored.filter("amount = 1e10 or oldbalanceDest = 1e10").select("anomaly_score").toPandas().anomaly_score
    as_high = scored.filter(F.col("anomaly_score") >= float(found.min())).count()
    assert len(found) == 10 and as_high <= scored.count() / 100
    unlabelled = [c for c in rows.columns if c not in LABELS]
    assert scored.groupBy(*unlabelled).agg(F.countDistinct("anomaly_score").alias("n")).filter("n > 1").isEmpty()


def test_missing_values_repeated_rows_and_empty_tables(spark):
    nothing = {name: None for name in TRANSACTIONS.fieldNames()}
    odd = [nothing, row({"amount": math.nan}), row({"amount": math.inf}), row({}), row({})]
    for rows in (odd, [row({})] * 3, []):
        scores = [r.anomaly_score for r in A.rank_anomalies(spark, spark.createDataFrame(rows, TRANSACTIONS)).collect()]
        assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)


def test_trees_agree_with_a_walk_from_split_to_split(spark, sf0001):
    forest = A.grow_forest(transactions(spark, sf0001)).limit(5).collect()
    values = np.random.default_rng(7).normal(5, 8, (300, len(A.money_features())))

    def walk(tree, value, node=0):
        at = tree.feature[node]
        if at < 0:
            return tree.length[node]
        margin = A.MARGIN * (tree.high[node] - tree.low[node])
        if not tree.low[node] - margin <= value[at] <= tree.high[node] + margin:
            return tree.length[node]
        return walk(tree, value, 2 * node + (1 if value[at] <= tree.split[node] else 2))

    for tree in forest:
        together = A._splits_needed(values, {name: np.array(value) for name, value in tree.asDict().items()})
        assert list(together) == [walk(tree, value) for value in values]
