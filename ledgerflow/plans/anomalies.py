"""How unusual each transaction is, without looking at fraud labels: an isolation forest.

A tree splits a few hundred random rows at random values until they stand alone.
Unusual rows stand alone after few splits.  Each tree grows in a task of its own, from
its own sample; the trees together are a small table, which every row is then taken through.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans.fraud_model import money_features
from ledgerflow.sources.tables import stage
from ledgerflow.storage import new_work_dir

TREES = 100
#: Rows that one tree grows from, on average; all of them bound the training sample, whatever the table's size.
TREE_ROWS = 256
DEPTH = 8
#: A value this far outside the range seen at a split, as a share of that range, stands alone there.
MARGIN = 0.25
#: Nodes are numbered as in a heap: those below node i are 2i + 1 and 2i + 2.  A node without a split has feature -1.
TREE_SCHEMA = "tree int, feature array<int>, split array<double>, low array<double>, high array<double>, length array<double>"


def usual_length(rows: int) -> float:
    """Splits that it takes on average to find one of ``rows`` random values in a random search tree."""
    if rows < 2:
        return 0.0
    return 2 * (math.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows


def _grow(key: tuple, sample: pd.DataFrame) -> pd.DataFrame:
    """One tree from its sample, the same each time for the same rows in any order."""
    values = sample.drop(columns="tree").to_numpy(dtype=float)
    values = values[np.lexsort(values.T)]
    random = np.random.default_rng(int(key[0]))
    nodes = 2 ** (DEPTH + 1) - 1
    feature, length = np.full(nodes, -1), np.zeros(nodes)
    split, low, high = np.zeros(nodes), np.zeros(nodes), np.zeros(nodes)
    open_nodes = [(0, 0, values)]
    while open_nodes:
        node, depth, rows = open_nodes.pop()
        length[node] = depth
        least, most = (rows.min(axis=0), rows.max(axis=0)) if len(rows) else (np.zeros(1), np.zeros(1))
        varied = np.flatnonzero(least < most)
        if depth == DEPTH or not len(varied):
            length[node] += usual_length(len(rows))
            continue
        chosen = random.choice(varied)
        at = random.uniform(least[chosen], most[chosen])
        feature[node], split[node], low[node], high[node] = chosen, at, least[chosen], most[chosen]
        left = rows[:, chosen] <= at
        open_nodes += [(2 * node + 1, depth + 1, rows[left]), (2 * node + 2, depth + 1, rows[~left])]
    return pd.DataFrame({"tree": [key[0]], "feature": [feature], "split": [split], "low": [low], "high": [high], "length": [length]})


def grow_forest(rows: DataFrame, seed: int = 1) -> DataFrame:
    """One row per tree, from about ``TREES * TREE_ROWS`` rows drawn with replacement; no trees without rows."""
    count = rows.count()
    if not count:
        return rows.sparkSession.createDataFrame([], TREE_SCHEMA)
    features = rows.select(*[value.alias(name) for name, value in money_features().items()])
    drawn = features.sample(withReplacement=True, fraction=TREES * TREE_ROWS / count, seed=seed)
    dealt = drawn.withColumn("tree", F.floor(F.rand(seed) * TREES).cast("int"))
    return dealt.groupBy("tree").applyInPandas(_grow, TREE_SCHEMA)


def _splits_needed(values: np.ndarray, tree: dict[str, np.ndarray]) -> np.ndarray:
    """How many splits of ``tree`` each row of ``values`` takes until it stands alone."""
    rows = np.arange(len(values))
    node = np.zeros(len(values), dtype=int)
    for _ in range(DEPTH):
        feature = tree["feature"][node]
        value = values[rows, feature]
        low, high = tree["low"][node], tree["high"][node]
        margin = MARGIN * (high - low)
        goes_on = (feature >= 0) & (value >= low - margin) & (value <= high + margin)
        if not goes_on.any():
            break
        node = np.where(goes_on, 2 * node + 1 + (value > tree["split"][node]), node)
    return tree["length"][node]


def score_anomalies(rows: DataFrame, forest: DataFrame) -> DataFrame:
    """``rows`` with ``anomaly_score``: 0 to 1, higher for more unusual rows; equal transactions get equal scores.

    ``forest`` is a stored result of ``grow_forest``.  Its size depends on the number of
    trees alone (about 2 MB), so each task gets a copy.
    """
    trees = [{name: np.array(value) for name, value in tree.asDict().items()} for tree in forest.orderBy("tree").collect()]

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for batch in batches:
            values = np.column_stack([column.to_numpy(dtype=float) for column in batch])
            needed = sum(_splits_needed(values, tree) for tree in trees) / max(len(trees), 1)
            yield pd.Series(2.0 ** (-needed / usual_length(TREE_ROWS)) * np.ones(len(values)))

    return rows.withColumn("anomaly_score", score(*money_features().values()))


def rank_anomalies(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """``rows``, each scored by how unusual it is among all of them."""
    return score_anomalies(rows, stage(spark, grow_forest(rows), new_work_dir(spark, "isolation-forest")))
