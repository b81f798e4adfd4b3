"""A model of fraud learned from labelled transactions, stored, and used on later ones."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.profile import KNOWN_TYPES
from ledgerflow.operators.quality import quality_gate
from ledgerflow.plans.reports import transactions
from ledgerflow.schema import TRANSACTION_COLUMNS
from ledgerflow.storage import new_work_dir

#: Transactions up to this step train the model; later ones are scored.
LAST_TRAINING_STEP = 480
LARGEST = 1e15
#: Training rows that one task works on.  With each row Spark keeps how often every tree draws it, about 300 bytes a row.
ROWS_PER_TASK = 500_000


def money_features() -> dict[str, Column]:
    """Amounts and balances on a log scale, and how far the balances disagree with the amount.

    Missing values, NaN included, become -1; infinite ones the largest number in use.
    """
    def log(value: Column) -> Column:
        return F.signum(value) * F.log1p(F.abs(value))

    def plain(value: Column) -> Column:
        value = value.cast("double")
        return F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.coalesce(F.nanvl(value, F.lit(-1.0)), F.lit(-1.0))))

    amount, before, after = F.col("amount"), F.col("oldbalanceOrg"), F.col("newbalanceOrig")
    received, now = F.col("oldbalanceDest"), F.col("newbalanceDest")
    features = {
        "f_amount": log(amount),
        "f_before": log(before),
        "f_after": log(after),
        "f_received": log(received),
        "f_now": log(now),
        "f_sender_off": log(before - amount - after),
        "f_recipient_off": log(received + amount - now),
        "f_share": F.when(before > 0, amount / before),
        "f_hour": F.col("step") % 24,
        "f_merchant": F.col("nameDest").startswith("M").cast("int"),
    }
    return {name: plain(value) for name, value in features.items()}


def _with_features(rows: DataFrame) -> DataFrame:
    """``rows`` with what the model looks at; unknown types count as one, and so do unknown flags."""
    known = F.when(F.col("type").isin(*KNOWN_TYPES), F.col("type")).otherwise("")
    return rows.withColumns(money_features() | {"f_flagged": F.coalesce(F.col("isFlaggedFraud").cast("double"), F.lit(-1.0)), "f_type": known})


def train_fraud_model(labelled: DataFrame, path: str, trees: int = 40, depth: int = 8) -> bool:
    """Learn ``isFraud`` from all rows and save the model at ``path``; False, and no model, if no row is a fraud.

    Many rows are dealt out evenly first, so that a task's share does not follow the size of the files.
    """
    rows, frauds = labelled.agg(F.count("*"), F.count_if(F.col("isFraud") == 1)).first()
    if not frauds:
        return False
    if rows > ROWS_PER_TASK:
        tasks = max(labelled.sparkSession.sparkContext.defaultParallelism, 1 + rows // ROWS_PER_TASK)
        used = [name for name in TRANSACTION_COLUMNS if name != "nameOrig"]
        labelled = labelled.select(*used).repartition(tasks).persist()  # training reads them several times
    kinds = StringIndexer(inputCol="f_type", outputCol="f_kind", handleInvalid="keep")
    vector = VectorAssembler(inputCols=[*money_features(), "f_flagged", "f_kind"], outputCol="f_vector")
    forest = RandomForestClassifier(
        featuresCol="f_vector", labelCol="isFraud", probabilityCol="f_probability", rawPredictionCol="f_raw", predictionCol="f_prediction",
        numTrees=trees, maxDepth=depth, maxBins=128, featureSubsetStrategy="0.6", seed=1,
    )
    Pipeline(stages=[kinds, vector, forest]).fit(_with_features(labelled)).write().save(path)
    labelled.unpersist()
    return True


def score_fraud(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` with ``fraud_score`` from the model saved at ``path``: 0 to 1, higher for likelier fraud."""
    scored = PipelineModel.load(path).transform(_with_features(rows))
    return scored.select(*rows.columns, vector_to_array("f_probability")[1].alias("fraud_score"))


def fraud_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transactions after the training period, scored by a model of those before; all 0 if these hold no fraud."""
    valid = quality_gate(transactions(spark, data_dir))
    path = new_work_dir(spark, "fraud-model")
    later = valid.filter(F.col("step") > LAST_TRAINING_STEP)
    if not train_fraud_model(valid.filter(F.col("step") <= LAST_TRAINING_STEP), path):
        return later.withColumn("fraud_score", F.lit(0.0))
    return score_fraud(later, path)
