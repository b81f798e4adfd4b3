"""The fraud model finds frauds in later transactions, and never looks at their labels."""

from pyspark.sql import functions as F

from edge_rows import row
from ledgerflow.operators.quality import quality_gate
from ledgerflow.plans import fraud_model as M
from ledgerflow.plans.reports import transactions
from ledgerflow.schema import TRANSACTIONS


def test_finds_later_frauds(spark, sf001):
    scored = M.fraud_model_scores(spark, sf001).select("isFraud", "fraud_score").toPandas()
    later = quality_gate(transactions(spark, sf001)).filter("step > 480")
    assert len(scored) == later.count()
    assert scored.fraud_score.between(0, 1).all()
    frauds = int(scored.isFraud.sum())
    # Ties count against the model.
    first = scored.sort_values(["fraud_score", "isFraud"], ascending=[False, True]).head(frauds)
    assert first.isFraud.mean() >= 0.5, (frauds, first.isFraud.mean())


def test_scores_do_not_depend_on_labels_and_odd_values_get_one(spark, sf0001, scratch_dir):
    rows = quality_gate(transactions(spark, sf0001))
    assert M.train_fraud_model(rows, scratch_dir, trees=5)
    some = rows.limit(20)
    odd = some.withColumns({"type": F.lit(None).cast("string"), "nameOrig": F.lit(None).cast("string"), "amount": F.lit(float("nan"))})
    for sample in (some, odd):
        both = sample.withColumn("isFraud", F.explode(F.array(F.lit(0), F.lit(1))))
        scores = M.score_fraud(both, scratch_dir).groupBy(*[c for c in sample.columns if c != "isFraud"]).agg(F.min("fraud_score").alias("lo"), F.max("fraud_score").alias("hi"))
        assert scores.filter("lo is null or isnan(lo) or lo <> hi").isEmpty()


def test_no_model_without_frauds(spark, sf0001, scratch_dir):
    assert not M.train_fraud_model(transactions(spark, sf0001).filter("isFraud = 0"), scratch_dir)


def test_any_number_of_type_spellings(spark, scratch_dir):
    rows = spark.createDataFrame([row({"step": i, "type": f"made up {i}", "isFraud": i % 2}) for i in range(150)], TRANSACTIONS)
    assert M.train_fraud_model(rows, scratch_dir, trees=2)
    assert M.score_fraud(rows, scratch_dir).count() == 150


def test_training_rows_are_dealt_out_evenly(spark, scratch_dir, monkeypatch):
    rows = spark.createDataFrame([row({"step": i, "isFraud": i % 2}) for i in range(2000)], TRANSACTIONS).coalesce(1)
    given, fit = [], M.Pipeline.fit
    monkeypatch.setattr(M.Pipeline, "fit", lambda self, frame: given.append(frame) or fit(self, frame))
    monkeypatch.setattr(M, "ROWS_PER_TASK", 100, raising=False)
    assert M.train_fraud_model(rows, scratch_dir, trees=2)
    shares = [r["count"] for r in given[0].select(F.spark_partition_id().alias("task")).groupBy("task").count().collect()]
    assert sum(shares) == 2000 and max(shares) <= 100
