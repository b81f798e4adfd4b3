"""The corpus pipeline as a whole, on odd tables."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerflow.storage import new_work_dir


def test_repeated_rows_and_clashing_columns(spark):
    source, folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), new_work_dir(spark, "pipeline-test")
    documents = spark.read.parquet(f"{source}/documents.parquet")
    odd = documents.union(documents.filter("doc_id % 3 = 0")).withColumns({n: F.lit("own") for n in ("_bucket", "n_words", "matches", "rank", "joined")})
    odd.write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    pieces = corpus_pipeline.run(spark, folder)
    kept = pieces.groupBy("doc_id").agg(F.sum("length").alias("tokens"), F.max("doc_tokens").alias("once")).collect()
    assert documents.count() / 2 < len(kept) < documents.count()
    assert all(r.tokens == r.once for r in kept)
    packs = pieces.groupBy("sequence_id").agg(F.sum("length").alias("tokens"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert all(r.tokens == r.end <= 4096 for r in packs)
