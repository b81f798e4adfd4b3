"""From raw documents to packed training sequences.

``run(spark, data_dir)`` takes the table ``documents`` of a data folder through
all stages.  Each stage gets the documents that the one before kept, as a written
table, so that a lost executor costs no more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.decontamination import drop_contaminated
from ledgerflow.llm.near_dedup import drop_near_duplicates
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.queries import TOXIC_SCORE, tokenizer_path
from ledgerflow.llm.substring_dedup import remove_repeated_passages
from ledgerflow.llm.toxicity import drop_toxic
from ledgerflow.sources.tables import read_table, stage
from ledgerflow.storage import new_work_dir


def without_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model learned from ``labels`` does not find toxic."""
    return drop_toxic(spark, docs, read_table(spark, data_dir, "labels"), TOXIC_SCORE)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return drop_near_duplicates(spark, docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages that occurred earlier; ``n_chars`` follows the text."""
    cut = remove_repeated_passages(spark, docs)
    if "n_chars" in docs.columns:
        shorter = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cut = cut.withColumn("n_chars", shorter.cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def without_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no noticeable part of the table ``benchmark``."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in pieces, each with its place in a training sequence."""
    return pack_documents(spark, docs, tokenizer_path())


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_dedup", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("decontamination", without_benchmark_texts),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, function in STAGES:
        docs = stage(spark, function(spark, docs, data_dir), new_work_dir(spark, name))
    return docs
