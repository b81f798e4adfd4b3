"""Corpus jobs over a folder with one ``<table>.parquet`` per table, each as a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.decontamination import find_benchmark_matches, is_contaminated, words_hit
from ledgerflow.llm.fill_in_middle import rearrange, restore
from ledgerflow.llm.licenses import find_notices
from ledgerflow.llm.merkle import COLUMNS, build_manifest, folded_root, row_digest, siblings
from ledgerflow.llm.near_dedup import near_duplicate_groups
from ledgerflow.llm.nearest import nearest_vectors
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.sharding import shard_documents
from ledgerflow.llm.simhash import simhash_groups
from ledgerflow.llm.substring_dedup import remove_repeated_passages
from ledgerflow.llm.token_counts import count_tokens
from ledgerflow.llm.toxicity import fit_toxicity
from ledgerflow.llm.url_filter import judge_urls, url_host
from ledgerflow.sources.tables import read_table

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: Parts of host names that advertise what no training text should hold.
UNWANTED_HOSTS = r"(^|[.-])(adult|ads|bets|casino|pills|porn|spam|xxx)([.-]|$)"
TOKEN_LIMIT = 2048
SHARDS = 24
TOXIC_SCORE = 0.7
#: License notices that are counted; the others only add labels.
COUNTED_NOTICES = ("mit license", "apache license", "general public license")


def tokenizer_path() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule; without one, URLs of unwanted hosts are blocked."""
    rules = spark.createDataFrame(URL_RULES, "rule_host string, rule_path string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    unwanted = pages.filter(url_host(F.col("url")).rlike(UNWANTED_HOSTS))
    return judge_urls(pages, rules, unwanted).drop("url")


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words repeat an earlier passage, and a digest of the words kept."""
    cut = remove_repeated_passages(spark, texts(spark, data_dir))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it stands in benchmark items, and in which."""
    found = find_benchmark_matches(texts(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    counted = found.select("doc_id", "n_words", words_hit(F.col("matches")).alias("n_hit"), items.alias("items"))
    return counted.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard of 24 with near equal bytes, and its place there."""
    placed = shard_documents(spark, read_table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(spark, texts(spark, data_dir), tokenizer_path(), keep_ids=False)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the licenses it names, and where the well-known ones are named exactly."""
    found = find_notices(texts(spark, data_dir))
    exact = F.filter("notices", lambda m: (m["errors"] == 0) & m["notice"].isin(*COUNTED_NOTICES))
    joined = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    likeness = F.transform("notices", lambda m: 1 - m["errors"] / F.length(m["notice"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda m: m["first_word"])).alias("first_word"),
        F.array_max(F.transform(exact, lambda m: m["first_word"])).alias("last_word"),
        joined(exact).alias("base_labels"),
        joined("notices").alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"),
        "notices",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document, and whether it is the one kept."""
    return near_duplicate_groups(spark, texts(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, by a model that never saw the labels of a third of the documents."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    documents = texts(spark, data_dir)
    model = fit_toxicity(spark, documents, read_table(spark, data_dir, "labels").filter(~held_out))
    scored = model.score(documents)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's bytes and tokens, and whether it has too many for one context."""
    counted = count_tokens(texts(spark, data_dir), tokenizer_path())
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    return nearest_vectors(spark, read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of those that differ from it in few bits."""
    return simhash_groups(spark, texts(spark, data_dir))


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged for filling in its middle, with digests of the result and of the text restored from it."""
    made = rearrange(texts(spark, data_dir))
    restored = restore(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's proof in the manifest, and whether it holds after capitals were lost in a third of the texts."""
    damaged = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, damaged).otherwise(F.col("text"))
    documents = read_table(spark, data_dir, "documents")
    documents = documents.select(*COLUMNS, row_digest([found if name == "text" else F.col(name) for name in COLUMNS]).alias("found_leaf"))
    proofs = build_manifest(spark, documents, keep=("doc_id", "found_leaf"))
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"), folded_root(F.col("found_leaf"), F.col("path")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
