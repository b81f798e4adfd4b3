"""Score texts for toxicity with gradient-boosted trees over a few dense features.

The lexicon is learned from labelled texts: word beginnings and short words that
occur almost only in toxic ones.  Features say how dense such words are, how near
they stand to a second person, and how much of the text is capitals, punctuation
or letters mixed with symbols.  Isotonic regression turns the trees' output into
probabilities.  Lexicon, trees and calibration each learn from texts of their own.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.arrow import add_columns, text_bytes
from ledgerflow.sources.tables import stage
from ledgerflow.storage import new_work_dir

#: At most so many labelled texts are learned from, chosen by hash of their id.
TRAINING_TEXTS = 20_000
LEXICON_SIZE = 2_000
#: A word beginning enters the lexicon with at least this much evidence (likelihood ratio) and purity.
LEAST_EVIDENCE = 20.0
LEAST_ODDS = 8.0
STEM_LENGTHS = (4, 5, 6)
NEAR = 5
WORD = re.compile(r"[^\W\d_]+")
#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine deinen euch euer tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros vuestro".split()
)
FEATURES = ("lexicon_words", "lexicon_density", "lexicon_weight", "near_second_person", "capitals", "punctuation", "exclamations", "obfuscation", "length")

_byte = np.arange(256)
_LETTER = (_byte >= 0x80) | ((_byte | 32) >= 0x61) & ((_byte | 32) <= 0x7A) & (_byte < 0x80)
_CAPITAL = (_byte >= 0x41) & (_byte <= 0x5A)
_MARK = np.isin(_byte, list(b"!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~\\"))
_SYMBOL = np.isin(_byte, list(b"0123456789@$*!#%"))


def stems(word: str) -> list[str]:
    """The word itself, marked as whole, and its beginnings."""
    return [word + "|", *(word[:n] for n in STEM_LENGTHS if len(word) >= n)]


def learn_lexicon(texts: DataFrame) -> dict[str, float]:
    """Log-odds of the stems that mark toxic texts, from columns ``text`` and ``toxic``."""

    def send(batches):
        for batch in batches:
            found, labels = [], []
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                own = {stem for word in set(WORD.findall((text or "").lower())) for stem in stems(word)}
                found.extend(own)
                labels.extend([label] * len(own))
            yield pa.RecordBatch.from_pydict({"stem": pa.array(found, pa.string()), "toxic": pa.array(labels, pa.int32())})

    clean, toxic = (texts.filter(F.col("toxic") == label).count() for label in (0, 1))
    if not clean or not toxic:
        return {}
    counts = texts.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(send, "stem string, toxic int")
    counts = counts.groupBy("stem").agg(F.sum("toxic").cast("double").alias("t"), F.sum(1 - F.col("toxic")).cast("double").alias("c"))
    share = toxic / (clean + toxic)
    odds = F.log(((F.col("t") + 0.5) / (toxic + 1)) / ((F.col("c") + 0.5) / (clean + 1)))
    seen = F.col("t") + F.col("c")
    evidence = 2 * (F.col("t") * F.log(F.col("t") / (seen * share)) + F.when(F.col("c") > 0, F.col("c") * F.log(F.col("c") / (seen * (1 - share)))).otherwise(0.0))
    chosen = (
        counts.filter("t > 0")
        .select("stem", odds.alias("odds"), evidence.alias("evidence"))
        .filter((F.col("odds") > math.log(LEAST_ODDS)) & (F.col("evidence") > LEAST_EVIDENCE))
        .orderBy(F.desc("evidence"), "stem")
        .limit(LEXICON_SIZE)
    )
    return {row["stem"]: row["odds"] for row in chosen.collect()}


def add_features(documents: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``documents`` with the array ``_features`` in the order of ``FEATURES``; all are 0 for a null or empty text."""
    starts = frozenset(stem.rstrip("|")[:3] for stem in lexicon)

    def weight(word: str) -> float:
        return max((lexicon.get(stem, 0.0) for stem in stems(word)), default=0.0)

    def from_words(text: str) -> tuple[float, ...]:
        words = WORD.findall(text.lower())
        hits = [(i, w) for i, word in enumerate(words) if word[:3] in starts and (w := weight(word))]
        near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i, _ in hits)
        return len(hits), len(hits) / (len(words) or 1), sum(w for _, w in hits), near

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        data, offsets = text_bytes(batch["text"])
        words = np.array([from_words(text or "") for text in batch["text"].to_pylist()], float).reshape(-1, 4)

        def rate(marked: np.ndarray, of: np.ndarray) -> np.ndarray:
            count, all_ = (np.diff(np.concatenate([[0], np.cumsum(x)])[offsets]) for x in (marked, of))
            return count / np.maximum(all_, 1)

        letter, symbol = _LETTER[data], _SYMBOL[data]
        inside = np.zeros(len(data), bool)
        inside[1:-1] = symbol[1:-1] & letter[:-2] & letter[2:]
        every = np.ones(len(data), bool)
        rates = [rate(_CAPITAL[data], letter), rate(_MARK[data], every), rate(data == 0x21, every), rate(inside, letter)]
        features = np.column_stack([words, *rates, np.log1p(np.diff(offsets))])
        ends = np.arange(len(features) + 1, dtype=np.int32) * len(FEATURES)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(features.ravel()))]

    return add_columns(documents, T.StructType([T.StructField("_features", T.ArrayType(T.DoubleType()))]), compute)


def _vectors(df: DataFrame) -> DataFrame:
    return df.withColumns({f"_{name}": F.col("_features")[i] for i, name in enumerate(FEATURES)})


@dataclass
class ToxicityModel:
    """A fitted scorer.  Without texts of both labels every score is ``base``."""

    lexicon: dict[str, float]
    base: float
    trees: PipelineModel | None = None
    calibration: object = None

    def score(self, documents: DataFrame) -> DataFrame:
        """``documents`` with ``toxicity`` from 0 to 1, from the text alone.

        Null and empty texts are scored like any other.  An input column named
        ``toxicity`` is replaced.
        """
        documents = documents.drop("toxicity")
        if self.trees is None:
            return documents.withColumn("toxicity", F.lit(self.base))
        raw = _boosted(self.trees, _vectors(add_features(documents, self.lexicon)))
        both = self.calibration.transform(raw)
        # The trees' own output orders texts that the calibration puts on one step.
        return both.select(*documents.columns, (0.98 * F.col("_calibrated") + 0.02 * F.col("_raw")).alias("toxicity"))


def _boosted(trees: PipelineModel, df: DataFrame) -> DataFrame:
    return trees.transform(df).withColumn("_raw", vector_to_array("_probability")[1])


def fit_toxicity(spark: SparkSession, documents: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> ToxicityModel:
    """Learn from ``documents`` whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    At most ``most`` of them are used, those with the smallest hash of their id.
    """
    known = labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").withColumn("_part", F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(20)))
    texts = stage(spark, texts, new_work_dir(spark, "labelled"))
    lexicon = learn_lexicon(texts.filter("_part < 10"))
    featured = _vectors(add_features(texts.filter("_part >= 10"), lexicon)).drop("text")
    featured = stage(spark, featured.coalesce(8), new_work_dir(spark, "features"))
    for_trees, for_scale = featured.filter("_part < 16"), featured.filter("_part >= 16")
    enough = all(part.select("toxic").distinct().count() == 2 for part in (for_trees, for_scale))
    base = featured.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
    if not enough:
        return ToxicityModel(lexicon, base)
    assembler = VectorAssembler(inputCols=[f"_{name}" for name in FEATURES], outputCol="_vector")
    trees = GBTClassifier(featuresCol="_vector", labelCol="toxic", predictionCol="_predicted", maxIter=15, maxDepth=3, stepSize=0.3, seed=1)
    trees.setRawPredictionCol("_margin").setProbabilityCol("_probability")
    model = PipelineModel([assembler, trees.fit(assembler.transform(for_trees))])
    scale = IsotonicRegression(featuresCol="_raw", labelCol="toxic", predictionCol="_calibrated")
    return ToxicityModel(lexicon, base, model, scale.fit(_boosted(model, for_scale)))


def drop_toxic(spark: SparkSession, documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold`` with a model learned from the labelled ones."""
    scored = fit_toxicity(spark, documents, labels).score(documents)
    return scored.filter(F.col("toxicity") < threshold).drop("toxicity")
