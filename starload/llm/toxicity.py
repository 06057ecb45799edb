"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Reviewers mark toxic texts; that a text is unmarked says nothing. So the
classifier is never shown a harmless example. It minimises the risk that it
would have on labelled texts, put together from toxic and unlabelled ones by the
known share of toxic texts (the class prior). The part of the risk that stands
for harmless texts can't be negative; where the sample makes it so, it counts as
0, which keeps the classifier from learning the sample by heart.

Features are words that stand in toxic texts more often than chance allows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.columns import free_name, without


@dataclass
class ToxicityModel:
    words: list[str]
    weights: np.ndarray
    bias: float


def distinct_words(text: Column) -> Column:
    """The different words of a text, in lower case; none for a null text."""
    return F.coalesce(F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+")), F.array().cast("array<string>"))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2


def non_negative_risk(scores_toxic: np.ndarray, scores_unlabelled: np.ndarray, prior: float) -> tuple[float, float]:
    """The estimated logistic risk from toxic texts and, never below 0, from harmless ones."""
    missed = prior * np.logaddexp(0, -scores_toxic).mean()
    harmless = np.logaddexp(0, scores_unlabelled).mean() - prior * np.logaddexp(0, scores_toxic).mean()
    return float(missed), max(0.0, float(harmless))


def fit(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 500, rate: float = 0.2, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear classifier on 0/1 features (texts x words), by Adam."""
    toxic, unlabelled = (np.c_[x, np.ones(len(x))].astype(np.float32) for x in (toxic, unlabelled))
    w = np.zeros(toxic.shape[1], np.float32)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        on_toxic, on_unlabelled = toxic @ w, unlabelled @ w
        toxic_part = prior * toxic.T @ _sigmoid(on_toxic) / len(toxic)
        harmless = unlabelled.T @ _sigmoid(on_unlabelled) / len(unlabelled) - toxic_part
        grad = -prior * toxic.T @ _sigmoid(-on_toxic) / len(toxic)
        if non_negative_risk(on_toxic, on_unlabelled, prior)[1] > 0:
            grad += harmless
        grad[:-1] += decay * w[:-1]
        mean += 0.1 * (grad - mean)
        square += 0.01 * (grad * grad - square)
        w -= rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return w[:-1], float(w[-1])


def _sample(docs: DataFrame, toxic_ids: DataFrame, text: str, doc_id: str, toxic: int, unlabelled: int) -> DataFrame:
    """``toxic, unlabelled, words`` of different texts, chosen by the smallest hashes.

    Only hashes are joined to the labels and sorted; texts move once they are chosen.
    """
    place = F.xxhash64(docs[text])
    ids = toxic_ids.select(F.col(toxic_ids.columns[0]).alias("marked")).where("marked is not null").distinct()
    known = docs.where(docs[text].isNotNull()).select(docs[doc_id].alias("id"), place.alias("place"))
    marked = known.join(ids, F.col("id") == F.col("marked"), "left").groupBy("place").agg(F.max(F.col("marked").isNotNull()).alias("toxic"))
    first = marked.where("toxic").orderBy("place").limit(toxic).select("place", F.lit(True).alias("toxic"), F.lit(False).alias("unlabelled"))
    others = marked.orderBy("place").limit(unlabelled).select("place", F.lit(False).alias("toxic"), F.lit(True).alias("unlabelled"))
    chosen = first.union(others).groupBy("place").agg(F.max("toxic").alias("toxic"), F.max("unlabelled").alias("unlabelled"))
    texts = docs.select(docs[text].alias("text"), place.alias("place")).join(F.broadcast(chosen), "place")
    return texts.dropDuplicates(["place"]).select("toxic", "unlabelled", distinct_words(F.col("text")).alias("words"))


def train(
    docs: DataFrame, toxic_ids: DataFrame, prior: float, scratch: str, text: str = "text", doc_id: str = "doc_id",
    toxic: int = 5000, unlabelled: int = 15000, words: int = 500, surprise: float = 5.0,
) -> ToxicityModel:
    """Learns from the texts named by ``toxic_ids`` (one column) and from all texts as unlabelled ones.

    ``prior`` is the share of toxic texts among all. At most ``toxic`` and
    ``unlabelled`` different texts are used, chosen by a hash, whatever the size
    of the table. Features are the ``words`` words that exceed chance most, by
    ``surprise`` standard deviations at least, so no more than texts x words bits
    reach Spark's driver. ``scratch`` is a new folder on shared storage. Without
    a toxic text every score is 0.
    """
    spark = docs.sparkSession
    _sample(docs, toxic_ids, text, doc_id, toxic, unlabelled).write.parquet(scratch)
    sample = spark.read.schema("toxic boolean, unlabelled boolean, words array<string>").parquet(scratch)
    n_toxic, n_unlabelled = sample.agg(F.count_if("toxic"), F.count_if("unlabelled")).first()
    if not n_toxic or prior <= 0:
        return ToxicityModel([], np.zeros(0), -np.inf)
    prior = min(prior, 0.99)
    counts = sample.select("toxic", "unlabelled", F.explode("words").alias("word")).where("word != ''").groupBy("word").agg(
        F.count_if("toxic").alias("in_toxic"), F.count_if("unlabelled").alias("in_unlabelled"))
    both = (F.col("in_toxic") + F.col("in_unlabelled") + 1) / (n_toxic + n_unlabelled + 2)
    excess = (F.col("in_toxic") / n_toxic - F.col("in_unlabelled") / n_unlabelled) / F.sqrt(both * (1 - both) * (1 / n_toxic + 1 / n_unlabelled))
    telling = counts.select("word", excess.alias("excess")).where(F.col("excess") >= surprise).orderBy(F.desc("excess"), "word").limit(words)
    vocabulary = sorted(r["word"] for r in telling.collect())
    found = sample.select("toxic", "unlabelled", _hits(F.col("words"), vocabulary).alias("hits")).collect()
    features = np.zeros((len(found), len(vocabulary)), np.float32)
    for row, r in enumerate(found):
        features[row, [i - 1 for i in r["hits"]]] = 1
    is_toxic, is_unlabelled = (np.array([r[k] for r in found], bool) for k in ("toxic", "unlabelled"))
    return ToxicityModel(vocabulary, *fit(features[is_toxic], features[is_unlabelled], prior))


def _hits(words: Column, vocabulary: Sequence[str]) -> Column:
    """Places (from 1) in the vocabulary of those of its words that are in ``words``."""
    known = F.lit(list(vocabulary)).cast("array<string>")
    return F.transform(F.array_intersect(words, known), lambda w: F.array_position(known, w).cast("int"))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Adds ``score``, the probability (0 to 1) that a text is toxic.

    A null or empty text gets the score of a text without any telling word.
    The added column replaces an input column of the same name.
    """
    if not np.isfinite(model.bias):
        return docs.select(*without(docs, ["score"]), F.lit(0.0).alias("score"))
    hits = free_name(docs, "hits")
    read = docs.select(*without(docs, ["score"]), _hits(distinct_words(docs[text]), model.words).alias(hits))
    weights = F.lit([float(w) for w in model.weights]).cast("array<double>")
    total = F.aggregate(hits, F.lit(model.bias), lambda s, i: s + F.get(weights, i - 1))
    return read.withColumn("score", 1 / (1 + F.exp(-total))).drop(hits)
