"""From raw documents to shards of training data, in five stages.

Each stage is a function of ``(spark, docs, folder)``. It works on all documents
that the one before it kept, and its result is written before the next one reads
it, so a lost executor costs at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import curriculum, decontamination, histogram_shards, language_id, simhash
from starload.llm.columns import apart
from starload.llm.jobs import SCHEDULES, SHARDS
from starload.session import scratch_folder


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Labels each document that has no language with the one it is written in.

    Documents without text or without a letter, whose language can't be told, go.
    If no document is labelled, there is no language to learn, and all others stay.
    """
    model = language_id.train(language_id.training_words(docs))
    if not model.languages:
        return docs.where(language_id.has_letter(docs["text"]))

    def told(used: DataFrame) -> DataFrame:
        # Texts without a letter are those that would come out as "und"; a filter on that would read every text twice.
        found = language_id.identify(used.where(language_id.has_letter(used["text"])), model)
        return found.withColumn("lang", F.coalesce("lang", "lang_pred"))

    return apart(docs, ["text", "lang"], told, keep=False)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""

    def first(used: DataFrame) -> DataFrame:
        marked = simhash.with_fingerprint(used, shingle=3)
        return simhash.keep_first(simhash.group_near_duplicates(marked, scratch_folder(spark, "simhash"), distance=2))

    return apart(docs, ["doc_id", "text"], first, keep=False)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold ten words in a row of a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")

    def clean(used: DataFrame) -> DataFrame:
        return decontamination.find_contamination(used, items, scratch_folder(spark, "benchmark"), window=10).where("not contaminated")

    return apart(docs, ["doc_id", "text"], clean, keep=False)


def in_training_order(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mixes the sources to their weights: a document appears as often as the mix takes it."""
    return apart(
        docs, ["doc_id", "text", "source"], lambda used: curriculum.training_order(curriculum.plan_mix(used, SCHEDULES)), keep=False)


def in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the shard and slot of every document."""
    return apart(docs, ["doc_id", "text"], lambda used: histogram_shards.shard_documents(used, SHARDS, scratch_folder(spark, "shard-keys")))


STAGES = [
    ("language ID", known_language),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("source mix", in_training_order),
    ("sharding", in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_folder(spark, f"stage-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
