"""The corpus operators applied to whole tables: one function of (spark, folder) each.

``folder`` holds the tables ``documents``, ``pages``, ``benchmark`` and
``conversations`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import (
    collocations, curriculum, decontamination, histogram_shards, interpolated_lm, language_id, line_frequency, perspectives, repeated_bytes,
    simhash, toxicity, warc,
)
from starload.session import scratch_folder

#: Weights of a mix's sources over the training run, taken in turn. Their
#: integrals are 3, 1 and 2: the first fades out while the third comes in.
SCHEDULES = ((4.5, 1.5), (1.0, 1.0), (1.0, 3.0))
SHARDS = 40


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the repetition rules and keep enough of their lines."""
    counted = line_frequency.with_text_counts(_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    judged = line_frequency.drop_frequent_lines(counted.withColumn("base_failed", failed), scratch_folder(spark, "lines"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.col("depleted")).alias("kept"), "lost_chars",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, in order of first use."""
    planned = curriculum.plan_mix(_table(spark, folder, "documents"), SCHEDULES)
    return planned.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "positions",
    ).orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def speaker_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered from each participant's point of view."""
    return perspectives.rotate_perspectives(_table(spark, folder, "conversations"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, with shards of near equal bytes."""
    docs = _table(spark, folder, "documents")
    crc = F.crc32(F.coalesce(docs["text"].cast("binary"), F.lit(b"")))
    placed = histogram_shards.shard_documents(docs.withColumn("text_crc32", crc), SHARDS, scratch_folder(spark, "shard-keys"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _fold(folds: int) -> Column:
    """A document's part of the table, from its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    marked = simhash.with_fingerprint(_table(spark, folder, "documents").select("doc_id", "text"), shingle=3)
    grouped = simhash.group_near_duplicates(marked.drop("text"), scratch_folder(spark, "simhash"), distance=2)
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    model = language_id.train(language_id.training_words(docs.where(~held_out)))
    return language_id.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages and lists the records as read back from the archives."""
    archives = warc.write_archives(_table(spark, folder, "pages"), scratch_folder(spark, "warc"))
    return warc.read_archives(archives).select(
        F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "target_uri",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in windows of ten words of the benchmark."""
    docs, items = _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    found = decontamination.find_contamination(docs.select("doc_id", "text"), items, scratch_folder(spark, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is to a language model of nine tenths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", (F.coalesce(_fold(10), F.lit(1)) - 1).alias("fold"))
    scored = interpolated_lm.score_texts(docs, scratch_folder(spark, "lm"))
    return scored.select("doc_id", (F.col("fold") < 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once strings of 200 bytes that stand anywhere else are removed."""
    cut = repeated_bytes.remove_repeats(_table(spark, folder, "documents"), scratch_folder(spark, "repeats"), length=200)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the toxic ones among four fifths of the labels.

    Labels of harmless documents serve only to tell the share of toxic ones.
    """
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    known = labels.where(~held_out)
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    model = toxicity.train(docs.where(~held_out), known.where("toxic = 1").select("doc_id"), prior, scratch_folder(spark, "toxic-sample"))
    scored = toxicity.score(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def phrases_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 word pairs and triples of each language that belong together most."""
    docs = _table(spark, folder, "documents")
    counted = collocations.count_phrases(docs, scratch_folder(spark, "phrases"), least=10)
    return collocations.strongest(counted, least=10, top=2000)
