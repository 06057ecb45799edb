from pyspark.sql import functions as F

import corpus_pipeline
from starload.llm import curriculum, line_frequency
from starload.llm.jobs import SCHEDULES
from starload.session import scratch_folder


def test_stages_keep_columns_and_take_effect(spark, sample_folder):
    docs = spark.read.parquet(f"{sample_folder}/documents.parquet")
    left = docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, sample_folder)
        assert kept.columns == docs.columns
        same = [c for c in docs.columns if c != "lang"]
        assert kept.select(same).exceptAll(docs.select(same)).count() == 0 and 0 < kept.count() <= left, name
    final = corpus_pipeline.run(spark, sample_folder)
    assert {"doc_id", "text", "shard", "slot"} <= set(final.columns) and 0 < final.count() <= 2 * left


def test_odd_rows_pass_every_stage(spark, odd_docs, sample_folder):
    for docs in (odd_docs, odd_docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, sample_folder)
            assert out.count() <= 2 * docs.count()


def test_documents_without_labels_are_kept(spark, odd_docs):
    docs = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == sorted(r.text for r in docs.collect() if any(map(str.isalpha, r.text or "")))


def test_missing_languages_are_filled_in(spark, sample_folder):
    docs = spark.read.parquet(f"{sample_folder}/documents.parquet").where("length(text) > 100")
    hidden = docs.withColumn("true_lang", docs["lang"]).withColumn("lang", F.when(F.col("doc_id") % 4 > 0, F.col("lang")))
    found = corpus_pipeline.known_language(spark, hidden, "").where("doc_id % 4 = 0 and true_lang is not null")
    right, total = found.agg(F.count_if(F.col("lang") == F.col("true_lang")), F.count("*")).first()
    assert total > 20 and right >= 0.95 * total


#: Names that the operators use for columns of their own.
CLASHING = [
    "node", "root", "place", "kind", "end", "passes", "mix_key", "mix_spot", "mix_source", "times", "position", "positions", "size",
    "target", "items", "score", "lang_pred", "fingerprint", "component_id", "lost_lines", "lost_sum", "lost_key", "host", "key", "hash",
    "order_key", "key_range", "n_words", "n_hit", "contaminated", "other_columns",
]


def test_extra_columns_of_any_name_pass_unchanged(spark, odd_docs, sample_folder):
    docs = odd_docs.drop("SIZE", "score").select("*", *[F.concat(F.lit(f"{c} "), F.coalesce(F.col("doc_id"), F.lit(-1))).alias(c) for c in CLASHING])
    intact = F.forall(F.array(*[F.col(c) == F.concat(F.lit(f"{c} "), F.coalesce(F.col("doc_id"), F.lit(-1))) for c in CLASHING]), lambda x: x)
    for name, stage in corpus_pipeline.STAGES[:4]:
        out = stage(spark, docs, sample_folder)
        assert out.columns == docs.columns and out.where(~intact).count() == 0 and out.count() > 0, name
    assert {"node", "shard", "slot"} <= set(corpus_pipeline.in_shards(spark, docs, "").columns)
    lines = line_frequency.drop_frequent_lines(docs, scratch_folder(spark, "test"))
    mixed = curriculum.plan_mix(docs, SCHEDULES)
    assert lines.where(~intact).count() == 0 and lines.count() == mixed.count() == docs.count()
