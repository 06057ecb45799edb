import numpy as np
from pyspark.sql import functions as F

from starload.llm import toxicity
from starload.session import scratch_folder


def test_held_out_texts_are_told_apart(spark, scratch):
    # Invented texts: two made-up insults stand in the toxic ones; only a third of these are confirmed.
    rng, common = np.random.default_rng(3), [f"w{i}" for i in range(300)]
    rows = []
    for i in range(2400):
        toxic = i % 8 == 0
        words = [*rng.choice(common, 40), *([["Grumblehead", "snarkface!"][i // 8 % 2]] if toxic else [])]
        rows.append((i, " ".join(rng.permutation(words)), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    learned = docs.where("doc_id < 1600")
    model = toxicity.train(learned, learned.where("toxic and doc_id % 24 = 0").select("doc_id"), 1 / 8, scratch)
    held_out = toxicity.score(docs.where("doc_id >= 1600"), model).groupBy("toxic").agg(F.avg((F.col("score") >= 0.5).cast("int"))).collect()
    assert dict(map(tuple, held_out)) == {True: 1.0, False: 0.0}


def test_odd_rows_get_a_score(spark, odd_docs, scratch):
    model = toxicity.train(odd_docs, spark.createDataFrame([(8,), (8,), (None,), (77,)], "id long"), 0.2, scratch, surprise=0.5)
    got = toxicity.score(odd_docs.withColumn("hits", F.lit("kept")), model)
    assert got.columns == ["doc_id", "text", "lang", "source", "SIZE", "hits", "score"]
    rows = got.collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 and r.hits == "kept" for r in rows)
    assert toxicity.score(odd_docs.limit(0), model).count() == 0


def test_without_toxic_texts_every_score_is_zero(spark, odd_docs, scratch):
    none = spark.createDataFrame([], "id long")
    model = toxicity.train(odd_docs, none, 0.1, scratch)
    assert {r.score for r in toxicity.score(odd_docs, model).collect()} == {0.0}
    assert toxicity.train(odd_docs.limit(0), none, 0.0, scratch_folder(spark, "test")).words == []


def test_risk_of_harmless_texts_is_never_negative():
    sure = np.array([9.0, 9.0])
    assert toxicity.non_negative_risk(sure, np.array([-9.0, -9.0, -9.0]), 0.5)[1] == 0
    missed, harmless = toxicity.non_negative_risk(np.zeros(4), np.zeros(4), 0.25)
    assert np.isclose(missed, 0.25 * np.log(2)) and np.isclose(harmless, 0.75 * np.log(2))
