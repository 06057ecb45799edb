import random

import numpy as np

from starload.llm.language_id import identify, loss_and_gradients, new_weights, train, training_words

# Syllables of invented languages.
SYLLABLES = {"xa": ["ka", "to", "ri"], "xb": ["sch", "ung", "ein"], "xc": ["ção", "lhe", "ões"]}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 5))) for _ in range(n))


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    w = {k: v.astype(np.float64) for k, v in new_weights(3, 4).items()}
    codes, labels, weight = rng.integers(0, 256, (5, 6)), np.array([0, 1, 2, 1, 0]), np.array([1, 2, 1, 3, 1.0])
    _, grads = loss_and_gradients(w, codes, labels, weight)
    for name, value in w.items():
        for at in [tuple(rng.integers(0, n) for n in value.shape) for _ in range(4)] + ([(codes[0, 2], 1)] if name.endswith("byte") else []):
            old = value[at]
            value[at] = old + 1e-3
            up, _ = loss_and_gradients(w, codes, labels, weight)
            value[at] = old - 1e-3
            down, _ = loss_and_gradients(w, codes, labels, weight)
            value[at] = old
            assert abs((up - down) / 2e-3 - grads[name][at]) < 2e-4, (name, at)


def test_held_out_accuracy_and_odd_rows(spark, odd_docs):
    rng = random.Random(2)
    rows = [(i, text(rng, lang, rng.randrange(5, 60)), lang) for i in range(300) for lang in SYLLABLES]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train(training_words(docs.where("doc_id < 200")), epochs=4)
    held_out = identify(docs.where("doc_id >= 200").withColumn("score", docs.doc_id), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in held_out]) > 0.98 and all(0 <= r.score <= 1 for r in held_out)
    odd = identify(odd_docs, model).collect()
    assert len(odd) == odd_docs.count()
    assert all((r.lang_pred == "und") == (not any(map(str.isalpha, r.text or ""))) for r in odd)
    assert identify(odd_docs.limit(0), model).count() == 0


def test_without_labels_nothing_is_known(odd_docs):
    model = train(training_words(odd_docs.where("lang is null")))
    assert {r.lang_pred for r in identify(odd_docs, model).collect()} == {"und"}


def test_rare_languages_are_learned_from_large_tables(spark):
    # Invented words: a common language, one with two documents and one with many copies of a single text.
    docs = spark.range(100_000).selectExpr(
        "case when id < 2 then concat('schung', id) when id < 20000 then 'lheões' else concat('katori', id) end as text",
        "case when id < 2 then 'xb' when id < 20000 then 'xc' else 'xa' end as lang",
    )
    words = training_words(docs)
    assert {(w.decode(), n) for w, lang, n in words if lang != "xa"} == {("schung0", 1), ("schung1", 1), ("lheões", 1)}
    assert 2500 < sum(lang == "xa" for _, lang, _ in words) < 3500


def test_scripts_without_spaces_are_learned(spark):
    # Invented sentences; those of one language have no spaces.
    rng = random.Random(3)
    rows = [(i, text(rng, "xa", 20), "xa") for i in range(60)] + [(i, "".join(rng.choices("กขคงจ", k=90)), "xt") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train(training_words(docs.where("doc_id < 40")))
    assert all(r.lang == r.lang_pred for r in identify(docs.where("doc_id >= 40"), model).collect())
