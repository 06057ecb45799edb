import math
import random
from collections import Counter

import pytest

from starload.llm.interpolated_lm import learn_weights, score_texts


def tokens(text):
    return [w.decode() for w in (text or "").encode().lower().split()] + ["\n"]


def test_scores_match_plain_counts_and_beat_single_tokens(spark, scratch):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(30)]

    def text():  # each word mostly decides the next one
        w = [rng.randrange(30)]
        for _ in range(rng.randrange(1, 40)):
            w.append((w[-1] * 7 + 3) % 30 if rng.random() < 0.8 else rng.randrange(30))
        return " ".join(words[i] for i in w)

    rows = [(i, text(), i % 10 - 1) for i in range(600)] + [(1, None, 2), (None, "", -1), (900, "Unseen W1 words", None), (901, "W1 " * 500, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fold int").repartition(3)
    got = score_texts(docs, scratch, block_tokens=1500).collect()
    assert len(got) == len(rows)
    count = Counter(t for _, x, f in rows if f is not None and f >= 0 for t in tokens(x))
    n, v = sum(count.values()), len(count)
    want = sorted((len(tokens(x)), sum(count[t] > 0 for t in tokens(x)), round(sum(math.log10((count[t] + .1) / (n + .1 * (v + 1))) for t in tokens(x)), 6)) for _, x, _ in rows)
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == want
    assert {r.train_tokens for r in got} == {n}
    held_out = [r for r in got if r.fold < 0 and r.doc_id != 900]
    assert sum(r.score for r in held_out) > 0.75 * sum(r.base_score for r in held_out)
    assert all(r.score < 0 for r in got)


def test_small_blocks_change_nothing(spark, odd_docs, scratch):
    docs = odd_docs.selectExpr("doc_id", "text", "doc_id % 3 - 1 as fold")
    one, many = (
        sorted((str(r.doc_id), r.n_tokens, round(r.score, 6)) for r in score_texts(docs, f"{scratch}-{b}", block_tokens=b, range_bits=6).collect())
        for b in (1 << 20, 4)
    )
    assert one == many and len(one) == odd_docs.count()
    assert score_texts(docs.limit(0), scratch + "-none").count() == 0


def test_weights_find_the_better_estimate():
    import numpy as np

    weights = learn_weights(np.array([[3, 16, -9999, 1e6], [5, -9999, 16, 1e6]]))
    assert weights[3].argmax() == 0 and weights[5].argmax() == 1
    assert weights.sum(1) == pytest.approx(1)
