import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from starload.llm.collocations import PhraseTrie, count_phrases, strongest
from starload.session import scratch_folder


def brute_force(rows, least, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        phrases, longer = {p: a for p, a in f.items() if len(p) > 1 and a >= least}, Counter()
        for p, a in phrases.items():
            for pair in (p[:2], p[1:]) if len(p) == 3 else ():
                longer[pair] = max(longer[pair], a)
        scored = []
        for p, a in phrases.items():
            if longer[p] * 100 < a * 50:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        found += [(lang, i, p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


# Tries and merges that hold little, so that runs are spilled early and cut again.
@pytest.mark.parametrize("limits", [{}, {"most": 300, "merged": 40}])
def test_counts_and_scores_equal_brute_force(spark, odd_docs, scratch, limits):
    texts = ["New York is big. New York, new\tyork city!", "in the New York subway the train", "ß Über ß über\x00 x", "the the the the the", "of " * 3000]
    made_up = [(i, f"{texts[i % 5]} w{i % 90} w{i % 7} {texts[i * 3 % 5]}", [None, "en", "de"][i % 3], "s", i, "x") for i in range(200)]
    docs = odd_docs.unionByName(spark.createDataFrame(made_up, odd_docs.schema)).repartition(3)
    got = strongest(count_phrases(docs, scratch, least=4, **limits), least=4, top=30)
    assert sorted(map(tuple, got.collect())) == brute_force([(r.lang, r.text) for r in docs.collect()], 4, 30)


def test_large_counts_stay_exact(spark):
    a, l, r = 9 * 10**12 + 1, 9 * 10**13 + 7, 10**13 + 3
    rows = [("en", "x y", 2, a), ("en", "x", 1, l), ("en", "y", 1, r), ("en", None, 0, 10**14)]
    counted = spark.createDataFrame(rows, "lang string, phrase string, n_words int, f long")
    assert [tuple(x) for x in strongest(counted, 10, 5).collect()] == [("en", 1, "x y", a, l, r, 10**14, 10**6 * a * a // (l * r))]


def test_no_documents(spark, odd_docs, scratch):
    assert strongest(count_phrases(odd_docs.limit(0), scratch, 2), 2, 5).count() == 0
    assert strongest(count_phrases(odd_docs.where("text = ''"), scratch_folder(spark, "test"), 2), 2, 5).count() == 0


def test_trie_bursts_and_keeps_counts():
    trie, keys = PhraseTrie(burst=50), np.random.default_rng(1).integers(0, 2000, 9000)
    for part in np.array_split(keys, 20):
        trie.add(part)
    phrases, counts = trie.sorted_phrases()
    assert dict(zip(phrases.tolist(), counts.tolist())) == Counter(keys.tolist())
    assert (np.diff(phrases) > 0).all() and max(map(len, trie.tables)) <= 50 and len(trie.tables) > 20
