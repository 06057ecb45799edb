import random
import re

from starload.llm.decontamination import find_contamination, plain_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(text, items, window=10):
    have, hit, found = words(text), set(), set()
    for item_id, item in items:
        want = words(item)
        n = min(window, len(want))
        for s in range(len(want) - n + 1 if n else 0):
            for p in range(len(have) - n + 1):
                if have[p:p + n] == want[s:s + n]:
                    hit |= set(range(p, p + n))
                    found.add(str(item_id))
    return len(have), len(hit), sorted(found), bool(hit)


def test_overlap_matches_plain_search(spark, odd_docs, scratch):
    rng = random.Random(3)
    vocabulary = ["the", "of", "a", "Éte", "x1", *map(str, range(30))]
    text = lambda n: " ".join(rng.choices(vocabulary, [20, 10, 10, 5, 5] + [1] * 30, k=n))
    items = [(i, text(n)) for i, n in enumerate([25, 12, 10, 9, 3, 2, 40, 30])]
    items += [(20, None), (21, " ?! "), (22, "Same words, here again"), (6, text(15))]
    docs = []
    for i in range(60):
        parts = [text(rng.randrange(30))]
        for _, item in rng.sample(items[:8], 2):
            cut = item.split()[rng.randrange(4):][:rng.randrange(5, 40)]
            parts += [", ".join(cut).upper(), text(rng.randrange(6))]
        docs.append((i, " ".join(parts)))
    frame = spark.createDataFrame(docs, "doc_id long, text string").unionByName(odd_docs.select("doc_id", "text"))
    got = find_contamination(frame, spark.createDataFrame(items, "item_id long, text string"), scratch).collect()
    assert len(got) == frame.count() and sum(r.contaminated for r in got) > 20
    for r in got:
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == expected(r.text, items), r.text
        assert [w.decode() for w in plain_words(r.text)] == words(r.text)


def test_empty_tables(spark, odd_docs, scratch):
    items = spark.createDataFrame([(1, "same words here again")], "item_id long, text string")
    assert find_contamination(odd_docs.limit(0), items, scratch).count() == 0
    assert not any(r.contaminated for r in find_contamination(odd_docs, items.limit(0), scratch + "-none").collect())
