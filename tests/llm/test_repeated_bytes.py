import random
from collections import Counter

from starload.llm.repeated_bytes import COVER, PERIOD, remove_repeats


def expected(texts, length=200):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if count[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        yield len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)


def test_cover_has_every_distance():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_matches_plain_search(spark, odd_docs, scratch):
    rng = random.Random(9)
    text = lambda n: "".join(rng.choices("abcdefgh éü\n", k=n))
    shared = [text(n) for n in (150, 199, 190, 200, 201, 260, 333, 500, 1500)]
    texts = [r.text for r in odd_docs.collect()] + ["x" * 450, "x" * 199, text(3000)]
    for _ in range(60):
        parts = [text(rng.randrange(300))]
        for s in rng.sample(shared, 2):
            cut = rng.randrange(0, 40) if rng.random() < 0.5 else 0
            parts += [s[cut:], text(rng.randrange(120))]
        texts.append("".join(parts))
    texts += texts[-3:]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    for size, bits in ((4000, 12), (4000, 2), (1 << 24, 12)):
        got = sorted(remove_repeats(docs, f"{scratch}-{size}-{bits}", block_bytes=size, range_bits=bits).collect())
        assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got] == list(expected(texts))


def test_empty_table(odd_docs, scratch):
    assert remove_repeats(odd_docs.limit(0), scratch).count() == 0
