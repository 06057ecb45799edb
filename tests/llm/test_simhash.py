import random

import numpy as np
import xxhash

from starload.llm.simhash import group_near_duplicates, link_runs, near_links, simhash, with_fingerprint
from starload.operators.components import connected_components


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_fingerprints(odd_docs, spark):
    for row in with_fingerprint(odd_docs).collect():
        assert row.fingerprint % (1 << 64) == plain_simhash(row.text) == simhash(row.text)
    assert simhash("a b") == xxhash.xxh64_intdigest(b"a b", 42) == spark.sql("select xxhash64('a b')").first()[0] % (1 << 64)
    assert simhash(None) == 0


def near(rng, n):
    """Random numbers and, around some of them, others a few bits away."""
    base = [rng.getrandbits(64) for _ in range(n)]
    return sorted({0, *base} | {b ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (rng.random() < .5) << 5 for b in base[: n // 2] for _ in range(4)})


def test_links_connect_exactly_the_near(spark):
    for distance in (1, 2, 3):
        x = near(random.Random(distance), 60)
        frame = spark.createDataFrame([(v - (v >> 63 << 64),) for v in x], "fingerprint long")
        links = [(a % (1 << 64), b % (1 << 64)) for a, b in near_links(frame, distance).collect()]
        want = [(a, b) for i, a in enumerate(x) for b in x[:i] if (a ^ b).bit_count() <= distance]
        assert groups(links, x) == groups(want, x)


def test_long_runs_are_linked_like_short_ones(monkeypatch):
    rng = random.Random(5)
    x = np.array(sorted({sum(1 << rng.randrange(14) * 2 for _ in range(7)) for _ in range(600)}), np.uint64)
    run = np.zeros(len(x), int)
    assert len(x) > 256
    long = groups(zip(*link_runs(run, x, 2)), x)
    monkeypatch.setattr("starload.llm.simhash._PAIRWISE", 10_000)
    assert long == groups(zip(*link_runs(run, x, 2)), x)


def test_components_of_chains_and_stars(spark, scratch):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (300, 299), (299, 300)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long"), scratch).collect()))
    want = groups(edges, {n for e in edges for n in e})
    assert got == {n: r for n, r in want.items() if n != r}


def test_groups_of_odd_documents(odd_docs, scratch):
    got = group_near_duplicates(with_fingerprint(odd_docs), scratch).collect()
    assert len(got) == odd_docs.count()
    assert {r.component_id for r in got if r.text == "same words here again"} == {8}
    assert {r.component_id for r in got if not (r.text or "").strip()} == {0}
    assert group_near_duplicates(with_fingerprint(odd_docs.limit(0)), scratch + "-none").count() == 0
