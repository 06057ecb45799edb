from collections import defaultdict

from starload.llm.histogram_shards import find_splitters, shard_documents


def test_shards_are_even_and_slots_have_no_gaps(spark, scratch):
    # A third of the rows are copies of one text, more than a shard holds.
    rows = [(i, "copy of one text " * 5 if i % 3 == 0 else f"text {i} " * (i % 23)) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = shard_documents(docs, 7, scratch).collect()
    assert len(got) == len(rows)
    size, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        assert r.size == len(r.text.encode()) + 16
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[r.text].add(r.shard)
    mean = sum(size.values()) / 7
    assert set(size) == set(range(7)) and max(abs(s - mean) for s in size.values()) < 0.03 * mean
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for t, s in homes.items() if not t.startswith("copy"))


def test_ranges_within_a_shard_change_nothing(spark, scratch):
    rows = [(i, "the same text" if i % 3 == 0 else f"text {i} " * (i % 23)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = shard_documents(docs, 3, scratch, tolerance=0).select("doc_id", "shard", "slot")
    in_ranges = shard_documents(docs, 3, scratch + "-ranges", tolerance=0, range_bytes=5000).select("doc_id", "shard", "slot")
    places = {r.doc_id: (r.shard, r.slot) for r in in_ranges.collect()}
    assert len(places) == len(set(places.values())) == len(rows)
    assert places == {r.doc_id: (r.shard, r.slot) for r in whole.collect()}


def test_odd_and_empty_tables(odd_docs, scratch):
    got = shard_documents(odd_docs, 3, scratch).collect()
    assert len(got) == odd_docs.count() and {r.shard for r in got} <= {0, 1, 2}
    assert next(r for r in got if r.text is None).size == 16
    assert shard_documents(odd_docs.limit(0), 3, scratch + "-none").count() == 0


def test_splitters_reach_single_keys(spark):
    sizes = spark.createDataFrame([(k, 10) for k in range(100)], "key long, size long")  # all keys share their high bits
    assert find_splitters(sizes, 4, 0.001) == [25, 50, 75]
    assert find_splitters(sizes, 1) == []
