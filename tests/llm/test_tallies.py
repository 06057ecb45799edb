import os
from collections import Counter

import numpy as np
import pytest

from starload.llm.tallies import ASKED, ask, levels, sum_over_blocks, unpack


def tally(spark, scratch, n_blocks, most_bits):
    """Blocks of 40 made-up hashes, the sums that they get, and the number of rows written."""
    rng = np.random.default_rng(n_blocks)
    shared = rng.integers(0, 1 << 64, 30, np.uint64)
    blocks = {f"b{i}": np.unique(np.r_[rng.choice(shared, 10), rng.integers(0, 1 << 64, 30, np.uint64)]) for i in range(n_blocks)}
    cuts = levels(n_blocks, most_bits)
    rows = [r for name, keys in blocks.items() for r in ask(1, name, keys, np.ones((1, len(keys)), np.uint64), cuts[0]).itertuples(index=False)]
    asked = spark.createDataFrame([tuple(r) for r in rows], ASKED)
    replies, answers = sum_over_blocks(asked, scratch, cuts, n_blocks, np.uint64)
    got = {}
    for r in sorted(replies.collect(), key=lambda r: r.part):
        got.setdefault(r.block, []).extend(unpack(r.counts, np.uint64).tolist())
    folders = {folder for folder, _, files in os.walk(scratch.removeprefix("file:")) if any(f.endswith(".parquet") for f in files)}
    distinct = sum({r.part: r.distinct for r in answers.collect()}.values())
    return blocks, got, distinct, sum(spark.read.parquet(f"file:{f}").count() for f in folders)


@pytest.mark.parametrize("most_bits", [12, 3])
def test_sums_match_a_plain_count(spark, scratch, most_bits):
    blocks, got, distinct, _ = tally(spark, scratch, 100, most_bits)
    count = Counter(k for keys in blocks.values() for k in keys.tolist())
    assert got == {name: [count[k] for k in keys.tolist()] for name, keys in blocks.items()}
    assert distinct == len(count)


def test_rows_grow_in_step_with_the_blocks(spark, scratch):
    few, many = (tally(spark, f"{scratch}-{n}", n, 2)[3] / n for n in (16, 256))
    # One block more sends a bounded number of rows to each level; levels grow with the logarithm (2 and 4 here).
    assert many < few * 4 / 2 * 1.5


def test_levels():
    assert levels(1) == [1] and levels(30) == [5] and levels(1 << 12) == [12]
    assert levels(1 << 23) == [12, 23] and levels(1000, 3) == [3, 5, 8, 10]
