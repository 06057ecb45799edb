"""Sums over a whole corpus, for the hashes that each of its blocks holds.

A block sends its hashes, packed by range, and gets the sums over all blocks back
in the same order. Were every block to send a row to every range of a size that
one task can hold, the rows would grow with the square of the corpus. So a block
cuts its hashes into a bounded number of ranges. Where these are still too large,
what a team of blocks sent to one of them is merged into a new block, which cuts
it further. The sums return the same way.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: ``kind`` keeps hashes of different things apart; ``part`` is a range of hashes.
ASKED = "kind int, part long, block string, keys binary, counts binary"
REPLY = "kind int, part long, block string, counts binary, distinct long"


def pack(values: np.ndarray) -> bytes:
    """Compressed by byte position, which suits small and sorted numbers."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    flat = np.frombuffer(zstandard.decompress(data), np.uint8)
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(flat.reshape(size, -1).T).view(kind).ravel()


def levels(ranges: int, most_bits: int = 12) -> list[int]:
    """By how many leading bits hashes are cut, level by level, into at least so many ranges."""
    bits = max(1, math.ceil(math.log2(ranges)))
    steps = math.ceil(bits / most_bits)
    return [math.ceil(bits * (i + 1) / steps) for i in range(steps)]


def ask(kind: int, block: str, keys: np.ndarray, counts: np.ndarray, bits: int) -> pd.DataFrame:
    """A block's distinct hashes, in order, and their counts (one row for each sort of count), by range."""
    part = (keys >> np.uint64(64 - bits)).astype(np.int64)
    cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]) if len(keys) else []
    return pd.DataFrame([
        (kind, int(part[a]), block, pack(np.r_[keys[a], np.diff(keys[a:b])]), pack(np.ascontiguousarray(counts[:, a:b]).ravel()))
        for a, b in zip(cuts, cuts[1:])
    ], columns=["kind", "part", "block", "keys", "counts"])


def _keys(asked: pd.DataFrame) -> list[np.ndarray]:
    return [np.cumsum(unpack(k, np.uint64), dtype=np.uint64) for k in asked["keys"]]


def _summed(keys: list[np.ndarray], asked: pd.DataFrame, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of all hashes, where each different one begins in it, and its sums.

    Sums stop at the largest number of their type.
    """
    every = np.concatenate(keys)
    order = np.argsort(every)
    every = every[order]
    first = np.flatnonzero(np.r_[True, every[1:] != every[:-1]])
    counts = np.concatenate([unpack(c, kind).reshape(-1, len(k)) for c, k in zip(asked["counts"], keys)], axis=1)
    sums = [np.add.reduceat(c[order], first, dtype=np.uint64) for c in counts]
    return order, first, np.minimum(sums, np.uint64(np.iinfo(kind).max)).astype(kind)


def _replies(asked: pd.DataFrame, keys: list[np.ndarray], counts: np.ndarray, distinct: int) -> pd.DataFrame:
    parts = np.split(counts, np.cumsum([len(k) for k in keys])[:-1], axis=1)
    return asked[["kind", "part", "block"]].assign(counts=[pack(np.ascontiguousarray(p).ravel()) for p in parts], distinct=distinct)


def _answer(asked: pd.DataFrame, kind: type) -> pd.DataFrame:
    """The sums of one range for each block's hashes in it, and how many have a first count."""
    keys = _keys(asked)
    order, first, sums = _summed(keys, asked, kind)
    back = np.empty((len(sums), len(order)), kind)
    back[:, order] = np.repeat(sums, np.diff(np.r_[first, len(order)]), axis=1)
    return _replies(asked, keys, back, int((sums[0] > 0).sum()))


def _merge(key: tuple, asked: pd.DataFrame, bits: int, kind: type) -> pd.DataFrame:
    """What a team of blocks sent to one range, as one block that cuts it further."""
    keys = _keys(asked)
    order, first, sums = _summed(keys, asked, kind)
    return ask(key[0], key[1], np.concatenate(keys)[order[first]], sums, bits)


def _hand_back(asked: pd.DataFrame, replies: pd.DataFrame, kind: type) -> pd.DataFrame:
    """The sums that a merged block got, for each block of its team."""
    keys = _keys(asked)
    _, place = np.unique(np.concatenate(keys), return_inverse=True)
    rows = len(unpack(asked["counts"].iloc[0], kind)) // len(keys[0])
    sums = np.concatenate([unpack(c, kind).reshape(rows, -1) for c in replies.sort_values("part")["counts"]], axis=1)
    return _replies(asked, keys, sums[:, place], 0)


def sum_over_blocks(asked: DataFrame, scratch: str, cuts: list[int], blocks: int, kind: type, done: int = 0) -> tuple[DataFrame, DataFrame]:
    """The sums over all blocks for each row of ``asked``, and the answers of the last ranges.

    ``asked`` has the rows of :func:`ask`, cut by the first of ``cuts`` (from
    :func:`levels`); up to ``blocks`` blocks share a range. ``kind`` is the type of
    the counts, and ``done`` the bits that the blocks themselves were cut by. In the second result each different hash belongs to one range;
    ``distinct`` is the number of those there whose first count isn't 0.
    """
    spark = asked.sparkSession
    if len(cuts) == 1:
        asked.groupBy("kind", "part").applyInPandas(lambda rows: _answer(rows, kind), REPLY).write.parquet(f"{scratch}/answers")
        answers = spark.read.schema(REPLY).parquet(f"{scratch}/answers")
        return answers, answers
    # As many blocks to a team as a block has ranges, so that a merged block is about as large as one of them.
    teams = math.ceil(blocks / (1 << cuts[0] - done))
    team = F.concat_ws("/", "part", F.pmod(F.xxhash64("block"), F.lit(teams)))
    asked.withColumn("team", team).write.parquet(f"{scratch}/asked")
    asked = spark.read.schema(f"{ASKED}, team string").parquet(f"{scratch}/asked")
    by_team = asked.groupBy("kind", "team")
    merged = by_team.applyInPandas(lambda key, rows: _merge(key, rows, cuts[1], kind), ASKED)
    replies, answers = sum_over_blocks(merged, f"{scratch}/merged", cuts[1:], teams, kind, cuts[0])
    back = by_team.cogroup(replies.groupBy("kind", "block")).applyInPandas(lambda own, got: _hand_back(own, got, kind), REPLY)
    back.write.parquet(f"{scratch}/replies")
    return spark.read.schema(REPLY).parquet(f"{scratch}/replies"), answers
