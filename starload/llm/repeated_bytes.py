"""Removal of long byte strings that stand anywhere else, after a suffix array's manner.

Sorting every suffix of a large corpus is out of reach, and so is moving them.
A difference cover bounds the work: a small set of places modulo a period such
that any two suffixes, however they lie, both have a sampled place at some equal
distance less than the period. Strings that repeat therefore repeat at a sampled
place too. First the sampled suffixes are sorted, one bucket of them at a time,
to rank out those whose beginning is unique. Only suffixes near a repeated sample
remain; they are sorted bucket by bucket as well, and equal neighbours repeat.

Suffixes are ordered by 64-bit hashes of the bytes that count, not by the bytes:
only equality matters here, and long ties cost nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.tallies import ASKED, ask, levels, sum_over_blocks, unpack

#: A perfect difference set: each distance modulo the period is the distance of exactly one pair.
PERIOD = 133
COVER = (1, 10, 11, 13, 27, 31, 68, 75, 83, 110, 115, 121)
#: Positions whose hashes are computed at a time.
_SLICE = 1 << 20
_BLOCK = "block string, ids array<string>, sizes array<long>, data binary"


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


class _Windows:
    """Hashes of all strings of one length, by differences of running sums."""

    def __init__(self, length: int) -> None:
        base = 0x9E3779B97F4A7C15
        self.length = length
        self.byte = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        self.up = _powers(base, _SLICE + length)
        self.down = _powers(pow(base, -1, 1 << 64), _SLICE)

    def slices(self, data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """A first position and the hashes from there on, again and again."""
        for start in range(0, len(data) - self.length + 1, _SLICE):
            part = data[start : start + _SLICE + self.length - 1]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(self.byte[part] * self.up[: len(part)], out=sums[1:])
            h = (sums[self.length :] - sums[: -self.length]) * self.down[: len(part) - self.length + 1]
            h ^= h >> np.uint64(32)
            yield start, h * np.uint64(0xD6E8FEB86659FD93)


def pack_blocks(batches: Iterator[pd.DataFrame], block_bytes: int) -> Iterator[pd.DataFrame]:
    """Texts strung together in blocks of about ``block_bytes``."""
    ids, texts, held = [], [], 0

    def block() -> pd.DataFrame:
        data = zstandard.compress(b"".join(texts), 6)
        return pd.DataFrame([{"block": uuid.uuid4().hex, "ids": ids, "sizes": [len(t) for t in texts], "data": data}])

    for batch in batches:
        for doc_id, text in zip(batch["id"], batch["text"]):
            ids.append(doc_id)
            texts.append((text or "").encode("utf-8", "surrogatepass"))
            held += len(texts[-1])
            if held >= block_bytes:
                yield block()
                ids, texts, held = [], [], 0
    if ids:
        yield block()


class _Block:
    def __init__(self, row) -> None:
        self.ids, self.ends = row.ids, np.cumsum(np.asarray(row.sizes, np.int64))
        self.starts = np.r_[0, self.ends[:-1]]
        self.bytes = np.frombuffer(zstandard.decompress(row.data), np.uint8)

    def whole(self, at: np.ndarray, length: int) -> np.ndarray:
        """Those positions whose string of this length ends within their text."""
        return at[at + length <= self.ends[np.searchsorted(self.ends, at, "right")]]

    def hashes(self, windows: _Windows, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions (ascending) among ``chosen``, a mask, that have a whole string, and its hash."""
        at, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for start, h in windows.slices(self.bytes):
            here = self.whole(np.flatnonzero(chosen[start : start + len(h)]) + start, windows.length)
            at.append(here)
            found.append(h[here - start])
        return np.concatenate(at), np.concatenate(found)


def _sampled(block: _Block) -> np.ndarray:
    cover = np.zeros(PERIOD, bool)
    cover[list(COVER)] = True
    return np.resize(cover, len(block.bytes))


def _near_sample(block: _Block, samples: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """The positions that have a repeated sample less than a period ahead."""
    edge = np.zeros(len(block.bytes) + 1, np.int32)
    np.add.at(edge, np.maximum(samples[repeated] - PERIOD + 1, 0), 1)
    np.add.at(edge, samples[repeated] + 1, -1)
    return np.cumsum(edge[:-1], dtype=np.int32) > 0


def _ask(block: str, hashes: np.ndarray, bits: int) -> pd.DataFrame:
    """Asks how often the distinct hashes of a block stand anywhere; twice is as good as more."""
    keys, count = np.unique(hashes, return_counts=True)
    return ask(0, block, keys, np.minimum(count, 2).astype(np.uint8)[None], bits)


def _repeated(replies: list, hashes: np.ndarray) -> np.ndarray:
    """Which of a block's hashes stand more than once."""
    if not len(hashes):
        return np.zeros(0, bool)
    often = np.concatenate([unpack(r["counts"], np.uint8) for r in sorted(replies, key=lambda r: r["part"])]) > 1
    _, place = np.unique(hashes, return_inverse=True)
    return often[place]


def remove_repeats(
    docs: DataFrame, scratch: str, doc_id: str = "doc_id", text: str = "text", length: int = 200, block_bytes: int = 1 << 23,
    range_bits: int = 12,
) -> DataFrame:
    """Removes each byte covered by a ``length``-byte string that also starts anywhere else.

    Returns, for each row, the id, ``n_bytes`` (of the UTF-8 text), ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept``, the remaining bytes strung
    together; a cut may fall inside a character. All copies of a repeated string
    go, also within one text and where they overlap. Strings are judged on the
    input and never cross texts. A null text is empty, shorter texts stay as they
    are, repeated rows are copies of each other, and an empty table gives an empty
    result. ``length`` must exceed the period of the cover. A block sends its hashes
    to at most 2 to the power of ``range_bits`` ranges at a time. ``scratch`` is a new
    folder on shared storage, where texts are kept in blocks between the steps.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[doc_id].cast("string").alias("id"), docs[text].alias("text"))
    rows.mapInPandas(lambda b: pack_blocks(b, block_bytes), _BLOCK).write.parquet(f"{scratch}/blocks")
    blocks = spark.read.schema(_BLOCK).parquet(f"{scratch}/blocks")
    held = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    number, total = blocks.select(F.count("*"), F.coalesce(F.sum(held), F.lit(0))).first()
    cuts = levels(1 + total // (2 * block_bytes), range_bits)
    head = length - PERIOD + 1  # what a string still has after its last possible sample

    def answers(asked: DataFrame, name: str) -> DataFrame:
        found, _ = sum_over_blocks(asked, f"{scratch}/{name}", cuts, number, np.uint8)
        return found.groupBy(F.col("block").alias("for_block")).agg(F.collect_list(F.struct("part", "counts")).alias(name))

    def ask_samples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        windows = _Windows(head)
        for row in (r for b in batches for r in b.itertuples(index=False)):
            block = _Block(row)
            yield _ask(row.block, block.hashes(windows, _sampled(block))[1], cuts[0])

    def candidates(row, block: _Block, heads: _Windows, windows: _Windows) -> tuple[np.ndarray, np.ndarray]:
        samples, hashes = block.hashes(heads, _sampled(block))
        near = _near_sample(block, samples, _repeated(row.samples if row.samples is not None else [], hashes))
        return block.hashes(windows, near)

    def ask_suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        heads, windows = _Windows(head), _Windows(length)
        for row in (r for b in batches for r in b.itertuples(index=False)):
            yield _ask(row.block, candidates(row, _Block(row), heads, windows)[1], cuts[0])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        heads, windows = _Windows(head), _Windows(length)
        for row in (r for b in batches for r in b.itertuples(index=False)):
            block = _Block(row)
            at, hashes = candidates(row, block, heads, windows)
            at = at[_repeated(row.suffixes if row.suffixes is not None else [], hashes)]
            edge = np.zeros(len(block.bytes) + 1, np.int32)
            edge[at] += 1
            edge[at + length] -= 1
            gone = np.cumsum(edge[:-1], dtype=np.int32) > 0
            first = gone & ~np.r_[False, gone[:-1]]
            inside = block.starts[block.starts < len(gone)]
            first[inside] = gone[inside]
            removed, spans = (np.r_[np.int32(0), np.cumsum(x, dtype=np.int32)] for x in (gone, first))
            kept = [block.bytes[a:b][~gone[a:b]].tobytes() for a, b in zip(block.starts, block.ends)]
            yield pd.DataFrame({
                "id": block.ids, "n_bytes": block.ends - block.starts, "n_removed": removed[block.ends] - removed[block.starts],
                "n_spans": spans[block.ends] - spans[block.starts], "kept": kept,
            })

    sampled = blocks.join(answers(blocks.mapInPandas(ask_samples, ASKED), "samples"), F.col("block") == F.col("for_block"), "left").drop("for_block")
    judged = sampled.join(answers(sampled.mapInPandas(ask_suffixes, ASKED), "suffixes"), F.col("block") == F.col("for_block"), "left").drop("for_block")
    found = judged.mapInPandas(cut, "id string, n_bytes long, n_removed long, n_spans long, kept binary")
    return found.select(F.col("id").cast(docs.schema[doc_id].dataType).alias(doc_id), "n_bytes", "n_removed", "n_spans", "kept")
