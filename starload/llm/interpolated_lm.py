"""A bigram language model by deleted interpolation, and the score of every text.

The probability of a token mixes its relative frequency after the token before
it, its relative frequency overall, and a smoothed floor. The mixture depends on
how often the token before it was seen. Its weights are learned by expectation
maximisation on one part of the training texts, with counts from which that part
is deleted.

Counts of all pairs of words outgrow any broadcast, and a row for each pair
outgrows the disks. So texts are encoded once, in blocks of a few million
tokens. A block asks for the counts of its distinct n-grams with sorted 64-bit
hashes (see :mod:`starload.llm.tallies`).
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.columns import word_blocks
from starload.llm.tallies import ASKED, ask, levels, pack, sum_over_blocks, unpack

#: The token at the end of each text; it also stands before the first word.
END = b"\n"
#: Added to every count in the smoothed floor.
_ADDED = 0.1
#: Steps of log2 in which ratios of probabilities are told apart when weights are learned.
_STEP = 1 / 8
_BLOCK = "block string, ids array<string>, folds array<int>, sizes array<long>, tokens binary, words binary"


def encode(batches: Iterator[pd.DataFrame], block_tokens: int) -> Iterator[pd.DataFrame]:
    """Blocks of texts as numbers into the block's own list of word hashes."""
    index: dict[bytes, int] = defaultdict(lambda: len(index))
    ids, folds, sizes, tokens, held = [], [], [], [], 0

    def block() -> pd.DataFrame:
        words = np.fromiter(map(xxhash.xxh64_intdigest, index), np.uint64, len(index))
        return pd.DataFrame([{
            "block": uuid.uuid4().hex, "ids": ids, "folds": folds, "sizes": sizes,
            "tokens": pack(np.concatenate(tokens)), "words": words.tobytes(),
        }])

    for batch in batches:
        for row in batch.itertuples(index=False):
            parts = [np.fromiter(map(index.__getitem__, b), np.uint32, len(b)) for b in word_blocks((row.text or "").encode("utf-8", "surrogatepass").lower())]
            parts.append(np.array([index[END]], np.uint32))
            ids.append(row.id)
            folds.append(row.fold)
            sizes.append(sum(map(len, parts)))
            tokens += parts
            held += sizes[-1]
            if held >= block_tokens:
                yield block()
                index.clear()
                ids, folds, sizes, tokens, held = [], [], [], [], 0
    if ids:
        yield block()


class _Block:
    """An encoded block with its distinct words and pairs, each in order of hash."""

    def __init__(self, row) -> None:
        words = np.frombuffer(row.words, np.uint64)
        tokens = unpack(row.tokens, np.uint32)
        self.ids, self.sizes = row.ids, np.asarray(row.sizes, np.int64)
        self.starts = np.r_[0, np.cumsum(self.sizes)[:-1]]
        self.doc_folds = np.asarray(row.folds, np.int64)
        self.folds = np.repeat(np.sign(self.doc_folds).astype(np.int8), self.sizes)
        word = words[tokens]
        before = np.r_[np.uint64(0), word[:-1]]
        before[self.starts] = xxhash.xxh64_intdigest(END)
        pair = (before * np.uint64(0x9E3779B97F4A7C15) ^ word) * np.uint64(0xC2B2AE3D27D4EB4F)
        pair ^= pair >> np.uint64(32)
        del word, before
        order = np.argsort(words)
        place = np.empty(len(words), np.int32)
        place[order] = np.arange(len(words))
        pairs, inverse = np.unique(pair, return_inverse=True)
        self.pair = inverse.astype(np.int32)
        self.keys, self.word = {1: words[order], 2: pairs}, place[tokens]
        self.before = np.roll(self.word, 1)
        self.before[self.starts] = place[tokens[-1]]  # every text ends with END

    def of(self, order: int) -> np.ndarray:
        return self.word if order == 1 else self.pair


def ask_counts(batches: Iterator[pd.DataFrame], bits: int) -> Iterator[pd.DataFrame]:
    """The block's own counts of its distinct n-grams: all seen ones, and those in the deleted part."""
    for batch in batches:
        for row in batch.itertuples(index=False):
            block = _Block(row)
            for order, keys in block.keys.items():
                of, n = block.of(order), len(keys)
                counts = np.empty((2, n), np.uint64)
                counts[0] = np.bincount(of[block.folds >= 0], minlength=n)
                counts[1] = np.bincount(of[block.folds == 0], minlength=n)
                yield ask(order, row.block, keys, counts, bits)


def _probabilities(pair: np.ndarray, before: np.ndarray, word: np.ndarray, tokens: float, distinct: int) -> np.ndarray:
    """The three estimates (rows) of tokens with these counts."""
    after = np.divide(pair, before, out=np.zeros(len(pair)), where=before > 0)
    return np.stack([after, word / max(tokens, 1), (word + _ADDED) / (tokens + _ADDED * (distinct + 1))])


def _frequency(before: np.ndarray) -> np.ndarray:
    """The bucket of a context seen so often: 0 for never, then one for each power of 2."""
    return np.frexp(before)[1]


def _counts(row, kinds: int) -> dict[int, np.ndarray]:
    """By n-gram length, how often the block's n-grams are seen and, with two ``kinds``, how often in the deleted part."""
    replies = sorted(row.replies, key=lambda r: r["part"])
    return {
        n: np.concatenate([unpack(r["counts"], np.uint64).reshape(2, -1)[:kinds].astype(np.float64) for r in replies if r["kind"] == n], axis=1)
        for n in (1, 2)
    }


def deleted_events(batches: Iterator[pd.DataFrame], tokens: int, distinct: int) -> Iterator[pd.DataFrame]:
    """How often the deleted part meets each kind of context and ratio of estimates."""
    for batch in batches:
        for row in batch.itertuples(index=False):
            block = _Block(row)
            at = np.flatnonzero(block.folds == 0)
            left = {n: seen - deleted for n, (seen, deleted) in _counts(row, 2).items()}
            before = left[1][block.before[at]]
            p = _probabilities(left[2][block.pair[at]], before, left[1][block.word[at]], tokens, distinct)
            with np.errstate(divide="ignore"):
                ratio = np.maximum(np.round(np.log2(p[:2] / p[2]) / _STEP), -9999).astype(np.int64)
            kinds, n = np.unique(np.stack([_frequency(before), *ratio]), axis=1, return_counts=True)
            yield pd.DataFrame({"frequency": kinds[0], "after": kinds[1], "overall": kinds[2], "n": n})


def learn_weights(events: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Mixture weights (buckets x 3) by expectation maximisation.

    ``events`` has columns frequency bucket, ratio of the first and the second
    estimate to the floor (in steps of log2), and number. A bucket also counts
    ten events shared out by the weights over all buckets, so a rare one stays
    near them, and the floor never loses its last weight. After a context never
    seen (bucket 0), the first estimate is 0 and has no weight.
    """
    weights = np.tile([0.3, 0.4, 0.3], (65, 1))
    weights[0] = [0, 0.5, 0.5]
    if not len(events):
        return weights
    frequency, n = events[:, 0].astype(int), events[:, 3]
    ratio = np.c_[np.where(events[:, 1:3] > -9999, np.exp2(events[:, 1:3] * _STEP), 0), np.ones(len(events))]
    for _ in range(rounds):
        share = weights[frequency] * ratio
        share *= (n / share.sum(1))[:, None]
        sums = np.zeros_like(weights)
        np.add.at(sums, frequency, share)
        overall = (sums.sum(0) + 1e-3) / (sums.sum() + 3e-3)
        sums += 10 * overall
        sums[0, 0] = 0
        weights = sums / sums.sum(1, keepdims=True)
    return weights


def score_blocks(batches: Iterator[pd.DataFrame], weights: np.ndarray, tokens: int, distinct: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            block = _Block(row)
            (words,), (pairs,) = _counts(row, 1).values()
            word, before = words[block.word], words[block.before]
            p = _probabilities(pairs[block.pair], before, word, tokens, distinct)
            bucket = _frequency(before)
            mixed = sum(weights[bucket, k] * p[k] for k in range(3))
            total = lambda x: np.add.reduceat(x, block.starts)
            yield pd.DataFrame({
                "id": block.ids, "fold": block.doc_folds, "n_tokens": block.sizes, "n_known": total((word > 0).astype(np.int64)),
                "base_score": total(np.log10(p[2])), "score": total(np.log10(mixed)),
            })


def score_texts(
    docs: DataFrame, scratch: str, doc_id: str = "doc_id", text: str = "text", fold: str = "fold", block_tokens: int = 1 << 21,
    range_bits: int = 12,
) -> DataFrame:
    """The log10 probability of every text under a model of the texts with ``fold`` 0 or more.

    Returns, for each row, the id, ``fold``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that the training texts have), ``train_tokens``,
    ``base_score`` (smoothed frequencies of single tokens) and ``score``. Fold 0
    is the part deleted to learn the weights; texts with a negative or null fold
    teach nothing. Words are lower-cased (A-Z). A null text is empty and has
    only its end. N-grams are told apart by 64-bit hashes. An empty table gives
    an empty result. A block sends its n-grams to at most 2 to the power of
    ``range_bits`` ranges at a time. ``scratch`` is a new folder on shared storage.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[doc_id].cast("string").alias("id"), docs[text].alias("text"), F.coalesce(docs[fold], F.lit(-1)).cast("int").alias("fold"))
    rows.mapInPandas(lambda b: encode(b, block_tokens), _BLOCK).write.parquet(f"{scratch}/blocks")
    blocks = spark.read.schema(_BLOCK).parquet(f"{scratch}/blocks")
    sizes = blocks.select(F.explode(F.arrays_zip("folds", "sizes")).alias("d")).groupBy(F.greatest(F.least("d.folds", F.lit(1)), F.lit(-1)).alias("fold"))
    tokens = dict(map(tuple, sizes.agg(F.sum("d.sizes")).collect()))
    trained, deleted = tokens.get(0, 0) + tokens.get(1, 0), tokens.get(0, 0)
    cuts = levels(1 + sum(tokens.values()) // (block_tokens // 2), range_bits)

    asked = blocks.mapInPandas(lambda b: ask_counts(b, cuts[0]), ASKED)
    replies, answers = sum_over_blocks(asked, f"{scratch}/counts", cuts, blocks.count(), np.uint64)
    distinct = answers.where("kind = 1").groupBy("part").agg(F.max("distinct").alias("n")).agg(F.sum("n")).first()[0] or 0

    by_block = replies.groupBy(F.col("block").alias("for_block")).agg(F.collect_list(F.struct("kind", "part", "counts")).alias("replies"))
    answered = blocks.join(by_block, F.col("block") == F.col("for_block")).drop("for_block")
    events = (
        answered.mapInPandas(lambda b: deleted_events(b, trained - deleted, distinct), "frequency int, after int, overall int, n long")
        .groupBy("frequency", "after", "overall").agg(F.sum("n")).collect()
    )
    weights = learn_weights(np.array([tuple(e) for e in events], np.float64))
    scored = answered.mapInPandas(
        lambda b: score_blocks(b, weights, trained, distinct),
        "id string, fold int, n_tokens long, n_known long, base_score double, score double",
    )
    return scored.select(
        F.col("id").cast(docs.schema[doc_id].dataType).alias(doc_id), "fold", "n_tokens", "n_known",
        F.lit(trained).cast("long").alias("train_tokens"), "base_score", "score",
    )
