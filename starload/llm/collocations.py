"""Phrases of two or three words that stand together more often than their parts suggest.

Each task counts the phrases of its texts in a trie of word ids. The trie is
shallow: below its root hang hash tables, each for a range of leading words, and
one that grows too large bursts into smaller ones. When the trie is full, its
subtrees are written out as runs of sorted phrases, cut by the hash of their
first two words. All runs of such a prefix partition meet in one task, which
merges them. A partition with more than a task can hold is cut again first, by
the third word too, so a very frequent beginning doesn't end up in one task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starload.llm.columns import utf8, word_blocks

#: Stands where a piece of text ends; UTF-8 never uses this byte.
_MARK = b"\xff"
#: A-Z in lower case, and the mark for each character that ends a piece.
_PLAIN = bytes(255 if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Bits of a word's id in a packed phrase; id 0 stands for no word.
_ID = 21
_LOW = (1 << _ID) - 1
#: Runs are cut into two to this power parts at a time.
_CUT = 8
#: Most phrases that a task merges at once; their words have room in the ids.
_MERGED = (1 << _ID) // 3
_RUN = "lang string, part long, level int, size long, words binary, phrases binary"


class PhraseTrie:
    """Counts of packed phrases.

    ``starts`` are the lowest phrases of the subtrees, in order, and ``tables``
    their hash tables. One with more than ``burst`` entries bursts into ranges
    of half that size: of first words, or below a frequent one of second words.
    """

    def __init__(self, burst: int = 1 << 16):
        self.burst, self.starts, self.tables = burst, [0], [Counter()]

    def __len__(self) -> int:
        return sum(map(len, self.tables))

    def add(self, phrases: np.ndarray) -> None:
        phrases = np.sort(phrases)
        edges = [0, *np.searchsorted(phrases, self.starts[1:]), len(phrases)]
        for i in reversed(range(len(self.tables))):
            if edges[i] < edges[i + 1]:
                self.tables[i].update(phrases[edges[i] : edges[i + 1]].tolist())
                if len(self.tables[i]) > self.burst:
                    self._burst(i)

    def _burst(self, i: int) -> None:
        table, half = self.tables[i], self.burst // 2 + 1
        held = sorted(table)
        ranges = [held[at : at + half] for at in range(0, len(held), half)]
        self.starts[i + 1 : i + 1] = [r[0] for r in ranges[1:]]
        self.tables[i : i + 1] = [Counter({k: table[k] for k in r}) for r in ranges]

    def sorted_phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """All phrases, subtree by subtree, and their counts."""
        subtrees = [(np.fromiter(t.keys(), np.int64, len(t)), np.fromiter(t.values(), np.int64, len(t))) for t in self.tables]
        orders = [np.argsort(phrases) for phrases, _ in subtrees]
        return tuple(np.concatenate([x[i][o] for x, o in zip(subtrees, orders)]) for i in (0, 1))


def _ids(phrases: np.ndarray) -> np.ndarray:
    """The three word ids (rows) of packed phrases (columns)."""
    return np.stack([phrases >> 2 * _ID, phrases >> _ID & _LOW, phrases & _LOW])


def _packed(ids: np.ndarray) -> np.ndarray:
    return ids[0] << 2 * _ID | ids[1] << _ID | ids[2]


def _summed(phrases: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different phrases in order, with the sums of their counts."""
    order = np.argsort(phrases, kind="stable")
    phrases = phrases[order]
    first = np.flatnonzero(np.diff(phrases, prepend=-1))
    return phrases[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _with_beginnings(phrases: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts of what follows from each word on, as counts of all phrases of one to three words."""
    second, third = phrases >> _ID & _LOW > 0, phrases & _LOW > 0
    one, two = phrases >> 2 * _ID << 2 * _ID, phrases >> _ID << _ID
    return _summed(np.r_[one, two[second], phrases[third]], np.r_[counts, counts[second], counts[third]])


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers, so that their top bits depend on all others."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x


def _compressed(values: np.ndarray) -> bytes:
    """Compressed by byte position, which suits small and sorted numbers."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _numbers(data: bytes) -> np.ndarray:
    flat = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(flat.T).view(np.int64).ravel()


def _runs(lang: str, words: Sequence[bytes], phrases: np.ndarray, counts: np.ndarray, level: int = 0, part: int = 0) -> pd.DataFrame:
    """The phrases cut into parts by hash, each with the words that it needs.

    Word ``i`` of a phrase is ``words[i - 1]``. The first cut looks at the first
    two words only, later ones at all three.
    """
    seed = xxhash.xxh64_intdigest(lang.encode("utf-8", "surrogatepass"))
    hashes = np.fromiter((seed, *(xxhash.xxh64_intdigest(w, seed) for w in words)), np.uint64, len(words) + 1)
    first, second, third = hashes[_ids(phrases)]
    mixed = _mixed(first + _mixed(second))
    if level:
        mixed = _mixed(mixed + third + np.uint64(level))
    place = (mixed >> np.uint64(64 - _CUT)).astype(np.int64)
    order = np.argsort(place, kind="stable")
    edges = np.flatnonzero(np.diff(place[order], prepend=-1, append=1 << _CUT))
    rows = []
    for begin, end in zip(edges, edges[1:]):
        some = order[begin:end]
        used, ids = np.unique(np.c_[np.zeros(3, np.int64), _ids(phrases[some])], return_inverse=True)
        own = _packed(ids.reshape(3, -1)[:, 1:])
        names = _MARK.join(words[i - 1] for i in used[1:])
        rows.append((lang, part << _CUT | int(place[some[0]]), level, end - begin, zstandard.compress(names, 1), _compressed(np.r_[own, counts[some]])))
    return pd.DataFrame(rows, columns=["lang", "part", "level", "size", "words", "phrases"])


def _merged(runs: pd.DataFrame) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The words, phrases and counts of all runs together."""
    ids: dict[bytes, int] = {}
    phrases, counts = [], []
    for words, data in zip(runs["words"], runs["phrases"]):
        names = zstandard.decompress(words).split(_MARK)
        renamed = np.fromiter((0, *(ids.setdefault(w, len(ids) + 1) for w in names)), np.int64, len(names) + 1)
        own, n = _numbers(data).reshape(2, -1)
        phrases.append(_packed(renamed[_ids(own)]))
        counts.append(n)
    return list(ids), *_summed(np.concatenate(phrases), np.concatenate(counts))


def _count(batches: Iterable[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    """Runs of all phrases. A trie is written out beyond ``most`` phrases or words, all of them together too."""
    tries: dict[str, PhraseTrie] = {}
    ids: dict[str, dict[bytes, int]] = {}
    waiting: dict[str, list[bytes]] = {}

    def read(lang: str) -> Iterator[pd.DataFrame]:
        before: list[bytes] = []
        text = _MARK.join(waiting.pop(lang)).translate(_PLAIN) + _MARK * 2
        for block in word_blocks(text.replace(_MARK, b" \xff "), 1 << 20):
            words = before + block
            before = words[-2:]
            trie, known = tries.setdefault(lang, PhraseTrie()), ids.setdefault(lang, {})
            row = np.fromiter((0 if w == _MARK else known.setdefault(w, len(known) + 1) for w in words), np.int64, len(words))
            a, b, c = row[:-2], row[1:-1], row[2:]
            trie.add(_packed(np.stack([a, b, np.where(b > 0, c, 0)]))[a > 0])
            if len(trie) > most or len(known) > most:
                yield written(lang)

    def written(lang: str) -> pd.DataFrame:
        words = sorted(names := ids.pop(lang))
        places = np.zeros(len(words) + 1, np.int64)
        places[[names[w] for w in words]] = np.arange(1, len(words) + 1)
        phrases, counts = tries.pop(lang).sorted_phrases()
        return _runs(lang, words, *_with_beginnings(_packed(places[_ids(phrases)]), counts))

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            waiting.setdefault(lang, []).append(text)
            if sum(map(len, waiting[lang])) > 1 << 21 or len(waiting[lang]) > 999:
                yield from read(lang)
            while sum(map(len, tries.values())) > most:
                yield written(max(tries, key=lambda k: len(tries[k])))
    for lang in list(waiting):
        yield from read(lang)
    for lang in list(tries):
        yield written(lang)


def count_phrases(docs: DataFrame, scratch: str, least: int, text: str = "text", lang: str = "lang", most: int = 1 << 19, merged: int = _MERGED) -> DataFrame:
    """``lang, phrase, n_words, f`` of all phrases of one to three words that stand ``least`` times in a language.

    A-Z count as lower case, a phrase ends at a line end or one of ``.,;:!?``,
    and its words are joined by single spaces. Overlapping places all count. A
    null language is ``und``. A row for each language with ``n_words`` 0 and no
    phrase gives the number of all its words. A null text has none. A task holds
    about ``most`` phrases while it reads and ``merged`` while it merges.
    ``scratch`` is a new folder on shared storage.
    """
    spark = docs.sparkSession
    plain = docs.select(F.coalesce(docs[lang].cast("string"), F.lit("und")).alias("lang"), utf8(docs[text]).alias("text"))
    plain.mapInPandas(lambda batches: _count(batches, most), _RUN).write.parquet(f"{scratch}/0")
    runs, level = spark.read.schema(_RUN).parquet(f"{scratch}/0"), 0
    while True:
        sizes = runs.groupBy("lang", "part", "level").agg(F.ceil(F.sum("size") / merged).alias("groups"))
        if not (sizes.agg(F.max("groups")).first()[0] or 0) > 1:
            break
        level += 1
        dealt = runs.join(sizes, ["lang", "part", "level"])
        small = dealt.where("groups = 1").select(*runs.columns)
        group = F.pmod(F.xxhash64("words", "phrases"), "groups").alias("group")
        cut = dealt.where("groups > 1").groupBy("lang", "part", "level", group).applyInPandas(_cut_again, _RUN)
        small.unionByName(cut).write.parquet(f"{scratch}/{level}")
        runs = spark.read.schema(_RUN).parquet(f"{scratch}/{level}")

    def frequent(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        words, phrases, counts = _merged(group)
        names = np.array([b"", *words], object)
        single = phrases & ((1 << 2 * _ID) - 1) == 0
        kept = counts >= least
        ids = _ids(phrases[kept])
        joined = [b" ".join(w for w in p if w) for p in names[ids].T]
        rows = pd.DataFrame({"lang": key[0], "phrase": joined, "n_words": (ids > 0).sum(0), "f": counts[kept]})
        return pd.concat([rows, pd.DataFrame({"lang": [key[0]], "phrase": [None], "n_words": [0], "f": [counts[single].sum()]})])

    found = runs.groupBy("lang", "part", "level").applyInPandas(frequent, "lang string, phrase binary, n_words int, f long")
    found.write.parquet(f"{scratch}/phrases")
    found = spark.read.schema("lang string, phrase binary, n_words int, f long").parquet(f"{scratch}/phrases")
    totals = found.where("n_words = 0").groupBy("lang").agg(F.sum("f").alias("f"))
    return found.where("n_words > 0").select("lang", F.col("phrase").cast("string").alias("phrase"), "n_words", "f").unionByName(
        totals.select("lang", F.lit(None).cast("string").alias("phrase"), F.lit(0).alias("n_words"), "f"))


def _cut_again(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
    return _runs(key[0], *_merged(group), level=key[2] + 1, part=key[1])


def strongest(counted: DataFrame, least: int, top: int) -> DataFrame:
    """The ``top`` phrases of each language whose parts belong together most.

    A phrase of two or three words with ``a`` places is cut after its first
    ``k`` words into parts with ``l`` and ``r`` places. Its ``score`` is
    1,000,000 ``a``^2 / (``l`` ``r``), rounded down, at the cut where that is
    least. A pair is left out if a triple that holds it has half its places or
    more. ``counted`` comes from :func:`count_phrases` with the same ``least``
    or a lower one. Also returns ``rank`` from 1 and ``n``, the language's words.
    """
    f = counted.where("n_words > 0").select("lang", "phrase", "f")
    phrases = counted.where((F.col("n_words") > 1) & (F.col("f") >= least)).select("lang", "phrase", "n_words", F.col("f").alias("a"))
    triples = phrases.where("n_words = 3").select("lang", F.explode(F.array(_words(1, 2), _words(2, 2))).alias("phrase"), F.col("a").alias("longer"))
    held = triples.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = phrases.join(held, ["lang", "phrase"], "left").where("longer IS NULL OR longer * 100 < a * 50")

    cut = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
    cut = cut.withColumns({"first": _words(1, F.col("k")), "rest": _words(F.col("k") + 1, F.col("n_words") - F.col("k"))})
    left = f.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    right = f.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    # Decimals hold the products exactly for counts below 10^15.
    exact = F.expr("(1000000 * CAST(a AS DECIMAL(15)) * CAST(a AS DECIMAL(15))) DIV (CAST(l AS DECIMAL(15)) * CAST(r AS DECIMAL(15)))")
    scored = cut.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn("score", exact)
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    n = counted.where("n_words = 0").select("lang", F.col("f").alias("n"))
    return best.join(n, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _words(start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")
