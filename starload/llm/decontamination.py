"""Benchmark passages in documents, by a prefix-filtered set join.

Every window of an item's words is a set of short shingles. A document that
contains the window contains all of them, so it is enough to look for one: the
window's rarest in the documents. Where that shingle stands, the window's place
follows from the shingle's offset; places outside the document are dropped, and
the words of the rest are compared one by one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.columns import free_name, quoted, utf8, without

#: Maps A-Z to a-z and all ASCII but letters and digits to a blank.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Bits of the filter that keeps a benchmark's shingles: 2 MB, whatever the
#: benchmark's size. A fuller filter lets more through to the join, never less.
_FILTER_BITS = 24


def plain_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def shingle_hashes(words: list[bytes], length: int) -> np.ndarray:
    """One 64-bit number for each run of ``length`` words."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    single = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    mixed = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        mixed = (mixed ^ single[i : len(words) - length + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def item_windows(items: DataFrame, item_id: str, text: str, window: int, shingle: int) -> DataFrame:
    """``item_id, words, n_words, offset, length, hash``: each shingle of each distinct window."""

    @F.pandas_udf("array<struct<words: string, n_words: int, offset: int, length: int, hash: bigint>>")
    def windows(texts: pd.Series) -> pd.Series:
        found = []
        for t in texts:
            words = plain_words(t)
            n = min(window, len(words))
            length = min(shingle, n)
            hashes = shingle_hashes(words, length).view(np.int64) if n else []
            found.append([
                {"words": b" ".join(words[s : s + n]).decode("utf-8", "surrogatepass"), "n_words": n, "offset": o, "length": length, "hash": int(hashes[s + o])}
                for s in range(len(words) - n + 1) if n for o in range(n - length + 1)
            ])
        return pd.Series(found)

    return items.select(items[item_id].alias("item_id"), F.explode(windows(items[text])).alias("w")).select("item_id", "w.*").distinct()


def find_contamination(
    docs: DataFrame, items: DataFrame, scratch: str, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = 10, shingle: int = 3,
) -> DataFrame:
    """Adds ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    Words are runs of ASCII letters, digits and other characters beyond ASCII,
    in lower case (A-Z). A window is ``window`` consecutive words of an item, or
    the whole item if it has fewer. ``n_hit`` counts the words inside any
    occurrence of a window, ``items`` is the sorted array of the items (as
    strings) that have one. A null text has no words; an item without words, or
    an empty benchmark, hits nothing. Items that share an id count as one, and
    one without an id is hit but not listed. Added columns replace input columns
    of the same names. ``scratch`` is a new folder on shared storage.
    """
    spark = docs.sparkSession
    item_windows(items, item_id, item_text, window, shingle).write.parquet(f"{scratch}/windows")
    windows = spark.read.schema(
        f"item_id {dict(items.dtypes)[item_id]}, words string, n_words int, offset int, length int, hash bigint"
    ).parquet(f"{scratch}/windows")
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())
    place = F.col("hash").bitwiseAND(F.lit((1 << _FILTER_BITS) - 1))
    bits = windows.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits")).collect()
    known = np.zeros(1 << (_FILTER_BITS - 6), np.int64)
    for r in bits:
        known[r["at"]] = r["bits"]
    shared = spark.sparkContext.broadcast(known.view(np.uint64))

    @F.pandas_udf("n_words long, at array<int>, hash array<bigint>, around array<string>")
    def read(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            words = plain_words(t)
            at, hashes, around = [], [], []
            for length in lengths:
                h = shingle_hashes(words, length)
                low = h & np.uint64((1 << _FILTER_BITS) - 1)
                hit = np.flatnonzero(shared.value[low >> np.uint64(6)] >> (h & np.uint64(63)) & np.uint64(1))
                at += hit.tolist()
                hashes += h[hit].view(np.int64).tolist()
                around += [b" ".join(words[max(0, i - window + 1) : i + window]).decode("utf-8", "surrogatepass") for i in hit]
            rows.append((len(words), at, hashes, around))
        return pd.DataFrame(rows, columns=["n_words", "at", "hash", "around"])

    key = F.unhex(F.md5(utf8(docs[text])))
    docs.select(key.alias("key"), read(docs[text]).alias("r")).groupBy("key").agg(F.first("r").alias("r")).select("key", "r.*").write.parquet(f"{scratch}/texts")
    texts = spark.read.schema("key binary, n_words long, at array<int>, hash array<bigint>, around array<string>").parquet(f"{scratch}/texts")
    places = texts.select("key", F.col("n_words").alias("text_words"), F.explode(F.arrays_zip("at", "hash", "around")).alias("p")).select("key", "text_words", "p.*")

    frequency = places.groupBy("hash").count()
    rarest = (
        windows.join(frequency, "hash", "left")
        .groupBy("item_id", "words", "n_words")
        .agg(F.min(F.struct("count", "hash", "offset")).alias("rarest"), F.count("count").alias("seen"), F.count("*").alias("all"))
        .where("seen = all")
        .select("item_id", "words", "n_words", "rarest.hash", "rarest.offset")
    )
    start = F.col("at") - F.col("offset")
    first_around = F.greatest(F.col("at") - (window - 1), F.lit(0))
    hits = (
        places.join(rarest, "hash")
        .where((start >= 0) & (start + F.col("n_words") <= F.col("text_words")))
        .where(F.array_join(F.slice(F.split("around", " "), start - first_around + 1, F.col("n_words")), " ") == F.col("words"))
        .select("key", start.alias("start"), (start + F.col("n_words")).alias("end"), F.col("item_id").cast("string").alias("item"))
    )
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["end"]), F.lit(0))).alias("n"),
            F.greatest(a["end"], s["end"]).alias("end"),
        ),
        lambda a: a["n"],
    )
    by_text = hits.groupBy("key").agg(covered.cast("long").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))
    name, found = free_name(docs, "text_key"), free_name(docs, "found_key")
    results = texts.select("key", "n_words").join(by_text, "key", "left").withColumnRenamed("key", found)

    rows = docs.select(*without(docs, ["n_words", "n_hit", "items", "contaminated"]), key.alias(name))
    return rows.join(results, F.col(name) == F.col(found)).select(
        *[F.col(quoted(c)) for c in rows.columns if c != name], "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"),
    )
