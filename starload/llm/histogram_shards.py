"""Shards of near equal size, cut by a histogram sort.

Documents are ordered by a key made of their text's hash (high bits) and their
id's hash (low bits). The cuts between shards are found without moving a
document: each round counts the exact bytes below candidate keys and looks
closer only where no candidate is near enough to a cut's ideal place. Only then
are the documents exchanged, once. Equal texts stand side by side in this order
and share a shard, unless a group of them is so large that a cut must fall
inside it.

A shard may hold terabytes, so it is cut into ranges in the same way, and each
range is sorted by a task of its own. Its slots follow on those of the ranges
before it, whose rows are counted beforehand.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starload.llm.columns import free_name, utf8, without

#: Low bits of the key that tell equal texts apart.
_ID_BITS = 24
#: Bits of the key that a round of counting adds at most.
_STEP = 12
#: A round brings at most 2 to this power sums to Spark's driver, or two for each open cut.
_SUMS = 20


def order_key(text: Column, doc_id: Column) -> Column:
    mask = (1 << _ID_BITS) - 1
    return F.xxhash64(text).bitwiseAND(F.lit(~mask)).bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit(mask)))


def find_splitters(sizes: DataFrame, shards: int, tolerance: float = 0.01) -> list[int]:
    """The ``shards - 1`` smallest keys of shards 1, 2, ...

    ``sizes`` has the columns ``key`` (bigint) and ``size``. Each cut lies
    within ``tolerance`` of a shard's size of its ideal place, or between two
    neighbouring keys. One that falls among equal texts moves to the nearer edge
    of their group if that lies within five times the tolerance. What a round brings to Spark's driver depends on the
    number of shards, not on that of the rows.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    wanted = [total * i / shards for i in range(1, shards)]
    slack = tolerance * total / shards
    found: dict[int, int] = {}
    # Open cuts by the key prefix they fall in, with the bytes below that prefix.
    open_cuts: dict[int | None, tuple[int, list[int]]] = {None: (0, list(range(len(wanted))))} if total else {}
    bits = 0
    while open_cuts:
        rows = sizes
        if bits:
            rows = rows.where(F.shiftright("key", 64 - bits).isin([p for p in open_cuts if p is not None]))
        of_texts = 64 - _ID_BITS
        step = min((of_texts if bits < of_texts else 64) - bits, _STEP, max(1, _SUMS - len(open_cuts).bit_length()))
        first, bits = not bits, bits + step
        counted = rows.groupBy(F.shiftright("key", 64 - bits).alias("prefix")).agg(F.sum("size").alias("size")).collect()
        bins: dict[int | None, list[tuple[int, int]]] = {}
        for prefix, size in sorted(counted):
            bins.setdefault(None if first else prefix >> step, []).append((prefix, size))
        closer: dict[int | None, tuple[int, list[int]]] = {}
        for parent, (below, cuts) in open_cuts.items():
            edges = list(accumulate((size for _, size in bins[parent]), initial=below))
            for cut in cuts:
                at = min(bisect_right(edges, wanted[cut]) - 1, len(bins[parent]) - 1)
                prefix = bins[parent][at][0]
                left, right = wanted[cut] - edges[at], edges[at + 1] - wanted[cut]
                if min(left, right) <= (slack if bits != of_texts else 5 * slack) or bits == 64:
                    found[cut] = (prefix if left <= right else prefix + 1) << (64 - bits)
                else:
                    closer.setdefault(prefix, (edges[at], []))[1].append(cut)
        open_cuts = closer
    return [min(found.get(i, 0), (1 << 63) - 1) for i in range(len(wanted))]


def _number_of(splitters: list[int], key: Column) -> Column:
    """How many splitters are not above the key."""
    return F.size(F.filter(F.lit(splitters).cast("array<bigint>"), lambda s: s <= key)) if splitters else F.lit(0)


def shard_documents(
    docs: DataFrame, shards: int, scratch: str, text: str = "text", doc_id: str = "doc_id",
    overhead: int = 16, tolerance: float = 0.01, range_bytes: int = 4 << 30,
) -> DataFrame:
    """``docs`` with ``size`` (UTF-8 bytes plus ``overhead``), ``shard`` and ``slot``.

    Slots count from 0 without gaps within a shard. A null text has no bytes
    but still takes a slot; rows equal in id and text stay together; an empty
    table gives an empty result. Added columns replace input columns of the
    same names. A task sorts about ``range_bytes`` of documents at a time.
    ``scratch`` is a new folder on shared storage for the keys and sizes, so no
    text is read again while the cuts are sought.
    """
    spark = docs.sparkSession
    key_name, range_name = free_name(docs, "order_key"), free_name(docs, "key_range")
    key, size = order_key(docs[text], docs[doc_id]), F.octet_length(utf8(docs[text])).cast("long") + overhead
    docs.select(key.alias("key"), size.alias("size")).write.parquet(scratch)
    keys = spark.read.schema("key bigint, size bigint").parquet(scratch)
    ranges = 1 + (keys.agg(F.sum("size")).first()[0] or 0) // (shards * range_bytes)
    splitters = find_splitters(keys, shards * ranges, tolerance)
    inner = [splitters[i * ranges : (i + 1) * ranges - 1] for i in range(shards)]

    def place(rows: DataFrame, by: str) -> DataFrame:
        placed = rows.withColumn("shard", _number_of(splitters[ranges - 1 :: ranges], F.col(by)))
        cuts = F.get(F.lit(inner).cast("array<array<bigint>>"), F.col("shard"))
        return placed.withColumn(range_name, F.size(F.filter(cuts, lambda s: s <= F.col(by))) if ranges > 1 else F.lit(0))

    counts = {(r["shard"], r[range_name]): r["count"] for r in place(keys, "key").groupBy("shard", range_name).count().collect()}
    before = [list(accumulate((counts.get((i, j), 0) for j in range(ranges - 1)), initial=0)) for i in range(shards)]
    keyed = docs.select(*without(docs, ["size", "shard", "slot"]), size.alias("size"), key.alias(key_name))
    order = Window.partitionBy("shard", range_name).orderBy(key_name)
    first_slot = F.get(F.get(F.lit(before).cast("array<array<bigint>>"), F.col("shard")), F.col(range_name))
    return place(keyed, key_name).withColumn("slot", first_slot + F.row_number().over(order) - 1).drop(key_name, range_name)
