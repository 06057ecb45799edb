"""Near duplicates by SimHash, found through deletion variants of the fingerprints.

Fingerprints that differ in at most ``k`` bits are cut into ``k // 2 + 1``
segments, so that some segment differs in at most one bit. A segment is indexed
as it is and once for each of its bits with that bit struck out; two segments
that differ in one bit share the variant without it. Rows with equal variants
meet, and the whole fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from pyspark.sql.window import Window

from starload.llm.columns import free_name, quoted, without, word_blocks
from starload.operators.components import connected_components

#: Runs of equal variants up to this long are compared pair by pair.
_PAIRWISE = 256


def simhash(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit fingerprint of a text's lower-case (A-Z) word shingles.

    A bit is set if more than half of the shingles' XXH64 values set it. A text
    of fewer words is one shingle; one without words has fingerprint 0.
    """
    ones, total, carried = np.zeros(64, np.int64), 0, []
    for block in word_blocks((text or "").encode("utf-8", "surrogatepass").lower()):
        words = carried + block
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
        for i in range(0, len(hashes), 1 << 14):
            some = hashes[i : i + (1 << 14)].view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(some, axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(hashes)
        carried = words[max(0, len(words) - shingle + 1) :]
    if not total and carried:
        return xxhash.xxh64_intdigest(b" ".join(carried), seed)
    return sum(1 << int(i) for i in np.flatnonzero(2 * ones > total))


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """Adds ``fingerprint`` (bigint, the 64 bits as a signed number)."""

    @F.pandas_udf(LongType())
    def fingerprint(texts: pd.Series) -> pd.Series:
        found = np.fromiter((simhash(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return docs.select(*without(docs, ["fingerprint"]), fingerprint(docs[text]).alias("fingerprint"))


def segment_variants(fingerprint: Column, distance: int) -> Column:
    """An array of (variant number, remaining bits), equal for some segment of any two near fingerprints."""
    n = distance // 2 + 1
    cuts = [64 * i // n for i in range(n + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])]
    # If no segment is equal, each differs, and at most distance - n of them in
    # more than one bit: one of the first distance - n + 1 differs in one.
    variants = list(masks)
    for i in range(max(0, distance - n + 1)):
        variants += [masks[i] & ~(1 << bit) for bit in range(cuts[i], cuts[i + 1])]
    signed = [m - (1 << 64) if m >> 63 else m for m in variants]
    table = F.lit(signed).cast("array<bigint>")
    return F.transform(table, lambda m, i: F.struct(i.alias("variant"), fingerprint.bitwiseAND(m).alias("bits")))


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n - 1, the smallest node of each one's component."""
    root = np.arange(n)
    while True:
        x, y = root[a], root[b]
        if (x == y).all():
            return root
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != root[root]).any():
            root = root[root]


def _long_run(x: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is near in a long run, without comparing all pairs.

    Fingerprints are within the distance if they agree once some ``distance``
    bits are struck out. For each choice among the bits that differ at all in
    the run, equal remainders are linked to the first of them.
    """
    varying = int(np.bitwise_or.reduce(x ^ x[0]))
    bits = [i for i in range(64) if varying >> i & 1]
    root = np.arange(len(x))
    for chosen in combinations(bits, min(distance, len(bits))):
        rest = x & ~np.uint64(sum(1 << i for i in chosen))
        order = np.argsort(rest, kind="stable")
        same = np.flatnonzero(rest[order][1:] == rest[order][:-1])
        a, b = np.arange(len(x)), root
        root = _roots(np.r_[a, order[same]], np.r_[b, order[same + 1]], len(x))
    moved = np.flatnonzero(root != np.arange(len(x)))
    return x[moved], x[root[moved]]


def link_runs(run: np.ndarray, x: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between near fingerprints ``x`` with equal ``run`` numbers (ascending)."""
    starts = np.flatnonzero(np.r_[True, run[1:] != run[:-1]]) if len(run) else np.zeros(0, int)
    sizes = np.diff(np.r_[starts, len(run)])
    found = [(x[:0], x[:0])] + [_long_run(x[s : s + n], distance) for s, n in zip(starts, sizes) if n > _PAIRWISE]
    short = np.repeat((sizes > 1) & (sizes <= _PAIRWISE), sizes)
    run, x = run[short], x[short]
    for step in range(1, _PAIRWISE):
        near = run[step:] == run[:-step]
        if not near.any():
            break
        at = np.flatnonzero(near)
        at = at[np.bitwise_count(x[at] ^ x[at + step]) <= distance]
        found.append((x[at], x[at + step]))
    a, b = (np.concatenate(side) for side in zip(*found))
    nodes, ends = np.unique(np.r_[a, b], return_inverse=True)
    root = _roots(ends[: len(a)], ends[len(a) :], len(nodes))
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[moved], nodes[root[moved]]


def near_links(fingerprints: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within the distance.

    Of many links between the same fingerprints only those needed to connect
    them are returned, never all pairs of a group. A task reads its variants in
    order and holds one run of equal ones at a time, as 64-bit numbers.
    """
    entries = fingerprints.select("fingerprint", F.explode(segment_variants(F.col("fingerprint"), distance)).alias("v"))
    entries = entries.select("v.variant", "v.bits", "fingerprint")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch])
            keys = held[["variant", "bits"]].to_numpy()
            changes = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            if not len(changes):
                continue
            yield linked(held.iloc[: changes[-1]], keys[: changes[-1]])
            held = held.iloc[changes[-1] :]
        if held is not None:
            yield linked(held, held[["variant", "bits"]].to_numpy())

    def linked(rows: pd.DataFrame, keys: np.ndarray) -> pd.DataFrame:
        run = np.cumsum(np.r_[False, (keys[1:] != keys[:-1]).any(1)])
        a, b = link_runs(run, rows["fingerprint"].to_numpy().view(np.uint64), distance)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = entries.repartition("variant", "bits").sortWithinPartitions("variant", "bits")
    return dealt.mapInPandas(link, "a bigint, b bigint")


def group_near_duplicates(marked: DataFrame, scratch: str, distance: int = 2, doc_id: str = "doc_id") -> DataFrame:
    """Adds ``component_id``: the smallest id among documents reachable over near fingerprints.

    ``marked`` comes from ``with_fingerprint``; drop its text first where only
    the groups are wanted. It is written once below ``scratch``, a new folder on
    shared storage, so that fingerprints are not computed again. Equal
    fingerprints are one node, so copies cost nothing further. Documents without
    words are alike. A null id is never a group's smallest unless all are null;
    repeated ids and rows are all returned.
    """
    spark = marked.sparkSession
    marked = marked.select(*without(marked, ["component_id"]))
    marked.write.parquet(f"{scratch}/marked")
    marked = spark.read.schema(marked.schema).parquet(f"{scratch}/marked")
    nodes = marked.groupBy("fingerprint").agg(F.min(quoted(doc_id)).alias("first_id"))
    roots = connected_components(near_links(nodes.select("fingerprint"), distance), f"{scratch}/links")
    rooted = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").select(
        F.col("fingerprint").alias("node"), "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    grouped = rooted.select("node", "root").join(smallest, "root").select("node", "component_id")
    return marked.join(grouped, marked["fingerprint"] == grouped["node"]).drop(grouped["node"])


def keep_first(grouped: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """One document of each group: the one with the smallest id.

    Among rows that share this id, the first in order of all other columns
    stays. The groups themselves are never gathered, only rows with that id.
    """
    smallest = grouped.where(F.col(quoted(doc_id)).eqNullSafe(F.col("component_id")))
    ties = Window.partitionBy("component_id", doc_id).orderBy(*[F.col(quoted(c)) for c in grouped.columns])
    place = free_name(grouped, "place")
    return smallest.withColumn(place, F.row_number().over(ties)).where(F.col(place) == 1).drop(place)
