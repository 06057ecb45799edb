"""Set-based merge operators: change detection, upsert, append, replace.

Parquet files are immutable, so a merge is computed as a DataFrame and written
as a new table version; none of these operators writes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERT = "insert"
UPDATE = "update"
UNCHANGED = "unchanged"
RETAINED = "retained"


def _paired(source: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Full outer join of source and target rows of one key.

    Both sides must be unique on ``key``. Attributes come out prefixed with
    ``s_`` and ``t_``; ``_in_s`` and ``_in_t`` tell which sides hold the key.
    """
    s = source.select(
        *key, *[F.col(c).alias(f"s_{c}") for c in source.columns if c not in key], F.lit(True).alias("_in_s")
    )
    t = target.select(
        *key, *[F.col(c).alias(f"t_{c}") for c in target.columns if c not in key], F.lit(True).alias("_in_t")
    )
    joined = s.join(t, list(key), "full_outer")
    return joined.withColumn("_in_s", F.coalesce("_in_s", F.lit(False))).withColumn(
        "_in_t", F.coalesce("_in_t", F.lit(False))
    )


def _action(compare: Sequence[str]):
    differs = F.lit(False)
    for c in compare:
        # Typed, null-safe and case-sensitive: a stored null differs from ''.
        differs = differs | ~F.col(f"s_{c}").eqNullSafe(F.col(f"t_{c}"))
    return (
        F.when(~F.col("_in_t"), F.lit(INSERT))
        .when(~F.col("_in_s"), F.lit(RETAINED))
        .when(differs, F.lit(UPDATE))
        .otherwise(F.lit(UNCHANGED))
    )


def detect_changes(
    source: DataFrame, target: DataFrame, key: Sequence[str], compare: Sequence[str]
) -> DataFrame:
    """Labels every key of source or target: insert, update, unchanged or retained."""
    return _paired(source, target, key).select(*key, _action(compare).alias("action"))


def upsert(source: DataFrame, target: DataFrame, key: Sequence[str], compare: Sequence[str]) -> DataFrame:
    """Merged table plus an ``action`` column.

    New keys are inserted, compared columns of matched keys take the source
    value, other columns of matched keys keep the stored value, and keys only
    in the target are retained unchanged. With no compare columns the upsert
    only inserts. The output has the target's columns followed by ``action``.
    """
    paired = _paired(source, target, key)
    cols = []
    for c in target.columns:
        if c in key:
            cols.append(F.col(c))
        elif c in compare:
            cols.append(F.when(F.col("_in_s"), F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
        else:
            cols.append(F.when(F.col("_in_t"), F.col(f"t_{c}")).otherwise(F.col(f"s_{c}")).alias(c))
    return paired.select(*cols, _action(compare).alias("action"))


def new_rows(candidates: DataFrame, loaded: DataFrame, key: Sequence[str]) -> DataFrame:
    """Candidates whose key is not loaded yet (insert-only append).

    Only the key columns of the loaded table are read, so the anti join's scan
    is narrow even when the loaded fact is large.
    """
    return candidates.join(loaded.select(*key), list(key), "left_anti")


def replace_by_key(batch: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Delete-then-insert: stored rows whose key is in ``batch`` give way to
    the batch row; other stored rows stay; new keys are added. Adds an
    ``action`` column: ``replaced``, ``added`` or ``kept``."""
    stored = target.select(*key, F.lit(True).alias("_stored"))
    fresh = batch.join(stored, list(key), "left").select(
        *batch.columns,
        F.when(F.col("_stored"), F.lit("replaced")).otherwise(F.lit("added")).alias("action"),
    )
    kept = target.join(batch.select(*key), list(key), "left_anti").withColumn("action", F.lit("kept"))
    return kept.unionByName(fresh)
