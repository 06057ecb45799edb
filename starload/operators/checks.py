"""Warehouse constraints as Spark checks: keys, required columns, text
lengths and foreign keys.

Parquet enforces none of them, so a load runs these over each batch before
writing it. One aggregation on the key columns finds repeated keys, another
counts everything else; only the per-rule counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.quarantine import with_presence
from starload.schema import TableSpec


class ConstraintError(RuntimeError):
    """A batch breaks a warehouse constraint; nothing of it was committed."""


def violations(
    df: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame] | None = None,
    extra: Mapping[str, F.Column] | None = None,
    counts: dict[str, int] | None = None,
    scope: F.Column | None = None,
) -> dict[str, int]:
    """Number of rows breaking each constraint of ``spec`` (zero counts omitted).

    ``extra`` names further boolean columns to count in the same pass; their
    counts are stored in ``counts``. ``scope``, if given, limits the column
    checks (required, length, foreign key) to the rows this write changes;
    rows kept as stored are not re-judged. The key check covers every row.

    ``parents`` maps a foreign-key column to the parent table, keyed by the
    same column name; a null child value passes. Presence flags come from
    left joins to the (unique) parent keys.
    """
    flagged = df
    for column in parents or {}:
        flagged = with_presence(flagged, parents[column], column, f"_has_{column}")
    aggs = [F.count_if(_any_null(spec.key)).alias("null_key")]
    in_scope = F.lit(True) if scope is None else scope
    for c in spec.required:
        aggs.append(F.count_if(in_scope & F.col(c).isNull()).alias(f"not_null:{c}"))
    for c, limit in spec.max_lengths.items():
        aggs.append(F.count_if(in_scope & (F.length(c) > limit)).alias(f"length:{c}"))
    for column in parents or {}:
        broken = F.col(column).isNotNull() & ~F.col(f"_has_{column}")
        aggs.append(F.count_if(in_scope & broken).alias(f"foreign_key:{column}"))
    for name, cond in (extra or {}).items():
        aggs.append(F.count_if(cond).alias(f"extra:{name}"))
    row = flagged.agg(*aggs).collect()[0].asDict()
    if counts is not None:
        counts.update({k[len("extra:"):]: int(v) for k, v in row.items() if k.startswith("extra:")})
    found = {k: int(v) for k, v in row.items() if not k.startswith("extra:") and v}
    per_key = df.where(~_any_null(spec.key)).groupBy(*spec.key).agg(F.count("*").alias("n"))
    duplicates = per_key.where("n > 1").agg(F.sum(F.col("n") - 1)).collect()[0][0]
    if duplicates:
        found["primary_key"] = int(duplicates)
    return found


def _any_null(cols) -> F.Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def assert_valid(
    df: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame] | None = None,
    extra: Mapping[str, F.Column] | None = None,
    counts: dict[str, int] | None = None,
    scope: F.Column | None = None,
) -> None:
    """Raises :class:`ConstraintError` if ``df`` breaks a constraint of ``spec``."""
    found = violations(df, spec, parents, extra, counts, scope)
    if found:
        raise ConstraintError(f"{spec.name}: constraint violations {found}")
