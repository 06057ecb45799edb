"""One row per key: keep the best-ranked row, or insist that rows agree."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keeps the first row of each key under ``order`` (a total order is the
    caller's job; ties are then broken arbitrarily).

    ``row_number() = 1`` lets Catalyst insert a partial WindowGroupLimit before
    the shuffle, so each map task forwards at most one row per key and a hot
    key cannot pile all its rows into one reducer.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def collapse_or_fail(df: DataFrame, key: Sequence[str], table: str) -> DataFrame:
    """Collapses identical rows per key and fails the job if one key carries
    two different rows.

    Implemented as one aggregation holding the smallest and the largest row of
    each key (partial aggregation runs map-side, so hot keys are combined
    before the shuffle). Nulls compare equal, so a repeated row with nulls
    still collapses. The failure is raised inside the plan by ``raise_error``;
    nothing is collected to the driver.
    """
    attrs = [c for c in df.columns if c not in key]
    if not attrs:
        return df.select(*key).distinct()
    agg = df.groupBy(*key).agg(
        F.min(F.struct(*attrs)).alias("_lo"),
        F.max(F.struct(*attrs)).alias("_hi"),
    )
    key_text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key])
    message = F.concat(F.lit(f"{table}: conflicting source rows for key "), key_text)
    checked = F.when(F.col("_lo").eqNullSafe(F.col("_hi")), F.col("_lo")).otherwise(
        F.raise_error(message).cast(agg.schema["_lo"].dataType)
    )
    out = agg.select(*key, checked.alias("_row"))
    return out.select(*key, *[F.col(f"_row.{c}").alias(c) for c in attrs]).select(*df.columns)
