"""Set aside rows that would break a warehouse constraint, naming each rule.

Rules are boolean columns that are true for a violating row. One projection
evaluates all of them into an array of broken rule names; valid rows have an
empty array. The same annotated plan feeds both the loaded and the quarantined
output, so the rules are written once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROKEN = "_broken_rules"


def annotate(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Adds the array of rule names each row breaks (empty when none)."""
    if not rules:
        return df.withColumn(BROKEN, F.array().cast("array<string>"))
    flags = [F.when(cond, F.lit(name)) for name, cond in rules]
    return df.withColumn(BROKEN, F.filter(F.array(*flags), lambda x: x.isNotNull()))


def passing(annotated: DataFrame) -> DataFrame:
    """Rows that break no rule, without the annotation."""
    return annotated.where(F.size(BROKEN) == 0).drop(BROKEN)


def failing(annotated: DataFrame) -> DataFrame:
    """One row per broken rule, with the rule name in column ``rule``."""
    return (
        annotated.where(F.size(BROKEN) > 0)
        .select("*", F.explode(BROKEN).alias("rule"))
        .drop(BROKEN)
    )


def split(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Returns ``(passing rows, quarantined rows with rule)``."""
    annotated = annotate(df, rules)
    return passing(annotated), failing(annotated)


def with_presence(df: DataFrame, parent: DataFrame, key: str, flag: str, parent_key: str | None = None) -> DataFrame:
    """Adds boolean ``flag``: does ``df[key]`` exist in ``parent``?

    ``parent`` must be unique on its key (a dimension), so the left join never
    fans out. A null ``key`` is never present. Whether the parent is broadcast
    is left to Spark, which checks its size statically and again at run time
    under adaptive execution.
    """
    pk = parent_key or key
    marks = parent.select(F.col(pk).alias(f"_{flag}_key"), F.lit(True).alias(flag))
    joined = df.join(marks, df[key] == marks[f"_{flag}_key"], "left").drop(f"_{flag}_key")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
