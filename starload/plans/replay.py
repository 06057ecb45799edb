"""The insert-only fact load replayed over time, as one set-based plan.

A daily insert-only load fixes each item key's row on the first day the key
can be loaded and never touches it again. Instead of running one load per
day, the plan computes for every key its first visible day (a header is
visible from the UTC date of its last change, a return from the UTC date it
was registered) and resolves the row with exactly what was visible that day.
Returns are reduced to the smallest valid reason per key and day before they
meet the lines.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.plans import facts
from starload.plans.dimensions import Dimensions
from starload.rules import DEFAULT_RULES, LoadRules
from starload.sources import ErpSource


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def fact_daily_runs(
    src: ErpSource, dims: Dimensions, first_day: date = date(2025, 1, 1), rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Final fact of daily insert-only runs from ``first_day`` onwards."""
    measured, _ = facts.loadable_lines(src, dims, rules)
    visible = measured.withColumn("_day", F.greatest(utc_date("changed_at"), F.lit(first_day)))
    w = Window.partitionBy("item_key")
    on_first_day = visible.withColumn("_first", F.min("_day").over(w)).where(F.col("_day") == F.col("_first"))

    # The smallest reason so far holds from one day with returns to the next,
    # so every line meets at most one row.
    per_day = (
        facts.valid_returns(src.erp_return, dims, rules)
        .where(F.col("registered_at").isNotNull())
        .groupBy(F.col("item_key").alias("_key"), utc_date("registered_at").alias("_from"))
        .agg(F.min("reason_id").alias("_reason"))
    )
    by_day = Window.partitionBy("_key").orderBy("_from")
    so_far = per_day.select(
        "_key", "_from", F.lead("_from").over(by_day).alias("_until"), F.min("_reason").over(by_day).alias("_valid_reason")
    )
    holds = (F.col("_from") <= F.col("_first")) & (F.col("_until").isNull() | (F.col("_first") < F.col("_until")))
    joined = on_first_day.join(so_far, (F.col("item_key") == F.col("_key")) & holds, "left")
    rows = joined.withColumn("reason_id", facts.chosen_reason("_valid_reason", rules))
    return facts.one_row_per_item_key(rows.select(*facts.FACT_COLUMNS, "line_no")).select(*facts.FACT_COLUMNS)


def stale_reasons(
    src: ErpSource, dims: Dimensions, loaded_at: datetime, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Item keys whose reason, as loaded at ``loaded_at`` (returns registered
    before it), differs from the reason a load today would give.

    Both loads see the same lines, which are built once with both reasons; one
    aggregation then finds the row that each load keeps.
    """
    lines, _ = facts.loadable_lines(src, dims, rules)
    before = F.when(F.col("registered_at") < F.lit(loaded_at), F.col("reason_id"))
    reasons = facts.valid_returns(src.erp_return, dims, rules).groupBy("item_key").agg(
        F.min(before).alias("_then"), F.min("reason_id").alias("_now")
    )
    both = lines.join(reasons, "item_key", "left").withColumns({
        "stored_reason": facts.chosen_reason("_then", rules), "current_reason": facts.chosen_reason("_now", rules),
    })
    kept = both.groupBy("item_key").agg(*[
        F.min_by(reason, facts.fact_row_rank(reason)).alias(reason) for reason in ("stored_reason", "current_reason")
    ])
    return kept.where("stored_reason != current_reason")
