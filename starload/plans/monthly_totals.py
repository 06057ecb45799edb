"""Monthly sales totals that follow the item fact from the rows that each load changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions import month_start
from starload.rules import DEFAULT_RULES, LoadRules
from starload.schema import struct

TOTALS = "monthly_sales"
#: Each load adds rows with what it changed; the totals of a month are the sums of its rows.
TOTALS_SCHEMA = struct(
    "month date, branch_id bigint, kind string, revenue double, n_lines bigint, n_added bigint, n_removed bigint, run_id string"
)


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of one table but not the other, with ``sign`` 1 if added and -1 if removed.

    Rows that stay cancel out in one aggregation over both tables.
    """
    both = after.withColumn("sign", F.lit(1)).unionByName(before.withColumn("sign", F.lit(-1)))
    return both.groupBy(*after.columns).agg(F.sum("sign").cast("int").alias("sign")).where("sign != 0")


def summed(changes: DataFrame, run_id: str, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """What ``changes`` add to the totals of each month, branch and kind (``sale`` or ``return``)."""
    kind = F.when(F.col("nature").isin(list(rules.return_natures)), "return").otherwise("sale")
    return changes.groupBy(month_start("issue_date").alias("month"), "branch_id", kind.alias("kind")).agg(
        F.sum(F.col("sign") * F.col("sale_price")).alias("revenue"), F.sum("sign").alias("n_lines"),
        F.count_if(F.col("sign") > 0).alias("n_added"), F.count_if(F.col("sign") < 0).alias("n_removed"),
    ).withColumn("run_id", F.lit(run_id))


def restated(totals: DataFrame, since: str) -> DataFrame:
    """Each month's revenue before and after the load ``since``, with the rows that it added and removed."""
    is_new = F.col("run_id") == since

    def revenue(upto: F.Column) -> F.Column:
        lines = F.sum(F.when(upto, F.col("n_lines")))
        return F.when(lines > 0, F.sum(F.when(upto, F.col("revenue")))).otherwise(0.0)

    return totals.groupBy("month", "branch_id", "kind").agg(
        revenue(~is_new).alias("revenue_before"), revenue(F.lit(True)).alias("revenue_now"),
        *[F.coalesce(F.sum(F.when(is_new, F.col(c))), F.lit(0)).alias(c) for c in ("n_added", "n_removed")],
    )


def orders_as_of(orders: DataFrame, log: DataFrame, moment: datetime) -> DataFrame:
    """Orders with the status of their last event before ``moment``; those without one are left out.

    Events are the entries of ``log`` and the last changes in ``orders``.
    """
    key = ["branch_id", "series", "order_no"]
    events = orders.select(*key, "status", "changed_at").unionByName(log.select(*key, "status", "changed_at"))
    last = events.where(F.col("changed_at") < F.lit(moment)).groupBy(*key).agg(
        F.max(F.struct("changed_at", "status")).alias("last")).select(*[F.col(k).alias(f"of_{k}") for k in key], "last.status")
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in key]
    joined = orders.drop("status").join(last, same[0] & same[1] & same[2])
    return joined.select(*orders.columns)
