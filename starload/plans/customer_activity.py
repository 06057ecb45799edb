"""How regularly customers buy, and how many of them are active in any period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.plans.warehouse import Warehouse
from starload.rules import DEFAULT_RULES, LoadRules
from starload.schema import struct

DAILY = "daily_customers"
DAILY_SCHEMA = struct("day date, customers binary, n_lines bigint")
#: Sketches of 2^14 registers: a standard error of 0.8 %, and 16 KB at most.
_REGISTERS = 14


def buying_spells(orders: DataFrame, pause: int = 90, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Each customer's sales orders in spells; more than ``pause`` days without one start the next spell.

    Orders are summed per day first, so a customer with very many of them has
    no more rows than days.
    """
    sales = orders.where(F.col("nature").isin(list(rules.sale_natures)))
    days = sales.groupBy("customer_id", "issue_date").agg(F.count("*").alias("n"), F.sum("order_value").alias("value"))
    in_time = Window.partitionBy("customer_id").orderBy("issue_date")
    since = F.datediff("issue_date", F.lag("issue_date").over(in_time))
    starts = days.withColumn("starts", F.when(since <= pause, 0).otherwise(1))
    spells = starts.withColumn("spell", F.sum("starts").over(in_time).cast("int")).groupBy("customer_id", "spell").agg(
        F.min("issue_date").alias("first_issue"), F.max("issue_date").alias("last_issue"),
        F.sum("n").alias("n_orders"), F.sum("value").alias("total_value"),
    )
    before = F.lag("last_issue").over(Window.partitionBy("customer_id").orderBy("spell"))
    return spells.withColumn("pause_days", F.datediff("first_issue", before))


def add_daily_customers(wh: Warehouse, fact: DataFrame, run_id: str, rules: LoadRules = DEFAULT_RULES) -> int:
    """Stores a summary of each day's sales: a sketch of its customers and the number of lines.

    ``fact`` holds the rows that are new. Days summed up before keep their
    summaries; one that gets further sales has another row, and both count.
    """
    sales = fact.where(F.col("nature").isin(list(rules.sale_natures)))
    days = sales.groupBy(F.col("issue_date").alias("day")).agg(
        F.hll_sketch_agg("customer_id", F.lit(_REGISTERS)).alias("customers"), F.count("*").alias("n_lines"))
    return wh.append_batch(DAILY, days, run_id)


def active_customers(daily: DataFrame, windows: Sequence[int] = (7, 30, 90, 365)) -> DataFrame:
    """Estimated customers and exact lines in the ``windows`` days up to each day with sales.

    Summaries are united in blocks of 1, 2, 4, ... days, which start at multiples
    of their length. A window is made of at most two blocks of each length, so it
    takes few sketches, not one for each of its days.
    """
    levels = range(max(windows).bit_length())
    day = F.unix_date("day")
    blocks = daily.select(
        "customers", "n_lines", F.explode(F.array(*[F.struct(F.lit(k).alias("level"), F.shiftright(day, k).alias("block")) for k in levels])).alias("of"),
    ).groupBy("of").agg(F.hll_union_agg("customers").alias("customers"), F.sum("n_lines").alias("n_lines"))

    wanted = daily.select("day").distinct().withColumn("window_days", F.explode(F.lit(list(windows)).cast("array<int>")))
    parts = []
    for k in levels:
        first = -F.shiftright(-(day - F.col("window_days") + 1), k)  # rounded up
        last = F.shiftright(day + 1, k)
        for block, odd in ((first, first), (last - 1, last)):
            parts.append(F.when((first < last) & (odd % 2 != 0), F.struct(F.lit(k).alias("level"), block.alias("block"))))
    covered = wanted.withColumn("of", F.explode(F.array_compact(F.array(*parts))))
    return covered.join(blocks, "of").groupBy("day", "window_days").agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("n_customers"), F.sum("n_lines").alias("n_lines"))
