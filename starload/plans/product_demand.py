"""What products sell: forecasts, quantities out of the ordinary, and sales that come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions import month_start
from starload.rules import DEFAULT_RULES, LoadRules

_ALPHAS = [i / 10 for i in range(1, 10)]


def demand_forecast(fact: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Next month's sold quantity of each product by exponential smoothing.

    A product's months, from its first sale to the last month of all sales, are
    folded in order; months without sales count as 0. Of the smoothing factors
    0.1 to 0.9 the smallest is taken whose squared errors are lowest, but for a
    millionth.
    """
    sales = fact.where(F.col("nature").isin(list(rules.sale_natures)))
    month = F.months_between(month_start("issue_date"), F.lit("1970-01-01").cast("date")).cast("int")
    monthly = sales.groupBy("product_id", month.alias("month")).agg(F.sum("quantity").alias("quantity"))
    last = monthly.agg(F.max("month")).first()[0]
    series = monthly.groupBy("product_id").agg(
        F.min("month").alias("first"), F.map_from_entries(F.collect_list(F.struct("month", "quantity"))).alias("sold"),
    ).withColumn("series", F.transform(F.sequence("first", F.lit(last)), lambda m: F.coalesce(F.try_element_at("sold", m), F.lit(0.0))))

    def smoothed(alpha: float) -> Column:
        start = F.struct(F.get("series", F.lit(0)).alias("level"), F.lit(0.0).alias("squared"), F.lit(0.0).alias("missed"))

        def fold(s: Column, quantity: Column) -> Column:
            error = quantity - s["level"]
            return F.struct(
                (alpha * quantity + (1 - alpha) * s["level"]).alias("level"), (s["squared"] + error * error).alias("squared"),
                (s["missed"] + F.abs(error)).alias("missed"))

        done = F.aggregate(F.slice("series", 2, F.size("series")), start, fold)
        return F.struct(F.lit(alpha).alias("alpha"), done.alias("end"))

    tried = series.withColumn("tried", F.array(*map(smoothed, _ALPHAS)))
    lowest = F.array_min(F.transform("tried", lambda t: t["end"]["squared"]))
    best = tried.withColumn("lowest", lowest).withColumn(
        "best", F.get(F.filter("tried", lambda t: t["end"]["squared"] <= F.col("lowest") * 1.000001 + 0.000001), F.lit(0)))
    n = F.size("series")
    return best.select(
        "product_id", n.alias("n_months"), "best.alpha", F.col("best.end.level").alias("forecast"),
        F.when(n > 1, F.col("best.end.missed") / (n - 1)).alias("mean_error"),
    )


def suspect_quantities(fact: DataFrame, spread: float = 3.0, tolerance: float = 0.001) -> DataFrame:
    """Fact rows whose quantity lies more than ``spread`` quartile ranges outside the product's quartiles.

    Equal quantities of a product are counted before its exact quartiles are
    taken, so a best seller is no larger than its different quantities.
    """
    counts = fact.groupBy("product_id", "quantity").agg(F.count("*").alias("n"))
    quartiles = counts.groupBy("product_id").agg(F.percentile("quantity", [0.25, 0.5, 0.75], F.col("n")).alias("q"))
    q1, q3 = F.col("q")[0], F.col("q")[2]
    bounds = quartiles.select(
        "product_id", F.col("q")[1].alias("median"), (q1 - spread * (q3 - q1)).alias("low"), (q3 + spread * (q3 - q1)).alias("high"))
    outside = (F.col("quantity") < F.col("low") - tolerance) | (F.col("quantity") > F.col("high") + tolerance)
    return fact.join(bounds, "product_id").where(outside).select(
        "item_key", "product_id", "quantity", "sale_price", "median", "low", "high")


def match_returns(fact: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Which earlier sales of a customer and product each return takes back, oldest first.

    Sold units lie on a line in order of sale, and so do the units that returns
    take. Each return begins where the one before ended and reaches no further
    than what was sold by its day; sales and returns that overlap on the line
    belong together. The line is walked once, so nothing is paired within a
    customer's rows. Units that no sale covers get a row without a sale.
    """
    units = F.col("quantity").cast("decimal(24,3)")
    is_return = F.col("nature").isin(list(rules.return_natures))
    rows = fact.where(F.col("nature").isin(list(rules.natures))).select(
        "customer_id", "product_id", "issue_date", "item_key", is_return.alias("is_return"), units.alias("units")).where("units > 0")
    group = Window.partitionBy("customer_id", "product_id")
    in_turn = group.orderBy("issue_date", "is_return", "item_key")
    so_far = in_turn.rowsBetween(Window.unboundedPreceding, 0)
    returned = F.when(F.col("is_return"), F.col("units")).otherwise(0)
    summed = rows.withColumns({
        "sold": F.sum(F.when(F.col("is_return"), 0).otherwise(F.col("units"))).over(so_far), "back": F.sum(returned).over(so_far)})
    # Units taken so far: all returned ones, less the most that were ever missing.
    room = F.min(F.when(F.col("is_return"), F.col("sold") - F.col("back"))).over(so_far)
    taken = summed.withColumn("taken", F.col("back") + F.least(F.lit(0), F.coalesce(room, F.lit(0))))
    taken = taken.withColumn("before", F.coalesce(F.lag("taken").over(in_turn), F.lit(0)))
    placed = taken.withColumns({
        "start": F.when(F.col("is_return"), F.col("before")).otherwise(F.col("sold") - F.col("units")),
        "end": F.when(F.col("is_return"), F.col("taken")).otherwise(F.col("sold")),
    })

    item = F.struct("item_key", "issue_date", "end")
    starts = placed.where("end > start").groupBy("customer_id", "product_id", "start").agg(
        F.max(F.when(F.col("is_return"), item)).alias("return"), F.max(F.when(~F.col("is_return"), item)).alias("sale"))
    along = group.orderBy("start")
    pieces = starts.select(
        "customer_id", "product_id", "start", F.lead("start").over(along).alias("next"),
        *[F.last(side, ignorenulls=True).over(along).alias(side) for side in ("return", "sale")],
    ).withColumn("end", F.least("next", "return.end", "sale.end"))
    matched = pieces.where("end > start AND return IS NOT NULL AND sale IS NOT NULL").select(
        F.col("return.item_key").alias("return_key"), F.col("sale.item_key").alias("sale_key"), "customer_id", "product_id",
        (F.col("end") - F.col("start")).cast("double").alias("quantity"), F.datediff("return.issue_date", "sale.issue_date").alias("days"))
    missing = F.col("units") - (F.col("end") - F.col("start"))
    uncovered = placed.where(F.col("is_return") & (missing > 0)).select(
        F.col("item_key").alias("return_key"), F.lit(None).cast("string").alias("sale_key"), "customer_id", "product_id",
        missing.cast("double").alias("quantity"), F.lit(None).cast("int").alias("days"))
    return matched.unionByName(uncovered)
