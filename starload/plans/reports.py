"""Business reports over the warehouse tables.

Every report takes warehouse DataFrames (the item fact, the header fact and
dimensions), so it runs the same over a freshly built plan or over stored
tables. Aggregations are plain ``groupBy`` plans with map-side partial
aggregation; rankings use windows over already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions import month_start
from starload.rules import DEFAULT_RULES, LoadRules
from starload.session import checkpoint_folder


def _sales(fact: DataFrame, rules: LoadRules) -> DataFrame:
    return fact.where(F.col("nature").isin(list(rules.sale_natures)))


def _returns(fact: DataFrame, rules: LoadRules) -> DataFrame:
    return fact.where(F.col("nature").isin(list(rules.return_natures)))


def sales_by_month_branch(fact: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Lines, quantity, weight and revenue per month, branch and kind
    (``sale`` or ``return``); returns keep their positive signs."""
    kind = F.when(F.col("nature").isin(list(rules.return_natures)), F.lit("return")).otherwise(F.lit("sale"))
    return fact.groupBy(
        month_start("issue_date").alias("month"), "branch_id", kind.alias("kind")
    ).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("gross_weight").alias("gross_weight"),
        F.sum("sale_price").alias("revenue"),
    )


def top_products_by_revenue(
    fact: DataFrame, products: DataFrame, top: int = 10, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """The ``top`` products by sales revenue in each issue year."""
    per_product = _sales(fact, rules).groupBy(F.year("issue_date").alias("year"), "product_id").agg(
        F.sum("sale_price").alias("revenue"), F.sum("quantity").alias("quantity")
    )
    w = Window.partitionBy("year").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    named = ranked.join(products.select("product_id", "product_desc"), "product_id", "left")
    return named.select("year", "rank", "product_id", "product_desc", "revenue", "quantity")


def sales_by_activity(
    fact: DataFrame, customers: DataFrame, activities: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Sales revenue per customer line of business (customer -> activity).

    Lines are summed per customer first, so a customer with very many lines is
    one row in the joins.
    """
    per_customer = _sales(fact, rules).groupBy("customer_id").agg(
        F.count("*").alias("n_lines"), F.sum("sale_price").alias("revenue")
    )
    with_activity = per_customer.join(customers.select("customer_id", "activity_id"), "customer_id", "left")
    described = with_activity.join(activities.select("activity_id", "activity_desc"), "activity_id", "left")
    return described.groupBy("activity_id", "activity_desc").agg(
        F.count("customer_id").alias("n_customers"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("revenue").alias("revenue"),
    )


def salesrep_monthly_ranking(fact: DataFrame, salesreps: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Sales reps ranked by monthly revenue (competition ranking)."""
    monthly = _sales(fact, rules).groupBy(month_start("issue_date").alias("month"), "salesrep_id").agg(
        F.sum("sale_price").alias("revenue"),
        F.count_distinct("branch_id", "order_no").alias("n_orders"),
    )
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc())
    ranked = monthly.withColumn("rank", F.rank().over(w))
    named = ranked.join(salesreps.select("salesrep_id", "salesrep_name"), "salesrep_id", "left")
    return named.select("month", "salesrep_id", "salesrep_name", "revenue", "n_orders", "rank")


def return_rate_by_product(fact: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Returned against sold quantity per product."""
    is_sale = F.col("nature").isin(list(rules.sale_natures))
    is_return = F.col("nature").isin(list(rules.return_natures))
    agg = fact.groupBy("product_id").agg(
        F.sum(F.when(is_sale, F.col("quantity")).otherwise(F.lit(0.0))).alias("sold"),
        F.sum(F.when(is_return, F.col("quantity")).otherwise(F.lit(0.0))).alias("returned"),
        F.count_if(is_return).alias("n_return_lines"),
    )
    rate = F.when(F.col("sold") == 0, F.lit(None).cast("double")).otherwise(
        F.try_divide(F.col("returned"), F.col("sold"))
    )
    return agg.select("product_id", "sold", "returned", rate.alias("rate"), "n_return_lines")


def reasons_by_month(fact: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Return lines and returned quantity per month and reason."""
    return _returns(fact, rules).groupBy(month_start("issue_date").alias("month"), "reason_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("quantity")
    )


def delivery_lead_time(orders: DataFrame) -> DataFrame:
    """Mean and largest days from issue to delivery per branch and year."""
    days = F.datediff("delivery_date", "issue_date")
    return orders.groupBy("branch_id", F.year("issue_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.avg(days).cast("double").alias("avg_days"),
        F.max(days).cast("int").alias("max_days"),
    )


def customer_order_span(orders: DataFrame) -> DataFrame:
    """First and last invoiced order, order count and value per customer."""
    return orders.groupBy("customer_id").agg(
        F.min("issue_date").alias("first_issue"),
        F.max("issue_date").alias("last_issue"),
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("order_value").alias("total_value"),
    )


def inactive_product_sales(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Fact lines of products flagged inactive in the product dimension."""
    inactive = products.where(~F.col("is_active")).select("product_id")
    return fact.join(inactive, "product_id", "left_semi").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("sale_price").alias("revenue"),
        F.max("issue_date").alias("last_issue"),
    )


def count_by_year(fact: DataFrame) -> DataFrame:
    """Item fact rows per issue year."""
    return fact.groupBy(F.year("issue_date").alias("year")).agg(F.count(F.lit(1)).alias("n"))


def audit_reason_usage(fact: DataFrame, reasons: DataFrame) -> DataFrame:
    """How often each return reason (the fallback included) is used."""
    used = fact.groupBy("reason_id").agg(F.count(F.lit(1)).alias("n"))
    return used.join(reasons.select("reason_id", "reason_desc"), "reason_id", "left").select(
        "reason_id", "reason_desc", "n"
    )


def approx_customers_by_month(
    fact: DataFrame, rules: LoadRules = DEFAULT_RULES, relative_error: float = 0.01
) -> DataFrame:
    """Estimated distinct buying customers per month (HyperLogLog++, one
    pass, fixed memory per group) with the exact line count."""
    return _sales(fact, rules).groupBy(month_start("issue_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd=relative_error).alias("n_customers"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def approx_price_quantiles(
    fact: DataFrame, catalogue: DataFrame, rules: LoadRules = DEFAULT_RULES, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile of line sale price per product
    group, from mergeable quantile sketches (error about 1/accuracy of rank)."""
    groups = catalogue.select("product_id", "group_id")
    sales = _sales(fact, rules).select("product_id", "sale_price").join(groups, "product_id", "left")
    agg = sales.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.percentile_approx("sale_price", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("group_id", "n_lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def order_status_flow(orders: DataFrame, log: DataFrame) -> DataFrame:
    """Moves between workflow statuses per branch, with the hours they took.

    ``log`` holds earlier statuses, ``orders`` the present one. Repeated events
    are neighbours once sorted, so one shuffle by order serves both to drop them
    and to pair each event with the one before.
    """
    event = ["branch_id", "series", "order_no", "status", "changed_at"]
    events = orders.select(*event).unionByName(log.select(*event))
    in_time = Window.partitionBy("branch_id", "series", "order_no").orderBy("changed_at", "status")
    now = F.struct("status", "changed_at")
    moves = events.withColumn("_now", now).withColumn("_before", F.lag("_now").over(in_time)).where(
        F.col("_before").isNotNull() & (F.col("_now") != F.col("_before"))
    )
    hours = (F.unix_micros("changed_at") - F.unix_micros("_before.changed_at")) / F.lit(3.6e9)
    return moves.groupBy("branch_id", F.col("_before.status").alias("from_status"), F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("n_moves"), F.avg(hours).alias("avg_hours"), F.max(hours).alias("max_hours")
    )


def products_bought_together(fact: DataFrame, min_orders: int = 2, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Pairs of products sold together in at least ``min_orders`` orders, with
    confidence in both directions and lift.

    The fact has one row per order and product. Its sales are gathered into one
    row per order, which is stored once and then read for the pairs and for the
    totals; an order's pairs are formed within its row and counted before they are shuffled.
    """
    checkpoint_folder(fact.sparkSession)
    order = F.substring("item_key", 1, sum(rules.order_key_widths))
    baskets = _sales(fact, rules).groupBy(order.alias("order_key")).agg(
        F.sort_array(F.collect_set("product_id")).alias("products")
    ).checkpoint()
    n_baskets = baskets.count()
    per_product = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    firsts = baskets.select("products", F.posexplode("products").alias("_at", "product_a"))
    later = F.slice("products", F.col("_at") + 2, F.size("products"))
    pairs = firsts.select("product_a", F.explode(later).alias("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders")).where(F.col("n_orders") >= min_orders)
    for side in ("a", "b"):
        totals = per_product.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}"))
        counted = counted.join(totals, f"product_{side}")
    return counted.select(
        "product_a",
        "product_b",
        "n_orders",
        "orders_a",
        "orders_b",
        (F.col("n_orders") / F.col("orders_a")).alias("confidence_ab"),
        (F.col("n_orders") / F.col("orders_b")).alias("confidence_ba"),
        (F.col("n_orders") * F.lit(float(n_baskets)) / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )
