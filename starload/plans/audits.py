"""Audits of the ERP extract and of the load itself.

Each audit returns the offending rows (or a per-table summary) as a
DataFrame; none collects data to the driver. Lines are aggregated to their
keys before they meet another table, so the joins carry one row per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions import item_key, zero_if_missing
from starload.operators import quarantine
from starload.operators.merge import detect_changes as label_changes
from starload.plans import facts
from starload.plans.dimensions import Dimensions
from starload.plans.warehouse import Warehouse
from starload.rules import DEFAULT_RULES, LoadRules
from starload.sources import ErpSource

ORDER_KEY = ["branch_id", "series", "order_no"]
ITEM_PARTS = ["branch_id", "series", "order_no", "product_id"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def audit_orphan_items(src: ErpSource) -> DataFrame:
    """Order-line keys with no order header; a null key part never matches."""
    per_key = src.erp_order_item.groupBy(*ORDER_KEY).agg(F.count(F.lit(1)).alias("n_lines"))
    headers = src.erp_order.select(*ORDER_KEY).distinct()
    return per_key.join(headers, ORDER_KEY, "left_anti")


def audit_source_counts(src: ErpSource, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Invoiced source orders per issue year, repeated rows counted."""
    return (
        src.erp_order.where(F.col("status") == rules.invoiced_status)
        .groupBy(F.year("issue_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("total_source"))
    )


def audit_reconcile_years(src: ErpSource, orders: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Invoiced source orders against header-fact rows per year."""
    source = audit_source_counts(src, rules)
    stored = orders.groupBy(F.year("issue_date").alias("year")).agg(F.count(F.lit(1)).alias("total_warehouse"))
    both = source.join(stored, "year", "full_outer")
    return both.select(
        "year",
        F.coalesce("total_source", F.lit(0)).cast("bigint").alias("total_source"),
        F.coalesce("total_warehouse", F.lit(0)).cast("bigint").alias("total_warehouse"),
    ).withColumn("difference", F.col("total_source") - F.col("total_warehouse"))


# Foreign keys of the source: (child table, column, parent table, column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("erp_order", "branch_id", "erp_branch", "branch_id"),
    ("erp_order", "customer_id", "erp_person", "customer_id"),
    ("erp_order", "salesrep_id", "erp_staff", "salesrep_id"),
    ("erp_person", "activity_id", "erp_activity", "activity_id"),
    ("erp_order_item", "branch_id", "erp_branch", "branch_id"),
    ("erp_order_item", "product_id", "erp_product", "product_id"),
    ("erp_return", "reason_id", "erp_return_reason", "reason_id"),
)


def check_foreign_keys(src: ErpSource, relations=FOREIGN_KEYS) -> DataFrame:
    """Missing parent values per relation; a null child value passes."""
    frames = []
    for child, column, parent, parent_column in relations:
        counts = (
            src.table(child).where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("missing_value"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
        )
        parents = src.table(parent).select(F.col(parent_column).alias("missing_value")).distinct()
        missing = counts.join(parents, "missing_value", "left_anti")
        frames.append(
            missing.select(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.col("missing_value").cast("bigint").alias("missing_value"),
                "n_rows",
            )
        )
    return _union(frames)


# References between warehouse tables; parents name the column alike.
REFERENCES: tuple[tuple[str, str, str], ...] = (
    ("dim_customer", "activity_id", "dim_activity"),
    ("fact_order", "branch_id", "dim_branch"),
    ("fact_order", "customer_id", "dim_customer"),
    ("fact_order", "salesrep_id", "dim_salesrep"),
    ("fact_sales_item", "branch_id", "dim_branch"),
    ("fact_sales_item", "customer_id", "dim_customer"),
    ("fact_sales_item", "salesrep_id", "dim_salesrep"),
    ("fact_sales_item", "product_id", "dim_product"),
    ("fact_sales_item", "reason_id", "dim_return_reason"),
    ("fact_sales_item", "order_key", "fact_order"),
)


def stored_references(wh: Warehouse, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Rows with a value, and rows whose value the parent lacks, per reference between stored tables.

    Each reference reads one column of the child and reduces it to its distinct
    values before it meets the parent, so a frequent value costs one row.
    """
    order_key = F.substring("item_key", 1, sum(rules.order_key_widths))
    frames = []
    for child, column, parent in REFERENCES:
        value = order_key if (child, column) == ("fact_sales_item", "order_key") else F.col(column)
        used = wh.read(child).groupBy(value.alias("value")).agg(F.count("*").alias("n")).where("value IS NOT NULL")
        known = wh.read(parent).select(F.col(column).alias("value"), F.lit(True).alias("known"))
        frames.append(
            used.join(known, "value", "left").agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
                F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0)).alias("n_missing"),
            ).select(
                F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), F.lit(parent).alias("parent_table"),
                "n_rows", "n_missing",
            )
        )
    return _union(frames)


# Natural keys of the source tables.
PRIMARY_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("erp_branch", ("branch_id",)),
    ("erp_activity", ("activity_id",)),
    ("erp_return_reason", ("reason_id",)),
    ("erp_person", ("customer_id",)),
    ("erp_staff", ("salesrep_id",)),
    ("erp_product", ("product_id",)),
    ("erp_order", ("branch_id", "series", "order_no")),
)


def _key_text(key) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key])


def check_primary_keys(src: ErpSource, keys=PRIMARY_KEYS) -> DataFrame:
    """Key values held by two or more rows, with the number of distinct rows.

    Repeated keys are found on the key columns alone; only their rows are then
    compared as a whole (nulls and NaN count as equal).
    """
    frames = []
    for table, key in keys:
        df = src.table(table)
        repeated = df.groupBy(*key).agg(F.count("*").alias("n_rows")).where("n_rows > 1")
        repeated = repeated.select("n_rows", *[F.col(k).alias(f"_{k}") for k in key])
        same_key = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key])
        rows = df.join(repeated, same_key).select(*df.columns, "n_rows").distinct()
        per_key = rows.groupBy(*key, "n_rows").agg(F.count("*").alias("n_distinct"))
        frames.append(
            per_key.select(
                F.lit(table).alias("table_name"),
                _key_text(key).alias("key_value"),
                F.col("n_rows").cast("bigint").alias("n_rows"),
                F.col("n_distinct").cast("bigint").alias("n_distinct"),
            )
        )
    return _union(frames)


# Source columns that feed required warehouse columns.
REQUIRED_COLUMNS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("erp_order", ("branch_id", "series", "order_no", "customer_id", "salesrep_id", "nature", "status",
                   "issue_date", "delivery_date", "gross_weight", "order_value")),
    ("erp_order_item", ("branch_id", "series", "order_no", "product_id", "quantity", "gross_weight", "sale_price")),
    ("erp_person", ("customer_id", "legal_name")),
    ("erp_product", ("product_id", "product_desc")),
    ("erp_staff", ("salesrep_id", "salesrep_name")),
)


def check_not_null(src: ErpSource, columns=REQUIRED_COLUMNS) -> DataFrame:
    """Null count of every checked column, zero counts included; one scan per table."""
    frames = []
    for table, cols in columns:
        counts = src.table(table).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
        long = counts.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, null_rows)")
        frames.append(
            long.select(F.lit(table).alias("table_name"), "column_name", F.col("null_rows").cast("bigint"))
        )
    return _union(frames)


# Length limits in characters; integer key parts are measured as decimal text.
LENGTH_LIMITS: tuple[tuple[str, tuple[tuple[str, int], ...]], ...] = (
    ("erp_person", (("legal_name", 200), ("trade_name", 200))),
    ("erp_activity", (("activity_desc", 200),)),
    ("erp_staff", (("salesrep_name", 200),)),
    ("erp_return_reason", (("reason_desc", 200),)),
    ("erp_product", (("product_desc", 250),)),
    ("erp_order", (("nature", 3), ("series", 3), ("branch_id", 2), ("order_no", 10))),
    ("erp_order_item", (("product_id", 11),)),
)


def check_lengths(src: ErpSource, limits=LENGTH_LIMITS) -> DataFrame:
    """Distinct values longer than their warehouse column; one scan per table."""
    frames = []
    for table, cols in limits:
        cells = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(c).cast("string").alias("value"),
                        F.lit(n).alias("limit"),
                    )
                    for c, n in cols
                ]
            )
        ).alias("cell")
        exploded = src.table(table).select(cells).select("cell.*")
        offending = exploded.where(F.length("value") > F.col("limit"))
        frames.append(
            offending.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(table).alias("table_name"),
                "column_name",
                "value",
                F.length("value").cast("int").alias("length"),
                "n_rows",
            )
        )
    return _union(frames)


def item_keys(src: ErpSource, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Every order line with its composite item key, repeats kept."""
    return src.erp_order_item.select(*ITEM_PARTS, item_key(rules).alias("item_key"))


#: Order lines that one task compares for collisions.
_LINES_PER_TASK = 500_000


def key_collisions(src: ErpSource, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Item keys produced by two or more distinct source tuples.

    Nearly every line has a tuple of its own, so removing repeats before the
    lines are dealt out would only hold whole files in memory. They are dealt
    out by item key first, to a number of tasks that grows with the lines.
    """
    lines = src.erp_order_item
    complete = lines.where(
        F.col("branch_id").isNotNull() & F.col("series").isNotNull()
        & F.col("order_no").isNotNull() & F.col("product_id").isNotNull()
    )
    keyed = complete.select(item_key(rules).alias("item_key"), *ITEM_PARTS)
    tuples = keyed.repartition(lines.count() // _LINES_PER_TASK + 1, "item_key").distinct()
    return tuples.groupBy("item_key").agg(F.count(F.lit(1)).alias("n_sources")).where(F.col("n_sources") > 1)


def orphan_returns(src: ErpSource, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Return tuples whose item key is null or matches no order line."""
    per_tuple = src.erp_return.groupBy(*ITEM_PARTS).agg(F.count(F.lit(1)).alias("n_rows"))
    keyed = per_tuple.withColumn("item_key", item_key(rules))
    sold = src.erp_order_item.select(item_key(rules).alias("item_key")).where(F.col("item_key").isNotNull())
    # Equality never holds for a null key, so the anti join keeps it.
    return keyed.join(sold.distinct(), "item_key", "left_anti").select(*ITEM_PARTS, "n_rows")


def return_fanout(src: ErpSource, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Item keys matched by two or more return records."""
    keyed = src.erp_return.withColumn("item_key", item_key(rules)).where(F.col("item_key").isNotNull())
    return keyed.groupBy("item_key").agg(
        F.count(F.lit(1)).alias("n_returns"), F.count_distinct("reason_id").alias("n_reasons")
    ).where(F.col("n_returns") >= 2)


DUPLICATE_TABLES: tuple[str, ...] = (
    "erp_branch", "erp_activity", "erp_return_reason", "erp_person", "erp_staff", "erp_product",
    "erp_order", "erp_order_item", "erp_return", "dw_customer_prior",
)


def duplicate_source_rows(src: ErpSource, tables=DUPLICATE_TABLES) -> DataFrame:
    """Rows and distinct rows per table (nulls and NaN group as equal)."""
    frames = []
    for table in tables:
        df = src.table(table)
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        summary = per_row.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
        )
        frames.append(
            summary.select(
                F.lit(table).alias("table_name"),
                "n_rows",
                "n_distinct",
                (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"),
            )
        )
    return _union(frames)


def detect_changes(customers: DataFrame, stored: DataFrame) -> DataFrame:
    """Customer keys labelled insert, update, unchanged or retained."""
    compare = ["legal_name", "trade_name", "activity_id", "is_active"]
    return label_changes(customers, stored, ["customer_id"], compare)


def dropped_lines_report(src: ErpSource, dims: Dimensions, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Order lines counted at the first load stage that removes them.

    Headers are reduced to one row of flags per order key, telling how far its
    best header gets, so the lines are read and joined once. Of the lines that
    pass every rule, one per item key is loaded and the others collapse into it.
    """
    headers = src.erp_order
    for parent, key in ((dims.branch, "branch_id"), (dims.customer, "customer_id"), (dims.salesrep, "salesrep_id")):
        headers = quarantine.with_presence(headers, parent, key, f"_known_{key}")
    status = F.coalesce(F.col("status") == rules.invoiced_status, F.lit(False))
    year = status & F.coalesce(F.col("issue_date") >= F.lit(rules.min_issue_date), F.lit(False))
    nature = year & F.coalesce(F.col("nature").isin(list(rules.natures)), F.lit(False))
    whole = F.col("_known_branch_id") & F.col("_known_customer_id") & F.col("_known_salesrep_id") & F.col("delivery_date").isNotNull()
    reached = headers.groupBy(*ORDER_KEY).agg(
        F.max(status).alias("_status"), F.max(year).alias("_year"), F.max(nature).alias("_nature"), F.max(nature & whole).alias("_whole")
    )
    lines = src.erp_order_item.select(*ITEM_PARTS).join(reached, ORDER_KEY, "left")
    lines = quarantine.with_presence(lines, dims.product, "product_id", "_known_product")
    stage = (
        F.when(F.col("_status").isNull(), "no_header")
        .when(~F.col("_status"), "status")
        .when(~F.col("_year"), "year")
        .when(~F.col("_nature"), "nature")
        .when(~F.col("_known_product"), "product")
        .when(~F.col("_whole"), "quarantined")
        .otherwise("loaded")
    )
    staged = lines.select(stage.alias("stage"), item_key(rules).alias("item_key"))
    per_key = staged.groupBy("stage", F.when(F.col("stage") == "loaded", F.col("item_key")).alias("item_key")).agg(F.count("*").alias("n"))
    totals = per_key.groupBy("stage").agg(F.sum("n").alias("n_lines"), F.count("item_key").alias("n_keys"))
    loaded = F.col("stage") == "loaded"
    parts = F.array(
        F.struct("stage", F.when(loaded, F.col("n_keys")).otherwise(F.col("n_lines")).alias("n_lines")),
        F.struct(F.lit("collapsed").alias("stage"), F.when(loaded, F.col("n_lines") - F.col("n_keys")).otherwise(0).alias("n_lines")),
    )
    return totals.select(F.inline(parts)).where("n_lines > 0")


def unknown_product_lines(src: ErpSource, products: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """In-scope lines dropped because their product is not in the dimension."""
    scoped = facts.scoped_lines(src.erp_order_item, src.erp_order, rules).select("product_id")
    unknown = scoped.join(products.select("product_id"), "product_id", "left_anti")
    per_product = unknown.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_lines"))
    catalogue = src.erp_product.select("product_id").distinct()
    flagged = quarantine.with_presence(per_product, catalogue, "product_id", "in_catalogue")
    return flagged.select("product_id", "in_catalogue", "n_lines")


# Known codes of the ERP: every order nature and every document series.
KNOWN_NATURES: tuple[str, ...] = ("VE", "VTE", "VIN", "VTI", "DEV", "DTR", "DV", "BON", "TRF", "REM")
KNOWN_SERIES: tuple[str, ...] = ("1", "A2", "2", "U")


def untidy_codes(src: ErpSource) -> DataFrame:
    """Codes that equal a known code only after trimming and upper-casing."""
    frames = []
    orders = src.erp_order
    for column, known in (("nature", KNOWN_NATURES), ("series", KNOWN_SERIES)):
        counts = orders.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
            F.count(F.lit(1)).alias("n_rows")
        )
        canonical = F.upper(F.trim(F.col("value")))
        untidy = counts.where(~F.col("value").isin(list(known)) & canonical.isin(list(known)))
        frames.append(untidy.select(F.lit(column).alias("column_name"), "value", canonical.alias("canonical"), "n_rows"))
    return _union(frames)


def late_orders(src: ErpSource, max_lag_days: int = 60, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Invoiced orders changed more than ``max_lag_days`` after issue (UTC)."""
    day = 86_400_000_000  # microseconds
    issued, changed = F.unix_date("issue_date").cast("bigint") * day, F.unix_micros("changed_at")
    lag_days = F.floor((changed - issued) / day).cast("int")
    late = src.erp_order.where((F.col("status") == rules.invoiced_status) & (changed - issued > max_lag_days * day))
    return late.select(*ORDER_KEY, "issue_date", "changed_at").distinct().withColumn("lag_days", lag_days)


def delivery_anomalies(src: ErpSource) -> DataFrame:
    """Orders with no delivery date or one before the issue date."""
    problem = (
        F.when(F.col("delivery_date").isNull(), F.lit("missing"))
        .when(F.col("delivery_date") < F.col("issue_date"), F.lit("before_issue"))
    )
    rows = src.erp_order.select(*ORDER_KEY, "issue_date", "delivery_date").distinct()
    return rows.withColumn("problem", problem).where(F.col("problem").isNotNull())


def measure_anomalies(src: ErpSource, products: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """In-scope lines per measure with null, NaN, negative or zero values."""
    scoped = facts.scoped_lines(src.erp_order_item, src.erp_order, rules).join(
        products.select("product_id"), "product_id", "left_semi"
    )
    kinds = {
        "null": lambda c: c.isNull(),
        "nan": lambda c: F.isnan(c),
        "negative": lambda c: ~F.isnan(c) & (c < 0),
        "zero": lambda c: ~F.isnan(c) & (c == 0),
    }
    aggs, names = [], []
    for m in facts.MEASURES:
        for kind, test in kinds.items():
            alias = f"{m}__{kind}"
            aggs.append(F.count_if(F.coalesce(test(F.col(m)), F.lit(False))).alias(alias))
            names.append((m, kind, alias))
    counts = scoped.agg(*aggs)
    pairs = ", ".join(f"'{m}', '{k}', `{a}`" for m, k, a in names)
    long = counts.selectExpr(f"stack({len(names)}, {pairs}) AS (measure, kind, n_lines)")
    return long.select("measure", "kind", F.col("n_lines").cast("bigint")).where(F.col("n_lines") > 0)


def order_item_totals(src: ErpSource, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Header gross weight against the summed weight of the order's lines.

    Lines are summed per order key before the join, so each header meets one
    pre-aggregated row however many lines the order has.
    """
    complete = F.col("branch_id").isNotNull() & F.col("series").isNotNull() & F.col("order_no").isNotNull()
    headers = src.erp_order.where((F.col("status") == rules.invoiced_status) & complete)
    header_weight = headers.groupBy(*ORDER_KEY).agg(
        F.max(F.coalesce(F.col("gross_weight"), F.lit(0.0))).alias("header_weight")
    )
    lines = src.erp_order_item.groupBy(*ORDER_KEY).agg(
        F.sum(zero_if_missing("gross_weight")).alias("line_weight"), F.count(F.lit(1)).alias("n_lines")
    )
    joined = header_weight.join(lines, ORDER_KEY, "left")
    return joined.select(
        *ORDER_KEY,
        "header_weight",
        F.coalesce("line_weight", F.lit(0.0)).alias("line_weight"),
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
    ).withColumn("difference", F.col("header_weight") - F.col("line_weight"))
