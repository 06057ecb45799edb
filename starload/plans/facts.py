"""Builders of the two warehouse facts.

``fact_sales_item`` unifies sales and returns at the grain of one row per item
key (branch, series, order, product). The plan, all lazy and declarative:

1. headers filtered to invoiced, in-period, in-scope natures (pushed into the
   Parquet scan), joined to their lines on the three-part order key;
2. lines kept only for products of the product dimension (semi join);
3. dimension presence flags, then quarantine of lines that would break a
   foreign key or a required column;
4. return reasons pre-aggregated to one row per item key (smallest valid
   reason) before they meet the lines, so returns never fan lines out;
5. one row per item key by a fixed total order.

Steps 4 and 5 are keyed on ``item_key``; doing the dimension joins first lets
the reason join and the de-duplication share one hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions import item_key, order_key, zero_if_missing
from starload.operators import quarantine
from starload.operators.dedup import keep_first
from starload.operators.merge import new_rows
from starload.plans.dimensions import Built, Dimensions
from starload.rules import DEFAULT_RULES, LoadRules
from starload.schema import WAREHOUSE
from starload.sources import ErpSource

ORDER_KEY_PARTS = ["branch_id", "series", "order_no"]
MEASURES = ["quantity", "gross_weight", "sale_price", "subst_value"]
# Measures in the order in which they decide between rows of one item key.
RANKED_MEASURES = ["quantity", "sale_price", "gross_weight", "subst_value"]
FACT_COLUMNS = WAREHOUSE["fact_sales_item"].columns
ORDER_COLUMNS = WAREHOUSE["fact_order"].columns


def scoped_headers(headers: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Invoiced headers issued from the cut-off date with an in-scope nature.

    The date test is a plain range on ``issue_date`` (not ``year() >= y``) so
    it reaches the Parquet reader as a pushed filter. Natures match exactly.
    """
    return headers.where(
        (F.col("status") == rules.invoiced_status)
        & (F.col("issue_date") >= F.lit(rules.min_issue_date))
        & F.col("nature").isin(list(rules.natures))
    )


def scoped_lines(lines: DataFrame, headers: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Order lines joined to their in-scope headers; nulls never match."""
    h = scoped_headers(headers, rules).select(
        *ORDER_KEY_PARTS, "customer_id", "salesrep_id", "nature", "issue_date", "delivery_date", "changed_at"
    )
    return lines.join(h, ORDER_KEY_PARTS, "inner")


def candidate_lines(
    lines: DataFrame, headers: DataFrame, dims: Dimensions, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Scoped lines of known products, with item key and quarantine annotation.

    Every quarantine rule depends on header columns only (a line's branch is
    its header's), so the dimension lookups run on the filtered headers,
    which are far fewer than lines, and the flags travel with the join. Lines
    are narrowed to known products before they meet the headers.
    """
    h = scoped_headers(headers, rules).select(
        *ORDER_KEY_PARTS, "customer_id", "salesrep_id", "nature", "issue_date", "delivery_date", "changed_at"
    )
    h = quarantine.with_presence(h, dims.branch, "branch_id", "_known_branch")
    h = quarantine.with_presence(h, dims.customer, "customer_id", "_known_customer")
    h = quarantine.with_presence(h, dims.salesrep, "salesrep_id", "_known_salesrep")
    known = lines.join(dims.product.select("product_id"), "product_id", "left_semi")
    joined = known.join(h, ORDER_KEY_PARTS, "inner").withColumn("item_key", item_key(rules))
    annotated = quarantine.annotate(
        joined,
        [
            ("unknown_branch", ~F.col("_known_branch")),
            ("unknown_customer", ~F.col("_known_customer")),
            ("unknown_salesrep", ~F.col("_known_salesrep")),
            ("null_delivery_date", F.col("delivery_date").isNull()),
        ],
    )
    return annotated.drop("_known_branch", "_known_customer", "_known_salesrep")


def valid_returns(returns: DataFrame, dims: Dimensions, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Return records with an item key and a reason that the reason dimension has."""
    keyed = returns.withColumn("item_key", item_key(rules)).where(F.col("item_key").isNotNull())
    return keyed.join(dims.reason.select("reason_id"), "reason_id", "left_semi")


def chosen_reason(valid_reason: str, rules: LoadRules = DEFAULT_RULES) -> F.Column:
    """The valid reason of a return, if there is one; the fallback member for all else."""
    fallback = F.lit(rules.fallback_reason_id).cast("bigint")
    is_return = F.col("nature").isin(list(rules.return_natures))
    return F.when(is_return, F.coalesce(valid_reason, fallback)).otherwise(fallback)


def resolve_reason(
    lines: DataFrame, returns: DataFrame, dims: Dimensions, rules: LoadRules = DEFAULT_RULES, by_line: bool = False
) -> DataFrame:
    """Adds ``reason_id``: for returns the smallest valid reason of the item key
    (and line, if ``by_line``), the fallback member otherwise.

    Returns are reduced to one row per key before they meet the lines; this
    combines map-side, so a key with many returns costs one row in the shuffle.
    """
    group = ["item_key", "line_no"] if by_line else ["item_key"]
    reasons = valid_returns(returns, dims, rules).groupBy(*group).agg(F.min("reason_id").alias("_valid_reason"))
    joined = lines.join(reasons, group, "left")
    return joined.withColumn("reason_id", chosen_reason("_valid_reason", rules)).drop("_valid_reason")


def _ranking(reason: str) -> list[tuple[F.Column, bool]]:
    """What decides between rows of one item key, most important first, and
    whether the largest value wins (else the smallest, nulls before values)."""
    ranked = [(F.col("line_no").cast("bigint"), True), (F.col(reason), False), *[(F.col(m), True) for m in RANKED_MEASURES]]
    done = {"item_key", "reason_id", *RANKED_MEASURES}
    return ranked + [(F.col(c), False) for c in FACT_COLUMNS if c not in done]


def fact_row_order() -> list[F.Column]:
    """Total order that picks the one row kept per item key: the last line, the
    smallest reason, the largest measures, then every remaining column."""
    return [c.desc_nulls_last() if largest else c.asc_nulls_first() for c, largest in _ranking("reason_id")]


def fact_row_rank(reason: str = "reason_id") -> F.Column:
    """The same order as one value for ``min_by``: the smallest belongs to the row kept.

    Measures must be filled. ``reason`` names the column that holds the return reason.
    """
    terms = [F.col("line_no").isNull()] + [-c if largest else c for c, largest in _ranking(reason)]
    return F.struct(*[t.alias(f"term_{i}") for i, t in enumerate(terms)])


def one_row_per_item_key(rows: DataFrame) -> DataFrame:
    """Keeps the best row of each item key under :func:`fact_row_order`."""
    return keep_first(rows, ["item_key"], fact_row_order())


def loadable_lines(
    src: ErpSource,
    dims: Dimensions,
    rules: LoadRules = DEFAULT_RULES,
    lines: DataFrame | None = None,
    headers: DataFrame | None = None,
    loaded: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Candidate lines that break no rule, with filled measures, and the
    quarantined lines (one row per line and rule, repeats kept).

    Lines whose item key is in ``loaded`` are dropped as soon as the key exists,
    before reasons are joined and rows ranked.
    """
    lines = src.erp_order_item if lines is None else lines
    headers = src.erp_order if headers is None else headers
    annotated = candidate_lines(lines, headers, dims, rules)
    good = quarantine.passing(annotated)
    if loaded is not None:
        good = new_rows(good, loaded, ["item_key"])
    measured = good.select(
        *[c for c in good.columns if c not in MEASURES], *[zero_if_missing(m).alias(m) for m in MEASURES]
    )
    bad = quarantine.failing(annotated)
    return measured, bad.select("item_key", "branch_id", "series", "order_no", "product_id", "line_no", "rule")


def fact_sales_item(
    src: ErpSource,
    dims: Dimensions,
    rules: LoadRules = DEFAULT_RULES,
    lines: DataFrame | None = None,
    headers: DataFrame | None = None,
    returns: DataFrame | None = None,
    by_line: bool = False,
    loaded: DataFrame | None = None,
) -> Built:
    """The item fact of one load, one row per item key, and its quarantine.

    ``lines``, ``headers`` and ``returns`` default to the whole source tables;
    callers pass filtered versions to replay the source as of an earlier day.
    With ``by_line`` a return counts for a line only if the line numbers agree.
    Item keys in ``loaded`` are left out.
    """
    measured, bad = loadable_lines(src, dims, rules, lines, headers, loaded)
    resolved = resolve_reason(measured, src.erp_return if returns is None else returns, dims, rules, by_line)
    rows = one_row_per_item_key(resolved.select(*FACT_COLUMNS, "line_no"))
    return Built(rows.select(*FACT_COLUMNS), bad.distinct())


def fact_order(src: ErpSource, dims: Dimensions, rules: LoadRules = DEFAULT_RULES) -> Built:
    """Order header fact: one row per invoiced order key, latest change wins."""
    headers = src.erp_order.where(F.col("status") == rules.invoiced_status)
    prepared = headers.select(
        order_key(rules).alias("order_key"),
        "branch_id",
        "series",
        "order_no",
        zero_if_missing("gross_weight").alias("gross_weight"),
        zero_if_missing("order_value").alias("order_value"),
        "customer_id",
        "salesrep_id",
        "issue_date",
        "delivery_date",
        "nature",
        "status",
        "subst_value",
        "changed_at",
    )
    flagged = quarantine.with_presence(prepared, dims.branch, "branch_id", "_known_branch")
    flagged = quarantine.with_presence(flagged, dims.customer, "customer_id", "_known_customer")
    flagged = quarantine.with_presence(flagged, dims.salesrep, "salesrep_id", "_known_salesrep")
    limit = WAREHOUSE["fact_order"].max_lengths["nature"]
    good, bad = quarantine.split(
        flagged,
        [
            ("null_order_key", F.col("order_key").isNull()),
            ("unknown_branch", ~F.col("_known_branch")),
            ("unknown_customer", ~F.col("_known_customer")),
            ("unknown_salesrep", ~F.col("_known_salesrep")),
            ("null_delivery_date", F.col("delivery_date").isNull()),
            ("nature_too_long", F.length("nature") > limit),
        ],
    )
    order = [F.col("changed_at").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in ORDER_COLUMNS if c != "order_key"
    ]
    best = keep_first(good, ["order_key"], order).select(*ORDER_COLUMNS)
    flags = ["_known_branch", "_known_customer", "_known_salesrep"]
    return Built(best, bad.drop(*flags))
