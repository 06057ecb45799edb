"""Builders of the six warehouse dimensions from the ERP master data.

Each builder prepares the source rows (blank fill, active flag), sets aside
rows that break a warehouse constraint, and returns one row per key. Identical
source rows collapse; two different rows for one key fail the job, except for
return reasons, where the rule picks a winner.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions import active_flag, blank_if_null
from starload.operators import quarantine
from starload.operators.dedup import collapse_or_fail, keep_first
from starload.rules import DEFAULT_RULES, LoadRules
from starload.schema import WAREHOUSE
from starload.sources import ErpSource


@dataclass
class Built:
    """Rows to load and rows set aside (with column ``rule``)."""

    rows: DataFrame
    quarantine: DataFrame


def _too_long(column: str, table: str) -> tuple[str, F.Column]:
    limit = WAREHOUSE[table].max_lengths[column]
    return f"{column}_too_long", F.length(column) > limit


def dim_branch(src: ErpSource) -> Built:
    """Each distinct branch code once; the branch name is not carried."""
    prepared = src.erp_branch.select("branch_id")
    rows, bad = quarantine.split(prepared, [("null_key", F.col("branch_id").isNull())])
    return Built(rows.distinct(), bad)


def _activities(src: ErpSource) -> tuple[DataFrame, DataFrame]:
    prepared = src.erp_activity.select("activity_id", blank_if_null("activity_desc").alias("activity_desc"))
    rows, bad = quarantine.split(
        prepared,
        [("null_key", F.col("activity_id").isNull()), _too_long("activity_desc", "dim_activity")],
    )
    return rows.join(bad.select("activity_id"), "activity_id", "left_anti"), bad


def dim_activity(src: ErpSource) -> Built:
    """Activities with null descriptions blanked; an id with an over-length
    description is not loaded at all."""
    rows, bad = _activities(src)
    return Built(collapse_or_fail(rows, ["activity_id"], "dim_activity"), bad)


def known_activities(src: ErpSource) -> DataFrame:
    """The ids that the activity dimension takes.

    An id with two descriptions is known: it fails the dimension that has to
    choose one, not the loads that only refer to the activity.
    """
    return _activities(src)[0].select("activity_id").distinct()


def filled_customers(persons: DataFrame, *kept: str) -> DataFrame:
    """ERP persons in the dimension's shape: names blanked, flag defaulted.
    Columns in ``kept`` stay as they are."""
    return persons.select(
        *kept,
        "customer_id",
        blank_if_null("legal_name").alias("legal_name"),
        blank_if_null("trade_name").alias("trade_name"),
        "activity_id",
        active_flag("is_active").alias("is_active"),
    )


def dim_customer(src: ErpSource, activities: DataFrame) -> Built:
    """Customers; over-length names and unknown activities are set aside.

    ``activities`` is the activity dimension the customers must reference; a
    null activity is valid.
    """
    rows, bad = split_customers(filled_customers(src.erp_person), activities)
    return Built(collapse_or_fail(rows, ["customer_id"], "dim_customer"), bad)


def split_customers(filled: DataFrame, activities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customers that the dimension can take, and those set aside with the rule they break."""
    prepared = quarantine.with_presence(filled, activities, "activity_id", "_known_activity")
    rows, bad = quarantine.split(
        prepared,
        [
            ("null_key", F.col("customer_id").isNull()),
            _too_long("legal_name", "dim_customer"),
            _too_long("trade_name", "dim_customer"),
            ("unknown_activity", F.col("activity_id").isNotNull() & ~F.col("_known_activity")),
        ],
    )
    return rows.drop("_known_activity"), bad.drop("_known_activity")


def dim_salesrep(src: ErpSource) -> Built:
    """All staff, whether or not they ever sold."""
    prepared = src.erp_staff.select("salesrep_id", blank_if_null("salesrep_name").alias("salesrep_name"))
    rows, bad = quarantine.split(
        prepared,
        [("null_key", F.col("salesrep_id").isNull()), _too_long("salesrep_name", "dim_salesrep")],
    )
    return Built(collapse_or_fail(rows, ["salesrep_id"], "dim_salesrep"), bad)


def dim_return_reason(src: ErpSource, rules: LoadRules = DEFAULT_RULES) -> Built:
    """Reasons plus the fallback member. A source row beats the fallback for
    the same id; among source rows the smallest description (binary order)
    wins, so repeated keys never fail. Descriptions may have any length."""
    spark: SparkSession = src.spark
    source = src.erp_return_reason.select(
        "reason_id", blank_if_null("reason_desc").alias("reason_desc"), F.lit(0).alias("_priority")
    )
    fallback = spark.range(1).select(
        F.lit(rules.fallback_reason_id).cast("bigint").alias("reason_id"),
        F.lit(rules.fallback_reason_desc).alias("reason_desc"),
        F.lit(1).alias("_priority"),
    )
    rows, bad = quarantine.split(
        source.unionByName(fallback),
        [("null_key", F.col("reason_id").isNull())],
    )
    best = keep_first(rows, ["reason_id"], [F.col("_priority").asc(), F.col("reason_desc").asc()])
    return Built(best.drop("_priority"), bad.drop("_priority"))


def prepare_products(src: ErpSource, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """In-scope products in the dimension's shape. A null group is not the
    core group; inactive products stay."""
    in_scope = (F.col("group_id") == rules.product_group) | F.col("product_id").isin(list(rules.extra_products))
    return src.erp_product.where(in_scope).select(
        "product_id",
        blank_if_null("product_desc").alias("product_desc"),
        active_flag("is_active").alias("is_active"),
    )


def dim_product(src: ErpSource, rules: LoadRules = DEFAULT_RULES) -> Built:
    """In-scope products; over-length descriptions are set aside."""
    rows, bad = quarantine.split(
        prepare_products(src, rules),
        [("null_key", F.col("product_id").isNull()), _too_long("product_desc", "dim_product")],
    )
    return Built(collapse_or_fail(rows, ["product_id"], "dim_product"), bad)


@dataclass
class Dimensions:
    """The six dimension tables a fact load resolves its keys against."""

    branch: DataFrame
    activity: DataFrame
    customer: DataFrame
    salesrep: DataFrame
    reason: DataFrame
    product: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "dim_branch": self.branch,
            "dim_activity": self.activity,
            "dim_customer": self.customer,
            "dim_salesrep": self.salesrep,
            "dim_return_reason": self.reason,
            "dim_product": self.product,
        }


def build_all(src: ErpSource, rules: LoadRules = DEFAULT_RULES) -> dict[str, Built]:
    """All six dimensions as a first load into an empty warehouse builds them."""
    return {
        "dim_branch": dim_branch(src),
        "dim_activity": dim_activity(src),
        "dim_customer": dim_customer(src, known_activities(src)),
        "dim_salesrep": dim_salesrep(src),
        "dim_return_reason": dim_return_reason(src, rules),
        "dim_product": dim_product(src, rules),
    }


def fresh_dimensions(src: ErpSource, rules: LoadRules = DEFAULT_RULES) -> Dimensions:
    """The dimension rows of a first load, as lazy DataFrames (built once per
    source object and rules)."""
    memo_key = ("fresh_dimensions", rules)
    if memo_key not in src.memo:
        src.memo[memo_key] = _fresh_dimensions(src, rules)
    return src.memo[memo_key]


def _fresh_dimensions(src: ErpSource, rules: LoadRules) -> Dimensions:
    built = build_all(src, rules)
    return Dimensions(
        branch=built["dim_branch"].rows,
        activity=built["dim_activity"].rows,
        customer=built["dim_customer"].rows,
        salesrep=built["dim_salesrep"].rows,
        reason=built["dim_return_reason"].rows,
        product=built["dim_product"].rows,
    )


#: The key column of each dimension that facts refer to.
FACT_KEYS = {
    "dim_branch": "branch_id", "dim_customer": "customer_id", "dim_salesrep": "salesrep_id",
    "dim_return_reason": "reason_id", "dim_product": "product_id",
}


def stored_keys(src: ErpSource, folder: str, rules: LoadRules = DEFAULT_RULES) -> Dimensions:
    """The dimensions of a first load with their key columns only, written to
    ``folder`` and read back; activities, which no fact refers to, stay lazy.

    Spark splits the rows of a hot customer or product only in joins whose other
    side is a plain scan, not one that is still aggregated in the same plan.
    """
    fresh = fresh_dimensions(src, rules)
    tables = fresh.as_dict()
    keys = [tables[d].select(F.lit(d).alias("dimension"), F.col(k).alias("id")) for d, k in FACT_KEYS.items()]
    reduce(DataFrame.unionByName, keys).write.partitionBy("dimension").parquet(folder)
    stored = src.spark.read.schema("id bigint, dimension string").parquet(folder)
    read = {d: stored.where(F.col("dimension") == d).select(F.col("id").alias(k)) for d, k in FACT_KEYS.items()}
    return Dimensions(
        read["dim_branch"], fresh.activity, read["dim_customer"], read["dim_salesrep"], read["dim_return_reason"], read["dim_product"],
    )
