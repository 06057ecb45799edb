"""The customer dimension with history, and facts seen with the customer of their day.

The ERP logs every save of a customer record. A version lasts from the save that
changed the record to the next change or deletion; saves that change nothing, or
that break a warehouse constraint, leave the open version as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.plans.dimensions import Built, filled_customers, split_customers
from starload.sources import ErpSource

ATTRIBUTES = ["legal_name", "trade_name", "activity_id", "is_active"]
# What puts log entries in order, after their time; the attributes as saved.
ENTRY_ORDER = ["log_id", "op", *ATTRIBUTES]
DAY_MICROS = 86_400_000_000


def customer_history(src: ErpSource, activities: DataFrame) -> Built:
    """One row per version of a customer, and the saves set aside with the rule they break.

    All windows share one partitioning and order, so the log is shuffled and
    sorted once.
    """
    log = src.erp_person_log.withColumn("_rank", F.struct(*ENTRY_ORDER))
    saved = F.coalesce(F.col("op") != "D", F.lit(True))
    deletions = log.where(~saved)
    saves, bad = split_customers(filled_customers(log.where(saved), "log_id", "op", "changed_at", "_rank"), activities)

    in_time = Window.partitionBy("customer_id").orderBy("changed_at", "_rank")
    entries = saves.withColumn("_saved", F.struct(*ATTRIBUTES)).select("customer_id", "changed_at", "_rank", "_saved")
    gone = F.lit(None).cast(entries.schema["_saved"].dataType)
    entries = entries.unionByName(deletions.select("customer_id", "changed_at", "_rank", gone.alias("_saved")))
    # Of entries at the same time only the last counts.
    last = entries.withColumn("_next", F.lead("changed_at").over(in_time)).where(~F.col("changed_at").eqNullSafe(F.col("_next")))
    # A deletion has no record, like the time before the first save.
    changes = last.withColumn("_before", F.lag("_saved").over(in_time)).where(~F.col("_saved").eqNullSafe(F.col("_before")))
    bounded = changes.withColumn("valid_to", F.lead("changed_at").over(in_time)).where(F.col("_saved").isNotNull())
    rows = bounded.select(
        "customer_id",
        F.row_number().over(in_time).alias("version"),
        "_saved.*",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )
    return Built(rows, bad.drop("_rank"))


def sales_customer_versions(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Every fact row with the customer version that was open when its issue date ended (UTC).

    Versions of a customer never overlap, so no fact row is repeated; one
    without a fitting version keeps nulls.
    """
    versions = history.select(
        F.col("customer_id").alias("_customer"),
        "version",
        "activity_id",
        "is_active",
        F.unix_micros("valid_from").alias("_from"),
        F.unix_micros("valid_to").alias("_to"),
    )
    day_end = (F.unix_date("issue_date").cast("bigint") + 1) * DAY_MICROS
    was_open = (F.col("_from") < day_end) & (F.col("_to").isNull() | (F.col("_to") >= day_end))
    joined = fact.join(versions, (F.col("customer_id") == F.col("_customer")) & was_open, "left")
    return joined.select("item_key", "customer_id", "issue_date", "version", "activity_id", "is_active")
