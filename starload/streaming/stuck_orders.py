"""Alerts for orders that stay in a status for too long, from status changes read as a stream.

Changes come from the order headers (the present status) and from the status log,
in any order. Spark's state drops exact repeats, and the sink stores each change
once. Alerts are worked out from these when they are asked for, so a change that
arrives late withdraws or completes an earlier alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.plans.warehouse import Warehouse
from starload.rules import DEFAULT_RULES, LoadRules
from starload.schema import SOURCE_SCHEMAS
from starload.streaming import sinks

SINK = "stream_status_changes"
SCHEMA = SOURCE_SCHEMAS["erp_order_log"]
ORDER = ["branch_id", "series", "order_no"]


def open_sink(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root, {SINK: SCHEMA})


def load(spark: SparkSession, landing_folder: str, wh: Warehouse, checkpoint: str, files_per_batch: int = 1000) -> None:
    """Processes the changes that have landed since the last call with the same
    ``checkpoint``. Files may be of headers or of the log; each has its own folder and checkpoint."""
    changes = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_folder)
    sinks.start(
        changes.dropDuplicates(), checkpoint, lambda batch, run: sinks.append_once(wh, SINK, batch, run), "append"
    ).awaitTermination()


def stuck_orders(wh: Warehouse, days: int = 30, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """One row for each time that an order, not yet invoiced, kept its status for more than ``days`` days.

    ``moved_at`` is when it moved on after all. Time runs to the latest change of any order.
    """
    changes = wh.read(SINK).distinct()
    now = changes.agg(F.max("changed_at").alias("now"))
    in_time = Window.partitionBy(*ORDER).orderBy("changed_at", "status")
    alert = F.col("changed_at") + F.make_dt_interval(hours=F.lit(24 * days))
    waiting = changes.withColumns({"moved_at": F.lead("changed_at").over(in_time), "alert_at": alert}).where(
        F.coalesce(F.col("status") != rules.invoiced_status, F.lit(True)))
    late = waiting.where(F.col("moved_at").isNull() | (F.col("moved_at") > F.col("alert_at"))).where(F.col("alert_at") <= F.lit(now.first()["now"]))
    return late.select(*ORDER, "status", F.col("changed_at").alias("entered_at"), "alert_at", "moved_at")
