"""Daily return counts from the return records read as a stream.

Spark's state remembers every distinct row, so exact repeats count once however
far apart they arrive, and late rows still count. The sink stores each distinct
row once, and the daily figures are aggregated from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.plans.replay import utc_date
from starload.plans.warehouse import Warehouse
from starload.schema import SOURCE_SCHEMAS
from starload.streaming import sinks

SINK = "stream_return_rows"
SCHEMA = SOURCE_SCHEMAS["erp_return"]
ITEM = ["branch_id", "series", "order_no", "product_id"]


def open_sink(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root, {SINK: SCHEMA})


def load(spark: SparkSession, landing_folder: str, wh: Warehouse, checkpoint: str, files_per_batch: int = 1000) -> None:
    """Processes the returns that have landed since the last call with the same ``checkpoint``."""
    rows = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_folder)
    sinks.start(
        rows.dropDuplicates(), checkpoint, lambda batch, run: sinks.append_once(wh, SINK, batch, run), "append"
    ).awaitTermination()


def daily_counts(wh: Warehouse) -> DataFrame:
    """Per UTC day: distinct returns, distinct items among them, and those
    without a reason."""
    rows = wh.read(SINK).withColumn("day", utc_date("registered_at"))
    per_day = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_returns"),
        F.count_if(F.col("reason_id").isNull()).alias("n_no_reason"),
    )
    items = rows.select("day", *ITEM).distinct().groupBy("day").agg(F.count(F.lit(1)).alias("n_items"))
    return per_day.join(items, "day").select("day", "n_returns", "n_items", "n_no_reason")
