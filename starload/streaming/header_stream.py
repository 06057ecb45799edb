"""Current order headers maintained from the ERP change stream.

Each change is a whole header row. Per order key (branch, series, number;
null parts match each other) the sink keeps the row with the latest
``changed_at``; among equal times, the greatest row comparing the other
columns in table order with nulls first. An exact repeat changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.plans.warehouse import Warehouse
from starload.schema import SOURCE_SCHEMAS
from starload.streaming import sinks

SINK = "stream_order_header"
KEY = ["branch_id", "series", "order_no"]
SCHEMA = SOURCE_SCHEMAS["erp_order"]
#: What decides between versions of an order, most important first; the greatest wins.
RANKED = ["changed_at", *[c for c in SCHEMA.names if c not in (*KEY, "changed_at")]]


def open_sink(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root, {SINK: SCHEMA, sinks.changes_table(SINK): SCHEMA})


def load(spark: SparkSession, landing_folder: str, wh: Warehouse, checkpoint: str, files_per_batch: int = 1000) -> None:
    """Processes the changes that have landed since the last call with the same ``checkpoint``."""
    changes = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_folder)
    latest = changes.groupBy(*KEY).agg(F.max(F.struct(*RANKED)).alias("row")).select(*KEY, "row.*")
    sinks.start(
        latest, checkpoint, lambda batch, run: sinks.append_once(wh, sinks.changes_table(SINK), batch, run)
    ).awaitTermination()


def current_headers(wh: Warehouse) -> DataFrame:
    """The header table with every change so far: one row per order."""
    return sinks.publish(wh, SINK, KEY, [F.col(c).desc_nulls_last() for c in RANKED])
