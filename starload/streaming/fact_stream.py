"""Continuous item-fact load with order lines arriving as a stream.

Headers, returns and master data are static; every line goes through the rules
of the batch load (scope, product check, quarantine, reason). Spark's state
keeps the best row of each item key under the fact's total order, so once every
line has arrived the sink equals the fact of a batch load, whatever the arrival
order, batching and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.plans import facts, pipeline
from starload.plans.dimensions import Dimensions
from starload.plans.warehouse import Warehouse
from starload.rules import DEFAULT_RULES, LoadRules
from starload.schema import FACT_COLUMNS, SOURCE_SCHEMAS, struct
from starload.session import scratch_folder
from starload.sources import ErpSource
from starload.streaming import sinks

SINK = "stream_fact_sales_item"
# The sink also stores the line number, which ranks rows of one key.
SINK_SCHEMA = struct(FACT_COLUMNS + ", line_no int")


def open_sink(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root, {**pipeline.EXTRA_TABLES, SINK: SINK_SCHEMA, sinks.changes_table(SINK): SINK_SCHEMA})


def needed_rows(src: ErpSource, dims: Dimensions, rules: LoadRules = DEFAULT_RULES) -> ErpSource:
    """The source with only those headers and returns that can matter to a line.

    They are stored once, so that micro-batches don't read both whole tables
    again: the headers in scope, and the smallest valid reason of each returned item.
    """
    headers, returns = scratch_folder(src.spark, "stream-headers"), scratch_folder(src.spark, "stream-returns")
    facts.scoped_headers(src.erp_order, rules).write.parquet(headers)
    item = ["branch_id", "series", "order_no", "product_id"]
    smallest = facts.valid_returns(src.erp_return, dims, rules).groupBy(*item).agg(F.min("reason_id").alias("reason_id"))
    schema = SOURCE_SCHEMAS["erp_return"]
    unused = {f.name: F.lit(None).cast(f.dataType) for f in schema if f.name not in smallest.columns}
    smallest.withColumns(unused).select(*schema.names).write.parquet(returns)
    read = src.spark.read
    return src.with_table("erp_order", read.schema(SOURCE_SCHEMAS["erp_order"]).parquet(headers)).with_table(
        "erp_return", read.schema(schema).parquet(returns))


def best_rows(src: ErpSource, dims: Dimensions, lines: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """The row that each item key has after the lines of the stream so far."""
    loadable, _ = facts.loadable_lines(src, dims, rules, lines=lines)
    rows = facts.resolve_reason(loadable, src.erp_return, dims, rules)
    row = F.struct(*[c for c in SINK_SCHEMA.names if c != "item_key"])
    best = rows.groupBy("item_key").agg(F.min_by(row, facts.fact_row_rank()).alias("row"))
    return best.select("item_key", "row.*")


def load(
    spark: SparkSession,
    src: ErpSource,
    dims: Dimensions,
    landing_folder: str,
    wh: Warehouse,
    checkpoint: str,
    files_per_batch: int = 1000,
    rules: LoadRules = DEFAULT_RULES,
) -> None:
    """Processes the Parquet files that have landed since the last call with the
    same ``checkpoint``: loadable lines first, then the lines to quarantine."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS["erp_order_item"]).option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(landing_folder)
    src = needed_rows(src, dims, rules)
    rows = best_rows(src, dims, lines, rules)
    sinks.start(
        rows, f"{checkpoint}/rows", lambda batch, run: sinks.append_once(wh, sinks.changes_table(SINK), batch, run)
    ).awaitTermination()
    _, bad = facts.loadable_lines(src, dims, rules, lines=lines)
    sinks.start(
        bad, f"{checkpoint}/quarantine", lambda batch, run: pipeline.record_quarantine(wh, "fact_sales_item", batch, pipeline.LINE_KEY, run), "append"
    ).awaitTermination()


def current_fact(wh: Warehouse) -> DataFrame:
    """The fact with everything loaded so far: one row per item key."""
    return sinks.publish(wh, SINK, ["item_key"], facts.fact_row_order()).select(*facts.FACT_COLUMNS)
