"""Runnable jobs: one function per result, each ``(spark, source_folder)``.

``source_folder`` holds the ERP extract as ``<table>.parquet``. Jobs that
write a warehouse create a fresh one under the session's shared checkpoint
folder (``spark.checkpoint.dir``) and return what they read back from it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions import active_flag
from starload.plans import (
    audits, customer_activity, customer_history, dimensions, erasure, facts, monthly_totals, pipeline, product_demand, replay, reports,
)
from starload.session import checkpoint_folder, scratch_folder
from starload.sources import ErpSource
from starload.sources.slices import read_in_slices

# Moment of the earlier load that the stale-reason check compares against.
EARLIER_LOAD_AT = datetime(2026, 1, 1, tzinfo=timezone.utc)


def _src(spark: SparkSession, folder: str) -> ErpSource:
    return ErpSource(spark, folder)


def _dims(src: ErpSource) -> dimensions.Dimensions:
    return dimensions.fresh_dimensions(src)


def _keys(src: ErpSource) -> dimensions.Dimensions:
    """The dimensions' keys, stored once for each source."""
    if "stored_keys" not in src.memo:
        src.memo["stored_keys"] = dimensions.stored_keys(src, scratch_folder(src.spark, "dimension-keys"))
    return src.memo["stored_keys"]


def _fact(src: ErpSource) -> DataFrame:
    return facts.fact_sales_item(src, _keys(src)).rows


def _orders(src: ErpSource) -> DataFrame:
    return facts.fact_order(src, _keys(src)).rows


# -- tables of a first load, stored in a new warehouse and read back ----------
def _store_dimension(spark: SparkSession, name: str, built: dimensions.Built) -> DataFrame:
    wh = _new_warehouse(spark)
    pipeline.write_run_log(wh, [pipeline.load_dimension(wh, name, built, "load")], "load")
    return wh.read(name)


def fact_sales_item(spark: SparkSession, folder: str, by_line: bool = False) -> DataFrame:
    wh, src = _new_warehouse(spark), _src(spark, folder)
    run = pipeline.load_fact(wh, src, "load", dims=_keys(src), by_line=by_line)
    pipeline.write_run_log(wh, [run], "load")
    return wh.read("fact_sales_item")


def fact_sales_item_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return fact_sales_item(spark, folder, by_line=True)


def fact_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    wh, src = _new_warehouse(spark), _src(spark, folder)
    bad = facts.fact_sales_item(src, _keys(src)).quarantine
    pipeline.record_quarantine(wh, "fact_sales_item", bad, pipeline.LINE_KEY, "load")
    return pipeline.quarantined_lines(wh)


def fact_order(spark: SparkSession, folder: str) -> DataFrame:
    wh, src = _new_warehouse(spark), _src(spark, folder)
    pipeline.write_run_log(wh, [pipeline.load_orders(wh, src, "load", dims=_keys(src))], "load")
    return wh.read("fact_order")


def dim_branch(spark: SparkSession, folder: str) -> DataFrame:
    return _store_dimension(spark, "dim_branch", dimensions.dim_branch(_src(spark, folder)))


def dim_activity(spark: SparkSession, folder: str) -> DataFrame:
    return _store_dimension(spark, "dim_activity", dimensions.dim_activity(_src(spark, folder)))


def _customers(src: ErpSource) -> dimensions.Built:
    return dimensions.dim_customer(src, dimensions.known_activities(src))


def dim_customer_load(spark: SparkSession, folder: str) -> DataFrame:
    return _store_dimension(spark, "dim_customer", _customers(_src(spark, folder)))


def dim_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    wh, src = _new_warehouse(spark), _src(spark, folder)
    run = pipeline.load_customer_history(wh, src, dimensions.known_activities(src), "load")
    pipeline.write_run_log(wh, [run], "load")
    return wh.read("dim_customer_history")


def dim_salesrep(spark: SparkSession, folder: str) -> DataFrame:
    return _store_dimension(spark, "dim_salesrep", dimensions.dim_salesrep(_src(spark, folder)))


def dim_return_reason(spark: SparkSession, folder: str) -> DataFrame:
    return _store_dimension(spark, "dim_return_reason", dimensions.dim_return_reason(_src(spark, folder)))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return _store_dimension(spark, "dim_product", dimensions.dim_product(_src(spark, folder)))


def item_key(spark: SparkSession, folder: str) -> DataFrame:
    return audits.item_keys(_src(spark, folder))


def sort_items(spark: SparkSession, folder: str) -> DataFrame:
    """In-scope lines in the order the load reads them (a global range sort)."""
    src = _src(spark, folder)
    lines = facts.scoped_lines(src.erp_order_item, src.erp_order)
    cols = ["branch_id", "order_no", "product_id", "series", "line_no", "nature", "quantity"]
    return lines.select(*cols).orderBy(
        F.col("branch_id").asc_nulls_first(), F.col("order_no").asc_nulls_first(), F.col("product_id").asc_nulls_first()
    )


def extract_order_items(spark: SparkSession, folder: str, rows_per_slice: int = 1_000_000) -> DataFrame:
    return read_in_slices(_src(spark, folder).erp_order_item, "order_no", rows_per_slice)


def apply_column_defaults(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)

    def flags(df: DataFrame, table: str, key: str) -> DataFrame:
        return df.select(
            F.lit(table).alias("table_name"),
            F.col(key).alias("id"),
            active_flag("is_active").alias("is_active"),
            F.col("is_active").isNull().alias("source_null"),
        )

    return flags(src.erp_person, "erp_person", "customer_id").unionByName(
        flags(src.erp_product, "erp_product", "product_id")
    )


# -- reports ---------------------------------------------------------------
def sales_by_month_branch(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_month_branch(_fact(_src(spark, folder)))


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    dims = _dims(src)
    return reports.top_products_by_revenue(_fact(src), dims.product)


def sales_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    dims = _dims(src)
    return reports.sales_by_activity(_fact(src), dims.customer, dims.activity)


def salesrep_monthly_ranking(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    dims = _dims(src)
    return reports.salesrep_monthly_ranking(_fact(src), dims.salesrep)


def return_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.return_rate_by_product(_fact(_src(spark, folder)))


def reasons_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.reasons_by_month(_fact(_src(spark, folder)))


def delivery_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delivery_lead_time(_orders(_src(spark, folder)))


def customer_order_span(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_order_span(_orders(_src(spark, folder)))


def inactive_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    dims = _dims(src)
    return reports.inactive_product_sales(_fact(src), dims.product)


def order_item_totals(spark: SparkSession, folder: str) -> DataFrame:
    return audits.order_item_totals(_src(spark, folder))


def count_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.count_by_year(_fact(_src(spark, folder)))


def audit_reason_usage(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    dims = _dims(src)
    return reports.audit_reason_usage(_fact(src), dims.reason)


def approx_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_customers_by_month(_fact(_src(spark, folder)))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return reports.approx_price_quantiles(_fact(src), src.erp_product)


def sales_customer_versions(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    wh = _new_warehouse(spark)
    pipeline.load_customer_history(wh, src, dimensions.known_activities(src), "load")
    return customer_history.sales_customer_versions(_fact(src), wh.read("dim_customer_history"))


def order_status_flow(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return reports.order_status_flow(src.erp_order, src.erp_order_log)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return reports.products_bought_together(_fact(_src(spark, folder)))


# -- reports over the stored facts, which they read more than once -----------
def customer_buying_spells(spark: SparkSession, folder: str) -> DataFrame:
    return customer_activity.buying_spells(fact_order(spark, folder))


def active_customers_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Answered from stored daily summaries, not from the sales themselves."""
    wh = _new_warehouse(spark)
    customer_activity.add_daily_customers(wh, _fact(_src(spark, folder)), "load")
    return customer_activity.active_customers(wh.read(customer_activity.DAILY))


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return product_demand.demand_forecast(fact_sales_item(spark, folder))


def suspect_quantities(spark: SparkSession, folder: str) -> DataFrame:
    return product_demand.suspect_quantities(fact_sales_item(spark, folder))


def returns_matched_to_sales(spark: SparkSession, folder: str) -> DataFrame:
    return product_demand.match_returns(fact_sales_item(spark, folder))


# -- audits ----------------------------------------------------------------
def audit_orphan_items(spark: SparkSession, folder: str) -> DataFrame:
    return audits.audit_orphan_items(_src(spark, folder))


def audit_source_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.audit_source_counts(_src(spark, folder))


def audit_reconcile_years(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return audits.audit_reconcile_years(src, _orders(src))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audits.check_foreign_keys(_src(spark, folder))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audits.check_primary_keys(_src(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return audits.check_not_null(_src(spark, folder))


def check_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return audits.check_lengths(_src(spark, folder))


def key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return audits.key_collisions(_src(spark, folder))


def orphan_returns(spark: SparkSession, folder: str) -> DataFrame:
    return audits.orphan_returns(_src(spark, folder))


def return_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return audits.return_fanout(_src(spark, folder))


def duplicate_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_source_rows(_src(spark, folder))


def detect_changes(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return audits.detect_changes(_customers(src).rows, src.dw_customer_prior)


def dropped_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return audits.dropped_lines_report(src, _keys(src))


def unknown_product_lines(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return audits.unknown_product_lines(src, dimensions.dim_product(src).rows)


def untidy_codes(spark: SparkSession, folder: str) -> DataFrame:
    return audits.untidy_codes(_src(spark, folder))


def late_orders(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_orders(_src(spark, folder))


def delivery_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return audits.delivery_anomalies(_src(spark, folder))


def measure_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return audits.measure_anomalies(src, dimensions.dim_product(src).rows)


# -- loads over time -------------------------------------------------------
def fact_sales_item_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return replay.fact_daily_runs(src, _keys(src))


def stale_reasons(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return replay.stale_reasons(src, _keys(src), EARLIER_LOAD_AT)


def monthly_sales_restated(spark: SparkSession, folder: str) -> DataFrame:
    """How the months reported at the earlier load changed until today."""
    src, wh = _src(spark, folder), _new_warehouse(spark)
    then = src.with_table("erp_order", monthly_totals.orders_as_of(src.erp_order, src.erp_order_log, EARLIER_LOAD_AT)).with_table(
        "erp_return", src.erp_return.where(F.col("registered_at") < F.lit(EARLIER_LOAD_AT)))
    pipeline.restate_fact(wh, facts.fact_sales_item(then, _keys(src)).rows, "earlier")
    pipeline.restate_fact(wh, _fact(src), "today")
    return monthly_totals.restated(wh.read(monthly_totals.TOTALS), since="today")


def load_with_placeholder_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Loads all sales against the stored customers ``dw_customer_prior``, then
    today's customer records; tells which rows were or are placeholders."""
    src, wh = _src(spark, folder), _new_warehouse(spark)
    wh.write_version("dim_customer", src.dw_customer_prior, "prior")
    runs = [pipeline.load_with_placeholders(wh, src, "sales", _keys(src))]
    customers = _customers(src)
    runs.append(pipeline.load_dimension(wh, "dim_customer", customers, "customers"))
    pipeline.write_run_log(wh, runs, "placeholders")
    lines = wh.read("fact_sales_item").groupBy("customer_id").agg(F.count("*").alias("n_lines"))
    was_empty = wh.read(pipeline.PLACEHOLDERS).withColumn("was_empty", F.lit(True))
    arrived = customers.rows.select("customer_id", F.lit(True).alias("arrived"))
    state = F.when(F.col("was_empty").isNull(), "known").when(F.col("arrived"), "completed").otherwise("placeholder")
    joined = wh.read("dim_customer").join(was_empty, "customer_id", "left").join(arrived, "customer_id", "left").join(lines, "customer_id", "left")
    return joined.select(
        "customer_id", "legal_name", "trade_name", "activity_id", "is_active", state.alias("state"), F.coalesce("n_lines", F.lit(0)).alias("n_lines"))


# -- whole warehouse runs --------------------------------------------------
def _new_warehouse(spark: SparkSession):
    return pipeline.open_warehouse(spark, scratch_folder(spark, "warehouse"))


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    wh = _new_warehouse(spark)
    runs = pipeline.load_warehouse(wh, _src(spark, folder))
    return pipeline.metrics_frame(spark, runs)


def load_and_audit_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Loads every table, order headers included, and checks the references between them as stored."""
    wh, src = _new_warehouse(spark), _src(spark, folder)
    pipeline.load_warehouse(wh, src)
    pipeline.write_run_log(wh, [pipeline.load_orders(wh, src, "headers")], "headers")
    return audits.stored_references(wh)


def load_warehouse_rerun(spark: SparkSession, folder: str) -> DataFrame:
    wh = _new_warehouse(spark)
    src = _src(spark, folder)
    pipeline.load_warehouse(wh, src)
    return pipeline.metrics_frame(spark, pipeline.load_warehouse(wh, src))


def load_warehouse_resume(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """A run stopped after its first fact batch (leaving one more batch
    written but uncommitted, as a kill between write and commit would), then
    a second run that completes the fact."""
    wh = _new_warehouse(spark)
    src = _src(spark, folder)
    try:
        pipeline.load_warehouse(wh, src, fact_batches=batches, stop_after=1)
    except pipeline.LoadStopped:
        dims = pipeline.stored_dimensions(wh)
        leftover = facts.fact_sales_item(src, dims).rows.where(F.pmod(F.xxhash64("item_key"), F.lit(batches)) == 1)
        wh.write_uncommitted("fact_sales_item", leftover, "stopped")
    pipeline.load_warehouse(wh, src, fact_batches=batches)
    return wh.read("fact_sales_item")


def etl_run_log(spark: SparkSession, folder: str) -> DataFrame:
    wh = _new_warehouse(spark)
    pipeline.load_warehouse(wh, _src(spark, folder))
    return wh.read("etl_run_log")


def dim_customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Today's customers upserted into the stored dimension ``dw_customer_prior``."""
    wh = _new_warehouse(spark)
    src = _src(spark, folder)
    wh.write_version("dim_customer", src.dw_customer_prior, "prior")
    pipeline.write_run_log(wh, [pipeline.load_dimension(wh, "dim_customer", _customers(src), "upsert")], "upsert")
    return wh.read("dim_customer")


def dim_customer_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Replaces the stored dimension ``dw_customer_prior`` by today's customers."""
    wh = _new_warehouse(spark)
    src = _src(spark, folder)
    wh.write_version("dim_customer", src.dw_customer_prior, "prior")
    pipeline.refresh_dimension(wh, "dim_customer", _customers(src).rows, "refresh")
    return wh.read("dim_customer")


def erase_deleted_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Loads both customer tables without the names of customers that the ERP
    has deleted; returns these customers' stored rows."""
    checkpoint_folder(spark)
    wh, src = _new_warehouse(spark), _src(spark, folder)
    gone = erasure.deleted_customers(src).checkpoint()
    wh.write_version("dim_customer", erasure.without_names(src.dw_customer_prior, gone), "prior")
    runs = [
        pipeline.load_dimension(wh, "dim_customer", _customers(src), "upsert"),
        pipeline.load_customer_history(wh, src, dimensions.known_activities(src), "history", gone),
    ]
    pipeline.write_run_log(wh, runs, "erase")
    return erasure.rows_of(wh, gone)
