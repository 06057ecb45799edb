"""Plan shape: filters reach the Parquet scan, only needed columns are read,
no Python in the plan and no cartesian product."""

import contextlib
import io

from helpers import shop

from starload.plans import dimensions, facts, jobs, replay
from starload.sources import ErpSource


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _scan_of(plan: str, table: str) -> str:
    """The Location, PushedFilters and ReadSchema lines of a table's scan."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Location:" in line and f"/{table}.parquet" in line:
            return "\n".join(lines[i : i + 3])
    raise AssertionError(f"no scan of {table}")


def test_fact_plan_pushes_filters_and_prunes(spark, sample_folder):
    src = ErpSource(spark, sample_folder)
    plan = _plan(facts.fact_sales_item(src, dimensions.fresh_dimensions(src)).rows)
    headers = _scan_of(plan, "erp_order")
    assert "GreaterThanOrEqual(issue_date,2025-01-01)" in headers
    assert "EqualTo(status,6)" in headers
    assert "order_value" not in headers and "changed_at" not in headers
    assert "CartesianProduct" not in plan and "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_no_python_or_cartesian_in_any_job(spark, sample_folder):
    for name in ("order_item_totals", "dropped_lines_report", "sales_by_activity", "check_lengths", "fact_sales_item_daily_runs"):
        plan = _plan(getattr(jobs, name)(spark, sample_folder))
        assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan, name


def test_order_lines_are_scanned_once(spark, sample_folder):
    src = ErpSource(spark, sample_folder)
    dims = dimensions.fresh_dimensions(src)
    for name, df in {
        "dropped_lines_report": jobs.dropped_lines_report(spark, sample_folder),
        "extract_order_items": jobs.extract_order_items(spark, sample_folder),
        "stale_reasons": replay.stale_reasons(src, dims, jobs.EARLIER_LOAD_AT),
        "fact_daily_runs": replay.fact_daily_runs(src, dims),
    }.items():
        scans = [line for line in _plan(df).splitlines() if "Location:" in line and "/erp_order_item.parquet" in line]
        assert len(scans) == 1, name


def test_rows_of_a_hot_customer_and_product_are_split(spark, tmp_path):
    # Invented orders: half of them of one customer, all lines of one product.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.shuffle.partitions": "16",
    }
    n, day = 40_000, "DATE'2025-06-01'"
    orders = spark.range(0, n, 1, 8).selectExpr(
        "1L branch_id", "'1' series", "id order_no", "IF(id % 2 = 0, 1, id % 500) customer_id", "id % 50 salesrep_id", "'VE' nature", "6 status",
        f"{day} issue_date", f"{day} delivery_date", "1D gross_weight", "1D order_value", "1D subst_value", "TIMESTAMP'2025-06-02' changed_at")
    lines = spark.range(0, n, 1, 8).selectExpr(
        "1L branch_id", "'1' series", "id order_no", "IF(id % 4 = 0, id % 90, 10) product_id", "1 line_no", "1D quantity", "1D gross_weight",
        "rand(1) sale_price", "1D subst_value")
    src = shop(spark).with_table("erp_order", orders).with_table("erp_order_item", lines)
    src = src.with_table("erp_person", spark.range(500).selectExpr("id customer_id", "'x' legal_name", "'x' trade_name", "NULL activity_id", "1 is_active"))
    src = src.with_table("erp_product", spark.range(90).selectExpr("id product_id", "'x' product_desc", "1 is_active", "1L group_id"))
    src = src.with_table("erp_staff", spark.range(50).selectExpr("id salesrep_id", "'x' salesrep_name"))
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        keys = dimensions.stored_keys(src, str(tmp_path / "keys"))
        for build, joins in ((facts.fact_sales_item, ("customer_id", "product_id")), (facts.fact_order, ("customer_id",))):
            fact = build(src, keys).rows
            assert len(fact.collect()) == n
            split = [line for line in _plan(fact).split("Initial Plan")[0].splitlines() if "SortMergeJoin(skew=true)" in line]
            assert len(split) >= len(joins), split
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
