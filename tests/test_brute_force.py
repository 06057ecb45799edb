"""Results without a SQL statement, checked against brute force in pandas,
exact round trips or their stated error bounds."""

from collections import Counter
from datetime import date, datetime, timedelta, timezone

from helpers import source
from oracle import normalise
from pyspark.sql import functions as F

from starload.plans import audits, dimensions, facts, jobs, replay
from starload.sources import ErpSource
from starload.sources.slices import read_in_slices


def _pdf(src, table):
    return src.table(table).toPandas()


def test_extract_in_slices_is_the_table(spark, odd_folder):
    src = ErpSource(spark, odd_folder)
    lines = src.erp_order_item
    assert normalise(tuple(r) for r in jobs.extract_order_items(spark, odd_folder).collect()) == normalise(tuple(r) for r in lines.collect())
    sliced = read_in_slices(lines, "order_no", rows_per_slice=-(-lines.count() // 5))
    assert len({r[0] for r in sliced.select(F.spark_partition_id()).distinct().collect()}) == 5


def test_sort_items_order(spark, sample_folder):
    rows = jobs.sort_items(spark, sample_folder).collect()
    keys = [(r["branch_id"], r["order_no"], -1 if r["product_id"] is None else r["product_id"]) for r in rows]
    assert keys == sorted(keys) and len(rows) > 0


def test_dropped_lines_cover_every_line(spark, odd_folder):
    src = ErpSource(spark, odd_folder)
    stages = {r["stage"]: r["n_lines"] for r in jobs.dropped_lines_report(spark, odd_folder).collect()}
    assert sum(stages.values()) == src.erp_order_item.count()
    assert stages["loaded"] == jobs.fact_sales_item(spark, odd_folder).count()
    assert stages.get("quarantined", 0) > 0 and stages.get("no_header", 0) > 0


def test_approx_customers_within_five_percent(spark, sample_folder):
    fact = jobs.fact_sales_item(spark, sample_folder).where(F.col("nature").isin("VE", "VTE", "VIN", "VTI"))
    exact = {
        r["month"]: (r["c"], r["n"])
        for r in fact.groupBy(F.trunc("issue_date", "month").alias("month"))
        .agg(F.count_distinct("customer_id").alias("c"), F.count(F.lit(1)).alias("n"))
        .collect()
    }
    for r in jobs.approx_customers_by_month(spark, sample_folder).collect():
        c, n = exact[r["month"]]
        assert abs(r["n_customers"] - c) <= 0.05 * c and r["n_lines"] == n


def test_price_quantiles_rank_bounds(spark, odd_folder):
    fact = jobs.fact_sales_item(spark, odd_folder).where(F.col("nature").isin("VE", "VTE", "VIN", "VTI"))
    catalogue = ErpSource(spark, odd_folder).erp_product.select("product_id", "group_id")
    prices = fact.join(catalogue, "product_id", "left").toPandas()
    for r in jobs.approx_price_quantiles(spark, odd_folder).collect():
        g = prices[prices["group_id"].isna()] if r["group_id"] is None else prices[prices["group_id"] == r["group_id"]]
        values = sorted(g["sale_price"])
        n = len(values)
        assert n == r["n_lines"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_duplicate_rows_against_pandas(spark, odd_folder):
    src = ErpSource(spark, odd_folder)
    got = {r["table_name"]: (r["n_rows"], r["n_distinct"]) for r in jobs.duplicate_source_rows(spark, odd_folder).collect()}
    for table in audits.DUPLICATE_TABLES:
        pdf = _pdf(src, table).astype(str)
        assert got[table] == (len(pdf), len(pdf.drop_duplicates())), table


def test_primary_keys_against_pandas(spark, odd_folder):
    src = ErpSource(spark, odd_folder)
    got = {(r["table_name"], r["key_value"]): (r["n_rows"], r["n_distinct"]) for r in jobs.check_primary_keys(spark, odd_folder).collect()}
    expected = {}
    for table, key in audits.PRIMARY_KEYS:
        pdf = _pdf(src, table)
        text = pdf.astype(object).where(pdf.notna(), None)
        keyed = text.apply(lambda r: "|".join("" if r[k] is None else str(r[k]) for k in key), axis=1)
        whole = pdf.astype(str).apply(lambda r: "\x1f".join(r), axis=1)
        for k, idx in keyed.groupby(keyed).groups.items():
            if len(idx) > 1:
                expected[(table, k)] = (len(idx), whole.loc[idx].nunique())
    assert got == expected


def test_not_null_against_pandas(spark, odd_folder):
    src = ErpSource(spark, odd_folder)
    got = {(r["table_name"], r["column_name"]): r["null_rows"] for r in jobs.check_not_null(spark, odd_folder).collect()}
    expected = {}
    for table, cols in audits.REQUIRED_COLUMNS:
        pdf = src.table(table).select(*[F.col(c).isNull().alias(c) for c in cols]).toPandas()
        for c in cols:
            expected[(table, c)] = int(pdf[c].sum())
    assert got == expected


def test_column_defaults_against_pandas(spark, odd_folder):
    src = ErpSource(spark, odd_folder)
    got = Counter(tuple(r) for r in jobs.apply_column_defaults(spark, odd_folder).collect())
    expected = Counter()
    for table, key in (("erp_person", "customer_id"), ("erp_product", "product_id")):
        for r in src.table(table).select(key, "is_active").collect():
            flag = r["is_active"]
            expected[(table, r[key], flag is None or flag != 0, flag is None)] += 1
    assert got == expected


def test_measure_anomalies_brute_force(spark, odd_folder):
    src = ErpSource(spark, odd_folder)
    products = dimensions.dim_product(src).rows
    lines = facts.scoped_lines(src.erp_order_item, src.erp_order).join(products.select("product_id"), "product_id", "left_semi")
    expected = Counter()
    for row in lines.select(*facts.MEASURES).collect():
        for m in facts.MEASURES:
            v = row[m]
            if v is None:
                expected[(m, "null")] += 1
            elif v != v:
                expected[(m, "nan")] += 1
            elif v < 0:
                expected[(m, "negative")] += 1
            elif v == 0:
                expected[(m, "zero")] += 1
    got = {(r["measure"], r["kind"]): r["n_lines"] for r in jobs.measure_anomalies(spark, odd_folder).collect()}
    assert got == dict(expected)


def test_unknown_products_against_pandas(spark, odd_folder):
    src = ErpSource(spark, odd_folder)
    known = {r[0] for r in dimensions.dim_product(src).rows.collect()}
    catalogue = {r[0] for r in src.erp_product.select("product_id").collect()}
    scoped = facts.scoped_lines(src.erp_order_item, src.erp_order).select("product_id").collect()
    expected = Counter()
    for (p,) in scoped:
        if p not in known:
            expected[(p, p in catalogue)] += 1
    got = {(r["product_id"], r["in_catalogue"]): r["n_lines"] for r in jobs.unknown_product_lines(spark, odd_folder).collect()}
    assert got == dict(expected)


def _order(no, changed, nature="DEV"):
    d = date(2025, 3, 1)
    return (1, "1", no, 1, 1, nature, 6, d, d, 1.0, 10.0, None, changed)


def test_daily_runs_match_a_loop_of_daily_loads(spark):
    # Made-up orders whose headers and returns become visible on different days.
    def day(n):
        return datetime(2025, 3, n, 12, tzinfo=timezone.utc)

    orders = [_order(1, day(2)), _order(2, day(4)), _order(3, datetime(2024, 12, 1, tzinfo=timezone.utc), "VE")]
    items = [(1, "1", 1, 10, 1, 2.0, 1.0, 5.0, None), (1, "1", 2, 10, 1, 3.0, 1.0, 5.0, None),
             (1, "1", 3, 10, 1, 4.0, 1.0, 5.0, None)]
    returns = [(1, "1", 1, 10, 1, 2, day(1)), (1, "1", 1, 10, 1, 1, day(3)),
               (1, "1", 2, 10, 1, 2, day(4)), (1, "1", 2, 10, 1, 1, day(4) + timedelta(hours=1))]
    src = source(
        spark, erp_order=orders, erp_order_item=items, erp_return=returns, erp_branch=[(1, "M")],
        erp_person=[(1, "C", None, None, 1)], erp_staff=[(1, "S")], erp_product=[(10, "P", 1, 1)],
        erp_return_reason=[(1, "A"), (2, "B")],
    )
    dims = dimensions.fresh_dimensions(src)
    loaded = {}
    first = date(2025, 2, 27)
    d = first
    while d <= date(2025, 3, 5):
        end = datetime(d.year, d.month, d.day, tzinfo=timezone.utc) + timedelta(days=1)
        built = facts.fact_sales_item(
            src, dims,
            headers=src.erp_order.where(F.col("changed_at") < F.lit(end)),
            returns=src.erp_return.where(F.col("registered_at") < F.lit(end)),
        ).rows
        for r in built.collect():
            loaded.setdefault(r["item_key"], tuple(r))
        d += timedelta(days=1)
    got = {r["item_key"]: tuple(r) for r in replay.fact_daily_runs(src, dims, first_day=first).collect()}
    assert got == loaded
    assert {v[5] for v in got.values()} == {1, 2, 999999}


def test_stale_reasons_match_two_loads(spark, odd_folder):
    src = ErpSource(spark, odd_folder)
    dims = dimensions.fresh_dimensions(src)
    before = src.erp_return.where(F.col("registered_at") < F.lit(jobs.EARLIER_LOAD_AT))
    then, now = (
        {r["item_key"]: r["reason_id"] for r in facts.fact_sales_item(src, dims, returns=returns).rows.collect()}
        for returns in (before, src.erp_return)
    )
    expected = {(k, then[k], now[k]) for k in then if then[k] != now[k]}
    assert expected and {tuple(r) for r in jobs.stale_reasons(spark, odd_folder).collect()} == expected
