"""Expected results written by hand, over small made-up extracts with nulls, repeats and ties."""

from datetime import date, datetime, timedelta, timezone

import pytest
from helpers import shop, source

from starload.plans import audits, dimensions, facts, replay, reports
from starload.sources.parquet import conform
from starload.schema import SOURCE_SCHEMAS
from starload.streaming import fact_stream

DAY = date(2025, 3, 1)
TS = datetime(2025, 3, 2, tzinfo=timezone.utc)
NAN = float("nan")


def _order(no, nature="VE", status=6, issued=DAY, customer=1, delivered=DAY, weight=1.0, value=10.0, changed=TS):
    return (1, "1", no, customer, 1, nature, status, issued, delivered, weight, value, None, changed)


def _item(no, qty=1.0, weight=1.0, price=5.0, subst=None, line=1, product=10, branch=1):
    return (branch, "1", no, product, line, qty, weight, price, subst)


def test_measures_decide_between_equal_lines_in_order(spark):
    items = [
        _item(1, 3.0, price=1.0), _item(1, 2.0, price=50.0),
        _item(2, 2.0, weight=9.0, price=5.0), _item(2, 2.0, weight=1.0, price=50.0),
        _item(3, weight=9.0, subst=1.0), _item(3, weight=1.0, subst=7.0),
        _item(4, subst=1.0), _item(4, subst=7.0), _item(4, subst=None),
    ]
    src = shop(spark, erp_order=[_order(n) for n in (1, 2, 3, 4)], erp_order_item=items)
    dims = dimensions.fresh_dimensions(src)
    expected = {1: (3.0, 1.0, 1.0, 0.0), 2: (2.0, 50.0, 1.0, 0.0), 3: (1.0, 5.0, 9.0, 1.0), 4: (1.0, 5.0, 1.0, 7.0)}
    for rows in (
        facts.fact_sales_item(src, dims).rows,
        replay.fact_daily_runs(src, dims),
        fact_stream.best_rows(src, dims, src.erp_order_item),
    ):
        got = {r["order_no"]: (r["quantity"], r["sale_price"], r["gross_weight"], r["subst_value"]) for r in rows.collect()}
        assert got == expected


def test_stream_reads_only_needed_headers_and_returns(spark):
    returned = [
        (1, "1", 1, 10, 1, 2, TS), (1, "1", 1, 10, 2, 1, TS), (1, "1", 1, 10, 2, 0, TS),  # no reason 0 exists
        (1, "1", 2, 10, 1, None, TS), (1, None, 2, 10, 1, 1, TS), (1, "1", 2, 10, 1, 2, TS),
    ]
    orders = [_order(1, "DEV"), _order(2, "DEV"), _order(3, "DEV"), _order(4), _order(5, status=1), _order(6, "BON")]
    src = shop(spark, erp_order=orders, erp_order_item=[_item(n) for n in range(1, 7)], erp_return=returned)
    dims = dimensions.fresh_dimensions(src)
    needed = fact_stream.needed_rows(src, dims)
    assert (needed.erp_order.count(), needed.erp_return.count()) == (4, 2)
    rows = fact_stream.best_rows(needed, dims, src.erp_order_item).collect()
    assert {r["order_no"]: r["reason_id"] for r in rows} == {1: 1, 2: 2, 3: 999999, 4: 999999}


def test_every_stage_that_drops_lines(spark):
    orders = [
        _order(1), _order(1, status=1), _order(2, status=5), _order(2, status=None), _order(3, issued=date(2024, 12, 31)),
        _order(4, "BON"), _order(5), _order(6, customer=77), _order(7),
    ]
    items = [
        _item(1), _item(2), _item(3), _item(4), _item(5, product=99), _item(6), _item(7), _item(7, line=2), _item(7, line=2),
        _item(99), _item(None),
    ]
    src = shop(spark, erp_order=orders, erp_order_item=items)
    got = {r["stage"]: r["n_lines"] for r in audits.dropped_lines_report(src, dimensions.fresh_dimensions(src)).collect()}
    assert got == {"no_header": 2, "status": 1, "year": 1, "nature": 1, "product": 1, "quarantined": 1, "collapsed": 2, "loaded": 2}


def test_order_header_fact(spark):
    later = TS + timedelta(seconds=1)
    orders = [
        _order(1, value=1.0), _order(1, value=2.0, changed=later), _order(1, value=2.0, changed=later),
        _order(2, weight=3.0), _order(2, weight=2.0), _order(3, None, weight=NAN, value=None),
        _order(4, status=5), _order(5, delivered=None), _order(6, customer=None), _order(None),
    ]
    src = shop(spark, erp_order=orders)
    built = facts.fact_order(src, dimensions.fresh_dimensions(src))
    got = {r["order_key"]: (r["gross_weight"], r["order_value"], r["nature"]) for r in built.rows.collect()}
    assert got == {
        "010010000000001": (1.0, 2.0, "VE"), "010010000000002": (2.0, 10.0, "VE"), "010010000000003": (0.0, 0.0, None),
    }
    assert {(r["order_no"], r["rule"]) for r in built.quarantine.collect()} == {
        (5, "null_delivery_date"), (6, "unknown_customer"), (None, "null_order_key"),
    }


def test_order_weight_against_its_lines(spark):
    src = shop(
        spark, erp_order=[_order(1, weight=3.0), _order(1, weight=None), _order(2, weight=None), _order(3, status=5)],
        erp_order_item=[_item(1, weight=1.0), _item(1, weight=NAN), _item(1, weight=1.0), _item(3)],
    )
    got = {r["order_no"]: (r["header_weight"], r["line_weight"], r["n_lines"], r["difference"]) for r in audits.order_item_totals(src).collect()}
    assert got == {1: (3.0, 2.0, 3, 1.0), 2: (0.0, 0.0, 0, 0.0)}


def test_key_collisions_count_different_lines(spark):
    items = [_item(1, branch=12), _item(1, branch=123), _item(1, branch=123, line=2), _item(2), _item(2), _item(None)]
    got = [tuple(r) for r in audits.key_collisions(source(spark, erp_order_item=items)).collect()]
    assert got == [("12001000000000100000000010", 2)]


def test_key_collisions_deal_more_lines_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(audits, "_LINES_PER_TASK", 10)
    items = [_item(n, branch=branch) for n in range(60) for branch in (12, 123)]
    found = audits.key_collisions(source(spark, erp_order_item=items))
    assert found.rdd.getNumPartitions() == 13
    assert {r["n_sources"] for r in found.collect()} == {2} and found.count() == 60


def test_foreign_keys_name_each_missing_value(spark):
    orders = [_order(1, customer=7), _order(2, customer=7), _order(3, customer=None), _order(4)]
    src = shop(spark, erp_order=orders, erp_order_item=[_item(1, product=None), _item(1, product=5)])
    assert {tuple(r) for r in audits.check_foreign_keys(src).collect()} == {
        ("erp_order", "customer_id", 7, 2), ("erp_order_item", "product_id", 5, 1),
    }


def test_rankings_with_ties(spark):
    sales = [(1, 1, 10, 6.0, "VE"), (1, 1, 11, 4.0, "VE"), (2, 2, 10, 10.0, "VTE"), (3, 3, 12, 5.0, "VE"), (3, 4, 12, 99.0, "DEV")]
    rows = [(rep, no, product, price, nature, DAY, 1, 1.0) for rep, no, product, price, nature in sales]
    fact = spark.createDataFrame(
        rows, "salesrep_id long, order_no long, product_id long, sale_price double, nature string, issue_date date, branch_id long, quantity double")
    reps = spark.createDataFrame([(1, "Ana"), (2, "")], "salesrep_id long, salesrep_name string")
    got = {(r["salesrep_id"], r["salesrep_name"], r["revenue"], r["n_orders"], r["rank"]) for r in reports.salesrep_monthly_ranking(fact, reps).collect()}
    assert got == {(1, "Ana", 10.0, 1, 1), (2, "", 10.0, 1, 1), (3, None, 5.0, 1, 3)}
    products = spark.createDataFrame([(10, "A"), (12, "C")], "product_id long, product_desc string")
    even = fact.where("product_id != 10").replace(4.0, 5.0, subset=["sale_price"])
    got = {(r["rank"], r["product_id"], r["product_desc"]) for r in reports.top_products_by_revenue(even, products, top=1).collect()}
    assert got == {(1, 11, None)}


def test_late_orders_count_fractions_of_a_second(spark):
    limit = datetime(2025, 3, 1, tzinfo=timezone.utc) + timedelta(days=60)
    src = source(spark, erp_order=[_order(1, changed=limit), _order(2, changed=limit + timedelta(milliseconds=500))])
    assert [(r["order_no"], r["lag_days"]) for r in audits.late_orders(src).collect()] == [(2, 60)]


def test_long_return_reasons_are_kept(spark):
    src = source(spark, erp_return_reason=[(1, "x" * 300)])
    assert {r["reason_id"]: len(r["reason_desc"]) for r in dimensions.dim_return_reason(src).rows.collect()} == {1: 300, 999999: 10}


def test_only_the_line_number_may_be_missing(spark):
    lines = spark.createDataFrame([_item(1)], SOURCE_SCHEMAS["erp_order_item"])
    assert conform(lines.drop("line_no"), SOURCE_SCHEMAS["erp_order_item"]).first()["line_no"] is None
    with pytest.raises(ValueError, match="sale_price"):
        conform(lines.drop("sale_price"), SOURCE_SCHEMAS["erp_order_item"])
