"""Rule-level cases on hand-built rows, including nulls, NaN and repeats."""

from datetime import date, datetime, timezone

import pytest
from helpers import source
from pyspark.sql import functions as F

from starload.functions import composite_key
from starload.operators.dedup import collapse_or_fail
from starload.operators.merge import detect_changes, upsert
from starload.plans import dimensions, facts

TS = datetime(2025, 3, 2, tzinfo=timezone.utc)


def test_composite_key_pads_cuts_and_nulls(spark):
    rows = [(1, "1", 42, 704), (1, "001", 42, 704), (123, "A2", 42, 704), (1, None, 42, 704), (1, " 1", 7, 3)]
    df = spark.createDataFrame(rows, "b bigint, s string, o bigint, p bigint")
    keys = [r[0] for r in df.select(composite_key(["b", "s", "o", "p"], [2, 3, 10, 11])).collect()]
    assert keys == [
        "01001000000004200000000704",
        "01001000000004200000000704",
        "120A2000000004200000000704",
        None,
        "010 1000000000700000000003",
    ]


def test_upsert_inserts_updates_retains(spark):
    schema = "salesrep_id bigint, salesrep_name string"
    target = spark.createDataFrame([(1, "Ana"), (2, "Bia"), (4, "Davi"), (5, "Eva"), (6, "")], schema)
    # Source after blank fill: 5 and 6 had null names.
    src = spark.createDataFrame([(1, "Ana"), (2, "BIA"), (3, "Caio"), (5, ""), (6, "")], schema)
    merged = {r["salesrep_id"]: (r["salesrep_name"], r["action"]) for r in upsert(src, target, ["salesrep_id"], ["salesrep_name"]).collect()}
    assert merged == {
        1: ("Ana", "unchanged"),
        2: ("BIA", "update"),
        3: ("Caio", "insert"),
        4: ("Davi", "retained"),
        5: ("", "update"),
        6: ("", "unchanged"),
    }
    again = upsert(src, upsert(src, target, ["salesrep_id"], ["salesrep_name"]).drop("action"), ["salesrep_id"], ["salesrep_name"])
    assert {r["action"] for r in again.collect()} <= {"unchanged", "retained"}


def test_null_stored_text_differs_from_empty(spark):
    schema = "customer_id bigint, legal_name string, trade_name string, activity_id bigint, is_active boolean"
    stored = spark.createDataFrame([(1, "A", None, None, True)], schema)
    today = spark.createDataFrame([(1, "A", "", None, True)], schema)
    rows = detect_changes(today, stored, ["customer_id"], ["legal_name", "trade_name", "activity_id", "is_active"]).collect()
    assert rows[0]["action"] == "update"


def test_conflicting_rows_fail_identical_rows_collapse(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (2, None)], "k bigint, v string")
    assert sorted(tuple(r) for r in collapse_or_fail(df, ["k"], "t").collect()) == [(1, "a"), (2, None)]
    bad = spark.createDataFrame([(1, "a"), (1, "A")], "k bigint, v string")
    with pytest.raises(Exception, match="conflicting source rows"):
        collapse_or_fail(bad, ["k"], "t").collect()


def test_reason_dimension_fallback_and_ties(spark):
    src = source(spark, erp_return_reason=[(999999, "OWN"), (3, "Qualidade"), (3, "QUALIDADE"), (9, None), (9, None)])
    rows = sorted(tuple(r) for r in dimensions.dim_return_reason(src).rows.collect())
    assert rows == [(3, "QUALIDADE"), (9, ""), (999999, "OWN")]
    empty = source(spark)
    assert [tuple(r) for r in dimensions.dim_return_reason(empty).rows.collect()] == [(999999, "SEM MOTIVO")]


def test_product_scope_and_flags(spark):
    products = [(10, "Core", 1, 1), (704, "Allowed", 0, 7), (999, "Other", 1, 2), (11, None, None, None), (12, "x", None, 1)]
    rows = {r["product_id"]: (r["product_desc"], r["is_active"]) for r in dimensions.dim_product(source(spark, erp_product=products)).rows.collect()}
    assert rows == {10: ("Core", True), 704: ("Allowed", False), 12: ("x", True)}


def _order(no, nature, status, issued, customer=1, delivery=None):
    delivered = delivery if delivery is not None else issued
    return (1, "1", no, customer, 1, nature, status, issued, delivered, 1.0, 10.0, None, TS)


def _item(no, qty, line=1, product=10):
    return (1, "1", no, product, line, qty, 1.0, 5.0, None)


def _return(no, reason, line=1, product=10):
    return (1, "1", no, product, line, reason, TS)


def test_fact_rules_on_hand_built_orders(spark):
    d = date(2025, 3, 1)
    orders = [
        _order(1, "VE", 6, date(2025, 1, 1)),
        _order(2, "VE", 6, date(2024, 12, 31)),
        _order(3, "VE", 5, d),
        _order(4, "BON", 6, d),
        _order(5, "VE", 6, d),
        _order(6, "DEV", 6, d),
        _order(7, "DTR", 6, d),
        _order(8, "DV", 6, d),
        _order(9, "DEV", 6, d),
        _order(10, "VTE", 6, d),
        _order(11, "VIN", 6, d),
        _order(12, "DEV", 6, d),
        _order(13, "VTI", 6, d),
        _order(14, "VE", 6, d),
        _order(15, "dev", 6, d),
        _order(16, "VE", 6, d, customer=77),
    ]
    items = [
        _item(1, 2.0), _item(2, 2.0), _item(3, 2.0), _item(4, 2.0), _item(5, 2.0, product=99),
        _item(6, 2.0), _item(7, 2.0), _item(8, 2.0), _item(9, 2.0), _item(10, 2.0),
        _item(11, 5.0, line=1), _item(11, 3.0, line=2), _item(12, 2.0), _item(13, None), _item(14, float("nan")),
        _item(15, 2.0), _item(16, 2.0),
        # A line with no header at all.
        _item(99, 1.0),
    ]
    returns = [
        _return(6, 1), _return(7, 77), _return(9, None), _return(10, 1),
        _return(12, 2), _return(12, 1), _return(12, 77),
    ]
    src = source(
        spark,
        erp_order=orders,
        erp_order_item=items,
        erp_return=returns,
        erp_branch=[(1, "Matriz")],
        erp_person=[(1, "Cliente", None, None, 1)],
        erp_staff=[(1, "Casa")],
        erp_product=[(10, "Produto", 1, 1)],
        erp_return_reason=[(1, "Avaria"), (2, "Atraso")],
    )
    built = facts.fact_sales_item(src, dimensions.fresh_dimensions(src))
    got = {r["order_no"]: (r["quantity"], r["reason_id"]) for r in built.rows.collect()}
    assert got == {
        1: (2.0, 999999),
        6: (2.0, 1),
        7: (2.0, 999999),
        8: (2.0, 999999),
        9: (2.0, 999999),
        10: (2.0, 999999),
        11: (3.0, 999999),
        12: (2.0, 1),
        13: (0.0, 999999),
        14: (0.0, 999999),
    }
    bad = [(r["order_no"], r["rule"]) for r in built.quarantine.collect()]
    assert bad == [(16, "unknown_customer")]


def test_fact_by_line_needs_equal_line_numbers(spark):
    d = date(2025, 3, 1)
    src = source(
        spark,
        erp_order=[_order(1, "DEV", 6, d), _order(2, "DEV", 6, d)],
        erp_order_item=[_item(1, 2.0, line=1), _item(2, 2.0, line=None)],
        erp_return=[_return(1, 2, line=2), _return(1, 1, line=1), _return(2, 1, line=None)],
        erp_branch=[(1, "Matriz")],
        erp_person=[(1, "Cliente", None, None, 1)],
        erp_staff=[(1, "Casa")],
        erp_product=[(10, "Produto", 1, 1)],
        erp_return_reason=[(1, "Avaria"), (2, "Atraso")],
    )
    dims = dimensions.fresh_dimensions(src)
    by_line = {r["order_no"]: r["reason_id"] for r in facts.fact_sales_item(src, dims, by_line=True).rows.collect()}
    by_key = {r["order_no"]: r["reason_id"] for r in facts.fact_sales_item(src, dims).rows.collect()}
    assert by_line == {1: 1, 2: 999999}
    assert by_key == {1: 1, 2: 1}


def test_measure_fill_keeps_signs(spark):
    df = spark.createDataFrame([(-3.0,), (None,), (float("nan"),), (0.0,)], "x double")
    from starload.functions import zero_if_missing

    assert [r[0] for r in df.select(zero_if_missing("x")).collect()] == [-3.0, 0.0, 0.0, 0.0]
    assert df.select(F.count_if(F.isnan("x"))).collect()[0][0] == 1
