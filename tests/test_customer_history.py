"""Customer versions, status moves, product pairs and the purge, over small made-up extracts."""

from datetime import date, datetime, timedelta, timezone

from helpers import shop, source

from starload.plans import audits, customer_history, dimensions, pipeline, reports
from starload.session import scratch_folder

T0 = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)
DAY = date(2025, 3, 1)


def _at(hours):
    return T0 + timedelta(hours=hours)


def _saved(log_id, hours, name="Ana", op="U", customer=1, activity=None, active=1):
    return (log_id, customer, op, _at(hours), name, None, activity, active)


def _order(no, status=6, changed=T0, nature="VE", customer=1):
    return (1, "1", no, customer, 1, nature, status, DAY, DAY, 1.0, 10.0, None, changed)


def _item(no, product=10):
    return (1, "1", no, product, 1, 1.0, 1.0, 5.0, None)


def _history(src):
    return customer_history.customer_history(src, dimensions.known_activities(src))


def test_versions_of_customers(spark):
    log = [
        _saved(1, 0, op="I"), _saved(1, 0, op="I"), _saved(2, 1, active=2), _saved(3, 2, name="x" * 201), _saved(4, 3, activity=9),
        _saved(5, 4, name="Bea"), _saved(6, 4, name="ana"), _saved(7, 5, None, op="D"), _saved(8, 6, None, op="D"),
        _saved(9, 7, name="ana"), _saved(10, 0, op="D", customer=2), _saved(11, 1, None, op=None, customer=2),
        _saved(12, 1, "", customer=2),
    ]
    built = _history(source(spark, erp_person_log=log))
    got = {(r["customer_id"], r["version"], r["legal_name"], r["valid_from"], r["valid_to"]) for r in built.rows.collect()}
    naive = {h: _at(h).astimezone().replace(tzinfo=None) for h in range(9)}
    assert got == {
        (1, 1, "Ana", naive[0], naive[4]), (1, 2, "ana", naive[4], naive[5]), (1, 3, "ana", naive[7], None), (2, 1, "", naive[1], None),
    }
    assert {(r["log_id"], r["rule"]) for r in built.quarantine.collect()} == {(3, "legal_name_too_long"), (4, "unknown_activity")}


def test_sales_meet_the_version_open_at_the_end_of_their_day(spark):
    # 12 hours after noon is the midnight that ends the issue date.
    log = [
        _saved(1, 11, op="I"), _saved(2, 12, name="Bea"), _saved(3, 12, customer=2), _saved(4, 0, customer=3), _saved(5, 11, op="D", customer=3),
    ]
    fact = spark.createDataFrame([(f"k{c}", c, DAY) for c in (1, 2, 3, 4)], "item_key string, customer_id long, issue_date date")
    linked = customer_history.sales_customer_versions(fact, _history(source(spark, erp_person_log=log)).rows)
    assert {r["item_key"]: r["version"] for r in linked.collect()} == {"k1": 1, "k2": None, "k3": None, "k4": None}


def test_status_moves(spark):
    log = [(1, "1", 1, 1, _at(-3)), (1, "1", 1, 1, _at(-3)), (1, "1", 1, None, _at(-2)), (1, None, 2, 1, _at(-1)), (1, "1", 3, 6, T0)]
    orders = [_order(1), _order(1), (1, None, *_order(2)[2:]), _order(3)]
    src = source(spark, erp_order=orders, erp_order_log=log)
    got = {tuple(r) for r in reports.order_status_flow(src.erp_order, src.erp_order_log).collect()}
    assert got == {(1, 1, None, 1, 1.0, 1.0), (1, None, 6, 1, 2.0, 2.0), (1, 1, 6, 1, 1.0, 1.0)}


def test_products_in_the_same_orders(spark):
    baskets = {1: (10, 11, 12), 2: (11, 10), 3: (10,), 4: (12, 11)}
    rows = [(f"{no:015d}{p:011d}", p, "VE") for no, products in baskets.items() for p in products]
    fact = spark.createDataFrame([*rows, (f"{3:015d}{12:011d}", 12, "DEV")], "item_key string, product_id long, nature string")
    got = {tuple(r) for r in reports.products_bought_together(fact).collect()}
    assert got == {(10, 11, 2, 3, 3, 2 / 3, 2 / 3, 8 / 9), (11, 12, 2, 3, 2, 2 / 3, 1.0, 4 / 3)}


def test_purge_removes_cancelled_sales_once(spark):
    lines = [_item(1), _item(2), _item(3)]
    before = shop(spark, erp_order=[_order(1), _order(2), _order(3)], erp_order_item=lines)
    wh = pipeline.open_warehouse(spark, scratch_folder(spark, "warehouse"))
    pipeline.load_warehouse(wh, before)
    kept = {tuple(r) for r in wh.read("fact_sales_item").where("order_no != 2").collect()}
    today = shop(spark, erp_order=[_order(1), _order(2, status=9), _order(3)], erp_order_item=lines)
    assert [pipeline.purge_fact(wh, today, run) for run in ("a", "a", "b")] == [1, 1, 0]
    assert {tuple(r) for r in wh.read("fact_sales_item").collect()} == kept
    assert [r["order_no"] for r in pipeline.purged_rows(wh, "a").collect()] == [2]


def test_references_between_stored_tables(spark):
    src = shop(spark, erp_order=[_order(1), _order(2)], erp_order_item=[_item(1), _item(2)])
    wh = pipeline.open_warehouse(spark, scratch_folder(spark, "warehouse"))
    pipeline.load_warehouse(wh, src)
    pipeline.load_orders(wh, src, "headers")
    sound = {(r[0], r[1]): (r[3], r[4]) for r in audits.stored_references(wh).collect()}
    assert len(sound) == 10 and sound.pop(("dim_customer", "activity_id")) == (0, 0) and set(sound.values()) == {(2, 0)}
    wh.write_version("fact_order", wh.read("fact_order").where("order_no = 1"), "broken")
    broken = {(r[0], r[1]): (r[3], r[4]) for r in audits.stored_references(wh).collect()}
    assert broken[("fact_sales_item", "order_key")] == (2, 1)
