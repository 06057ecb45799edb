"""Forecasts, returns matched to sales and active customers, against plain Python."""

from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from itertools import accumulate
from random import Random

import oracle
import pytest
from helpers import shop
from oracle import normalise

from starload.plans import customer_activity, dimensions, jobs, pipeline, product_demand, statements
from starload.schema import WAREHOUSE
from starload.session import scratch_folder

SALES, RETURNS = ("VE", "VTE", "VIN", "VTI"), ("DEV", "DTR", "DV")


@pytest.fixture(scope="module")
def made_up(spark):
    """Invented fact rows of a few customers and products, with ties, zeros and days without sales."""
    rng, rows = Random(5), []
    for i in range(3000):
        day = date(2025, 1, 1) + timedelta(days=min(rng.randrange(500), rng.randrange(500)))
        quantity = rng.choice([0.0, 0.0004, 1.0, 2.5, 3.3333, 7.0])
        rows.append((f"k{i:05}", 1, rng.randrange(1, 9), 1, rng.randrange(1, 5), 1, rng.choice(SALES + RETURNS), i, day, day, quantity, 1.0, 1.0, 0.0))
    return spark.createDataFrame(rows, WAREHOUSE["fact_sales_item"].schema)


def matched(rows):
    """Takes units back one sale at a time."""
    left, groups, out = {}, defaultdict(lambda: ([], [])), []
    for r in sorted(rows, key=lambda r: (r.issue_date, r.item_key)):
        units = Decimal(repr(r.quantity)).quantize(Decimal("0.001"), ROUND_HALF_UP)
        if units > 0:
            left[r.item_key] = units
            groups[r.customer_id, r.product_id][r.nature in RETURNS].append(r)
    for (customer, product), (sales, returns) in groups.items():
        for back in returns:
            for sale in sales:
                n = min(left[back.item_key], left[sale.item_key])
                if n > 0 and sale.issue_date <= back.issue_date:
                    left[back.item_key] -= n
                    left[sale.item_key] -= n
                    out.append((back.item_key, sale.item_key, customer, product, float(n), (back.issue_date - sale.issue_date).days))
            if left[back.item_key] > 0:
                out.append((back.item_key, None, customer, product, float(left[back.item_key]), None))
    return out


def forecasts(rows):
    def month(d):
        return d.year * 12 + d.month

    sold = defaultdict(lambda: defaultdict(float))
    for r in rows:
        if r.nature in SALES:
            sold[r.product_id][month(r.issue_date)] += r.quantity
    last, out = max(m for months in sold.values() for m in months), []
    for product, months in sold.items():
        series, tried = [months.get(m, 0.0) for m in range(min(months), last + 1)], []
        for a in [i / 10 for i in range(1, 10)]:
            levels = list(accumulate(series, lambda level, q: a * q + (1 - a) * level))
            errors = [q - level for q, level in zip(series[1:], levels)]
            tried.append((a, sum(e * e for e in errors), levels[-1], sum(map(abs, errors)) / len(errors) if errors else None))
        lowest = min(t[1] for t in tried)
        alpha, _, level, error = next(t for t in tried if t[1] <= lowest * 1.000001 + 0.000001)
        out.append((product, len(series), alpha, level, error))
    return out


def check_active(got, rows):
    days = defaultdict(list)
    for r in rows:
        if r.nature in SALES:
            days[r.issue_date].append(r.customer_id)
    assert {(r.day, r.window_days) for r in got} == {(d, w) for d in days for w in (7, 30, 90, 365)} and len(got) == 4 * len(days)
    for r in got:
        inside = [c for back in range(r.window_days) for c in days.get(r.day - timedelta(days=back), ())]
        exact = len(set(inside))
        assert r.n_lines == len(inside) and abs(r.n_customers - exact) <= max(1, exact * 0.05)


def test_returns_take_back_the_oldest_sales(made_up):
    assert normalise(map(tuple, product_demand.match_returns(made_up).collect())) == normalise(matched(made_up.collect()))


def test_forecasts_equal_a_plain_loop(made_up):
    assert normalise(map(tuple, product_demand.demand_forecast(made_up).collect())) == normalise(forecasts(made_up.collect()))


def test_active_customers_from_summaries_of_two_loads(spark, made_up):
    wh = pipeline.open_warehouse(spark, scratch_folder(spark, "test"))
    for run in (0, 1):
        customer_activity.add_daily_customers(wh, made_up.where(f"order_no % 2 = {run}"), f"run-{run}")
    check_active(customer_activity.active_customers(wh.read(customer_activity.DAILY)).collect(), made_up.collect())


def test_sample_tables(spark, sample_folder):
    rows = jobs.fact_sales_item(spark, sample_folder).collect()
    assert normalise(map(tuple, jobs.returns_matched_to_sales(spark, sample_folder).collect())) == normalise(matched(rows))
    assert normalise(map(tuple, jobs.product_demand_forecast(spark, sample_folder).collect())) == normalise(forecasts(rows))
    check_active(jobs.active_customers_any_period(spark, sample_folder).collect(), rows)


def test_empty_facts(made_up):
    none = made_up.limit(0)
    assert product_demand.match_returns(none).count() == product_demand.demand_forecast(none).count() == 0


def test_restated_months_follow_the_fact(spark, sample_folder):
    con = oracle.connect(sample_folder)
    fact = statements.standalone("fact_sales_item")
    now = [tuple(r) for r in con.execute(fact).fetchall()]
    moment = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"
    con.execute(f"""CREATE TABLE past AS
        WITH events AS (SELECT branch_id, series, order_no, status, changed_at FROM erp_order
                        UNION SELECT branch_id, series, order_no, status, changed_at FROM erp_order_log),
        ranked AS (SELECT *, row_number() OVER (PARTITION BY branch_id, series, order_no ORDER BY changed_at DESC, status DESC NULLS LAST) AS n
                   FROM events WHERE changed_at < {moment})
        SELECT o.* REPLACE (r.status AS status) FROM erp_order o JOIN ranked r
          ON n = 1 AND o.branch_id = r.branch_id AND o.order_no = r.order_no AND o.series IS NOT DISTINCT FROM r.series""")
    con.execute(f"CREATE TABLE returned AS SELECT * FROM erp_return WHERE registered_at < {moment}")
    con.execute("CREATE OR REPLACE VIEW erp_order AS SELECT * FROM past")
    con.execute("CREATE OR REPLACE VIEW erp_return AS SELECT * FROM returned")
    then = [tuple(r) for r in con.execute(fact).fetchall()]
    names = [c[0] for c in con.description]
    month, branch, nature, price = (names.index(c) for c in ("issue_date", "branch_id", "nature", "sale_price"))
    want = defaultdict(lambda: [0.0, 0.0, 0, 0])
    for rows, others, revenue, changed in ((then, set(now), 0, 3), (now, set(then), 1, 2)):
        for r in rows:
            entry = want[r[month].replace(day=1), r[branch], "return" if r[nature] in RETURNS else "sale"]
            entry[revenue] += r[price]
            entry[changed] += r not in others
    assert then and any(e[3] for e in want.values())
    got = jobs.monthly_sales_restated(spark, sample_folder).collect()
    assert normalise(map(tuple, got)) == normalise((*k, *v) for k, v in want.items())


def test_sales_wait_for_no_customer(spark):
    # Invented orders of a stored customer, of two unknown ones, and of none; one of the unknown arrives later, one is too long to load.
    day, at = date(2025, 3, 1), datetime(2025, 3, 2, tzinfo=timezone.utc)
    orders = [(1, "1", n, customer, 1, "VE", 6, day, day, 1.0, 1.0, 0.0, at) for n, customer in enumerate([1, 2, 2, 3, None])]
    lines = [(1, "1", n, 10, 1, 1.0, 1.0, 1.0, 0.0) for n in range(5)]
    people = [(1, "Um", None, None, 1), (2, "Dois", None, None, 0), (3, "x" * 201, None, None, 1), (4, "Quatro", None, None, 1)]
    src = shop(spark, erp_order=orders, erp_order_item=lines, erp_person=people)
    wh = pipeline.open_warehouse(spark, scratch_folder(spark, "test"))
    wh.write_version("dim_customer", spark.createDataFrame([(1, "Old", "", None, True)], WAREHOUSE["dim_customer"].schema), "prior")
    keys = dimensions.stored_keys(src, scratch_folder(spark, "keys"))
    run = pipeline.load_with_placeholders(wh, src, "sales", keys)
    assert (run.inserted, run.quarantined) == (4, 1)
    assert {tuple(r) for r in wh.read("dim_customer").collect()} == {(1, "Old", "", None, True), (2, "", "", None, True), (3, "", "", None, True)}
    customers = dimensions.dim_customer(src, dimensions.known_activities(src))
    loaded = pipeline.load_dimension(wh, "dim_customer", customers, "customers")
    assert (loaded.inserted, loaded.updated) == (1, 2)
    again = pipeline.load_with_placeholders(wh, src, "more", keys), pipeline.load_dimension(wh, "dim_customer", customers, "more")
    assert all(r.inserted == r.updated == 0 for r in again)
    names = {r.customer_id: r.legal_name for r in wh.read("dim_customer").collect()}
    assert names == {1: "Um", 2: "Dois", 3: "", 4: "Quatro"} and {r[0] for r in wh.read(pipeline.PLACEHOLDERS).collect()} == {2, 3}


def test_placeholders_of_the_sample_tables(spark, sample_folder):
    rows = jobs.load_with_placeholder_customers(spark, sample_folder).collect()
    assert len({r.customer_id for r in rows}) == len(rows) and {r.state for r in rows} >= {"known", "completed"}
    assert sum(r.n_lines for r in rows) >= jobs.fact_sales_item(spark, sample_folder).count()
    assert all(not r.legal_name and r.n_lines for r in rows if r.state == "placeholder")
