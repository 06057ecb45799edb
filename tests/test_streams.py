"""Streams must end where the batch jobs end, whatever the arrival order,
batching and restarts."""

import tempfile
from itertools import groupby
from datetime import date, datetime, timedelta, timezone

from oracle import normalise

from pyspark.sql import functions as F

from starload.plans import dimensions, facts, pipeline
from starload.schema import SOURCE_SCHEMAS
from starload.sources import ErpSource
from starload.streaming import fact_stream, header_stream, returns_daily, stuck_orders


def _rows(df):
    return normalise(tuple(r) for r in df.collect())


def _land_in_waves(spark, df, waves, load):
    landing = tempfile.mkdtemp(prefix="landing-")
    checkpoint = tempfile.mkdtemp(prefix="ckpt-")
    for i in range(waves):
        part = df.where(F.pmod(F.xxhash64(*df.columns), F.lit(waves)) == i).orderBy(F.rand(i)).repartition(3)
        part.write.mode("append").parquet(landing)
        # New queries on the same checkpoint: a restart between waves.
        load(landing, checkpoint)


def test_fact_stream_equals_batch_fact(spark, sample_folder):
    src = ErpSource(spark, sample_folder)
    wh = fact_stream.open_sink(spark, tempfile.mkdtemp(prefix="wh-"))
    pipeline.load_dimensions(wh, src, "dims")
    dims = pipeline.stored_dimensions(wh)
    _land_in_waves(
        spark, src.erp_order_item, 3,
        lambda landing, ckpt: fact_stream.load(spark, src, dims, landing, wh, ckpt, files_per_batch=2),
    )
    expected = facts.fact_sales_item(src, dimensions.fresh_dimensions(src)).rows
    assert _rows(fact_stream.current_fact(wh)) == _rows(expected)


def test_header_stream_keeps_latest_version(spark):
    day = date(2025, 3, 1)

    def change(no, hour, status, value):
        return (1, None, no, 1, 1, "VE", status, day, day, 1.0, value, None, datetime(2025, 3, 2, hour, tzinfo=timezone.utc))

    changes = [
        change(1, 8, 1, 5.0), change(1, 9, 6, 4.0), change(1, 7, 9, 9.0), change(1, 9, 6, 4.0),
        # Equal times: the greatest remaining columns win, a null value being the smallest.
        change(2, 8, 6, None), change(2, 8, 6, 3.0), change(2, 8, 1, 99.0),
    ]
    table = spark.createDataFrame(changes, SOURCE_SCHEMAS["erp_order"])
    wh = header_stream.open_sink(spark, tempfile.mkdtemp(prefix="wh-"))
    _land_in_waves(
        spark, table, 3,
        lambda landing, ckpt: (header_stream.load(spark, landing, wh, ckpt, files_per_batch=1), header_stream.current_headers(wh)),
    )
    got = {r["order_no"]: (r["status"], r["order_value"]) for r in header_stream.current_headers(wh).collect()}
    assert got == {1: (6, 4.0), 2: (6, 3.0)}
    assert wh.read(header_stream.SINK).count() == 2


def test_daily_returns_count_distinct_rows(spark, sample_folder):
    src = ErpSource(spark, sample_folder)
    wh = returns_daily.open_sink(spark, tempfile.mkdtemp(prefix="wh-"))
    returns = src.erp_return
    # Land everything twice so that every row arrives repeated and late.
    doubled = returns.unionByName(returns)
    _land_in_waves(
        spark, doubled, 2,
        lambda landing, ckpt: returns_daily.load(spark, landing, wh, ckpt, files_per_batch=1),
    )
    got = {r["day"]: (r["n_returns"], r["n_items"], r["n_no_reason"]) for r in returns_daily.daily_counts(wh).collect()}
    pdf = returns.toPandas().drop_duplicates()
    pdf["day"] = pdf["registered_at"].dt.tz_convert("UTC").dt.date if pdf["registered_at"].dt.tz is not None else pdf["registered_at"].dt.date
    expected = {}
    for day, g in pdf.groupby("day"):
        items = g[["branch_id", "series", "order_no", "product_id"]].astype(str).drop_duplicates()
        expected[day] = (len(g), len(items), int(g["reason_id"].isna().sum()))
    assert got == expected


def test_stuck_orders_whatever_the_arrival_order(spark, sample_folder):
    src = ErpSource(spark, sample_folder)
    wh = stuck_orders.open_sink(spark, tempfile.mkdtemp(prefix="wh-"))
    # Invented changes: exactly 30 days apart, a second more, and two at one time.
    start = datetime(2025, 1, 1, tzinfo=timezone.utc)
    made_up = [(1, None, 1, 1, start), (1, None, 1, 3, start + timedelta(days=30)), (1, None, 1, None, start + timedelta(days=60, seconds=1)),
               (1, None, 1, 5, start + timedelta(days=60, seconds=1)), (1, None, 1, 6, start + timedelta(days=200))]
    log = src.erp_order_log.unionByName(spark.createDataFrame(made_up, stuck_orders.SCHEMA))
    present = src.erp_order.select(*stuck_orders.SCHEMA.names)
    for table in (log, present):
        _land_in_waves(spark, table, 2, lambda landing, ckpt: stuck_orders.load(spark, landing, wh, ckpt, files_per_batch=2))

    def in_sequence(r):
        return [(v is not None, v if v is not None else 0) for v in (*r[:3], r[4], r[3])]

    changes = sorted({tuple(r) for r in log.union(present).collect()}, key=in_sequence)
    latest, month, want = max(r[4] for r in changes), timedelta(days=30), []
    for order, own in groupby(changes, lambda r: r[:3]):
        own = list(own)
        for now, then in zip(own, [*own[1:], None]):
            if now[3] != 6 and (then is None or then[4] > now[4] + month) and now[4] + month <= latest:
                want.append((*order, now[3], now[4], now[4] + month, then and then[4]))
    assert len(want) > 10 and normalise(map(tuple, stuck_orders.stuck_orders(wh).collect())) == normalise(want)
