"""Whole-run properties: reruns change nothing, stops resume cleanly,
incremental loads never touch loaded rows, refreshes never orphan facts."""

import os
import tempfile
from datetime import date

import pytest
from helpers import source
from oracle import normalise
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starload.operators.checks import ConstraintError
from starload.plans import dimensions, facts, pipeline, warehouse
from starload.schema import struct
from starload.sources import ErpSource


def _rows(df):
    return normalise(tuple(r) for r in df.collect())


def _new_wh(spark):
    return pipeline.open_warehouse(spark, tempfile.mkdtemp(prefix="wh-"))


@pytest.fixture(scope="module")
def expected_fact(spark, sample_folder):
    src = ErpSource(spark, sample_folder)
    return _rows(facts.fact_sales_item(src, dimensions.fresh_dimensions(src)).rows)


def test_first_run_then_rerun(spark, sample_folder, expected_fact):
    src = ErpSource(spark, sample_folder)
    wh = _new_wh(spark)
    first = {r.table_name: r for r in pipeline.load_warehouse(wh, src)}
    assert first["fact_sales_item"].inserted == sum(expected_fact.values())
    assert all(r.updated == 0 for r in first.values())
    before = {t: _rows(wh.read(t)) for t in [*first, "quarantine"]}
    assert before["quarantine"]
    second = pipeline.load_warehouse(wh, src)
    assert all(r.inserted == 0 and r.updated == 0 for r in second)
    assert {t: _rows(wh.read(t)) for t in before} == before
    assert _rows(wh.read("fact_sales_item")) == expected_fact
    log = wh.read("etl_run_log")
    assert log.count() == 14 and log.where(F.col("status") != "ok").count() == 0


def test_stop_and_resume(spark, sample_folder, expected_fact):
    src = ErpSource(spark, sample_folder)
    wh = _new_wh(spark)
    with pytest.raises(pipeline.LoadStopped):
        pipeline.load_warehouse(wh, src, fact_batches=3, stop_after=1)
    partial = wh.read("fact_sales_item").count()
    assert 0 < partial < sum(expected_fact.values())
    # Rows written but never committed (a kill between write and commit) stay invisible.
    wh.write_uncommitted("fact_sales_item", wh.read("fact_sales_item"), "killed")
    assert wh.read("fact_sales_item").count() == partial
    failed = wh.read("etl_run_log").where(F.col("status") == "failed").collect()
    assert [r["table_name"] for r in failed] == ["fact_sales_item"]
    pipeline.load_warehouse(wh, src, fact_batches=3)
    assert _rows(wh.read("fact_sales_item")) == expected_fact


def test_incremental_keeps_loaded_rows(spark, sample_folder, expected_fact):
    src = ErpSource(spark, sample_folder)
    wh = _new_wh(spark)
    pipeline.load_dimensions(wh, src, "dims")
    fact = facts.fact_sales_item(src, pipeline.stored_dimensions(wh)).rows
    prior = fact.where(F.col("issue_date") < F.lit(date(2026, 1, 1))).withColumn("quantity", F.lit(-1.0))
    n_prior = wh.append_batch("fact_sales_item", prior, "prior")
    run = pipeline.load_fact(wh, src, "next")
    after = wh.read("fact_sales_item")
    assert run.inserted == sum(expected_fact.values()) - n_prior
    assert after.where(F.col("quantity") == -1.0).count() == n_prior
    assert after.select("item_key").distinct().count() == after.count() == sum(expected_fact.values())


def test_corrections_replace_by_key(spark, sample_folder, expected_fact):
    src = ErpSource(spark, sample_folder)
    wh = _new_wh(spark)
    pipeline.load_dimensions(wh, src, "dims")
    fact = facts.fact_sales_item(src, pipeline.stored_dimensions(wh)).rows
    prior = fact.where(F.col("issue_date") < F.lit(date(2026, 1, 1))).withColumn("quantity", F.lit(-1.0))
    extra = prior.limit(1).withColumn("item_key", F.lit("ZZ"))
    n_prior = wh.append_batch("fact_sales_item", prior.unionByName(extra), "prior")
    counts = pipeline.replace_fact_rows(wh, fact, "fix")
    assert counts["replaced"] == n_prior - 1
    assert counts["replaced"] + counts["added"] == sum(expected_fact.values())
    after = wh.read("fact_sales_item")
    assert _rows(after.where(F.col("item_key") != "ZZ")) == expected_fact
    assert [r["quantity"] for r in after.where(F.col("item_key") == "ZZ").collect()] == [-1.0]


def _sales(spark, *rows):
    """Fact rows of one customer and product: item key, issue date and quantity."""
    full = [(k, 1, 1, 1, 10, 999999, "VE", 1, day, day, q, 1.0, 1.0, 0.0) for k, day, q in rows]
    return spark.createDataFrame(full, warehouse.WAREHOUSE["fact_sales_item"].schema)


def test_a_correction_writes_only_the_years_it_touches(spark, monkeypatch):
    wh = _new_wh(spark)
    old, new = date(2025, 5, 1), date(2026, 5, 1)
    wh.append_batch("fact_sales_item", _sales(spark, ("a", old, 1.0), ("b", new, 2.0), ("c", date(2027, 1, 1), 3.0)), "first")

    def files(year):
        read = wh.read("fact_sales_item", years=[year]).select(F.input_file_name()).distinct().collect()
        return {r[0] for r in read}

    def quantities(warehouse_read=wh):
        return {r["item_key"]: r["quantity"] for r in warehouse_read.read("fact_sales_item").collect()}

    untouched, first = files(2027), files(2026)
    fix = _sales(spark, ("b", old, 20.0), ("d", old, 4.0))
    with monkeypatch.context() as stop:  # a stop before the commit leaves the fact as it was
        stop.setattr(wh, "_commit", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            pipeline.replace_fact_rows(wh, fix, "fix")
    assert quantities() == {"a": 1.0, "b": 2.0, "c": 3.0} and files(2026) == first
    assert pipeline.replace_fact_rows(wh, fix, "fix") == {"replaced": 1, "added": 1}
    after = {"a": 1.0, "b": 20.0, "c": 3.0, "d": 4.0}
    assert quantities() == after and files(2027) == untouched and files(2026) == set()
    wh.append_batch("fact_sales_item", _sales(spark, ("e", new, 5.0)), "later")
    pipeline.replace_fact_rows(wh, _sales(spark, ("c", date(2027, 1, 1), 30.0)), "again")
    assert quantities(pipeline.open_warehouse(spark, wh.root)) == after | {"e": 5.0, "c": 30.0}


def test_refresh_refuses_to_orphan_facts(spark, sample_folder):
    src = ErpSource(spark, sample_folder)
    wh = _new_wh(spark)
    pipeline.load_warehouse(wh, src)
    customers = wh.read("dim_customer")
    used = wh.read("fact_sales_item").select("customer_id").limit(1).collect()[0][0]
    before = _rows(customers)
    with pytest.raises(pipeline.OrphanedFacts):
        pipeline.refresh_dimension(wh, "dim_customer", customers.where(F.col("customer_id") != used), "refresh")
    assert _rows(wh.read("dim_customer")) == before


def test_scheduled_runs_grow_the_fact(spark, sample_folder, expected_fact):
    from datetime import datetime, timezone

    src = ErpSource(spark, sample_folder)
    wh = _new_wh(spark)
    moments = [datetime(2025, 7, 1, tzinfo=timezone.utc), datetime(2100, 1, 1, tzinfo=timezone.utc)]
    log = pipeline.scheduled_runs(wh, src, moments)
    fact_rows = [r["inserted"] for r in log.where(F.col("table_name") == "fact_sales_item").orderBy("run_id").collect()]
    assert sum(fact_rows) == wh.read("fact_sales_item").count()
    assert wh.read("fact_sales_item").select("item_key").distinct().count() == sum(fact_rows)


def test_bad_fact_rows_are_never_written(spark, sample_folder):
    src = ErpSource(spark, sample_folder)
    wh = _new_wh(spark)
    dims = dimensions.fresh_dimensions(src)
    rows = facts.fact_sales_item(src, dims).rows
    for bad in (rows.withColumn("customer_id", F.lit(-5).cast("bigint")), rows.unionByName(rows)):
        with pytest.raises(ConstraintError):
            pipeline.append_fact(wh, bad, dims, "bad")
    assert not os.path.exists(wh.table_folder("fact_sales_item"))


def test_repeated_quarantined_rows_are_counted_and_stored_once(spark):
    src = source(spark, erp_activity=[(1, "x" * 201), (1, "x" * 201), (2, "y")])
    wh = _new_wh(spark)
    for run in ("first", "second"):
        assert pipeline.load_dimension(wh, "dim_activity", dimensions.dim_activity(src), run).quarantined == 2
    assert [r["run_id"] for r in wh.read("quarantine").collect()] == ["first"]


def test_an_activity_with_two_descriptions_fails_its_dimension_alone(spark):
    src = source(spark, erp_activity=[(1, "a"), (1, "b")], erp_person=[(7, "Cliente", None, 1, 1)])
    with pytest.raises(Exception, match="conflicting source rows"):
        pipeline.load_dimension(_new_wh(spark), "dim_activity", dimensions.dim_activity(src), "run")
    customers = dimensions.dim_customer(src, dimensions.known_activities(src)).rows
    assert [r["activity_id"] for r in customers.collect()] == [1]


def test_only_a_missing_commit_log_is_an_empty_warehouse(spark, monkeypatch):
    wh = _new_wh(spark)
    assert not wh.exists("dim_branch")
    monkeypatch.setattr(warehouse, "COMMIT_SCHEMA", struct("other string"))
    spark.createDataFrame([("x",)], "other string").write.parquet(wh.commit_path)
    with pytest.raises(AnalysisException):
        pipeline.open_warehouse(spark, wh.root).exists("dim_branch")
