"""The whole warehouse load: six dimensions, then the item fact.

A run reads the nine ERP tables through their declared schemas, builds each
dimension, upserts it into the stored version (change detection decides
whether a new version is written at all), then appends the item-fact rows
whose key is not loaded yet. Quarantined rows go to a quarantine table with
the rule they break; every table's counts go to the run log.

Rerunning on unchanged sources writes no dimension version and no fact row.
A run stopped part-way leaves only whole committed batches behind; the next
run skips the keys they hold and completes the fact.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starload.operators.checks import assert_valid
from starload.operators.merge import INSERT, UPDATE, new_rows, replace_by_key, upsert
from starload.plans import customer_activity, customer_history, dimensions, erasure, facts, monthly_totals
from starload.plans.dimensions import Built, Dimensions
from starload.plans.warehouse import Warehouse
from starload.rules import DEFAULT_RULES, LoadRules
from starload.schema import DIMENSIONS, FACT_COLUMNS, WAREHOUSE, struct
from starload.session import checkpoint_folder
from starload.sources import ErpSource

QUARANTINE_SCHEMA = struct("table_name string, row_key string, rule string, row_json string, run_id string")
RUN_LOG_SCHEMA = struct(
    "run_id string, table_name string, inserted bigint, updated bigint, quarantined bigint, "
    "status string, started_at timestamp, finished_at timestamp"
)
METRICS_SCHEMA = "table_name string, inserted bigint, updated bigint"
PLACEHOLDERS = "placeholder_customers"
PURGED = "purged_sales_item"
PURGED_SCHEMA = struct(f"{FACT_COLUMNS}, run_id string")
EXTRA_TABLES = {
    "quarantine": QUARANTINE_SCHEMA, "etl_run_log": RUN_LOG_SCHEMA, PURGED: PURGED_SCHEMA,
    PLACEHOLDERS: struct("customer_id bigint"), customer_activity.DAILY: customer_activity.DAILY_SCHEMA,
    monthly_totals.TOTALS: monthly_totals.TOTALS_SCHEMA,
}

# Attributes compared by the upsert of each dimension (all non-key columns).
COMPARED: dict[str, list[str]] = {
    name: [c for c in WAREHOUSE[name].columns if c not in WAREHOUSE[name].key] for name in DIMENSIONS
}


class LoadStopped(RuntimeError):
    """Raised when a run is told to stop after a number of fact batches."""


@dataclass
class TableRun:
    table_name: str
    inserted: int = 0
    updated: int = 0
    quarantined: int = 0
    status: str = "ok"
    started_at: datetime | None = None
    finished_at: datetime | None = None


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root, EXTRA_TABLES)


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def stored_dimensions(wh: Warehouse) -> Dimensions:
    return Dimensions(*(wh.read(name) for name in DIMENSIONS))


def _quarantine_rows(table: str, bad: DataFrame, key: list[str], run_id: str) -> DataFrame:
    attrs = [c for c in bad.columns if c != "rule"]
    return bad.select(
        F.lit(table).alias("table_name"),
        F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key]).alias("row_key"),
        F.col("rule"),
        F.to_json(F.struct(*attrs)).alias("row_json"),
        F.lit(run_id).alias("run_id"),
    )


def record_quarantine(wh: Warehouse, table: str, bad: DataFrame, key: list[str], run_id: str) -> int:
    """Stores quarantined rows that are not stored yet, each once per rule, and
    returns how many source rows broke a rule, repeats counted."""
    checkpoint_folder(wh.spark)
    found = _quarantine_rows(table, bad, key, run_id)
    found = found.groupBy(*found.columns).agg(F.count("*").alias("n")).checkpoint()
    # Equal rows break the same rules, so any one rule counts them.
    n_rows = found.groupBy("row_json").agg(F.max("n").alias("n")).agg(F.sum("n")).collect()[0][0]
    if n_rows:
        stored = wh.read("quarantine").where(F.col("table_name") == table)
        wh.append_batch("quarantine", new_rows(found, stored, ["row_key", "rule", "row_json"]), run_id)
    return int(n_rows or 0)


LINE_KEY = ["branch_id", "series", "order_no", "product_id", "line_no"]


def quarantined_lines(wh: Warehouse) -> DataFrame:
    """The order lines set aside by the item-fact load, one row per rule."""
    row = F.from_json("row_json", "item_key string, branch_id bigint, series string, order_no bigint, product_id bigint, line_no int")
    stored = wh.read("quarantine").where(F.col("table_name") == "fact_sales_item")
    return stored.select(row.alias("row"), "rule").select("row.*", "rule")


def load_dimension(wh: Warehouse, name: str, built: Built, run_id: str) -> TableRun:
    """Upserts one dimension; writes a new version only if something changed.

    One aggregation over the merged table both checks the rows this run
    inserts or updates and counts them; the write follows only if there are
    changes (or the table was never written). Retained and unchanged rows are
    kept as stored.
    """
    run = TableRun(name, started_at=_now())
    spec = WAREHOUSE[name]
    merged = upsert(built.rows, wh.read(name), list(spec.key), COMPARED[name])
    counts: dict[str, int] = {}
    actions = {INSERT: F.col("action") == INSERT, UPDATE: F.col("action") == UPDATE}
    changed = F.col("action").isin(INSERT, UPDATE)
    assert_valid(merged, spec, extra=actions, counts=counts, scope=changed)
    run.inserted, run.updated = counts[INSERT], counts[UPDATE]
    if run.inserted or run.updated or not wh.exists(name):
        wh.write_version(name, merged.drop("action"), run_id)
    run.quarantined = record_quarantine(wh, name, built.quarantine, list(spec.key), run_id)
    run.finished_at = _now()
    return run


def fact_parents(dims: Dimensions) -> dict[str, DataFrame]:
    return {
        "branch_id": dims.branch,
        "customer_id": dims.customer,
        "salesrep_id": dims.salesrep,
        "product_id": dims.product,
        "reason_id": dims.reason,
    }


def append_fact(
    wh: Warehouse,
    rows: DataFrame,
    dims: Dimensions,
    run_id: str,
    batches: int = 1,
    stop_after: int | None = None,
) -> int:
    """Appends fact rows whose item keys are not loaded yet.

    The rows are computed once, into the checkpoint folder, and checked there:
    a bad row stops the load before any fact row is written. They are then
    split into ``batches`` slices by a hash of the item key, each committed on
    its own, so a stop between slices keeps the committed ones and the next run
    adds only the rest.
    """
    checkpoint_folder(wh.spark)
    rows = rows.checkpoint()
    assert_valid(rows, WAREHOUSE["fact_sales_item"], fact_parents(dims))
    inserted = 0
    for i in range(batches):
        part = rows if batches == 1 else rows.where(F.pmod(F.xxhash64("item_key"), F.lit(batches)) == i)
        inserted += wh.append_batch("fact_sales_item", part, run_id)
        if stop_after is not None and i + 1 >= stop_after and i + 1 < batches:
            raise LoadStopped(f"stopped after {i + 1} of {batches} fact batches")
    return inserted


def load_fact(
    wh: Warehouse,
    src: ErpSource,
    run_id: str,
    rules: LoadRules = DEFAULT_RULES,
    batches: int = 1,
    stop_after: int | None = None,
    dims: Dimensions | None = None,
    by_line: bool = False,
) -> TableRun:
    """Insert-only item-fact load against ``dims`` (default: the stored dimensions)."""
    run = TableRun("fact_sales_item", started_at=_now())
    dims = dims or stored_dimensions(wh)
    built = facts.fact_sales_item(src, dims, rules, by_line=by_line, loaded=wh.read("fact_sales_item"))
    run.quarantined = record_quarantine(wh, "fact_sales_item", built.quarantine, LINE_KEY, run_id)
    run.inserted = append_fact(wh, built.rows, dims, run_id, batches, stop_after)
    run.finished_at = _now()
    return run


def load_orders(
    wh: Warehouse, src: ErpSource, run_id: str, rules: LoadRules = DEFAULT_RULES, dims: Dimensions | None = None
) -> TableRun:
    """Replaces the order header fact by the invoiced orders of today; an order
    that is no longer invoiced leaves it."""
    run = TableRun("fact_order", started_at=_now())
    dims = dims or stored_dimensions(wh)
    built = facts.fact_order(src, dims, rules)
    run.quarantined = record_quarantine(wh, "fact_order", built.quarantine, facts.ORDER_KEY_PARTS, run_id)
    rows = built.rows.checkpoint()
    parents = {k: p for k, p in fact_parents(dims).items() if k in facts.ORDER_COLUMNS}
    assert_valid(rows, WAREHOUSE["fact_order"], parents)
    run.inserted = wh.write_version("fact_order", rows, run_id)
    run.finished_at = _now()
    return run


def write_run_log(wh: Warehouse, runs: list[TableRun], run_id: str) -> None:
    rows = [
        (run_id, r.table_name, r.inserted, r.updated, r.quarantined, r.status, r.started_at, r.finished_at)
        for r in runs
    ]
    wh.append_batch("etl_run_log", wh.spark.createDataFrame(rows, RUN_LOG_SCHEMA), run_id)


def load_dimensions(
    wh: Warehouse, src: ErpSource, run_id: str, rules: LoadRules = DEFAULT_RULES, runs: list[TableRun] | None = None
) -> list[TableRun]:
    """Upserts the six dimensions in dependency order (activities before
    the customers that reference them); appends each table's metrics to
    ``runs`` as soon as it is loaded."""
    runs = [] if runs is None else runs
    for name in DIMENSIONS:
        if name == "dim_customer":
            built = dimensions.dim_customer(src, wh.read("dim_activity"))
        else:
            built = _DIMENSION_BUILDERS[name](src, rules)
        runs.append(load_dimension(wh, name, built, run_id))
    return runs


def load_warehouse(
    wh: Warehouse,
    src: ErpSource,
    rules: LoadRules = DEFAULT_RULES,
    fact_batches: int = 1,
    stop_after: int | None = None,
    run_id: str | None = None,
) -> list[TableRun]:
    """One whole run; returns per-table metrics and appends them to the run log.

    A failure logs the first table not loaded with status ``failed`` and
    re-raises.
    """
    run_id = run_id or uuid.uuid4().hex
    runs: list[TableRun] = []
    try:
        load_dimensions(wh, src, run_id, rules, runs)
        runs.append(load_fact(wh, src, run_id, rules, fact_batches, stop_after))
    except Exception:
        tables = list(DIMENSIONS) + ["fact_sales_item"]
        failed = tables[len(runs)] if len(runs) < len(tables) else tables[-1]
        runs.append(TableRun(failed, status="failed", started_at=_now(), finished_at=_now()))
        write_run_log(wh, runs, run_id)
        raise
    write_run_log(wh, runs, run_id)
    return runs


def source_as_of(src: ErpSource, moment: datetime) -> ErpSource:
    """The extract as it stood at ``moment``: headers last changed and
    returns registered before it (lines come with their headers)."""
    stamp = F.lit(moment)
    return src.with_table("erp_order", src.erp_order.where(F.col("changed_at") < stamp)).with_table(
        "erp_return", src.erp_return.where(F.col("registered_at") < stamp)
    )


def scheduled_runs(wh: Warehouse, src: ErpSource, moments: list[datetime], rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Runs the whole load once per scheduled moment over the extract as it
    stood then; returns the run log of all runs. Each run adds the orders
    invoiced since the previous one and upserts the customers."""
    for i, moment in enumerate(sorted(moments)):
        load_warehouse(wh, source_as_of(src, moment), rules, run_id=f"run{i:04d}-{uuid.uuid4().hex[:8]}")
    return wh.read("etl_run_log")


_DIMENSION_BUILDERS = {
    "dim_branch": lambda src, rules: dimensions.dim_branch(src),
    "dim_activity": lambda src, rules: dimensions.dim_activity(src),
    "dim_salesrep": lambda src, rules: dimensions.dim_salesrep(src),
    "dim_return_reason": dimensions.dim_return_reason,
    "dim_product": dimensions.dim_product,
}


def metrics_frame(spark: SparkSession, runs: list[TableRun]) -> DataFrame:
    """Per-table inserted and updated counts of a run."""
    return spark.createDataFrame([(r.table_name, r.inserted, r.updated) for r in runs], METRICS_SCHEMA)


def _issue_years(rows: DataFrame) -> list[int]:
    return sorted(r[0] for r in rows.select(F.year("issue_date")).distinct().collect())


def replace_fact_rows(wh: Warehouse, batch: DataFrame, run_id: str) -> dict[str, int]:
    """Correction load: stored rows whose key is in ``batch`` are replaced by
    the batch row (delete then insert), new keys are added, other rows stay.

    Only the issue years that lose or gain a row are written anew, in one
    commit, and never over the folders read. Returns the numbers of rows
    replaced and added, counted during the write.
    """
    checkpoint_folder(wh.spark)
    batch = batch.checkpoint()
    stored = wh.read("fact_sales_item")
    lost = stored.select("item_key", "issue_date").join(batch.select("item_key"), "item_key", "left_semi")
    years = _issue_years(lost.select("issue_date").union(batch.select("issue_date")))
    merged = replace_by_key(batch, wh.read("fact_sales_item", years=years), ["item_key"])
    actions = Observation()
    counted = merged.observe(actions, *[F.count_if(F.col("action") == a).alias(a) for a in ("replaced", "added")])
    wh.replace_years("fact_sales_item", counted.drop("action"), run_id, years)
    return {a: int(actions.get.get(a) or 0) for a in ("replaced", "added")}


def restate_fact(wh: Warehouse, fresh: DataFrame, run_id: str) -> None:
    """Makes the stored fact equal to ``fresh`` and carries the difference into the monthly totals.

    Only issue years with a difference are written anew. The difference is
    stored with the totals first; a run stopped in between is completed by
    calling it again with the same ``run_id``.
    """
    checkpoint_folder(wh.spark)
    fresh = fresh.checkpoint()
    changes = monthly_totals.changed_rows(wh.read("fact_sales_item"), fresh).checkpoint()
    if not wh.committed(monthly_totals.TOTALS, run_id):
        wh.append_batch(monthly_totals.TOTALS, monthly_totals.summed(changes, run_id), run_id)
    years = _issue_years(changes)
    if years:
        wh.replace_years("fact_sales_item", fresh.where(F.year("issue_date").isin(years)), run_id, years)


def load_with_placeholders(wh: Warehouse, src: ErpSource, run_id: str, dims: Dimensions, rules: LoadRules = DEFAULT_RULES) -> TableRun:
    """Item-fact load that doesn't wait for customer records.

    Only lines without a customer id are set aside for their customer. Customers
    that the stored dimension lacks get an empty row there, and are listed in a
    table of their own.
    """
    checkpoint_folder(wh.spark)
    known = wh.read("dim_customer")
    ordered = src.erp_order.select("customer_id").where("customer_id IS NOT NULL")
    everyone = known.select("customer_id").union(ordered).distinct().checkpoint()
    run = load_fact(wh, src, run_id, rules, dims=replace(dims, customer=everyone))
    missing = wh.read("fact_sales_item").select("customer_id").distinct().join(known, "customer_id", "left_anti")
    empty = missing.select(
        "customer_id", F.lit("").alias("legal_name"), F.lit("").alias("trade_name"), F.lit(None).cast("bigint").alias("activity_id"),
        F.lit(True).alias("is_active"),
    ).checkpoint()
    wh.append_batch(PLACEHOLDERS, new_rows(empty.select("customer_id"), wh.read(PLACEHOLDERS), ["customer_id"]), run_id)
    wh.append_batch("dim_customer", empty, run_id)
    return run


def purge_fact(wh: Warehouse, src: ErpSource, run_id: str, rules: LoadRules = DEFAULT_RULES) -> int:
    """Removes stored fact rows whose item key today's sources no longer load,
    such as those of cancelled orders; returns how many went.

    The removed rows are stored first, in a table of their own, and decide what
    leaves the fact; only their issue years are written anew. A run stopped in
    between is completed by calling it again with the same ``run_id``.
    """
    if not wh.committed(PURGED, run_id):
        loadable, _ = facts.loadable_lines(src, stored_dimensions(wh), rules)
        gone = wh.read("fact_sales_item").join(loadable.select("item_key"), "item_key", "left_anti")
        wh.append_batch(PURGED, gone.withColumn("run_id", F.lit(run_id)), run_id)
    removed = purged_rows(wh, run_id)
    n_removed = removed.count()
    if n_removed:
        years = _issue_years(removed)
        kept = wh.read("fact_sales_item", years=years).join(removed.select("item_key"), "item_key", "left_anti")
        wh.replace_years("fact_sales_item", kept, run_id, years)
    return n_removed


def purged_rows(wh: Warehouse, run_id: str) -> DataFrame:
    """The fact rows that a purge removed, as they were stored."""
    return wh.read(PURGED).where(F.col("run_id") == run_id).drop("run_id")


def load_customer_history(wh: Warehouse, src: ErpSource, activities: DataFrame, run_id: str, gone: DataFrame | None = None) -> TableRun:
    """Rebuilds the customer history from the log and replaces the stored one.

    Names of the customers in ``gone`` decide the versions but are never stored.
    """
    run = TableRun("dim_customer_history", started_at=_now())
    built = customer_history.customer_history(src, activities)
    if gone is not None:
        built = Built(erasure.without_names(built.rows, gone), erasure.without_names(built.quarantine, gone))
    run.quarantined = record_quarantine(wh, run.table_name, built.quarantine, ["customer_id", "log_id"], run_id)
    rows = built.rows.checkpoint()
    assert_valid(rows, WAREHOUSE[run.table_name], {"activity_id": activities})
    run.inserted = wh.write_version(run.table_name, rows, run_id)
    run.finished_at = _now()
    return run


class OrphanedFacts(RuntimeError):
    """A dimension refresh would orphan stored fact rows."""


def refresh_dimension(wh: Warehouse, name: str, rows: DataFrame, run_id: str) -> int:
    """Full refresh: replaces a dimension by ``rows``, dropping keys that left
    the source, after checking that no stored fact row would be orphaned.
    A failed check leaves the stored dimension untouched."""
    key = WAREHOUSE[name].key[0]
    for fact in ("fact_sales_item", "fact_order"):
        if key in WAREHOUSE[fact].columns and wh.exists(fact):
            used = wh.read(fact).select(key).where(F.col(key).isNotNull()).distinct()
            missing = used.join(rows.select(key), key, "left_anti").limit(1).count()
            if missing:
                raise OrphanedFacts(f"refreshing {name} would orphan rows of {fact}")
    assert_valid(rows, WAREHOUSE[name])
    return wh.write_version(name, rows, run_id)
