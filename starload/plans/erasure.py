"""Names of deleted customers, kept out of and taken out of the stored tables.

A customer that the ERP has deleted keeps its rows, keys and sales, but not its
names. Parquet files can't be changed, so the surest way is never to store such
a name: loads blank it before their first write. Names stored by earlier loads
are taken out by writing new versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.plans.customer_history import ENTRY_ORDER
from starload.plans.warehouse import Warehouse
from starload.sources import ErpSource

NAMES = ("legal_name", "trade_name")
CUSTOMER_TABLES = ("dim_customer", "dim_customer_history")
_NAME_IN_JSON = rf'"({"|".join(NAMES)})":"(?:[^"\\]|\\.)*+"'


def deleted_customers(src: ErpSource) -> DataFrame:
    """``customer_id`` of those whose last log entry is a deletion and that have no record today."""
    last = src.erp_person_log.groupBy("customer_id").agg(F.max(F.struct("changed_at", *ENTRY_ORDER)).alias("last"))
    return last.where(F.col("last.op") == "D").select("customer_id").join(src.erp_person, "customer_id", "left_anti")


def without_names(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """``rows`` with empty names for the customers in ``gone``, which lists each once."""
    marked = rows.join(gone.select(F.col("customer_id").alias("_gone")), F.col("customer_id") == F.col("_gone"), "left")
    return marked.withColumns({c: F.when(F.col("_gone").isNull(), F.col(c)).otherwise("") for c in NAMES}).drop("_gone")


def _quarantine_without_names(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """Set-aside rows of customer tables, whose key starts with the customer's id."""
    customer = F.when(F.col("table_name").isin(*CUSTOMER_TABLES), F.split("row_key", r"\|")[0].try_cast("bigint"))
    marked = rows.withColumn("_customer", customer).join(gone.select(F.col("customer_id").alias("_customer"), F.lit(True).alias("_gone")), "_customer", "left")
    blank = F.regexp_replace("row_json", _NAME_IN_JSON, '"$1":""')
    return marked.withColumn("row_json", F.when(F.col("_gone"), blank).otherwise(F.col("row_json"))).select(*rows.columns)


def erase_names(wh: Warehouse, gone: DataFrame, run_id: str) -> list[str]:
    """Takes the names of the customers in ``gone`` out of the stored tables, quarantine included.

    Writes a new version of each table that still holds such a name and returns
    these tables; a second call changes nothing. Folders of earlier versions and of
    stopped runs aren't deleted here, since other runs made them: whoever owns the
    storage deletes all folders of the returned tables except
    ``wh.live_folders(table)``.
    """
    changed = []
    for table in (*CUSTOMER_TABLES, "quarantine"):
        stored = wh.read(table)
        cleared = (_quarantine_without_names if table == "quarantine" else without_names)(stored, gone)
        if not cleared.exceptAll(stored).isEmpty():
            wh.write_version(table, cleared, run_id)
            changed.append(table)
    return changed


def rows_of(wh: Warehouse, gone: DataFrame) -> DataFrame:
    """The stored rows of the customers in ``gone``, from both customer tables."""
    current, history = (wh.read(t).join(gone, "customer_id", "left_semi").withColumn("table_name", F.lit(t)) for t in CUSTOMER_TABLES)
    return current.unionByName(history, allowMissingColumns=True).select(
        "table_name", "customer_id", "version", *NAMES, "activity_id", "is_active", "valid_from", "valid_to")
