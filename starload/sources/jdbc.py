"""Relational sources and sinks over JDBC.

Reads are split into parallel slices with explicit predicates (one query
per slice, null keys in their own slice), so no executor pulls the whole
table through one connection. Writes go in JDBC batches; the warehouse's own
keys are enforced by the database, and the same constraints are checked in
Spark before writing so a load never stops half-way on a key violation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.operators.checks import assert_valid
from starload.schema import SOURCE_SCHEMAS, WAREHOUSE
from starload.sources.parquet import conform
from starload.sources.slices import slice_predicates


def read_source(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    slice_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    slices: int = 8,
    fetch_size: int = 10000,
) -> DataFrame:
    """Reads one ERP table over JDBC, cast to its declared schema.

    With ``slice_column`` and ``bounds`` the read runs as ``slices`` range
    queries plus one for null keys.
    """
    props = dict(properties)
    props.setdefault("fetchsize", str(fetch_size))
    if slice_column and bounds:
        preds = slice_predicates(slice_column, bounds[0], bounds[1], slices)
        df = spark.read.jdbc(url, table, predicates=preds, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return conform(df, SOURCE_SCHEMAS[table]) if table in SOURCE_SCHEMAS else df


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    mode: str = "append",
    batch_size: int = 5000,
    partitions: int | None = None,
) -> None:
    """Writes a warehouse table over JDBC in batches after checking its
    constraints in Spark."""
    if table in WAREHOUSE:
        assert_valid(df, WAREHOUSE[table])
        df = df.select(*WAREHOUSE[table].columns)
    props = dict(properties)
    props["batchsize"] = str(batch_size)
    if partitions:
        df = df.repartition(partitions)
    df.write.jdbc(url, table, mode=mode, properties=props)
