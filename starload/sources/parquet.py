"""Parquet access to the ERP extract.

Every table is read through its declared schema: columns are selected by name
and cast to the declared type, so a scan reads only the columns a plan uses and
Catalyst can push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starload.schema import SOURCE_SCHEMAS


OPTIONAL_COLUMNS = {"line_no"}


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Selects the declared columns in declared order, cast to declared types.

    Older extracts have no ``line_no``, which then is null; any other declared
    column that the input lacks is an error. The projection is one
    ``selectExpr``; casts to the type a column already has are removed by
    the optimizer.
    """
    present = {c.lower() for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present | OPTIONAL_COLUMNS]
    if missing:
        raise ValueError(f"source columns missing: {', '.join(missing)}")
    exprs = []
    for f in schema.fields:
        type_sql = f.dataType.simpleString()
        source = f"`{f.name}`" if f.name.lower() in present else "NULL"
        exprs.append(f"CAST({source} AS {type_sql}) AS `{f.name}`")
    return df.selectExpr(*exprs)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads one Parquet table and conforms it to ``schema``."""
    return conform(spark.read.parquet(path), schema)


class ErpSource:
    """The operational tables of one extract folder (``<folder>/<table>.parquet``).

    Every access builds a fresh scan, so a table can appear several times in
    one plan (self-joins) without attribute clashes; ``memo`` holds plans
    derived once per source object, such as the first-load dimensions.
    """

    def __init__(self, spark: SparkSession, folder: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._overrides = dict(overrides or {})
        self.memo: dict[object, object] = {}

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return conform(self._overrides[name], SOURCE_SCHEMAS[name])
        return read_table(self.spark, f"{self.folder}/{name}.parquet", SOURCE_SCHEMAS[name])

    def with_table(self, name: str, df: DataFrame) -> ErpSource:
        """A copy of this source in which ``name`` is replaced by ``df``."""
        overrides = dict(self._overrides)
        overrides[name] = df
        return ErpSource(self.spark, self.folder, overrides)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
