"""Versioned Parquet storage of the warehouse tables.

Parquet files are immutable and Spark cannot safely overwrite a path its plan
is reading, so tables are stored as folders that are written once:

* a dimension (or any replaced table) is a sequence of full *versions*;
* the item fact is a sequence of appended *batches*, each partitioned by issue
  year, and of *replacements*, which hold some issue years as they are from then
  on. Years that a change doesn't touch keep their files.

A folder becomes part of a table only when a record naming it is appended to
the commit log (``<root>/_commits``), after its data write has finished. A run
that dies mid-write leaves an uncommitted folder nobody reads, so every
committed batch is atomic and a rerun sees exactly the committed rows.
Readers take the latest committed version plus what was committed after it,
without the years that a later replacement holds.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.schema import WAREHOUSE, struct

COMMIT_SCHEMA = struct(
    "table_name string, kind string, path string, run_id string, n_rows bigint, seq bigint, years array<int>, "
    "committed_at timestamp"
)
VERSION = "version"
BATCH = "batch"
REPLACEMENT = "replacement"


@dataclass(frozen=True)
class Commit:
    table_name: str
    kind: str
    path: str
    n_rows: int
    seq: int
    run_id: str = ""
    years: tuple[int, ...] = ()

    @property
    def part_id(self) -> str:
        return self.path.rsplit("part_id=", 1)[1]


class Warehouse:
    """The warehouse tables kept under one root folder."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = {name: spec.schema for name, spec in WAREHOUSE.items()}
        self.schemas.update(schemas or {})
        self._log: list[Commit] | None = None

    # -- commit log -------------------------------------------------------
    @property
    def commit_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self, table: str) -> list[Commit]:
        """Committed folders of ``table`` in commit order.

        The log is read once per Warehouse object and then kept up to date by
        its own commits (one writer per warehouse at a time).
        """
        if self._log is None:
            self._log = self._read_log()
        return [c for c in self._log if c.table_name == table]

    def _read_log(self) -> list[Commit]:
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commit_path)
            # What came before a table's last version is no longer read.
            last = F.max(F.when(F.col("kind") == VERSION, F.col("seq"))).over(Window.partitionBy("table_name"))
            live = log.withColumn("last", last).where("last IS NULL OR seq >= last")
            rows = live.select("table_name", "kind", "path", "n_rows", "seq", "run_id", "years").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        found = [Commit(*r[:-1], tuple(r["years"] or ())) for r in rows]
        return sorted(found, key=lambda c: c.seq)

    def _commit(self, table: str, kind: str, path: str, run_id: str, n_rows: int, years: Sequence[int]) -> None:
        seq = time.time_ns()
        record = self.spark.createDataFrame(
            [(table, kind, path, run_id, int(n_rows), seq, list(years))],
            "table_name string, kind string, path string, run_id string, n_rows bigint, seq bigint, years array<int>",
        ).withColumn("committed_at", F.current_timestamp())
        record.coalesce(1).write.mode("append").parquet(self.commit_path)
        self.commits(table)
        self._log.append(Commit(table, kind, path, int(n_rows), seq, run_id, tuple(years)))

    # -- reading ----------------------------------------------------------
    def _live(self, table: str) -> list[Commit]:
        """The last version of ``table`` and what was committed after it."""
        live: list[Commit] = []
        for c in self.commits(table):
            live = [c] if c.kind == VERSION else [*live, c]
        return live

    def live_folders(self, table: str, since: int = 0) -> list[str]:
        """Folders with current contents of ``table``, or those committed after ``since``."""
        return [c.path for c in self._live(table) if c.n_rows > 0 and c.seq > since]

    def committed(self, table: str, run_id: str) -> bool:
        """Has ``run_id`` committed anything to ``table``?"""
        return any(c.run_id == run_id for c in self.commits(table))

    def exists(self, table: str) -> bool:
        return bool(self.commits(table))

    def read(self, table: str, since: int = 0, years: Sequence[int] | None = None) -> DataFrame:
        """Current rows of ``table``; an empty typed frame if never written.

        All folders of a table sit under one table folder as values of the
        ``part_id`` partition column, so one scan with a common base path
        reads any set of committed folders. ``years`` limits the scan of the
        item fact to those issue years.
        """
        schema = self.schemas[table]
        folders = self.live_folders(table, since)
        if not folders:
            return self.spark.createDataFrame([], schema)
        read_schema = StructType(list(schema.fields) + _partition_fields(("part_id",) + self._partitions(table)))
        reader = self.spark.read.schema(read_schema).option("basePath", self.table_folder(table))
        rows = reader.parquet(*folders)
        older: list[str] = []
        for c in self._live(table):
            if c.kind == REPLACEMENT and older:
                rows = rows.where(~(F.col("part_id").isin(older) & F.col("issue_year").isin(list(c.years))))
            older.append(c.part_id)
        if years is not None:
            rows = rows.where(F.col("issue_year").isin(list(years)))
        return rows.select(*schema.names)

    def table_folder(self, table: str) -> str:
        return f"{self.root}/{table}"

    @staticmethod
    def _partitions(table: str) -> tuple[str, ...]:
        spec = WAREHOUSE.get(table)
        return spec.partition_by if spec else ()

    # -- writing ----------------------------------------------------------
    def _folder(self, table: str, kind: str, run_id: str) -> str:
        return f"{self.table_folder(table)}/part_id={kind}-{run_id}-{uuid.uuid4().hex[:8]}"

    def _guard(self, table: str, folder: str) -> None:
        if folder in self.live_folders(table):
            raise ValueError(f"refusing to write {table} over a folder it reads: {folder}")

    def _prepared(self, table: str, df: DataFrame) -> DataFrame:
        out = df.select(*self.schemas[table].names)
        if "issue_year" in self._partitions(table):
            out = out.withColumn("issue_year", F.year("issue_date"))
        return out

    def write_version(self, table: str, df: DataFrame, run_id: str) -> int:
        """Writes ``df`` as the new full version of ``table``; returns its row count."""
        return self._write(table, VERSION, df, run_id)

    def append_batch(self, table: str, df: DataFrame, run_id: str) -> int:
        """Appends ``df`` as one atomic batch of ``table``; returns its row count."""
        return self._write(table, BATCH, df, run_id)

    def replace_years(self, table: str, df: DataFrame, run_id: str, years: Sequence[int]) -> int:
        """Makes ``df`` all that ``table`` holds of the issue years ``years``; returns its row count."""
        return self._write(table, REPLACEMENT, df, run_id, years)

    def _write(self, table: str, kind: str, df: DataFrame, run_id: str, years: Sequence[int] = ()) -> int:
        folder = self._folder(table, kind, run_id)
        self._guard(table, folder)
        n_rows = _write_counted(self._prepared(table, df), folder, self._partitions(table))
        if n_rows > 0 or kind != BATCH:
            self._commit(table, kind, folder, run_id, n_rows, years)
        return n_rows

    def write_uncommitted(self, table: str, df: DataFrame, run_id: str) -> str:
        """Writes rows that are never committed: what a run killed between its
        data write and its commit leaves behind. Readers ignore the folder."""
        folder = self._folder(table, BATCH, run_id)
        _write_counted(self._prepared(table, df), folder, self._partitions(table))
        return folder


def _partition_fields(partitions) -> list:
    return [f for f in struct("part_id string, issue_year int").fields if f.name in partitions]


def _write_counted(df: DataFrame, folder: str, partitions) -> int:
    """Writes ``df`` to a new folder and counts its rows during the write."""
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("n"))
    writer = observed.write.mode("errorifexists")
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.parquet(folder)
    return int(obs.get.get("n", 0) or 0)
