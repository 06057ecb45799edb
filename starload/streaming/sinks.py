"""Sinks of the streaming loads.

Spark's own state remembers what a stream has seen of each key, so a micro-batch
only writes the rows that it changed and never reads what is stored. Changes
collect in a table of their own; ``publish`` puts them into the sink, which
holds one row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from starload.operators.dedup import keep_first
from starload.plans.warehouse import VERSION, Warehouse


def changes_table(sink: str) -> str:
    return f"{sink}_changes"


def start(rows: DataFrame, checkpoint: str, apply: Callable[[DataFrame, str], object], mode: str = "update") -> StreamingQuery:
    """Processes what has arrived; ``apply`` gets each micro-batch with an id
    that stays the same if the micro-batch is repeated after a stop."""
    name = "-".join(checkpoint.rstrip("/").rsplit("/", 2)[-2:])
    return (
        rows.writeStream.outputMode(mode)
        .foreachBatch(lambda batch, epoch: apply(batch, f"{name}-epoch-{epoch}"))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def append_once(wh: Warehouse, table: str, batch: DataFrame, batch_id: str) -> None:
    if not wh.committed(table, batch_id):
        wh.append_batch(table, batch, batch_id)


def publish(wh: Warehouse, sink: str, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Merges the changes since the last call into the sink and returns its rows."""
    last = max((c.seq for c in wh.commits(sink) if c.kind == VERSION), default=0)
    if wh.live_folders(changes_table(sink), since=last):
        changes = wh.read(changes_table(sink), since=last)
        wh.write_version(sink, keep_first(wh.read(sink).unionByName(changes), key, order), "publish")
    return wh.read(sink)
