"""Extract of a large table in ranges of one numeric column.

Over Parquet one scan is dealt into ranges; over JDBC each range, and one for
null values, becomes a query of its own (see :mod:`starload.sources.jdbc`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def slice_predicates(column: str, lower: int, upper: int, n: int) -> list[str]:
    """SQL predicates that split ``column`` into ``n`` ranges plus nulls.

    The first range is open below and the last open above, so values outside
    ``[lower, upper]`` are still covered; every non-null value falls in
    exactly one range.
    """
    n = max(1, n)
    stride = max(1, (upper - lower + 1) // n) if upper >= lower else 1
    bounds = [lower + i * stride for i in range(1, n)]
    preds = []
    prev = None
    for b in bounds:
        preds.append(f"{column} < {b}" if prev is None else f"{column} >= {prev} AND {column} < {b}")
        prev = b
    preds.append(f"{column} >= {prev}" if prev is not None else f"{column} IS NOT NULL")
    preds.append(f"{column} IS NULL")
    return preds


def read_in_slices(df: DataFrame, column: str, rows_per_slice: int) -> DataFrame:
    """All rows of ``df`` in partitions that are each a range of ``column``.

    Their number follows from that of the rows, which Parquet tells without
    reading them, so slices stay alike in size while a table grows.
    """
    return df.repartitionByRange(max(1, -(-df.count() // rows_per_slice)), column)
