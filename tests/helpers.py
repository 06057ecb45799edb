"""Small hand-built ERP extracts for rule tests."""

from __future__ import annotations

from starload.schema import SOURCE_SCHEMAS
from starload.sources import ErpSource


def source(spark, **tables) -> ErpSource:
    """An extract whose tables are the given rows (lists of tuples in the
    declared column order); tables not given are empty."""
    src = ErpSource(spark, "/nonexistent-extract")
    for name, schema in SOURCE_SCHEMAS.items():
        rows = tables.get(name, [])
        src = src.with_table(name, spark.createDataFrame(rows, schema))
    return src


def shop(spark, **tables) -> ErpSource:
    """An extract with one branch, customer, sales rep and product and two return reasons."""
    known = {
        "erp_branch": [(1, "Matriz")], "erp_person": [(1, "Cliente", None, None, 1)], "erp_staff": [(1, "Casa")],
        "erp_product": [(10, "Produto", 1, 1)], "erp_return_reason": [(1, "Avaria"), (2, "Atraso")],
    }
    return source(spark, **(known | tables))
