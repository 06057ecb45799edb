"""Plain-SQL statements of results, each made standalone over the ERP tables."""

from __future__ import annotations

import re
from pathlib import Path

_FOLDER = Path(__file__).resolve().parent
# Results that other statements read by name, in dependency order.
_VIEWS = (
    "dim_activity", "dim_customer_load", "dim_salesrep", "dim_return_reason", "dim_product",
    "fact_order", "fact_sales_item", "dim_customer_history",
)


def names() -> list[str]:
    return sorted(p.stem for p in _FOLDER.glob("*.sql"))


def _text(name: str) -> str:
    lines = (_FOLDER / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.strip().startswith("--")).strip()


def standalone(name: str) -> str:
    """The statement of ``name`` preceded by the results it reads, as CTEs."""
    body = _text(name)
    needed = [
        v for v in _VIEWS
        if v != name and re.search(rf"\b{v}\b", body) and not re.search(rf"\b{v}\s+AS\s*\(", body, re.I)
    ]
    if not needed:
        return body
    ctes = ",\n".join(f"{v} AS (\n{_text(v)}\n)" for v in needed)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:]}"
    return f"WITH {ctes}\n{body}"
