"""Fixed-width composite keys of the warehouse facts.

Each part is rendered as text, left-padded with ``'0'`` to its width and cut to
that width when longer, then the parts are concatenated. A null part makes the
whole key null. Cutting means that different source tuples can share a key
(branch 123 reads as 12, series ``'001'`` equals ``'1'``); the audits report
such collisions instead of hiding them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.rules import DEFAULT_RULES, LoadRules


def composite_key(parts: Sequence[Column | str], widths: Sequence[int]) -> Column:
    """Concatenates zero-padded, width-cut text renderings of ``parts``."""
    if len(parts) != len(widths):
        raise ValueError("composite_key needs one width per part")
    padded = []
    for part, width in zip(parts, widths):
        column = F.col(part) if isinstance(part, str) else part
        padded.append(F.lpad(column.cast("string"), width, "0"))
    # concat, unlike concat_ws, is null as soon as one part is null.
    return F.concat(*padded)


def item_key(rules: LoadRules = DEFAULT_RULES, prefix: str = "") -> Column:
    """Item key from branch, series, order number and product columns."""
    cols = [f"{prefix}{c}" for c in ("branch_id", "series", "order_no", "product_id")]
    return composite_key(cols, rules.item_key_widths)


def order_key(rules: LoadRules = DEFAULT_RULES, prefix: str = "") -> Column:
    """Order key from branch, series and order number columns."""
    cols = [f"{prefix}{c}" for c in ("branch_id", "series", "order_no")]
    return composite_key(cols, rules.order_key_widths)
