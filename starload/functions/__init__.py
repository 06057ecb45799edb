"""Column expressions shared by the loads, reports and audits."""

from starload.functions.keys import composite_key, item_key, order_key
from starload.functions.values import active_flag, blank_if_null, month_start, zero_if_missing

__all__ = [
    "active_flag",
    "blank_if_null",
    "composite_key",
    "item_key",
    "month_start",
    "order_key",
    "zero_if_missing",
]
