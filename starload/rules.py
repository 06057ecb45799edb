"""Business rules of the sales load, gathered in one immutable object."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class LoadRules:
    """Constants that decide what the warehouse holds.

    The defaults are the rules of the ERP load: invoiced orders (status 6)
    issued from 2025 on, seven sale and return natures, product group 1 plus
    three allow-listed products, and the fallback return reason 999999.
    """

    # First issue date loaded into the item fact.
    min_issue_date: date = date(2025, 1, 1)
    # Workflow status of an invoiced order.
    invoiced_status: int = 6
    # Order natures that count as sales and as returns.
    sale_natures: tuple[str, ...] = ("VE", "VTE", "VIN", "VTI")
    return_natures: tuple[str, ...] = ("DEV", "DTR", "DV")
    # Product scope: the core group plus products outside it that are traded.
    product_group: int = 1
    extra_products: tuple[int, ...] = (1801, 704, 1723)
    # Dimension member used when a line has no valid return reason.
    fallback_reason_id: int = 999999
    fallback_reason_desc: str = "SEM MOTIVO"
    # Widths of branch, series, order number and product in the item key.
    item_key_widths: tuple[int, int, int, int] = (2, 3, 10, 11)

    @property
    def natures(self) -> tuple[str, ...]:
        """Every nature the item fact loads: sales first, then returns."""
        return self.sale_natures + self.return_natures

    @property
    def order_key_widths(self) -> tuple[int, int, int]:
        """Widths of branch, series and order number in the order key."""
        return self.item_key_widths[:3]


DEFAULT_RULES = LoadRules()
