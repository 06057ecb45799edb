"""Null handling and value defaults of the warehouse columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_if_missing(c: Column | str) -> Column:
    """A measure with both null and NaN replaced by 0.0."""
    return F.coalesce(F.nanvl(_col(c).cast("double"), F.lit(0.0)), F.lit(0.0))


def active_flag(c: Column | str) -> Column:
    """Source activity flag as boolean: any non-zero value is active and a
    missing flag takes the warehouse default, active."""
    return F.coalesce(_col(c) != 0, F.lit(True))


def blank_if_null(c: Column | str) -> Column:
    """Text with null replaced by the empty string."""
    return F.coalesce(_col(c), F.lit(""))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")
