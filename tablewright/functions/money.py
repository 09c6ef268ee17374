"""Exact decimal money.

Amounts never pass through floating point.  Casting a decimal to a smaller
scale rounds half away from zero, which is the rounding the loads promise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_decimal(c, precision: int, scale: int) -> Column:
    """Cast to decimal(precision, scale), rounding half away from zero."""
    return _col(c).cast(f"decimal({precision},{scale})")


def to_money(c) -> Column:
    """Cast to decimal(18,2), rounding half away from zero."""
    return _col(c).cast(MONEY)


def decimal_text(c, scale: int = 2) -> Column:
    """Plain text of a decimal with a fixed number of decimals, e.g.
    '11202.40' or '-5.00'; no grouping separators, NULL stays NULL."""
    return _col(c).cast(f"decimal(38,{scale})").cast("string")
