"""Exact ratios and money sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed exactly as a decimal with this many fractional digits, then rounded.
MONEY_TYPE = "decimal(30,10)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` rounded half up to 2 places, exactly.

    Works on the integer ratio, not on a binary double: 29/200 gives 0.15 and
    3/40 gives 0.08. Null when the denominator is 0 or null. Both inputs are
    non-negative counts.
    """
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    scaled = n * 200 + d
    halves = d * 2
    # integer division by subtracting the remainder keeps every step exact
    hundredths = F.try_divide(scaled - F.try_mod(scaled, halves), halves)
    return F.when(d != 0, (hundredths / F.lit(100.0)).cast("double"))


def money(amount: Column | str) -> Column:
    """A purchase amount as an exact decimal for summing."""
    return _col(amount).cast(MONEY_TYPE)


def round_money(total: Column | str) -> Column:
    """An exact decimal total rounded half up to 2 places, as a double."""
    return F.round(_col(total), 2).cast("double")
