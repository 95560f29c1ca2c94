"""Missing values and exact money arithmetic.

Feeds mark missing numbers as NULL or NaN.  Everything downstream treats NaN
as missing, so numbers are normalised to NULL once, on entry.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DecimalType

# Money is summed exactly: amounts are written with a few decimals, and a
# decimal sum makes equal totals compare equal regardless of summation order.
MONEY = DecimalType(38, 6)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """The value, or NULL where it is NaN."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def is_present(c: str | Column, numeric: bool = True) -> Column:
    """True where the value is neither NULL nor (for floating columns) NaN."""
    c = col_of(c)
    if numeric:
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def exact_money(c: str | Column) -> Column:
    """An amount as an exact decimal; NaN and NULL become NULL."""
    return nan_to_null(c).try_cast(MONEY)


def inexact_money(c: str | Column) -> Column:
    """What the exact decimal of an amount leaves out: zero for ordinary money.

    Very large and infinite amounts have no such decimal, and digits beyond its
    scale are rounded away; both stay in a sum by way of this part.
    """
    amount = nan_to_null(c)
    return amount - F.coalesce(exact_money(c).cast("double"), F.lit(0.0))


def money_sum(c: str | Column) -> Column:
    """Sum of the present amounts as a double, NULL without any; exact for ordinary money."""
    return F.coalesce(F.sum(exact_money(c)).cast("double"), F.lit(0.0)) + F.sum(inexact_money(c))
