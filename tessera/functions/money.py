"""Exact money arithmetic.

Amounts arrive as doubles with two decimals (dollars) or as integers (wei).  Sums are
taken over decimals so that totals are exact and independent of summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dollar amounts: two decimals, as wide as their totals, so no amount drops out of a sum.
CENTS = "decimal(22,2)"
# Wei: bigint operands widened so their product (up to 38 digits) cannot overflow.
WEI_OPERAND = "decimal(20,0)"
WEI = "decimal(38,0)"


def dollars(col: Column | str) -> Column:
    """A two-decimal amount as ``decimal(22,2)``; values that do not fit become NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(CENTS)


def exact_dollar_sum(col: Column | str) -> Column:
    """Exact sum of two-decimal amounts, NULLs ignored, NULL when all are NULL: ``decimal(22,2)``."""
    return F.sum(dollars(col)).cast(CENTS)


def wei_product(a: Column | str, b: Column | str) -> Column:
    """Exact ``a * b`` of two integer wei quantities as ``decimal(38,0)``; NULL if either is NULL."""
    ca = F.col(a) if isinstance(a, str) else a
    cb = F.col(b) if isinstance(b, str) else b
    return (ca.cast(WEI_OPERAND) * cb.cast(WEI_OPERAND)).cast(WEI)


def exact_wei_sum(col: Column | str) -> Column:
    """Exact sum of ``decimal(38,0)`` wei amounts, NULLs ignored."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(WEI)
