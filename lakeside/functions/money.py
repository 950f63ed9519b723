"""Exact decimal money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REVENUE_TYPE = "decimal(38,4)"


def line_revenue(quantity: str = "quantity", unit_price: str = "unit_price",
                 discount: str = "discount") -> Column:
    """quantity * unit_price * (1 - discount) with a null discount as 0.

    Every factor stays decimal, so sums of it are exact; the product of a
    price with two places and a discount with two places has four.
    """
    qty = F.col(quantity).cast("decimal(10,0)")
    disc = F.coalesce(F.col(discount), F.lit(0).cast("decimal(4,2)"))
    return qty * F.col(unit_price) * (F.lit(1).cast("decimal(1,0)") - disc)


def exact_sum(c) -> Column:
    """Sum cast to the revenue type used by every money total."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast(REVENUE_TYPE)
