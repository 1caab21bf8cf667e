"""Money arithmetic.

Order totals are computed in double, as the sales job always has, and rounded
on their shortest decimal form: Spark's ``bround``/``round`` on a double turn
the value into its shortest decimal text first, so 0.125 rounds half-even to
0.12 and 1.005 rounds half-up to 1.01.

Sums of already rounded amounts are taken as ``decimal(38, 2)``.  That makes
them exact and independent of the order in which partitions are combined, so
a report gives the same cents on 8 cores and on 8,000.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(38,2)"


def half_even(c: Column, scale: int = 2) -> Column:
    """Round half to even on the shortest decimal form of a double."""
    return F.bround(c, scale)


def half_up(c: Column, scale: int = 2) -> Column:
    """Round half away from zero on the shortest decimal form of a double."""
    return F.round(c, scale)


def order_total(
    quantity: Column | str = "quantity",
    unit_price: Column | str = "unit_price",
    discount: Column | str = "discount",
    discount_mode: str = "factor",
) -> Column:
    """quantity x unit_price x discount, rounded half-even to cents.

    ``discount_mode="factor"`` treats the discount as the share the buyer pays
    (0.07 means 7% of list price; NULL means full price).  ``"off"`` treats it
    as the share taken off (pays ``1 - discount``).  NULL quantity or price
    gives a NULL total; it is never replaced by 0.
    """
    q, p, d = (F.col(x) if isinstance(x, str) else x for x in (quantity, unit_price, discount))
    if discount_mode == "factor":
        factor = F.coalesce(d, F.lit(1.0))
    elif discount_mode == "off":
        factor = F.lit(1.0) - F.coalesce(d, F.lit(0.0))
    else:
        raise ValueError(f"unknown discount_mode {discount_mode!r}")
    return half_even(q * p * factor)


def exact_sum(c: Column | str) -> Column:
    """Exact sum of cent amounts; NULLs skipped, NULL when all are NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast(CENTS))
