"""Order-independent means.

A double ``avg`` depends on the order in which partitions are combined, so
the same report can differ in its last bits between runs or cluster sizes.
Here values are summed exactly as decimals (each double taken at its
shortest decimal form, kept to ``scale`` places), the sum is turned into a
double once and divided by the count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_sum_decimal(c: Column | str, scale: int) -> Column:
    """Exact sum of the values taken as ``decimal(38, scale)``; NULL when all are NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast(f"decimal(38,{scale})"))


def exact_mean(c: Column | str, scale: int = 6) -> Column:
    """Mean of the non-NULL values; NULL when there are none."""
    col = F.col(c) if isinstance(c, str) else c
    return exact_sum_decimal(col, scale).cast("double") / F.count(col).cast("double")
