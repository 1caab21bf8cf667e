"""Days on which sales are far from usual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.money import exact_sum, order_total
from storelens.functions.parsing import stripped
from storelens.operators.orders import dated_orders


def _median(values: Column) -> Column:
    """The middle of an array, or half-way between its two middle values."""
    ranked, n = F.array_sort(values), F.size(values)
    return (F.get(ranked, F.floor((n - 1) / 2).cast("int")) + F.get(ranked, F.floor(n / 2).cast("int"))) / 2


def unusual_revenue_days(
    purchases: DataFrame, products: DataFrame, as_of: str = "2025-12-31", weeks: int = 8, times: float = 5.0, least_change: float = 0.5
) -> DataFrame:
    """Days on which a category earned far more or less than is usual for that weekday.

    Usual is the median of the same weekday in the ``weeks`` weeks before, and
    the spread is the median distance from it, both as logarithms of revenue + 1:
    a single bulk order is then no alarm where they are common.  A day is listed if it is more than
    ``times`` the spread away, and at least the share ``least_change`` of the usual revenue.
    Days without orders count as zero, from a category's first day to ``as_of``,
    so an outage shows as well as a rush.  Categories that differ in case or
    surrounding white space are one.

    Orders are summed per product and day, then per category and day; the
    calendar that windows run over has one row for each of those."""
    last = F.lit(as_of).cast("date")
    per_product = (
        dated_orders(purchases, "product_id", "quantity", "unit_price", "discount")
        .where(F.col("day") <= last)
        .groupBy("product_id", "day")
        .agg(F.count(F.lit(1)).alias("_n"), exact_sum(order_total()).alias("_paid"))
    )
    named = products.select("product_id", F.lower(stripped("category")).alias("category")).where("category <> ''")
    days = per_product.join(named, "product_id").groupBy("category", "day").agg(F.sum("_n").alias("_n"), F.sum("_paid").alias("_paid"))
    earned = F.map_from_entries(F.collect_list(F.struct("day", F.struct("_n", "_paid"))))  # one entry a day at most
    calendar = (
        days.groupBy("category")
        .agg(F.min("day").alias("_first"), earned.alias("_earned"))
        .select("category", "_earned", F.explode(F.sequence("_first", last)).alias("day"))
        .withColumn("_day", F.try_element_at("_earned", F.col("day")))
        .select(
            "category", "day", F.coalesce("_day._n", F.lit(0)).alias("n_orders"), F.coalesce(F.col("_day._paid").cast("double"), F.lit(0.0)).alias("revenue")
        )
    )
    before = Window.partitionBy("category", F.dayofweek("day")).orderBy("day").rowsBetween(-weeks, -1)
    distance = lambda revenue: F.abs(F.log1p(revenue) - F.log1p("usual_revenue"))
    change = F.abs(F.col("revenue") - F.col("usual_revenue"))
    return (
        calendar.withColumn("_past", F.collect_list("revenue").over(before))
        .where(F.size("_past") == weeks)
        .withColumn("usual_revenue", _median(F.col("_past")))
        .withColumn("spread", _median(F.transform("_past", distance)))
        .where((F.col("usual_revenue") > 0) & (distance(F.col("revenue")) > times * F.col("spread")) & (change >= least_change * F.col("usual_revenue")))
        .select("category", "day", "n_orders", "revenue", "usual_revenue", "spread")
    )
