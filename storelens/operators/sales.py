"""Sales reports over the purchase feed, the product catalogue and the
customer master.

Every purchases row counts (re-deliveries and corrections included) unless a
report says otherwise.  Where a report joins a dimension, purchases are first
aggregated to the join key, so the join and the shuffle carry one row per key
instead of one per purchase; a hot customer or product then costs no more
than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.money import exact_sum, half_up, order_total
from storelens.functions.parsing import iso_date, month_label, number

PRICED_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "discount",
    "order_date",
    "comment",
    "received_at",
]


def order_totals(purchases: DataFrame, discount_mode: str = "factor") -> DataFrame:
    """Every purchase row with ``total_price``."""
    return purchases.select(
        *PRICED_COLUMNS, order_total(discount_mode=discount_mode).alias("total_price")
    )


def normalize_province(shoppers: DataFrame) -> DataFrame:
    """Upper-case the province in place; no trimming or accent folding."""
    return shoppers.withColumn("province", F.upper("province"))


def shopper_keys(shoppers: DataFrame) -> DataFrame:
    """Shoppers with their text id read as an integer, ``customer_id`` bigint,
    and the upper-cased province.  Ids that are not integers drop out."""
    return shoppers.select(
        F.trim("customer_id").try_cast("bigint").alias("customer_id"),
        F.upper("province").alias("province"),
    ).where(F.col("customer_id").isNotNull())


def with_customers(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Purchases joined to the buyer's upper-cased province; the shopper's
    text id is read as an integer, and purchases of unknown buyers drop out."""
    return purchases.join(shopper_keys(shoppers), "customer_id")


def customer_spend(priced: DataFrame) -> DataFrame:
    """Exact total of the priced rows per customer; NULL when all totals are NULL."""
    return priced.groupBy("customer_id").agg(exact_sum("total_price").cast("double").alias("total_paid"))


def product_popularity(purchases: DataFrame) -> DataFrame:
    """Rows per product, most first, ties by ascending product id."""
    return (
        purchases.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("times_ordered"))
        .orderBy(F.col("times_ordered").desc(), F.col("product_id").asc())
    )


def most_ordered_product(purchases: DataFrame) -> DataFrame:
    """The product with most rows, smallest id on a tie (planned as a top-k)."""
    counts = purchases.groupBy("product_id").agg(F.count(F.lit(1)).alias("times_ordered"))
    return counts.orderBy(F.col("times_ordered").desc(), F.col("product_id").asc()).limit(1)


def mean_age_by_province(shoppers: DataFrame) -> DataFrame:
    """Mean numeric age per upper-cased province over all shoppers, half-even."""
    return (
        shoppers.groupBy(F.upper("province").alias("province"))
        .agg(F.bround(F.avg(number("age")), 2).alias("mean_age"))
    )


def _per_product(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("quantity").alias("units")
    )


def orders_per_category(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Order rows (not units) per category of matched products.  A NULL
    category that is matched gives a row with 0, as ``count(category)`` does."""
    matched = _per_product(purchases).join(products.select("product_id", "category"), "product_id")
    return matched.groupBy("category").agg(
        F.coalesce(F.sum(F.when(F.col("category").isNotNull(), F.col("n_rows"))), F.lit(0))
        .cast("bigint")
        .alias("times_ordered")
    )


def units_per_product(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Units per known product and its category, summed per product before the join."""
    return (
        _per_product(purchases)
        .join(products.select("product_id", "category"), "product_id")
        .select("category", "product_id", F.col("units").alias("units_sold"))
    )


def _ranked(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Units per product with its position within the category.  There is one row
    per product of the catalogue, which doesn't grow with the feed."""
    best = Window.partitionBy("category").orderBy(F.col("units_sold").desc_nulls_last())
    return units_per_product(purchases, products).withColumn("position", F.rank().over(best))


def _in_order(ranked: DataFrame) -> DataFrame:
    return ranked.orderBy(F.col("category").asc_nulls_first(), "position", "product_id")


def category_ranking(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Products ranked by units within their category: ties share a position
    and leave a gap (1, 1, 3); NULL units rank last."""
    return _in_order(_ranked(purchases, products))



def top_products_per_category(purchases: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """Rows of the category ranking with position at most ``k``."""
    return _in_order(_ranked(purchases, products).where(F.col("position") <= k))


def monthly_spend(priced: DataFrame) -> DataFrame:
    """Exact spend per (``yyyy-MM`` month, customer); undated rows form a NULL month."""
    return priced.groupBy(month_label("order_date").alias("month"), "customer_id").agg(
        exact_sum("total_price").cast("double").alias("spent")
    )


def running_spend(priced: DataFrame) -> DataFrame:
    """Monthly spend with the customer's running total (NULL month first)."""
    w = (
        Window.partitionBy("customer_id")
        .orderBy(F.col("month").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Range-partitioning the monthly rows (at most one per month per customer)
    # by customer serves both the window and the final order.
    return (
        monthly_spend(priced)
        .repartitionByRange(F.col("customer_id").asc_nulls_first())
        .withColumn("cumulative_spent", exact_sum("spent").over(w).cast("double"))
        .orderBy(F.col("customer_id").asc_nulls_first(), F.col("month").asc_nulls_first())
    )


def orders_per_customer(purchases: DataFrame) -> DataFrame:
    """Rows per customer."""
    return purchases.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_orders"))


def product_revenue(priced: DataFrame) -> DataFrame:
    """Exact revenue per product, rounded half up."""
    return priced.groupBy("product_id").agg(
        half_up(exact_sum("total_price")).cast("double").alias("revenue")
    )


def _buyers(purchases: DataFrame) -> DataFrame:
    return purchases.select("customer_id").distinct()


def buyers_by_province(purchases: DataFrame, shoppers: DataFrame, per_customer: bool = True) -> DataFrame:
    """Distinct matched buyers counted per province.  With ``per_customer``
    the count is also grouped by customer, so each buyer gives a row of 1."""
    matched = _buyers(purchases).join(shopper_keys(shoppers), "customer_id")
    keys = ["province", "customer_id"] if per_customer else ["province"]
    return (
        matched.groupBy(*keys)
        .agg(F.count_distinct("customer_id").alias("n_customers"))
        .select("province", "n_customers")
        .orderBy(F.col("n_customers").desc())
    )


def orders_per_month(purchases: DataFrame) -> DataFrame:
    """Rows per month number (years pooled), in month order; undated rows are NULL."""
    return (
        purchases.groupBy(F.month(iso_date("order_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("n_orders"))
        .select("n_orders", "month")
        .orderBy(F.col("month").asc_nulls_first())
    )


def product_reach(purchases: DataFrame) -> DataFrame:
    """Exact distinct buyers per product, largest first."""
    return (
        purchases.groupBy("product_id")
        .agg(F.count_distinct("customer_id").alias("n_customers"))
        .orderBy(F.col("n_customers").desc(), "product_id")
    )


def purchase_cadence(purchases: DataFrame) -> DataFrame:
    """Rows per customer and the mean gap between consecutive dated orders,
    which is (latest - earliest) / (k - 1) for k dated rows: one aggregate,
    no window, so a hot customer is combined map-side like any other."""
    dated = iso_date("order_date")
    agg = purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count(dated).alias("_k"),
        F.min(dated).alias("_first"),
        F.max(dated).alias("_last"),
    )
    gap = F.datediff("_last", "_first") / (F.col("_k") - 1)
    return agg.select(
        "customer_id", "n_orders", F.when(F.col("_k") >= 2, F.bround(gap, 2)).alias("mean_gap_days")
    )


def product_province_pairs(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """One (product as int, province) row per purchase row of a known customer."""
    return with_customers(purchases, shoppers).select(
        F.col("product_id").cast("int").alias("product_id"), "province"
    )


def product_province_pair_count(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Row count of :func:`product_province_pairs`, from per-customer counts."""
    per_customer = purchases.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    matched = per_customer.join(shopper_keys(shoppers), "customer_id")
    return matched.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"))


def customer_spend_by_province(priced: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Buyers, rows and exact spend per province, from per-customer partial sums."""
    per_customer = priced.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), exact_sum("total_price").alias("_spent")
    )
    return (
        per_customer.join(shopper_keys(shoppers), "customer_id")
        .groupBy("province")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.sum("_n").alias("n_orders"),
            F.sum("_spent").cast("double").alias("total_spent"),
        )
    )


def category_monthly_revenue(priced: DataFrame, products: DataFrame) -> DataFrame:
    """Rows and exact revenue per (category, month), from per-product partial sums."""
    per_product_month = priced.groupBy("product_id", month_label("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("_n"), exact_sum("total_price").alias("_rev")
    )
    return (
        per_product_month.join(products.select("product_id", "category"), "product_id")
        .groupBy("category", "month")
        .agg(F.sum("_n").alias("n_orders"), F.sum("_rev").cast("double").alias("revenue"))
    )


def province_category_units(purchases: DataFrame, products: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Units and rows per (province, category), from per-(customer, product) sums."""
    pairs = purchases.groupBy("customer_id", "product_id").agg(
        F.sum("quantity").alias("_units"), F.count(F.lit(1)).alias("_n")
    )
    return (
        pairs.join(products.select("product_id", "category"), "product_id")
        .join(shopper_keys(shoppers), "customer_id")
        .groupBy("province", "category")
        .agg(F.sum("_units").alias("units_sold"), F.sum("_n").alias("n_orders"))
    )


def province_monthly_spend_rollup(priced: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Spend per (province, month) with a subtotal per province and a grand
    total (``ROLLUP``); ``level`` is 0 for a (province, month) row, 1 for a
    province subtotal and 3 for the grand total, so NULL provinces or months
    stay distinguishable from subtotal rows.  Purchases are summed per
    customer and month before the join to the customer master."""
    per_customer = priced.groupBy("customer_id", month_label("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("_n"), exact_sum("total_price").alias("_spent")
    )
    matched = per_customer.join(shopper_keys(shoppers), "customer_id")
    return matched.rollup("province", "month").agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("_n").alias("n_orders"),
        F.sum("_spent").cast("double").alias("spent"),
    )
