"""Approximate reports for very large feeds.

Each one is a single aggregate whose partial state is a small sketch, merged
map-side and then across tasks:

* distinct buyers: HyperLogLog++ (``approx_count_distinct``), a fixed number
  of registers per group however many rows it has;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``), whose rank
  error is at most ``n / accuracy`` and which always return a value that
  occurs in the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.parsing import month_label
from storelens.operators.sales import order_totals

# 1% relative standard deviation: HyperLogLog++ with 2^14 registers per group.
DISTINCT_RSD = 0.01
# Quantile summaries sized for a rank error of at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_product_reach(purchases: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buyers per product: one HyperLogLog++ sketch per product."""
    return purchases.groupBy("product_id").agg(
        F.approx_count_distinct("customer_id", rsd).alias("n_customers_approx")
    )


def approx_monthly_buyers(purchases: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buyers per ``yyyy-MM`` month (NULL for undated rows)."""
    return purchases.groupBy(month_label("order_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("n_buyers_approx")
    )


def approx_total_quantiles(
    purchases: DataFrame, products: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """p50, p90 and p99 of the order totals of each category.  Totals are
    joined to the catalogue (a small, fixed table), and each category keeps
    one quantile summary."""
    priced = order_totals(purchases).where(F.col("total_price").isNotNull())
    matched = priced.select("product_id", "total_price").join(
        products.select("product_id", "category"), "product_id"
    )
    q = F.percentile_approx("total_price", [0.5, 0.9, 0.99], accuracy)
    return (
        matched.groupBy("category")
        .agg(F.count(F.lit(1)).alias("n_totals"), q.alias("_q"))
        .select(
            "category",
            "n_totals",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_top_products(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most ordered products in one pass over the feed.

    Per-product counts are combined map-side (one partial row per product per
    task), so the shuffle carries at most products x tasks rows and the
    counts come out exact; ``orderBy`` + ``limit`` then plans as a top-k.
    """
    counts = purchases.groupBy("product_id").agg(F.count(F.lit(1)).alias("times_ordered_approx"))
    return counts.orderBy(F.col("times_ordered_approx").desc(), "product_id").limit(k)


def monthly_buyer_sketches(purchases: DataFrame, size: int = 15) -> DataFrame:
    """(month, buyers): a theta sketch of each month's buyers, at most ``2 ** size`` hashes however many there are."""
    month = month_label("order_date")
    return purchases.select(month.alias("month"), "customer_id").where("month IS NOT NULL").groupBy("month").agg(
        F.theta_sketch_agg("customer_id", size).alias("buyers")
    )


def buyer_overlap(sketches: DataFrame, size: int = 15) -> DataFrame:
    """Buyers of either and of both months for every pair of months, from their sketches alone.

    There is one row per month, so pairing them is small at any size of the feed."""
    a, b = (sketches.select(F.col("month").alias(f"month_{s}"), F.col("buyers").alias(s)) for s in "ab")
    return a.join(b, F.col("month_a") < F.col("month_b")).select(
        "month_a",
        "month_b",
        F.theta_sketch_estimate(F.theta_union("a", "b", size)).alias("n_either_approx"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("n_both_approx"),
    )
