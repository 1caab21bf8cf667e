"""Sales jobs over ``purchases``, ``products`` and ``shoppers``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import alerts, analytics, approximate, baskets, history, layout, matching, orders, patterns, quality, recommend, sales
from storelens.session import fresh_dir
from storelens.sources.files import sql_over_views
from storelens.sources.tables import read_table


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def _shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shoppers")


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase row with its price: quantity x unit price x discount factor, half-even cents."""
    return sales.order_totals(_purchases(spark, data_dir))


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total paid per customer over all purchase rows, in exact cents."""
    return sales.customer_spend(sales.order_totals(_purchases(spark, data_dir)))


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows per product, most ordered first (ties by product id)."""
    return sales.product_popularity(_purchases(spark, data_dir))


def most_ordered_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product on the most purchase rows; the smallest id wins a tie."""
    return sales.most_ordered_product(_purchases(spark, data_dir))


def mean_age_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean numeric age of all shoppers per upper-cased province, half-even."""
    return sales.mean_age_by_province(_shoppers(spark, data_dir))


def orders_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows per category of known products (rows, not units)."""
    return sales.orders_per_category(_purchases(spark, data_dir), _products(spark, data_dir))


def units_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per known product within its category."""
    return sales.units_per_product(_purchases(spark, data_dir), _products(spark, data_dir))


def category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products ranked by units within their category (ties share a rank), ordered."""
    return sales.category_ranking(_purchases(spark, data_dir), _products(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The category ranking cut at position ``k``, keeping ties at the cut."""
    return sales.top_products_per_category(_purchases(spark, data_dir), _products(spark, data_dir), k)


def monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per calendar month and customer; undated rows form a NULL month."""
    return sales.monthly_spend(sales.order_totals(_purchases(spark, data_dir)))


def running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend with each customer's running total, ordered by customer and month."""
    return sales.running_spend(sales.order_totals(_purchases(spark, data_dir)))


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows per customer, unknown customers included."""
    return sales.orders_per_customer(_purchases(spark, data_dir))


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per product from the priced rows, rounded half up."""
    return sales.product_revenue(sales.order_totals(_purchases(spark, data_dir)))


def buyers_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched buyers counted per province and customer: one row of 1 per buyer."""
    return sales.buyers_by_province(_purchases(spark, data_dir), _shoppers(spark, data_dir), per_customer=True)


def buyers_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct matched buyers per upper-cased province."""
    return sales.buyers_by_province(_purchases(spark, data_dir), _shoppers(spark, data_dir), per_customer=False)


def orders_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows per month of the year with years pooled, in month order."""
    return sales.orders_per_month(_purchases(spark, data_dir))


def product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct buyers per product, largest first."""
    return sales.product_reach(_purchases(spark, data_dir))


def purchase_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per customer and the mean number of days between consecutive dated orders."""
    return sales.purchase_cadence(_purchases(spark, data_dir))


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's orders in sequence with the change against the previous and next order."""
    return history.order_history(_purchases(spark, data_dir))


def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the same customer's previous row, for every purchase row."""
    return history.order_gaps(_purchases(spark, data_dir))


def purchase_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many consecutive-order gaps fall into each bucket of days."""
    return history.purchase_gap_histogram(_purchases(spark, data_dir))


def product_province_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (product, province) pair per purchase row of a known customer."""
    return sales.product_province_pairs(_purchases(spark, data_dir), _shoppers(spark, data_dir))


def product_province_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many purchase rows belong to known customers."""
    return sales.product_province_pair_count(_purchases(spark, data_dir), _shoppers(spark, data_dir))


def customer_spend_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers, rows and exact spend per province of known customers."""
    return sales.customer_spend_by_province(
        sales.order_totals(_purchases(spark, data_dir)), _shoppers(spark, data_dir)
    )


def category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and exact revenue per category and calendar month."""
    return sales.category_monthly_revenue(
        sales.order_totals(_purchases(spark, data_dir)), _products(spark, data_dir)
    )


def province_category_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and rows per province and category, for known customers and products."""
    return sales.province_category_units(
        _purchases(spark, data_dir), _products(spark, data_dir), _shoppers(spark, data_dir)
    )


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per buyer: first and last dates, rows, distinct products, total paid."""
    return analytics.customer_lifetime_summary(_purchases(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers grouped by first-order month and how many are active in each later month."""
    return analytics.cohort_retention(_purchases(spark, data_dir))


def rolling_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows and revenue with the trailing seven-day revenue."""
    return analytics.rolling_daily_revenue(_purchases(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str, as_of: str = "2025-12-31") -> DataFrame:
    """Recency, frequency and spend scores from 1 to 5 for every dated buyer."""
    return analytics.customer_rfm_scores(_purchases(spark, data_dir), as_of)


def late_arrivals(spark: SparkSession, data_dir: str, max_days: int = 7) -> DataFrame:
    """Dated purchase rows that reached the feed more than ``max_days`` after their order date."""
    return quality.late_arrivals(_purchases(spark, data_dir), max_days)


def duplicate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders delivered more than once, with their row and version counts and arrival span."""
    return quality.duplicate_purchases(_purchases(spark, data_dir))


def orphan_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows naming an unknown product or an unknown customer."""
    return quality.orphan_purchases(
        _purchases(spark, data_dir), _products(spark, data_dir), _shoppers(spark, data_dir)
    )


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers who never appear in the purchase feed."""
    return quality.customers_without_orders(_shoppers(spark, data_dir), _purchases(spark, data_dir))


def product_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, minimum, maximum, mean and median of the unit prices paid per product."""
    return quality.product_price_stats(_purchases(spark, data_dir))


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buyers per product (HyperLogLog++), for very large feeds."""
    return approximate.approx_product_reach(_purchases(spark, data_dir))


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buyers per calendar month (HyperLogLog++)."""
    return approximate.approx_monthly_buyers(_purchases(spark, data_dir))


def approx_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per category."""
    return approximate.approx_total_quantiles(_purchases(spark, data_dir), _products(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most ordered products from one pass over the feed."""
    return approximate.approx_top_products(_purchases(spark, data_dir), k)


def co_purchased_products(spark: SparkSession, data_dir: str, min_customers: int = 20) -> DataFrame:
    """Pairs of products with at least ``min_customers`` common buyers."""
    return baskets.co_purchased_products(_purchases(spark, data_dir), min_customers)


def repartitioned_popularity(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Product popularity computed after a round-robin spread over ``n`` partitions."""
    return layout.repartitioned_popularity(_purchases(spark, data_dir), n)


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per partition of the purchase feed as Spark reads it."""
    return layout.partition_profile(_purchases(spark, data_dir))


def customer_churn_flags(spark: SparkSession, data_dir: str, as_of: str = "2025-12-31") -> DataFrame:
    """Dated buyers overdue against three times their own mean gap, as of a date."""
    return analytics.customer_churn_flags(_purchases(spark, data_dir), as_of)


def province_monthly_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per province and month with province subtotals and a grand total."""
    return sales.province_monthly_spend_rollup(
        sales.order_totals(_purchases(spark, data_dir)), _shoppers(spark, data_dir)
    )


def sql_report(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """Run a Spark SQL ``query`` over the shop's tables as views: ``purchases``
    (priced, with ``total_price``), ``products`` and ``shoppers`` (province
    upper-cased).  Each call replaces those view names."""
    return sql_over_views(
        spark,
        query,
        purchases=sales.order_totals(_purchases(spark, data_dir)),
        products=_products(spark, data_dir),
        shoppers=sales.normalize_province(_shoppers(spark, data_dir)),
    )


BEST_CATEGORY_PER_PROVINCE = """
WITH sold AS (  -- per buyer and product, so that the joins carry few rows
  SELECT customer_id, product_id, sum(CAST(total_price AS DECIMAL(38, 2))) AS paid
  FROM pedidos GROUP BY customer_id, product_id
), earned AS (
  SELECT c.province, p.category, CAST(round(sum(s.paid), 2) AS DOUBLE) AS revenue
  FROM sold s
  JOIN productos p ON p.product_id = s.product_id
  JOIN clientes c ON try_cast(c.customer_id AS BIGINT) = s.customer_id
  WHERE p.category IS NOT NULL
  GROUP BY c.province, p.category
), best AS (
  SELECT *, max(revenue) OVER (PARTITION BY province) AS top FROM earned
)
SELECT province, category, revenue FROM best WHERE revenue = top
"""


def shop_sql_query(spark: SparkSession, data_dir: str, query: str = BEST_CATEGORY_PER_PROVINCE) -> DataFrame:
    """Answer a question in Spark SQL over the shop's tables under the shop's own
    names: ``pedidos`` (with ``total_price``), ``productos`` and ``clientes``
    (province upper-cased).  By default: the best-earning category of each province."""
    return sql_over_views(
        spark,
        query,
        pedidos=sales.order_totals(_purchases(spark, data_dir)),
        productos=_products(spark, data_dir),
        clientes=sales.normalize_province(_shoppers(spark, data_dir)),
    )


def daily_basket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders and distinct products customers buy in one day, per month."""
    return orders.daily_basket_sizes(_purchases(spark, data_dir))


def repeat_purchase_rate(spark: SparkSession, data_dir: str, max_days: int = 90) -> DataFrame:
    """Share of each category's buyers who soon bought the same product again."""
    return orders.repeat_purchase_rate(_purchases(spark, data_dir), _products(spark, data_dir), max_days)


def list_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """What buyers paid for each product against the list prices in force."""
    return orders.list_price_comparison(_purchases(spark, data_dir), read_table(spark, data_dir, "price_list"))


def month_close_restatement(spark: SparkSession, data_dir: str, close_day: int = 5) -> DataFrame:
    """Each month's orders and revenue when its books closed and as known today."""
    return orders.month_close_restatement(_purchases(spark, data_dir), close_day)


def co_purchased_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of product categories bought by the same customers."""
    return orders.co_purchased_categories(_purchases(spark, data_dir), _products(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str, k: int = 10, cutoff: str = "2025-10-01") -> DataFrame:
    """Products each customer hasn't bought yet, best first, learned from orders before ``cutoff``."""
    return recommend.product_recommendations(_purchases(spark, data_dir), _products(spark, data_dir), k, cutoff)


def basket_size_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean order total by the number of different products in a daily basket."""
    return orders.basket_size_value(_purchases(spark, data_dir))


def unusual_revenue_days(spark: SparkSession, data_dir: str, as_of: str = "2025-12-31") -> DataFrame:
    """Days on which a category earned far more or less than is usual for that weekday."""
    return alerts.unusual_revenue_days(_purchases(spark, data_dir), _products(spark, data_dir), as_of)


def reorder_waiting_curve(spark: SparkSession, data_dir: str, as_of: str = "2025-12-31") -> DataFrame:
    """Share of customers still waiting to order from a category again, by days since they last did."""
    return orders.reorder_waiting_curve(_purchases(spark, data_dir), _products(spark, data_dir), as_of)


def product_purchase_rules(spark: SparkSession, data_dir: str, min_share: float = 0.005, min_customers: int = 5) -> DataFrame:
    """Which sets of products, of any size, lead customers to which further product."""
    return patterns.purchase_rules(_purchases(spark, data_dir), min_share, min_customers)


def product_path_rank(spark: SparkSession, data_dir: str, d: float = 0.85) -> DataFrame:
    """Products ranked by how strongly customers' order sequences lead to them."""
    return patterns.path_rank(_purchases(spark, data_dir), d)


def duplicate_shoppers(spark: SparkSession, data_dir: str, min_similarity: float = 0.7) -> DataFrame:
    """Pairs of customers whose names are equal or nearly so."""
    return matching.duplicate_shoppers(_shoppers(spark, data_dir), min_similarity)


def monthly_buyer_overlap(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Approximate buyers that any two months share, from one small stored summary per month."""
    path = f"{out_dir or fresh_dir(spark, 'monthly-buyers')}/sketches"
    approximate.monthly_buyer_sketches(_purchases(spark, data_dir)).write.parquet(path)
    return approximate.buyer_overlap(spark.read.schema("month string, buyers binary").parquet(path))
