"""Customer and calendar analytics over the purchase feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.money import exact_sum
from storelens.functions.parsing import iso_date
from storelens.operators.ranking import rank_counts_many
from storelens.operators.sales import order_totals
from storelens.session import checkpointed


def customer_lifetime_summary(purchases: DataFrame) -> DataFrame:
    """One profile row per buyer.  Rows are first combined per (customer,
    product) and then per customer, so counting distinct products needs no
    row expansion and each shuffle carries compact partial rows."""
    priced = order_totals(purchases)
    dated = iso_date("order_date")
    per_product = priced.groupBy("customer_id", "product_id").agg(
        F.min(dated).alias("_first"),
        F.max(dated).alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        exact_sum("total_price").alias("_paid"),
    )
    return per_product.groupBy("customer_id").agg(
        F.min("_first").alias("first_order_date"),
        F.max("_last").alias("last_order_date"),
        F.sum("_n").alias("n_orders"),
        F.count(F.lit(1)).alias("n_products"),
        F.sum("_paid").cast("double").alias("total_paid"),
    )


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first dated order; for each
    later month, how many of them ordered again.  Work is done on the distinct
    (customer, month) pairs, at most one row per customer and month."""
    active = (
        purchases.select("customer_id", F.trunc(iso_date("order_date"), "month").alias("_m"))
        .where(F.col("_m").isNotNull())
        .distinct()
    )
    with_cohort = active.withColumn("_c", F.min("_m").over(Window.partitionBy("customer_id")))
    since = (
        (F.year("_m") - F.year("_c")) * 12 + (F.month("_m") - F.month("_c"))
    ).cast("int")
    counts = with_cohort.groupBy(F.date_format("_c", "yyyy-MM").alias("cohort_month"), since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    # A cohort's size is its month-0 count; each cohort has one row per
    # month, so this window holds a few dozen rows at most.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return counts.withColumn("cohort_size", size)


def daily_revenue(purchases: DataFrame) -> DataFrame:
    """Dated rows per calendar day: ``order_day, n_orders, revenue`` where
    revenue is kept as an exact decimal."""
    priced = order_totals(purchases)
    day = iso_date("order_date")
    return (
        priced.where(day.isNotNull())
        .groupBy(day.alias("order_day"))
        .agg(F.count(F.lit(1)).alias("n_orders"), exact_sum("total_price").alias("revenue"))
    )


def rolling_daily_revenue(purchases: DataFrame, days: int = 7) -> DataFrame:
    """Daily revenue and the total over the trailing ``days`` calendar days.

    Each day's revenue is sent to the ``days`` dates it counts for and summed
    there: a distributed aggregate instead of one global ordered window.
    """
    daily = daily_revenue(purchases)
    spread = daily.select(
        F.explode(F.sequence(F.col("order_day"), F.date_add("order_day", days - 1))).alias("order_day"),
        "revenue",
    )
    trailing = spread.groupBy("order_day").agg(F.sum("revenue").alias("_trail"))
    return daily.join(trailing, "order_day").select(
        "order_day",
        "n_orders",
        F.col("revenue").cast("double").alias("revenue"),
        F.col("_trail").cast("double").alias("revenue_7d"),
    )


def customer_rfm_scores(purchases: DataFrame, as_of: str | dt.date = "2025-12-31") -> DataFrame:
    """Recency, frequency and monetary scores 1..5 for every dated buyer.

    A score is ``1 + floor(5 * beaten / N)`` where ``beaten`` counts customers
    with a strictly worse value; equal values get equal scores.  The counts are
    exact and computed without a single-task window.
    """
    priced = order_totals(purchases)
    dated = iso_date("order_date")
    per_customer = (
        priced.groupBy("customer_id")
        .agg(
            F.max(dated).alias("_latest"),
            F.count(F.lit(1)).alias("frequency"),
            exact_sum("total_price").alias("_spent"),
        )
        .where(F.col("_latest").isNotNull())
        .select(
            "customer_id",
            F.datediff(F.lit(str(as_of)).cast("date"), "_latest").alias("recency_days"),
            "frequency",
            F.coalesce(F.col("_spent"), F.lit(0).cast("decimal(38,2)")).cast("double").alias("monetary"),
        )
    )
    # One row per customer, read by all three rank counts: store it once.
    per_customer = checkpointed(per_customer)
    scored = rank_counts_many(
        per_customer,
        [("recency_days", "_r_beaten", True), ("frequency", "_f_beaten", False), ("monetary", "_m_beaten", False)],
        "_n",
    )

    def score(beaten: str):
        return (F.floor(F.col(beaten) * 5 / F.col("_n")) + 1).cast("int")

    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        score("_r_beaten").alias("r_score"),
        score("_f_beaten").alias("f_score"),
        score("_m_beaten").alias("m_score"),
    )


def customer_churn_flags(purchases: DataFrame, as_of: str | dt.date = "2025-12-31", factor: float = 3.0) -> DataFrame:
    """Buyers overdue against their own rhythm: a customer is at risk when the
    days since the last dated order exceed ``factor`` times the customer's
    mean gap between orders.  Customers with fewer than two dated orders have
    no rhythm yet (``at_risk`` NULL).  An order counts once, as its latest
    delivery has it, however often it was delivered."""
    newest = F.max(F.struct("received_at", "order_date", "customer_id")).alias("_latest")
    orders = purchases.groupBy("order_id").agg(newest).select("_latest.*")
    dated = iso_date("order_date")
    agg = orders.groupBy("customer_id").agg(
        F.count(dated).alias("_k"), F.min(dated).alias("_first"), F.max(dated).alias("last_order_date")
    )
    gap = F.when(F.col("_k") >= 2, F.bround(F.datediff("last_order_date", "_first") / (F.col("_k") - 1), 2))
    since = F.datediff(F.lit(str(as_of)).cast("date"), "last_order_date")
    return (
        agg.where(F.col("_k") >= 1)
        .select("customer_id", "last_order_date", gap.alias("mean_gap_days"), since.alias("days_since_last"))
        .withColumn("at_risk", F.col("days_since_last") > F.lit(factor) * F.col("mean_gap_days"))
    )
