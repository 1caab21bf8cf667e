"""Data-quality reports on the purchase feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.parsing import iso_date
from storelens.operators.sales import shopper_keys


def late_arrivals(purchases: DataFrame, max_days: int = 7) -> DataFrame:
    """Dated rows whose arrival date is more than ``max_days`` after the order date."""
    dated = purchases.select(
        "order_id", "customer_id", iso_date("order_date").alias("order_date"), "received_at"
    ).where(F.col("order_date").isNotNull())
    late = F.datediff(F.to_date("received_at"), "order_date")
    return dated.withColumn("days_late", late).where(F.col("days_late") > max_days)


def row_fingerprint(df: DataFrame):
    """SHA-256 of the row's JSON form with NULL fields written out, so two
    rows get the same fingerprint exactly when all their values are equal
    (NULLs equal to each other), barring a 256-bit hash collision."""
    as_json = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return F.sha2(as_json, 256)


def duplicate_purchases(purchases: DataFrame) -> DataFrame:
    """Orders delivered more than once, with their distinct versions.

    Versions are told apart by row fingerprints, so the shuffles carry a
    32-byte digest per row instead of whole rows (comments can be tens of
    kilobytes).  The JSON form has milliseconds only, so the arrival time is a
    key of its own.  Rows are combined per (order, version), then per order."""
    per_version = (
        purchases.select("order_id", "received_at", row_fingerprint(purchases).alias("_version"))
        .groupBy("order_id", "received_at", "_version")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_version.groupBy("order_id")
        .agg(
            F.sum("_n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("n_rows") > 1)
    )


def orphan_purchases(purchases: DataFrame, products: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Rows whose product or customer is unknown, with a flag for each."""
    known_products = products.select("product_id", F.lit(True).alias("_kp")).distinct()
    known_customers = shopper_keys(shoppers).select("customer_id", F.lit(True).alias("_kc")).distinct()
    flagged = (
        purchases.select("order_id", "customer_id", "product_id", "received_at")
        .join(known_products, "product_id", "left")
        .join(known_customers, "customer_id", "left")
        .select(
            "order_id",
            "customer_id",
            "product_id",
            "received_at",
            F.col("_kp").isNull().alias("unknown_product"),
            F.col("_kc").isNull().alias("unknown_customer"),
        )
    )
    return flagged.where(F.col("unknown_product") | F.col("unknown_customer"))


def customers_without_orders(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Shoppers whose id, read as an integer, never appears in purchases."""
    buyers = purchases.select("customer_id").distinct()
    keyed = shoppers.select(
        "customer_id", "name", F.trim("customer_id").try_cast("bigint").alias("_id")
    )
    return keyed.join(buyers, keyed["_id"] == buyers["customer_id"], "left_anti").select(
        keyed["customer_id"], keyed["name"]
    )


def product_price_stats(purchases: DataFrame) -> DataFrame:
    """Count, min, max, exact mean and median of the non-NULL unit prices per product.

    Rows are counted per price first, and the median is found by running counts
    over a product's prices, so no task holds all prices of a product."""
    price = F.col("unit_price")
    per_price = purchases.groupBy("product_id", price).agg(F.count(price).alias("_n"))
    ordered = Window.partitionBy("product_id").orderBy(price.asc_nulls_last())
    up_to = F.sum("_n").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = per_price.withColumn("_up_to", up_to).withColumn(
        "_all", F.sum("_n").over(Window.partitionBy("product_id"))
    )
    lower = F.min(F.when(2 * F.col("_up_to") >= F.col("_all"), price))
    upper = F.min(F.when(2 * F.col("_up_to") > F.col("_all"), price))
    total = F.sum(price.cast("decimal(18,6)") * F.col("_n").cast("decimal(19,0)"))
    n = F.sum("_n")
    return placed.groupBy("product_id").agg(
        n.alias("n_prices"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.when(n > 0, total.cast("double") / F.nullif(n, F.lit(0))).alias("mean_price"),
        ((lower + upper) / 2).alias("median_price"),
    )
