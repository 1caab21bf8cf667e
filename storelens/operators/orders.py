"""Reports on orders rather than deliveries: re-deliveries and corrections of an
order count once, through the version received last."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.money import exact_sum, half_even, order_total
from storelens.functions.parsing import iso_date, month_label, stripped


def latest_versions(purchases: DataFrame) -> DataFrame:
    """One row per order, its row with the greatest ``received_at``.  Versions
    are reduced before the shuffle, so an order delivered very often costs no
    more than any other."""
    rest = [c for c in purchases.columns if c != "order_id"]
    latest = purchases.groupBy("order_id").agg(F.max_by(F.struct(*rest), F.col("received_at")).alias("_latest"))
    return latest.select("order_id", "_latest.*")


def dated_orders(purchases: DataFrame, *columns: str) -> DataFrame:
    """Latest version of each order with a valid order date, which ``day`` holds,
    and the named columns."""
    needed = purchases.select("order_id", "received_at", "order_date", *columns)
    return (
        latest_versions(needed)
        .withColumn("day", iso_date("order_date"))
        .where(F.col("day").isNotNull())
        .select("order_id", "day", *columns)
    )


def daily_basket_sizes(purchases: DataFrame) -> DataFrame:
    """Baskets (one customer's orders of one day) per month and size.  Orders are
    summed per product first, which also makes the products of a basket distinct."""
    per_product = (
        dated_orders(purchases, "customer_id", "product_id")
        .groupBy("customer_id", "day", "product_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    baskets = per_product.groupBy("customer_id", "day").agg(
        F.sum("_n").alias("n_orders"), F.count("product_id").alias("n_products")
    )
    return baskets.groupBy(F.date_format("day", "yyyy-MM").alias("month"), "n_orders", "n_products").agg(
        F.count(F.lit(1)).alias("n_baskets")
    )


def repeat_purchase_rate(purchases: DataFrame, products: DataFrame, max_days: int = 90) -> DataFrame:
    """Buyers per category, and those who ordered one of its products again on a
    later day, at most ``max_days`` after their first order of it.

    The days on which a customer ordered a product are at most the days of the
    feed, so their first two are read off a set."""
    days = F.array_sort(F.collect_set("day"))
    bought = (
        dated_orders(purchases, "customer_id", "product_id")
        .groupBy("customer_id", "product_id")
        .agg(days.alias("_days"))
        .withColumn("_again", F.datediff(F.get("_days", F.lit(1)), F.get("_days", F.lit(0))) <= max_days)
    )
    buyers = (
        bought.select("customer_id", "product_id", F.coalesce("_again", F.lit(False)).alias("_again"))
        .join(products.select("product_id", "category"), "product_id")
        .groupBy("category", "customer_id")
        .agg(F.max("_again").alias("_again"))
    )
    return buyers.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_buyers"),
        F.count_if("_again").alias("n_repeat_buyers"),
        (F.count_if("_again") / F.count(F.lit(1))).alias("repeat_rate"),
    )


def list_prices(price_list: DataFrame) -> DataFrame:
    """List price per product and span of days: ``valid_from`` up to but without
    ``valid_to`` (NULL for the price in force).  Of several entries for one day
    the last one counts; entries without a price don't."""
    entries = (
        price_list.where(F.col("list_price").isNotNull())
        .groupBy("product_id", "valid_from")
        .agg(F.max_by("list_price", "price_id").alias("list_price"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return entries.withColumn("valid_to", following)


def list_price_comparison(purchases: DataFrame, price_list: DataFrame) -> DataFrame:
    """What buyers paid per product against the list prices of the order days.

    Orders are summed per product and day before they meet the prices: a
    best-seller then joins as one row a day."""
    days = (
        dated_orders(purchases, "product_id", "quantity", "unit_price", "discount")
        .withColumn("_total", order_total())
        .where(F.col("_total").isNotNull())
        .groupBy("product_id", "day")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("quantity").alias("_units"), exact_sum("_total").alias("_paid"))
    )
    in_force = (F.col("day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    prices = list_prices(price_list).withColumnRenamed("product_id", "_product")
    listed = F.col("_units").cast("decimal(18,0)") * F.col("list_price").cast("decimal(18,6)")
    share = F.when(F.col("list_value") != 0, F.col("paid") / F.col("list_value"))
    return (
        days.join(prices, (F.col("product_id") == F.col("_product")) & in_force)
        .groupBy("product_id")
        .agg(
            F.sum("_n").alias("n_orders"),
            half_even(F.sum(listed)).cast("double").alias("list_value"),
            F.sum("_paid").cast("double").alias("paid"),
        )
        .withColumn("paid_share", share)
    )


def month_close_restatement(purchases: DataFrame, close_day: int = 5) -> DataFrame:
    """Orders and revenue per month as known when its books closed, at the start
    of day ``close_day`` of the next month, and as known today.

    A version stands from its arrival to that of the order's next one; it was
    the known one at the close if the close lies in that span."""
    versions = purchases.select(
        "order_id", "received_at", month_label("order_date").alias("month"), order_total().alias("_total")
    ).dropDuplicates(["order_id", "received_at"])
    replaced = F.lead("received_at").over(Window.partitionBy("order_id").orderBy("received_at"))
    first_day = F.to_date(F.concat("month", F.lit("-01")))
    close = F.date_add(F.add_months(first_day, 1), close_day - 1).cast("timestamp_ntz")
    spans = (
        versions.withColumn("_replaced", replaced)
        .where(F.col("month").isNotNull())
        .select(
            "month",
            "_total",
            F.col("_replaced").isNull().alias("_now"),
            ((F.col("received_at") < close) & (F.col("_replaced").isNull() | (F.col("_replaced") >= close))).alias("_closed"),
        )
        .where(F.col("_now") | F.col("_closed"))
    )

    def revenue(known: str):
        return F.coalesce(exact_sum(F.when(F.col(known), F.col("_total"))).cast("double"), F.lit(0.0))

    return spans.groupBy("month").agg(
        F.count_if("_closed").alias("orders_at_close"),
        revenue("_closed").alias("revenue_at_close"),
        F.count_if("_now").alias("orders_now"),
        revenue("_now").alias("revenue_now"),
    )


def co_purchased_categories(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of categories with the customers who bought both, and either.

    Customers are counted per set of categories first; pairs are then taken
    from the sets, which are few however many customers there are.  Categories
    that differ in case or surrounding white space are one."""
    named = products.select("product_id", F.lower(stripped("category")).alias("category")).where("category <> ''")
    sets = (
        purchases.select("customer_id", "product_id")
        .distinct()
        .join(named, "product_id")
        .groupBy("customer_id")
        .agg(F.array_sort(F.collect_set("category")).alias("_set"))
        .groupBy("_set")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    single = sets.select(F.explode("_set").alias("category"), "_n").groupBy("category").agg(F.sum("_n").alias("_n"))
    first = sets.select("_set", "_n", F.explode("_set").alias("category_a"))
    pairs = (
        first.select("_n", "category_a", F.explode("_set").alias("category_b"))
        .where(F.col("category_a") < F.col("category_b"))
        .groupBy("category_a", "category_b")
        .agg(F.sum("_n").alias("n_customers"))
    )
    return pairs.join(
        single.select(F.col("category").alias("category_a"), F.col("_n").alias("customers_a")), "category_a"
    ).join(single.select(F.col("category").alias("category_b"), F.col("_n").alias("customers_b")), "category_b").select(
        "category_a", "category_b", "n_customers", "customers_a", "customers_b"
    )


def order_mart(purchases: DataFrame, products: DataFrame, shoppers: DataFrame) -> DataFrame:
    """The latest version of each order, priced, with its product's name and
    category and its buyer's upper-cased province.  Orders of unknown products
    or buyers stay.  Of several shoppers with one number, the id text that
    sorts first counts."""
    orders = latest_versions(purchases.drop("comment"))
    buyers = (
        shoppers.select(F.trim("customer_id").try_cast("bigint").alias("_id"), "customer_id", "province")
        .where(F.col("_id").isNotNull())
        .groupBy(F.col("_id").alias("customer_id"))
        .agg(F.min_by(F.struct(F.upper("province").alias("province")), F.col("customer_id")).alias("_buyer"))
    )
    catalogue = products.select("product_id", F.col("name").alias("product_name"), "category")
    return (
        orders.join(catalogue, "product_id", "left")
        .join(buyers, "customer_id", "left")
        .select(
            "order_id",
            "customer_id",
            "product_id",
            iso_date("order_date").alias("order_date"),
            "quantity",
            "unit_price",
            "discount",
            order_total().alias("total_price"),
            "product_name",
            "category",
            F.col("_buyer.province").alias("province"),
            "received_at",
        )
    )


def basket_size_value(purchases: DataFrame) -> DataFrame:
    """Mean order total by the number of different products in a customer's orders of one day."""
    per_product = (
        dated_orders(purchases, "customer_id", "product_id", "quantity", "unit_price", "discount")
        .withColumn("_total", order_total())
        .groupBy("customer_id", "day", "product_id")
        .agg(F.count(F.lit(1)).alias("_n"), exact_sum("_total").alias("_paid"), F.count("_total").alias("_priced"))
    )
    baskets = per_product.groupBy("customer_id", "day").agg(
        F.count("product_id").alias("n_products"), F.sum("_n").alias("_n"), F.sum("_paid").alias("_paid"), F.sum("_priced").alias("_priced")
    )
    priced = F.sum("_priced")
    mean = F.when(priced > 0, F.bround(F.sum("_paid").cast("decimal(38,12)") / priced.cast("decimal(20,0)"), 2)).cast("double")
    return baskets.groupBy("n_products").agg(F.count(F.lit(1)).alias("n_baskets"), F.sum("_n").alias("n_orders"), mean.alias("mean_order_total"))


def reorder_waiting_curve(purchases: DataFrame, products: DataFrame, as_of: str = "2025-12-31") -> DataFrame:
    """How long customers wait before they order from a category again (Kaplan-Meier).

    Waits that are still open on ``as_of`` count as long as they have lasted.
    Waits are counted per length first, so the curve is made from at most one row per category and day."""
    last = F.lit(as_of).cast("date")
    days = (
        dated_orders(purchases, "customer_id", "product_id")
        .where(F.col("day") <= last)
        .join(products.select("product_id", "category"), "product_id")
        .select("customer_id", "category", "day")
        .distinct()
    )
    following = F.lead("day").over(Window.partitionBy("customer_id", "category").orderBy("day"))
    waits = days.select("category", "day", following.alias("_next"))
    lengths = waits.groupBy("category", F.datediff(F.coalesce("_next", last), "day").alias("days")).agg(
        F.count(F.lit(1)).alias("_n"), F.count("_next").alias("n_returned")
    )
    so_far = Window.partitionBy("category").orderBy("days")
    waiting = F.sum("_n").over(Window.partitionBy("category").orderBy(F.desc("days")))
    left = lengths.withColumn("n_waiting", waiting).where("n_returned > 0")
    # Once nobody is left waiting the share is 0; until then its logarithm adds up.
    share = F.when(F.min(F.col("n_waiting") - F.col("n_returned")).over(so_far) == 0, 0.0).otherwise(
        F.exp(F.sum(F.log1p(-F.col("n_returned") / F.col("n_waiting"))).over(so_far))
    )
    return left.select("category", "days", "n_waiting", "n_returned", share.alias("share_waiting"))
