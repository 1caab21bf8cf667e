"""Row checks for raw feeds: valid rows go on, invalid rows are set aside
with the first rule they break."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.parsing import iso_date, stripped, whole_number

CLEAN_PURCHASE_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "order_date",
    "discount",
    "comment",
    "received_at",
]


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose check is not true, else NULL."""
    reason = None
    for name, ok in rules:
        bad = ~F.coalesce(ok, F.lit(False))
        reason = F.when(bad, name) if reason is None else reason.when(bad, name)
    return reason


def purchase_rules() -> list[tuple[str, Column]]:
    """Purchase checks in the order they are reported: date, quantity, price, discount."""
    q, p, d = F.col("quantity"), F.col("unit_price"), F.col("discount")
    return [
        ("bad_date", iso_date("order_date").isNotNull()),
        ("bad_quantity", q.isNotNull() & (q >= 1)),
        ("bad_price", p.isNotNull() & (p >= 0)),
        ("bad_discount", d.isNull() | ((d > 0) & (d <= 1))),
    ]


def check_purchases(purchases: DataFrame) -> DataFrame:
    """Every row with ``reason``: NULL when valid, else the first failed rule."""
    return purchases.withColumn("reason", first_failure(purchase_rules()))


def clean_purchases(checked: DataFrame) -> DataFrame:
    """Valid rows, exact repeats once, ``order_date`` as a date."""
    valid = checked.where(F.col("reason").isNull()).drop("reason").dropDuplicates()
    return valid.withColumn("order_date", iso_date("order_date")).select(*CLEAN_PURCHASE_COLUMNS)


def typed_shoppers(shoppers: DataFrame) -> DataFrame:
    """Typed customer master: integer id, whole-number age 0..120, upper-cased
    province (no trimming or accent folding)."""
    return shoppers.select(
        F.trim("customer_id").try_cast("bigint").alias("customer_id"),
        "name",
        whole_number("age", 0, 120).alias("age"),
        F.upper("province").alias("province"),
    )


LABELS = ("Positive", "Negative", "Neutral")


def review_rules() -> list[tuple[str, Column]]:
    """Review checks in order: real text, a known label, a polarity, label agreeing with it."""
    text, label, pol = F.col("translated_review"), F.col("sentiment"), F.col("sentiment_polarity")
    agrees = (
        ((label == "Positive") & (pol > 0))
        | ((label == "Negative") & (pol < 0))
        | ((label == "Neutral") & (pol == 0))
    )
    return [
        ("missing_text", text.isNotNull() & ~text.rlike(r"^\s*$")),
        ("bad_label", label.isin(*LABELS)),
        ("missing_polarity", pol.isNotNull()),
        ("label_disagrees", agrees),
    ]


def check_reviews(reviews: DataFrame) -> DataFrame:
    """Every review with ``reason``: NULL when valid, else the first failed rule."""
    return reviews.withColumn("reason", first_failure(review_rules()))


def typed_store_apps(apps: DataFrame) -> DataFrame:
    """The scraped listing with numbers as numbers: installs may be written as
    '10,000+' and prices as '$2.99'.  Text of another form gives NULL in its
    own column; every listing stays."""
    plain = r"^[0-9]+([.][0-9]+)?$"
    rating, installs, price = stripped("rating"), stripped("installs"), F.regexp_replace(stripped("price"), r"^[$]", "")
    stars = F.when(rating.rlike(plain), rating.try_cast("double"))
    whole = installs.rlike(r"^([0-9]+|[0-9]{1,3}(,[0-9]{3})+)[+]?$")
    return apps.select(
        "app_id",
        "app",
        F.when(stars.between(1, 5), stars).alias("rating"),
        F.when(stripped("type").isin("Free", "Paid"), stripped("type")).alias("type"),
        F.when(whole, F.regexp_replace(installs, "[,+]", "").try_cast("bigint")).alias("installs"),
        F.when(price.rlike(plain), price.try_cast("double")).alias("price"),
        "android_ver",
    )
