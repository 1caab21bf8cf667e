"""Readers for the shop's raw export files.

The shop's own exports use Spanish column names and text formats: orders and
products as multi-line JSON arrays, customers as a text-only CSV, the app
listing and its reviews as CSV, and candy tallies as CSV.  These readers load
them and rename the columns to the names the reports use, so the same jobs
run on the raw exports and on the Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources.files import read_csv, read_csv_inferred, read_json_array

# Column names of the raw exports (left) and the report names (right).
ORDER_COLUMNS = {
    "pedido_id": "order_id",
    "cliente_id": "customer_id",
    "producto_id": "product_id",
    "cantidad": "quantity",
    "precio_unitario": "unit_price",
    "fecha": "order_date",
    "descuento": "discount",
    "comentarios": "comment",
}
PRODUCT_COLUMNS = {"producto_id": "product_id", "nombre": "name", "categoria": "category"}
CUSTOMER_COLUMNS = {"cliente_id": "customer_id", "nombre": "name", "edad": "age", "provincia": "province"}
APP_COLUMNS = {
    "App": "app",
    "Rating": "rating",
    "Type": "type",
    "Installs": "installs",
    "Price": "price",
    "Android Ver": "android_ver",
}
REVIEW_COLUMNS = {
    "App": "app",
    "Translated_Review": "translated_review",
    "Sentiment": "sentiment",
    "Sentiment_Polarity": "sentiment_polarity",
    "Sentiment_Subjectivity": "sentiment_subjectivity",
}
TALLY_COLUMNS = {"State": "state", "Color": "color", "Count": "cnt"}

_ORDER_JSON_SCHEMA = (
    "pedido_id bigint, cliente_id bigint, producto_id bigint, cantidad bigint, "
    "precio_unitario double, fecha string, descuento double, comentarios string"
)
_PRODUCT_JSON_SCHEMA = "producto_id bigint, nombre string, categoria string"


def _renamed(df: DataFrame, names: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in names.items() if src in df.columns])


def read_orders_export(spark: SparkSession, path: str) -> DataFrame:
    """Orders from a JSON array; a key missing from an element is NULL.  The
    export has no arrival time, so ``received_at`` is NULL."""
    orders = _renamed(read_json_array(spark, path, _ORDER_JSON_SCHEMA), ORDER_COLUMNS)
    return orders.withColumn("received_at", F.lit(None).cast("timestamp_ntz"))


def read_products_export(spark: SparkSession, path: str) -> DataFrame:
    return _renamed(read_json_array(spark, path, _PRODUCT_JSON_SCHEMA), PRODUCT_COLUMNS)


def read_customers_export(spark: SparkSession, path: str) -> DataFrame:
    """Customers from a CSV with a header; every column stays text."""
    return _renamed(read_csv(spark, path), CUSTOMER_COLUMNS)


def read_apps_export(spark: SparkSession, path: str) -> DataFrame:
    """The app listing from a CSV (all text).  The export has no listing id;
    ``app_id`` numbers the rows in file order (unique, but it depends on how
    the file is split, so keyed samples of it are stable only for one layout)."""
    apps = _renamed(read_csv(spark, path), APP_COLUMNS)
    return apps.select(F.monotonically_increasing_id().alias("app_id"), *apps.columns)


def read_reviews_export(spark: SparkSession, path: str) -> DataFrame:
    """Reviews from a CSV; polarity and subjectivity are read as numbers."""
    reviews = _renamed(read_csv(spark, path), REVIEW_COLUMNS)
    return reviews.select(
        F.monotonically_increasing_id().alias("review_id"),
        "app",
        "translated_review",
        "sentiment",
        F.col("sentiment_polarity").try_cast("double").alias("sentiment_polarity"),
        F.col("sentiment_subjectivity").try_cast("double").alias("sentiment_subjectivity"),
    )


def read_tallies_export(spark: SparkSession, path: str, infer: bool = True) -> DataFrame:
    """Tallies from a CSV.  With ``infer`` the count column is typed from the
    data (integers sum to whole totals); without it the count stays text and
    the tally reports read it as a number (totals become doubles)."""
    raw = read_csv_inferred(spark, path) if infer else read_csv(spark, path)
    return _renamed(raw, TALLY_COLUMNS)
