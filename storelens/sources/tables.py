"""The shop's tables, with declared schemas.

A folder of tables holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Reading with a declared schema skips schema inference
and fails early when a feed changes shape.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "purchases": (
        "order_id bigint, customer_id bigint, product_id bigint, quantity bigint, "
        "unit_price double, order_date string, discount double, comment string, "
        "received_at timestamp_ntz"
    ),
    "shoppers": "customer_id string, name string, age string, province string",
    "products": "product_id bigint, name string, category string",
    "store_apps": (
        "app_id bigint, app string, rating string, type string, installs string, "
        "price string, android_ver string"
    ),
    "app_reviews": (
        "review_id bigint, app string, translated_review string, sentiment string, "
        "sentiment_polarity double, sentiment_subjectivity double"
    ),
    "candy_tallies": "tally_id bigint, state string, color string, cnt int, recorded_at timestamp_ntz",
    "review_posts": "review_id bigint, posted_at timestamp_ntz",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "price_list": "price_id bigint, product_id bigint, valid_from date, list_price double",
}


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives in the folder ``data_dir``."""
    if "://" in data_dir:
        return data_dir.rstrip("/") + f"/{name}.parquet"
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a folder, with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
