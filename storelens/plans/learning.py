"""Learned jobs over the shop's tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import learning
from storelens.sources.tables import read_table

log = logging.getLogger(__name__)


def review_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted sentiment for every review with text; the held-out accuracy
    is logged."""
    result = learning.review_sentiment_classifier(read_table(spark, data_dir, "app_reviews"))
    rows = result.holdout.collect()
    total = sum(r.n_reviews for r in rows)
    correct = sum(r.n_correct for r in rows)
    if total:
        log.info(
            "held-out sentiment accuracy %.4f over %d reviews; recall %s",
            correct / total,
            total,
            {r.sentiment: round(r.recall, 4) for r in rows},
        )
    return result.predictions


def customer_segments_kmeans(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Customers grouped into ``k`` k-means segments by order count, spend and cadence."""
    return learning.customer_segments_kmeans(read_table(spark, data_dir, "purchases"), k)


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's units per category from the monthly history (seasonal with growth)."""
    return learning.category_demand_forecast(
        read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "products")
    )


def customer_order_forecast(spark: SparkSession, data_dir: str, cutoff: str = "2025-10-01", days: int = 90) -> DataFrame:
    """How many orders each customer will place in the ``days`` days from ``cutoff`` on."""
    return learning.customer_order_forecast(read_table(spark, data_dir, "purchases"), cutoff, days)
