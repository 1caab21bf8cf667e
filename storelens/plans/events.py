"""Jobs over site events and item embeddings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import events, vectors
from storelens.session import fresh_dir
from storelens.sources.tables import read_table

FUNNEL = ("signup", "view", "click", "purchase")


def signup_funnel(spark: SparkSession, data_dir: str, steps: tuple[str, ...] = FUNNEL, limit_hours: int = 72) -> DataFrame:
    """Sign-ups per date and how many of them went on to view, click and buy in time."""
    return events.ordered_funnel(read_table(spark, data_dir, "events"), steps, limit_hours)


def event_props_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Properties per event type with their value types and number ranges.

    Events with unreadable properties are set aside in ``unreadable`` under ``out_dir`` and counted in the log."""
    path = f"{out_dir or fresh_dir(spark, 'event-props')}/unreadable"
    read = events.with_properties(read_table(spark, data_dir, "events"))
    read.where("unreadable").drop("properties", "unreadable").write.parquet(path)
    logging.getLogger(__name__).info("%d events have unreadable properties", spark.read.schema("event_id bigint").parquet(path).count())
    return events.property_profile(read)


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most similar others of every embedding."""
    return vectors.nearest_vectors(read_table(spark, data_dir, "embeddings"), k)
