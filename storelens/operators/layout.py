"""Reuse and layout: caching, repartitioning and partition profiles."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.sales import product_popularity


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Keep ``df`` at ``level`` while the block runs, so that several reports
    share one scan; released on exit."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition: ``partition_id, n_rows``."""
    return (
        df.select(F.spark_partition_id().alias("partition_id"))
        .groupBy("partition_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def spread(df: DataFrame, n: int) -> DataFrame:
    """Round-robin ``df`` over ``n`` partitions (one extra shuffle)."""
    return df.repartition(n)


def repartitioned_popularity(purchases: DataFrame, n: int | None = None) -> DataFrame:
    """Product popularity computed after spreading the rows round-robin over
    ``n`` partitions (the session's shuffle partitions unless given); the answer equals the plain report, only the plan
    differs (one more shuffle before the partial aggregation)."""
    n = n or int(purchases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return product_popularity(spread(purchases.select("product_id"), n))
