"""Exact rank counts over a whole table without a single-task window.

``Window.orderBy(...)`` with no partition key moves every row into one task.
:func:`rank_counts` instead

1. pre-aggregates to one row per distinct value,
2. range-shuffles those values and checkpoints the cut,
3. takes a running count inside each partition, and
4. adds the rows of all earlier partitions from a summary that has one row per
   partition (so its size is bounded by the partition count, not the data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import checkpointed


def rank_counts(
    df: DataFrame,
    value: str,
    below: str,
    total: str,
    descending: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``below``: how many rows of ``df`` have a strictly smaller value
    (strictly larger when ``descending``), and ``total``: how many rows have a
    non-NULL value.  Rows with a NULL value get NULL in both."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_key = F.col(value).desc() if descending else F.col(value).asc()

    per_value = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_rk_n"))
    ranged = checkpointed(
        per_value.repartitionByRange(n, sort_key)
        .sortWithinPartitions(sort_key)
        .withColumn("_rk_part", F.spark_partition_id())
    )
    earlier = Window.orderBy("_rk_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_rk_part")
        .agg(F.sum("_rk_n").alias("_rk_pn"))
        .select(
            "_rk_part",
            F.coalesce(F.sum("_rk_pn").over(earlier), F.lit(0)).alias("_rk_offset"),
            F.sum("_rk_pn").over(Window.partitionBy()).alias(total),
        )
    )
    inside = Window.partitionBy("_rk_part").orderBy(sort_key).rowsBetween(Window.unboundedPreceding, -1)
    counted = (
        ranged.withColumn("_rk_local", F.coalesce(F.sum("_rk_n").over(inside), F.lit(0)))
        .join(F.broadcast(offsets), "_rk_part")
        .select(value, (F.col("_rk_offset") + F.col("_rk_local")).alias(below), total)
    )
    return df.join(counted, value, "left")


def rank_counts_many(
    df: DataFrame,
    specs: list[tuple[str, str, bool]],
    total: str,
    partitions: int | None = None,
) -> DataFrame:
    """:func:`rank_counts` for several numeric columns in one pass.

    ``specs`` holds ``(value column, output column, descending)``.  The values
    are stacked as (metric, value) rows and ranked with a single range
    shuffle and checkpoint; ``total`` counts the non-NULL values of the first
    column.  Values are compared as doubles (integers up to 2**53 exactly).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    signed = [
        (F.col(value).cast("double") * F.lit(-1.0 if desc else 1.0)).alias("_v")
        for value, _, desc in specs
    ]
    stacked = (
        df.select(F.explode(F.array(*[F.struct(F.lit(i).alias("_m"), v) for i, v in enumerate(signed)])).alias("_s"))
        .select("_s._m", "_s._v")
        .where(F.col("_v").isNotNull())
    )
    per_value = stacked.groupBy("_m", "_v").agg(F.count(F.lit(1)).alias("_rk_n"))
    ranged = checkpointed(
        per_value.repartitionByRange(n, "_m", "_v")
        .sortWithinPartitions("_m", "_v")
        .withColumn("_rk_part", F.spark_partition_id())
    )
    earlier = Window.partitionBy("_m").orderBy("_rk_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_rk_part", "_m")
        .agg(F.sum("_rk_n").alias("_rk_pn"))
        .select(
            "_rk_part",
            "_m",
            F.coalesce(F.sum("_rk_pn").over(earlier), F.lit(0)).alias("_rk_offset"),
            F.sum("_rk_pn").over(Window.partitionBy("_m")).alias("_rk_total"),
        )
    )
    inside = Window.partitionBy("_rk_part", "_m").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    counted = (
        ranged.withColumn("_rk_local", F.coalesce(F.sum("_rk_n").over(inside), F.lit(0)))
        .join(F.broadcast(offsets), ["_rk_part", "_m"])
        .select("_m", "_v", (F.col("_rk_offset") + F.col("_rk_local")).alias("_rk_below"), "_rk_total")
    )
    out = df
    for i, ((value, below, desc), key) in enumerate(zip(specs, signed)):
        part = counted.where(F.col("_m") == i).select(
            F.col("_v").alias(f"_rk_v{i}"),
            F.col("_rk_below").alias(below),
            *([F.col("_rk_total").alias(total)] if i == 0 else []),
        )
        cond = (F.col(value).cast("double") * F.lit(-1.0 if desc else 1.0)) == F.col(f"_rk_v{i}")
        out = out.join(part, cond, "left").drop(f"_rk_v{i}")
    return out
