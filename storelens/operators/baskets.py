"""Products bought together by the same customers.

Counting, for every pair of products, the customers who bought both is a
self-join of (customer, product) baskets on the customer.  Done naively, a
customer who buys every product emits every pair in a single task.  Here:

1. Products bought by fewer than ``min_customers`` customers cannot be in a
   reported pair and are dropped first.
2. Customers whose basket is larger than one block ("heavy"), at most
   ``min_customers - 1`` of them, the largest first, are kept apart.  With
   ``H`` of them, a reported pair has at least ``min_customers - H`` ordinary
   buyers, so it appears among the ordinary customers' pairs with at least
   that count; fewer heavy customers mean fewer candidates.
3. Ordinary customers' pairs are emitted by a salted self-join: a basket of
   ``d`` products is cut into ``ceil(d / block)`` blocks by a hash of the
   product, and each pair of blocks meets in its own join group, so no group
   holds more than ``block`` x ``block`` pairs.
4. For the candidate pairs, the heavy customers' share is counted exactly by
   looking both products up in the heavy baskets (at most ``H`` rows per
   candidate), and added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.session import checkpointed


def co_purchased_products(purchases: DataFrame, min_customers: int = 20, block: int = 256) -> DataFrame:
    """Unordered product pairs (``product_a < product_b``) with at least
    ``min_customers`` distinct common buyers; exact, see the module notes."""
    baskets = purchases.select("customer_id", "product_id").distinct()
    popular = (
        baskets.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("_buyers"))
        .where(F.col("_buyers") >= min_customers)
        .select("product_id")
    )
    # Every later step reads these (customer, product) rows: store them once.
    baskets = checkpointed(baskets.join(popular, "product_id", "left_semi"))

    n_heavy = max(min_customers - 1, 0)
    degree = baskets.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_d"))
    heavy = (
        degree.where(F.col("_d") > block)
        .orderBy(F.col("_d").desc(), "customer_id")
        .limit(n_heavy)
        .select("customer_id")
    )
    heavy_found = heavy.count() if n_heavy else 0

    ordinary = baskets.join(F.broadcast(heavy), "customer_id", "left_anti")
    sized = ordinary.join(degree, "customer_id").withColumn(
        "_k", F.greatest(F.ceil(F.col("_d") / F.lit(block)), F.lit(1)).cast("int")
    )
    sized = sized.withColumn("_blk", F.pmod(F.xxhash64("product_id"), F.col("_k")).cast("int"))
    # Blocks i <= j meet once, the products of i on the left and those of j on the right.
    later, earlier = F.explode(F.sequence("_blk", F.col("_k") - 1)), F.explode(F.sequence(F.lit(0), "_blk"))
    left = sized.select("customer_id", F.col("product_id").alias("_p"), F.col("_blk").alias("_i"), later.alias("_j"))
    right = sized.select("customer_id", F.col("product_id").alias("_q"), earlier.alias("_i"), F.col("_blk").alias("_j"))
    # The join emits far more rows than it reads, so its partition count is
    # fixed here: adaptive execution would otherwise merge the (small) inputs
    # into a few partitions and leave all pair emission to a few tasks.
    n = int(purchases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = ["customer_id", "_i", "_j"]
    left = left.repartition(n, *join_keys)
    right = right.repartition(n, *join_keys)
    ordinary_pairs = (
        left.join(right, ["customer_id", "_i", "_j"])
        .where((F.col("_i") < F.col("_j")) | (F.col("_p") < F.col("_q")))
        .groupBy(F.least("_p", "_q").alias("product_a"), F.greatest("_p", "_q").alias("product_b"))
        .agg(F.count(F.lit(1)).alias("_ordinary"))
    )
    candidates = ordinary_pairs.where(F.col("_ordinary") >= min_customers - heavy_found)
    if heavy_found == 0:
        return candidates.select("product_a", "product_b", F.col("_ordinary").alias("n_customers"))

    # Each candidate meets the heavy buyers of its first product; a second
    # lookup marks those who also bought the second one.  The candidates are
    # read once, and each carries at most H heavy rows.
    heavy_baskets = baskets.join(F.broadcast(heavy), "customer_id")
    buyers_a = heavy_baskets.select(F.col("product_id").alias("product_a"), F.col("customer_id").alias("_h"))
    buyers_b = heavy_baskets.select(
        F.col("product_id").alias("product_b"), F.col("customer_id").alias("_h"), F.lit(1).alias("_hit")
    )
    counted = (
        candidates.join(buyers_a, "product_a", "left")
        .join(buyers_b, ["product_b", "_h"], "left")
        .groupBy("product_a", "product_b", "_ordinary")
        .agg(F.count("_hit").alias("_heavy"))
    )
    return counted.select(
        "product_a", "product_b", (F.col("_ordinary") + F.col("_heavy")).alias("n_customers")
    ).where(F.col("n_customers") >= min_customers)
