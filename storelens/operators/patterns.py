"""What customers buy together, and one after another."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.orders import dated_orders
from storelens.operators.sequence import ordered_sequence
from storelens.session import checkpointed


def purchase_rules(purchases: DataFrame, min_share: float = 0.005, min_customers: int = 5) -> DataFrame:
    """Sets of products that many customers bought, each read as rules: who bought
    the ``antecedent`` products also bought the ``consequent`` one.

    All sets are found that at least ``min_customers`` customers and the share
    ``min_share`` of all customers bought whole, whatever their size (FP-growth;
    products below the threshold are left out before the baskets are made).
    ``lift`` compares with the share of all customers who bought the consequent."""
    bought = checkpointed(purchases.select("customer_id", "product_id").distinct())
    customers = bought.select("customer_id").distinct().count()
    least = max(min_customers, math.ceil(min_share * customers - 1e-9), 1)
    common = bought.groupBy("product_id").count().where(F.col("count") >= least).select("product_id")
    baskets = bought.join(common, "product_id").groupBy("customer_id").agg(F.collect_list("product_id").alias("items"))
    n_baskets = baskets.count()
    if n_baskets < least:
        return bought.sparkSession.createDataFrame([], "antecedent array<bigint>, consequent bigint, n_customers bigint, confidence double, lift double")
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / n_baskets).fit(baskets)
    sets = checkpointed(model.freqItemsets.select(F.array_sort("items").alias("items"), "freq"))
    rules = sets.where(F.size("items") > 1).select("items", F.col("freq").alias("n_customers"), F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("_alone"))
    return (
        rules.join(sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_before")), "antecedent")
        .join(single, "consequent")
        .withColumn("confidence", F.col("n_customers") / F.col("_before"))
        .select("antecedent", "consequent", "n_customers", "confidence", (F.col("confidence") / (F.col("_alone") / F.lit(customers))).alias("lift"))
    )


def path_rank(purchases: DataFrame, d: float = 0.85, within: float = 1e-6) -> DataFrame:
    """How strongly customers' order sequences lead to each product, directly and through others.

    A walker goes from product to product as customers' next orders do, or with
    probability ``1 - d``, and always from a product nobody went on from, to any
    product alike; the rank is the share of time spent there.  Steps are summed
    per pair of products first.  Rounds end when no rank changes by more than
    ``within`` of itself."""
    orders = dated_orders(purchases, "customer_id", "product_id")
    steps = ordered_sequence(orders, "customer_id", [F.col("day").asc(), F.col("order_id").asc()], ["product_id", "order_id"])
    pairs = checkpointed(steps.groupBy("product_id", F.col("next_product_id").alias("next")).agg(F.count("next_order_id").alias("n")))
    left = pairs.groupBy("product_id").agg(F.sum("n").alias("_all"))
    moves = checkpointed(pairs.where("n > 0").join(left, "product_id").select("product_id", "next", (F.col("n") / F.col("_all")).alias("share")))
    n = left.count()
    ranks = checkpointed(left.select("product_id", (F.col("_all") == 0).alias("stuck"), F.lit(1.0 / max(n, 1)).alias("path_rank")))
    change = 1.0
    while n and change > within:
        lost = ranks.where("stuck").agg(F.coalesce(F.sum("path_rank"), F.lit(0.0))).first()[0]
        led = moves.join(ranks.select("product_id", "path_rank"), "product_id").groupBy(F.col("next").alias("product_id")).agg(F.sum(F.col("path_rank") * F.col("share")).alias("_led"))
        rank = F.lit((1 - d + d * lost) / n) + d * F.coalesce("_led", F.lit(0.0))
        ranks = checkpointed(
            ranks.withColumnRenamed("path_rank", "_last").join(led, "product_id", "left").select("product_id", "stuck", rank.alias("path_rank"), "_last")
        )
        change = ranks.agg(F.max(F.abs(F.col("path_rank") / F.col("_last") - 1))).first()[0]
        ranks = ranks.drop("_last")
    return ranks.select("product_id", "path_rank")
