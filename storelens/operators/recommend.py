"""Products to recommend to each customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.parsing import iso_date
from storelens.session import checkpointed


def product_recommendations(
    purchases: DataFrame, products: DataFrame, k: int = 10, cutoff: str = "2025-10-01", prior: float = 2000.0
) -> DataFrame:
    """The ``k`` best products for each customer among those they haven't bought,
    learned from the orders dated before ``cutoff``.

    Customers are grouped by the category they bought most products of.  A
    product's score in a group is its share of buyers there, drawn towards its
    share among all customers as if ``prior`` of them were in the group.  A
    customer who knows m products needs only the first ``k + m`` of the group's
    ranking, so the work grows with the purchases, not with customers times
    products.  The rankings (8 bytes per product and category, of a catalogue
    that doesn't grow with the feed) are broadcast."""
    bought = (
        purchases.where(iso_date("order_date") < F.lit(cutoff).cast("date")).select("customer_id", "product_id").distinct()
    )
    catalogue = products.select("product_id", F.coalesce("category", F.lit("")).alias("category"))
    per_category = (
        bought.join(catalogue, "product_id", "left")
        .groupBy("customer_id", F.coalesce("category", F.lit("")).alias("category"))
        .agg(F.collect_list("product_id").alias("_known"), F.count(F.lit(1)).alias("_n"))
    )
    customers = per_category.groupBy("customer_id").agg(
        F.max_by("category", F.struct("_n", "category")).alias("_group"),
        F.flatten(F.collect_list("_known")).alias("_known"),
    )
    customers = checkpointed(customers)
    sizes = {r["_group"]: r["n"] for r in customers.groupBy("_group").agg(F.count(F.lit(1)).alias("n")).collect()}
    recommended = customers.join(F.broadcast(_rankings(customers, catalogue, sizes, prior)), "_group")
    candidates = F.slice("_ranking", F.lit(1), F.size("_known") + k)
    unknown = F.slice(F.array_except(candidates, F.col("_known")), 1, k)
    return recommended.select("customer_id", F.posexplode(unknown).alias("position", "product_id")).withColumn(
        "position", F.col("position") + 1
    )


def _rankings(customers: DataFrame, catalogue: DataFrame, sizes: dict[str, int], prior: float) -> DataFrame:
    """All products per group of customers, best first.  ``sizes`` has the
    customers of each group, one entry for a category at most."""
    in_group = (
        customers.select("_group", F.explode("_known").alias("product_id"))
        .groupBy("product_id", "_group")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("product_id")
        .agg(F.sum("_n").alias("_all"), F.map_from_entries(F.collect_list(F.struct("_group", "_n"))).alias("_buyers"))
    )
    groups = F.array(*[F.struct(F.lit(g).alias("name"), F.lit(n).alias("size")) for g, n in (sizes or {"": 0}).items()])
    buyers = F.coalesce(F.try_element_at("_buyers", F.col("_g.name")), F.lit(0))
    overall = F.coalesce("_all", F.lit(0)) / F.lit(max(sum(sizes.values()), 1))
    score = (buyers + overall * prior) / (F.col("_g.size") + prior)
    return (
        catalogue.join(in_group, "product_id", "left")
        .withColumn("_g", F.explode(groups))
        .groupBy(F.col("_g.name").alias("_group"))
        .agg(F.array_sort(F.collect_list(F.struct((-score).alias("_s"), "product_id"))).alias("_ranking"))
        .withColumn("_ranking", F.col("_ranking.product_id"))
    )
