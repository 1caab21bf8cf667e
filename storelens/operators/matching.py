"""Customers who may be in the customer master twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.parsing import stripped
from storelens.session import checkpointed


def name_parts(name: str) -> F.Column:
    """The different runs of three characters of a name with a space before and after it, each as one number."""
    around = f"concat(' ', {name}, ' ')"
    points = " + ".join(f"shiftleft(cast(ascii(substr({around}, i + {k}, 1)) as bigint), {42 - 21 * k})" for k in range(3))
    return F.expr(f"array_distinct(transform(sequence(1, char_length({name})), i -> {points}))")


def similar_names(names: DataFrame, min_similarity: float) -> DataFrame:
    """(a, b, similarity) for all pairs a < b of different ``name`` texts whose parts are similar enough (shared / all).

    Two such names share a part among the rarest few of each, so only names
    that do are compared (prefix filter); no pair is missed.  Each pair is
    judged where its rarest shared part is, so names that are merely compared
    are never stored or moved.  Most are told apart by one bit per part."""
    parts = names.select("name", name_parts("name").alias("parts"))
    single = parts.select("name", F.size("parts").alias("n"), F.explode("parts").alias("part"))
    uses = single.groupBy("part").agg(F.count(F.lit(1)).alias("uses"))
    bit = F.expr("shiftleft(1L, cast(pmod(xxhash64(part), 64) as int))")
    ranked = single.join(uses, "part").groupBy("name", "n").agg(F.array_sort(F.collect_list(F.struct("uses", "part"))).alias("ranked"), F.bit_or(bit).alias("bits"))
    first = F.col("n") - F.ceil(F.lit(min_similarity) * F.col("n") - 1e-9) + 1
    ranked = ranked.select("name", "n", "bits", F.col("ranked.part").alias("parts"), first.cast("int").alias("first"))
    keys = ranked.select(F.explode(F.slice("parts", F.lit(1), F.col("first"))).alias("part"), "name", "n", "bits", "parts")
    # A fixed number of tasks: the rows are few, but the comparisons are many.
    keys = checkpointed(keys).repartition(4 * names.sparkSession.sparkContext.defaultParallelism, "part")
    a, b = (keys.select("part", F.col("name").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in ("n", "bits", "parts")]) for s in "ab")
    both = F.col("n_a") + F.col("n_b")
    shared = F.array_intersect("parts_a", "parts_b")
    similarity = F.size(shared) / (both - F.size(shared))
    alike = (
        (a["part"] == b["part"])
        & (F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b"))) <= both * ((1 - min_similarity) / (1 + min_similarity)) + 1e-9)
        & (F.col("a") < F.col("b"))
        & (shared[0] == a["part"])
        & (similarity >= min_similarity)
    )
    return a.join(b, alike).select("a", "b", similarity.alias("similarity"))


def duplicate_shoppers(shoppers: DataFrame, min_similarity: float = 0.7) -> DataFrame:
    """Pairs of customers whose names are equal or nearly so, but for case and white space.

    Names are compared once each, however many customers share them."""
    plain = F.regexp_replace(F.lower(stripped("name")), r"[\s\p{Z}]+", " ")
    known = checkpointed(shoppers.select("customer_id", F.col("name").alias("stored"), plain.alias("name")).where("name <> ''"))
    similar = similar_names(known.select("name").distinct(), min_similarity)
    a, b = (known.select(F.col("name").alias(s), F.struct("customer_id", "stored").alias(f"row_{s}")) for s in "ab")
    same = a.join(b, F.col("a") == F.col("b")).select("row_a", "row_b", F.lit(1.0).alias("similarity"))
    near = a.join(similar, "a").join(b, "b").select("row_a", "row_b", "similarity")
    ordered = F.col("row_a.customer_id") < F.col("row_b.customer_id")
    first, second = F.when(ordered, F.col("row_a")).otherwise(F.col("row_b")), F.when(ordered, F.col("row_b")).otherwise(F.col("row_a"))
    return same.where(ordered).union(near).select(first.alias("_a"), second.alias("_b"), "similarity").select(
        F.col("_a.customer_id").alias("customer_a"), F.col("_b.customer_id").alias("customer_b"),
        F.col("_a.stored").alias("name_a"), F.col("_b.stored").alias("name_b"), "similarity",
    )
