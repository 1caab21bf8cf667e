"""App-store listing: cleaning, derived flags, tiers and segments.

All steps are per-row projections and filters, so cleaning never shuffles;
Catalyst merges the chain into one projection over the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.parsing import number
from storelens.functions.stats import exact_mean
from storelens.operators.relational import (
    exclude_value,
    in_keyed_sample,
    keyed_sample,
    random_split_part,
)

DEFAULT_EXCLUDED = "Lumen Frame Photo Hub"
VARIES = "Varies with device"

# Download tiers: an install count below a bound gets the label beside it;
# anything else (including NULL and text that is not a number) gets the last.
TIER_BOUNDS = (50_000, 1_000_000, 50_000_000)
TIER_LABELS = ("Low", "Medium", "High", "Very high")

CLEAN_COLUMNS = [
    "app_id",
    "app",
    "rating",
    "type",
    "installs",
    "price",
    "android_ver",
    "varies_with_device",
    "download_tier",
]


def exclude_app(apps: DataFrame, excluded: str = DEFAULT_EXCLUDED) -> DataFrame:
    """Drop one app by exact name; rows without a name are dropped too."""
    return exclude_value(apps, "app", excluded)


def fill_rating(apps: DataFrame, default: float = 0.0) -> DataFrame:
    """The rating as a number; missing or unreadable ratings become ``default``."""
    return apps.withColumn("rating", F.coalesce(number("rating"), F.lit(float(default))))


def fill_type(apps: DataFrame, default: str = "Unknown") -> DataFrame:
    """A missing type becomes ``default``; every other value is kept."""
    return apps.withColumn("type", F.coalesce(F.col("type"), F.lit(default)))


def flag_varies(apps: DataFrame, value: str = VARIES) -> DataFrame:
    """``varies_with_device``: android_ver equals ``value`` exactly; never NULL."""
    return apps.withColumn("varies_with_device", F.col("android_ver").eqNullSafe(F.lit(value)))


def install_tiers(
    apps: DataFrame,
    bounds: Sequence[float] = TIER_BOUNDS,
    labels: Sequence[str] = TIER_LABELS,
    null_label: str | None = None,
) -> DataFrame:
    """``download_tier`` from the install count read as a number.

    With ``null_label`` set, NULL or unreadable counts get that label instead
    of the last tier."""
    if len(labels) != len(bounds) + 1:
        raise ValueError("need one more label than bounds")
    n = number("installs")
    tier = None
    for bound, label in zip(bounds, labels):
        cond = n < F.lit(bound)
        tier = F.when(cond, label) if tier is None else tier.when(cond, label)
    if null_label is not None:
        tier = tier.when(n.isNull(), null_label)
    return apps.withColumn("download_tier", tier.otherwise(labels[-1]))


def clean_catalog(apps: DataFrame, excluded: str = DEFAULT_EXCLUDED) -> DataFrame:
    """Exclude one app, fill rating and type, flag device-dependent versions
    and bucket installs, in that order."""
    return (
        apps.transform(lambda d: exclude_app(d, excluded))
        .transform(fill_rating)
        .transform(fill_type)
        .transform(flag_varies)
        .transform(install_tiers)
        .select(*CLEAN_COLUMNS)
    )


def top_rated_apps(clean: DataFrame, min_rating: float = 4.5, tier: str = "Very high") -> DataFrame:
    """Cleaned listings rated at least ``min_rating`` in download tier ``tier``."""
    return clean.where((F.col("rating") >= min_rating) & (F.col("download_tier") == tier))


def free_popular_apps(clean: DataFrame, tier: str = "Very high") -> DataFrame:
    """Cleaned listings of type 'Free' in download tier ``tier``; the price is not consulted."""
    return clean.where((F.col("type") == "Free") & (F.col("download_tier") == tier))


def cheap_apps(clean: DataFrame, max_price: float = 13, truncate: bool = False) -> DataFrame:
    """Listings priced at most ``max_price``.  With ``truncate`` the price is
    first cut to its whole part (the lenient comparison of the original job)."""
    price = number("price")
    if truncate:
        price = F.when(price >= 0, F.floor(price)).otherwise(F.ceil(price))
    return clean.where(price <= max_price)


def catalog_sample_keyed(clean: DataFrame, fraction: float = 0.1, seed: int = 123) -> DataFrame:
    """The keyed, layout-free sample of the cleaned listing."""
    return keyed_sample(clean, "app_id", fraction, seed)


def catalog_random_split(clean: DataFrame, weights=(0.1, 0.9), seed: int = 123) -> DataFrame:
    """The first part of a seeded random split of the cleaned listing."""
    return random_split_part(clean, weights, seed, part=0)


def catalog_segments(clean: DataFrame) -> DataFrame:
    """One row per (app_id, segment): top_rated, free_popular, cheap, sample.

    Membership is decided per row and unpivoted with ``explode``, so the whole
    job is a single scan of the cleaned listing."""
    flags = clean.select(
        "app_id",
        ((F.col("rating") >= 4.5) & (F.col("download_tier") == "Very high")).alias("top_rated"),
        ((F.col("type") == "Free") & (F.col("download_tier") == "Very high")).alias("free_popular"),
        F.coalesce(number("price") <= 13, F.lit(False)).alias("cheap"),
    )
    in_sample = in_keyed_sample("app_id", 0.1, 123)
    segments = F.array(
        F.when(F.col("top_rated"), F.lit("top_rated")),
        F.when(F.col("free_popular"), F.lit("free_popular")),
        F.when(F.col("cheap"), F.lit("cheap")),
        F.when(in_sample, F.lit("sample")),
    )
    return flags.select("app_id", F.explode(segments).alias("segment")).where(F.col("segment").isNotNull())


def duplicate_app_listings(apps: DataFrame) -> DataFrame:
    """Names on two or more listings with their sorted ids and distinct rating
    texts.  Listings are combined per (name, rating) and then per name, so
    counting distinct ratings needs no row expansion."""
    per_rating = (
        apps.where(F.col("app").isNotNull())
        .groupBy("app", "rating")
        .agg(F.count(F.lit(1)).alias("_n"), F.collect_list("app_id").alias("_ids"))
    )
    return (
        per_rating.groupBy("app")
        .agg(
            F.sum("_n").alias("n_listings"),
            F.sort_array(F.flatten(F.collect_list("_ids"))).alias("app_ids"),
            F.count("rating").alias("n_distinct_ratings"),
        )
        .where(F.col("n_listings") >= 2)
    )


def app_rating_by_tier(clean: DataFrame) -> DataFrame:
    """Listing quality per download tier and type: listings, how many carry a
    real rating (above 0, which stands for none, and at most 5), and their mean."""
    rated = (F.col("rating") > 0) & (F.col("rating") <= 5)
    return clean.groupBy("download_tier", "type").agg(
        F.count(F.lit(1)).alias("n_apps"),
        F.count(F.when(rated, 1)).alias("n_rated"),
        exact_mean(F.when(rated, F.col("rating")), 6).alias("mean_rating"),
    )
