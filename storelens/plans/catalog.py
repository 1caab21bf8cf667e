"""App catalogue jobs over ``store_apps`` and ``app_reviews``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import catalog, reviews
from storelens.sources.tables import read_table


def _apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_apps")


def _clean(spark: SparkSession, data_dir: str, excluded: str = catalog.DEFAULT_EXCLUDED) -> DataFrame:
    return catalog.clean_catalog(_apps(spark, data_dir), excluded)


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_reviews")


def exclude_app(spark: SparkSession, data_dir: str, excluded: str = catalog.DEFAULT_EXCLUDED) -> DataFrame:
    """The listing without one named app; rows without a name go too."""
    return catalog.exclude_app(_apps(spark, data_dir), excluded)


def fill_missing_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing with a numeric rating; missing or unreadable ratings become 0."""
    return catalog.fill_rating(_apps(spark, data_dir))


def fill_missing_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing with a missing type replaced by 'Unknown'."""
    return catalog.fill_type(_apps(spark, data_dir))


def flag_varies_with_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing with a flag for an Android version of exactly 'Varies with device'."""
    return catalog.flag_varies(_apps(spark, data_dir))


def install_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing with a download tier bucketed from the install count."""
    return catalog.install_tiers(_apps(spark, data_dir))


def catalog_cleanup(spark: SparkSession, data_dir: str, excluded: str = catalog.DEFAULT_EXCLUDED) -> DataFrame:
    """The cleaned listing: one app excluded, rating and type filled, flag and tier added."""
    return _clean(spark, data_dir, excluded)


def top_rated_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings rated at least 4.5 in the top download tier."""
    return catalog.top_rated_apps(_clean(spark, data_dir))


def free_popular_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned free listings in the top download tier, whatever their price."""
    return catalog.free_popular_apps(_clean(spark, data_dir))


def cheap_apps(spark: SparkSession, data_dir: str, max_price: float = 13) -> DataFrame:
    """Cleaned listings priced at most ``max_price``, comparing the price as a number."""
    return catalog.cheap_apps(_clean(spark, data_dir), max_price)


def cheap_apps_truncated(spark: SparkSession, data_dir: str, max_price: float = 13) -> DataFrame:
    """Cleaned listings whose whole-number price is at most ``max_price``."""
    return catalog.cheap_apps(_clean(spark, data_dir), max_price, truncate=True)


def catalog_sample_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 10% sample of the cleaned listing, decided by a hash of the app id."""
    return catalog.catalog_sample_keyed(_clean(spark, data_dir))


def catalog_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The small part of a seeded 10/90 random split of the cleaned listing."""
    return catalog.catalog_random_split(_clean(spark, data_dir))


def catalog_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment memberships of the cleaned listing: top rated, free popular, cheap, sample."""
    return catalog.catalog_segments(_clean(spark, data_dir))


def duplicate_app_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """App names on two or more listings, with their ids and distinct ratings."""
    return catalog.duplicate_app_listings(_apps(spark, data_dir))


def app_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review counts per sentiment label and the mean polarity for each app name."""
    return reviews.app_sentiment_summary(_reviews(spark, data_dir))


def tier_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review sentiment per download tier over listing-review pairs with the same name."""
    return reviews.tier_review_sentiment(_clean(spark, data_dir), _reviews(spark, data_dir))


def review_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word and reviews containing it, per sentiment label."""
    return reviews.review_word_counts(_reviews(spark, data_dir))


def app_rating_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, rated listings and mean real rating per download tier and type."""
    return catalog.app_rating_by_tier(_clean(spark, data_dir))


def review_sentiment_trend(spark: SparkSession, data_dir: str, min_reviews: int = 20) -> DataFrame:
    """Monthly share of positive reviews for each app name with enough reviews."""
    posts = read_table(spark, data_dir, "review_posts")
    return reviews.review_sentiment_trend(_reviews(spark, data_dir), posts, min_reviews)
