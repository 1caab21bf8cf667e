"""App reviews: sentiment summaries, word counts and the tier join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.stats import exact_mean, exact_sum_decimal

LABELS = ("Positive", "Negative", "Neutral")

# Polarity labels are summed exactly to this many decimal places.
POLARITY_SCALE = 10

# Words are maximal runs of Unicode letters; anything else separates them.
NON_LETTERS = r"[^\p{L}]+"


def app_sentiment_summary(reviews: DataFrame) -> DataFrame:
    """Per app name: all reviews, reviews per label and the exact mean polarity."""
    s = F.col("sentiment")
    return reviews.groupBy("app").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count(F.when(s == "Positive", 1)).alias("n_positive"),
        F.count(F.when(s == "Negative", 1)).alias("n_negative"),
        F.count(F.when(s == "Neutral", 1)).alias("n_neutral"),
        exact_mean("sentiment_polarity", POLARITY_SCALE).alias("mean_polarity"),
    )


def tier_review_sentiment(clean_apps: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review sentiment per download tier over every (listing, review) pair
    with the same app name.

    Reviews are summed per app name before the join, so a name with a huge
    share of reviews joins as one row, and the pair counts are those sums
    times the name's number of listings."""
    per_app = reviews.groupBy("app").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("sentiment") == "Positive", 1)).alias("_pos"),
        exact_sum_decimal("sentiment_polarity", POLARITY_SCALE).alias("_pol_sum"),
        F.count("sentiment_polarity").alias("_pol_n"),
    )
    listings = clean_apps.groupBy("app", "download_tier").agg(F.count(F.lit(1)).alias("_listings"))
    pairs = listings.join(per_app, "app")
    agg = pairs.groupBy("download_tier").agg(
        F.sum(F.col("_n") * F.col("_listings")).alias("n_pairs"),
        F.sum(F.col("_pos") * F.col("_listings")).alias("n_positive"),
        F.sum(F.col("_pol_sum") * F.col("_listings")).alias("_pol_sum"),
        F.sum(F.col("_pol_n") * F.col("_listings")).alias("_pol_n"),
    )
    return agg.select(
        "download_tier",
        "n_pairs",
        "n_positive",
        F.when(
            F.col("_pol_n") > 0, F.col("_pol_sum").cast("double") / F.col("_pol_n").cast("double")
        ).alias("mean_polarity"),
    )


def review_word_counts(reviews: DataFrame) -> DataFrame:
    """Per (label, word): occurrences, and reviews containing the word.

    Words are runs of letters, lower-cased once they are found.  Each review
    contributes one row per word occurrence and one per distinct word, from one
    scan, and a single aggregation sums both: one shuffle, combined map-side,
    however common a word is."""
    letters = F.regexp_extract_all("translated_review", F.lit(r"\p{L}+"), F.lit(0))
    kept = reviews.where(F.col("translated_review").isNotNull() & F.col("sentiment").isNotNull()).select(
        "sentiment", F.transform(letters, F.lower).alias("_words")
    )
    marked = lambda words, occ, rev: F.transform(
        words, lambda w: F.struct(w.alias("word"), F.lit(occ).alias("occ"), F.lit(rev).alias("rev"))
    )
    both = F.concat(marked(F.col("_words"), 1, 0), marked(F.array_distinct("_words"), 0, 1))
    return (
        kept.select("sentiment", F.explode(both).alias("_w"))
        .groupBy("sentiment", F.col("_w.word").alias("word"))
        .agg(F.sum("_w.occ").cast("bigint").alias("n_occurrences"), F.sum("_w.rev").cast("bigint").alias("n_reviews"))
    )


def review_sentiment_trend(reviews: DataFrame, posts: DataFrame, min_reviews: int = 20) -> DataFrame:
    """Share of positive reviews per app name and month of posting, for apps with
    at least ``min_reviews`` labelled and dated reviews over all months."""
    labelled = reviews.where(F.col("sentiment").isNotNull()).select("review_id", "app", "sentiment")
    dated = posts.where(F.col("posted_at").isNotNull()).select(
        "review_id", F.date_format("posted_at", "yyyy-MM").alias("month")
    )
    n, positive = F.count(F.lit(1)), F.count_if(F.col("sentiment") == "Positive")
    monthly = (
        labelled.join(dated, "review_id")
        .groupBy("app", "month")
        .agg(n.alias("n_reviews"), positive.alias("n_positive"), (positive / n).alias("positive_share"))
    )
    # One row per month here, so an app's window stays small.
    overall = F.sum("n_reviews").over(Window.partitionBy("app"))
    return monthly.withColumn("_all", overall).where(F.col("_all") >= min_reviews).drop("_all")
