"""Learned jobs: review sentiment, customer segments and demand forecasts.

Models are Spark ML pipelines, trained with distributed aggregation of
gradients or centroids; features are built with DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.money import exact_sum
from storelens.functions.parsing import iso_date
from storelens.operators.reviews import LABELS, NON_LETTERS
from storelens.operators.orders import dated_orders
from storelens.operators.sales import order_totals
from storelens.session import checkpointed

# --- review sentiment -------------------------------------------------------------------

HOLDOUT_MODULUS = 10


def has_text(reviews: DataFrame) -> DataFrame:
    """Reviews whose text is not NULL and not only white space."""
    return reviews.where(F.col("translated_review").isNotNull() & ~F.col("translated_review").rlike(r"^\s*$"))


def is_holdout(column: str = "review_id"):
    """Reviews whose id is a multiple of 10 are held out from training."""
    return F.pmod(F.col(column), F.lit(HOLDOUT_MODULUS)) == 0


@dataclass
class SentimentResult:
    model: PipelineModel
    predictions: DataFrame  # review_id, predicted, for every review with text
    holdout: DataFrame  # sentiment, n_reviews, n_correct, recall, over held-out rows


def review_sentiment_classifier(reviews: DataFrame, num_features: int = 1 << 18) -> SentimentResult:
    """Fit on labelled reviews outside the held-out set; label every review
    with text.  Words are lower-cased runs of letters, hashed into term
    counts, weighted by IDF and fed to a multinomial logistic regression."""
    texts = has_text(reviews)
    labelled = texts.where(F.col("sentiment").isin(*LABELS))
    train = labelled.where(~is_holdout())
    # Weight each label by the square root of the inverse of its share, so a
    # rare label (short neutral reviews) is not drowned out by the common ones
    # while overall accuracy stays high.  The weights table has one row per label.
    per_label = train.groupBy("sentiment").agg(F.count(F.lit(1)).alias("_n"))
    weights = per_label.select(
        "sentiment",
        F.sqrt(F.sum("_n").over(Window.partitionBy()) / (F.lit(len(LABELS)) * F.col("_n"))).alias("_weight"),
    )
    train = train.join(F.broadcast(weights), "sentiment")
    indexer = StringIndexer(inputCol="sentiment", outputCol="label", stringOrderType="alphabetAsc")
    pipeline = Pipeline(
        stages=[
            indexer,
            RegexTokenizer(inputCol="translated_review", outputCol="words", pattern=NON_LETTERS, toLowercase=True),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(
                maxIter=50, regParam=0.001, elasticNetParam=0.0, family="multinomial", weightCol="_weight"
            ),
        ]
    )
    model = pipeline.fit(train)
    labels = model.stages[0].labels
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    # The indexer stage needs a sentiment column; reviews without a label get a placeholder.
    scored = to_label.transform(
        model.transform(texts.withColumn("sentiment", F.coalesce(F.col("sentiment"), F.lit(labels[0]))))
    )
    predictions = scored.select("review_id", "predicted")
    held = (
        labelled.where(is_holdout())
        .select("review_id", "sentiment")
        .join(predictions, "review_id")
        .groupBy("sentiment")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count(F.when(F.col("predicted") == F.col("sentiment"), 1)).alias("n_correct"),
        )
        .withColumn("recall", F.col("n_correct") / F.col("n_reviews"))
    )
    return SentimentResult(model, predictions, held)


# --- customer segments ------------------------------------------------------------------


def customer_features(purchases: DataFrame) -> DataFrame:
    """Per customer, from one aggregation: order rows, total paid (exact
    cents, 0 when none) and the mean days between consecutive dated orders."""
    priced = order_totals(purchases)
    dated = iso_date("order_date")
    agg = priced.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count(dated).alias("_k"),
        F.min(dated).alias("_first"),
        F.max(dated).alias("_last"),
        exact_sum("total_price").alias("_paid"),
    )
    gap = F.datediff("_last", "_first") / (F.col("_k") - 1)
    return agg.select(
        "customer_id",
        "n_orders",
        F.when(F.col("_k") >= 2, F.bround(gap, 2)).alias("mean_gap_days"),
        F.coalesce(F.col("_paid").cast("double"), F.lit(0.0)).alias("total_paid"),
    )


def customer_segments_kmeans(purchases: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Segment customers with k-means on log-scaled order count, spend and
    cadence (customers with one dated order get a cadence of 0), standardised
    so each feature weighs the same.  Returns the features and ``segment``."""
    features = customer_features(purchases)
    prepared = features.select(
        "*",
        F.log1p("n_orders").alias("_f_orders"),
        F.log1p(F.greatest(F.col("total_paid"), F.lit(0.0))).alias("_f_spend"),
        F.log1p(F.coalesce(F.col("mean_gap_days"), F.lit(0.0))).alias("_f_gap"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_f_orders", "_f_spend", "_f_gap"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed, maxIter=50),
        ]
    )
    model = pipeline.fit(prepared)
    return model.transform(prepared).select(
        "customer_id", "n_orders", "total_paid", "mean_gap_days", F.col("segment").cast("int")
    )


# --- category demand forecast -----------------------------------------------------------


def monthly_category_units(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Units per category and calendar month, over dated rows of known products.
    Purchases are summed per (product, month) before the catalogue join."""
    per_product = (
        purchases.select("product_id", "quantity", F.trunc(iso_date("order_date"), "month").alias("month"))
        .where(F.col("month").isNotNull())
        .groupBy("product_id", "month")
        .agg(F.sum("quantity").alias("units"))
    )
    return (
        per_product.join(products.select("product_id", "category"), "product_id")
        .groupBy("category", "month")
        .agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units"))
    )


def category_demand_forecast(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Units per category in the month after the feed's last one.

    Seasonal naive with growth: the units of the same month a year earlier,
    scaled by the ratio of the last twelve months to the twelve before.  When
    that history is missing, the mean of the last three months is used.
    """
    monthly = monthly_category_units(purchases, products)
    last = F.max("month").over(Window.partitionBy(F.lit(0)))  # one row per category and month
    with_next = monthly.withColumn("_next", F.add_months(last, 1))
    m, nxt = F.col("month"), F.col("_next")

    def units_between(lo: int, hi: int):
        return F.sum(F.when((m >= F.add_months(nxt, lo)) & (m < F.add_months(nxt, hi)), F.col("units")))

    agg = with_next.groupBy("category", "_next").agg(
        F.sum(F.when(m == F.add_months(nxt, -12), F.col("units"))).alias("_same_month"),
        units_between(-12, 0).alias("_last12"),
        units_between(-24, -12).alias("_prev12"),
        (units_between(-3, 0) / 3.0).alias("_last3_mean"),
    )
    seasonal = F.col("_same_month") * F.col("_last12") / F.col("_prev12")
    usable = (F.col("_same_month") > 0) & (F.col("_last12") > 0) & (F.col("_prev12") > 0)
    return agg.select(
        "category",
        F.date_format("_next", "yyyy-MM").alias("forecast_month"),
        F.round(F.when(usable, seasonal).otherwise(F.coalesce(F.col("_last3_mean"), F.lit(0.0))), 1).alias(
            "units_forecast"
        ),
        F.when(usable, F.lit("seasonal_growth")).otherwise(F.lit("recent_mean")).alias("method"),
        F.col("_same_month").alias("units_same_month_last_year"),
        F.col("_last12").alias("units_last_12_months"),
    )


# --- orders per customer ----------------------------------------------------------------

_SPANS = (30, 90, 180, 365)


def _order_rates(daily: DataFrame, until: Column, days: int) -> DataFrame:
    """Square roots of the orders that each customer would place in ``days`` days at
    the pace of the last month, quarter, half year and year before ``until``, and
    of all time; and how recent the last order is."""
    before = F.datediff(until, "day")
    pace = [F.sqrt(F.coalesce(F.sum(F.when(before <= k, F.col("n"))), F.lit(0)) * days / k).alias(f"_{k}") for k in _SPANS]
    return daily.where(before > 0).groupBy("customer_id").agg(
        *pace, F.sqrt(F.sum("n") * days / F.greatest(F.max(before), F.lit(days))).alias("_all"), (1 / F.sqrt(1 + F.min(before) / days)).alias("_recent")
    )


def customer_order_forecast(purchases: DataFrame, cutoff: str = "2025-10-01", days: int = 90) -> DataFrame:
    """Orders that each customer will place in the ``days`` days from ``cutoff`` on.

    A linear model of the customer's past pace is learned from the same season a
    year earlier and from the last ``days`` days before the cutoff, whose outcome
    is known.  It works on square roots, which weigh a customer with many orders
    no more than others and let the result grow with theirs.  Orders are counted
    per customer and day first; those from ``cutoff`` on are not read."""
    start = F.lit(cutoff).cast("date")
    daily = checkpointed(
        dated_orders(purchases, "customer_id").where(F.col("day") < start).groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("n"))
    )
    assembler = VectorAssembler(inputCols=[f"_{k}" for k in _SPANS] + ["_all", "_recent"], outputCol="_features")
    known = []
    for back in (364, days):
        then = F.date_sub(start, back)
        after = daily.where(F.datediff("day", then).between(0, days - 1)).groupBy("customer_id").agg(F.sqrt(F.sum("n")).alias("_after"))
        known.append(_order_rates(daily, then, days).join(after, "customer_id", "left").fillna(0.0, ["_after"]))
    examples = checkpointed(assembler.transform(known[0].unionByName(known[1])).select("_features", "_after"))
    now = assembler.transform(_order_rates(daily, start, days))
    if examples.isEmpty():
        return now.select("customer_id", F.pow("_90", F.lit(2)).alias("expected_orders"))
    model = LinearRegression(featuresCol="_features", labelCol="_after", predictionCol="_root", regParam=0.001).fit(examples)
    return model.transform(now).select("customer_id", F.pow(F.greatest("_root", F.lit(0.0)), F.lit(2)).alias("expected_orders"))
