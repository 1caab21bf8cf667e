"""Learned jobs: held-out quality and output shape."""

import pytest
from pyspark.sql import functions as F

from storelens.operators import learning
from storelens.sources.tables import read_table


@pytest.fixture(scope="module")
def reviews(spark, sf001):
    return read_table(spark, sf001, "app_reviews")


def test_classifier_held_out_quality(reviews):
    result = learning.review_sentiment_classifier(reviews)
    rows = result.holdout.collect()
    total = sum(r.n_reviews for r in rows)
    assert sum(r.n_correct for r in rows) >= 0.85 * total
    for r in rows:
        if r.n_reviews >= 50:
            assert r.recall >= 0.6
    with_text = learning.has_text(reviews)
    predicted = result.predictions
    assert predicted.count() == with_text.count()
    assert predicted.select("review_id").distinct().count() == predicted.count()
    assert {r.predicted for r in predicted.select("predicted").distinct().collect()} <= {"Positive", "Negative", "Neutral"}


def test_held_out_rows_do_not_change_the_model(spark, reviews):
    # Scrambling held-out labels must not change any prediction.
    scrambled = reviews.withColumn(
        "sentiment", F.when(learning.is_holdout(), F.lit("Negative")).otherwise(F.col("sentiment"))
    )
    a = learning.review_sentiment_classifier(reviews).predictions
    b = learning.review_sentiment_classifier(scrambled).predictions
    assert a.exceptAll(b).count() == 0


def test_segments_cover_every_customer(spark, sf001):
    purchases = read_table(spark, sf001, "purchases")
    segs = learning.customer_segments_kmeans(purchases, k=4)
    assert segs.count() == purchases.select("customer_id").distinct().count()
    assert {r.segment for r in segs.select("segment").distinct().collect()} <= {0, 1, 2, 3}


def test_forecast_one_row_per_category(spark, sf001):
    purchases = read_table(spark, sf001, "purchases")
    products = read_table(spark, sf001, "products")
    fc = learning.category_demand_forecast(purchases, products)
    cats = products.select("category").distinct().count()
    assert fc.count() <= cats
    assert fc.where(F.col("units_forecast") < 0).count() == 0


def test_forecast_matches_a_direct_computation(spark, sf001):
    import duckdb

    purchases = read_table(spark, sf001, "purchases")
    products = read_table(spark, sf001, "products")
    got = {r.category: (r.forecast_month, r.units_forecast, r.method) for r in learning.category_demand_forecast(purchases, products).collect()}
    monthly = duckdb.sql(
        f"""
        SELECT pr.category, date_trunc('month', TRY_CAST(p.order_date AS DATE)) AS m, SUM(p.quantity) AS u
        FROM read_parquet('{sf001}/purchases.parquet') p JOIN read_parquet('{sf001}/products.parquet') pr USING (product_id)
        WHERE regexp_full_match(p.order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(p.order_date AS DATE) IS NOT NULL
        GROUP BY 1, 2
        """
    ).fetchall()
    series = {}
    for cat, m, u in monthly:
        series.setdefault(cat, {})[(m.year, m.month)] = u or 0

    def shift(ym, k):
        y, mo = ym
        idx = y * 12 + (mo - 1) + k
        return (idx // 12, idx % 12 + 1)

    for cat, s in series.items():
        nxt = shift(max(s), 1)
        same = s.get(shift(nxt, -12))
        last12 = sum(s.get(shift(nxt, -i), 0) for i in range(1, 13))
        prev12 = sum(s.get(shift(nxt, -i), 0) for i in range(13, 25))
        last3 = sum(s.get(shift(nxt, -i), 0) for i in range(1, 4)) / 3.0
        if same and last12 > 0 and prev12 > 0:
            want = (round(same * last12 / prev12, 1), "seasonal_growth")
        else:
            want = (round(last3, 1), "recent_mean")
        month, value, method = got[cat]
        assert month == f"{nxt[0]:04d}-{nxt[1]:02d}"
        assert method == want[1] and abs(value - want[0]) <= 0.05 + 1e-9
    assert set(got) == set(series)


def test_segments_are_reproducible(spark, odd_dir):
    purchases = read_table(spark, odd_dir, "purchases")
    a = learning.customer_segments_kmeans(purchases, k=3).select("customer_id", "segment")
    b = learning.customer_segments_kmeans(purchases, k=3).select("customer_id", "segment")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    sizes = [r["count"] for r in a.groupBy("segment").count().collect()]
    assert len(sizes) == 3 and min(sizes) > 0
