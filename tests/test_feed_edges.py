"""Deliveries, spellings and late rows that differ only slightly."""

import datetime as dt

from storelens.operators import analytics, learning, quality, reviews, sales, tallies
from storelens.sources.tables import SCHEMAS
from storelens.streaming import jobs

T = dt.datetime


def purchase(order, day, received, customer=1, product=10, quantity=1):
    return (order, customer, product, quantity, 5.0, day, None, None, received)


def test_versions_less_than_a_millisecond_apart_are_told_apart(spark):
    rows = [purchase(1, "2024-01-01", T(2024, 1, 2, 0, 0, 0, us)) for us in (1, 999, 999)]
    got = quality.duplicate_purchases(spark.createDataFrame(rows, SCHEMAS["purchases"])).first()
    assert (got.n_rows, got.n_versions) == (3, 2)


def test_words_are_split_before_they_are_lowered(spark):
    rows = [(1, "a", "İstanbul, ÉTÉ été!", "Positive", 1.0, 1.0)]
    got = reviews.review_word_counts(spark.createDataFrame(rows, SCHEMAS["app_reviews"])).collect()
    assert {r.word: (r.n_occurrences, r.n_reviews) for r in got} == {"İstanbul".lower(): (1, 1), "été": (2, 1)}


def test_any_white_space_around_a_spelling_goes(spark):
    rows = [(1, "\tca ", " red\n", 2, T(2024, 1, 1)), (2, "CA", "Red", 3, T(2024, 1, 1))]
    got = tallies.tally_totals_normalized(spark.createDataFrame(rows, SCHEMAS["candy_tallies"])).collect()
    assert [tuple(r) for r in got] == [("CA", "Red", 5)]


def test_an_order_delivered_twice_has_no_rhythm(spark):
    rows = [purchase(1, "2024-01-01", T(2024, 1, 2)), purchase(1, "2024-01-01", T(2024, 1, 5))]
    got = analytics.customer_churn_flags(spark.createDataFrame(rows, SCHEMAS["purchases"])).first()
    assert got.mean_gap_days is None and got.at_risk is None


def test_every_category_is_forecast_for_the_same_month(spark):
    rows = [purchase(k, f"2024-{m:02d}-05", T(2024, 9, 1), product=p) for k, (m, p) in enumerate([(3, 1), (8, 2), (8, 1), (2, 3)])]
    products = spark.createDataFrame([(1, "a", "A"), (2, "b", "B"), (3, "c", "C")], SCHEMAS["products"])
    got = learning.category_demand_forecast(spark.createDataFrame(rows, SCHEMAS["purchases"]), products).collect()
    assert {r.category: r.forecast_month for r in got} == dict.fromkeys("ABC", "2024-09")


def test_ties_share_a_position_and_missing_units_rank_last(spark):
    rows = [purchase(k, "2024-01-01", T(2024, 1, 2), product=p, quantity=q) for k, (p, q) in enumerate([(1, 5), (2, 5), (3, 2), (4, None), (5, 9)])]
    products = spark.createDataFrame([(p, "x", None if p == 5 else "A") for p in range(1, 6)], SCHEMAS["products"])
    purchases = spark.createDataFrame(rows, SCHEMAS["purchases"])
    got = [(r.product_id, r.position) for r in sales.category_ranking(purchases, products).collect()]
    assert got == [(5, 1), (1, 1), (2, 1), (3, 3), (4, 4)]
    assert sales.top_products_per_category(purchases, products, 2).count() == 3


def test_late_rows_land_whatever_the_batch_size(spark, tmp_path):
    tally = [(k, "CA", "Red", 1, T(2024, 6, 1) - dt.timedelta(days=40 * k)) for k in range(4)]
    late = [purchase(k, "2024-01-01", T(2024, 6, 1) - dt.timedelta(days=40 * k)) for k in range(4)]
    for most in (1, 1000):
        where = [str(tmp_path / f"{n}{most}") for n in ("s", "c", "t", "s2", "c2", "t2")]
        for t, p in zip(tally, late):
            spark.createDataFrame([t], SCHEMAS["candy_tallies"]).write.mode("append").parquet(where[0])
            spark.createDataFrame([p, p], SCHEMAS["purchases"]).coalesce(1).write.mode("append").parquet(where[3])
        jobs.start_hourly_tallies(spark, *where[:3], max_files=most).awaitTermination()
        jobs.start_purchases_ingest(spark, *where[3:], max_files=most).awaitTermination()
        assert jobs.read_hourly_tallies(spark, where[2]).count() == 4
        assert jobs.read_hourly_tallies(spark, where[2], "3 days").count() == 3
        assert jobs.read_purchases_table(spark, where[5]).count() == 4
