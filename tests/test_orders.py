"""Order-level reports on small invented feeds with re-deliveries and corrections."""

import datetime as dt

import pytest

from storelens.operators import ingest, orders, recommend
from storelens.plans import ingest as ingest_jobs
from storelens.plans import sales
from storelens.session import fresh_dir
from storelens.sources import appended
from storelens.sources.tables import SCHEMAS


def feed(spark, rows):
    """(order, customer, product, quantity, price, date, received on) per delivery."""
    full = [(o, c, p, q, u, d, None, None, dt.datetime.fromisoformat(at)) for o, c, p, q, u, d, at in rows]
    return spark.createDataFrame(full, SCHEMAS["purchases"])


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def purchases(spark):
    return feed(
        spark,
        [
            (1, 7, 10, 2, 1.5, "2024-01-30", "2024-01-31"),
            (1, 7, 10, 2, 1.5, "2024-01-30", "2024-01-31"),  # delivered again
            (1, 7, 10, 3, 1.5, "2024-01-30", "2024-02-05"),  # corrected just after the books closed
            (2, 7, 10, 1, 2.0, "2024-01-30", "2024-02-04"),
            (3, 7, 11, 1, 4.0, "2024-03-01", "2024-03-02"),
            (4, 7, 10, 1, 2.0, "2024-04-29", "2024-04-30"),  # 90 days after the first order
            (5, 8, 10, None, 2.0, "2024-01-01", "2024-01-02"),
            (6, 8, 12, 1, 2.0, "soon", "2024-01-02"),
        ],
    )


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame([(10, "a", "Home"), (11, "b", " home\t"), (12, "c", "Toys")], SCHEMAS["products"])


def test_baskets_count_orders_once(purchases):
    assert rows(orders.daily_basket_sizes(purchases)) == [
        ("2024-01", 1, 1, 1),
        ("2024-01", 2, 1, 1),
        ("2024-03", 1, 1, 1),
        ("2024-04", 1, 1, 1),
    ]


def test_a_repeat_is_a_later_day_within_the_limit(purchases, products):
    got = {r.category: (r.n_buyers, r.n_repeat_buyers) for r in orders.repeat_purchase_rate(purchases, products).collect()}
    assert got == {"Home": (2, 1), " home\t": (1, 0)}
    got = orders.repeat_purchase_rate(purchases, products, max_days=89).where("category = 'Home'").first()
    assert got.n_repeat_buyers == 0


def test_months_as_known_at_their_close(purchases):
    got = rows(orders.month_close_restatement(purchases))
    assert got == [("2024-01", 3, 5.0, 3, 6.5), ("2024-03", 1, 4.0, 1, 4.0), ("2024-04", 1, 2.0, 1, 2.0)]


def test_list_prices_in_force(spark, purchases):
    day = dt.date.fromisoformat
    entries = [
        (1, 10, day("2024-01-01"), 9.0),
        (2, 10, day("2024-01-30"), 3.0),
        (3, 10, day("2024-01-30"), 2.0),
        (4, 10, day("2024-02-01"), None),
        (5, 11, day("2024-03-02"), 1.0),
    ]
    prices = spark.createDataFrame(entries, SCHEMAS["price_list"])
    assert rows(orders.list_price_comparison(purchases, prices)) == [(10, 3, 10.0, 8.5, 0.85)]


def test_categories_that_differ_in_spelling_are_one(purchases, products):
    assert rows(orders.co_purchased_categories(purchases, products)) == [("home", "toys", 1, 2, 1)]


def test_recommendations_are_new_and_complete(purchases, products):
    got = rows(recommend.product_recommendations(purchases, products, k=2, cutoff="2024-04-01"))
    assert got == [(7, 1, 12), (8, 1, 11), (8, 2, 12)]
    assert rows(recommend.product_recommendations(purchases.limit(0), products)) == []


def test_listing_numbers_as_the_store_writes_them(spark):
    apps = [
        (1, "x", " 4.5", "Free", "10,000+", "$2.99", None),
        (2, None, "19", "free", "1,00", "2.", "4.1"),
        (3, "y", None, None, "50", "0", None),
    ]
    got = rows(ingest.typed_store_apps(spark.createDataFrame(apps, SCHEMAS["store_apps"])))
    assert got == [
        (1, "x", 4.5, "Free", 10000, 2.99, None),
        (2, None, None, None, None, None, "4.1"),
        (3, "y", None, None, 50, 0.0, None),
    ]


def test_building_the_mart_again_replaces_it(spark, odd_dir):
    root = fresh_dir(spark, "mart")
    first = ingest_jobs.sales_mart_build(spark, odd_dir, root).count()
    assert ingest_jobs.sales_mart_build(spark, odd_dir, root).count() == first
    assert appended.complete_runs(spark, root).count() == 2


def test_questions_in_sql_use_the_shops_names(spark, odd_dir):
    asked = sales.shop_sql_query(spark, odd_dir, "SELECT count(*) AS n, count(total_price) AS priced FROM pedidos").first()
    assert asked.n >= asked.priced > 0
