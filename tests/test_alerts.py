"""Unusual days, on made-up sales with a known outage and a known rush."""

import datetime as dt

from storelens.operators.alerts import unusual_revenue_days
from storelens.sources.tables import SCHEMAS

START = dt.date(2024, 1, 1)


def order(number, product, day, price):
    return (number, 1, product, 1, price, day.isoformat(), None, None, dt.datetime(2026, 1, 1))


def test_an_outage_and_a_rush_are_listed(spark):
    rows = []
    for k in range(100):
        day = START + dt.timedelta(k)
        price = 100.0 + k % 7 * 50 + k // 7 % 3  # weekdays differ, weeks hardly do
        if k != 70:
            rows.append(order(k, 1, day, 1000.0 if k == 80 else price))
        rows.append(order(1000 + k, 2, day, 10.0))
    rows.append(order(80, 1, START, 5.0)[:8] + (dt.datetime(2025, 1, 1),))  # an earlier version of the rush
    rows.append(order(5000, 3, START, 9.0))  # no such product
    products = spark.createDataFrame([(1, "A", "Toys"), (2, "B", " games "), (4, "D", None)], SCHEMAS["products"])
    purchases = spark.createDataFrame(rows, SCHEMAS["purchases"])
    found = unusual_revenue_days(purchases, products, as_of=(START + dt.timedelta(99)).isoformat()).collect()
    got = {(r.category, (r.day - START).days): (r.n_orders, r.revenue, r.usual_revenue) for r in found}
    assert got == {("toys", 70): (0, 0.0, 101.0), ("toys", 80): (1, 1000.0, 251.0)}


def test_days_after_the_last_order_count_as_an_outage(spark):
    rows = [order(k, 1, START + dt.timedelta(k), 20.0) for k in range(70)]
    products = spark.createDataFrame([(1, "A", "Toys")], SCHEMAS["products"])
    purchases = spark.createDataFrame(rows, SCHEMAS["purchases"])
    found = unusual_revenue_days(purchases, products, as_of=(START + dt.timedelta(72)).isoformat())
    assert sorted((r.day - START).days for r in found.collect()) == [70, 71, 72]
    assert unusual_revenue_days(purchases.limit(0), products).count() == 0
