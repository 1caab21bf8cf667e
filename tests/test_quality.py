"""Data-quality reports on invented rows."""

import datetime as dt

from storelens.operators import quality
from storelens.sources.tables import SCHEMAS

T = dt.datetime


def test_versions_compare_nulls_as_equal(spark):
    # Made-up deliveries of three orders.
    rows = [
        (1, 1, 10, 2, 5.0, "2024-01-01", None, None, T(2024, 1, 2)),
        (1, 1, 10, 2, 5.0, "2024-01-01", None, None, T(2024, 1, 2)),  # exact copy
        (1, 1, 10, 2, 5.0, "2024-01-01", None, "", T(2024, 1, 2)),  # empty text is not NULL
        (2, 1, 10, None, 5.0, "2024-01-01", 2.0, None, T(2024, 1, 3)),
        (2, 1, 10, 2, 5.0, "2024-01-01", None, None, T(2024, 1, 3)),  # NULL moved to another field
        (3, 1, 10, 1, 1.0, "2024-01-01", None, None, T(2024, 1, 3)),
    ]
    got = quality.duplicate_purchases(spark.createDataFrame(rows, SCHEMAS["purchases"])).collect()
    assert sorted((r.order_id, r.n_rows, r.n_versions) for r in got) == [(1, 3, 2), (2, 2, 2)]


def test_orphans_and_customers_without_orders(spark):
    # Made-up purchases, catalogue and customer master.
    purchases = spark.createDataFrame(
        [(1, 1, 10, 1, 1.0, "2024-01-01", None, None, T(2024, 1, 2)),
         (2, 9, 10, 1, 1.0, "2024-01-01", None, None, T(2024, 1, 2)),
         (3, 1, 99, 1, 1.0, "2024-01-01", None, None, T(2024, 1, 2))],
        SCHEMAS["purchases"],
    )
    products = spark.createDataFrame([(10, "a", "x")], SCHEMAS["products"])
    shoppers = spark.createDataFrame([("1", "A", "30", "p"), ("2", "B", "31", "q"), ("x7", "C", None, None)], SCHEMAS["shoppers"])
    orphans = {(r.order_id, r.unknown_product, r.unknown_customer) for r in quality.orphan_purchases(purchases, products, shoppers).collect()}
    assert orphans == {(2, False, True), (3, True, False)}
    idle = {r.customer_id for r in quality.customers_without_orders(shoppers, purchases).collect()}
    assert idle == {"2", "x7"}
