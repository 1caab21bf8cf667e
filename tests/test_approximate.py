"""Approximate reports stay within their stated error of the exact answer."""

import math

import pytest
from pyspark.sql import functions as F

from storelens.operators import approximate, sales
from storelens.sources.tables import read_table


@pytest.fixture(scope="module")
def purchases(spark, sf001):
    return read_table(spark, sf001, "purchases")


def test_product_reach_error(purchases):
    approx = {r.product_id: r.n_customers_approx for r in approximate.approx_product_reach(purchases).collect()}
    exact = {r.product_id: r.n_customers for r in sales.product_reach(purchases).collect()}
    assert approx.keys() == exact.keys()
    close = sum(abs(approx[p] - e) <= max(1, 0.05 * e) for p, e in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(approx[p] - e) <= 0.2 * e + 2 for p, e in exact.items())


def test_monthly_buyers_error(purchases):
    from storelens.functions.parsing import month_label

    approx = {r.month: r.n_buyers_approx for r in approximate.approx_monthly_buyers(purchases).collect()}
    exact = {
        r.month: r.n
        for r in purchases.groupBy(month_label("order_date").alias("month"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - e) <= 0.05 * e + 1 for m, e in exact.items())


def test_quantiles_rank_error(spark, sf001, purchases):
    products = read_table(spark, sf001, "products")
    got = approximate.approx_total_quantiles(purchases, products).collect()
    totals = (
        sales.order_totals(purchases)
        .join(products, "product_id")
        .where(F.col("total_price").isNotNull())
        .groupBy("category")
        .agg(F.sort_array(F.collect_list("total_price")).alias("v"))
        .collect()
    )
    by_cat = {r.category: r.v for r in totals}
    assert {r.category for r in got} == set(by_cat)
    for r in got:
        values = by_cat[r.category]
        n = len(values)
        assert r.n_totals == n
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == x]
            assert ranks, "value must be one of the totals"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_top_products(purchases):
    n = purchases.count()
    got = approximate.approx_top_products(purchases).collect()
    exact = {r.product_id: r.times_ordered for r in sales.product_popularity(purchases).collect()}
    kth = sorted(exact.values(), reverse=True)[9]
    assert len({r.product_id for r in got}) == len(got) == 10
    for r in got:
        assert exact[r.product_id] >= kth - 0.001 * n
        assert abs(r.times_ordered_approx - exact[r.product_id]) <= 0.001 * n
