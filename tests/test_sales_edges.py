"""Sales operators on small invented rows covering rounding, NULL and tie cases."""

import datetime as dt

import pytest

from storelens.operators import analytics, history, sales
from storelens.sources.tables import SCHEMAS

# Invented purchases: a half-even tie (0.25 x 0.5), the discount used as a
# multiplier, a NULL quantity, a 0.0 discount, an unknown customer/product,
# a junk date and an exact re-delivery.
ROWS = [
    (1, 1, 11, 2, 10.00, "2022-01-10", None, None, dt.datetime(2022, 1, 11)),
    (2, 1, 12, 1, 0.25, "2022-01-10", 0.5, "ñandú €", dt.datetime(2022, 1, 11)),
    (3, 1, 12, 1, 100.00, "2022-03-01", 0.1, None, dt.datetime(2022, 3, 2)),
    (4, 2, 11, None, 5.00, "2022-02-01", None, None, dt.datetime(2022, 2, 2)),
    (5, 2, 13, 1, 7.50, "2023-01-15", 0.0, None, dt.datetime(2023, 1, 16)),
    (6, 9, 99, 3, 1.00, "2022-03-05", None, None, dt.datetime(2022, 3, 6)),
    (7, 3, 13, 1, 4.00, "2022/03/05", None, None, dt.datetime(2022, 3, 6)),
    (7, 3, 13, 1, 4.00, "2022/03/05", None, None, dt.datetime(2022, 3, 6)),
]


@pytest.fixture(scope="module")
def purchases(spark):
    return spark.createDataFrame(ROWS, SCHEMAS["purchases"])


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame(
        [(11, "hammer", "tools"), (12, "saw", "tools"), (13, "drill", "tools"), (14, "ball", "toys")],
        SCHEMAS["products"],
    )


@pytest.fixture(scope="module")
def shoppers(spark):
    return spark.createDataFrame(
        [("1", "Ana", "30", "león"), ("2", "Luis", " 41", "León"), ("3", "Eva", "n/d", "Soria")],
        SCHEMAS["shoppers"],
    )


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_order_totals(purchases):
    totals = as_dict(sales.order_totals(purchases), "order_id", "total_price")
    assert totals[1] == 20.00
    assert totals[2] == 0.12  # 0.125 rounds half to even
    assert totals[3] == 10.00  # the discount is what the buyer pays
    assert totals[4] is None  # never replaced by 0
    assert totals[5] == 0.00


def test_order_totals_off_mode(purchases):
    totals = as_dict(sales.order_totals(purchases, discount_mode="off"), "order_id", "total_price")
    assert totals[3] == 90.00


def test_customer_spend(purchases):
    spend = as_dict(sales.customer_spend(sales.order_totals(purchases)), "customer_id", "total_paid")
    assert spend == {1: 30.12, 2: 0.0, 9: 3.0, 3: 8.0}


def test_mean_age_by_province(shoppers):
    ages = as_dict(sales.mean_age_by_province(shoppers), "province", "mean_age")
    assert ages == {"LEÓN": 35.5, "SORIA": None}


def test_orders_per_category_and_ranking(purchases, products):
    assert as_dict(sales.orders_per_category(purchases, products), "category", "times_ordered") == {"tools": 7}
    ranking = sales.category_ranking(purchases, products).collect()
    assert [(r.product_id, r.units_sold, r.position) for r in ranking] == [(13, 3, 1), (11, 2, 2), (12, 2, 2)]


def test_rank_ties_leave_gap(spark, products):
    rows = [(i, 1, pid, q, 1.0, "2022-01-01", None, None, dt.datetime(2022, 1, 2))
            for i, (pid, q) in enumerate([(11, 5), (12, 5), (13, 1)])]
    ranking = sales.category_ranking(spark.createDataFrame(rows, SCHEMAS["purchases"]), products).collect()
    assert sorted((r.product_id, r.position) for r in ranking) == [(11, 1), (12, 1), (13, 3)]


def test_buyers_by_province(purchases, shoppers):
    per_buyer = sales.buyers_by_province(purchases, shoppers).collect()
    assert sorted((r.province, r.n_customers) for r in per_buyer) == [("LEÓN", 1), ("LEÓN", 1), ("SORIA", 1)]
    per_province = sales.buyers_by_province(purchases, shoppers, per_customer=False).collect()
    assert sorted((r.province, r.n_customers) for r in per_province) == [("LEÓN", 2), ("SORIA", 1)]


def test_orders_per_month_sorted(purchases):
    rows = sales.orders_per_month(purchases).collect()
    assert [(r.month, r.n_orders) for r in rows] == [(None, 2), (1, 3), (2, 1), (3, 2)]


def test_purchase_cadence(purchases):
    rows = {r.customer_id: (r.n_orders, r.mean_gap_days) for r in sales.purchase_cadence(purchases).collect()}
    assert rows[1] == (3, 25.0)
    assert rows[2] == (2, 348.0)
    assert rows[9] == (1, None)
    assert rows[3] == (2, None)


def test_running_spend(purchases):
    rows = sales.running_spend(sales.order_totals(purchases)).collect()
    by_customer = {}
    for r in rows:
        by_customer.setdefault(r.customer_id, []).append((r.month, r.spent, r.cumulative_spent))
    assert by_customer[1] == [("2022-01", 20.12, 20.12), ("2022-03", 10.0, 30.12)]
    assert by_customer[2] == [("2022-02", None, None), ("2023-01", 0.0, 0.0)]
    assert by_customer[3] == [(None, 8.0, 8.0)]
    # output is ordered by customer, then month
    assert [(r.customer_id, r.month or "") for r in rows] == sorted((r.customer_id, r.month or "") for r in rows)


def test_order_history_deltas(purchases):
    rows = history.order_history(purchases, partitions=3).collect()
    c1 = [(r.order_seq, r.delta_prev, r.delta_next) for r in rows if r.customer_id == 1]
    assert c1 == [(1, None, 19.88), (2, -19.88, -9.88), (3, 9.88, None)]
    c2 = [(r.delta_prev, r.delta_next) for r in rows if r.customer_id == 2]
    assert c2 == [(None, None), (None, None)]


def test_order_gaps(purchases):
    rows = history.order_gaps(purchases, partitions=3).collect()
    gaps = sorted((r.customer_id, r.order_id, r.gap_days) for r in rows)
    assert (1, 2, 0) in gaps and (1, 3, 50) in gaps and (1, 1, None) in gaps
    assert [g for g in gaps if g[0] == 3] == [(3, 7, None), (3, 7, None)]


def test_most_ordered_product_tie_goes_to_smallest_id(purchases):
    row = sales.most_ordered_product(purchases).collect()
    assert [(r.product_id, r.times_ordered) for r in row] == [(13, 3)]


def test_rfm_scores_range(purchases):
    rows = analytics.customer_rfm_scores(purchases).collect()
    assert {r.customer_id for r in rows} == {1, 2, 9}
    for r in rows:
        assert 1 <= r.r_score <= 5 and 1 <= r.f_score <= 5 and 1 <= r.m_score <= 5


def test_rolling_revenue_window(spark):
    rows = [(i, 1, 11, 1, 1.0, d, None, None, dt.datetime(2022, 1, 20))
            for i, d in enumerate(["2022-01-01", "2022-01-07", "2022-01-08", "2022-01-08"])]
    df = analytics.rolling_daily_revenue(spark.createDataFrame(rows, SCHEMAS["purchases"]))
    got = {r.order_day.isoformat(): (r.n_orders, r.revenue, r.revenue_7d) for r in df.collect()}
    assert got == {
        "2022-01-01": (1, 1.0, 1.0),
        "2022-01-07": (1, 1.0, 2.0),
        "2022-01-08": (2, 2.0, 3.0),
    }


def test_churn_flags(purchases):
    rows = {r.customer_id: (r.mean_gap_days, r.at_risk) for r in analytics.customer_churn_flags(purchases, "2022-06-01").collect()}
    assert rows[1] == (25.0, True)  # 92 days since the last order > 3 x 25
    assert rows[9] == (None, None)
    assert 3 not in rows  # no dated order


def test_rollup_levels(purchases, shoppers):
    rows = sales.province_monthly_spend_rollup(sales.order_totals(purchases), shoppers).collect()
    grand = [r for r in rows if r.level == 3]
    assert len(grand) == 1 and grand[0].n_orders == 7 and grand[0].spent == 38.12
    subtotals = {r.province: r.spent for r in rows if r.level == 1}
    assert subtotals == {"LEÓN": 30.12, "SORIA": 8.0}
