"""Reports that promise an order return their rows in that order."""

import pytest

from storelens.plans import sales, tallies


def nulls_first(v):
    return (v is not None, v)


def nulls_last(v):
    return (v is None, v)


def desc_nulls_last(v):
    return (v is None, -v if v is not None else 0)


CASES = [
    (sales.product_popularity, lambda r: (-r.times_ordered, r.product_id)),
    (sales.category_ranking, lambda r: (nulls_first(r.category), r.position)),
    (sales.running_spend, lambda r: (r.customer_id, nulls_first(r.month))),
    (sales.order_history, lambda r: (r.customer_id, r.order_seq)),
    (sales.orders_per_month, lambda r: nulls_first(r.month)),
    (sales.buyers_per_province, lambda r: -r.n_customers),
    (sales.buyers_by_province, lambda r: -r.n_customers),
    (sales.product_reach, lambda r: -r.n_customers),
    (tallies.tally_totals, lambda r: desc_nulls_last(r.total)),
    (tallies.top_tallies, lambda r: (desc_nulls_last(r.total), r.state, r.color)),
    (tallies.state_tally, lambda r: desc_nulls_last(r.total)),
    (tallies.state_top_colors, lambda r: (desc_nulls_last(r.total), r.color)),
]


@pytest.mark.parametrize("job,key", CASES, ids=lambda c: getattr(c, "__name__", ""))
def test_rows_come_in_order(spark, odd_dir, job, key):
    rows = job(spark, odd_dir).collect()
    keys = [key(r) for r in rows]
    assert keys == sorted(keys)


def test_top_lists_are_the_head_of_the_full_order(spark, odd_dir):
    full = [tuple(r) for r in tallies.tally_totals(spark, odd_dir).collect()]
    top = [tuple(r) for r in tallies.top_tallies(spark, odd_dir).collect()]
    assert len(top) == min(60, len(full))
    ordered = sorted(full, key=lambda r: (desc_nulls_last(r[2]), r[0], r[1]))
    assert top == ordered[: len(top)]
