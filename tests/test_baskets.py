"""Co-purchased pairs equal a brute-force count, heavy buyers included."""

import collections
import itertools
import random

import pytest

from storelens.operators.baskets import co_purchased_products


@pytest.fixture(scope="module")
def baskets(spark):
    rnd = random.Random(3)
    rows = []
    for c in range(300):
        size = 40 if c < 5 else rnd.randint(1, 12)  # five customers buy every product
        for p in rnd.sample(range(40), size):
            rows.extend([(c, p)] * rnd.randint(1, 2))
    return rows, spark.createDataFrame(rows, "customer_id long, product_id long")


@pytest.mark.parametrize("min_customers", [1, 3, 8, 20])
def test_pairs_brute_force(baskets, min_customers):
    rows, df = baskets
    by_customer = collections.defaultdict(set)
    for c, p in rows:
        by_customer[c].add(p)
    counts = collections.Counter()
    for products in by_customer.values():
        counts.update(itertools.combinations(sorted(products), 2))
    want = {k: v for k, v in counts.items() if v >= min_customers}
    got = co_purchased_products(df, min_customers, block=7).collect()
    assert {(r.product_a, r.product_b): r.n_customers for r in got} == want
