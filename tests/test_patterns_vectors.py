"""Purchase rules, path ranks, similar names, buyer overlap, order forecasts and nearest vectors on made-up rows."""

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest

from storelens.operators import approximate, learning, matching, patterns, vectors
from storelens.sources.tables import SCHEMAS

T = dt.datetime


def purchase(order, customer, product, day="2024-01-01", received=T(2026, 1, 1)):
    return (order, customer, product, 1, 1.0, day, None, None, received)


def test_rules_cover_all_frequent_sets(spark):
    rng = random.Random(2)
    baskets = {c: {p for p in range(7) if rng.random() < 0.55} for c in range(40)}
    rows = [purchase(k, c, p) for k, (c, p) in enumerate((c, p) for c, b in baskets.items() for p in b)]
    rows += rows[:20]
    n = sum(map(bool, baskets.values()))
    both = lambda items: sum(set(items) <= b for b in baskets.values())
    want = {}
    for size in range(2, 8):
        for items in combinations(range(7), size):
            if both(items) >= max(0.2 * n, 5):
                for p in items:
                    rest = tuple(i for i in items if i != p)
                    confidence = both(items) / both(rest)
                    want[rest, p] = (both(items), confidence, confidence / (both([p]) / n))
    got = {(tuple(r.antecedent), r.consequent): tuple(r)[2:] for r in patterns.purchase_rules(spark.createDataFrame(rows, SCHEMAS["purchases"]), 0.2, 5).collect()}
    assert got.keys() == want.keys() and max(len(a) for a, _ in got) > 2
    assert all(got[k] == pytest.approx(want[k]) for k in want)
    assert patterns.purchase_rules(spark.createDataFrame(rows[:2], SCHEMAS["purchases"])).count() == 0


def test_path_ranks_solve_their_equation(spark):
    rng = random.Random(3)
    orders = [(k, rng.randrange(6), min(rng.randrange(12), rng.randrange(12)), f"2024-01-{rng.randint(1, 28):02d}") for k in range(150)]
    orders.append((999, 77, 50, "2024-01-01"))  # nobody goes on from product 50
    rows = [purchase(*o) for o in orders] + [purchase(orders[0][0], 3, 11, "bad", T(2025, 1, 1))]
    products = sorted({o[2] for o in orders})
    steps = np.zeros((len(products),) * 2)
    for c in {o[1] for o in orders}:
        own = [products.index(p) for _, _, p in sorted((o[3], o[0], o[2]) for o in orders if o[1] == c)]
        np.add.at(steps, (own[:-1], own[1:]), 1)
    total = steps.sum(axis=1, keepdims=True)
    share = np.where(total > 0, steps / np.maximum(total, 1), 1 / len(products))
    want = np.linalg.solve(np.eye(len(products)) - 0.85 * share.T, np.full(len(products), 0.15 / len(products)))
    got = {r.product_id: r.path_rank for r in patterns.path_rank(spark.createDataFrame(rows, SCHEMAS["purchases"])).collect()}
    assert [got[p] for p in products] == pytest.approx(want.tolist(), rel=1e-5) and len(got) == len(products)


@pytest.mark.parametrize("least", [0.3, 0.7, 1.0])
def test_similar_names_miss_no_pair(spark, least):
    rng = random.Random(4)
    names = ["".join(rng.choices("aeñ s", k=rng.randint(1, 9))) for _ in range(80)] + ["Ana  Ruiz", " ana ruiz", "ANA RUIZ", "Ána Ruiz", None, "\t "]
    plain = {str(k): " ".join(n.lower().split()) for k, n in enumerate(names) if n and n.strip()}
    parts = {k: {f" {n} "[i : i + 3] for i in range(len(n))} for k, n in plain.items()}
    want = {}
    for a, b in combinations(sorted(plain), 2):
        alike = len(parts[a] & parts[b]) / len(parts[a] | parts[b])
        if alike >= least:
            want[a, b] = (names[int(a)], names[int(b)], alike)
    shoppers = spark.createDataFrame([(str(k), n, None, None) for k, n in enumerate(names)], SCHEMAS["shoppers"])
    found = [tuple(r) for r in matching.duplicate_shoppers(shoppers, least).collect()]
    assert {r[:2]: r[2:] for r in found} == want and len(found) == len(want) > 2


def test_buyer_overlap_is_close(spark):
    months = {"2023-01": range(0, 3000), "2023-02": range(2000, 9000), "2024-07": range(20_000, 20_010)}
    rows = [purchase(c, c, 1, f"{m}-05") for m, buyers in months.items() for c in buyers] + [purchase(1, 1, 1, "2022-13-05"), purchase(2, 2, 1, None)]
    sketches = approximate.monthly_buyer_sketches(spark.createDataFrame(rows, SCHEMAS["purchases"]), 12)
    got = {(r.month_a, r.month_b): (r.n_either_approx, r.n_both_approx) for r in approximate.buyer_overlap(sketches, 12).collect()}
    assert got.keys() == {("2023-01", "2023-02"), ("2023-01", "2024-07"), ("2023-02", "2024-07")}
    for (a, b), found in got.items():
        a, b = set(months[a]), set(months[b])
        assert found == pytest.approx((len(a | b), len(a & b)), abs=0.05 * len(a | b) + 1)


def test_forecasts_follow_each_customers_pace(spark):
    rows, k = [], 0
    for customer in range(60):
        every = 5 + customer  # days between this made-up customer's orders
        day = dt.date(2023, 1, 1) + dt.timedelta(days=customer % 7)
        while day < dt.date(2025, 12, 31):
            rows.append(purchase(k := k + 1, customer, 1, str(day)))
            day += dt.timedelta(days=every)
    purchases = spark.createDataFrame(rows, SCHEMAS["purchases"])
    got = {r.customer_id: r.expected_orders for r in learning.customer_order_forecast(purchases).collect()}
    assert len(got) == 60 and all(abs(got[c] ** 0.5 - (90 / (5 + c)) ** 0.5) < 0.5 for c in got)
    known = purchases.where("order_date < '2025-10-01'")
    assert {r.customer_id: r.expected_orders for r in learning.customer_order_forecast(known).collect()} == pytest.approx(got)
    assert learning.customer_order_forecast(purchases.limit(0)).count() == 0


@pytest.mark.parametrize("size", [20_000, 7])
def test_nearest_vectors_against_all_others(spark, monkeypatch, size):
    monkeypatch.setattr(vectors, "_BLOCK", size)
    monkeypatch.setattr(vectors, "LIST_SIZE", 20)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(8, 12))
    rows = [(k, (centres[k % 8] + 0.3 * rng.normal(size=12)).tolist()) for k in range(300)]
    rows += [(1000 + k, rows[0][1]) for k in range(15)] + [(2000 + k, [1.0, float(k)]) for k in range(3)] + [(3000, [2.0])]
    odd = [(9000, None), (9001, []), (9002, [0.0] * 12), (9003, [1.0, None]), (9004, [float("nan")] * 12), (9005, [float("inf")] * 12)]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], SCHEMAS["embeddings"])
    got = {}
    for r in vectors.nearest_vectors(table, k=5).collect():
        got.setdefault(r.vec_id, {})[r.position] = (r.neighbour_id, r.similarity)
    right = total = 0
    unit = {k: np.float32(v) / np.linalg.norm(np.float32(v)) for k, v in rows}
    for k, v in rows:
        alike = {j: float(unit[k] @ unit[j]) for j, w in rows if j != k and len(w) == len(v)}
        found = got.get(k, {})
        assert sorted(found) == list(range(1, min(5, len(alike)) + 1)) and len({j for j, _ in found.values()}) == len(found)
        best = sorted(alike.values(), reverse=True)
        for j, similarity in found.values():
            assert similarity == pytest.approx(alike[j], abs=1e-5)
            right += similarity >= best[len(found) - 1] - 1e-5
            total += 1
    assert right >= 0.9 * total and not got.keys() & {k for k, _ in odd}
    assert [j for _, (j, _) in sorted(got[1014].items())] == [0, 1000, 1001, 1002, 1003]
    assert vectors.nearest_vectors(table.limit(0)).count() == 0


def test_names_that_are_only_compared_are_not_moved(spark):
    rng = random.Random(6)
    names = sorted({"zoé " + "".join(rng.choices("abcdefgh😀", k=5)) for _ in range(300)})
    parts = {n: {f" {n} "[i : i + 3] for i in range(len(n))} for n in names}
    share = lambda a, b: len(parts[a] & parts[b]) / len(parts[a] | parts[b])
    found = matching.similar_names(spark.createDataFrame([(n,) for n in names], "name string"), 0.6)
    assert {(r.a, r.b): r.similarity for r in found.collect()} == {(a, b): share(a, b) for a, b in combinations(names, 2) if share(a, b) >= 0.6}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and "Aggregate" not in plan


def test_vectors_are_sent_to_few_blocks_however_many_lists_there_are():
    rng = np.random.default_rng(7)
    for lists in (100, 1500):
        centroids = rng.normal(size=(lists, 8))
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
        sizes = rng.integers(0, 800, lists)
        layout = vectors.block_layout(centroids, sizes, 10**6)
        assert layout.blocks == layout.parts == 6 and layout.size * 6 >= sizes.sum()
        for start, size, holds in zip(layout.starts, sizes, layout.holds):  # every member's block is among those of its list
            assert all(holds[(start + m) // layout.size] for m in {0, size // 2, size - 1} if 0 <= m < size)
    assert vectors.block_layout(centroids, sizes, 20_000).size <= 20_000
