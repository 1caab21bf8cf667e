"""The skew-safe operators give exactly what a plain single-task window gives."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from storelens.operators.ranking import rank_counts
from storelens.operators.sequence import ordered_sequence


@pytest.fixture(scope="module")
def skewed(spark):
    # Invented rows: key 0 holds about half of all rows, so it must span several
    # range partitions; values include NULLs and repeated order keys.
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = 0 if rnd.random() < 0.5 else rnd.randint(1, 60)
        value = None if rnd.random() < 0.05 else rnd.randint(-50, 50)
        rows.append((key, rnd.randint(0, 400), i, value))
    return spark.createDataFrame(rows, "k long, t int, id long, v int")


def test_ordered_sequence_matches_window(skewed):
    order = [F.col("t").asc(), F.col("id").asc()]
    got = ordered_sequence(skewed, "k", order, carry=["v"], partitions=7)
    w = Window.partitionBy("k").orderBy("t", "id")
    want = skewed.select(
        "*",
        F.row_number().over(w).cast("int").alias("seq"),
        F.lag("v").over(w).alias("prev_v"),
        F.lead("v").over(w).alias("next_v"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()), key=None)


def test_hot_key_spans_partitions(skewed, spark):
    from storelens.session import checkpointed

    ranged = checkpointed(
        skewed.repartitionByRange(7, "k", "t", "id").withColumn("p", F.spark_partition_id())
    )
    parts = {r.p for r in ranged.where("k = 0").select("p").distinct().collect()}
    assert len(parts) > 1


def test_rank_counts_brute_force(skewed):
    got = rank_counts(skewed, "v", "below", "n", partitions=5).collect()
    values = [r.v for r in skewed.collect()]
    present = [x for x in values if x is not None]
    for r in got:
        if r.v is None:
            assert r.below is None and r.n is None
        else:
            assert r.below == sum(1 for x in present if x < r.v)
            assert r.n == len(present)
    desc = rank_counts(skewed, "v", "above", "n", descending=True, partitions=5).collect()
    for r in desc:
        if r.v is not None:
            assert r.above == sum(1 for x in present if x > r.v)


def test_rank_counts_many_equals_single(skewed):
    from storelens.operators.ranking import rank_counts_many

    spec = [("v", "below_v", False), ("t", "above_t", True), ("k", "below_k", False)]
    got = rank_counts_many(skewed, spec, "n", partitions=5)
    one = rank_counts(skewed, "v", "below_v", "n", partitions=5)
    one = rank_counts(one, "t", "above_t", "_n1", descending=True, partitions=5).drop("_n1")
    one = rank_counts(one, "k", "below_k", "_n2", partitions=5).drop("_n2")
    cols = ["id", "below_v", "above_t", "below_k", "n"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == sorted(
        map(tuple, one.select(*cols).collect()), key=str
    )


rows_strategy = st.lists(
    st.tuples(
        st.sampled_from([0, 0, 0, 1, 2, 3]),  # key 0 is hot
        st.integers(0, 5),
        st.one_of(st.none(), st.integers(-9, 9)),
    ),
    min_size=1,
    max_size=120,
)


@settings(max_examples=12, deadline=None)
@given(rows_strategy, st.integers(1, 9))
def test_ordered_sequence_property(spark, raw, partitions):
    rows = [(k, t, i, v) for i, (k, t, v) in enumerate(raw)]
    df = spark.createDataFrame(rows, "k long, t int, id long, v int")
    got = ordered_sequence(df, "k", [F.col("t"), F.col("id")], carry=["v"], partitions=partitions)
    by_key = {}
    for k, t, i, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_key.setdefault(k, []).append((t, i, v))
    want = set()
    for k, seq in by_key.items():
        for pos, (t, i, v) in enumerate(seq):
            prev_v = seq[pos - 1][2] if pos > 0 else None
            next_v = seq[pos + 1][2] if pos + 1 < len(seq) else None
            want.add((k, t, i, v, pos + 1, prev_v, next_v))
    assert set(map(tuple, got.collect())) == want
