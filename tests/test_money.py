"""Money rounding equals decimal rounding of each double's shortest form."""

from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storelens.functions.money import exact_sum, half_even, half_up
from storelens.functions.parsing import iso_date, number, whole_number

cents = st.integers(min_value=-10**9, max_value=10**9)
values = st.builds(lambda n, d: n / 10**d, st.integers(-10**8, 10**8), st.integers(0, 4))


@settings(max_examples=30, deadline=None)
@given(st.lists(values, min_size=1, max_size=40))
def test_rounding_matches_decimal(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [(r.e, r.u) for r in df.select(half_even(F.col("x")).alias("e"), half_up(F.col("x")).alias("u")).collect()]
    for x, (e, u) in zip(xs, got):
        d = Decimal(repr(x))
        assert e == float(d.quantize(Decimal("0.01"), ROUND_HALF_EVEN))
        assert u == float(d.quantize(Decimal("0.01"), ROUND_HALF_UP))


@settings(max_examples=20, deadline=None)
@given(st.lists(cents, min_size=1, max_size=60))
def test_exact_sum_is_exact(spark, cs):
    amounts = [c / 100 for c in cs]
    df = spark.createDataFrame([(a,) for a in amounts], "a double").repartition(3)
    got = df.agg(exact_sum("a").cast("double").alias("s")).collect()[0].s
    assert got == float(sum(Decimal(repr(a)) for a in amounts))


def test_strict_parsers(spark):
    # Made-up text values, valid and junk.
    rows = [("2024-02-29", " 34 ", "34.0"), ("2023-02-29", "1e3", "-1"), (" 2024-01-01", "10,000+", "120"), (None, "NaN", "121")]
    df = spark.createDataFrame(rows, "d string, n string, w string")
    got = df.select(iso_date("d").alias("d"), number("n").alias("n"), whole_number("w", 0, 120).alias("w")).collect()
    assert [tuple(r) for r in got] == [
        (__import__("datetime").date(2024, 2, 29), 34.0, 34),
        (None, None, None),
        (None, None, 120),
        (None, None, None),
    ]
