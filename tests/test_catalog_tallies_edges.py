"""Catalogue and tally operators on small invented rows."""

import datetime as dt

import pytest

from storelens.operators import catalog, tallies
from storelens.sources.tables import SCHEMAS

# Made-up listings covering tier bounds, junk ratings, prices and names.
APPS = [
    (1, "A", None, "Free", "49999", "13.00", None),
    (2, "B", "4.4", None, "50000", "13.75", "Varies with device"),
    (3, "C", "4.5", "Paid", "999999", "14.00", "varies with device"),
    (4, "D", "NaN", "Free", "1000000", "$2.50", "4.1 and up"),
    (5, "E", "19", "0", "49999999", "0", None),
    (6, "F", " 4.7 ", "Free", "50000000", "Everyone", None),
    (7, "G", "4.9", "Free", None, None, None),
    (8, "H", "4.6", "Free", "5,000+", "13", None),
    (9, "I", "4.8", "Free", "3000000000", "13.5", None),
    (10, None, "4.0", "Free", "10", "1", None),
    (11, "Lumen Frame Photo Hub", "5.0", "Free", "10", "1", None),
    (12, "lumen frame photo hub", "5.0", "Free", "10", "1", None),
]


@pytest.fixture(scope="module")
def apps(spark):
    return spark.createDataFrame(APPS, SCHEMAS["store_apps"])


def by_id(df, column):
    return {r.app_id: r[column] for r in df.collect()}


def test_install_tiers(apps):
    tiers = by_id(catalog.install_tiers(apps), "download_tier")
    assert [tiers[i] for i in range(1, 10)] == [
        "Low", "Medium", "Medium", "High", "High", "Very high", "Very high", "Very high", "Very high",
    ]


def test_install_tiers_null_label(apps):
    tiers = by_id(catalog.install_tiers(apps, null_label="Unknown"), "download_tier")
    assert tiers[7] == "Unknown" and tiers[8] == "Unknown" and tiers[9] == "Very high"


def test_fill_rating(apps):
    ratings = by_id(catalog.fill_rating(apps), "rating")
    assert ratings[1] == 0.0 and ratings[2] == 4.4 and ratings[4] == 0.0 and ratings[5] == 19.0 and ratings[6] == 4.7


def test_flag_and_type(apps):
    flags = by_id(catalog.flag_varies(apps), "varies_with_device")
    assert flags[1] is False and flags[2] is True and flags[3] is False
    types = by_id(catalog.fill_type(apps), "type")
    assert types[2] == "Unknown" and types[5] == "0"


def test_exclude_drops_null_and_exact_name_only(apps):
    kept = set(by_id(catalog.exclude_app(apps), "app"))
    assert 10 not in kept and 11 not in kept and 12 in kept


def test_cheap_apps(apps):
    clean = catalog.clean_catalog(apps)
    assert sorted(by_id(catalog.cheap_apps(clean), "price")) == [1, 5, 8, 12]
    assert sorted(by_id(catalog.cheap_apps(clean, truncate=True), "price")) == [1, 2, 5, 8, 9, 12]


def test_top_rated_and_free_popular(apps):
    clean = catalog.clean_catalog(apps)
    assert sorted(by_id(catalog.top_rated_apps(clean), "app")) == [6, 7, 8, 9]
    assert sorted(by_id(catalog.free_popular_apps(clean), "app")) == [6, 7, 8, 9]


def test_segments_match_single_filters(apps):
    clean = catalog.clean_catalog(apps)
    segs = {(r.app_id, r.segment) for r in catalog.catalog_segments(clean).collect()}
    assert {a for a, s in segs if s == "cheap"} == set(by_id(catalog.cheap_apps(clean), "app"))
    assert {a for a, s in segs if s == "sample"} == set(by_id(catalog.catalog_sample_keyed(clean), "app"))


def test_keyed_sample_is_layout_free(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "app_id")
    a = {r.app_id for r in catalog.catalog_sample_keyed(df).collect()}
    b = {r.app_id for r in catalog.catalog_sample_keyed(df.repartition(7)).collect()}
    assert a == b and 400 < len(a) < 600


def test_random_split_subset(apps):
    clean = catalog.clean_catalog(apps)
    part = catalog.catalog_random_split(clean).collect()
    assert {r.app_id for r in part} <= set(by_id(clean, "app"))


T0 = dt.datetime(2024, 1, 1)
# Made-up tallies: spelling variants, a NULL count and a negative correction.
TALLIES = [
    (1, "CA", "Red", 2, T0),
    (2, "CA", "Red", 3, T0),
    (3, "CA", "Blue", 5, T0),
    (4, "ca", "Red", 1, T0),
    (5, "TX", "Red", None, T0),
    (6, "CA ", "red", -1, T0),
]


@pytest.fixture(scope="module")
def tally_rows(spark):
    return spark.createDataFrame(TALLIES, SCHEMAS["candy_tallies"])


def test_tally_totals_order_and_nulls(tally_rows):
    rows = [(r.state, r.color, r.total) for r in tallies.tally_totals(tally_rows).collect()]
    assert rows[:2] == [("CA", "Blue", 5), ("CA", "Red", 5)]
    assert rows[-1] == ("TX", "Red", None)
    assert len(rows) == 5


def test_state_tally(tally_rows):
    rows = {(r.color, r.total) for r in tallies.state_tally(tally_rows, "CA").collect()}
    assert rows == {("Red", 5), ("Blue", 5)}


def test_normalized(tally_rows):
    rows = {(r.state, r.color): r.total for r in tallies.tally_totals_normalized(tally_rows).collect()}
    assert rows == {("CA", "Red"): 5, ("CA", "Blue"): 5, ("TX", "Red"): None}


def test_share_and_pivot(tally_rows):
    share = {(r.state, r.color): r.share for r in tallies.tally_color_share(tally_rows).collect()}
    assert share[("CA", "Red")] == 0.5 and share[("TX", "Red")] is None
    pivot = {r.state: r for r in tallies.tally_state_color_pivot(tally_rows).collect()}
    assert pivot["CA"].red == 5 and pivot["CA"].blue == 5 and pivot["CA"].green is None
    assert pivot["CA "].red is None and pivot["TX"].red is None


def test_report_parts(tally_rows):
    report = tallies.tally_report(tally_rows, "CA")
    assert report.group_count.collect()[0].n_rows == 5
    assert report.state_totals.count() == 2


def test_text_counts_sum_as_double(spark):
    # Counts read from a CSV without inference are text.
    df = spark.createDataFrame([("CA", "Red", "2"), ("CA", "Red", "3"), ("TX", "Red", None)], "state string, color string, cnt string")
    rows = {(r.state, r.color): r.total for r in tallies.tally_totals(df).collect()}
    assert rows == {("CA", "Red"): 5.0, ("TX", "Red"): None}
    assert dict(tallies.tally_totals(df).dtypes)["total"] == "double"


def test_keyed_split_is_disjoint_and_complete(spark):
    from storelens.operators.relational import keyed_sample, sample_split

    df = spark.range(0, 3000).withColumnRenamed("id", "app_id")
    parts = sample_split(df, (0.1, 0.3, 0.6), seed=123, key="app_id")
    ids = [set(r.app_id for r in p.collect()) for p in parts]
    assert sum(len(x) for x in ids) == 3000 and set().union(*ids) == set(range(3000))
    first = sample_split(df, (0.1, 0.9), seed=123, key="app_id")[0]
    assert {r.app_id for r in first.collect()} == {r.app_id for r in keyed_sample(df, "app_id").collect()}


def test_random_split_is_disjoint_and_complete(spark):
    from storelens.operators.relational import sample_split

    df = spark.range(0, 2000).withColumnRenamed("id", "app_id")
    a, b = sample_split(df, (0.1, 0.9), seed=123)
    ids_a, ids_b = {r.app_id for r in a.collect()}, {r.app_id for r in b.collect()}
    assert not (ids_a & ids_b) and len(ids_a | ids_b) == 2000
