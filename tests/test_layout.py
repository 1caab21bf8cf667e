"""Caching, spreading and partition profiles."""

from pyspark import StorageLevel

from storelens.operators import layout, sales
from storelens.sources.tables import read_table


def test_cached_releases_on_exit(spark):
    df = spark.range(100)
    with layout.cached(df, StorageLevel.DISK_ONLY) as kept:
        assert kept.is_cached and kept.storageLevel == StorageLevel.DISK_ONLY
        assert kept.count() == 100
    assert not df.is_cached


def test_spread_keeps_the_answer(spark, odd_dir):
    purchases = read_table(spark, odd_dir, "purchases")
    spread = layout.repartitioned_popularity(purchases, 8)
    assert sorted(map(tuple, spread.collect())) == sorted(map(tuple, sales.product_popularity(purchases).collect()))


def test_partition_profile_counts_every_row(spark):
    df = spark.range(1000).repartition(7)
    profile = layout.partition_profile(df).collect()
    assert sum(r.n_rows for r in profile) == 1000
    assert len(profile) <= 7
