"""Streaming jobs survive restarts and equal their batch reports."""

import datetime as dt

from pyspark.sql import functions as F

from storelens.operators import analytics, tallies
from storelens.sources.tables import SCHEMAS
from storelens.streaming import jobs

T = dt.datetime


def run_in_batches(spark, tmp_path, batches, table, start, **kwargs):
    source, checkpoint, out = (str(tmp_path / n) for n in ("source", "checkpoint", "table"))
    for rows in [*batches, []]:
        if rows:
            spark.createDataFrame(rows, SCHEMAS[table]).write.mode("append").parquet(source)
        start(spark, source, checkpoint, out, **kwargs).awaitTermination()
    return out


def same(a, b):
    return sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


# Made-up purchase batches: a re-delivery across batches, a correction and a late row.
PURCHASES = [
    [
        (1, 1, 10, 2, 5.0, "2024-01-01", None, None, T(2024, 1, 2, 10)),
        (1, 1, 10, 2, 5.0, "2024-01-01", None, None, T(2024, 1, 2, 10)),
        (2, 2, 11, 1, 0.25, "2024-01-01", 0.5, None, T(2024, 1, 2, 11)),
    ],
    [
        (1, 1, 10, 2, 5.0, "2024-01-01", None, None, T(2024, 1, 2, 10)),
        (1, 1, 10, 3, 5.0, "2024-01-01", None, None, T(2024, 1, 5)),
        (3, 2, 11, None, 1.0, "2024-01-03", None, None, T(2024, 1, 5)),
    ],
    [(4, 3, 12, 1, 9.99, "2023-07-01", None, None, T(2024, 1, 6))],  # half a year late
]


def test_purchases_ingest_dedupes_across_batches(spark, tmp_path):
    out = run_in_batches(spark, tmp_path, PURCHASES, "purchases", jobs.start_purchases_ingest)
    rows = jobs.read_purchases_table(spark, out).collect()
    assert sorted((r.order_id, r.quantity) for r in rows) == [(1, 2), (1, 3), (2, 1), (3, None), (4, 1)]


def test_daily_revenue_counts_late_rows(spark, tmp_path):
    out = run_in_batches(spark, tmp_path, PURCHASES, "purchases", jobs.start_daily_revenue)
    everything = spark.createDataFrame([r for b in PURCHASES for r in b], SCHEMAS["purchases"])
    want = analytics.rolling_daily_revenue(everything).drop("revenue_7d")
    assert same(jobs.read_daily_revenue(spark, out), want)


# Made-up tally batches with one row arriving out of order.
TALLIES = [
    [(1, "CA", "Red", 5, T(2024, 3, 4, 10, 5)), (2, "CA", "Red", None, T(2024, 3, 4, 10, 50))],
    [(3, "TX", "Blue", None, T(2024, 3, 4, 11)), (4, "CA", "Red", 2, T(2024, 3, 7, 9))],
    [(5, "CA", "Red", 7, T(2024, 3, 4, 10, 30))],  # almost 3 days older than the newest row
]


def test_tally_totals_stream(spark, tmp_path):
    out = run_in_batches(spark, tmp_path, TALLIES, "candy_tallies", jobs.start_tally_totals)
    everything = spark.createDataFrame([r for b in TALLIES for r in b], SCHEMAS["candy_tallies"])
    assert same(jobs.read_tally_totals(spark, out), tallies.tally_totals(everything))


def test_hourly_windows_keep_late_rows(spark, tmp_path):
    out = run_in_batches(spark, tmp_path, TALLIES, "candy_tallies", jobs.start_hourly_tallies)
    got = {(r.window_start, r.state): r.total for r in jobs.read_hourly_tallies(spark, out).collect()}
    assert got == {
        (T(2024, 3, 4, 10), "CA"): 12,
        (T(2024, 3, 4, 11), "TX"): None,
        (T(2024, 3, 7, 9), "CA"): 2,
    }


def test_replayed_batch_is_not_counted_twice(spark, tmp_path):
    out = run_in_batches(spark, tmp_path, TALLIES, "candy_tallies", jobs.start_tally_totals)
    written = spark.read.parquet(out)
    before = sorted(map(tuple, jobs.read_tally_totals(spark, out).collect()), key=str)
    for number in [r.batch for r in written.select("batch").distinct().collect()]:  # a failure before the checkpoint makes a batch run again
        jobs._append_sink(out)(written.where(F.col("batch") == number).drop("batch"), number)
    assert sorted(map(tuple, jobs.read_tally_totals(spark, out).collect()), key=str) == before
    assert spark.read.parquet(out).count() == 2 * len(spark.read.parquet(out).distinct().collect())


def test_one_file_per_batch_gives_the_same_answer(spark, tmp_path):
    out = run_in_batches(spark, tmp_path, PURCHASES, "purchases", jobs.start_daily_revenue, max_files=1)
    everything = spark.createDataFrame([r for b in PURCHASES for r in b], SCHEMAS["purchases"])
    want = analytics.rolling_daily_revenue(everything).drop("revenue_7d")
    assert same(jobs.read_daily_revenue(spark, out), want)
    ingested = run_in_batches(spark, tmp_path / "ingest", PURCHASES, "purchases", jobs.start_purchases_ingest, max_files=1)
    rows = jobs.read_purchases_table(spark, ingested).collect()
    assert sorted((r.order_id, r.quantity) for r in rows) == [(1, 2), (1, 3), (2, 1), (3, None), (4, 1)]
