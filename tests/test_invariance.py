"""Reports give the same rows whatever the ANSI setting and partition count."""

import pytest

from storelens.plans import catalog, sales, tallies

JOBS = [
    sales.customer_spend,
    sales.mean_age_by_province,
    sales.running_spend,
    sales.order_history,
    sales.customer_rfm_scores,
    sales.purchase_cadence,
    catalog.catalog_cleanup,
    catalog.cheap_apps_truncated,
    tallies.tally_totals,
]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_under_other_settings(spark, odd_dir, job):
    baseline = rows(job(spark, odd_dir))
    previous = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false" if previous["spark.sql.ansi.enabled"] == "true" else "true")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert rows(job(spark, odd_dir)) == baseline
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)


TIME_JOBS = [sales.late_arrivals, sales.order_gaps, sales.rolling_daily_revenue, sales.cohort_retention, sales.customer_rfm_scores]


@pytest.mark.parametrize("job", TIME_JOBS, ids=lambda j: j.__name__)
def test_same_rows_in_another_time_zone(spark, odd_dir, job):
    baseline = rows(job(spark, odd_dir))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
        assert rows(job(spark, odd_dir)) == baseline
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_hourly_stream_ignores_the_time_zone(spark, tmp_path):
    import datetime as dt

    from storelens.sources.tables import SCHEMAS
    from storelens.streaming import jobs

    # Made-up tallies around a daylight-saving change in the session zone.
    rows_in = [(1, "CA", "Red", 5, dt.datetime(2024, 4, 7, 2, 30)), (2, "CA", "Red", 7, dt.datetime(2024, 4, 7, 3, 10))]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
        source, checkpoint, table = (str(tmp_path / n) for n in ("s", "c", "t"))
        spark.createDataFrame(rows_in, SCHEMAS["candy_tallies"]).write.parquet(source)
        jobs.start_hourly_tallies(spark, source, checkpoint, table).awaitTermination()
        got = {(r.window_start, r.total) for r in jobs.read_hourly_tallies(spark, table).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == {(dt.datetime(2024, 4, 7, 2, 0), 5), (dt.datetime(2024, 4, 7, 3, 0), 7)}


def test_last_running_total_equals_customer_spend(spark, odd_dir):
    running = sales.running_spend(spark, odd_dir).collect()
    last = {}
    for r in running:  # ordered by customer, then month
        last[r.customer_id] = r.cumulative_spent
    spend = {r.customer_id: r.total_paid for r in sales.customer_spend(spark, odd_dir).collect()}
    assert last == spend


def test_next_delta_is_minus_the_following_previous_delta(spark, odd_dir):
    history = sales.order_history(spark, odd_dir).collect()  # ordered by customer, order_seq
    for a, b in zip(history, history[1:]):
        if a.customer_id == b.customer_id:
            assert b.order_seq == a.order_seq + 1
            if a.delta_next is None:
                assert b.delta_prev is None
            else:
                assert a.delta_next == -b.delta_prev
        else:
            assert a.delta_next is None and b.delta_prev is None and b.order_seq == 1
