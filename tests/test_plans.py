"""Plan shape: work stays in the JVM, filters reach the scan, top-k plans as
top-k, and dimension joins see pre-aggregated purchases."""

import pytest

from storelens.plans import catalog, sales, tallies


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [sales.category_ranking, sales.running_spend, sales.order_history, sales.customer_rfm_scores,
     sales.co_purchased_products, catalog.catalog_segments, catalog.review_word_counts, tallies.tally_totals],
)
def test_no_python_evaluation(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_most_ordered_is_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in plan_text(sales.most_ordered_product(spark, sf001))


def test_state_filter_is_pushed_to_the_scan(spark, sf001):
    text = plan_text(tallies.state_tally(spark, sf001))
    assert "PushedFilters: [IsNotNull(state), EqualTo(state,CA)]" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(sales.product_popularity(spark, sf001))
    assert "ReadSchema: struct<product_id:bigint>" in text


def test_category_join_sees_aggregated_purchases(spark, sf001):
    df = sales.units_per_product(spark, sf001)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.index("Join")
    assert "Aggregate" in optimized[join_at:]


def test_arrival_filter_reaches_the_scan(spark, sf001):
    from pyspark.sql import functions as F

    from storelens.sources.tables import read_table

    fresh = read_table(spark, sf001, "purchases").where(
        F.col("received_at") > F.lit("2024-06-01 00:00:00").cast("timestamp_ntz")
    )
    assert "GreaterThan(received_at," in plan_text(fresh.select("customer_id"))
