"""Row checks, upserts and incremental refreshes."""

import datetime as dt

from pyspark.sql import functions as F

from storelens.operators import ingest as checks
from storelens.operators import sales
from storelens.plans import ingest
from storelens.sources import appended
from storelens.sources.tables import SCHEMAS

T = dt.datetime


def purchase(order_id, qty=1, price=1.0, date="2024-01-01", disc=None, at=T(2024, 1, 2), customer=1):
    return (order_id, customer, 100001, qty, price, date, disc, None, at)


def test_purchase_rules_first_failure(spark):
    # Made-up rows, each breaking one rule (or none).
    rows = [
        purchase(1),
        purchase(2, date="2024-02-30"),
        purchase(3, qty=0, date="2024/01/01"),
        purchase(4, qty=None),
        purchase(5, price=-1.0),
        purchase(6, disc=0.0),
        purchase(7, disc=1.0),
        purchase(1),
    ]
    checked = checks.check_purchases(spark.createDataFrame(rows, SCHEMAS["purchases"]))
    reasons = sorted((r.order_id, r.reason or "") for r in checked.collect())
    assert reasons == [
        (1, ""), (1, ""), (2, "bad_date"), (3, "bad_date"), (4, "bad_quantity"),
        (5, "bad_price"), (6, "bad_discount"), (7, ""),
    ]
    clean = checks.clean_purchases(checked).collect()
    assert sorted(r.order_id for r in clean) == [1, 7]
    assert clean[0].order_date == dt.date(2024, 1, 1)


def test_shoppers_typed(spark):
    # Made-up customer rows with junk ages.
    rows = [("1", "Ana", " 34", "león"), ("2", "Bo", "34.0", None), ("3", "Cy", "130", "x"), ("4", "Di", "treinta", "y")]
    typed = {r.customer_id: (r.age, r.province) for r in checks.typed_shoppers(spark.createDataFrame(rows, SCHEMAS["shoppers"])).collect()}
    assert typed == {1: (34, "LEÓN"), 2: (34, None), 3: (None, "X"), 4: (None, "Y")}


def test_review_rules(spark):
    # Made-up reviews: blank text, a bad label, a label that disagrees.
    rows = [
        (1, "A", "good", "Positive", 0.5, 0.1),
        (2, "A", "   ", "Positive", 0.5, 0.1),
        (3, "A", "meh", "neutral", 0.0, 0.1),
        (4, "A", "bad", "Positive", -0.2, 0.1),
        (5, "A", "ok", "Neutral", 0.0, 0.1),
        (6, "A", None, None, None, None),
    ]
    got = {r.review_id: r.reason for r in checks.check_reviews(spark.createDataFrame(rows, SCHEMAS["app_reviews"])).collect()}
    assert got == {1: None, 2: "missing_text", 3: "bad_label", 4: "label_disagrees", 5: None, 6: "missing_text"}


def test_upsert_any_order_and_idempotent(spark, tmp_path):
    v1 = purchase(1, qty=1, at=T(2024, 1, 2))
    v2 = purchase(1, qty=5, at=T(2024, 1, 9))
    other = purchase(2, at=T(2024, 1, 3))
    schema = SCHEMAS["purchases"]
    root = str(tmp_path / "orders")
    for batch in ([v2, other], [v1, v1], [v2]):
        table = ingest.upsert_purchases(spark, spark.createDataFrame(batch, schema), root)
    rows = sorted((r.order_id, r.quantity) for r in table.collect())
    assert rows == [(1, 5), (2, 1)]


def test_incremental_refresh_equals_full(spark, tmp_path):
    rows = [
        purchase(1, price=10.0, date="2024-01-05", at=T(2024, 1, 6)),
        purchase(2, price=2.5, date="2024-01-20", at=T(2024, 1, 21)),
        purchase(3, qty=None, date="2024-02-01", at=T(2024, 2, 2)),
        purchase(4, price=1.0, date="bad", at=T(2024, 2, 3)),
        purchase(5, price=3.0, date="2024-01-07", at=T(2024, 6, 1)),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["purchases"])
    root = str(tmp_path / "monthly")
    for cut in (T(2024, 1, 30), T(2024, 3, 1), T(2025, 1, 1), T(2025, 1, 1)):
        seen = df.where(F.col("received_at") < F.lit(cut))
        # What a run that failed halfway leaves behind: rows of a run that is not listed.
        spark.createDataFrame([("2024-01", 1, 99, 1, f"failed {cut}")], "month string, customer_id long, cents int, n_totals long, run string").select(
            "month", "customer_id", F.col("cents").cast("decimal(38,2)"), "n_totals", "run"
        ).write.mode("append").partitionBy("run").parquet(f"{root}/rows")
        result = ingest.refresh_monthly_spend(spark, seen, root)
    assert appended.complete_runs(spark, root).count() == 3  # the last one had nothing new
    want = sales.monthly_spend(sales.order_totals(df))
    assert sorted(map(tuple, result.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
