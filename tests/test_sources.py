"""Readers and writers round-trip rows exactly."""

import json

from storelens.sources import files


def test_csv_round_trip_keeps_nulls_spaces_and_empty_text(spark, tmp_path):
    # Made-up rows with awkward text: separators, quotes, padding, empty text.
    rows = [("", 1, " padded "), (None, 2, None), ("a,b", 3, 'say "hi"'), ("ñandú", 4, "x")]
    schema = "s string, i int, t string"
    df = spark.createDataFrame(rows, schema)
    out = str(tmp_path / "csv")
    for header in (True, False):
        files.write_csv(df, out, header=header)
        back = files.read_csv_back(spark, out, schema, header)
        assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_read_csv_all_text_and_inferred(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text("State,Color,Count\nCA,Red,3\nTX,,4\n")
    text = files.read_csv(spark, str(path))
    assert dict(text.dtypes)["Count"] == "string"
    assert text.where("Color IS NULL").count() == 1
    typed = files.read_csv_inferred(spark, str(path))
    assert dict(typed.dtypes)["Count"] == "int"


def test_read_json_array_missing_keys(spark, tmp_path):
    path = tmp_path / "orders.json"
    path.write_text(json.dumps([{"id": 1, "qty": 2}, {"id": 2}], indent=2))
    df = files.read_json_array(spark, str(path))
    assert sorted((r.id, r.qty) for r in df.collect()) == [(1, 2), (2, None)]


def test_sql_over_views(spark):
    a = spark.createDataFrame([(1,), (2,)], "x int")
    out = files.sql_over_views(spark, "SELECT sum(x) AS s FROM nums", nums=a)
    assert out.collect()[0].s == 3


def test_sql_report_over_the_shop_tables(spark, odd_dir):
    from storelens.plans import sales

    def rows(df):
        return sorted(map(tuple, df.collect()), key=str)

    per_customer = sales.sql_report(
        spark, odd_dir, "SELECT customer_id, COUNT(*) AS n_orders FROM purchases GROUP BY customer_id"
    )
    assert rows(per_customer) == rows(sales.orders_per_customer(spark, odd_dir))
    revenue = sales.sql_report(
        spark,
        odd_dir,
        "SELECT product_id, CAST(ROUND(SUM(CAST(total_price AS DECIMAL(38,2))), 2) AS DOUBLE) AS revenue "
        "FROM purchases GROUP BY product_id",
    )
    assert rows(revenue) == rows(sales.product_revenue(spark, odd_dir))
