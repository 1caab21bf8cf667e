"""The sales export writes three CSV folders that read back as the reports."""

import glob

from storelens.plans import export, sales
from storelens.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_export_round_trip(spark, odd_dir, tmp_path):
    out = str(tmp_path / "reports")
    counts = {r.export: r.n_rows for r in export.sales_reports_export(spark, odd_dir, out).collect()}
    for name, job in [
        ("category_ranking", sales.category_ranking),
        ("monthly_spend", sales.running_spend),
        ("order_history", sales.order_history),
    ]:
        want = rows(job(spark, odd_dir))
        assert rows(export.read_export(spark, out, name)) == want
        assert counts[name] == len(want)
    first_lines = {
        name: [open(f).readline() for f in glob.glob(f"{out}/{name}/part-*.csv") if open(f).readline()]
        for name in export.EXPORTS
    }
    assert all(line.startswith("category,product_id,units_sold,position") for line in first_lines["category_ranking"])
    assert not any(line.startswith("month,") for line in first_lines["monthly_spend"])


def test_export_replaces_earlier_contents(spark, odd_dir, tmp_path):
    out = str(tmp_path / "reports")
    export.sales_reports_export(spark, odd_dir, out).collect()
    again = {r.export: r.n_rows for r in export.sales_reports_export(spark, odd_dir, out).collect()}
    assert again["order_history"] == read_table(spark, odd_dir, "purchases").count()


def test_sales_reports_share_inputs(spark, odd_dir):
    reports = export.sales_reports(
        read_table(spark, odd_dir, "purchases"),
        read_table(spark, odd_dir, "products"),
        read_table(spark, odd_dir, "shoppers"),
    )
    assert rows(reports["customer_spend"]) == rows(sales.customer_spend(spark, odd_dir))
    assert rows(reports["buyers_by_province"]) == rows(sales.buyers_by_province(spark, odd_dir))
    assert rows(reports["mean_age_by_province"]) == rows(sales.mean_age_by_province(spark, odd_dir))
