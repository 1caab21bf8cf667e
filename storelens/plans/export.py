"""The sales export job: write three reports as CSV folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import history, sales
from storelens.session import fresh_dir
from storelens.sources.files import read_csv_back, write_csv
from storelens.sources.tables import read_table

# Each export: folder name, whether it has a header line, and its columns.
EXPORTS = {
    "category_ranking": (True, "category string, product_id bigint, units_sold bigint, position int"),
    "monthly_spend": (False, "month string, customer_id bigint, spent double, cumulative_spent double"),
    "order_history": (
        False,
        "customer_id bigint, order_id bigint, order_date string, total_price double, "
        "order_seq int, delta_prev double, delta_next double",
    ),
}


def sales_reports(purchases: DataFrame, products: DataFrame, shoppers: DataFrame) -> dict[str, DataFrame]:
    """The whole sales job: purchases are priced and provinces upper-cased once,
    and every report is derived from those two frames.  Reports are lazy but for
    ``order_history``, which sorts and checkpoints the purchases right away.
    Persist ``reports["priced"]`` while acting on several of them to share
    one scan of the feed."""
    priced = sales.order_totals(purchases)
    customers = sales.normalize_province(shoppers)
    return {
        "priced": priced,
        "customers": customers,
        "customer_spend": sales.customer_spend(priced),
        "product_popularity": sales.product_popularity(purchases),
        "mean_age_by_province": sales.mean_age_by_province(customers),
        "orders_per_category": sales.orders_per_category(purchases, products),
        "orders_per_customer": sales.orders_per_customer(purchases),
        "product_revenue": sales.product_revenue(priced),
        "buyers_by_province": sales.buyers_by_province(purchases, customers),
        "orders_per_month": sales.orders_per_month(purchases),
        "product_reach": sales.product_reach(purchases),
        "category_ranking": sales.category_ranking(purchases, products),
        "monthly_spend": sales.running_spend(priced),
        "order_history": history.order_history(purchases),
        "most_ordered_product": sales.most_ordered_product(purchases),
        "product_province_pairs": sales.product_province_pairs(purchases, customers),
        "purchase_cadence": sales.purchase_cadence(purchases),
    }


def export_sales_reports(
    purchases: DataFrame, products: DataFrame, shoppers: DataFrame, out_dir: str
) -> DataFrame:
    """Write the category ranking (with a header), the monthly running spend
    and the order history (without) under ``out_dir``, replacing earlier
    contents.  Each report reads only the columns it needs.  Returns ``export, n_rows`` counted by reading each
    folder back with the report's schema."""
    spark = purchases.sparkSession
    reports = sales_reports(purchases, products, shoppers)
    for name, (header, _) in EXPORTS.items():
        write_csv(reports[name], f"{out_dir}/{name}", header=header)
    counts = [
        read_csv_back(spark, f"{out_dir}/{name}", schema, header).agg(
            F.lit(name).alias("export"), F.count(F.lit(1)).alias("n_rows")
        )
        for name, (header, schema) in EXPORTS.items()
    ]
    out = counts[0]
    for frame in counts[1:]:
        out = out.unionByName(frame)
    return out


def read_export(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read one exported report folder back with that report's schema."""
    header, schema = EXPORTS[name]
    return read_csv_back(spark, f"{out_dir}/{name}", schema, header)


def sales_reports_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the category ranking, running spend and order history as CSV folders;
    returns the rows written per folder."""
    out = out_dir or fresh_dir(spark, "sales-reports")
    return export_sales_reports(
        read_table(spark, data_dir, "purchases"),
        read_table(spark, data_dir, "products"),
        read_table(spark, data_dir, "shoppers"),
        out,
    )
