"""Ingest and merge jobs: raw feeds in, checked and typed tables out.

Outputs are written under ``out_dir``, which must not hold them yet; when it
is not given, a fresh folder under the session's shared folder
(``spark.checkpoint.dir``) is used.  Each job returns its main table read
back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.money import CENTS, order_total
from storelens.functions.parsing import month_label
from storelens.operators import ingest, orders
from storelens.session import fresh_dir
from storelens.sources import appended
from storelens.sources.tables import SCHEMAS, read_table


def _out(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir or fresh_dir(spark, label)


def purchases_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check raw purchases (declared schema, no inference); write the distinct
    valid rows, typed, to ``clean`` and the invalid rows with their reason to
    ``quarantine``."""
    out = _out(spark, out_dir, "purchases-ingest")
    checked = ingest.check_purchases(read_table(spark, data_dir, "purchases"))
    checked.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(f"{out}/quarantine")
    ingest.clean_purchases(checked).write.mode("errorifexists").parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


def shoppers_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type the text-only customer export and write it as ``shoppers``."""
    out = _out(spark, out_dir, "shoppers-ingest")
    ingest.typed_shoppers(read_table(spark, data_dir, "shoppers")).write.mode("errorifexists").parquet(
        f"{out}/shoppers"
    )
    return spark.read.parquet(f"{out}/shoppers")


def app_reviews_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep reviews with real text and a label that agrees with the polarity;
    set the others aside in ``quarantine`` with a reason."""
    out = _out(spark, out_dir, "reviews-ingest")
    checked = ingest.check_reviews(read_table(spark, data_dir, "app_reviews"))
    checked.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(f"{out}/quarantine")
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("errorifexists").parquet(f"{out}/reviews")
    return spark.read.parquet(f"{out}/reviews")


def store_apps_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type the scraped app listing and write it as ``apps``."""
    out = _out(spark, out_dir, "apps-ingest")
    ingest.typed_store_apps(read_table(spark, data_dir, "store_apps")).write.mode("errorifexists").parquet(f"{out}/apps")
    return spark.read.parquet(f"{out}/apps")


def sales_mart_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the order table that analysts query at ``root``.  Another run there
    replaces the table; readers see the old one until the new one is complete."""
    root = _out(spark, root, "sales-mart")
    mart = orders.order_mart(*[read_table(spark, data_dir, name) for name in ("purchases", "products", "shoppers")])
    appended.add_run(mart, root)
    return read_sales_mart(spark, root)


MART_SCHEMA = (
    "order_id bigint, customer_id bigint, product_id bigint, order_date date, quantity bigint, unit_price double, discount double, "
    "total_price double, product_name string, category string, province string, received_at timestamp_ntz"
)


def read_sales_mart(spark: SparkSession, root: str) -> DataFrame:
    """The order table as its last complete build left it."""
    last = appended.complete_runs(spark, root).agg(F.max_by("run", "at")).first()[0]
    return appended.read_runs(spark, root, MART_SCHEMA, only=last or "")


def upsert_purchases(spark: SparkSession, batch: DataFrame, root: str) -> DataFrame:
    """Merge a batch of purchase rows into the table at ``root`` that holds the
    latest version (greatest ``received_at``) of each order.

    Of the batch, only versions newer than the table's are added.  Re-applying a
    batch changes nothing, and an older version never replaces a newer one,
    so batches may come in any order."""
    columns = [c.split()[0] for c in SCHEMAS["purchases"].split(", ")]
    table = appended.read_or_empty(spark, root, SCHEMAS["purchases"])
    known = table.groupBy("order_id").agg(F.max("received_at").alias("_known"))
    fresh = appended.newest_rows(batch.select(*columns), ["order_id"], "received_at").join(known, "order_id", "left")
    fresh.where(F.col("_known").isNull() | (F.col("received_at") > F.col("_known"))).select(*columns).write.mode("append").parquet(root)
    return appended.newest_rows(appended.read_or_empty(spark, root, SCHEMAS["purchases"]), ["order_id"], "received_at")


MONTHLY_PARTIAL = "month string, customer_id bigint, cents decimal(38,2), n_totals bigint"


def refresh_monthly_spend(spark: SparkSession, purchases: DataFrame, root: str) -> DataFrame:
    """Bring the monthly spend table at ``root`` up to date.

    Reads only purchase rows received after those of earlier runs and adds
    their sums per month and customer.  The table holds exact cent sums and the
    number of non-NULL totals, so months that are added up equal a full
    recomputation.  A run counts, and moves the time that the next one goes on
    from, only when it is complete: a failed one can be run again without
    counting anything twice."""
    since = appended.complete_runs(spark, root).agg(F.max("until")).first()[0]
    fresh = purchases if since is None else purchases.where(F.col("received_at") > F.lit(since).cast("timestamp_ntz"))
    until = fresh.agg(F.max("received_at").cast("string")).first()[0]
    if until is not None:
        total = order_total().cast(CENTS)
        sums = fresh.where(F.col("received_at") <= F.lit(until).cast("timestamp_ntz")).groupBy(month_label("order_date").alias("month"), "customer_id")
        appended.add_run(sums.agg(F.sum(total).alias("cents"), F.count(total).alias("n_totals")), root, F.lit(until))
    months = appended.read_runs(spark, root, MONTHLY_PARTIAL).groupBy("month", "customer_id")
    spent = F.when(F.sum("n_totals") > 0, F.sum("cents")).cast("double")
    return months.agg(spent.alias("spent"))
