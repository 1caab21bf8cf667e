"""Each customer's orders in sequence: numbering, deltas and gaps.

These reports need the previous and next row of the same customer.  They use
:func:`storelens.operators.sequence.ordered_sequence`, which keeps a customer
holding a large share of all rows spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.money import half_up
from storelens.functions.parsing import iso_date
from storelens.operators.sales import order_totals
from storelens.operators.sequence import ordered_sequence


def order_history(purchases: DataFrame, partitions: int | None = None) -> DataFrame:
    """Orders per customer by order date text (NULL first), order id and
    arrival, with ``order_seq`` and the change against the previous and next
    order (half away from zero; NULL at the edges or on a NULL total)."""
    priced = order_totals(purchases).select(
        "customer_id", "order_id", "order_date", "received_at", "total_price"
    )
    seq = ordered_sequence(
        priced,
        key="customer_id",
        order=[F.col("order_date").asc_nulls_first(), F.col("order_id").asc(), F.col("received_at").asc()],
        carry=["total_price"],
        seq_col="order_seq",
        partitions=partitions,
    )
    return seq.select(
        "customer_id",
        "order_id",
        "order_date",
        "total_price",
        "order_seq",
        half_up(F.col("total_price") - F.col("prev_total_price")).alias("delta_prev"),
        half_up(F.col("total_price") - F.col("next_total_price")).alias("delta_next"),
    ).orderBy("customer_id", "order_seq")


def order_gaps(purchases: DataFrame, partitions: int | None = None) -> DataFrame:
    """Days since the same customer's previous row, ordering by the strict
    date (NULL first), order id and arrival."""
    dated = purchases.select(
        "customer_id", "order_id", "received_at", iso_date("order_date").alias("order_date")
    )
    seq = ordered_sequence(
        dated,
        key="customer_id",
        order=[F.col("order_date").asc_nulls_first(), F.col("order_id").asc(), F.col("received_at").asc()],
        carry=["order_date"],
        seq_col="_gap_seq",
        partitions=partitions,
    )
    return seq.select(
        "customer_id",
        "order_id",
        "received_at",
        "order_date",
        F.datediff("order_date", "prev_order_date").alias("gap_days"),
    )


GAP_BUCKETS = ["0", "1-7", "8-30", "31-90", "91+"]


def purchase_gap_histogram(purchases: DataFrame) -> DataFrame:
    """How many consecutive-order gaps fall in each bucket of days.

    Counts per customer and day are enough: rows of one day are 0 days apart,
    and the first of them follows the customer's previous day."""
    previous = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    days = (
        purchases.select("customer_id", iso_date("order_date").alias("day"))
        .where(F.col("day").isNotNull())
        .groupBy("customer_id", "day")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_gap", F.datediff("day", previous))
    )
    same_day = F.struct(F.lit(0).alias("gap_days"), (F.col("_n") - 1).alias("_n"))
    other_day = F.struct(F.col("_gap").alias("gap_days"), F.lit(1).cast("bigint").alias("_n"))
    g = F.col("gap_days")
    bucket = F.when(g == 0, "0").when(g <= 7, "1-7").when(g <= 30, "8-30").when(g <= 90, "31-90").otherwise("91+")
    return (
        days.select(F.inline(F.array(same_day, other_day)))
        .where(g.isNotNull() & (F.col("_n") > 0))
        .groupBy(bucket.alias("bucket"))
        .agg(F.sum("_n").alias("n_gaps"))
    )
