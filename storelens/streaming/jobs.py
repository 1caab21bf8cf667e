"""Streaming jobs: purchase ingest, daily revenue, candy tallies, visits, and reviews matched with their posts.

Aggregating jobs run in update mode: each micro-batch emits the groups it
changed, with their new totals, and the sink appends them with the number of
the batch.  Readers take the newest total of each group
(:func:`storelens.sources.appended.newest_rows`), so a batch replayed after a
failure changes nothing.  A table therefore belongs to one checkpoint: start a
job again with the same pair of folders, or with two new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.functions.money import CENTS, order_total
from storelens.functions.parsing import iso_date
from storelens.operators.events import hourly_visits, join_visits
from storelens.sources import appended
from storelens.sources.tables import SCHEMAS

DEFAULT_TRIGGER = {"availableNow": True}

# Files read per micro-batch at most, so a backlog (after an outage, or the
# first start on a long feed) is worked off in bounded batches instead of one
# huge one.  ``availableNow`` still drains everything, batch after batch.
MAX_FILES_PER_BATCH = 1000


def _stream(spark: SparkSession, source: str, table: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _append_sink(root: str):
    """Append what a micro-batch changed, with its number."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(root)

    return write


def _read_newest(spark: SparkSession, root: str, keys: list[str], schema: str) -> DataFrame:
    """The newest row of each key; NULL is a key like any other."""
    return appended.newest_rows(appended.read_or_empty(spark, root, f"{schema}, batch bigint"), keys, "batch").drop("batch")


def _run(query_writer, trigger) -> StreamingQuery:
    return query_writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


# --- purchases, deduplicated into an append-only table ---------------------------------


PURCHASE_KEY = ["order_id", "received_at"]


def start_purchases_ingest(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    table: str,
    trigger: dict | None = None,
    max_files: int | None = MAX_FILES_PER_BATCH,
) -> StreamingQuery:
    """Keep each distinct purchase row in ``table`` exactly once.

    Copies share ``(order_id, received_at)``.  A micro-batch adds only rows that
    the table doesn't hold yet for the same months of arrival, by which it is
    partitioned, so a copy or a replayed batch changes nothing and a row counts
    however late it reaches the stream.  The stream itself holds no state."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("month", F.trunc(F.to_date("received_at"), "month")).dropDuplicates(["month", *PURCHASE_KEY])
        table_rows = appended.read_or_empty(batch.sparkSession, table, f"{SCHEMAS['purchases']}, month date").select("month", *PURCHASE_KEY)
        months = F.broadcast(rows.select("month").distinct())
        fresh = rows.join(table_rows.join(months, "month", "left_semi"), ["month", *PURCHASE_KEY], "left_anti").select(*batch.columns, "month")
        # Rows of a month come together, so a task doesn't write a file for every month.
        fresh.hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(table)

    writer = (
        _stream(spark, source, "purchases", max_files)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
    )
    return _run(writer, trigger)


def read_purchases_table(spark: SparkSession, table: str) -> DataFrame:
    """The rows the ingest stream has committed to ``table``."""
    return appended.read_or_empty(spark, table, SCHEMAS["purchases"] + ", month date").drop("month").distinct()


# --- daily revenue, updated when late rows arrive ---------------------------------------

DAILY_SCHEMA = "order_day date, n_orders bigint, cents decimal(38,2), n_totals bigint"


def start_daily_revenue(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    table: str,
    trigger: dict | None = None,
    max_files: int | None = MAX_FILES_PER_BATCH,
) -> StreamingQuery:
    """Keep per-day order counts and exact revenue up to date.

    There is no watermark: a row 200 days late still updates its day.  The
    state holds one small row per calendar day, so it grows with the calendar,
    not with the feed."""
    purchases = _stream(spark, source, "purchases", max_files)
    day = iso_date("order_date")
    daily = (
        purchases.where(day.isNotNull())
        .select(day.alias("order_day"), order_total().cast(CENTS).alias("_total"))
        .groupBy("order_day")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.sum("_total").alias("cents"),
            F.count("_total").alias("n_totals"),
        )
    )
    writer = (
        daily.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_append_sink(table))
    )
    return _run(writer, trigger)


def read_daily_revenue(spark: SparkSession, table: str) -> DataFrame:
    """The newest daily revenue: ``order_day, n_orders, revenue``."""
    rows = _read_newest(spark, table, ["order_day"], DAILY_SCHEMA)
    return rows.select(
        "order_day",
        "n_orders",
        F.when(F.col("n_totals") > 0, F.col("cents")).cast("double").alias("revenue"),
    )


# --- candy totals by state and colour ----------------------------------------------------

TOTALS_SCHEMA = "state string, color string, total bigint"


def start_tally_totals(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    table: str,
    trigger: dict | None = None,
    max_files: int | None = MAX_FILES_PER_BATCH,
) -> StreamingQuery:
    """Running totals per exact (state, color), published after each batch."""
    totals = (
        _stream(spark, source, "candy_tallies", max_files)
        .groupBy("state", "color")
        .agg(F.sum("cnt").alias("total"))
    )
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_append_sink(table))
    )
    return _run(writer, trigger)


def read_tally_totals(spark: SparkSession, table: str) -> DataFrame:
    """The newest running totals per (state, color)."""
    return _read_newest(spark, table, ["state", "color"], TOTALS_SCHEMA)


# --- hourly event-time windows per state -------------------------------------------------

WINDOWS_SCHEMA = "window_start timestamp_ntz, state string, total bigint, newest timestamp_ntz"


def start_hourly_tallies(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    table: str,
    trigger: dict | None = None,
    max_files: int | None = MAX_FILES_PER_BATCH,
) -> StreamingQuery:
    """Candy totals per state in tumbling one-hour event-time windows.

    There is no watermark, so a row counts in its own window however late it
    is; the state holds one small row per hour and state.  Each window also
    keeps its newest event time, from which ``read_hourly_tallies`` tells
    finished windows."""
    windows = (
        _stream(spark, source, "candy_tallies", max_files)
        .groupBy(F.date_trunc("hour", "recorded_at").cast("timestamp_ntz").alias("window_start"), "state")
        .agg(F.sum("cnt").alias("total"), F.max("recorded_at").alias("newest"))
    )
    writer = (
        windows.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_append_sink(table))
    )
    return _run(writer, trigger)


def read_hourly_tallies(spark: SparkSession, table: str, lateness: str | None = None) -> DataFrame:
    """The newest hourly totals per (window_start, state).

    With ``lateness``, such as ``3 days``, only finished windows: those that
    ended at least that long before the newest row of the stream."""
    rows = _read_newest(spark, table, ["window_start", "state"], WINDOWS_SCHEMA)
    if lateness:
        newest = rows.agg(F.max("newest")).first()[0]
        rows = rows.where(F.expr(f"window_start + INTERVAL 1 HOUR + INTERVAL {lateness}") <= F.lit(newest))
    return rows.select("window_start", "state", "total")


# --- visits of the site's users ------------------------------------------------------------

VISITS_SCHEMA = (
    "user_id bigint, hour timestamp_ntz, "
    "visits array<struct<session_start: timestamp_ntz, session_end: timestamp_ntz, n_events: bigint, has_purchase: boolean>>"
)


def start_event_sessions(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    table: str,
    trigger: dict | None = None,
    max_files: int | None = MAX_FILES_PER_BATCH,
    gap_minutes: int = 30,
) -> StreamingQuery:
    """Keep each user's visits up to date, whatever order events arrive in.

    The state holds the events of each user and hour; when one is added, that
    hour's visits are published anew and replace those published before.
    ``read_event_sessions`` joins visits that go on past the hour, so a late
    event can also make one visit of two."""
    hours = hourly_visits(_stream(spark, source, "events", max_files), gap_minutes)
    writer = hours.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_append_sink(table))
    return _run(writer, trigger)


def read_event_sessions(spark: SparkSession, table: str, gap_minutes: int = 30) -> DataFrame:
    """One row per visit, as known now.  ``gap_minutes`` must be that of the stream."""
    return join_visits(_read_newest(spark, table, ["user_id", "hour"], VISITS_SCHEMA), gap_minutes)


# --- reviews and their posting times, from two streams -------------------------------------

MATCH_SCHEMA = "review_id bigint, review struct<app: string, sentiment: string>, post struct<posted_at: timestamp_ntz>"


def start_review_match(
    spark: SparkSession,
    reviews: str,
    posts: str,
    checkpoint: str,
    table: str,
    trigger: dict | None = None,
    max_files: int | None = MAX_FILES_PER_BATCH,
) -> StreamingQuery:
    """Pair reviews with their posting times, whichever comes first.

    Both streams meet in one state per review, which holds the side that has
    come until the other does, however long that takes.  Each change is
    published, so reviews and posts that still wait can be read and counted."""
    none = lambda kind: F.lit(None).cast(kind)
    left = _stream(spark, reviews, "app_reviews", max_files).select(
        "review_id", F.struct("app", "sentiment").alias("review"), none("struct<posted_at: timestamp_ntz>").alias("post")
    )
    right = _stream(spark, posts, "review_posts", max_files).select(
        "review_id", none("struct<app: string, sentiment: string>").alias("review"), F.struct("posted_at").alias("post")
    )
    sides = left.union(right).groupBy("review_id").agg(F.max("review").alias("review"), F.max("post").alias("post"))
    writer = sides.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_append_sink(table))
    return _run(writer, trigger)


def _read_match(spark: SparkSession, table: str) -> DataFrame:
    return _read_newest(spark, table, ["review_id"], MATCH_SCHEMA)


def read_matched_reviews(spark: SparkSession, table: str) -> DataFrame:
    """Reviews whose posting time has come: ``review_id, app, sentiment, posted_at``."""
    both = _read_match(spark, table).where(F.col("review").isNotNull() & F.col("post").isNotNull())
    return both.select("review_id", "review.*", "post.*")


def read_waiting_reviews(spark: SparkSession, table: str) -> DataFrame:
    """Rows set aside until their other half comes; ``side`` (``review`` or ``post``) tells which half there is."""
    one = _read_match(spark, table).where(F.col("review").isNull() | F.col("post").isNull())
    return one.select("review_id", F.when(F.col("post").isNull(), "review").otherwise("post").alias("side"), "review.*", "post.*")
