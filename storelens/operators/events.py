"""What users do on the site: visits, funnels and the properties that events carry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000


def wall_micros(c: Column | str) -> Column:
    """Microseconds since 1970 of a wall-clock time, whatever the session's time zone."""
    c = F.col(c) if isinstance(c, str) else c
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    minutes = (F.hour(c) * 60 + F.minute(c)).cast("long")
    return days * DAY + minutes * 60_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")


# --- visits ----------------------------------------------------------------------------


def hourly_visits(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """(user_id, hour, visits): each user's visits within each hour, an array in time order.

    This part can be kept up to date while events stream in: the state of an hour
    is its set of different events, so repeated and late ones need no care.
    Users with very many events are split by the hour."""
    kept = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    seen = F.struct(
        wall_micros("ts").alias("at"), "ts", "event_id", F.coalesce(F.col("event_type") == "purchase", F.lit(False)).alias("bought")
    )
    hours = kept.groupBy("user_id", F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour")).agg(F.array_sort(F.collect_set(seen)).alias("seen"))
    starts = f"""filter(sequence(0, size(seen) - 1), i -> i = 0 OR seen[i].at - seen[greatest(i - 1, 0)].at > {gap_minutes * 60_000_000})"""
    pieces = """transform(starts, (a, n) -> slice(seen, a + 1, coalesce(get(starts, n + 1), size(seen)) - a))"""
    visits = """transform(pieces, p -> struct(
        p[0].ts AS session_start, element_at(p, -1).ts AS session_end,
        CAST(size(array_distinct(transform(p, e -> struct(e.at, e.event_id)))) AS BIGINT) AS n_events,
        exists(p, e -> e.bought) AS has_purchase))"""
    return (
        hours.withColumn("starts", F.expr(starts)).withColumn("pieces", F.expr(pieces)).select("user_id", "hour", F.expr(visits).alias("visits"))
    )


def join_visits(hours: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Whole visits from those within hours: a visit goes on as long as no pause is longer than the gap.

    A user has at most a few rows an hour here, however many events there were."""
    order = Window.partitionBy("user_id").orderBy("session_start")
    pause = wall_micros("session_start") - wall_micros(F.lag("session_end").over(order))
    parts = hours.select("user_id", F.inline("visits"))
    return (
        parts.withColumn("_new", F.when(pause <= gap_minutes * 60_000_000, 0).otherwise(1))
        .withColumn("_visit", F.sum("_new").over(order))
        .groupBy("user_id", "_visit")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("n_events").alias("n_events"),
            F.max("has_purchase").alias("has_purchase"),
        )
        .drop("_visit")
    )


# --- funnels ---------------------------------------------------------------------------


def ordered_funnel(events: DataFrame, steps: Sequence[str], limit_hours: int = 72) -> DataFrame:
    """How many attempts (a user's events of the first step) reach each step, by date.

    Later steps must follow one after another, the last at most ``limit_hours``
    after the attempt.  Taking the earliest next step each time finds them if
    anything does.  Time is cut into stretches as long as the limit, and events
    also serve the stretch before theirs: an attempt then finds all it can reach
    in its own, and a user with very many events is spread over many tasks."""
    width = limit_hours * 3_600_000_000
    at = wall_micros("ts")
    kept = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isin(list(steps)))
    kept = kept.select("user_id", "event_type", at.alias("at"), F.floor(at / F.lit(width)).alias("own"))
    later = Window.partitionBy("user_id", "stretch").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    seen = kept.withColumn("stretch", F.explode(F.array("own", F.col("own") - 1)))
    following = F.array().cast("array<long>")
    for step in reversed(steps[1:]):  # times of this step and those after it, if begun at this event
        chain = F.when(F.col("event_type") == step, F.concat(F.array("at"), following))
        seen = seen.withColumn("_chain", chain).withColumn("_next", F.min("_chain").over(later))
        following = F.coalesce("_next", F.array().cast("array<long>"))
    reached = 1 + F.size(F.filter(following, lambda t: t - F.col("at") <= width))
    attempts = (
        seen.where((F.col("event_type") == steps[0]) & (F.col("own") == F.col("stretch")))
        .groupBy("user_id", "stretch", "at")
        .agg(F.max(reached).alias("reached"))
    )
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("at") / F.lit(DAY)).cast("int"))
    counts = [F.struct(F.lit(k).alias("step"), F.lit(s).alias("event_type"), F.count_if(F.col("reached") >= k).alias("n_attempts")) for k, s in enumerate(steps, 1)]
    return attempts.groupBy(day.alias("attempt_date")).agg(F.array(*counts).alias("_steps")).select("attempt_date", F.inline("_steps"))


# --- properties ------------------------------------------------------------------------


def with_properties(events: DataFrame) -> DataFrame:
    """``events`` with ``properties`` (a VARIANT object; NULL if ``props`` is NULL or unreadable) and ``unreadable``.

    Text is readable if it is one JSON object by the standard, without a name
    twice in any object.  The parser stops behind the first value, so the text
    is read as the first of two elements and the second must turn up unharmed."""
    mark = F.md5("props")
    parsed = F.try_parse_json(F.concat(F.lit("["), "props", F.lit(',"'), mark, F.lit('"]')))
    whole = F.try_variant_get(parsed, "$[1]", "string") == mark
    value = F.try_variant_get(parsed, "$[0]", "variant")
    properties = F.when(whole & F.schema_of_variant(value).startswith("OBJECT<"), value)
    return events.withColumn("properties", properties).withColumn("unreadable", F.col("props").isNotNull() & F.col("properties").isNull())


def property_profile(events: DataFrame) -> DataFrame:
    """Which properties each type of event carries, by the type of their values; ``events`` as from ``with_properties``."""
    known = events.where(F.col("properties").isNotNull()).select("event_type", "properties")
    found = known.sparkSession.sql("SELECT event_type, key AS property, value FROM {known}, LATERAL variant_explode(properties)", known=known)
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    names = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
    value_type = F.coalesce(F.create_map(*[F.lit(x) for pair in names.items() for x in pair])[kind], F.lit("number"))
    number = F.when(F.col("value_type") == "number", F.try_variant_get("value", "$", "double"))
    return (
        found.withColumn("value_type", value_type)
        .groupBy("event_type", "property", "value_type")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min(number).alias("min_number"), F.max(number).alias("max_number"))
    )
