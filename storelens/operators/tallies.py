"""Candy tallies: totals by state and colour.

States and colours are compared exactly unless a report says otherwise.  All
totals are sums with map-side partial aggregation, so a hot state costs one
partial row per task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.parsing import number, stripped
from storelens.operators.relational import keep_equal

# The six standard colours, as they are spelled in the tallies.
STANDARD_COLORS = ("Red", "Blue", "Green", "Yellow", "Orange", "Brown")


def _count(tallies: DataFrame):
    """The count column: integers are summed as integers (a bigint total);
    counts read from text (CSV without inference) are read as numbers and
    summed as doubles."""
    if dict(tallies.dtypes)["cnt"] == "string":
        return number("cnt")
    return F.col("cnt")


def _totals(tallies: DataFrame, *keys) -> DataFrame:
    return tallies.groupBy(*keys).agg(F.sum(_count(tallies)).alias("total"))


def tally_totals(tallies: DataFrame) -> DataFrame:
    """Sum of the count per exact (state, color), largest first, NULL last."""
    return _totals(tallies, "state", "color").orderBy(
        F.col("total").desc_nulls_last(), "state", "color"
    )


def state_tally(tallies: DataFrame, state: str = "CA") -> DataFrame:
    """Totals per colour of the rows whose state equals ``state`` exactly."""
    return _totals(keep_equal(tallies, "state", state), "state", "color").orderBy(
        F.col("total").desc_nulls_last(), "color"
    )


def tally_group_count(tallies: DataFrame) -> DataFrame:
    """The number of distinct exact (state, color) pairs."""
    groups = tallies.select("state", "color").distinct()
    return groups.agg(F.count(F.lit(1)).alias("n_rows"))


def top_tallies(tallies: DataFrame, k: int = 60) -> DataFrame:
    """The first ``k`` totals by total (NULL last), then state and colour."""
    return (
        _totals(tallies, "state", "color")
        .orderBy(F.col("total").desc_nulls_last(), "state", "color")
        .limit(k)
    )


def state_top_colors(tallies: DataFrame, state: str = "CA", k: int = 10) -> DataFrame:
    """The first ``k`` colour totals of one state, by total (NULL last) then colour."""
    return (
        _totals(keep_equal(tallies, "state", state), "state", "color")
        .orderBy(F.col("total").desc_nulls_last(), "color")
        .limit(k)
    )


def tidy_spelling(tallies: DataFrame) -> DataFrame:
    """State and colour without surrounding white space of any kind, the state
    in capitals, the colour with one capital letter."""
    color = stripped("color")
    return tallies.withColumn("state", F.upper(stripped("state"))).withColumn(
        "color", F.concat(F.upper(F.substring(color, 1, 1)), F.lower(F.substr(color, F.lit(2))))
    )


def tally_totals_normalized(tallies: DataFrame) -> DataFrame:
    """Totals per tidied (state, color): trimmed, state upper-cased, colour capitalised."""
    return _totals(tidy_spelling(tallies), "state", "color")


def tally_color_share(tallies: DataFrame) -> DataFrame:
    """Each colour's share of its state's total.  The state total is a window
    over the already aggregated (state, color) rows: at most a few dozen rows
    per state, however many tallies there are."""
    totals = _totals(tallies, "state", "color")
    state_total = F.sum("total").over(Window.partitionBy("state"))
    return totals.withColumn("state_total", state_total).withColumn(
        "share",
        F.when(
            F.col("total").isNotNull() & (F.col("state_total") != 0),
            F.col("total").cast("double") / F.col("state_total").cast("double"),
        ),
    )


def tally_state_color_pivot(tallies: DataFrame, colors=STANDARD_COLORS) -> DataFrame:
    """One row per state, one total column per standard colour.  The colour
    list is given, so the pivot needs no extra pass to find its values."""
    pivoted = tallies.groupBy("state").pivot("color", list(colors)).agg(F.sum(_count(tallies)))
    return pivoted.select("state", *[F.col(c).alias(c.lower()) for c in colors])


@dataclass
class TallyReport:
    grouped: DataFrame  # state, color, total; the shared aggregate, unordered
    totals: DataFrame  # state, color, total; largest first, NULL last
    group_count: DataFrame  # n_rows
    state_totals: DataFrame  # the totals of one state


def tally_report(tallies: DataFrame, state: str = "CA") -> TallyReport:
    """The tally job: totals per exact (state, color), the number of groups
    and the totals of one state.  The group count and the state's totals are
    read off the totals (a few rows per state) instead of rescanning the
    tallies."""
    totals = _totals(tallies, "state", "color")
    return TallyReport(
        grouped=totals,
        totals=totals.orderBy(F.col("total").desc_nulls_last(), "state", "color"),
        group_count=totals.agg(F.count(F.lit(1)).alias("n_rows")),
        state_totals=keep_equal(totals, "state", state).orderBy(F.col("total").desc_nulls_last(), "color"),
    )
