"""Candy tally jobs over ``candy_tallies``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import tallies
from storelens.operators.layout import cached
from storelens.sources.tables import read_table


log = logging.getLogger(__name__)


def _tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candy_tallies")


def tally_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candy totals per exact (state, colour), largest first, NULL last."""
    return tallies.tally_totals(_tallies(spark, data_dir))


def state_tally(spark: SparkSession, data_dir: str, state: str = "CA") -> DataFrame:
    """Candy totals per colour for one state, compared exactly."""
    return tallies.state_tally(_tallies(spark, data_dir), state)


def tally_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct (state, colour) groups the tallies hold."""
    return tallies.tally_group_count(_tallies(spark, data_dir))


def top_tallies(spark: SparkSession, data_dir: str, k: int = 60) -> DataFrame:
    """The ``k`` largest (state, colour) totals."""
    return tallies.top_tallies(_tallies(spark, data_dir), k)


def state_top_colors(spark: SparkSession, data_dir: str, state: str = "CA", k: int = 10) -> DataFrame:
    """The ``k`` largest colour totals of one state."""
    return tallies.state_top_colors(_tallies(spark, data_dir), state, k)


def tally_totals_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candy totals after tidying the spelling of states and colours."""
    return tallies.tally_totals_normalized(_tallies(spark, data_dir))


def tally_color_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each colour's share of its state's candy total."""
    return tallies.tally_color_share(_tallies(spark, data_dir))


def tally_state_color_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per state with a total column for each standard colour."""
    return tallies.tally_state_color_pivot(_tallies(spark, data_dir))


def tally_report(spark: SparkSession, data_dir: str, state: str = "CA") -> DataFrame:
    """The tally job: totals per (state, color), largest first, which it
    returns; the number of groups and the one state's totals (a few rows)
    are computed from the same cached totals and logged."""
    report = tally_report_parts(spark, data_dir, state)
    with cached(report.grouped):
        n_groups = report.group_count.collect()[0].n_rows
        state_rows = [(r.color, r.total) for r in report.state_totals.collect()]
    log.info("tally groups: %d; totals for %s: %s", n_groups, state, state_rows)
    return report.totals


def tally_report_parts(spark: SparkSession, data_dir: str, state: str = "CA") -> tallies.TallyReport:
    """The whole tally report: grouped totals, ordered totals, group count, one state."""
    return tallies.tally_report(_tallies(spark, data_dir), state)
