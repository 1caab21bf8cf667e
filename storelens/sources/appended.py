"""Tables that merge by appending: new values are added, and readers take the newest.

Nothing written earlier is changed or removed, so readers are never disturbed
and a step that failed halfway can simply be run again.  There are two kinds:

* keyed rows, where the row with the greatest value in one column counts for
  its key.  Adding a row twice changes nothing.
* runs, where the rows of one run count only once the run is listed as
  complete.  What a failed run has left behind is never read.

Everything is plain Parquet.  To keep a long-lived table short, write what a
reader returns to a new folder and go on there.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows at ``path``, none if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def newest_rows(rows: DataFrame, keys: list[str], order: Column | str) -> DataFrame:
    """One row per key: that with the greatest ``order``.  Rows are reduced before the shuffle."""
    rest = F.struct(*[c for c in rows.columns if c not in keys])
    return rows.groupBy(*keys).agg(F.max_by(rest, order).alias("_newest")).select(*keys, "_newest.*").select(*rows.columns)


def add_run(rows: DataFrame, root: str, until: Column | None = None) -> str:
    """Write ``rows`` as one run and list it, with ``until`` (a text over all rows) for the next run to go on from."""
    spark, run = rows.sparkSession, uuid.uuid4().hex
    rows.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(f"{root}/rows")
    listed = spark.range(1, numPartitions=1).select(
        F.lit(run).alias("run"), (until if until is not None else F.lit(None)).cast("string").alias("until"), F.current_timestamp().alias("at")
    )
    listed.write.mode("append").parquet(f"{root}/runs")
    return run


def complete_runs(spark: SparkSession, root: str) -> DataFrame:
    """(run, until, at) of every complete run."""
    return read_or_empty(spark, f"{root}/runs", "run string, until string, at timestamp")


def read_runs(spark: SparkSession, root: str, schema: str, only: str | None = None) -> DataFrame:
    """Rows of all complete runs, or of the run ``only``."""
    rows = read_or_empty(spark, f"{root}/rows", f"{schema}, run string")
    if only is not None:
        return rows.where(F.col("run") == only).drop("run")
    return rows.join(F.broadcast(complete_runs(spark, root).select("run")), "run", "left_semi").drop("run")
