"""How full the columns of tables are, and how many values they have."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: rows, rows with a value and distinct values,
    all exact.  Texts of 32 bytes or more are counted by a digest of that length,
    so long ones aren't shuffled; an empty table has its columns with 0."""
    spark = next(iter(tables.values())).sparkSession
    columns = [(name, column) for name, df in tables.items() for column in df.columns]

    def value(df: DataFrame, name: str, column: str):
        c = F.col(f"`{column}`")
        kind = dict(df.dtypes)[column]
        if kind in ("double", "float"):
            c = c + F.lit(0.0)  # -0.0 and 0.0 are one number
        brief = c.cast("string").cast("binary")
        if kind == "string":
            brief = F.when(F.octet_length(c) < 32, brief).otherwise(F.unhex(F.sha2(c, 256)))
        return F.struct(F.lit(columns.index((name, column))).alias("_column"), brief.alias("_value"))

    cells = [df.select(F.inline(F.array(*[value(df, name, c) for c in df.columns]))) for name, df in tables.items()]
    counted = (
        reduce(DataFrame.unionByName, cells)
        .groupBy("_column", "_value")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("_column")
        .agg(
            F.sum("_n").alias("n_rows"),
            F.sum(F.when(F.col("_value").isNotNull(), F.col("_n"))).alias("n_filled"),
            F.count("_value").alias("n_distinct"),
        )
    )
    named = spark.createDataFrame([(k, *c) for k, c in enumerate(columns)], "_column int, table_name string, column_name string")
    return named.join(counted, "_column", "left").drop("_column").fillna(0)
