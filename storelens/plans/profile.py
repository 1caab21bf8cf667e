"""Profile of the source files that the shop and the app store deliver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators.profile import column_profile
from storelens.sources.files import read_json_array, read_source_csv
from storelens.sources.tables import SCHEMAS


def load_source_files(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The source files of ``folder``, by table: purchases and products are JSON
    arrays, the others CSV.  Shoppers and apps stay text, and the types of the
    tallies are found from the file."""
    return {
        "purchases": read_json_array(spark, f"{folder}/purchases", SCHEMAS["purchases"]),
        "products": read_json_array(spark, f"{folder}/products", SCHEMAS["products"]),
        "shoppers": read_source_csv(spark, f"{folder}/shoppers"),
        "store_apps": read_source_csv(spark, f"{folder}/store_apps"),
        "app_reviews": read_source_csv(spark, f"{folder}/app_reviews", SCHEMAS["app_reviews"]),
        "candy_tallies": read_source_csv(spark, f"{folder}/candy_tallies", infer=True),
    }


def source_files_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How full each column of the source files is and how many values it has."""
    return column_profile(load_source_files(spark, folder))
