"""Prepare a table of documents for training, stage by stage.

Each stage is a function of ``(spark, docs, data_dir)``; its result is written
as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.llm import stages
from storelens.llm.text import stored

STAGES = [
    ("quality rules", stages.keep_good),
    ("near-duplicates", stages.drop_near_copies),
    ("repeated passages", stages.cut_repeats),
    ("benchmark decontamination", stages.drop_contaminated),
    ("packing", stages.pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
