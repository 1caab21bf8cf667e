"""The stages of the corpus pipeline: each ``(spark, docs, data_dir) -> DataFrame``.

All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import decontaminate, packing, quality, repeats, simhash
from storelens.llm.jobs import END_ID, word_tokenizer


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the current quality policy accepts."""
    return quality.with_ledger(docs).filter(quality.passes("v1")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    copies = simhash.near_copies(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that occur more than once, unless that leaves fewer words than a document needs."""
    cut = repeats.cut_repeats(docs).filter((F.col("cut.n_removed") == 0) | (F.col("cut.n_words") - F.col("cut.n_removed") >= quality.FEWEST_WORDS))
    cut = cut.withColumn("text", F.col("cut.text"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("cut.n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth lies in benchmark passages."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontaminate.find_contamination(docs, benchmark).filter(decontaminate.contaminated()).select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2048, one row per piece."""
    return packing.pack_sequences(docs, word_tokenizer(), END_ID)
