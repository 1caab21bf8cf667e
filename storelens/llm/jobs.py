"""The corpus jobs over a folder of tables, each ``(spark, data_dir) -> DataFrame``.

Tokenizer files come from the folder that ``TOKENIZER_DIR`` names; only the
driver reads them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import chat, decontaminate, markov, packing, quality, repeats, search, simhash, spellings, token_counts, token_files, toxicity, wrappers
from storelens.session import fresh_dir

END_ID = 1


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def word_tokenizer() -> str:
    return tokenizer_file("word_bpe_49k.json").decode()


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and report what a reader finds in them.

    Per document: ids of all documents before it, its own count with the end
    id, and the CRC-32 of its ids.
    """
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(_documents(spark, data_dir), word_tokenizer(), END_ID, path)
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens: one row per piece, its ids as their CRC-32."""
    pieces = packing.pack_sequences(_documents(spark, data_dir), word_tokenizer(), END_ID)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document once and judge it by the current quality policy."""
    ledger = quality.with_ledger(_documents(spark, data_dir).select("doc_id", "text"))
    measures = [f"ledger.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return ledger.select("doc_id", *measures, (~quality.passes("base")).alias("base_failed"), quality.passes("v1").alias("kept"), "ledger.failures")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints (in hexadecimal) and the group of near copies that each document belongs to."""
    found = simhash.near_copies(_documents(spark, data_dir))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 4096 tokens."""
    counts = token_counts.count_tokens(_documents(spark, data_dir), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that occur more than once; per document, the words lost and a digest of the rest."""
    cut = repeats.cut_repeats(_documents(spark, data_dir).select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("cut.text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "cut.n_words", "cut.n_removed", F.sha2(words, 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents against the benchmark: how many words lie in its passages, and a digest of the items found."""
    found = decontaminate.find_contamination(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), decontaminate.contaminated().alias("contaminated")
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged conversation that no longer one continues, rendered as a training text."""
    return chat.render(chat.full_conversations(spark.read.parquet(f"{data_dir}/conversations.parquet")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model that learns from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = markov.score_texts(_documents(spark, data_dir), ~held_out)
    return scores.withColumn("training", ~F.col("training")).withColumnRenamed("training", "held_out")


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    found = wrappers.extract_articles(pages, column="text").select("page_id", "url", "text")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.best_documents(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from two thirds of the labels; the sentences that offend come last."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scores = toxicity.toxic_documents(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted"), "sentences")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word used twice or more, and the far more common word that it may be a misspelling of."""
    words = spellings.count_words(_documents(spark, data_dir)).filter("n >= 2")
    return spellings.spelling_variants(words).select("word", "form", "root", "n", "n_near", "form_n")
