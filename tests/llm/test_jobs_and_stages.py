"""The corpus jobs' digests and the pipeline's stages, against brute force on rows made up for the test."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storelens.llm import jobs, markov, repeats, stages
from storelens.llm import text as text_module
from storelens.session import fresh_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng, n):
    return " ".join(f"w{rng.randint(0, 5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """(folder, {doc_id: text}): plain texts, copies, a shared passage, benchmark passages, odd texts and a very long one."""
    rng = random.Random(11)
    rows = {k: sentence(rng, 120) for k in range(30)}
    passage, item = sentence(rng, 60), sentence(rng, 40)
    rows |= {30: rows[3], 31: rows[3], 32: f"{sentence(rng, 70)} {passage}", 33: f"{passage} {sentence(rng, 90)}", 34: f"{passage} {sentence(rng, 20)}"}
    rows |= {35: f"{sentence(rng, 80)} {item}", 36: None, 37: "", 38: "too short", 39: sentence(rng, 60_000), 40: "again and " * 100}
    path = fresh_dir(spark, "corpus-test")
    spark.createDataFrame([(k, t, "en", "a", len(t or "")) for k, t in rows.items()], SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, rows


def ids_of(rows):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return {k: np.array(library.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for k, t in rows.items()}


def cut_by_hand(rows, length=35):
    """{doc_id: (words, left)} without the windows that occur more than once."""
    words = {k: (t or "").split() for k, t in rows.items()}
    uses = Counter(tuple(w[i : i + length]) for w in words.values() for i in range(len(w) - length + 1))
    found = {}
    for k, w in words.items():
        gone = {i + j for i in range(len(w) - length + 1) if uses[tuple(w[i : i + length])] > 1 for j in range(length)}
        found[k] = (w, [x for i, x in enumerate(w) if i not in gone])
    return found


def test_token_jobs_report_checksums_of_the_ids(spark, corpus):
    path, rows = corpus
    ids, at = ids_of(rows), 0
    for r in sorted(jobs.token_id_files(spark, path).collect()):
        assert tuple(r)[:4] == (r.doc_id, at, len(ids[r.doc_id]), zlib.crc32(ids[r.doc_id].tobytes()))
        at += r.n_tokens
    assert at == sum(map(len, ids.values()))
    for r in jobs.packed_sequences(spark, path).collect():
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())


def test_passages_and_contamination_report_digests(spark, corpus):
    path, rows = corpus
    want = {k: (len(w), len(w) - len(left), hashlib.sha256(" ".join(left).encode()).hexdigest()) for k, (w, left) in cut_by_hand(rows).items()}
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in jobs.repeated_passages(spark, path).collect()} == want
    for r in jobs.benchmark_contamination(spark, path).collect():
        hit = r.doc_id == 35
        assert (r.n_hit, r.n_items, r.contaminated, r.items_sha256) == (40 * hit, hit, hit, hashlib.sha256(b"a" * hit).hexdigest())


def test_near_duplicates_are_written_as_hexadecimal(spark, corpus):
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.near_duplicates(spark, corpus[0]).collect()}
    assert found[36] == found[37] == ("0" * 16, 36) and found[30] == found[31] == found[3] and found[3][1] == 3
    assert all(re.fullmatch("[0-9a-f]{16}", f) for f, _ in found.values()) and len(found) == len(corpus[1])


def test_each_stage_takes_effect_and_keeps_the_columns(spark, corpus):
    path, rows = corpus
    docs = spark.read.parquet(f"{path}/documents.parquet")
    kept = lambda df: {r.doc_id: r.text for r in df.collect()}
    good = stages.keep_good(spark, docs, path)
    assert kept(good) == {k: t for k, t in rows.items() if k not in (36, 37, 38, 40)}
    single = stages.drop_near_copies(spark, good, path)
    assert set(kept(good)) - set(kept(single)) == {30, 31}
    cut = stages.cut_repeats(spark, single, path)
    assert set(kept(single)) - set(kept(cut)) == {34}  # twenty words are left
    by_hand = cut_by_hand(kept(single))
    assert {k: t.split() for k, t in kept(cut).items()} == {k: left for k, (_, left) in by_hand.items() if k != 34}
    clean = stages.drop_contaminated(spark, cut, path)
    assert set(kept(cut)) - set(kept(clean)) == {35}
    assert good.schema == single.schema == cut.schema == clean.schema == docs.schema
    pieces = corpus_pipeline.run(spark, path).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    assert {r.doc_id: r.n for r in pieces} == {k: len(ids) for k, ids in ids_of(kept(clean)).items()}


def test_results_do_not_depend_on_how_well_keys_are_told_apart(spark):
    docs = spark.range(500).withColumnRenamed("id", "key")
    found = docs.filter("key % 50 = 0")
    for bits in (6, 8, 26):
        near, far = text_module.split_by_keys(docs, "key", found, bits)
        near, far = ({r.key for r in part.collect()} for part in (near, far))
        assert near | far == set(range(500)) and not near & far and near >= set(range(0, 500, 50))
        assert bits < 26 or len(near) == 10


def test_repeated_rows_and_keys_are_copies_like_any_other(spark):
    rng = random.Random(4)
    a, b, c = (sentence(rng, n) for n in (50, 60, 70))
    rows = [(1, a), (1, a), (1, f"{c} {b}"), (None, b), (None, None), (2, c + " end")]
    for parts in (1, 4):
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        got = sorted((r.doc_id or 0, r.cut.n_words, r.cut.n_removed) for r in repeats.cut_repeats(docs).collect())
        assert got == [(0, 0, 0), (0, 60, 60), (1, 50, 50), (1, 50, 50), (1, 130, 130), (2, 71, 70)]


def test_scores_do_not_depend_on_partitions(spark):
    rng = random.Random(6)
    topics = [[f"{t}{k}" for k in range(60)] for t in "abc"]
    rows = [(k, " ".join(rng.choices(topics[k % 3], k=300))) for k in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one, seven = (
        {r.doc_id: r.score for r in markov.score_texts(docs.repartition(n), F.col("doc_id") % 5 > 0, states=3, listed=150).collect()} for n in (1, 7)
    )
    assert one == pytest.approx(seven, rel=1e-3)


def test_common_words_fill_the_selection(spark):
    words = spark.range(3000).select(F.concat(F.lit("w"), "id").alias("word"), F.when(F.col("id") < 10, 50).otherwise(2).alias("uses"))
    alone, filled = (text_module.highest(words, "uses", 1000, tie) for tie in (None, "word"))
    assert alone.count() == 10 and 900 < filled.count() <= 1000 and filled.filter("uses = 50").count() == 10
    assert "TakeOrdered" not in filled._jdf.queryExecution().toString()
