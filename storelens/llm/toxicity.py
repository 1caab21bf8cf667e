"""Toxic documents and the sentences that make them so, learned from labels of whole documents.

A label says that some sentence of a document offends, not which.  Each sentence
gets a probability of its own, and the document's is that of at least one such
sentence (noisy-or), with a small one that the label has another cause.  Fitting
that to the labels finds the sentences by itself.

Sentences are judged by their words, and by how words begin and end, so that an
insult counts in all its forms.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.text import Words, blobs, highest, map_batches, plain_terms, slices, split_words, stored

_SENTENCE_END = r"[.!?\n]+"
_AFFIXES = (3, 4, 5, 6, 7)


class Model(NamedTuple):
    features: pa.Array
    weights: np.ndarray
    sentence: float
    """log odds of a sentence without any feature"""
    other: float
    """what another cause adds to the document's negative log of being clean"""


class Sentences(NamedTuple):
    texts: pa.Array
    counts: np.ndarray
    """sentences of each document"""
    words: Words


def read_sentences(texts: pa.Array) -> Sentences:
    """Sentences end at full stops, question and exclamation marks and line ends; only those with a word count."""
    lists = pc.split_pattern_regex(pc.fill_null(texts, ""), _SENTENCE_END)
    flat, counts = lists.flatten(), pc.list_value_length(lists).to_numpy()
    words = split_words(plain_terms(flat))
    real = words.counts > 0
    owners = np.repeat(np.arange(len(counts)), counts)
    return Sentences(flat.filter(pa.array(real)), np.bincount(owners[real], minlength=len(counts)), words._replace(counts=words.counts[real]))


def word_features(words: list[str]) -> list[pa.Array]:
    """For each kind of feature, that of every word: the word, its first letters (``abc-``) and its last ones (``-abc``); NULL if it is too short."""
    words = pa.array(words, pa.string())
    found, lengths = [words], pc.utf8_length(words)
    for n in _AFFIXES:
        longer = pc.greater(lengths, n)
        for part, joined in ((pc.utf8_slice_codeunits(words, 0, n), lambda x: (x, "-")), (pc.utf8_slice_codeunits(words, -n), lambda x: ("-", x))):
            found.append(pc.if_else(longer, pc.binary_join_element_wise(*joined(part), ""), pa.scalar(None, pa.string())))
    return found


def _places(words: list[str], features: pa.Array) -> np.ndarray:
    """kinds x words: the place of each word's features in ``features``, its length if not there."""
    return np.stack([pc.fill_null(pc.index_in(x, value_set=features, skip_nulls=True), len(features)).to_numpy() for x in word_features(words)])


def clean_logs(model: Model, found: Sentences) -> tuple[np.ndarray, np.ndarray]:
    """(log odds of each sentence, negative log of each document's probability of being clean)."""
    of_words = np.append(model.weights, 0.0)[_places(found.words.forms, model.features)].sum(axis=0)
    odds = model.sentence + np.bincount(found.words.owners(), of_words[found.words.codes], len(found.texts))
    owners = np.repeat(np.arange(len(found.counts)), found.counts)
    return odds, model.other + np.bincount(owners, np.logaddexp(0, odds), len(found.counts))


def fit(features: pa.Array, toxic: np.ndarray, plain: np.ndarray, owners: np.ndarray, sentences: np.ndarray, at: np.ndarray, rounds: int = 400, decay: float = 1e-3) -> Model:
    """Weights that make the labels likeliest.

    ``at`` are features by place, each in one of ``sentences`` (numbered from
    0), whose documents are ``owners``; ``plain`` counts each document's other sentences.
    """
    x = np.concatenate([np.zeros(len(features)), [-6.0, -3.0]])  # weights, a plain sentence, another cause
    slope, size = np.zeros_like(x), np.zeros_like(x)
    sigmoid = lambda z: np.exp(-np.logaddexp(0, -z))
    for step in range(1, rounds + 1):
        odds = x[-2] + np.bincount(sentences, x[at], len(owners))
        total = np.logaddexp(0, x[-1]) + plain * np.logaddexp(0, x[-2]) + np.bincount(owners, np.logaddexp(0, odds), len(toxic))
        pull = np.where(toxic, -1 / np.expm1(np.clip(total, 1e-9, 500)), 1.0) / max(len(toxic), 1)
        own = pull[owners] * sigmoid(odds)
        down = np.concatenate([np.bincount(at, own[sentences], len(features)), [own.sum() + (pull * plain).sum() * sigmoid(x[-2]), pull.sum() * sigmoid(x[-1])]])
        down[:-2] += decay / max(len(features), 1) * x[:-2]
        slope, size = 0.9 * slope + 0.1 * down, 0.99 * size + 0.01 * down**2
        x -= 0.1 * (slope / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-9)
    return Model(features, x[:-2], float(x[-2]), float(np.logaddexp(0, x[-1])))


def learn(labelled: DataFrame, toxic: str = "toxic", text: str = "text", listed: int = 50_000) -> Model:
    """Learn from rows with a text and a 0/1 label; equal texts count once.  Rows must be few enough for one machine.

    Features are those found in toxic texts far more often than chance allows
    (log-likelihood ratio), the ``listed`` strongest at most.
    """
    rows = labelled.groupBy(F.coalesce(text, F.lit("")).alias("text")).agg(F.max(F.col(toxic).cast("int")).alias("toxic"))
    rows = stored(rows, "labelled-texts")

    def held(batches):
        for batch in slices(batches, 0):
            found, label = read_sentences(batch.column(0)), batch.column(1).to_numpy() > 0
            owners = np.repeat(np.repeat(np.arange(batch.num_rows), found.counts), found.words.counts)
            docs, words = np.divmod(np.unique(owners * len(found.words.forms) + found.words.codes), max(len(found.words.forms), 1))
            for names in word_features(found.words.forms):
                names = names.dictionary_encode()
                code = pc.fill_null(names.indices, -1).to_numpy()[words]
                size = max(len(names.dictionary), 1)
                doc, code = np.divmod(np.unique(docs[code >= 0] * size + code[code >= 0]), size)
                counts = [np.bincount(code[label[doc] == t], minlength=size)[: len(names.dictionary)] for t in (True, False)]
                yield {"feature": names.dictionary, "toxic": counts[0], "clean": counts[1]}

    sizes = rows.agg(F.count_if(F.col("toxic") > 0).alias("toxic"), F.count("*").alias("n")).first()
    share = sizes.toxic / max(sizes.n, 1)
    seen = map_batches(rows, held, "feature string, toxic long, clean long").groupBy("feature").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
    gain = lambda n, p: F.when(n > 0, n * F.log(n / ((F.col("t") + F.col("c")) * p))).otherwise(0.0)
    strength = 2 * (gain(F.col("t"), max(share, 1e-9)) + gain(F.col("c"), max(1 - share, 1e-9)))
    strong = seen.filter(F.col("t") > (F.col("t") + F.col("c")) * share).withColumn("strength", strength).filter("strength > 24")
    features = highest(stored(strong, "features"), "strength", listed).select("feature").orderBy("feature").toArrow().column(0).combine_chunks()

    def encoded(batches):
        for batch in slices(batches, 0):
            found = read_sentences(batch.column(0))
            places = _places(found.words.forms, features)[:, found.words.codes]
            kind, word = np.nonzero(places < len(features))
            sentence = found.words.owners()[word]
            order = np.argsort(sentence, kind="stable")
            owner = np.repeat(np.arange(batch.num_rows), found.counts)[sentence[order]]
            each = np.bincount(owner, minlength=batch.num_rows)
            yield {"toxic": batch.column(1), "n": found.counts, "sentence": blobs(sentence[order].astype("<i4"), each), "at": blobs(places[kind, word][order].astype("<i4"), each)}

    got = map_batches(rows, encoded, "toxic int, n int, sentence binary, at binary").toArrow()
    each = np.array([len(x) // 4 for x in got.column(2).to_pylist()], np.int64)
    docs = np.repeat(np.arange(len(each)), each)
    local, at = (np.frombuffer(b"".join(got.column(k).to_pylist()), "<i4").astype(np.int64) for k in (2, 3))
    first, sentences = np.unique(docs << 32 | local, return_inverse=True)
    owners = first >> 32
    return fit(features, got.column(0).to_numpy() > 0, got.column(1).to_numpy() - np.bincount(owners, minlength=len(each)), owners, sentences, at)


def score_documents(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text", offends: float = 0.5) -> DataFrame:
    """(key, toxicity, sentences) per document: its probability of being labelled toxic and its offending sentences.

    ``sentences`` (array of text and score) lists those at least as likely as
    ``offends``, in their order.  NULL and empty texts have the probability of a
    text without sentences.  Each row is scored for itself.
    """
    kind = docs.schema[key].dataType.simpleString()

    def scored(batches):
        for batch in slices(batches, 1):
            found = read_sentences(batch.column(1))
            odds, total = clean_logs(model, found)
            scores = np.exp(-np.logaddexp(0, -odds))
            bad = np.flatnonzero(scores >= offends)
            ends = np.searchsorted(bad, np.concatenate([[0], np.cumsum(found.counts)])).astype(np.int32)
            named = pa.StructArray.from_arrays([found.texts.take(pa.array(bad)), pa.array(scores[bad])], ["text", "score"])
            yield {"key": batch.column(0), "toxicity": -np.expm1(-total), "sentences": pa.ListArray.from_arrays(pa.array(ends), named)}

    schema = f"key {kind}, toxicity double, sentences array<struct<text: string, score: double>>"
    return map_batches(docs.select(key, text), scored, schema).withColumnRenamed("key", key)


def toxic_documents(
    docs: DataFrame, labels: DataFrame, training: Column, sample: int = 20_000, key: str = "doc_id", text: str = "text", toxic: str = "toxic"
) -> DataFrame:
    """``score_documents`` by a model that learns from ``labels`` (key, toxic) where ``training`` holds.

    The model is fitted to about ``sample`` labelled documents, picked by a hash
    of their keys; all documents are scored.  Without any label nothing is toxic.
    """
    usable = labels.filter(training & F.col(toxic).isNotNull() & F.col(key).isNotNull()).select(key, toxic)
    share = sample / max(usable.count(), 1)
    picked = usable.filter(F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1 << 20)) < int(min(share, 1) * (1 << 20)))
    picked = picked.select(F.col(key).alias("labelled key"), F.col(toxic).cast("int").alias("label"))
    known = docs.select(key, text).join(F.broadcast(picked), F.col(key) == F.col("labelled key"))
    return score_documents(docs, learn(known.select(F.col(text).alias("text"), "label"), "label"), key, text)
