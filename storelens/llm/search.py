"""The best documents for each of a given set of queries, searched in reverse.

The queries, not the documents, are indexed: the index lists for each term the
items that ask for it, and goes to every task.  Documents stream through it
once; a task keeps the best few of its documents for each item, and the tasks'
lists are merged.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.text import blobs, map_batches, plain_terms, ranges, slices, split_words, stored

INDEX_BYTES = 32 << 20
_UPDATES = 4_000_000
_LAST = 2**63 - 1  # stands in for a NULL key, which sorts last


class Index(NamedTuple):
    """Items by the terms that they ask for."""

    ids: pa.Array
    terms: pa.Array
    starts: np.ndarray
    """where each term's entries begin, and the end of the last one's"""
    items: np.ndarray
    times: np.ndarray
    """how often the item holds the term"""


def index_items(ids: pa.Array, texts: pa.Array) -> Index:
    """Texts under one id are one item with the terms of all of them."""
    names = ids.dictionary_encode(null_encoding="encode")
    words = split_words(plain_terms(texts))
    asked = names.indices.to_numpy()[words.owners()]
    pairs, times = np.unique(words.codes * max(len(names.dictionary), 1) + asked, return_counts=True)
    terms, items = np.divmod(pairs, max(len(names.dictionary), 1))
    starts = np.searchsorted(terms, np.arange(len(words.forms) + 1))
    return Index(names.dictionary, pa.array(words.forms, pa.string()), starts, items, times)


class Best:
    """The ``most`` highest scores of each item so far; equal scores by ascending key."""

    def __init__(self, items: int, most: int):
        self.most = most
        self.item = self.score = self.key = np.zeros(0, np.int64)
        self.least = np.ones(items, np.int64)  # what a score must reach to be taken in

    def add(self, item: np.ndarray, score: np.ndarray, key: np.ndarray) -> None:
        item, score, key = np.append(self.item, item), np.append(self.score, score), np.append(self.key, key)
        order = np.lexsort((key, -score, item))
        place = np.arange(len(order)) - np.searchsorted(item[order], item[order])
        order = order[place < self.most]
        self.item, self.score, self.key = item[order], score[order], key[order]
        full = place[place < self.most] == self.most - 1
        self.least[self.item[full]] = self.score[full]


def best_documents(
    docs: DataFrame, items: DataFrame, most: int = 10, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """(item_key, rank, key, score): the ``most`` documents that score highest for each item, from rank 1 down.

    Terms are runs of letters and digits, and of all characters beyond ASCII,
    with A-Z lowered.  A term weighs the more, the fewer documents hold it; its
    further occurrences in a document add less and less, and in a long document
    each counts less.  Scores are whole numbers, the same wherever they are
    computed.  Documents that share no weighing term with an item are not listed.

    ``key`` must be an integer.  Every row of ``docs`` is a document of its own, also
    if keys repeat; equal scores go by ascending key, NULL last.  Equal rows of
    ``items`` count once, different texts of one item add up.  NULL texts have no terms.

    Items are indexed 32 MB of text at a time, so what tasks hold is bounded;
    each such part takes one pass over the documents.
    """
    asked = items.select(F.col(item_key).alias("item"), F.col(item_text).alias("text")).distinct()
    parts = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // INDEX_BYTES
    found = []
    for k in range(parts):
        part = asked.filter(F.pmod(F.xxhash64("item"), F.lit(parts)) == k).toArrow()
        found.append(_search(docs, index_items(*(c.combine_chunks() for c in part.columns)), asked.schema["item"].dataType.simpleString(), most, key, text))
    best = reduce(DataFrame.unionByName, found)
    # Lists are merged in two steps, so that no task sees the lists of all others.
    for within in (["item", F.pmod(F.xxhash64("key"), F.lit(64))], ["item"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*within).orderBy(F.desc("score"), "key"))).filter(F.col("rank") <= most)
    whole = F.nullif("key", F.lit(_LAST)).cast(docs.schema[key].dataType)
    return best.select(F.col("item").alias(item_key), "rank", whole.alias(key), "score")


def _search(docs: DataFrame, index: Index, kind: str, most: int, key: str, text: str) -> DataFrame:
    size = max(len(index.terms), 1)

    def counted(batches):
        for batch in slices(batches, 1):
            words = split_words(plain_terms(batch.column(1)))
            at = pc.fill_null(pc.index_in(pa.array(words.forms, pa.string()), value_set=index.terms), -1).to_numpy()[words.codes]
            asked = at >= 0
            pairs, times = np.unique(words.owners()[asked] * size + at[asked], return_counts=True)
            each = np.bincount(pairs // size, minlength=batch.num_rows)
            yield {"key": batch.column(0), "n": words.counts, "terms": blobs((pairs % size).astype("<i4"), each), "times": blobs(times.astype("<i4"), each)}

    def holders(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(_ints(batch.column(0)), minlength=size)
        used = np.flatnonzero(total)
        yield {"term": used, "n": total[used]}

    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(_LAST)).alias("key"), text)
    rows = stored(map_batches(rows, counted, "key long, n long, terms binary, times binary"), "term-counts")
    corpus = rows.agg(F.count_if(F.col("n") > 0).alias("n"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    held = np.zeros(size, np.int64)
    for r in map_batches(rows.select("terms"), holders, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        held[r.term] = r.n
    weights = np.array([math.floor(1000 * math.log((2 * corpus.n + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)

    def ranked(batches):
        best = Best(len(index.ids), most)
        width = max(len(index.ids), 1)
        for batch in slices(batches, 2):
            keys, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            each = pc.binary_length(batch.column(2)).to_numpy() // 4
            owner, term, times = np.repeat(np.arange(len(n)), each), _ints(batch.column(2)), _ints(batch.column(3)).astype(np.int64)
            long = 25 + 75 * n * corpus.n // max(corpus.terms, 1)
            gain = weights[term] * (10**9 * times // (1000 * times + 8 * long[owner]))
            entries = index.starts[term + 1] - index.starts[term]
            # As many documents at a time as keep the table of scores and its updates small.
            work = np.cumsum(np.bincount(owner, weights=entries, minlength=len(n)) + width) // _UPDATES
            cuts = [0, *(np.flatnonzero(np.diff(work)) + 1).tolist(), len(n)]
            for a, b in zip(cuts, cuts[1:]):
                part = slice(*np.searchsorted(owner, [a, b]))
                where = ranges(index.starts[term[part]], entries[part])
                scores = np.zeros((b - a) * width, np.int64)
                np.add.at(scores, np.repeat(owner[part] - a, entries[part]) * width + index.items[where], np.repeat(gain[part], entries[part]) * index.times[where])
                doc, item = np.nonzero(scores.reshape(-1, width) >= best.least) if len(index.ids) else (np.zeros(0, int),) * 2
                best.add(item, scores[doc * width + item], keys[a:b][doc])
        yield {"item": index.ids.take(pa.array(best.item)), "key": best.key, "score": best.score}

    return map_batches(rows, ranked, f"item {kind}, key long, score long")


def _ints(values: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), "<i4")
