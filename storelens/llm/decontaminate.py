"""Passages of a benchmark inside training documents, found by winnowing.

A document's fingerprints are the smallest hashes of k words in a row within
each sliding window, so any shared span of ``window`` words shares at least one
of them.  Equal fingerprints give candidates, which are extended to the exact
word sequences around them.  All of it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.text import split_by_keys, stored

# One by one, as Java looks listed characters up in a table but compares each character with one range after another.
_WORD = "[^" + "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalnum()) + "]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, not once per use."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """ASCII letters lowered; words are runs of a-z, 0-9 and anything beyond ASCII; NULL has none."""
    plain = F.octet_length(text) == F.char_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(_WORD), F.lit(0)), F.array().cast("array<string>"))


def _steps(count: Column) -> Column:
    """1, 2, ... ``count``; none if that is below 1."""
    return F.when(count >= 1, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))


def _runs(values: Column, length: int, body: Callable[..., Column]) -> Column:
    """``body`` of each position, from 0, and the ``length`` values from there on; none if there are fewer.

    Values are read where they are: copying every run by ``slice`` takes far longer.
    """
    firsts = F.slice(values, 1, F.greatest(F.size(values) - (length - 1), F.lit(0)))
    return F.transform(firsts, lambda first, i: body(i, first, *[F.get(values, i + j) for j in range(1, length)]))


def fingerprints(words: Column, span: int) -> Column:
    """Winnowed fingerprints that any shared ``span`` words have in common.

    Each is a long: 32 bits of hash, then 31 bits of the word's position from 0.
    """
    k = span // 3 + 1
    window = span - k + 1

    def marked(hashes: Column) -> Column:
        return _runs(hashes, k, lambda i, *run: F.xxhash64(F.lit(span), *run).bitwiseAND(F.lit(0xFFFFFFFF << 31)) + i)

    def smallest(grams: Column) -> Column:
        return F.array_distinct(_runs(grams, window, lambda i, *run: F.least(*run)) if window > 1 else grams)

    return _let(_let(F.transform(words, lambda w: F.xxhash64(w)), marked), smallest)


def _exploded(df: DataFrame, key: str, words: Column, spans: Column | list[int]) -> DataFrame:
    marks = _let(words, lambda w: F.flatten(F.array(*[fingerprints(w, s) for s in spans])))
    rows = df.select(key, F.explode(marks).alias("mark"))
    return rows.select(key, F.shiftright("mark", 31).alias("hash"), F.col("mark").bitwiseAND(0x7FFFFFFF).cast("int").alias("at"))


def _matches(words: Column, hits: Column, window: int) -> Column:
    """For each hit, the starts of its passage's windows that occur in ``words`` at the hit's shift."""

    def starts(hit: Column) -> Column:
        size = F.least(F.lit(window), F.size(hit["words"]))
        inside = lambda i: (i + hit["shift"] >= 1) & (i + hit["shift"] + size - 1 <= F.size(words))
        equal = lambda i: F.slice(words, F.greatest(i + hit["shift"], F.lit(1)), size) == F.slice(hit["words"], i, size)
        found = F.filter(_steps(F.size(hit["words"]) - size + 1), lambda i: inside(i) & equal(i))
        covered = F.flatten(F.transform(found, lambda i: F.sequence(i + hit["shift"], i + hit["shift"] + size - 1)))
        return F.struct(F.array_distinct(covered).alias("covered"), hit["items"].alias("items"))

    return F.filter(F.transform(hits, starts), lambda m: F.size(m["covered"]) > 0)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """(key, n_words, n_hit, items) per document.

    ``n_hit`` counts the words inside any occurrence of ``window`` consecutive
    words of a benchmark item; an item of fewer words is one window, one without
    words none.  ``items`` lists the items that have such an occurrence, as
    strings in order, without NULL ids.  NULL and empty texts have no words.
    Items with equal words are looked up once.  Keys must not repeat or be NULL;
    other columns are not read.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item).cast("string").alias("item"), words_of(F.col(item_text)).alias("words")).filter(F.size("words") > 0)
    passages = items.groupBy("words").agg(F.collect_set("item").alias("items"))
    passages = stored(passages.withColumn("passage", F.xxhash64("words")), "passages")
    span = F.least(F.size("words"), F.lit(window)).alias("span")
    spans = sorted(r.span for r in passages.select(span).distinct().collect())  # at most ``window`` values
    none = F.array().cast("array<string>")
    if not spans:
        return docs.select(F.col("key").alias(key), _count(F.col("text")), F.lit(0).cast("long").alias("n_hit"), none.alias("items"))
    marks = None
    for s in spans:
        own = _exploded(passages.filter(span == s), "passage", F.col("words"), [s])
        marks = own if marks is None else marks.unionByName(own)
    marks = stored(marks.withColumnRenamed("at", "place"), "passage-fingerprints")
    found = _exploded(docs, "key", words_of(F.col("text")), spans).join(marks, "hash")
    found = found.select("key", "passage", (F.col("at") - F.col("place")).alias("shift")).distinct()
    hit = F.struct("shift", "words", "items")
    hits = found.join(passages, "passage").groupBy("key").agg(F.collect_list(hit).alias("hits"))  # within one document
    hits = stored(hits, "passage-hits")
    near, far = split_by_keys(docs, "key", hits)
    seen = near.join(hits, "key", "left")
    matches = F.when(F.col("hits").isNotNull(), _let(words_of(F.col("text")), lambda w: _matches(w, F.col("hits"), window)))
    seen = seen.select("key", _count(F.col("text")), matches.alias("matches"))
    n_hit = F.coalesce(F.size(F.array_distinct(F.flatten("matches.covered"))), F.lit(0)).cast("long")
    named = F.array_sort(F.array_distinct(F.flatten("matches.items")))
    seen = seen.select("key", "n_words", F.when(F.col("matches").isNull(), 0).otherwise(n_hit).alias("n_hit"), F.coalesce(named, none).alias("items"))
    clean = far.select("key", _count(F.col("text")), F.lit(0).cast("long").alias("n_hit"), none.alias("items"))
    return seen.unionByName(clean).withColumnRenamed("key", key)


def _count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long").alias("n_words")


def contaminated() -> Column:
    """The rule for such rows: a twentieth of the words or more lie in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
