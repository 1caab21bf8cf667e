"""Spelling variants: words that one letter more, less or other turns into a far more common word.

All words are one tree of letters, kept as a table of edges.  A state is a pair
of nodes whose texts differ by one edit: what one word has read so far, and
where in the tree that leads if the edit is allowed for.  Words that begin alike
share their states.  The states start wherever two branches part, and all of
them move one letter further at a time by joins with the edges.  What can follow
a node is summed up in a few bits, which end most states at once; where only
one word is left on either side, their ends are compared and the state is done.
"""

from __future__ import annotations

from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.text import map_batches, slices, split_words, stored

_OTHERS = r"[^A-Za-z\x{C0}-\x{FF}]+"
LONGEST = 40
"""Longer words don't go into the tree, which would need a step for each of their letters."""


def count_words(docs: DataFrame, shortest: int = 7, typo_every: int = 31, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(word, n): how often each word of ``shortest`` letters or more occurs in all texts.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z lowered.  In one
    of ``typo_every`` pairs of a document and a word, picked by their CRC-32, the
    word loses a letter: misspellings with a known answer.  0 makes none.
    """

    def counted(batches):
        for batch in slices(batches, 1, 16 << 20):
            texts = pc.replace_substring_regex(pc.fill_null(batch.column(1), ""), _OTHERS, " ")
            words = split_words(pc.ascii_lower(texts))
            long = pc.greater_equal(pc.utf8_length(pa.array(words.forms, pa.string())), shortest).to_numpy(zero_copy_only=False).astype(bool)
            kept = long[words.codes] if len(long) else np.zeros(0, bool)
            codes, owners = words.codes[kept], words.owners()[kept]
            if typo_every:
                seeds = np.array([crc32(f"{k}:".encode()) for k in pc.fill_null(batch.column(0), "").to_pylist()], object)
                forms = np.array([w.encode() for w in words.forms], object)
                hashes = np.fromiter(map(crc32, forms[codes], seeds[owners]), np.int64, len(codes))
                typo = hashes % typo_every == 0
                changed = [_without(words.forms[c], h) for c, h in zip(codes[typo].tolist(), hashes[typo].tolist())]
                yield {"word": changed, "n": np.ones(len(changed), np.int64)}
                codes = codes[~typo]
            each = np.bincount(codes, minlength=len(words.forms))
            used = np.flatnonzero(each)
            yield {"word": pa.array(words.forms, pa.string()).take(pa.array(used)), "n": each[used]}

    found = map_batches(docs.select(F.col(key).cast("string"), text), counted, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.char_length("word") >= shortest)


def _without(word: str, place: int) -> str:
    place %= len(word)
    return word[:place] + word[place + 1 :]


_PATH = """inline(transform(sequence(1, char_length(word)), i -> struct(
    xxhash64(substr(word, 1, i - 1)) AS parent, substr(word, i, 1) AS letter, xxhash64(substr(word, 1, i)) AS node,
    xxhash64(substr(word, i + 1)) AS rest, xxhash64(word) AS whole)))"""


def tree_edges(words: DataFrame) -> DataFrame:
    """(parent, letter, node, ends, near, far, rest, whole): the tree of all words, one row per node but the root.

    Nodes are hashes of the text that leads to them.  ``ends``: a word ends
    here.  ``near`` and ``far``: 64 bits each, set for the hashes of what can
    follow.  ``rest`` and ``whole``: if one word is left, the hashes of what follows and of the word.
    """
    bit = lambda c: F.expr(f"shiftleft(1L, CAST(pmod({c}, 64) AS INT))")
    single = lambda c: F.when(F.min("rest") == F.max("rest"), F.min(c))
    return (
        words.select(F.expr(_PATH))
        .groupBy("parent", "letter", "node")
        .agg(
            F.max(F.col("rest") == F.xxhash64(F.lit(""))).alias("ends"), F.bit_or(bit("rest")).alias("near"), F.bit_or(bit("shiftright(rest, 6)")).alias("far"),
            single("rest").alias("rest"), single("whole").alias("whole"),
        )
    )


_NODE = ("node", "ends", "near", "far", "rest", "whole")


def _side(edges: DataFrame, side: str) -> DataFrame:
    return edges.select([F.col(c).alias(f"{side}_{c}") for c in edges.columns])


def _states(pairs: DataFrame) -> DataFrame:
    """What is left of pairs of nodes a and b: (a, b, whole_a, whole_b, found, open)."""
    single = F.col("a_rest").isNotNull() & F.col("b_rest").isNotNull()
    alike = (F.col("a_near").bitwiseAND(F.col("b_near")) != 0) & (F.col("a_far").bitwiseAND(F.col("b_far")) != 0)
    found = F.when(single, F.col("a_rest") == F.col("b_rest")).otherwise(F.col("a_ends") & F.col("b_ends"))
    word = lambda side: F.when(single, F.col(f"{side}_whole")).otherwise(F.col(f"{side}_node"))
    return pairs.filter(alike).select(
        F.col("a_node").alias("a"), F.col("b_node").alias("b"), word("a").alias("whole_a"), word("b").alias("whole_b"), found.alias("found"), (~single).alias("open")
    ).filter("found OR open")


def _near_in_tree(words: DataFrame) -> DataFrame:
    """(whole_a, whole_b): hashes of words that differ by one edit, each pair once or more."""
    edges = stored(tree_edges(words), "letter-tree")
    root = edges.agg(
        F.xxhash64(F.lit("")).alias("node"), F.lit(False).alias("ends"), F.lit(-1).cast("long").alias("near"), F.lit(-1).cast("long").alias("far"),
        F.lit(None).cast("long").alias("rest"), F.lit(None).cast("long").alias("whole"),
    )
    a, b = _side(edges, "a"), _side(edges, "b")
    # Another letter: two edges of a node.  One letter more: an edge against the node it leaves.
    other = a.join(b, (F.col("a_parent") == F.col("b_parent")) & (F.col("a_letter") < F.col("b_letter")))
    more = a.join(_side(edges.select(*_NODE).union(root), "b"), F.col("a_parent") == F.col("b_node"))
    states, found = stored(_states(other).union(_states(more)), "states"), []
    while True:
        found.append(states.filter("found").select("whole_a", "whole_b"))
        going = states.filter("open").select("a", "b")
        if going.isEmpty():
            return reduce(DataFrame.union, found)
        ahead = going.join(a, F.col("a") == F.col("a_parent")).drop("a")
        ahead = ahead.join(b, (F.col("b") == F.col("b_parent")) & (F.col("a_letter") == F.col("b_letter")))
        states = stored(_states(ahead), "states")


def _near_long(words: DataFrame) -> DataFrame:
    """(whole_a, whole_b) for words of any length, by the hashes of each word with one letter left out."""
    base = 0x9E3779B97F4A7C15
    back = pow(base, -1, 1 << 64)

    def gaps(batches):
        for batch in batches:
            for whole, word in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                letters = np.frombuffer(word.encode("utf-32-le"), "<u4").astype(np.uint64)
                sums = np.concatenate([[np.uint64(0)], np.cumsum((letters + np.uint64(1)) * np.cumprod(np.full(len(letters), base, np.uint64), dtype=np.uint64), dtype=np.uint64)])
                without = sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(back)
                yield {"whole": np.full(len(sums), whole), "place": np.arange(-1, len(letters)), "text": np.append(sums[-1:], without).view(np.int64)}

    rows = stored(map_batches(words.select(F.xxhash64("word"), "word"), gaps, "whole long, place int, text long"), "gaps")
    a, b = (rows.select("text", F.col("place").alias(f"place_{s}"), F.col("whole").alias(f"whole_{s}")) for s in "ab")
    other = a.filter("place_a >= 0").join(b.withColumnRenamed("place_b", "place_a"), ["text", "place_a"]).filter("whole_a < whole_b")
    more = a.filter("place_a >= 0").join(b.filter("place_b < 0"), "text")
    return other.select("whole_a", "whole_b").union(more.select("whole_a", "whole_b"))


def near_words(words: DataFrame, longest: int = LONGEST) -> DataFrame:
    """(word, n, near, near_n): every two of ``words`` (word, n; no word twice) that differ by one letter more, less or other, in both directions.

    Words over ``longest`` letters are matched by their hashes with one letter left out.
    """
    length = F.char_length("word")
    pairs = _near_in_tree(words.filter(length <= longest)).union(_near_long(words.filter(length >= longest)))
    pairs = pairs.select(F.least("whole_a", "whole_b").alias("whole_a"), F.greatest("whole_a", "whole_b").alias("whole_b")).distinct()
    named = lambda side: words.select(F.xxhash64("word").alias(f"whole_{side}"), F.struct("word", "n").alias(side))
    # Hashes only ever add pairs, so a last look at the words makes the result exact.
    pairs = pairs.join(named("a"), "whole_a").join(named("b"), "whole_b").filter(F.levenshtein("a.word", "b.word", 1) == 1)
    pairs = stored(pairs.select("a", "b"), "near-words")
    return pairs.union(pairs.select("b", "a")).select("a.word", "a.n", F.col("b.word").alias("near"), F.col("b.n").alias("near_n"))


def spelling_variants(words: DataFrame, times: int = 10, longest: int = LONGEST) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each of ``words`` (word, n; no word twice).

    ``form`` is the most used near word (the first by code points among equals)
    if it is used at least ``times`` as often as the word, else NULL.  ``root``
    is where forms lead in the end, the word itself if it has none.
    """
    if times < 2:
        raise ValueError("with fewer than 2 times, words could be each other's form")
    words = stored(words.select("word", "n"), "words")
    nearest = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    best = near_words(words, longest).groupBy("word", "n").agg(F.count("*").alias("n_near"), nearest.alias("best"))
    better = -F.col("best.n") >= times * F.col("n")
    best = stored(best.select("word", "n_near", F.when(better, F.col("best.word")).alias("form"), F.when(better, -F.col("best.n")).alias("form_n")), "forms")
    roots = best.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps taken, and each step needs ``times`` the uses
        roots = stored(roots, "roots")
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            break
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return (
        words.join(best, "word", "left")
        .join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )
