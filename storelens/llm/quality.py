"""Quality rules kept as a ledger: every rule is judged once, policies are chosen afterwards.

A document's measurements and one failure bit per rule are stored with it.  A
policy is a named set of rules; whether a document passes, and what each rule
costs, follow from the bits alone, without reading a text again.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.text import Words, append, split_words

FEWEST_WORDS = 50
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


class Rule(NamedTuple):
    name: str
    fails: str
    """SQL condition over the measurements."""


#: A rule's place is its bit; add new rules at the end.
RULES = (
    Rule("too_short", f"n_words < {FEWEST_WORDS}"),
    Rule("repeats_itself", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > 3 * n_words"),
    Rule("repeated_lines", "10 * n_dup_lines > 3 * n_lines AND n_dup_lines >= 3"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 25 * n_words"),
)

#: Each version of the policy names the rules that reject a document.
POLICIES = {
    "base": ("too_short", "repeats_itself"),
    "v1": ("too_short", "repeats_itself", "symbols", "repeated_lines", "word_length"),
}


def _per_text(values: np.ndarray, words: Words) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values)])
    return np.diff(sums[np.concatenate([[0], words.ends])])


def _joint(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One small integer per distinct pair."""
    return np.unique(a * (int(b.max(initial=0)) + 1) + b, return_inverse=True)[1]


def _repeated_words(words: Words, size: int) -> np.ndarray:
    """Words of each text inside a window of ``size`` words that the text has more than once."""
    owners, n = words.owners(), len(words.codes) - size + 1
    if n <= 0:
        return np.zeros(len(words.counts), np.int64)
    window = words.codes[:n]
    for k in range(1, size):
        window = _joint(window, words.codes[k : k + n])
    whole = owners[:n] == owners[size - 1 :]
    key = window * len(words.counts) + owners[:n]
    _, at, uses = np.unique(key[whole], return_inverse=True, return_counts=True)
    starts = np.flatnonzero(whole)[uses[at] > 1]
    edge = np.zeros(len(words.codes) + 1, np.int64)
    edge[starts] += 1
    np.subtract.at(edge, starts + size, 1)
    return _per_text(np.cumsum(edge[:-1]) > 0, words)


def _measured(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    forms = pa.array(words.forms, pa.string())
    length = pc.utf8_length(forms).to_numpy(zero_copy_only=False).astype(np.int64)
    symbols = pc.count_substring_regex(forms, r"[#*$%&|<>]").to_numpy(zero_copy_only=False).astype(np.int64)
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    flat = lines.flatten().dictionary_encode()
    real = pc.match_substring_regex(flat.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    codes, owners = flat.indices.to_numpy(), np.repeat(np.arange(len(texts)), pc.list_value_length(lines).to_numpy())
    full = real.astype(bool)[codes]
    codes, owners = codes[full].astype(np.int64), owners[full]
    distinct = np.unique(owners * (len(real) + 1) + codes) // (len(real) + 1)
    n_lines = np.bincount(owners, minlength=len(texts))
    n_dup = n_lines - np.bincount(distinct, minlength=len(texts))
    of_words = [_per_text(x[words.codes], words) for x in (length, symbols)]
    return [words.counts, *of_words, n_lines, n_dup, _repeated_words(words, 3)]


def with_ledger(docs: DataFrame, text: str = "text", column: str = "ledger", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with a struct ``column``: the measurements and ``failures``, a bit per failed rule.

    Words are runs of anything but ASCII white space; a NULL or empty text has
    none.  ``n_symbols`` counts ``#*$%&|<>``, ``n_dup_lines`` the lines with a
    word that equal an earlier one, ``n_repeat_words`` the words in 3-word
    windows that the text has more than once.  Rows are kept as they are, the
    other columns too; a column already named ``column`` is replaced.
    """
    measured = append(docs, [text], _measured, dict.fromkeys(MEASURES, "long"), column)
    bits = [f"IF({rule.fails}, {1 << k}L, 0L)" for k, rule in enumerate(rules)]
    named = re.sub(r"\b(" + "|".join(MEASURES) + r")\b", rf"`{column}`.\1", " | ".join(bits))
    return measured.withColumn(column, F.col(column).withField("failures", F.expr(named)))


def mask(policy: str | tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of a policy's rules."""
    chosen = POLICIES[policy] if isinstance(policy, str) else policy
    return sum(1 << [r.name for r in rules].index(name) for name in chosen)


def passes(policy: str | tuple[str, ...], column: str = "ledger", rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a document of the ledger fails none of the policy's rules."""
    return F.col(f"{column}.failures").bitwiseAND(F.lit(mask(policy, rules))) == 0


def ablation(ledger: DataFrame, policy: str | tuple[str, ...], column: str = "ledger", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """What each rule of a policy costs: (rule, failed, only), ``only`` counting documents that no other of its rules rejects."""
    bits = F.col(f"{column}.failures").bitwiseAND(F.lit(mask(policy, rules)))
    sets = ledger.groupBy(bits.alias("failures")).count()  # at most one row per set of rules
    chosen = POLICIES[policy] if isinstance(policy, str) else policy
    named = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(mask((n,), rules)).cast("long").alias("bit")) for n in chosen])).alias("r")
    rows = sets.select("failures", "count", named)
    failed = F.col("failures").bitwiseAND(F.col("r.bit")) != 0
    return rows.groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(failed, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("failures") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only"),
    )
