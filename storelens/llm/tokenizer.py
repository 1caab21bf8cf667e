"""Token ids of whole texts from a word-splitting BPE tokenizer, one encoding per distinct word."""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from storelens.llm.text import ranges, split_words

_LOWER = re.compile("[a-zß-öø-ÿ]+").fullmatch

_encoders: dict[int, "WordEncoder"] = {}


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across white space.

    Each distinct word is encoded once and remembered, up to ``most`` words;
    then the memory starts afresh.  Words of Latin letters need no normalizing
    but lower case, and a full stop or comma after them is a token of its own,
    so they are encoded many at a time; each ends with a word-end token.
    """

    def __init__(self, definition: str, most: int = 300_000):
        from tokenizers import Tokenizer

        if not splits_at_white_space(definition):
            raise ValueError("the tokenizer's tokens may span white space; words can't be encoded one by one")
        plain = json.loads(definition)
        self._lower = any(s["type"] == "Lowercase" for s in _steps(plain["normalizer"]))
        plain["normalizer"] = None
        self._tokenizer, self._plain = Tokenizer.from_str(definition), Tokenizer.from_str(json.dumps(plain))
        vocabulary, suffix = self._tokenizer.get_vocab(), plain["model"].get("end_of_word_suffix")
        self._last = np.zeros(max(vocabulary.values()) + 1, bool)
        self._last[[i for t, i in vocabulary.items() if suffix and t.endswith(suffix)]] = True
        self._most = most
        self._clear()

    def _clear(self) -> None:
        self._rows: dict[str, int] = {}
        self._ids = np.zeros(1 << 20, np.uint32)
        self._ends = np.zeros(1 << 18, np.int64)

    def _encoded(self, words: list[str]) -> tuple[list[str], list[np.ndarray], list[np.ndarray]]:
        """The words in a new order, their ids, and how many each has; words of Latin letters go to the tokenizer in lines."""
        letters, rest = [], []
        for word in words:
            (letters if self._lower and _LOWER(word) else rest).append(word)
        order, found, counts = [], [], []
        for part in range(0, len(letters), 100):
            own = letters[part : part + 100]
            [line] = self._plain.encode_batch_fast(["\n".join(own)], add_special_tokens=False)
            ids = np.array(line.ids, np.uint32)
            ends = np.flatnonzero(self._last[ids]) + 1
            if len(ends) == len(own):
                order += own
                found.append(ids)
                counts.append(np.diff(ends, prepend=0))
            else:
                rest += own
        alone = [e.ids for e in self._tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
        found.append(np.array([i for ids in alone for i in ids], np.uint32))
        counts.append(np.array([len(ids) for ids in alone], np.int64))
        return order + rest, found, counts

    def _learn(self, words: list[str]) -> None:
        words, parts, counts = self._encoded(words)
        n = len(self._rows)
        start = int(self._ends[n - 1]) if n else 0
        ends = start + np.cumsum(np.concatenate(counts))
        while ends[-1] > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        while n + len(words) > len(self._ends):
            self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
        self._ids[start : ends[-1]] = np.concatenate(parts)
        self._ends[n : n + len(words)] = ends
        self._rows.update(zip(words, range(n, n + len(words))))

    def _plainer(self, texts: pa.Array) -> pa.Array:
        """Texts with the same ids but fewer distinct words: A-Z lowered, stops and commas set apart."""
        if not self._lower or pc.any(pc.match_substring(texts, "<|")).as_py():  # a special token's case counts
            return texts
        return pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-zß-öø-ÿ])([.,])(\s|$)", r"\1 \2\3")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, text after text, and how many each text has; NULL has none."""
        words = split_words(self._plainer(texts))
        if not len(words.codes):
            return np.zeros(0, np.uint32), np.zeros(len(words.counts), np.int64)
        if len(self._rows) > self._most:
            self._clear()
        if new := [w for w in words.forms if w not in self._rows]:
            self._learn(new)
        rows = np.array([self._rows[w] for w in words.forms])
        starts = np.where(rows > 0, self._ends[rows - 1], 0)
        lengths = (self._ends[rows] - starts)[words.codes]
        sums = np.concatenate([[0], np.cumsum(lengths)])
        return self._ids[ranges(starts[words.codes], lengths)], np.diff(sums[np.concatenate([[0], words.ends])])


def _steps(part: dict | None) -> list[dict]:
    if not part:
        return []
    return [s for p in part.get("normalizers") or part.get("pretokenizers") or [] for s in _steps(p)] or [part]


def splits_at_white_space(definition: str) -> bool:
    """Whether the definition drops white space between pre-tokens, so that words can be encoded alone."""
    tokenizer = json.loads(definition)
    steps = _steps(tokenizer["pre_tokenizer"])
    drops = steps and steps[0]["type"] == "Split" and steps[0]["behavior"] == "Removed" and steps[0]["invert"]
    added = [t for t in tokenizer["added_tokens"] if t["lstrip"] or t["rstrip"] or t["content"].split() != [t["content"]]]
    return bool(drops) and not added


def encoder(definition: str) -> WordEncoder:
    """This worker's encoder for a tokenizer definition; it lives on between tasks."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after each text's own."""
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1
