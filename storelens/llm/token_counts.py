"""How many tokens each document has, without making its tokens.

A BPE model with a space marker at each word's start never joins pieces across
a space or a line feed.  So the pieces of every distinct pre-token are counted
once, and a document's count is the sum over its pre-tokens' frequencies.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.text import highest, map_batches, slices, stored

_MARK = "▁"
_ODD = rf"^[ \n]| $|  | \n|{_MARK}|^$"  # texts whose spaces come in runs or at an end
_PRE_TOKEN = re.compile(r"\n[^ \n]*| +[^ \n]*")


def _pre_tokens(text: str) -> list[str]:
    """Pre-tokens of one text; each stands for a space marker and itself, one with a line feed in front for itself only."""
    found = _PRE_TOKEN.findall(" " + text.replace(_MARK, " ")) if text else []
    return [p if p[0] == "\n" else p[1:] for p in found]


def _split(texts: pa.Array) -> list[tuple[np.ndarray, pa.ListArray]]:
    """(rows, their pre-tokens) of the texts with plain spacing and of the others."""
    texts = pc.fill_null(texts, "")
    odd = pc.match_substring_regex(texts, _ODD).to_numpy(zero_copy_only=False).astype(bool)
    plain = pc.split_pattern(pc.replace_substring(texts.filter(pa.array(~odd)), "\n", " \n"), " ")
    others = pa.array([_pre_tokens(t) for t in texts.filter(pa.array(odd)).to_pylist()], pa.list_(pa.string()))
    return [(rows, lists) for rows, lists in ((np.flatnonzero(~odd), plain), (np.flatnonzero(odd), others)) if len(rows)]


def count_pieces(processor, pre_tokens: list[str]) -> list[int]:
    """Pieces of each pre-token; the empty one is a space marker alone."""
    found = processor.encode(pre_tokens, num_threads=1)
    return [1 if not p else len(ids) - p.startswith("\n") for p, ids in zip(pre_tokens, found)]


def splits_at_spaces(processor) -> bool:
    """Whether no piece of the model holds a space marker or line feed behind another character."""
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    return not any(_MARK in p.lstrip(_MARK) or "\n" in p for p in pieces)


def count_tokens(docs: DataFrame, model: bytes, common: int = 500_000, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_tokens) per document for a SentencePiece BPE model (identity normalizer, dummy prefix).

    The counts of the ``common`` most used pre-tokens of at most 32 bytes, 16 MB
    at most, go to every task; the documents' other pre-tokens are joined.
    A NULL or empty text has no tokens.  Each row counts for itself, rows with
    the same key too.  Other columns of ``docs`` are not read.
    """
    kind = docs.schema[key].dataType.simpleString()

    def uses(batches):
        for batch in slices(batches, 0, 32 << 20):
            for _, lists in _split(batch.column(0)):
                found = lists.flatten().value_counts()
                yield {"pre_token": found.field("values"), "uses": found.field("counts")}

    def pieces(batches):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        if not splits_at_spaces(processor):
            raise ValueError("the model's pieces may span spaces; pre-tokens can't be counted one by one")
        for batch in batches:
            yield {"pre_token": batch.column(0), "uses": batch.column(1), "n_pieces": count_pieces(processor, batch.column(0).to_pylist())}

    used = map_batches(docs.select(text), uses, "pre_token string, uses long").groupBy("pre_token").agg(F.sum("uses").alias("uses"))
    counted = stored(map_batches(used, pieces, "pre_token string, uses long, n_pieces int"), "pre-tokens")
    top = highest(counted.filter(F.octet_length("pre_token") <= 32), "uses", common)
    known = top.select("pre_token", "n_pieces").toArrow().combine_chunks()
    names, sizes = known.column(0).combine_chunks(), np.append(known.column(1).to_numpy(), 0)

    def sums(batches):
        for batch in slices(batches, 1):
            n_bytes = pc.fill_null(pc.binary_length(batch.column(1)), 0)
            for rows, lists in _split(batch.column(1)):
                flat = lists.flatten().dictionary_encode()
                codes, owners = flat.indices.to_numpy(), np.repeat(np.arange(len(rows)), pc.list_value_length(lists).to_numpy())
                at = pc.fill_null(pc.index_in(flat.dictionary, value_set=names), len(names)).to_numpy()
                total = np.bincount(owners, weights=sizes[at][codes], minlength=len(rows))
                rare = (at == len(names))[codes]
                ends = np.concatenate([[0], np.cumsum(np.bincount(owners[rare], minlength=len(rows)))])
                rest = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat.dictionary.take(pa.array(codes[rare])))
                yield {"key": batch.column(0).take(pa.array(rows)), "n_bytes": n_bytes.take(pa.array(rows)), "known": total.astype(np.int64), "rest": rest}

    found = map_batches(docs.select(key, text), sums, f"key {kind}, n_bytes long, known long, rest array<string>")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "token-sums")
    rest = found.select("row", F.explode("rest").alias("pre_token")).join(counted.select("pre_token", "n_pieces"), "pre_token")
    rest = rest.groupBy("row").agg(F.sum("n_pieces").alias("more"))
    total = (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_tokens")
    return found.drop("rest").join(rest, "row", "left").select(F.col("key").alias(key), "n_bytes", total)
