"""Pack documents' tokens into training sequences of a fixed length with little padding.

Each partition keeps a fixed number of open sequences.  The last part of a
document, shorter than a sequence, goes where it leaves the least room; when it
fits nowhere, the fullest open sequence is sealed.  What is still open at the
end of the partitions is laid end to end and cut into full sequences, so only
the very last one is short.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.text import map_batches, slices, stored
from storelens.llm.tokenizer import encoder, with_end

_MERGED = 1 << 62  # first number of the sequences made of leftovers


class _Open:
    """The open sequences of one partition; ``sealed`` gathers rows of finished ones."""

    def __init__(self, length: int, most: int, part: int):
        self.length, self.most, self.part = length, most, part
        self.next = 0
        self.room: list[tuple[int, int]] = []  # (free tokens, number), ascending
        self.pieces: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def seal(self, number: int, pieces: list[tuple], left_open: bool = False) -> None:
        at = 0
        for key, start, ids, total in pieces:
            self.rows.append((key, start, len(ids), ids.astype("<u4").tobytes(), total, self.part, number, at, left_open))
            at += len(ids)

    def number(self) -> int:
        self.next += 1
        return self.next - 1

    def add(self, key, ids: np.ndarray) -> None:
        total, full = len(ids), len(ids) - len(ids) % self.length
        for start in range(0, full, self.length):
            self.seal(self.number(), [(key, start, ids[start : start + self.length], total)])
        if full == total:
            return
        need, k = total - full, bisect_left(self.room, (total - full, -1))
        if k < len(self.room):
            free, number = self.room.pop(k)
        else:
            if len(self.room) == self.most:
                _, fullest = self.room.pop(0)
                self.seal(fullest, self.pieces.pop(fullest))
            free, number = self.length, self.number()
        self.pieces.setdefault(number, []).append((key, full, ids[full:].copy(), total))
        if free > need:
            insort(self.room, (free - need, number))
        else:
            self.seal(number, self.pieces.pop(number))

    def taken(self) -> dict:
        names = ("key", "start", "length", "ids", "doc_tokens", "part", "number", "offset", "open")
        rows, self.rows = self.rows, []
        return dict(zip(names, map(list, zip(*rows)))) if rows else {n: [] for n in names}


def pack_sequences(
    docs: DataFrame, definition: str, end_id: int, length: int = 2048, open_sequences: int = 64, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece of a document: (key, start, length, ids, doc_tokens, sequence_id, offset).

    ``definition`` is the tokenizer's JSON; each document ends with ``end_id``.
    ``ids`` holds the piece's ids as little-endian unsigned 32-bit integers.
    ``start`` counts the document's ids before the piece, ``offset`` the
    sequence's.  A NULL or empty text is its end id alone, repeated rows are
    packed each for itself, and an empty table gives no rows.  Other columns of
    ``docs`` are not read.
    """

    def run(batches):
        state = _Open(length, open_sequences, TaskContext.get().partitionId())
        tokens = encoder(definition)
        for batch in slices(batches, 1):
            ids, counts = with_end(*tokens.encode(batch.column(1)), end_id)
            ends = np.cumsum(counts).tolist()
            for name, a, b in zip(batch.column(0).to_pylist(), [0, *ends], ends):
                state.add(name, ids[a:b])
            yield state.taken()
        for number, pieces in state.pieces.items():
            state.seal(number, pieces, left_open=True)
        yield state.taken()

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, start long, length long, ids binary, doc_tokens long, part int, number long, offset long, open boolean"
    pieces = stored(map_batches(docs.select(key, text), run, schema), "packed-pieces")
    sealed = pieces.filter(~F.col("open")).withColumn("sequence_id", F.shiftleft(F.col("part").cast("long"), 32) + F.col("number"))
    columns = [F.col("key").alias(key), "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return sealed.select(columns).unionByName(_merged(pieces.filter("open"), length).select(columns))


def _merged(pieces: DataFrame, length: int) -> DataFrame:
    """Lay pieces end to end, in order of partition and sequence, and cut them at every ``length`` tokens.

    A partition leaves at most ``open_sequences`` sequences, so the running
    sums see a bounded number of rows per partition and one row for each of them.
    """
    within = Window.partitionBy("part").orderBy("number", "offset").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = pieces.groupBy("part").agg(F.sum("length").alias("total"))
    parts = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    placed = pieces.withColumn("at", F.coalesce(F.sum("length").over(within), F.lit(0))).join(parts, "part")
    placed = placed.withColumn("at", F.col("at") + F.col("base"))
    first, last = F.expr(f"at div {length}"), F.expr(f"(at + length - 1) div {length}")
    cut = placed.withColumn("sequence", F.explode(F.sequence(first, last)))
    cut = cut.withColumn("skip", F.greatest(F.lit(0), F.col("sequence") * length - F.col("at")))
    cut = cut.withColumn("size", F.least(F.col("length") - F.col("skip"), (F.col("sequence") + 1) * length - F.col("at") - F.col("skip")))
    return cut.select(
        "key",
        (F.col("start") + F.col("skip")).alias("start"),
        F.col("size").alias("length"),
        F.substring("ids", (F.col("skip") * 4 + 1).cast("int"), (F.col("size") * 4).cast("int")).alias("ids"),
        "doc_tokens",
        (F.lit(_MERGED) + F.col("sequence")).alias("sequence_id"),
        (F.col("at") + F.col("skip") - F.col("sequence") * length).alias("offset"),
    )
