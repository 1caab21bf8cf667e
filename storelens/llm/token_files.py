"""Documents as files of token ids: frequent ids take one byte, the lengths stand apart from the bytes.

Ids are ranked by how often the corpus uses them.  A rank is written in one to
four little-endian bytes; two control bits give its length, four to a control
byte.  A block holds the control bytes and the data bytes of whole documents in
separate columns, so a reader finds every id's place with one table lookup per
control byte.  Blocks are rows of Parquet files, which any store that Spark
reaches can hold and whose unfinished writes never show.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.text import blobs, map_batches, slices, stored
from storelens.llm.tokenizer import encoder, with_end

#: The four lengths that each control byte names.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit integers."""
    ranks = np.asarray(ranks, "<u4")
    sizes = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = sizes - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < sizes[:, None]]
    return control.tobytes(), data.tobytes()


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` integers that ``encode_ranks`` wrote."""
    sizes = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    starts = np.cumsum(sizes) - sizes
    padded = np.frombuffer(data + b"\0\0\0", np.uint8)
    out = padded[starts].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(sizes > k)
        out[longer] |= padded[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


def write_token_files(docs: DataFrame, definition: str, end_id: int, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Encode every document, end it with ``end_id`` and write all in ascending order of ``key`` under ``path``.

    ``definition`` is the tokenizer's JSON.  A NULL or empty text is its end id
    alone; rows with the same key are kept, in any order; NULL keys come first.
    Other columns of ``docs`` are not read.
    """
    known = json.loads(definition)
    size = 1 + max([end_id, *known["model"]["vocab"].values(), *(t["id"] for t in known["added_tokens"])])
    narrow = "<u2" if size <= 1 << 16 else "<u4"

    def tokens(batches):
        words = encoder(definition)
        for batch in slices(batches, 1):
            ids, counts = with_end(*words.encode(batch.column(1)), end_id)
            yield {"key": batch.column(0), "n": counts, "ids": blobs(ids.astype(narrow), counts)}

    kind = docs.schema[key].dataType.simpleString()
    encoded = stored(map_batches(docs.select(key, text), tokens, f"key {kind}, n long, ids binary"), "token-ids")

    def uses(batches):
        total = np.zeros(size, np.int64)
        for batch in slices(batches, 0):
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), narrow), minlength=size)
        used = np.flatnonzero(total)
        yield {"id": used, "uses": total[used]}

    counts = map_batches(encoded.select("ids"), uses, "id long, uses long").groupBy("id").agg(F.sum("uses").alias("uses"))
    ranked = [r.id for r in counts.orderBy(F.desc("uses"), "id").collect()]  # at most the vocabulary
    spark = docs.sparkSession
    spark.createDataFrame([(ranked,)], "ids array<long>").coalesce(1).write.parquet(f"{path}/vocabulary")
    rank = np.zeros(size, np.uint32)
    rank[ranked] = np.arange(len(ranked))

    def blocks(batches):
        part, offset = TaskContext.get().partitionId(), 0
        for batch in slices(batches, 2):
            counts = batch.column(1).to_pylist()
            ids = np.frombuffer(b"".join(batch.column(2).to_pylist()), narrow)
            control, data = encode_ranks(rank[ids])
            yield {"part": [part], "offset": [offset], "n": [len(ids)], "keys": [batch.column(0).to_pylist()], "counts": [counts], "control": [control], "data": [data]}
            offset += len(ids)

    schema = f"part int, offset long, n long, keys array<{kind}>, counts array<long>, control binary, data binary"
    ordered = encoded.repartitionByRange("key").sortWithinPartitions("key")
    map_batches(ordered, blocks, schema).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Documents from such files: (key, start, n_tokens, ids).

    ``start`` counts the ids of all documents before this one; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    order = np.array([i for r in spark.read.parquet(f"{path}/vocabulary").collect() for i in r.ids], "<u4")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = blocks.groupBy("part").agg(F.sum("n").alias("total"))
    bases = files.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    placed = blocks.join(F.broadcast(bases), "part")  # one row per written file
    placed = placed.select((F.col("base") + F.col("offset")).alias("at"), "n", "keys", "counts", "control", "data")

    def documents(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                at, n, keys, counts, control, data = (c[row] for c in batch.columns)
                ids = order[decode_ranks(control.as_py(), data.as_py(), n.as_py())]
                counts = np.array(counts.as_py(), np.int64)
                yield {"key": keys.values, "start": at.as_py() + np.cumsum(counts) - counts, "n_tokens": counts, "ids": blobs(ids, counts)}

    schema = f"key {blocks.schema['keys'].dataType.elementType.simpleString()}, start long, n_tokens long, ids binary"
    return map_batches(placed, documents, schema).withColumnRenamed("key", key)
