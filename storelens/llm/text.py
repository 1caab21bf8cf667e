"""Words and tokens of whole texts, taken batch by batch inside Spark tasks.

The helpers work on Arrow string arrays: a batch's words are looked up once
per distinct word, and everything that follows is numpy on integer codes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storelens.session import fresh_dir

BATCH_BYTES = 4 << 20


class Words(NamedTuple):
    """The white-space separated words of a batch of texts."""

    codes: np.ndarray
    """One index into ``forms`` per word, text after text."""
    counts: np.ndarray
    """Words of each text."""
    forms: list[str]
    """The distinct words."""

    @property
    def ends(self) -> np.ndarray:
        return np.cumsum(self.counts)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(texts: pa.Array) -> Words:
    """Words are runs of anything but space, tab, line feed, vertical tab, form feed and return; NULL has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = lists.flatten().dictionary_encode()
    codes = flat.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    forms = flat.dictionary.to_numpy(zero_copy_only=False).tolist()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    if "" in forms:  # what surrounds leading and trailing white space
        real = codes != forms.index("")
        offsets = np.concatenate([[0], np.cumsum(real)])[offsets]
        codes = codes[real]
    return Words(codes, np.diff(offsets), forms)


_PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))


def plain_terms(texts: pa.Array) -> pa.Array:
    """The texts with A-Z lowered and a space for every ASCII character but letters and digits; NULL becomes ''."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    body = memoryview(data or b"")[ends[0] : ends[-1]].tobytes().translate(_PLAIN)
    return pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer((ends - ends[0]).tobytes()), pa.py_buffer(body)])


def slices(batches: Iterator[pa.RecordBatch], column: int, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts take about ``most`` bytes; a longer text is a batch of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def map_batches(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str | StructType) -> DataFrame:
    """``mapInArrow`` for functions that yield columns by name."""
    out = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    names = out.fieldNames()

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(out)
        for columns in fn(batches):
            yield pa.RecordBatch.from_arrays([_array(columns[n], arrow.field(n).type) for n in names], names=names)
        pa.default_memory_pool().release_unused()  # the worker waits for its next task

    return df.mapInArrow(run, out)


def append(df: DataFrame, on: list[str], fn: Callable[..., list], fields: dict[str, str], column: str) -> DataFrame:
    """``df`` with a struct ``column`` of ``fields``, which ``fn`` works out from the columns ``on``.

    Rows stay as they are.  A column already named ``column`` is replaced.
    Batches are cut by the size of the first column of ``on``.
    """
    kept = [c for c in df.columns if c != column]
    places = [kept.index(c) for c in on]
    names = [f"c{k}" for k in range(len(kept))]
    schema = StructType()
    for name, field in zip(names, df.select(kept).schema.fields):
        schema = schema.add(name, field.dataType)
    for name, kind in fields.items():
        schema = schema.add(StructType.fromDDL(f"{name} {kind}")[0])

    def run(batches):
        for batch in slices(batches, places[0]):
            found = fn(*(batch.column(k) for k in places))
            yield dict(zip(names, batch.columns)) | dict(zip(fields, found))

    done = map_batches(df.select(kept).toDF(*names), run, schema)
    return done.select(*[F.col(n).alias(c) for n, c in zip(names, kept)], F.struct(*fields).alias(column))


def _array(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, type=kind)


def blobs(data: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A flat array cut into one binary value per row, without a Python loop; at most 2 GB."""
    ends = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]) * data.itemsize
    buffers = [None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(np.ascontiguousarray(data).tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each pair, one after another."""
    counts = np.asarray(counts, np.int64)
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(np.asarray(starts, np.int64) - (ends - counts), counts)


def split_by_keys(docs: DataFrame, key: str, found: DataFrame, bits: int = 26) -> tuple[DataFrame, DataFrame]:
    """(rows that may have a key in ``found``, rows that surely have none), without moving ``docs``.

    Keys are told apart by a hash of ``bits`` bits.  What is broadcast is a map
    of those in use, 64 to a row, so it stays below 2**20 small rows at any size.
    The first part holds all matches and, of the other rows, about the share of
    hashes in use: under 1 % for half a million keys, a seventh for ten million.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << bits))
    place = lambda c: F.shiftright(slot(c), 6)
    bit = lambda c: F.call_function("shiftleft", F.lit(1).cast("long"), slot(c).bitwiseAND(63).cast("int"))
    used = F.broadcast(found.groupBy(place(key).alias("place")).agg(F.bit_or(bit(key)).alias("bits")))
    same = (place(docs[key]) == used["place"]) & (used["bits"].bitwiseAND(bit(docs[key])) != 0)
    return tuple(docs.join(used, same, how) for how in ("left_semi", "left_anti"))


def highest(df: DataFrame, column: str, most: int, tie: str | None = None) -> DataFrame:
    """Rows with the highest values of ``column`` (at least 1), ``most`` at most, without sorting or gathering them.

    Rows are counted by the size of their value, in steps of 3 %; the lowest
    step that still fits ends the selection, so rows of one value stay together.
    With ``tie``, the next step is taken in part, by a hash of that column.
    """
    step = F.floor(F.log(F.col(column).cast("double")) * 32)
    if tie:
        step = step * 64 + F.pmod(F.xxhash64(tie), F.lit(64))
    total, lowest = 0, None
    for r in df.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        total += r["count"]
        if total > most or r.step is None:
            break
        lowest = r.step
    return df.filter(step >= lowest) if lowest is not None else df.limit(0)


def stored(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's shared folder and read it back.

    Later steps then read the same rows, however often they run and whichever
    executors are lost.  The folder stays until its owner clears the shared folder.
    ``options`` are those of the Parquet writer.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
