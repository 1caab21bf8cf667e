"""Passages that occur more than once in a corpus, found by fixed blocks and cut out.

A window of ``length`` words always covers a whole block of ``(length + 1) // 2``
words that starts at a multiple of that size.  So only those blocks, which
don't overlap, are reference points: every rolling window of a block's size is
looked up among them, and where it matches one elsewhere, the hit is extended to
the ``length``-word windows around it, which count as repeated only if their
whole word sequence occurs again.

Lookups travel packed: a task sends four bytes of hash and two of position for
each window, and a hash that it meets several times only once, so that a
passage in a third of all documents stays a small group.
"""

from __future__ import annotations

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.text import Words, append, blobs, map_batches, ranges, slices, split_by_keys, split_words, stored

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
PLACES, ROW = "repeated places", "row with repeats"  # names that no table has
GROUP_BYTES = 128 << 20


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash) of every ``size`` words in a row within one text."""
    from xxhash import xxh64_intdigest

    n = len(words.codes)
    starts = ranges(words.ends - words.counts, np.maximum(words.counts - size + 1, 0))
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    forms = np.fromiter((xxh64_intdigest(w) for w in words.forms), np.uint64, len(words.forms))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(forms[words.codes] * _powers(_BASE, n))])
    found = (sums[starts + size] - sums[starts]) * _powers(_INVERSE, n)[starts]
    found = (found ^ found >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return starts, found ^ found >> np.uint64(32)


def _again(hashes: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, first of each run, whether an anchor is in it) of equal hashes."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    return order, first, np.logical_or.reduceat(anchor[order], first)


def _packed(source: int, keys, words: Words, starts: np.ndarray, bucket: np.ndarray, hashes: np.ndarray, anchor: np.ndarray, known: bool, width: int):
    """One row per bucket: its documents, and each window's hash and distance from the one before."""
    order = np.argsort(bucket, kind="stable")
    bucket, starts, hashes, anchor = bucket[order], starts[order], hashes[order], anchor[order]
    owner = np.searchsorted(words.ends, starts, side="right")
    place = starts - (words.ends - words.counts)[owner]
    edges = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]]))
    rows = {"bucket": bucket[edges[:-1]], "source": [source] * (len(edges) - 1), "known": [known] * (len(edges) - 1), "keys": [], "counts": [], "gaps": [], "hashes": [], "anchors": []}
    for a, b in zip(edges, edges[1:]):
        docs, first, counts = np.unique(owner[a:b], return_index=True, return_counts=True)
        gaps = np.diff(place[a:b], prepend=0)
        gaps[first] = place[a:b][first]
        rows["keys"].append([keys[d] for d in docs])
        rows["counts"].append(counts.astype("<u4").tobytes())
        rows["gaps"].append(gaps.astype("<u2" if gaps.max() < 1 << 16 else "<u4").tobytes())
        rows["hashes"].append(b"" if known else hashes[a:b].astype(f"<u{width}").tobytes())
        rows["anchors"].append(b"" if known else np.packbits(anchor[a:b]).tobytes())
    return rows


def _places(counts: bytes, gaps: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(windows per document, their places) of a packed row."""
    counts = np.frombuffer(counts, "<u4").astype(np.int64)
    gaps = np.frombuffer(gaps, f"<u{len(gaps) // counts.sum()}").astype(np.int64)
    total = np.cumsum(gaps)
    first = np.cumsum(counts) - counts
    return counts, total - np.repeat(total[first] - gaps[first], counts)


def _hits(source: int, keys: list, counts: np.ndarray, places: np.ndarray, hit: np.ndarray) -> dict:
    owners = np.repeat(np.arange(len(counts)), counts)[hit]
    each = np.bincount(owners, minlength=len(counts))
    full = np.flatnonzero(each)
    return {"source": [source], "keys": [[keys[k] for k in full]], "counts": [each[full].astype("<u4").tobytes()], "places": [places[hit].astype("<u4").tobytes()]}


def _by_document(batches):
    """Join the hits of each source batch, which come from many buckets, to one row per document."""

    def joined(found: dict):
        if found:
            yield {"key": list(found), "places": [b"".join(parts) for parts in found.values()]}

    source, found = None, {}
    for batch in batches:
        for own, keys, counts, places in zip(*(c.to_pylist() for c in batch.columns)):
            if own != source:
                yield from joined(found)
                source, found = own, {}
            ends = (4 * np.cumsum(np.frombuffer(counts, "<u4"), dtype=np.int64)).tolist()
            for key, a, b in zip(keys, [0, *ends], ends):
                found.setdefault(key, []).append(places[a:b])
    yield from joined(found)


def _one_each(hits: DataFrame) -> DataFrame:
    """Equal rows of the table have equal places, found once for each."""
    return hits.groupBy("key").agg(F.max("places").alias("places"))


def _matched(docs: DataFrame, size: int, anchors_only: bool, buckets: int, around: int = 0) -> DataFrame:
    """(key, places): starts of ``size``-word windows that occur again, one row per document with any.

    With ``anchors_only``, one of the equal windows must start at a multiple of
    ``size``.  With ``around``, ``docs`` has places too, and only
    windows that cover ``around`` words from one of them are looked at.
    """
    width = 4 if anchors_only else 8

    def probes(batches):
        part = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, 1)):
            words = split_words(batch.column(1))
            starts, hashes = window_hashes(words, size)
            begin = words.ends - words.counts
            if around:
                near = np.zeros(len(words.codes) + 1, np.int64)
                for row, places in enumerate(batch.column(2).to_pylist()):
                    at = np.frombuffer(places, "<u4").astype(np.int64) + begin[row]
                    np.add.at(near, np.maximum(at - (size - around), begin[row]), 1)
                    np.subtract.at(near, at + 1, 1)
                chosen = np.cumsum(near)[starts] > 0
                starts, hashes = starts[chosen], hashes[chosen]
            if not len(starts):
                continue
            keys = batch.column(0).to_pylist()
            place = starts - np.repeat(begin, np.maximum(words.counts - size + 1, 0)) if not around else starts
            anchor = place % size == 0 if anchors_only else np.ones(len(starts), bool)
            order, first, anchored = _again(hashes, anchor)
            runs = np.diff(np.append(first, len(order)))
            lead = np.sort(order[first])
            anchor[order[first]] = anchored
            bucket = ((hashes >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64)
            yield _packed(part + number, keys, words, starts[lead], bucket[lead], hashes[lead], anchor[lead], False, width)
            if len(several := np.sort(order[np.repeat(runs > 1, runs)])):
                yield _packed(part + number, keys, words, starts[several], bucket[several[:1]].repeat(len(several)), hashes, anchor, True, width)

    def lookups(batches):
        bucket, rows = None, []
        for batch in batches:
            for row in range(batch.num_rows):
                own, source, known, keys, counts, gaps, hashes, anchors = (c[row].as_py() for c in batch.columns)
                if own != bucket:
                    yield from compared(rows)
                    bucket, rows = own, []
                if known:
                    counts, places = _places(counts, gaps)
                    yield _hits(source, keys, counts, places, np.ones(len(places), bool))
                else:
                    rows.append((keys, counts, gaps, hashes, anchors, source))
        yield from compared(rows)

    def compared(rows):
        if not rows:
            return
        hashes = np.frombuffer(b"".join(r[3] for r in rows), f"<u{width}")
        sizes = [len(r[3]) // width for r in rows]
        anchor = np.concatenate([np.unpackbits(np.frombuffer(r[4], np.uint8), count=n) for r, n in zip(rows, sizes)]).astype(bool)
        order, first, anchored = _again(hashes, anchor)
        runs = np.diff(np.append(first, len(order)))
        hit = np.zeros(len(hashes), bool)
        hit[order] = np.repeat((runs > 1) & anchored, runs)
        at = 0
        for (keys, counts, gaps, _, _, source), n in zip(rows, sizes):
            if hit[at : at + n].any():
                yield _hits(source, keys, *_places(counts, gaps), hit[at : at + n])
            at += n

    packed = map_batches(docs, probes, "bucket long, source long, known boolean, keys array<binary>, counts binary, gaps binary, hashes binary, anchors binary")
    dealt = packed.repartition(buckets, "bucket").sortWithinPartitions("bucket")
    hits = map_batches(dealt, lookups, "source long, keys array<binary>, counts binary, places binary")
    return map_batches(hits.repartition("source").sortWithinPartitions("source"), _by_document, "key binary, places binary")


def _groups(docs: DataFrame, text: str) -> int:
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // GROUP_BYTES))


def cut_repeats(docs: DataFrame, length: int = 35, buckets: int | None = None, key: str = "doc_id", text: str = "text", column: str = "cut") -> DataFrame:
    """``docs`` without the words that a repeated window covers.

    The struct ``column`` has ``text``, what is left, ``n_words``, the words
    there were, and ``n_removed``.  A column already named so is replaced.

    A window is ``length`` words in a row of one document; it is repeated if the
    same words also start anywhere else, in the same document or another.  All
    occurrences go, the first too.  Words are runs of anything but ASCII white
    space, compared as they are.  Texts that lose words are joined by single
    spaces; the others stay as they are, NULL too.  A repeated row is a copy like
    any other, and texts under the same key, or none, are told apart.

    ``buckets`` is the number of lookup groups.  A task holds one of them, six
    bytes for each of its share of words, so unless given it grows with the
    texts: one for each 128 MB, but no fewer than the session's shuffle partitions.
    """
    buckets = buckets or _groups(docs, text)
    block = (length + 1) // 2
    own = F.unhex(F.md5(F.concat_ws(" ", F.coalesce(F.col(key).cast("string"), F.lit("")), F.coalesce(text, F.lit("")))))
    docs = docs.drop(column).withColumn(ROW, own)
    texts_of = [F.col(ROW).alias("key"), F.col(text).alias("text")]
    hits = stored(_matched(docs.select(texts_of), block, True, buckets), "block-hits")
    touched, others = split_by_keys(docs, ROW, hits.withColumnRenamed("key", ROW))
    repeated = _matched(touched.select(texts_of).join(_one_each(hits), "key"), length, False, buckets, around=block)

    def cut(texts, places):
        left, n_words, n_removed = [], [], []
        for t, own in zip(texts.to_pylist(), places.to_pylist()):
            words = t.encode().split() if t else []
            edge = np.zeros(len(words) + 1, np.int64)
            at = np.unique(np.frombuffer(own or b"", "<u4")).astype(np.int64)
            edge[at] += 1
            edge[at + length] -= 1
            gone = np.cumsum(edge[:-1]) > 0
            removed = int(gone.sum())
            left.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g]).decode() if removed else t)
            n_words.append(len(words))
            n_removed.append(removed)
        return [left, n_words, n_removed]

    places = _one_each(repeated).toDF(ROW, PLACES)
    whole = touched.join(places, ROW, "left").unionByName(others, allowMissingColumns=True).drop(ROW)
    return append(whole, [text, PLACES], cut, {"text": "string", "n_words": "long", "n_removed": "long"}, column).drop(PLACES)
