"""Near-duplicate documents by SimHash: fingerprints that differ in a few bits belong together.

Counting the set bits of each 2-bit segment maps a fingerprint to a point with
32 coordinates, and the Manhattan distance of two points is never more than
the number of bits in which the fingerprints differ.  Points within distance d
differ in at most d coordinates, so when the coordinates are dealt to ``d + m``
blocks, some ``m`` blocks agree throughout.  Each choice of ``m`` blocks is a
grid whose cells hold all candidates; within a cell, candidates are compared by
bit count, then exactly.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.components import components
from storelens.llm.text import map_batches, slices, stored

SEED = 42
_LOW_BITS = 0x5555555555555555


def _hashes(data: bytes | None, size: int, digest) -> list[int]:
    words = data.lower().split() if data else []  # on bytes: A-Z and ASCII white space
    line = b" ".join(words)
    if len(words) <= size:
        return [digest(line, SEED)] if words else []
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends)]
    return [digest(line[a:b], SEED) for a, b in zip(starts, ends[size - 1 :])]


def fingerprints(docs: DataFrame, size: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint): 64 bits as a signed long, each set where over half of the shingles' hashes have it set.

    Shingles are ``size`` words in a row, A-Z lowered, each occurrence counted;
    a text of fewer words is one shingle, one without words gets 0, as NULL does.
    """

    def run(batches):
        from xxhash import xxh64_intdigest

        for batch in slices(batches, 1, 4 << 20):
            each = [_hashes(t, size, xxh64_intdigest) for t in batch.column(1).cast("binary").to_pylist()]
            counts = np.array([len(x) for x in each])
            found = np.zeros(len(each), np.uint64)
            if counts.any():
                flat = np.concatenate([np.array(x, np.uint64) for x in each if x])
                bits = np.unpackbits(flat.view(np.uint8).reshape(-1, 8), axis=1)
                full = np.flatnonzero(counts)
                starts = (np.cumsum(counts) - counts)[full]
                sums = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
                found[full] = np.packbits(2 * sums > counts[full, None], axis=1).view(np.uint64).ravel()
            yield {"key": batch.column(0), "fingerprint": found.view(np.int64)}

    kind = docs.schema[key].dataType.simpleString()
    return map_batches(docs.select(key, text), run, f"key {kind}, fingerprint long").withColumnRenamed("key", key)


def segment_counts(values: np.ndarray) -> np.ndarray:
    """The number of set bits in each 2-bit segment, packed in place."""
    values = values.view(np.uint64)
    return (values & np.uint64(_LOW_BITS)) + (values >> np.uint64(1) & np.uint64(_LOW_BITS))


def _mixed(x: np.ndarray, salt: int) -> np.ndarray:
    x = (x ^ np.uint64(salt * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(29)


def grid_masks(distance: int, blocks: int) -> list[int]:
    """For each choice of ``blocks - distance`` blocks, the bits of their segments."""
    edges = [round(32 * k / blocks) for k in range(blocks + 1)]
    block = [sum(3 << 2 * s for s in range(a, b)) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(block, blocks - distance)]


def _linked(values: np.ndarray, names: np.ndarray, distance: int) -> list[tuple]:
    """Links that join the members of a cell exactly as all links within ``distance`` would.

    Grows one group at a time: each member takes what is near it out of the
    rest, so a dense group of n is done in far fewer than n * n comparisons.
    """
    links = []
    ones = np.bitwise_count(values).astype(np.int16)
    rest = np.arange(len(values))
    while len(rest) > 1:
        group, rest = [rest[0]], rest[1:]
        while group and len(rest):
            at = group.pop()
            near = np.abs(ones[rest] - ones[at]) <= distance
            near[near] = np.bitwise_count(values[rest[near]] ^ values[at]) <= distance
            links += [(names[at], names[k]) for k in rest[near]]
            group += rest[near].tolist()
            rest = rest[~near]
    return links


def near_copies(docs: DataFrame, size: int = 3, distance: int = 3, blocks: int = 7, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint, component_id) per document: the smallest key reachable over links of at most ``distance`` bits.

    Documents with equal fingerprints count once in the search, however many
    there are.  More ``blocks`` make smaller cells and more copies of each
    fingerprint: for d blocks more than ``distance``, cells shrink by about
    ``2 ** (45 * d / blocks)``.  NULL and empty texts share fingerprint 0 and
    are linked like any other.  Keys must not repeat or be NULL.

    Fingerprints that a thousandth of all documents or more have, a thousand at
    most, are broadcast, so their documents stay where they are.
    """
    kind = docs.schema[key].dataType.simpleString()
    marked = stored(fingerprints(docs, size, key, text).withColumnRenamed(key, "key"), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("key").alias("name"), F.count("*").alias("copies"))
    masks = grid_masks(distance, blocks)

    def cells(batches):
        for batch in batches:
            point = segment_counts(batch.column(0).to_numpy())
            for k, mask in enumerate(masks):
                yield {"cell": _mixed(point & np.uint64(mask), k + 1).view(np.int64), "fingerprint": batch.column(0), "name": batch.column(1)}

    def links(batches):
        cell = np.zeros(0, np.int64)
        values, names = np.zeros(0, np.uint64), np.zeros(0, object)
        for batch in batches:
            cell = np.concatenate([cell, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy().view(np.uint64)])
            names = np.concatenate([names, np.array(batch.column(2).to_pylist(), object)])
            last = np.searchsorted(cell, cell[-1]) if len(cell) else 0  # its cell may go on in the next batch
            yield _links_of(cell[:last], values[:last], names[:last], distance)
            cell, values, names = cell[last:], values[last:], names[last:]
        yield _links_of(cell, values, names, distance)

    dealt = map_batches(distinct.select("fingerprint", "name"), cells, f"cell long, fingerprint long, name {kind}").repartition("cell").sortWithinPartitions("cell")
    found = components(map_batches(dealt, links, f"a {kind}, b {kind}"))
    named = distinct.join(found.withColumnRenamed("node", "name"), "name", "left")
    named = stored(named.select("fingerprint", "copies", F.coalesce("component", "name").alias("component_id")), "components")
    often = 1000 * F.col("copies") >= marked.count()
    common = F.broadcast(named.filter(often))
    rest = marked.join(common, "fingerprint", "left_anti").join(named.filter(~often), "fingerprint")
    return marked.join(common, "fingerprint").unionByName(rest).select(F.col("key").alias(key), "fingerprint", "component_id")


def _links_of(cell: np.ndarray, values: np.ndarray, names: np.ndarray, distance: int) -> dict:
    edges = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]])) if len(cell) else np.zeros(1, int)
    found = []
    for k in np.flatnonzero(np.diff(edges) > 1):
        found += _linked(values[edges[k] : edges[k + 1]], names[edges[k] : edges[k + 1]], distance)
    return {"a": [a for a, _ in found], "b": [b for _, b in found]}
