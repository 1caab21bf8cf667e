"""Nearest neighbours of vectors by an inverted-file index.

Centroids, fitted to a bounded sample, divide all vectors into lists.  Each
vector is compared with the lists whose centroids are nearest to it, by matrix
products inside Spark tasks.  Equal vectors are searched once, however many
there are.  Neighbouring lists lie together in a few blocks, and a vector is
sent once to each block that it needs, not to each list.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import fresh_dir

LIST_SIZE = 400
"""Vectors per list that the number of centroids aims at."""
_BLOCK = 200_000
"""Most vectors of 64 elements that a task holds; of longer ones it holds fewer."""
_SIDES = 6
"""Blocks of members, and parts of the questions to each, for vectors that fit in so many blocks."""


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector) of rows whose vector has a direction: finite elements only, and not all of them zero."""
    single = vectors.schema[vector].dataType.simpleString() == "array<float>"
    x = F.col(vector).cast("array<float>" if single else "array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.select(F.col(key).alias("id"), x.alias("vector")).filter(finite & F.exists("vector", lambda v: v != 0))


def fit_centroids(sample: np.ndarray, n: int, rounds: int = 8) -> np.ndarray:
    """``n`` directions, at most one per row of ``sample`` (unit vectors), that the rows gather around."""
    centroids = sample[:: max(len(sample) // n, 1)][:n].copy()
    for _ in range(rounds):
        nearest = (sample @ centroids.T).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        used, starts = np.unique(nearest[order], return_index=True)
        centroids[used] = np.add.reduceat(sample[order], starts)
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    return centroids


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _by_length(batch: pa.RecordBatch, column: int, centroids: dict[int, np.ndarray] | None = None) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Rows with vectors of one length; with ``centroids``, few enough at a time to compare with all of them."""
    lengths = np.diff(batch.column(column).offsets.to_numpy())
    for n in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == n)
        step = max(2_000_000 // len(centroids[n]), 1) if centroids else len(rows)
        for a in range(0, len(rows), step):
            yield n, batch.take(pa.array(rows[a : a + step]))


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lists_to_search(members: DataFrame, centroids: dict[int, np.ndarray], k: int, recall: float, tests: int = 400) -> dict[int, int]:
    """How many of the nearest lists hold the share ``recall`` of all neighbours, by length of the vectors.

    Measured on about ``tests`` vectors, which are compared with all others.
    """
    share = tests / max(members.count(), 1)
    picked = members.filter(F.pmod("same", F.lit(1 << 20)) <= int(min(share, 1) * (1 << 20))).select("vector").orderBy("vector").toArrow()
    asked = {n: _matrix(part.column(0)) for batch in picked.combine_chunks().to_batches() for n, part in _by_length(batch, 0)}

    def near(batches):
        for whole in batches:
            for n, batch in _by_length(whole, 0):
                if n in asked:
                    alike = asked[n] @ _matrix(batch.column(0)).T
                    top = np.argsort(-alike, axis=1)[:, : k + 1]
                    question = np.repeat(np.arange(len(top)), top.shape[1])
                    values = [np.full(top.size, n), question, -alike[question, top.ravel()], batch.column(1).to_numpy()[top.ravel()]]
                    yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], names=["length", "question", "far", "list"])

    place = F.row_number().over(Window.partitionBy("length", "question").orderBy("far"))
    found = members.select("vector", F.col("list").cast("long")).mapInArrow(near, "length long, question long, far double, list long").withColumn("place", place)
    ranks: dict[int, list] = {n: [0] for n in centroids}
    orders = {n: np.argsort(np.argsort(-(x @ centroids[n].T), axis=1), axis=1) for n, x in asked.items()}
    for r in found.filter(F.col("place").between(2, k + 1)).collect():  # the first is the vector itself
        ranks[r.length].append(orders[r.length][r.question, r.list])
    return {n: 1 + int(np.quantile(x, recall, method="higher")) for n, x in ranks.items()}


class Layout(NamedTuple):
    """How the lists of vectors of one length lie in blocks of members."""

    size: int
    """of a block"""
    starts: np.ndarray
    """place of each list's first member among all"""
    holds: np.ndarray
    """lists x blocks: 1 where a block holds members of a list"""
    parts: int
    """of the questions to each block"""

    @property
    def blocks(self) -> int:
        return self.holds.shape[1]


def block_layout(centroids: np.ndarray, sizes: np.ndarray, most: int) -> Layout:
    """Neighbouring lists side by side, cut into blocks of equal size, of ``most`` members at most.

    Their number is the same for most inputs, so what is sent grows as the
    vectors do; only beyond ``_SIDES`` full blocks are there more of them."""
    total = max(int(sizes.sum()), 1)
    sides = min(_SIDES, -(-total // (5 * LIST_SIZE)))
    blocks = max(sides, -(-total // max(most, 1)))
    size = -(-total // blocks)
    groups = fit_centroids(centroids, min(blocks, len(centroids)))
    order = np.argsort((centroids @ groups.T).argmax(axis=1), kind="stable")
    starts = np.zeros(len(sizes), np.int64)
    starts[order] = np.cumsum(sizes[order]) - sizes[order]
    edges = np.arange(blocks) * size
    holds = (starts[:, None] < edges + size) & (starts[:, None] + sizes[:, None] > edges)
    return Layout(size, starts, holds.astype(np.float32), sides)


class _Block(NamedTuple):
    """The members that a task compares with."""

    matrix: np.ndarray
    ids: pa.Array
    lists: np.ndarray


def nearest_rows(questions: np.ndarray, matrix: np.ndarray, most: int, step: int = 8192) -> np.ndarray:
    """Places of the ``most`` rows of ``matrix`` that are most similar to each question, or of all rows if they are fewer."""
    most = min(most, len(matrix))
    step = max(step, most)
    first = questions @ matrix[:step].T
    top = np.argpartition(-first, most - 1, axis=1)[:, :most]
    best = np.take_along_axis(first, top, axis=1)
    for a in range(step, len(matrix), step):
        alike = questions @ matrix[a : a + step].T
        row, place = np.nonzero(alike > best.min(axis=1, keepdims=True))
        rows = np.concatenate([np.repeat(np.arange(len(best)), most), row])
        scores, places = np.concatenate([best.ravel(), alike[row, place]]), np.concatenate([top.ravel(), a + place])
        order = np.lexsort((-scores, rows))
        counts = np.bincount(rows, minlength=len(best))
        kept = order[(np.cumsum(counts) - counts)[:, None] + np.arange(most)]
        best, top = scores[kept], places[kept]
    return top


def nearest_vectors(vectors: DataFrame, k: int = 10, recall: float = 0.95, sample: int = 20_000, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, position, neighbour_id, similarity): the ``k`` vectors with the highest cosine for every vector.

    The similarity is exact; of the true neighbours about the share ``recall`` is
    found: each vector is compared with as many lists as that takes by a test
    against all vectors.  More lists are taken when those hold fewer than ``k``
    others, so a vector has fewer neighbours only if fewer exist.  Vectors of different length are never neighbours; NULL and
    empty vectors, those with a missing or infinite element and zero vectors take no part.

    Centroids are fitted to about ``sample`` vectors; all vectors are indexed.
    """
    kind = vectors.schema[key].dataType.simpleString()
    rows = _stored(usable_vectors(vectors, key, vector).withColumn("same", F.xxhash64("vector")), "vectors")
    of = rows.schema["vector"].dataType.simpleString()
    # The first k + 1 ids of equal vectors are all that anyone can have as neighbours.
    place = F.row_number().over(Window.partitionBy("same").orderBy("id"))
    firsts = rows.withColumn("place", place).filter(F.col("place") <= k + 1).groupBy("same")
    distinct = _stored(firsts.agg(F.first("vector").alias("vector"), F.array_sort(F.collect_list("id")).alias("ids")), "distinct-vectors")

    centroids = {}
    for r in distinct.groupBy(F.size("vector").alias("length")).count().collect():
        some = distinct.filter((F.size("vector") == r.length) & (F.pmod("same", F.lit(1 << 20)) <= int(min(sample / r["count"], 1) * (1 << 20))))
        column = some.select("vector").orderBy("vector").toArrow().column(0).combine_chunks()
        if len(column):
            centroids[r.length] = fit_centroids(_matrix(column), max(1, min(r["count"] // LIST_SIZE, len(column) // 4)))
        else:
            centroids[r.length] = np.eye(1, r.length)

    def homes(batches):
        for whole in batches:
            for n, batch in _by_length(whole, 1, centroids):
                home = (_matrix(batch.column(1)) @ centroids[n].T).argmax(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(home), n, np.int32)), pa.array(home.astype(np.int32))], names=["same", "vector", "ids", "length", "list"])

    schema = f"same long, vector {of}, ids array<{kind}>, length int, list int"
    members = _stored(distinct.mapInArrow(homes, schema), "vector-lists")
    sizes = {n: np.zeros(len(c), np.int64) for n, c in centroids.items()}
    held = {n: np.zeros(len(c), np.int64) for n, c in centroids.items()}
    for r in members.groupBy("length", "list").agg(F.count("*").alias("n"), F.sum(F.size("ids")).alias("ids")).collect():
        sizes[r.length][r.list], held[r.length][r.list] = r.n, r.ids
    probes = lists_to_search(members, centroids, k, recall)
    layout = {n: block_layout(centroids[n], sizes[n], _BLOCK * 64 // n) for n in centroids}
    tasks = dict(zip(layout, np.cumsum([0, *[x.blocks * x.parts for x in layout.values()]]).tolist()))

    def dealt(batches):
        """Each vector as a member of its block (asks: false), for every part of the questions, and as a question to the blocks of all lists near it."""
        for whole in batches:
            for n, batch in _by_length(whole, 1, centroids):
                at, same, home = layout[n], batch.column(0).to_numpy(), batch.column(4).to_numpy()
                near = _matrix(batch.column(1)) @ centroids[n].T
                order = np.argsort(-near, axis=1, kind="stable")
                before = np.cumsum(held[n][order], axis=1) - held[n][order]
                last = np.maximum(probes[n], (before <= k).sum(axis=1)).clip(max=order.shape[1]) - 1
                reach = near[np.arange(len(near)), order[np.arange(len(near)), last]] - 1e-9
                row, to = np.nonzero((near >= reach[:, None]).astype(np.float32) @ at.holds)
                own = (at.starts[home] + same % np.maximum(sizes[n][home], 1)) // at.size
                part = same // (1 << 20) % at.parts
                every = np.arange(len(home)).repeat(at.parts)
                for asks, r, task in ((False, every, own[every] * at.parts + np.tile(np.arange(at.parts), len(home))), (True, row, to * at.parts + part[row])):
                    for a in range(0, len(r), 10_000):
                        rows = pa.array(r[a : a + 10_000])
                        ids = pa.nulls(len(rows), batch.column(2).type) if asks else batch.column(2).take(rows)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(rows), batch.column(1).take(rows), ids, batch.column(3).take(rows), batch.column(4).take(rows)]
                            + [pa.array((tasks[n] + task[a : a + 10_000]).astype(np.int32)), pa.array(np.full(len(rows), asks)), pa.array(reach[r[a : a + 10_000]])],
                            names=["same", "vector", "ids", "length", "list", "task", "asks", "reach"],
                        )

    def compared(batches):
        at, known, block = None, [], None
        for whole in batches:
            place = np.stack([whole.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in (5, 6)], axis=1)
            edges = [0, *(np.flatnonzero((place[1:] != place[:-1]).any(axis=1)) + 1).tolist(), len(place)]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                batch, (task, asks) = whole.slice(a, b - a), place[a].tolist()
                if task != at:
                    at, known, block = task, [], None
                if not asks:
                    known.append((_matrix(batch.column(1)), batch.column(2), batch.column(4).to_numpy()))
                elif known:
                    block = block or _Block(np.concatenate([m for m, _, _ in known]), pa.concat_arrays([i for _, i, _ in known]), np.concatenate([x for _, _, x in known]))
                    for c in range(0, len(batch), 500):
                        yield _best(batch.slice(c, 500), block, centroids[batch.column(3)[0].as_py()], k)

    asked = members.mapInArrow(dealt, f"same long, vector {of}, ids array<{kind}>, length int, list int, task int, asks boolean, reach double")
    asked = asked.repartitionById(max(sum(x.blocks * x.parts for x in layout.values()), 1), "task").sortWithinPartitions("task", "asks", "list")
    found = asked.mapInArrow(compared, f"same long, near array<struct<far: double, id: {kind}>>")
    best = found.groupBy("same").agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k + 1).alias("near"))
    return (
        rows.select("id", "same")
        .join(_stored(best, "neighbours"), "same")
        .select("id", F.posexplode(F.slice(F.filter("near", lambda x: x["id"] != F.col("id")), 1, k)).alias("position", "near"))
        .select(F.col("id").alias(key), (F.col("position") + 1).alias("position"), F.col("near.id").alias("neighbour_id"), (-F.col("near.far")).alias("similarity"))
    )


def _best(asked: pa.RecordBatch, block: _Block, centroids: np.ndarray, k: int) -> pa.RecordBatch:
    """The k + 1 nearest ids in the block for each question, its own among them where it is a member.

    The questions are compared with all lists that any of them needs."""
    questions, own = _matrix(asked.column(1)), np.unique(block.lists)
    wanted = np.zeros(len(centroids), bool)
    wanted[own] = (questions @ centroids[own].T >= asked.column(7).to_numpy()[:, None] - 1e-9).any(axis=0)
    places = np.flatnonzero(wanted[block.lists])
    top = places[nearest_rows(questions.astype(np.float32), block.matrix[places].astype(np.float32), k + 5)] if len(places) else np.zeros((len(questions), 0), np.int64)
    alike = np.einsum("qd,qtd->qt", questions, block.matrix[top])
    ids, near = block.ids.take(pa.array(top.ravel())).to_pylist(), []
    for row, scores in enumerate(alike.tolist()):
        found = sorted((-min(s, 1.0), i) for s, same in zip(scores, ids[row * len(scores) : (row + 1) * len(scores)]) for i in same)
        near.append([{"far": s, "id": i} for s, i in found[: k + 1]])
    return pa.RecordBatch.from_arrays([asked.column(0), pa.array(near)], names=["same", "near"])
