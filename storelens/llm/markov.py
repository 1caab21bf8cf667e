"""A hidden Markov language model of a corpus, and the exact probability it gives each text.

The model's symbols are all words of the training texts, the end of a text, and
one place for any word it has never seen.  Tasks hold how the states emit the
most used words; for all others a table does, whose rows are joined to the
places where the words stand.

The states start from the pairs of neighbouring words in all training texts;
after that, each round of Baum-Welch counts over every training document,
partition by partition.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.text import blobs, highest, map_batches, ranges, slices, split_words, stored

END = ""  # no word is empty


class Model(NamedTuple):
    start: np.ndarray
    moves: np.ndarray
    """states x states"""
    emits: np.ndarray
    """symbols x states"""


class _Forward(NamedTuple):
    """The scaled forward recursion over sequences side by side, longest first."""

    order: np.ndarray
    """the number of each sequence"""
    active: np.ndarray
    """sequences that have a first symbol, a second one and so on"""
    places: np.ndarray
    """place of each symbol's sequence in ``order``; all first symbols come first, then all second ones"""
    used: np.ndarray
    """the symbols"""
    seen: np.ndarray
    """their emissions by state"""
    weights: np.ndarray
    """probability of each state, given the symbols so far"""
    scales: np.ndarray
    """probability of each symbol, given those before it"""


def _forward(model: Model, symbols: np.ndarray, counts: np.ndarray) -> _Forward:
    order = np.argsort(-counts, kind="stable")
    starts, lengths = (np.cumsum(counts) - counts)[order], counts[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0))
    places = ranges(np.zeros(len(active)), active)
    used = symbols[starts[places] + np.repeat(np.arange(len(active)), active)]
    seen = model.emits[used]
    weights, scales = np.empty_like(seen), np.empty((len(used), 1), seen.dtype)
    ones, ahead, begin = np.ones((len(model.start), 1), seen.dtype), model.start, 0
    for n in active.tolist():
        step = slice(begin, begin + n)
        state = np.multiply(ahead[:n] if begin else ahead, seen[step], out=weights[step])
        state /= np.matmul(state, ones, out=scales[step])
        ahead, begin = state @ model.moves, begin + n
    return _Forward(order, active, places, used, seen, weights, scales)


def log_likelihood(model: Model, symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """log10 probability of each sequence of symbols."""
    run = _forward(model, symbols, counts)
    out = np.empty(len(counts))
    out[run.order] = np.bincount(run.places, np.log10(run.scales[:, 0]), len(counts))
    return out


def expected_counts(model: Model, symbols: np.ndarray, counts: np.ndarray) -> Model:
    """Expected starts, moves and emissions, given the whole of each sequence."""
    _, active, _, used, seen, weights, scales = _forward(model, symbols, counts)
    seen /= scales
    moves, back = np.zeros_like(model.moves), np.ascontiguousarray(model.moves.T)
    behind = np.ones((len(counts), len(model.start)), seen.dtype)  # stays 1 up to a sequence's last symbol
    end, m = len(used), 0
    for n in active[::-1].tolist():
        state = weights[end - n : end][:m]
        if m:
            after = seen[end : end + m]
            after *= behind[:m]
            moves += state.T @ after
            state *= np.matmul(after, back, out=behind[:m])
        end, m = end - n, n
    emits = np.stack([np.bincount(used, weights=w, minlength=len(model.emits)) for w in weights.T], axis=1)
    return Model(weights[: len(counts)].sum(axis=0), moves * model.moves, emits)


def normalized(found: Model, shares: np.ndarray, prior: float = 5.0) -> Model:
    """A model from expected counts; ``shares``, the corpus's own word shares, stand in for ``prior`` words per state."""
    emits = found.emits + prior * shares[:, None]
    moves = found.moves + 0.1
    start = found.start + 0.1
    return Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def neighbours(rows: DataFrame, few: int, end: int) -> np.ndarray:
    """How often each symbol follows each other one within a text, counted over all ``rows`` of (symbols, n).

    Symbols from ``few`` on count as one, but for ``end``, which comes last.
    Each task adds up one table of counts, however many texts it reads.
    """
    size = few + 2

    def counted(batches):
        table = np.zeros(size * size, np.int64)
        for batch in slices(batches, 0):
            symbols, ends = _flat(batch.column(0).to_pylist()), np.cumsum(batch.column(1).to_numpy())
            symbols = np.where(symbols == end, few + 1, np.minimum(symbols, few)).astype(np.int64)
            pairs = np.delete(symbols[:-1] * size + symbols[1:], ends[:-1] - 1)
            table += np.bincount(pairs, minlength=size * size)
        yield {"symbol": np.arange(size), "next": blobs(table, np.full(size, size))}

    def added(batches):
        table = np.zeros((size, size), np.int64)
        for batch in batches:
            for symbol, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                table[symbol] += np.frombuffer(counts.as_buffer(), np.int64)
        used = np.flatnonzero(table.any(axis=1))
        yield {"symbol": used, "next": blobs(table[used], np.full(len(used), size))}

    schema = "symbol int, next binary"
    found = map_batches(map_batches(rows, counted, schema).repartition(64, "symbol"), added, schema).toArrow()
    table = np.zeros((size, size))
    for symbol, counts in zip(found.column(0).to_pylist(), found.column(1).to_pylist()):
        table[symbol] = np.frombuffer(counts, np.int64)
    return table


def first_model(pairs: np.ndarray, shares: np.ndarray, states: int, rounds: int = 100) -> Model:
    """Fit counts of neighbouring symbols, from a start at which each state prefers words of its own and mostly stays.

    These are rounds of Baum-Welch for texts of two words, all pairs at once.
    """
    emits = shares[:, None] * np.random.default_rng(0).lognormal(0, 0.5, (len(shares), states))
    emits /= emits.sum(axis=0)
    both = (0.7 * np.eye(states) + 0.3 / states) / states
    """probability of a state and the next one"""
    for _ in range(rounds):
        ratio = pairs / (emits @ both @ emits.T)
        before, after = ratio @ emits, ratio.T @ emits
        found = Model(np.ones(states), both * (emits.T @ before), emits * (before @ both.T + after @ both))
        both = (found.moves + 0.1) / (found.moves + 0.1).sum()
        emits = normalized(found, shares).emits
    return normalized(Model(both.sum(axis=1), found.moves, found.emits), shares)


class Sizes(NamedTuple):
    """What turns expected counts into probabilities."""

    words: int
    """in the training texts, with their ends"""
    forms: int
    """distinct ones"""
    states: np.ndarray
    """words that each state is expected to emit"""

    def emits(self, expected: np.ndarray, uses: np.ndarray, prior: float = 5.0) -> np.ndarray:
        """Probability of words by state, with one added to each count and one place for unknown words.

        A state's counts are scaled to the size of the corpus, after ``prior``
        words that are dealt as in the whole corpus; a word that all states
        emit alike has the probability that it has among independent words.
        """
        whole = max(self.words, 1)
        scaled = (expected + prior / whole * uses[:, None]) * (whole / (self.states + prior))
        return (scaled + 1) / (self.words + self.forms + 1)


def score_texts(
    docs: DataFrame, training: Column, states: int = 8, rounds: int = 2, symbols: int = 1000, listed: int = 500_000, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, training, n_tokens, n_known, train_tokens, base_score, score) per document.

    Scores are log10 probabilities of the whole text: words, A-Z lowered, then
    an end.  ``base_score`` is that of independent words with one added to each
    count and one place for unknown words; ``score`` is the model's.  The model
    learns from rows where ``training`` holds: word counts, its first guess and
    every round of Baum-Welch, at least one, take all of them and all their
    words.  The first guess comes from pairs of neighbouring words, where all
    but the ``symbols`` most used words count as one; the rounds tell all words
    apart.  NULL and empty texts are an end alone.  Each row is scored for itself.

    Tasks hold the ``listed`` most used words of at most 32 bytes; what the model
    knows of other words is joined.
    """
    kind = docs.schema[key].dataType.simpleString()
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))

    def uses(batches):
        for batch in slices(batches, 0, 32 << 20):
            words = split_words(pc.ascii_lower(batch.column(0)))
            yield {"word": [*words.forms, END], "uses": np.append(np.bincount(words.codes, minlength=len(words.forms)), batch.num_rows)}

    learned = map_batches(docs.filter("training").select("text"), uses, "word string, uses long")
    counted = _stored(learned.groupBy("word").agg(F.sum("uses").alias("uses")).filter("uses > 0"), "word-uses")
    total = counted.agg(F.coalesce(F.sum("uses"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    top = highest(counted.filter((F.octet_length("word") <= 32) & (F.col("word") != END)), "uses", listed, tie="word").toArrow()
    top = top.sort_by([("uses", "descending"), ("word", "ascending")]).combine_chunks()
    names, used = top.column(0).combine_chunks(), top.column(1).to_numpy()
    other, end = len(names), len(names) + 1
    ends = next((r.uses for r in counted.filter(F.col("word") == END).collect()), 0)
    used = np.append(used, [0, ends])
    logs = np.log10(used + 1.0)

    def encoded(batches):
        for batch in slices(batches, 1):
            words = split_words(pc.ascii_lower(batch.column(1)))
            forms = pa.array(words.forms, pa.string())
            at = pc.fill_null(pc.index_in(forms, value_set=names), other).to_numpy()[words.codes]
            sums = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], words.ends])])
            rare = at == other
            rest = forms.take(pa.array(words.codes[rare]))
            edges = np.concatenate([[0], np.cumsum(sums(rare))]).astype(np.int32)
            yield {
                "key": batch.column(0), "training": batch.column(2), "symbols": blobs(np.insert(at, words.ends, end).astype("<i4"), words.counts + 1), "n": words.counts + 1,
                "n_known": sums(~rare) + int(ends > 0), "base": sums(logs[at]) + logs[end], "rest": pa.ListArray.from_arrays(pa.array(edges), rest),
            }

    schema = f"key {kind}, training boolean, symbols binary, n long, n_known long, base double, rest array<string>"
    rows = _stored(map_batches(docs.select("key", "text", "training"), encoded, schema).withColumn("row", F.monotonically_increasing_id()), "symbols")
    few = min(symbols, other)
    alike = np.append(np.minimum(np.arange(other), few), [few, few + 1])
    shares = np.append(used[:few], [total.n - ends - used[:few].sum() + 1, ends + 1]) / (total.n + 2)
    guess = first_model(neighbours(rows.filter("training").select("symbols", "n"), few, end), shares, states)
    model, sizes, rare = guess._replace(emits=guess.emits[alike]), None, None
    for _ in range(max(rounds, 1)):
        found, rare = _counted(rows.filter("training"), model, sizes, rare)
        more = rare.agg(*[F.coalesce(F.sum(F.col("expected")[k].cast("double")), F.lit(0.0)) for k in range(states)]).first()
        sizes = Sizes(total.n, total.v, found.emits.sum(axis=0) + np.array(more))
        start, moves = found.start + 0.1, found.moves + 0.1
        model = Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), sizes.emits(found.emits, used))
    base_of = np.log10(total.n + total.v + 1)

    def scored(batches):
        for batch in slices(batches, 0):
            n, known, base = (batch.column(k).to_numpy() for k in (1, 2, 3))
            own = _own_words(model, sizes, _flat(batch.column(0).to_pylist()), n, batch.column(6))
            yield {
                "key": batch.column(4), "training": batch.column(5), "n_tokens": n, "n_known": known + np.bincount(own.rows, minlength=len(n)), "train_tokens": np.full(len(n), total.n),
                "base_score": base + np.bincount(own.rows, np.log10(own.uses + 1.0), len(n)) - n * base_of, "score": log_likelihood(own.model, own.symbols, n),
            }

    schema = f"key {kind}, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scores = map_batches(_with_rare(rows, rare).select("symbols", "n", "n_known", "base", "key", "training", "found"), scored, schema)
    return scores.withColumnRenamed("key", key)


def _stored(df: DataFrame, label: str) -> DataFrame:
    """``stored``, after which Spark drops the shuffle files of ``df``: each round makes some, and none are read again."""
    conf, name = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name, "false")
    conf.set(name, "true")
    try:
        return stored(df, label, compression="zstd")
    finally:
        conf.set(name, before)


def _flat(found) -> np.ndarray:
    return np.frombuffer(b"".join(found), "<i4")


def _with_rare(rows: DataFrame, rare: DataFrame) -> DataFrame:
    """``rows`` with ``found``: what the model knows of each word in ``rest``, with the word's place there."""
    places = rows.select("row", F.posexplode("rest").alias("at", "word")).join(rare, "word")
    return rows.join(places.groupBy("row").agg(F.collect_list(F.struct("at", "uses", "expected")).alias("found")), "row", "left")


class _Own(NamedTuple):
    """The model of one batch: the listed words it has, then a symbol for each place of another word."""

    model: Model
    symbols: np.ndarray
    listed: np.ndarray
    """the model's symbols that come first"""
    rows: np.ndarray
    """row of each joined word"""
    uses: np.ndarray
    """its uses in the training texts"""


def _own_words(model: Model, sizes: Sizes | None, symbols: np.ndarray, counts: np.ndarray, found: pa.Array | None) -> _Own:
    """Words that are neither listed nor ``found`` are emitted as the model's last symbol but one."""
    other = len(model.emits) - 2
    listed = np.flatnonzero(np.bincount(symbols, minlength=len(model.emits)))
    codes = np.zeros(len(model.emits), np.int64)
    codes[listed] = np.arange(len(listed))
    codes, places = codes[symbols], np.flatnonzero(symbols == other)
    codes[places] = len(listed) + np.arange(len(places))
    emits = np.concatenate([model.emits[listed], np.repeat(model.emits[[other]], len(places), axis=0)])
    rows = uses = np.zeros(0, np.int64)
    if found is not None:
        rows = np.repeat(np.arange(len(counts)), pc.fill_null(pc.list_value_length(found), 0).to_numpy(zero_copy_only=False))
        at, uses, expected = found.flatten().flatten()
        uses, expected = uses.to_numpy(), expected.flatten().to_numpy().reshape(-1, len(model.start))
        begins = np.searchsorted(places, np.cumsum(counts) - counts)
        emits[len(listed) + begins[rows] + at.to_numpy()] = sizes.emits(expected, uses)
    return _Own(model._replace(emits=emits), codes, listed, rows, uses)


def _counted(rows: DataFrame, model: Model, sizes: Sizes | None, rare: DataFrame | None) -> tuple[Model, DataFrame]:
    """One round of expected counts over ``rows``: those of listed words, and a table (word, uses, expected) of all others.

    Without ``rare``, the table of the round before, all other words are emitted alike.
    """
    states = len(model.start)
    columns = [f"s{k}" for k in range(states)]
    joined = rare is not None
    brief = lambda counts: np.round(counts * 4096) / 4096  # short fractions pack well on their way
    single = Model(*(x.astype(np.float32) for x in model))  # exact enough for such fractions

    def partial(batches):
        found = [np.zeros(x.shape) for x in single]
        for batch in slices(batches, 0):
            n = batch.column(1).to_numpy()
            own = _own_words(single, sizes, _flat(batch.column(0).to_pylist()), n, batch.column(3) if joined else None)
            new = expected_counts(own.model, own.symbols, n)
            found[0] += new.start
            found[1] += new.moves
            found[2][own.listed] += new.emits[: len(own.listed)]
            words, places = batch.column(2).flatten().dictionary_encode(), new.emits[len(own.listed) :]
            codes, size = words.indices.to_numpy(), len(words.dictionary)
            yield {"place": pa.nulls(size, pa.int32()), "word": words.dictionary, "uses": np.bincount(codes, minlength=size)} | {
                c: brief(np.bincount(codes, places[:, k], size)) for k, c in enumerate(columns)
            }
        table = np.concatenate([found[0][None], found[1], found[2]])
        used = np.flatnonzero(table.any(axis=1))
        yield {"place": used, "word": pa.nulls(len(used), pa.string()), "uses": np.zeros(len(used), np.int64)} | {c: brief(table[used, k]) for k, c in enumerate(columns)}

    taken = _with_rare(rows, rare).select("symbols", "n", "rest", "found") if joined else rows.select("symbols", "n", "rest")
    sums = map_batches(taken, partial, "place int, word string, uses long, " + ", ".join(f"{c} double" for c in columns))
    sums = sums.groupBy("place", "word").agg(F.sum("uses").alias("uses"), F.array(*[F.sum(c).cast("float") for c in columns]).alias("expected"))
    sums = _stored(sums, "expected-counts")
    table = np.zeros((1 + states + len(model.emits), states))
    got = sums.filter("place IS NOT NULL").select("place", "expected").toArrow().combine_chunks()
    table[got.column(0).to_numpy()] = got.column(1).combine_chunks().flatten().to_numpy().reshape(-1, states)
    return Model(table[0], table[1 : 1 + states], table[1 + states :]), sums.filter("place IS NULL").select("word", "uses", "expected")
