"""Passages of a benchmark in documents, word for word or reworded.

Benchmark passages are TF-IDF vectors whose word weights come from all
documents. A randomised singular value decomposition of these vectors gives a
small latent space. Windows of every document are projected into it and
compared with all passages by cosine, which finds candidates whatever the word
order and whichever words were replaced. A candidate counts when enough of the
passage's words follow one another in the window, or fewer if the words that tell
this passage from others, its answer, are there.

A few axes cannot hold every passage of a large benchmark. Windows with half of
a passage's answer are therefore candidates, too, whatever their place in the
latent space, so copies are found however many passages there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.sequences import chunks, words

PASSAGE_WORDS = 64  # longer items are cut into passages
STEP = 32  # windows of three steps start at every step, so each passage lies within one
RANK = 64
OVERSAMPLED = 16
POWER_ROUNDS = 2
BLOCK_BYTES = 4 << 20  # benchmark text that one pass over the documents looks for
TALLY_CELLS = 1 << 21  # pairs of a window and a passage whose common answer words are counted at once


@dataclass(frozen=True)
class MatchRules:
    """Least cosine of a reworded passage, and shares of a passage's words that make a match.

    The answer of a passage is its words that weigh at least ``answer_weight``
    times as much as its rarest one. With ``answer_share`` of them in the window,
    ``reworded`` of the passage's words are enough. With less than half of them,
    it takes ``in_order`` of a passage of ``least_words`` words at least."""

    cosine: float = 0.3
    in_order: float = 0.7
    reworded: float = 0.45
    answer_weight: float = 0.6
    answer_share: float = 0.8
    least_words: int = 12


@dataclass(frozen=True)
class Passages:
    """Benchmark passages in the latent space, with all that a task needs to verify matches."""

    items: np.ndarray
    words: list[np.ndarray]
    answers: list[frozenset[int]]
    answer: np.ndarray  # whether a word of the vocabulary belongs to any answer
    holders: np.ndarray  # passages with a word in their answer, word by word
    first_holder: np.ndarray  # where those of each word of the vocabulary start
    vocabulary: np.ndarray
    weights: np.ndarray
    axes: np.ndarray
    latent: np.ndarray


def _passages(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(number of the text, names of its words) for each passage."""
    for number, data, ends in chunks(texts):
        names, _, _, text = words(data, ends, lower=True)
        for t, own in enumerate(np.split(names, np.searchsorted(text, np.arange(1, len(ends))))):
            # The last passage is moved back so that none is short.
            for at in range(0, len(own), PASSAGE_WORDS):
                yield number + t, own[max(0, min(at, len(own) - PASSAGE_WORDS)):][:PASSAGE_WORDS]


def _look_up(vocabulary: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Places in the sorted vocabulary, -1 for other words."""
    at = np.minimum(np.searchsorted(vocabulary, names), len(vocabulary) - 1)
    return np.where(vocabulary[at] == names, at, -1)


def document_frequencies(texts: DataFrame, vocabulary: Broadcast) -> tuple[np.ndarray, int]:
    """Documents that hold each word of the vocabulary, and documents in all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(vocabulary.value)
        held, n = np.zeros(size, np.int64), 0
        for batch in batches:
            n += batch.num_rows
            for _, data, ends in chunks(batch.column(0)):
                names, _, _, text = words(data, ends, lower=True)
                at = _look_up(vocabulary.value, names)
                seen = np.unique(text[at >= 0] * size + at[at >= 0])
                held += np.bincount(seen % size, minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, size)), pa.array(np.append(n, held))], ["word", "docs"])

    rows = texts.mapInArrow(count, "word bigint, docs bigint").groupBy("word").agg(F.sum("docs").alias("docs")).collect()
    by_word = dict(map(tuple, rows))
    return np.array([by_word.get(i, 0) for i in range(len(vocabulary.value))]), by_word.get(-1, 0)


def _vectors(passages: list[np.ndarray], vocabulary: np.ndarray, weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places in the vocabulary, TF-IDF values) of each passage, at unit length."""
    for own in passages:
        at, counts = np.unique(_look_up(vocabulary, own), return_counts=True)
        x = np.sqrt(counts) * weights[at]
        yield at, x / max(np.sqrt((x * x).sum()), 1e-12)


def latent_axes(texts: DataFrame, vocabulary: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Leading right singular vectors of the passages' TF-IDF matrix: a row per word.

    Each round multiplies a thin matrix by the passages where they lie and adds
    up the products, whose size does not depend on the number of passages."""
    spark = texts.sparkSession
    width = min(RANK + OVERSAMPLED, len(vocabulary))
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((len(vocabulary), width)))[0]
    for _ in range(POWER_ROUNDS + 1):
        shared = spark.sparkContext.broadcast((vocabulary, weights, basis))

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, weight, thin = shared.value
            total = np.zeros_like(thin)
            for batch in batches:
                for at, x in _vectors([own for _, own in _passages(batch.column(0))], known, weight):
                    total[at] += np.outer(x, x @ thin[at])
            yield pa.RecordBatch.from_pydict({"part": [total.tobytes()]})

        product = np.zeros_like(basis)
        for (part,) in texts.mapInArrow(multiply, "part binary").toLocalIterator():
            product += np.frombuffer(part).reshape(basis.shape)
        basis, previous = np.linalg.qr(product)[0], basis
    # The product was A'A times the previous basis: its small core orders the axes.
    core = previous.T @ product
    order = np.linalg.eigh((core + core.T) / 2)[1][:, ::-1]
    return (previous @ order[:, :RANK]).astype(np.float32)


def prepare(benchmark: DataFrame, docs: DataFrame, rules: MatchRules) -> Passages | None:
    """Describe the passages of one block of a benchmark (``item_id``, ``text``)."""
    rows = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).toArrow()  # bounded by the block
    found = list(_passages(rows["text"].combine_chunks())) if len(rows) else []
    if not found:
        return None
    own = [names for _, names in found]
    vocabulary = np.unique(np.concatenate(own))
    held, n = document_frequencies(docs.select("text"), docs.sparkSession.sparkContext.broadcast(vocabulary))
    weights = np.log((1 + n) / (1 + held)) + 0.01
    spread = benchmark.where(F.col("text").isNotNull()).select("text")
    axes = latent_axes(spread, vocabulary, weights)
    latent = np.array([x @ axes[at] for at, x in _vectors(own, vocabulary, weights)])
    size = np.linalg.norm(latent, axis=1, keepdims=True)
    places = [np.unique(_look_up(vocabulary, names)) for names in own]
    rarest = [at[weights[at] >= rules.answer_weight * weights[at].max()] for at in places]
    answer = np.zeros(len(vocabulary), bool)
    answer[np.concatenate(rarest)] = True
    by_word = np.argsort(np.concatenate(rarest), kind="stable")
    holders = np.repeat(np.arange(len(own)), [len(at) for at in rarest])[by_word]
    first_holder = np.searchsorted(np.concatenate(rarest)[by_word], np.arange(len(vocabulary) + 1))
    return Passages(np.asarray(rows["item_id"])[[t for t, _ in found]], own, [frozenset(vocabulary[at].tolist()) for at in rarest],
                    answer, holders, first_holder, vocabulary, weights, axes, (latent / np.maximum(size, 1e-12)).astype(np.float32))


def common_in_order(a: np.ndarray, b: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each place of ``a``."""
    places: dict[int, int] = {}
    for i, name in enumerate(a.tolist()):
        places[name] = places.get(name, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for name in b:
        same = row & places.get(name, 0)
        row = (row + same | row - same) & full
    return len(a) - row.bit_count()


def _answered(at: np.ndarray, step: np.ndarray, one: np.ndarray, two: np.ndarray, p: Passages) -> Iterator[np.ndarray]:
    """Every pair of a window and a passage with half of its answer there, as window times passages plus passage.

    ``at`` are the places of answer words in the vocabulary and ``step`` their
    steps, in order; ``one`` and ``two`` say whether a window has the next steps."""
    n, total = len(p.items), len(one)
    least = np.array([len(own) for own in p.answers])
    size = max(1, TALLY_CELLS // n)
    for begin in range(0, total, size):
        end = min(begin + size, total)
        low, high = np.searchsorted(step, (begin, end + 2))
        first = p.first_holder[at[low:high]]
        many = p.first_holder[at[low:high] + 1] - first
        holder = p.holders[np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())]
        cells = np.repeat(step[low:high] - begin, many) * n + holder
        tally = np.bincount(cells, minlength=(end + 2 - begin) * n).reshape(-1, n)
        held = tally[:-2] + tally[1:-1] * one[begin:end, None] + tally[2:] * two[begin:end, None]
        yield np.flatnonzero(2 * held >= least) + begin * n


def _cosine(window: list[int], passage: np.ndarray, p: Passages) -> float:
    """Cosine of the TF-IDF vectors themselves, with nothing left out."""
    names = np.array(window, np.uint64)
    (a, x), (b, y) = _vectors([names[_look_up(p.vocabulary, names) >= 0], passage], p.vocabulary, p.weights)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    return float(x[i] @ y[j])


def _matches(names: np.ndarray, text: np.ndarray, p: Passages, rules: MatchRules) -> dict[tuple[int, int], float]:
    """Best share of common words for each (number of a text, item)."""
    best: dict[tuple[int, int], float] = {}
    at = _look_up(p.vocabulary, names)
    # Steps start anew with each text.
    opening = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    n_words = np.diff(np.append(opening, len(text)))
    n_steps = -(-n_words // STEP)
    first_step = np.cumsum(n_steps) - n_steps
    step = np.repeat(first_step, n_words) + (np.arange(len(text)) - np.repeat(opening, n_words)) // STEP
    total = int(n_steps.sum())
    owner = np.repeat(np.arange(len(opening)), n_steps)
    telling = np.bincount(step[(at >= 0) & p.answer[at]], minlength=total + 2)
    same = np.append(owner, (-1, -1))
    one, two = same[1:total + 1] == owner, same[2:total + 2] == owner
    # Only windows with half as many words from answers as the shortest answer has can match.
    likely = np.flatnonzero(2 * (telling[:total] + telling[1:total + 1] * one + telling[2:total + 2] * two)
                            >= min(map(len, p.answers)))
    if not len(likely):
        return best
    needed = np.zeros(total + 2, bool)
    needed[likely] = needed[likely + 1] = needed[likely + 2] = True
    used = np.flatnonzero((at >= 0) & needed[step])
    sums = np.zeros((total + 2, p.axes.shape[1]), np.float32)
    if len(used):
        edges = np.flatnonzero(np.append(True, step[used][1:] != step[used][:-1]))
        sums[step[used][edges]] = np.add.reduceat(p.axes[at[used]] * p.weights[at[used], None].astype(np.float32), edges, axis=0)
    windows = sums[likely] + sums[likely + 1] * one[likely, None] + sums[likely + 2] * two[likely, None]
    windows /= np.maximum(np.linalg.norm(windows, axis=1, keepdims=True), 1e-12)
    found, passage = np.nonzero(windows @ p.latent.T >= rules.cosine)
    telling_at = np.flatnonzero((at >= 0) & p.answer[at])
    answered_pairs = np.concatenate(list(_answered(at[telling_at], step[telling_at], one, two, p)))
    long = np.fromiter(map(len, p.words), np.int64, len(p.words)) >= rules.least_words
    close_pairs = likely[found] * len(p.items) + passage
    pairs = np.union1d(answered_pairs, close_pairs[long[passage]])
    close = np.isin(pairs, close_pairs, assume_unique=True)
    seen, held = -1, frozenset()
    for pair, is_close in zip(pairs.tolist(), close.tolist()):
        w, j = divmod(pair, len(p.items))
        t = int(owner[w])
        if w != seen:
            begin = int(opening[t] + (w - first_step[t]) * STEP)
            window = names[begin:min(begin + 3 * STEP, int(opening[t] + n_words[t]))].tolist()
            seen, held = w, frozenset(window)
        answered = len(p.answers[j] & held) / len(p.answers[j])
        least = (rules.reworded if answered >= rules.answer_share else rules.in_order) * len(p.words[j])
        # Words that the window lacks can't be in order there, which spares most pairs the comparison.
        if sum(map(held.__contains__, p.words[j].tolist())) < least:
            continue
        common = common_in_order(p.words[j], window)
        if common < least:
            continue
        share = common / len(p.words[j])
        if share < rules.in_order and not is_close and _cosine(window, p.words[j], p) < rules.cosine:
            continue
        key = int(text[opening[t]]), int(p.items[j])
        best[key] = max(share, best.get(key, 0.0))
    return best


def _search(shared: Broadcast, rules: MatchRules):
    def search(texts: pa.Array) -> pa.Array:
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for number, data, ends in chunks(texts):
            names, _, _, text = words(data, ends, lower=True)
            if len(names):
                for (t, item), share in sorted(_matches(names, text, shared.value, rules).items()):
                    found[number + t].append({"item_id": item, "share": share})
        return pa.array(found, pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64())])))

    return search


def find_leaks(docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()) -> DataFrame:
    """``docs`` with ``leaks``: benchmark items found in ``text``, and the share of a passage's words in common.

    ``benchmark`` has ``item_id`` and ``text``; rows where either is NULL are
    skipped. A large benchmark is looked for in blocks, each of bounded size. A
    document without text, or without a match, has an empty list. A column named
    ``leaks`` is replaced."""
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-size // BLOCK_BYTES)
    kind = "array<struct<item_id bigint, share double>>"
    leaks = F.array().cast(kind)
    for block in range(n_blocks):
        own = items if n_blocks == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        passages = prepare(own, docs, rules)
        if passages is None:
            continue
        shared = spark.sparkContext.broadcast(passages)

        leaks = F.concat(leaks, F.arrow_udf(_search(shared, rules), kind)("text"))
    return docs.withColumn("leaks", leaks)
