"""Language identification: sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors over hashed character pairs and triples of the
lower-cased text. Document frequencies are counted over every training
document. The classifier is fitted on a bounded number of documents per
language with follow-the-regularised-leader updates, whose absolute and
squared penalties leave most weights at zero. A temperature fitted on held-back
documents then turns its scores into probabilities that can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 13
UNKNOWN = "und"
# Characters turned into vectors at once; one longer text is a chunk of its own.
CHUNK_CHARS = 250_000


@dataclass(frozen=True)
class FitSettings:
    """``docs_per_language`` bounds the sample on which the classifier is fitted."""

    docs_per_language: int = 600
    epochs: int = 3
    rate: float = 0.5
    smoothing: float = 1.0
    absolute_penalty: float = 0.02
    squared_penalty: float = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """Weights have a row per feature and a column per language; all sizes are fixed."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def _chunks(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """(number of the first text, texts); a text's row of features takes room, too."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) + FEATURES > CHUNK_CHARS:
            yield start, texts[start:i]
            start, size = i, 0
        size += len(text) + FEATURES
    if start < len(texts):
        yield start, texts[start:]


def ngram_counts(texts: list[str]) -> np.ndarray:
    """How often each hashed character pair and triple occurs: a row per text."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    sizes = np.frombuffer(b"".join(len(t).to_bytes(8, "little") for t in texts), "<i8")
    if len(points) < 2:
        return np.zeros((len(texts), FEATURES))
    row = np.repeat(np.arange(len(texts), dtype=np.int64) * FEATURES, sizes)
    pairs = points[:-1] * np.uint32(0x9E3779B1) + points[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + points[2:] * np.uint32(0x27D4EB2F)
    found = []
    for grams, n in ((pairs, 1), (triples, 2)):
        places = row[:-n] + ((grams ^ grams >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(19))
        found.append(places[row[:-n] == row[n:]])
    counts = np.bincount(np.concatenate(found), minlength=len(texts) * FEATURES)
    return counts.reshape(len(texts), FEATURES)


def _tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = np.log1p(counts) * idf
    size = np.sqrt((x * x).sum(axis=1, keepdims=True))
    return x / np.where(size > 0, size, 1)


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Documents that hold each feature, and documents in all. ``texts`` has one text column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for _, part in _chunks([t or "" for t in batch.column(0).to_pylist()]):
                held += np.count_nonzero(ngram_counts([t.lower() for t in part]), axis=0)
                n += len(part)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, FEATURES)), pa.array(np.append(n, held))],
                                         ["feature", "docs"])

    total = texts.mapInArrow(count, "feature bigint, docs bigint").groupBy("feature").agg(F.sum("docs").alias("docs"))
    by_feature = dict(map(tuple, total.collect()))  # FEATURES + 1 rows at most
    return np.array([by_feature.get(i, 0) for i in range(FEATURES)]), by_feature.get(-1, 0)


def _vectors(labelled: DataFrame, idf: np.ndarray) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """(language, features, values) of each row of a bounded sample, in a fixed order."""

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = (c.to_pylist() for c in batch.columns)
            for start, part in _chunks(texts):
                x = _tfidf(ngram_counts([t.lower() for t in part]), idf).astype(np.float32)
                places = [np.flatnonzero(v).astype(np.int32) for v in x]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(langs[start:start + len(part)]), pa.array(places, pa.list_(pa.int32())),
                     pa.array([v[p] for v, p in zip(x, places)], pa.list_(pa.float32()))], ["lang", "at", "x"])

    got = labelled.mapInArrow(sparse, "lang string, at array<int>, x array<float>").toArrow()
    rows = [(lang.as_py(), np.asarray(at.values), np.asarray(x.values, np.float64))
            for lang, at, x in zip(*(got.column(i) for i in range(3)))]
    return sorted(rows, key=lambda r: (r[2].sum(), len(r[1]), r[0]))


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_vectors(rows: list[tuple[str, np.ndarray, np.ndarray]], languages: tuple[str, ...], idf: np.ndarray,
                settings: FitSettings) -> LanguageModel:
    """Fit on four fifths of the rows, then the temperature on the rest."""
    target = {lang: i for i, lang in enumerate(languages)}
    order = np.random.default_rng(0).permutation(len(rows))
    held = [rows[i] for i in order[::5]] if len(rows) >= 50 else rows
    train = [rows[i] for k, i in enumerate(order) if k % 5 or len(rows) < 50]
    z = np.zeros((FEATURES + 1, len(languages)))  # the last row is the bias
    n = np.zeros_like(z)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - settings.absolute_penalty, 0)
        return -shrunk / ((settings.smoothing + np.sqrt(n)) / settings.rate + settings.squared_penalty)

    for _ in range(settings.epochs):
        for lang, at, x in train:
            at, x = np.append(at, FEATURES), np.append(x, 1.0)
            w = weights(z[at], n[at])
            miss = _softmax(x @ w)
            miss[target[lang]] -= 1
            g = x[:, None] * miss
            more = n[at] + g * g
            z[at] += g - (np.sqrt(more) - np.sqrt(n[at])) / settings.rate * w
            n[at] = more
    w = weights(z, n)
    scores = np.array([x @ w[at] + w[-1] for _, at, x in held])
    truth = np.array([target[lang] for lang, _, _ in held])
    loss = {t: -np.log(np.maximum(_softmax(scores / t)[np.arange(len(truth)), truth], 1e-12)).sum()
            for t in np.geomspace(0.05, 20, 121)}
    return LanguageModel(languages, idf, w[:-1], w[-1], float(min(loss, key=loss.get)))


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang",
        settings: FitSettings = FitSettings()) -> LanguageModel | None:
    """Learn the languages of a labelled table; None when no row has both text and label.

    The sample holds about ``docs_per_language`` documents of each language,
    whatever the size of the table."""
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    held, n = document_frequencies(rows.select("text"))
    idf = np.log((1 + n) / (1 + held)) + 1
    shares = {name: min(1.0, settings.docs_per_language / size) for name, size in sizes.items()}
    vectors = _vectors(rows.sampleBy("lang", shares, seed=0), idf)
    return fit_vectors(vectors, tuple(sorted(sizes)), idf, settings) if vectors else None


def predict(df: DataFrame, model: LanguageModel | None, text: Column) -> DataFrame:
    """``df`` with ``lang_pred`` and its probability ``score``; columns of these names are replaced.

    A text that is NULL or has no letter gets ``und`` and a score of 0."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred string, score double>")
    def classify(texts: pa.Array) -> pa.Array:
        m = shared.value
        langs, scores = [], []
        for _, part in _chunks([t or "" for t in texts.to_pylist()]):
            if m is None:
                p = np.zeros((len(part), 1))
            else:
                x = _tfidf(ngram_counts([t.lower() for t in part]), m.idf)
                p = _softmax((x @ m.weights + m.bias) / m.temperature)
            for t, best, score in zip(part, p.argmax(axis=1).tolist(), p.max(axis=1).tolist()):
                known = m is not None and any(map(str.isalpha, t))
                langs.append(m.languages[best] if known else UNKNOWN)
                scores.append(score if known else 0.0)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang_pred", "score"])

    rest = [F.col(f"`{c}`") for c in df.columns if c.lower() not in ("lang_pred", "score")]
    found = df.select(*rest, classify(text).alias("__found"))
    return found.select(*rest, F.col("__found.lang_pred").alias("lang_pred"), F.col("__found.score").alias("score"))
