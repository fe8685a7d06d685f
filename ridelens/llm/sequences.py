"""Names for stretches of text, and the stretches that may occur more than once.

Texts are handled as arrays: a task joins the texts of a batch, and every step
runs over all their positions at once. A *name* is a 64-bit number for a stretch
of symbols; names of three neighbouring stretches give the name of the stretch
they cover, so a few rounds name stretches of hundreds of symbols.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.session import scratch_path

# Bytes of text handled at once; one longer text is handled alone.
CHUNK_BYTES = 1 << 20
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
_BYTE_NAMES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
# Words are separated by a space, tab, line feed, vertical tab, form feed or carriage return.
_SPACE = np.isin(np.arange(256), (32, *range(9, 14)))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# A task compares the stretches of a few anchors at a time: about this many bytes of rows.
GROUP_BYTES = 2 << 20
# The filter below never has more bits than this (32 MB), whatever the number of keys.
MOST_FILTER_BITS = 1 << 28


def chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of the first text, bytes of several texts, their ends); a NULL text is empty."""
    sizes = np.array(pc.binary_length(texts).fill_null(0)).astype(np.int64)
    first = 0
    while first < len(sizes):
        ends = np.cumsum(sizes[first:first + 4096])
        n = max(1, int(np.searchsorted(ends, CHUNK_BYTES, "right")))
        part = texts.slice(first, n)
        data = b"".join(x.as_buffer() for x in part if x.is_valid)
        yield first, np.frombuffer(data, np.uint8), ends[:n]
        first += n


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[list[pa.RecordBatch]]:
    """Rows in pieces of about ``GROUP_BYTES`` that never part rows of one key; ``batches`` are sorted by it."""
    held: list[pa.RecordBatch] = []
    size, last = 0, None
    for batch in batches:
        if size >= GROUP_BYTES:
            same = int(np.searchsorted(np.asarray(batch[key]), last, "right"))
            held.append(batch.slice(0, same))
            if same == batch.num_rows:
                continue
            yield held
            held, size, batch = [], 0, batch.slice(same)
        if batch.num_rows:
            held.append(batch)
            size, last = size + batch.nbytes, batch[key][-1].as_py()
    if held:
        yield held


def triples(names: np.ndarray, step: int) -> np.ndarray:
    """Names of the three stretches that start here, ``step`` and twice ``step`` further on."""
    return spaced(names, 0, step, 2 * step)


def spaced(names: np.ndarray, a: int, b: int, c: int) -> np.ndarray:
    n = max(len(names) - c, 0)
    out = names[a:a + n] * _ODD[0]
    out += names[b:b + n] * _ODD[1]
    out ^= out >> np.uint64(29)
    out += names[c:c + n] * _ODD[2]
    out *= _ODD[1]
    out ^= out >> np.uint64(32)
    return out


def byte_names(data: np.ndarray) -> np.ndarray:
    return _BYTE_NAMES[data]


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((int(_ODD[0]), pow(int(_ODD[0]), -1, 1 << 64))):
            table = np.full(n, np.uint64(base))
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers


def words(data: np.ndarray, ends: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(name, first byte, end byte, number of the text) of every word. ``lower`` folds A to Z."""
    n = len(data)
    filled = ~_SPACE[data]
    opens = filled.copy()
    opens[1:] &= ~filled[:-1]
    starts_text = ends[:-1][ends[:-1] < n]
    opens[starts_text] = filled[starts_text]
    closes = filled.copy()
    closes[:-1] &= ~filled[1:]
    before = starts_text[starts_text > 0] - 1
    closes[before] = filled[before]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    power, inverse = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_NAMES[_LOWER[data] if lower else data] * power[:n], out=sums[1:])
    names = (sums[end] - sums[start]) * inverse[start]
    names ^= names >> np.uint64(31)
    names *= _ODD[2]
    names ^= names >> np.uint64(33)
    return names, start, end, np.searchsorted(ends, start, "right")


def anchored_runs(grams: np.ndarray, fits: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split window starts into runs that share an anchor: (first start, length, anchor).

    The anchor of a window is the leftmost smallest of its first ``width``
    grams, so equal windows have it at the same place: whatever surrounds them,
    both are found under the name of their anchor. ``fits`` says where a whole
    window starts. No run is longer than ``width``."""
    n = len(fits)
    if not n or len(grams) < width:
        return (np.zeros(0, np.int64),) * 3
    bits = np.uint64(len(grams).bit_length())
    least = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    size = 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < width:
        least = np.minimum(least[:size - width], least[width - size:])
    anchor = (least[:n] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    fits = fits[:len(anchor)]
    changes = np.ones(len(anchor) + 1, bool)
    changes[1:-1] = (anchor[1:] != anchor[:-1]) | (fits[1:] != fits[:-1])
    edges = np.flatnonzero(changes)
    first, length = edges[:-1], np.diff(edges)
    good = fits[first]
    return first[good], length[good], anchor[first[good]]


def _filter_places(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    mixed = keys.view(np.uint64) * _ODD[0]
    return (mixed >> np.uint64(20)) % np.uint64(bits), (mixed * _ODD[1] >> np.uint64(24)) % np.uint64(bits)


def may_repeat(keys: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether a ``key_filter`` has each key: always true for its own, rarely for others."""
    a, b = (marks[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8)) & 1
            for at in _filter_places(keys, 8 * len(marks)))
    return (a & b).astype(bool)


def key_filter(keys: DataFrame, key: str) -> Broadcast:
    """A bitmap of bounded size, for all tasks, that ``may_repeat`` looks up keys in.

    ``keys`` is a stored table with a bigint column ``key``."""
    bits = min(MOST_FILTER_BITS, 1 << max(16, (16 * keys.count()).bit_length()))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(bits // 8, np.uint8)
        for batch in batches:
            for at in _filter_places(np.asarray(batch.column(0)), bits):
                np.bitwise_or.at(seen, at >> np.uint64(3), np.uint8(128) >> (at & np.uint64(7)).astype(np.uint8))
        yield pa.RecordBatch.from_pydict({"bits": [seen.tobytes()]})

    marks = np.zeros(bits // 8, np.uint8)
    for (part,) in keys.select(key).coalesce(4).mapInArrow(mark, "bits binary").toLocalIterator():
        marks |= np.frombuffer(part, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(marks)


def likely(key: Column, marks: Broadcast) -> Column:
    """``may_repeat`` as a column: filters rows before they are shuffled for a join with the keys."""
    return F.arrow_udf(lambda keys: pa.array(may_repeat(np.asarray(keys), marks.value)), "boolean")(key)


def repeated_keys(rows: DataFrame, key: str) -> tuple[DataFrame, Broadcast]:
    """Keys (bigint) that occur in two rows at least with their number of rows ``n``, and a filter for them.

    Most keys of a corpus occur once. The filter drops nearly all of their rows
    where they are read, so that few are shuffled for the exact join."""
    path = scratch_path(rows.sparkSession, "repeated-keys")
    rows.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").write.parquet(path)
    repeated = rows.sparkSession.read.parquet(path)
    return repeated, key_filter(repeated, key)
