"""Training sequences of one length from documents that resemble each other.

A document becomes a vector of hashed token counts, which a fixed random
projection reduces to a few numbers. A Hilbert curve through that small space
orders the documents so that neighbours on the curve are alike. Each task gets a
stretch of the curve and cuts its documents, one after the other, into sequences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.vocabularies import byte_vocabulary
from ridelens.session import scratch_path

BUCKETS = 4096
DIMENSIONS = 4
BITS = 10  # of a cell's number along each dimension
PIECES_AT_ONCE = 4096

# (id of the document, its tokens before this piece, ids of the piece, tokens of the document)
Piece = tuple[object, int, np.ndarray, int]


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each cell (a row of ``cells``) of a grid with 2**bits cells a side."""
    x = [column.astype(np.int64) for column in cells.T]
    for bit in reversed(range(1, bits)):
        lower = (1 << bit) - 1
        for i in range(len(x)):
            turned = x[i] >> bit & 1 == 1
            x[0] = np.where(turned, x[0] ^ lower, x[0])
            swapped = np.where(turned, 0, (x[0] ^ x[i]) & lower)
            x[0] = x[0] ^ swapped
            x[i] = x[i] ^ swapped
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flips = np.zeros_like(x[0])
    for bit in range(1, bits):
        flips ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    key = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for column in x:
            key = key << 1 | (column ^ flips) >> bit & 1
    return key


def sequences(pieces: Iterable[Piece], length: int) -> Iterator[list[Piece]]:
    """Cut pieces into sequences of ``length`` tokens, in order.

    What is left at the end fills sequences of the next smaller powers of two,
    so that none needs padding."""
    waiting: list[Piece] = []
    room = length
    for doc_id, start, ids, n in pieces:
        while len(ids) >= room:
            yield [*waiting, (doc_id, start, ids[:room], n)]
            start, ids = start + room, ids[room:]
            waiting, room = [], length
        if len(ids):
            waiting.append((doc_id, start, ids, n))
            room -= len(ids)
    if waiting:
        yield from sequences(waiting, 1 << (length - room).bit_length() - 1)


def _tokenized(docs: DataFrame, vocabulary: bytes, end_id: int) -> DataFrame:
    """Token ids of each document (compressed), their number, and its projected vector ``x``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_vocabulary(shared.value)
        axes = np.random.default_rng(13).standard_normal((BUCKETS, DIMENSIONS))
        for batch in batches:
            packed, sizes, points = [], [], []
            for text in batch.column(1):
                ids = np.append(encoder.encode(text.as_py() or "", special=True), end_id).astype("<u4")
                vector = np.sqrt(np.bincount(ids % BUCKETS, minlength=BUCKETS))
                points.append(vector @ axes / np.linalg.norm(vector))
                packed.append(pa.compress(ids.tobytes(), codec="zstd", asbytes=True))
                sizes.append(len(ids))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(packed, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array([p.tolist() for p in points], pa.list_(pa.float64()))], ["doc_id", "packed", "n", "x"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(encode, f"doc_id {kind}, packed binary, n bigint, x array<double>")


def pack_documents(docs: DataFrame, vocabulary: bytes, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of all documents, packed into sequences of ``length`` tokens (a power of two).

    ``docs`` needs ``doc_id`` and ``text``; a NULL text is empty. A document's
    tokens are its text's and ``end_id``; ``vocabulary`` is the content of a
    byte-level tokenizer's JSON file. Per piece: ``doc_id``, ``start`` (the document's tokens before
    it), ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` there. The last sequences of a task have
    smaller powers of two as lengths, so nothing is padded. Rows that repeat an
    id are documents of their own; other columns are ignored.
    """
    spark = docs.sparkSession
    stored = scratch_path(spark, "tokenized")
    _tokenized(docs.select("doc_id", "text"), vocabulary, end_id).write.parquet(stored)
    tokens = spark.read.parquet(stored)
    numbers = [F.col("x")[i] for i in range(DIMENSIONS)]
    spread = tokens.agg(F.array(*map(F.avg, numbers)).alias("mean"), F.array(*map(F.stddev_pop, numbers)).alias("dev")).first()
    mean, dev = (np.array([v or 0.0 for v in part]) for part in spread)

    @F.arrow_udf("bigint")
    def place(x: pa.Array) -> pa.Array:
        """Equal shares of normally distributed values fall into the cells of a dimension, more or less."""
        points = np.asarray(x.flatten()).reshape(-1, DIMENSIONS)
        share = 1 / (1 + np.exp(-1.702 * (points - mean) / np.maximum(dev, 1e-12)))
        return pa.array(hilbert_keys(np.minimum(share * (1 << BITS), (1 << BITS) - 1).astype(np.int64), BITS))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for doc_id, packed, n in zip(*(batch.column(c) for c in ("doc_id", "packed", "n"))):
                n = n.as_py()
                ids = pa.decompress(packed.as_py(), decompressed_size=4 * n, codec="zstd", asbytes=True)
                yield doc_id.as_py(), 0, np.frombuffer(ids, "<u4"), n

    kind = tokens.schema["doc_id"].dataType.simpleString()
    columns = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []
        for sequence, parts in enumerate(sequences(pieces(batches), length), sequence):
            offset = 0
            for doc_id, start, ids, n in parts:
                rows.append((doc_id, start, ids.tobytes(), n, sequence, offset))
                offset += len(ids)
            if len(rows) >= PIECES_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], columns)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], columns)

    # Equal texts share a key; the id splits them where one task would get too many.
    order = ["key", "doc_id", "packed"]
    return (tokens.select("doc_id", "packed", "n", place("x").alias("key"))
                  .repartitionByRange("key", "doc_id").sortWithinPartitions(*order)
                  .mapInArrow(pack, f"doc_id {kind}, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"))
