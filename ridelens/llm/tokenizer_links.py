"""Which tokens of two tokenizers stand for the same text, over a whole corpus.

Both tokenizers cut the same bytes. Where tokens of both end, a group ends; the
tokens inside a group are linked. The ends of both sides are merged along the
merge path: binary searches on its diagonals cut the work into pieces of equal
size, whatever the texts, and all pieces advance side by side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.vocabularies import ByteVocabulary, PieceVocabulary, byte_vocabulary, piece_vocabulary
from ridelens.session import scratch_path

PIECE_STEPS = 256
CHUNK_CHARACTERS = 500_000  # of texts aligned at once; a longer text is aligned alone
BATCH_LINKS = 2_000_000  # different links of the documents that share a list of id pairs

_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def group_numbers(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Group of every token of two sides, from their ends (rising, with the same last end).

    A group ends where a token of each side ends."""
    n, m = len(a), len(b)
    last = np.iinfo(np.int64).max
    # Far ends after the last one fill up the last piece.
    a, b = np.append(a, np.full(-(n + m) % steps + 1, last - 1)), np.append(b, last)
    cuts = np.arange(0, n + m, steps)
    low, high = np.maximum(cuts - m, 0), np.minimum(cuts, n)
    while (low < high).any():  # how many of the first merged ends are a's
        middle = (low + high) // 2
        among = (a[middle] <= b[np.maximum(cuts - 1 - middle, 0)]) & (low < high)
        low, high = np.where(among, middle + 1, low), np.where(among, high, np.minimum(middle, high))
    i, j = low, cuts - low
    group = np.empty((len(cuts), steps), np.int64)
    from_a = np.empty((len(cuts), steps), bool)
    closed = np.zeros(len(cuts), np.int64)
    for step in range(steps):  # tokens i and j overlap here; the one that ends first is passed
        takes_a = a[i] <= b[j]
        group[:, step], from_a[:, step] = closed, takes_a
        closed = closed + (~takes_a & (i > 0) & (a[i - 1] == b[j]))
        i, j = i + takes_a, j + ~takes_a
    group += (np.cumsum(closed) - closed)[:, None]  # groups that were closed in earlier pieces
    return group[from_a][:n], group[~from_a]


def links(a_group: np.ndarray, b_group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token numbers of every pair that shares a group; groups rise on both sides."""
    sizes = np.bincount(b_group)
    partners = sizes[a_group]
    first = (np.cumsum(sizes) - sizes)[a_group]
    shift = first - (np.cumsum(partners) - partners)
    return np.repeat(np.arange(len(a_group)), partners), np.repeat(shift, partners) + np.arange(partners.sum())


def _decimals(size: int) -> np.ndarray:
    """Decimal digits of all ids, right-aligned; 0 stands for no digit."""
    width = len(str(size))
    text = "".join(f"{i:>{width}}" for i in range(size)).encode().replace(b" ", b"\0")
    return np.frombuffer(text, np.uint8).reshape(size, width)


class Aligner:
    """Aligns texts as two tokenizers see them."""

    def __init__(self, a: ByteVocabulary, b: PieceVocabulary):
        self.a, self.b = a, b
        self._digits = _decimals(max(a.size, b.size))

    def align(self, texts: list[str]) -> tuple[pa.Table, np.ndarray]:
        """(counts and groups of each text, number of the text * pairs of ids + pair of ids for every link).

        ``groups`` holds a text's groups as ``a1,a2|b1;a3|b2,b3``: ids in decimal."""
        a_ids, b_ids = [], []
        for text, ids in zip(texts, self.b.encode(texts)):
            same = text and b"".join([self.b.tokens[i] for i in ids]) == b" " + text.encode("utf-8")
            a_ids.append(self.a.encode(" " + text) if same else np.zeros(0, np.uint32))
            b_ids.append(ids if same else [])
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(texts)) for ids in (a_ids, b_ids))
        a = np.concatenate(a_ids).astype(np.int64)
        b = np.fromiter(chain.from_iterable(b_ids), np.int64, n_b.sum())
        a_group, b_group = group_numbers(np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b]))
        i, j = links(a_group, b_group)
        text_of = np.repeat(np.arange(len(texts)), n_a)
        groups = np.zeros(len(texts), np.int64)
        ends = np.cumsum(n_a)
        groups[n_a > 0] = np.diff(a_group[ends[n_a > 0] - 1] + 1, prepend=0)
        n_links = np.bincount(text_of[i], minlength=len(texts))
        written = pa.array(self._groups(a, b, a_group, b_group, n_a + n_b), pa.binary())
        counts = pa.table([n_a, n_b, groups, n_links, written], [*_COUNTS, "groups"])
        return counts, (text_of[i] * self.a.size + a[i]) * self.b.size + b[j]

    def _groups(self, a, b, a_group, b_group, sizes) -> Iterator[bytes]:
        """The groups of each text, written out."""
        n = len(a) + len(b)
        if not n:
            return iter([b""] * len(sizes))
        side_b = np.zeros(n, bool)
        side_b[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = True
        ids, group = np.empty(n, np.int64), np.empty(n + 1, np.int64)
        ids[~side_b], ids[side_b] = a, b
        group[:-1][~side_b], group[:-1][side_b], group[-1] = a_group, b_group, -1
        written = np.empty((n, self._digits.shape[1] + 1), np.uint8)
        written[:, :-1] = self._digits[ids]
        turns = np.append(side_b[1:] != side_b[:-1], False)
        written[:, -1] = np.where(group[1:] != group[:-1], ord(";"), np.where(turns, ord("|"), ord(",")))
        there = written != 0
        ends = np.append(0, np.cumsum(there.sum(axis=1)))[np.append(0, np.cumsum(sizes))]
        text = written[there].tobytes()
        return (text[i:max(i, j - 1)] for i, j in pairwise(ends.tolist()))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """(ids, texts) of a bounded number of characters; a NULL text is empty."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids.append(doc_id.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1]) + 100
            if size >= CHUNK_CHARACTERS:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _packed(numbers: np.ndarray) -> pa.Array:
    return pa.array([pa.compress(numbers.astype("<i4").tobytes(), codec="zstd", asbytes=True)], pa.binary())


def _unpacked(numbers: pa.ChunkedArray, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(numbers[0].as_py(), 4 * n, codec="zstd", asbytes=True), "<i4").astype(np.int64)


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def link_tokenizers(docs: DataFrame, byte_file: bytes, piece_file: bytes, with_groups: bool = False) -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) and a SentencePiece model (B) go together.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A space is put before
    each text. Special tokens are not used. A text that is NULL or empty, or that B doesn't reproduce byte by
    byte, has no tokens: its counts are 0. Per row of ``docs``:

    - ``n_a``, ``n_b``, ``n_groups``: tokens of each side, and groups between places where both end a token
    - ``n_links``: pairs of an A and a B token that share a group
    - ``n_best``: links whose pair of ids is linked in no fewer documents than any other pair of this A id
    - ``count_sum``: over all links, the number of documents in which the pair is linked
    - ``groups_sha256``: digest of the groups as text, empty without tokens. ``with_groups`` adds the text itself

    Rows that repeat an id are documents of their own. Documents are aligned once and stored in batches, each with a
    list of its id pairs. Only these lists are counted and looked up, not every link of every document.
    """
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast((byte_file, piece_file))
    kind = docs.schema["doc_id"].dataType.simpleString()
    text_column = ", groups string" if with_groups else ""
    about = f"doc_id {kind}, {', '.join(f'{c} bigint' for c in _COUNTS)}, groups_sha256 string{text_column}"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_vocabulary(files.value[0]), piece_vocabulary(files.value[1]))
        pairs_of_ids = aligner.a.size * aligner.b.size
        number = TaskContext.get().partitionId() << 32
        tables: list[pa.Table] = []
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def batch_of_documents() -> pa.RecordBatch:
            codes, times = (np.concatenate(part) for part in zip(*found))
            pairs = np.unique(codes)
            places = np.searchsorted(pairs, codes)
            ids = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (
                pairs // aligner.b.size, pairs % aligner.b.size, np.bincount(places, minlength=len(pairs)))], ["a", "b", "docs"])
            rows = pa.concat_tables(tables).combine_chunks()
            struct = pa.StructArray.from_arrays([c.combine_chunks() for c in rows.columns], rows.column_names)
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), _one_list(struct), _packed(np.diff(places, prepend=0)), _packed(times), _one_list(ids)],
                ["batch", "documents", "places", "times", "pairs"])

        for doc_ids, texts in _chunks(batches):
            counts, keys = aligner.align(texts)
            keys, times = np.unique(keys, return_counts=True)
            owner, codes = np.divmod(keys, pairs_of_ids)
            groups = counts["groups"].to_pylist()
            rows = pa.table({"doc_id": doc_ids} | {c: counts[c] for c in _COUNTS} | {
                "groups_sha256": [hashlib.sha256(g).hexdigest() if g else "" for g in groups]}
                | ({"groups": [g.decode() for g in groups]} if with_groups else {})
                | {"n_pairs": np.bincount(owner, minlength=len(texts))})
            tables.append(rows)
            found.append((codes, times))
            if sum(len(codes) for codes, _ in found) >= BATCH_LINKS:
                yield batch_of_documents()
                number, tables, found = number + 1, [], []
        if tables:
            yield batch_of_documents()

    stored = scratch_path(spark, "aligned")
    docs.select("doc_id", "text").mapInArrow(align, (
        f"batch bigint, documents array<struct<{about.replace(' ', ': ').replace(',:', ',')}, n_pairs: bigint>>, "
        "places binary, times binary, pairs array<struct<a: int, b: int, docs: int>>")).write.parquet(stored)
    aligned = spark.read.parquet(stored)
    pairs = aligned.select("batch", F.inline("pairs"))
    counted = pairs.groupBy("a", "b").agg(F.sum("docs").alias("count"))
    # An id of A has no more partners than B has ids.
    most = F.max("count").over(Window.partitionBy("a"))
    known = pairs.join(counted.withColumn("is_best", F.col("count") == most), ["a", "b"]).select(
        F.col("batch").alias("in_batch"), "a", "b", "count", "is_best")
    columns = [c.split()[0] for c in about.split(", ")]

    def look_up(batch: pa.Table, pairs: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(batch["documents"].combine_chunks().flatten())
        pairs = pairs.sort_by([("a", "ascending"), ("b", "ascending")])
        ends = np.append(0, np.cumsum(np.asarray(rows["n_pairs"])))
        places, times = np.cumsum(_unpacked(batch["places"], ends[-1])), _unpacked(batch["times"], ends[-1])

        def summed(values: str) -> pa.Array:
            total = np.append(0, np.cumsum(np.asarray(pairs[values]).astype(np.int64)[places] * times))
            return pa.array(np.diff(total[ends]))

        return rows.select(columns).append_column("n_best", summed("is_best")).append_column("count_sum", summed("count"))

    return aligned.drop("pairs").groupBy("batch").cogroup(known.groupBy("in_batch")).applyInArrow(
        look_up, f"{about}, n_best bigint, count_sum bigint")
