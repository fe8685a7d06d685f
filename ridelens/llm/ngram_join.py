"""Exact similarity join of texts by the Jaccard index of their word n-grams.

Two sets that are similar enough must share one of their first tokens in any
common order. Here the order puts tokens that occur once in the corpus first, so
an ordinary text has nothing in common with others among its first tokens and
drops out at once; frequent tokens come last. Each set becomes a point: its tokens
are hashed into coordinates and counted. The sum of the smaller coordinates of two
points bounds the overlap of their sets. Texts that share a first token and pass
this bound form groups. Within a group, a tree of boxes over the points finds the
pairs that are compared token by token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.byte_dedup import text_key
from ridelens.llm.links import link_rows, smallest_reachable
from ridelens.llm.sequences import chunks, key_filter, likely, may_repeat, repeated_keys, whole_groups, words
from ridelens.operators.components import connected_components
from ridelens.session import scratch_path

COORDINATES = 64
BOX_POINTS = 16
# A first token that more texts have than this comes after all others.
FREQUENT = 20
# Texts that share a first token are compared in one task up to this number, and in tiles beyond it.
MOST_SHARING = 10_000
# A tile holds this many texts, or fewer long ones: larger tiles mean fewer copies of each text.
TILE_TEXTS = 2_000
TILE_TOKENS = 1_500_000
_TOKEN_BITS = 52  # leaves room for the number of a text within a chunk
_TOKENS = np.uint64((1 << _TOKEN_BITS) - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def token_sets(texts: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per chunk: (number of the first text, sorted distinct tokens, where each text's tokens start and end).

    Tokens are hashed sequences of ``n`` lower-cased words; a text with fewer words is one sequence."""
    for number, data, ends in chunks(texts):
        names, _, _, text = words(data, ends, lower=True)
        edges = np.searchsorted(text, np.arange(len(ends) + 1))
        grams = names
        for i in range(1, n):
            grams = grams[:-1] * _ODD + names[i:] if len(grams) > 1 else grams[:0]
        owner = text[:len(grams)]
        inside = owner == text[n - 1:] if len(grams) else owner.astype(bool)
        grams, owner = grams[inside], owner[inside]
        few = np.flatnonzero((np.diff(edges) < n) & (np.diff(edges) > 0))
        for t in few.tolist():
            whole = np.array([edges[t + 1] - edges[t]], np.uint64)
            for at in range(edges[t], edges[t + 1]):
                whole = whole * _ODD + names[at]
            grams, owner = np.append(grams, whole), np.append(owner, t)
        grams = grams ^ grams >> np.uint64(32)
        grams = grams * _ODD >> np.uint64(64 - _TOKEN_BITS)
        keys = np.sort(grams | owner.astype(np.uint64) << np.uint64(_TOKEN_BITS))
        keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
        yield number, keys & _TOKENS, np.searchsorted(keys >> np.uint64(_TOKEN_BITS), np.arange(len(ends) + 1))


def _ranked_first(percent: int) -> np.uint64:
    """Tokens below this number, twice as many as a first part needs, are ranked by how often they occur."""
    return np.uint64(min(1.0, 2 * (100 - percent) / 100) * (1 << _TOKEN_BITS))


def _first_tokens(n: int, percent: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, tokens, _ in token_sets(batch.column(0), n):
                yield pa.RecordBatch.from_arrays([pa.array(tokens[tokens < _ranked_first(percent)].view(np.int64))], ["token"])

    return find


def count_points(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A row of counts for each set: how many of its tokens fall on each coordinate."""
    cell = np.repeat(np.arange(len(sizes)) * COORDINATES, sizes) + (tokens % np.uint64(COORDINATES)).astype(np.int64)
    return np.bincount(cell, minlength=len(sizes) * COORDINATES).reshape(-1, COORDINATES).astype(np.int32)


def _signatures(n: int, percent: int, marks: Broadcast, often: Broadcast):
    """Name, size and point of each text's set, and those of its first tokens that other texts may have."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, tag = batch.column(0), batch.column(1)
            for number, tokens, edges in token_sets(batch.column(2), n):
                sizes = np.diff(edges)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                sums = np.append(np.uint64(0), np.cumsum((tokens * _ODD ^ tokens >> np.uint64(23)) * _ODD))
                name = (sums[edges[1:]] - sums[edges[:-1]]) * _ODD ^ sizes.astype(np.uint64)
                # 0: seen once, 1: seen more often, 2: not counted, 3: frequent.
                keys = tokens.view(np.int64)
                repeats = may_repeat(keys, marks.value)
                kind = np.where(tokens < _ranked_first(percent), repeats + 2 * (repeats & may_repeat(keys, often.value)), 2)
                order = np.argsort(owner * 4 + kind, kind="stable")  # by hash within a kind
                place = np.arange(len(order)) - edges[owner[order]]
                first = sizes - (sizes * percent + 99) // 100 + 1
                shared = order[(place < first[owner[order]]) & (kind[order] > 0)]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(owner[shared], np.arange(len(sizes) + 1)).astype(np.int32)),
                    pa.array(tokens[shared].view(np.int64)))
                has = np.isin(np.arange(len(sizes)), owner[shared])
                points = [p.tobytes() if h else None for p, h in zip(count_points(tokens, sizes), has)]
                yield pa.RecordBatch.from_arrays(
                    [doc.slice(number, len(sizes)), tag.slice(number, len(sizes)), pa.array(name.view(np.int64)),
                     pa.array(sizes), lists, pa.array(points, pa.binary())], ["doc", "tag", "rep", "size", "tokens", "point"])

    return find


def _sets(n: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, tokens, edges in token_sets(batch["text"], n):
                own = batch.select(["component", "strip", "rep", "copies"]).slice(number, len(edges) - 1)
                sets = pa.array([tokens[i:j].tobytes() for i, j in zip(edges[:-1], edges[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([*own.columns, sets], ["component", "strip", "rep", "copies", "set"])

    return find


class CountTree:
    """Points with one count per coordinate, in boxes of near points."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        # Near points: those of a size, and then alike in their first coordinates.
        order = np.lexsort((*points[:, :3].T, sizes))
        cuts = np.arange(0, len(order), BOX_POINTS)
        self._order, self._points, self._sizes = order, points[order], sizes[order]
        self._corner = np.maximum.reduceat(self._points, cuts)
        self._least = np.minimum.reduceat(self._sizes, cuts)

    def near(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Numbers of all points whose overlap with this one may be large enough."""
        # An overlap of o in a union of a + b - o is enough from o (100 + p) >= p (a + b) on.
        bound = np.minimum(self._corner, point).sum(axis=1, dtype=np.int64)
        boxes = np.flatnonzero(bound * (100 + percent) >= percent * (size + self._least))
        at = (boxes[:, None] * BOX_POINTS + np.arange(BOX_POINTS)).ravel()
        at = at[at < len(self._order)]
        bound = np.minimum(self._points[at], point).sum(axis=1, dtype=np.int64)
        return self._order[at[bound * (100 + percent) >= percent * (size + self._sizes[at])]]


def similar_sets(percent: int):
    """Finds all pairs of sets, one from each table, with a Jaccard index of ``percent`` or more."""

    def read(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        sets = table["set"].to_pylist()
        return np.frombuffer(b"".join(sets), np.uint64), np.array([len(s) // 8 for s in sets])

    def find(left: pa.Table, right: pa.Table | None) -> tuple[np.ndarray, np.ndarray]:
        tokens, sizes = read(left)
        others, other_sizes = (tokens, sizes) if right is None else read(right)
        both, numbers = np.unique(np.concatenate([tokens, others]), return_inverse=True)
        numbers, other_numbers = numbers[:len(tokens)], numbers[-len(others):]
        begin, other_begin = np.cumsum(sizes) - sizes, np.cumsum(other_sizes) - other_sizes
        tree, own = CountTree(count_points(others, other_sizes), other_sizes), count_points(tokens, sizes)
        has = np.zeros(len(both), bool)
        found = [(np.zeros(0, np.int64),) * 2]
        for i, size in enumerate(sizes.tolist()):
            near = tree.near(own[i], size, percent)
            if right is None:
                near = near[near > i]
            if not len(near):
                continue
            mine = numbers[begin[i]:begin[i] + size]
            has[mine] = True
            n = other_sizes[near]
            at = np.repeat(other_begin[near] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            overlap = np.add.reduceat(has[other_numbers[at]].astype(np.int64), np.cumsum(n) - n)
            has[mine] = False
            good = near[overlap * 100 >= percent * (size + n - overlap)]
            found.append((np.full(len(good), i), good))
        return tuple(np.concatenate(x) for x in zip(*found))

    return find


def _points(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    points = np.frombuffer(b"".join(table["point"].to_pylist()), np.int32).reshape(-1, COORDINATES)
    return points, np.asarray(table["size"])


def near_points(percent: int):
    """Finds all pairs of points, one from each table, whose sets may have a Jaccard index of ``percent`` or more."""

    def find(left: pa.Table, right: pa.Table | None) -> tuple[np.ndarray, np.ndarray]:
        own, sizes = _points(left)
        tree = CountTree(*(_points(right) if right is not None else (own, sizes)))
        near = [tree.near(point, size, percent) for point, size in zip(own, sizes.tolist())]
        i = np.repeat(np.arange(len(own)), np.array([len(x) for x in near], np.int64))
        j = np.concatenate([np.zeros(0, np.int64), *near])
        return (i, j) if right is not None else (i[i < j], j[i < j])

    return find


def _near_in_groups(percent: int):
    """Links between near points of one group, one towards the first of those that hang together.

    Rows are sorted by group and size, so each is compared with the next ones until these are too large."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in whole_groups(batches, "shared"):
            table = pa.Table.from_batches(held)
            points, size = _points(table)
            group, rep = np.asarray(table["shared"]), np.asarray(table["rep"])
            root = every = np.arange(len(rep))
            found, n, step, left = [(every, root)], 0, 1, every
            while len(left):
                left = left[left + step < len(rep)]
                right = left + step
                left = left[(group[left] == group[right]) & (size[left] * 100 >= percent * size[right])]
                for at in range(0, len(left), 4096):
                    a = left[at:at + 4096]
                    bound = np.minimum(points[a], points[a + step]).sum(axis=1, dtype=np.int64)
                    a = a[bound * (100 + percent) >= percent * (size[a] + size[a + step])]
                    found.append((a, a + step))
                    n += len(a)
                step += 1
                if n > 1 << 20 or not len(left):
                    root = smallest_reachable(len(rep), *(np.concatenate(x) for x in zip(*found)))
                    found, n = [(every, root)], 0
            linked = root != every
            yield pa.RecordBatch.from_arrays([pa.array(rep[linked]), pa.array(rep[root[linked]])], ["a", "b"])

    return find


def join_similar(docs: DataFrame, n: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, n_links, component_id, tag, component_tag) per row.

    Texts are linked when the Jaccard index of their sets of ``n``-word shingles
    is at least ``percent`` / 100. ``n_links`` counts the other texts linked
    directly and ``component_id`` is the smallest id reachable over links, the
    own one included. Words are lower-cased (A to Z). A text with fewer than
    ``n`` words has one shingle, all of them; one without words has none and is
    linked with nothing. A NULL id comes first and stands for itself. ``tag`` is
    a hash of the text, for rows that share an id; ``component_tag`` is that of
    the first row of the component, by id and tag."""
    spark = docs.sparkSession

    def stored(df: DataFrame, purpose: str) -> DataFrame:
        path = scratch_path(spark, purpose)
        df.write.parquet(path)
        return spark.read.parquet(path)

    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    keyed = source.select("text", *text_key(F.col("doc_id"), F.col("text")))
    repeated, marks = repeated_keys(keyed.select("text").mapInArrow(_first_tokens(n, percent), "token bigint"), "token")
    often = key_filter(repeated.where(F.col("n") > FREQUENT), "token")
    signatures = stored(keyed.select("doc", "tag", "text").mapInArrow(
        _signatures(n, percent, marks, often),
        "doc bigint, tag int, rep bigint, size bigint, tokens array<bigint>, point binary"), "signatures")
    # Equal sets are compared once, however many texts have them.
    classes = stored(signatures.where("size > 0").groupBy("rep", "size").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "tag")).alias("first"), F.first("point").alias("point")), "sets")
    tokens = stored(signatures.select("rep", F.explode("tokens").alias("token")).distinct(), "first-tokens")
    width = math.log(100 / percent) + 1e-9  # similar sets differ in size by no more than this factor
    strip = F.floor(F.log("size") / width).alias("strip")
    # Tokens that the same texts have count once.
    met = tokens.groupBy("token").agg(F.min("rep").alias("low"), F.max("rep").alias("high"), F.count("*").alias("n"),
                                      F.bit_xor(F.xxhash64("rep")).alias("all")).where("low < high")
    sharing = tokens.join(met, "token").select("rep", "n", F.xxhash64("low", "high", "n", "all").alias("shared")).distinct()
    points = stored(sharing.join(classes, "rep").select("shared", "n", "rep", "size", "point", strip, F.lit(1).alias("copies")), "points")
    near = (points.where(F.col("n") <= MOST_SHARING).select("shared", "rep", "size", "point").repartition("shared")
                  .sortWithinPartitions("shared", "size").mapInArrow(_near_in_groups(percent), "a bigint, b bigint"))
    many = points.where(F.col("n") > MOST_SHARING).drop("n")
    if not many.isEmpty():
        near = near.unionByName(link_rows(many, ["shared"], near_points(percent)).select(
            F.col("rep").alias("a"), F.col("component").alias("b")))
    groups = connected_components(near)
    members = stored(classes.join(groups.withColumnRenamed("node", "rep"), "rep").select(
        F.col("first.doc").alias("doc"), F.col("first.tag").alias("tag"), "rep", "copies", "component", strip), "similar-candidates")
    near = keyed.where(likely(F.col("doc"), key_filter(members, "doc")))
    # Rows that repeat an id and its text would bring their set in twice.
    sets = (near.join(members.hint("shuffle_hash"), ["doc", "tag"]).dropDuplicates(["rep"])
                .select("component", "strip", "rep", "copies", "text")
                .mapInArrow(_sets(n), "component bigint, strip bigint, rep bigint, copies bigint, set binary"))
    part_of_tile = F.greatest(F.lit(1 / TILE_TEXTS), F.octet_length("set") / (8 * TILE_TOKENS))
    links = link_rows(stored(sets, "candidate-sets"), ["component"], similar_sets(percent), part_of_tile)
    known = classes.select("rep", "size", "copies", "first").join(links, "rep", "left")
    whole = F.coalesce("component", "rep")
    smallest = known.groupBy(whole.alias("whole")).agg(F.min("first.doc").alias("component_id"),
                                                         F.min("first").alias("leader"))
    by_set = known.withColumn("whole", whole).join(smallest, "whole").select(
        "rep", "size", "component_id", F.col("leader.tag").alias("component_tag"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    null_id = F.lit(-(1 << 63))
    own = F.when(F.col("doc") != null_id, F.col("doc"))
    out = signatures.select("doc", "tag", "rep", "size").join(by_set, ["rep", "size"], "left")
    return out.select(own.alias("doc_id"), F.col("size").alias("n_shingles"),
                      F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                      F.when(F.col("component_id").isNull(), own).when(F.col("component_id") != null_id, F.col("component_id"))
                       .alias("component_id"),
                      "tag", F.coalesce("component_tag", "tag").alias("component_tag"))
