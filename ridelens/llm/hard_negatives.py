"""Hard negatives: rows of other labels that score nearly as high as an anchor's own.

Scores are inner products of integer vectors and have to be exact. Matrices are
reduced modulo a few small primes, multiplied in single precision, where the sums
of a slice of components stay exact, and the signed scores are put together again
by Chinese remaindering. Anchors meet all rows in blocks of bounded size, and a
block passes on no more than the first few rows for each anchor.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.session import scratch_path

# With residues of 512 at most, 64 products add up to 2**24 at most: exact in single precision.
PRIMES = (1021, 1019, 1013, 1009, 997, 991, 983)
COMPONENTS_AT_ONCE = 64
BLOCK_ROWS = 16_384
TILE_ANCHORS = 1024
SCORES_AT_ONCE = 1 << 20


def primes_for(largest: float) -> tuple[int, ...]:
    """As many primes as scores between -largest and largest need."""
    n = 1
    while n < len(PRIMES) and math.prod(PRIMES[:n]) <= 2 * largest + 1:
        n += 1
    return PRIMES[:n]


def _centred(x: np.ndarray, prime: int) -> np.ndarray:
    return (x + prime // 2) % prime - prime // 2


def residues(vectors: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    return [_centred(vectors % p, p).astype(np.float32) for p in primes]


def exact_products(a: list[np.ndarray], b: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """Integer inner products of all rows of two matrices, given by their ``residues``."""
    digits: list[np.ndarray] = []
    for x, y, prime in zip(a, b, primes):
        rest = np.zeros((len(x), len(y)), np.int64)
        for at in range(0, x.shape[1], COMPONENTS_AT_ONCE):
            rest += (x[:, at:at + COMPONENTS_AT_ONCE] @ y[:, at:at + COMPONENTS_AT_ONCE].T).astype(np.int64)
        for digit, smaller in zip(digits, primes):  # mixed radix: take off what the smaller digits say
            rest = (rest - digit) % prime * pow(smaller, -1, prime)
        digits.append(_centred(rest, prime))
    total = digits[-1]
    for digit, prime in zip(digits[-2::-1], primes[len(digits) - 2::-1]):
        total = total * prime + digit
    return total


def first_of_each(owner: np.ndarray, fits: np.ndarray, k: int) -> np.ndarray:
    """Positions of the first k entries that fit of each owner; an owner's entries are next to each other."""
    at = np.flatnonzero(fits)
    owner = owner[at]
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    rank = np.arange(len(at)) - np.repeat(starts, np.diff(starts, append=len(at)))
    return at[rank < k]


def _matrix(table: pa.Table) -> np.ndarray:
    return np.asarray(table["vector"].combine_chunks().flatten()).reshape(len(table), -1)


def _scores(table: pa.Table, primes: tuple[int, ...]):
    """(anchors, rows by id, scores of a few anchors with all rows) until all anchors are through."""
    side = np.asarray(table["side"])
    anchors, rows = table.filter(pa.array(side == 0)), table.filter(pa.array(side == 1)).sort_by("vec_id")
    a, b = residues(_matrix(anchors), primes), residues(_matrix(rows), primes)
    step = max(1, SCORES_AT_ONCE // max(len(rows), 1))
    for at in range(0, len(anchors), step) if len(rows) else ():
        yield anchors.slice(at, step), rows, exact_products([x[at:at + step] for x in a], b, primes)


def _in_order(scores: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, row, score) of the cells to keep, by anchor, then from the highest score; ties by row."""
    i, j = np.nonzero(keep)
    found = scores[i, j]
    order = np.lexsort((-found, i))
    return i[order], j[order], found[order]


def _numbers(n: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))


def _met(rows: DataFrame, part: list[str]) -> DataFrame:
    """Each block of rows with each tile of anchors, among the rows that agree in ``part``."""
    sizes = rows.groupBy(*part).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"),
                                    F.ceil(F.count_if("is_anchor") / TILE_ANCHORS).alias("tiles")).where("tiles > 0")
    sized = rows.join(sizes, part).withColumns({
        "block": F.pmod(F.xxhash64("vec_id"), "blocks"), "tile": F.pmod(F.xxhash64("vec_id", F.lit(1)), "tiles")})
    anchors = sized.where("is_anchor").withColumn("block", _numbers("blocks")).withColumn("side", F.lit(0))
    return anchors.unionByName(sized.withColumn("tile", _numbers("tiles")).withColumn("side", F.lit(1)))


def _first_rows(rows: DataFrame, of: list[str], score: str, tie: str, k: int) -> DataFrame:
    best_first = Window.partitionBy(*of).orderBy(F.desc(score), tie)
    return rows.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A component x counts as floor(scale * x), and a score is the integer inner
    product with the anchor; scores have to fit into 64 bits. Higher scores come first, ties by the smaller
    id. The positives of an anchor are the first other rows of its label. For each of them, its
    negatives are the first rows of other labels that score at least ``least_percent`` percent of the
    positive's score and not more than it.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``, and ``is_anchor`` is a
    condition on them. Rows without an id, a label or a vector, or with a NULL, NaN
    or infinite component, take no part. Of rows that share an id, the one with
    the smallest label and vector counts. Vectors of different lengths never meet.
    An anchor without positives, or a positive without negatives, has no rows.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    stored = scratch_path(spark, "integer-vectors")
    (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
            .select("vec_id", "label", F.struct("label", whole.alias("vector"), is_anchor.alias("is_anchor")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*", F.size("row.vector").alias("size"))
            .write.parquet(stored))
    rows = spark.read.parquet(stored)
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    primes = primes_for(rows.agg(F.max(squares)).first()[0] or 0.0)

    def nearest(table: pa.Table) -> pa.Table:
        found = [pa.table({c: pa.array([], pa.int64()) for c in ("anchor_id", "positive_id", "positive_score")})]
        for anchors, others, scores in _scores(table, primes):
            own, ids = np.asarray(anchors["vec_id"]), np.asarray(others["vec_id"])
            keep = own[:, None] != ids
            if len(ids) > positives:
                least = np.partition(np.where(keep, scores, np.iinfo(np.int64).min), -positives, axis=1)[:, [-positives]]
                keep &= scores >= least
            i, j, score = _in_order(scores, keep)
            first = first_of_each(i, np.ones(len(i), bool), positives)
            found.append(pa.table({"anchor_id": own[i[first]], "positive_id": ids[j[first]], "positive_score": score[first]}))
        return pa.concat_tables(found)

    near = _met(rows, ["label", "size"]).groupBy("label", "size", "block", "tile").applyInArrow(
        nearest, "anchor_id bigint, positive_id bigint, positive_score bigint")
    chosen = _first_rows(near, ["anchor_id"], "positive_score", "positive_id", positives).groupBy(
        F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = rows.drop("is_anchor").join(chosen, "vec_id", "left").withColumn("is_anchor", F.col("positives").isNotNull())
    names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]

    def within_reach(table: pa.Table) -> pa.Table:
        found = [pa.table({c: pa.array([], pa.int64()) for c in names})]
        for anchors, others, scores in _scores(table, primes):
            own, ids = np.asarray(anchors["vec_id"]), np.asarray(others["vec_id"])
            wanted = [[(p["positive_id"], p["positive_score"], -(-least_percent * p["positive_score"] // 100)) for p in of]
                      for of in anchors["positives"].to_pylist()]
            most = np.array([max(p[1] for p in of) for of in wanted])
            least = np.array([min(p[2] for p in of) for of in wanted])
            other_label = np.asarray(anchors["label"])[:, None] != np.asarray(others["label"])
            i, j, score = _in_order(scores, other_label & (scores <= most[:, None]) & (scores >= least[:, None]))
            for n in range(positives):  # the n-th positive of every anchor that has one
                positive, top, bottom = np.array([of[n] if n < len(of) else (0, -1, 0) for of in wanted]).T
                first = first_of_each(i, (score <= top[i]) & (score >= bottom[i]), negatives)
                a = i[first]
                found.append(pa.table([own[a], positive[a], ids[j[first]], top[a], score[first]], names))
        return pa.concat_tables(found)

    reached = _met(asked, ["size"]).groupBy("size", "block", "tile").applyInArrow(
        within_reach, ", ".join(f"{c} bigint" for c in names))
    return _first_rows(reached, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
