"""Joins of similar rows in tiles: who meets whom, and what each meeting finds."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.operators.components import connected_components
from ridelens.session import scratch_path

TILE_ROWS = 1000

# Gets two tables with the columns of the joined rows (the second is None where a
# tile meets itself) and gives the row numbers of all linked pairs.
PairFinder = Callable[[pa.Table, pa.Table | None], tuple[np.ndarray, np.ndarray]]


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes the smallest node reachable over the links a[i] - b[i]."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
        open_links = root[a] != root[b]
        a, b = a[open_links], b[open_links]
    while not np.array_equal(root, root[root]):
        root = root[root]
    return root


def meetings(rows: DataFrame, group: list[str], part_of_tile: Column) -> DataFrame:
    """``rows`` once for each pair of tiles that they take part in.

    Only rows of one ``group`` whose ``strip`` is equal or next to each other may
    be linked. A strip is dealt out to as many tiles as its rows need, so a group
    of any size is compared in pieces of bounded size; ``part_of_tile`` is the
    share of a tile that a row fills. Adds ``s1``, ``t1``, ``s2``
    and ``t2``, which name a pair of tiles, and ``side``."""
    on = [*group, "strip"]
    strips = rows.groupBy(*on).agg(F.ceil(F.sum(part_of_tile)).alias("tiles"))
    above = strips.select(*group, (F.col("strip") - 1).alias("strip"), F.col("tiles").alias("tiles_above"))
    below = strips.select(*group, (F.col("strip") + 1).alias("strip"), F.col("tiles").alias("tiles_below"))
    sized = rows.join(strips.join(above, on, "left").join(below, on, "left"), on)
    strip, tile = F.col("strip"), F.col("tile")

    def meet(first_strip, first, second_strip, second, side):
        return F.struct(first_strip.alias("s1"), first.alias("t1"), second_strip.alias("s2"), second.alias("t2"),
                        side.cast("int").alias("side"))

    def numbers(name):
        return F.when(F.col(name) > 0, F.sequence(F.lit(0).cast("bigint"), F.col(name) - 1)).otherwise(
            F.array().cast("array<bigint>"))

    met = F.concat(
        F.transform(numbers("tiles"), lambda t: meet(strip, F.least(t, tile), strip, F.greatest(t, tile), tile > t)),
        F.transform(numbers("tiles_above"), lambda t: meet(strip, tile, strip + 1, t, F.lit(0))),
        F.transform(numbers("tiles_below"), lambda t: meet(strip - 1, t, strip, tile, F.lit(1))))
    return sized.withColumn("tile", F.pmod(F.xxhash64("rep"), F.col("tiles"))).select(
        *[c for c in rows.columns if c != "strip"], F.inline(met))


def link_rows(rows: DataFrame, group: list[str], find: PairFinder,
              part_of_tile: Column | None = None) -> DataFrame:
    """(rep, links, component) for every row of ``rows`` that is linked with another.

    ``rep`` (bigint) names a row and ``copies`` says how many equal ones it stands
    for; ``links`` counts those of its partners, and ``component`` is the smallest
    ``rep`` reachable. ``find`` compares two tiles, see ``meetings``. A tile passes
    on a count and one link towards its smallest partner for each row, never its pairs."""
    spark = rows.sparkSession

    def link(tile: pa.Table) -> pa.Table:
        ids, copies, side = (np.asarray(tile[c]) for c in ("rep", "copies", "side"))
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        i, j = find(tile.take(left), tile.take(right) if len(right) else None)
        i, j = left[i], (right if len(right) else left)[j]
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        order = np.argsort(ids, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(ids))
        root = ids[order[smallest_reachable(len(ids), place[i], place[j])[place]]]
        linked = links > 0
        return pa.table({"rep": ids[linked], "links": links[linked].astype(np.int64), "root": root[linked]})

    path = scratch_path(spark, "links")
    (meetings(rows, group, F.lit(1 / TILE_ROWS) if part_of_tile is None else part_of_tile).groupBy(*group, "s1", "t1", "s2", "t2")
     .applyInArrow(link, "rep bigint, links bigint, root bigint").write.parquet(path))
    found = spark.read.parquet(path)
    components = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    return (found.groupBy("rep").agg(F.sum("links").alias("links"))
                 .join(components.withColumnRenamed("node", "rep"), "rep"))
