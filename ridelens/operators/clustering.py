"""Density-based hotspot clustering (DBSCAN) of pickup points under
great-circle distance, exact, on the DataFrame API.

1. Rows are collapsed to distinct points with a weight (row count) and
   their smallest ``row_order``.
2. Points are dealt to Earth-centred cells so small that all points of a cell
   are within eps of each other. Points within eps of each other lie at most
   two cells apart.
3. A cell with ``min_samples`` rows makes all its points cores, without a look at
   any pair. Only the few points of emptier cells count their neighbours.
4. Cores of one cell are linked, so clusters are connected components of cells.
   Two cells are linked if a core of one is within eps of a core of the other,
   which boxes of half the size each time decide without comparing all points.
5. Clusters are numbered 0, 1, ... by the smallest ``row_order`` among their
   cores; a border point takes the smallest adjacent cluster number.

Pairs of points are never stored, and their number grows with the points, not
with their square, however many distinct points a cell holds.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.geo import EARTH_RADIUS_KM, haversine_km
from ridelens.operators.components import connected_components
from ridelens.operators.metrics import top_k
from ridelens.operators.ranking import global_index
from ridelens.session import checkpoint_root


def _points(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(F.col("pickup_lat").alias("lat"), F.col("pickup_lon").alias("lon"))
                .agg(F.count("*").alias("w"), F.min("row_order").alias("pid")))


def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _box(side_km: float) -> Column:
    """The Earth-centred cube of this side that holds a point."""
    phi, lmb, r = F.radians("lat"), F.radians("lon"), F.lit(EARTH_RADIUS_KM)
    return F.struct(F.floor(r * F.cos(phi) * F.cos(lmb) / side_km).alias("x"),
                    F.floor(r * F.cos(phi) * F.sin(lmb) / side_km).alias("y"),
                    F.floor(r * F.sin(phi) / side_km).alias("z"))


def _distance(a: str, b: str) -> Column:
    return haversine_km(F.col(f"{a}.lat"), F.col(f"{a}.lon"), F.col(f"{b}.lat"), F.col(f"{b}.lon"))


def _adjacent_cells(cells: DataFrame) -> DataFrame:
    """(cell, other): ordered pairs of occupied cells at most two apart, each with itself included."""
    steps = F.sequence(F.lit(-2), F.lit(2))
    moved = cells.select("cell", F.explode(steps).alias("dx")).select("*", F.explode(steps).alias("dy")).select(
        "*", F.explode(steps).alias("dz")).select("cell", F.struct(
            (F.col("cell.x") + F.col("dx")).alias("x"), (F.col("cell.y") + F.col("dy")).alias("y"),
            (F.col("cell.z") + F.col("dz")).alias("z")).alias("other"))
    return moved.join(cells.select(F.col("cell").alias("other")), "other", "left_semi").select("cell", "other")


def _near(points: DataFrame, others: DataFrame, adjacent: DataFrame, eps_km: float) -> DataFrame:
    """Pairs (p, q) within eps of one of the few ``points`` and one of the ``others``, to be aggregated at once."""
    here = points.select("cell", F.struct("pid", "lat", "lon").alias("p")).join(adjacent, "cell").drop("cell")
    there = others.select(F.col("cell").alias("other"), F.struct(*[c for c in others.columns if c != "cell"]).alias("q"))
    return here.join(there, "other").where(_distance("p", "q") <= eps_km).select("p", "q")


def linked_cells(cores: DataFrame, adjacent: DataFrame, eps_km: float, side_km: float,
                 most_compared: int = 10_000) -> DataFrame:
    """(cell, other): pairs of cells of which some cores are within eps of each other.

    One core of each box is compared first. Where that does not decide, up to
    ``most_compared`` pairs of points are compared directly, and larger boxes are
    halved: boxes too far apart are dropped, and so are those of cells that are linked by now."""
    linked = []
    pair = ["cell", "other"]
    undecided = adjacent.where(F.col("cell") < F.col("other")).select(*pair, F.col("cell").alias("a"), F.col("other").alias("b"))
    chord = 2 * EARTH_RADIUS_KM * math.sin(min(eps_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    while True:
        boxed = cores.select(_box(side_km).alias("box"), F.struct("pid", "lat", "lon").alias("p"))
        boxes = boxed.groupBy("box").agg(F.count("*").alias("n"), F.min("p").alias("p"))
        met = undecided.join(boxes.select(F.col("box").alias("a"), F.col("n").alias("n_a"), F.col("p").alias("p")), "a").join(
            boxes.select(F.col("box").alias("b"), F.col("n").alias("n_b"), F.col("p").alias("q")), "b")
        met = _checkpointed(met.withColumn("near", _distance("p", "q") <= eps_km))
        found = met.where("near").select(*pair).distinct()
        left = met.where(~F.col("near") & (F.col("n_a") * F.col("n_b") > 1)).join(found, pair, "left_anti")
        few = left.where(F.col("n_a") * F.col("n_b") <= most_compared).select(*pair, "a", "b")
        compared = (few.join(boxed.select(F.col("box").alias("a"), "p"), "a").join(
            boxed.select(F.col("box").alias("b"), F.col("p").alias("q")), "b")
                       .where(_distance("p", "q") <= eps_km).select(*pair).distinct())
        found = _checkpointed(found.unionByName(compared))
        linked.append(found)
        many = left.where(F.col("n_a") * F.col("n_b") > most_compared).join(found, pair, "left_anti").select(*pair, "a", "b")
        if many.isEmpty():
            return functools.reduce(DataFrame.unionByName, linked)
        side_km /= 2
        halves = cores.select(_box(side_km * 2).alias("box"), _box(side_km).alias("half")).distinct()
        gaps = [F.greatest(F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) - 1, F.lit(0)) * side_km for c in "xyz"]
        undecided = _checkpointed(
            many.withColumnsRenamed({"a": "in_a", "b": "in_b"})
                .join(halves.select(F.col("box").alias("in_a"), F.col("half").alias("a")), "in_a")
                .join(halves.select(F.col("box").alias("in_b"), F.col("half").alias("b")), "in_b")
                # A little over eps, so that rounding drops no box.
                .where(F.sqrt(sum(g * g for g in gaps)) <= chord * (1 + 1e-9)).select(*pair, "a", "b"))


def dbscan(located: DataFrame, eps_km: float = 1.0, min_samples: int = 50) -> DataFrame:
    """Cluster label (``-1`` for noise) and core flag per located booking.

    Input needs ``booking_id``, ``row_order``, ``pickup_lat``, ``pickup_lon``;
    rows without pickup coordinates are left out."""
    rows = located.where(F.col("pickup_lat").isNotNull() & F.col("pickup_lon").isNotNull())
    # Half the chord of eps: a cube of this side has a diagonal of 0.87 chords.
    side_km = EARTH_RADIUS_KM * math.sin(min(eps_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    points = _checkpointed(_points(rows).withColumn("cell", _box(side_km)))
    cells = points.groupBy("cell").agg((F.sum("w") >= min_samples).alias("dense"))
    points = points.join(cells, "cell")
    adjacent = _checkpointed(_adjacent_cells(cells))
    counted = _near(points.where(~F.col("dense")), points.select("cell", "lat", "lon", "w"), adjacent, eps_km)
    busy = counted.groupBy(F.col("p.pid").alias("pid")).agg(F.sum("q.w").alias("n")).where(F.col("n") >= min_samples)
    points = _checkpointed(points.join(busy, "pid", "left").select(
        "pid", "lat", "lon", "cell", (F.col("dense") | F.col("n").isNotNull()).alias("is_core")))
    cores = points.where("is_core")
    # A cell is known by the smallest row_order of its cores, and so is a component of cells.
    names = _checkpointed(cores.groupBy("cell").agg(F.min("pid").alias("name")))
    links = linked_cells(cores, adjacent, eps_km, side_km)
    edges = links.join(names.withColumnRenamed("name", "a"), "cell").join(
        names.select(F.col("cell").alias("other"), F.col("name").alias("b")), "other").select("a", "b")
    # A cell without a linked one is a component of its own.
    comp = names.join(connected_components(edges).withColumnRenamed("node", "name"), "name", "left").select(
        "cell", F.coalesce("component", "name").alias("label"))
    numbered = global_index(comp.select("label").distinct(), [F.col("label")], "cluster")
    clusters = _checkpointed(comp.join(numbered, "label").select("cell", "cluster"))
    # Border points: the smallest cluster among adjacent cores.
    border = (_near(points.where(~F.col("is_core")), cores.join(clusters, "cell").select("cell", "lat", "lon", "cluster"),
                    adjacent, eps_km)
              .groupBy(F.col("p.pid").alias("pid")).agg(F.min("q.cluster").alias("border_cluster")))
    labelled = (points.join(clusters, "cell", "left").join(border, "pid", "left")
                      .select("lat", "lon", "is_core",
                              F.when(F.col("is_core"), F.col("cluster"))
                               .otherwise(F.coalesce(F.col("border_cluster"), F.lit(-1))).cast("bigint").alias("cluster")))
    labelled = _checkpointed(labelled)
    out = rows.join(labelled, (rows["pickup_lat"] == labelled["lat"]) & (rows["pickup_lon"] == labelled["lon"]))
    return out.select("booking_id", "cluster", "is_core")


def snap_coordinates(located: DataFrame, grid_deg: float = 0.001) -> DataFrame:
    """Round pickup coordinates to a grid (about 110 m at 0.001°), so dense
    GPS points collapse to few distinct points before clustering."""
    def snap(c):
        return F.round(F.col(c) / grid_deg) * grid_deg

    return located.withColumn("pickup_lat", snap("pickup_lat")).withColumn("pickup_lon", snap("pickup_lon"))


def snapped_dbscan(located: DataFrame, eps_km: float = 1.0, min_samples: int = 50,
                   grid_deg: float = 0.001) -> DataFrame:
    """DBSCAN over grid-snapped pickups: distances move by at most about
    ``grid_deg`` in exchange for far fewer distinct points."""
    return dbscan(snap_coordinates(located, grid_deg), eps_km, min_samples)


def cluster_summary(labels: DataFrame, located: DataFrame) -> DataFrame:
    """Per cluster (noise excluded): bookings and mean pickup coordinates over rows."""
    j = labels.where(F.col("cluster") != -1).join(
        located.select("booking_id", "pickup_lat", "pickup_lon"),
        labels["booking_id"].eqNullSafe(located["booking_id"]))
    return (j.groupBy("cluster").agg(F.count("*").cast("bigint").alias("bookings"),
                                     F.avg("pickup_lat").alias("centroid_lat"),
                                     F.avg("pickup_lon").alias("centroid_lon")))


def cluster_stats(labels: DataFrame) -> DataFrame:
    agg = labels.agg(F.count_distinct(F.when(F.col("cluster") != -1, F.col("cluster"))).alias("n_clusters"),
                     F.count_if(F.col("cluster") == -1).alias("noise_rows"), F.count("*").alias("_n"))
    return agg.select(F.col("n_clusters").cast("bigint"), F.col("noise_rows").cast("bigint"),
                      F.coalesce(F.try_divide(F.col("noise_rows"), F.col("_n")), F.lit(0.0)).alias("noise_share"))


def top_clusters(summary: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(summary, k, [F.col("bookings").desc(), F.col("cluster").asc()])
    return ranked.select(F.col("rank").cast("int"), "cluster", "bookings", "centroid_lat", "centroid_lon")
