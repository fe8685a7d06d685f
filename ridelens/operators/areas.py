"""Bookings per service area, for areas given as GeoJSON."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.outcomes import is_cancelled

# Degrees; some hundredth of a millimetre, which coordinates on an edge may be off by rounding.
_ON_EDGE = 1e-10


def _edges(polygon: list) -> list[tuple[float, float, float, float]]:
    """Edges (from longitude and latitude, to longitude and latitude) of all rings of a polygon."""
    return [(float(a[0]), float(a[1]), float(b[0]), float(b[1])) for ring in polygon for a, b in zip(ring, ring[1:] + ring[:1])]


def read_areas(geojson: str) -> dict[str, list]:
    """Polygons (as lists of edges) by area name; features that share a name are one area."""
    areas: dict[str, list] = {}
    for feature in json.loads(geojson)["features"]:
        shape = feature["geometry"]
        if shape["type"] not in ("Polygon", "MultiPolygon"):
            raise ValueError(f"an area is a Polygon or MultiPolygon, not {shape['type']}")
        polygons = [shape["coordinates"]] if shape["type"] == "Polygon" else shape["coordinates"]
        areas.setdefault(feature["properties"]["name"], []).extend(_edges(p) for p in polygons)
    return areas


def _covers(edges: Column, lon: Column, lat: Column) -> Column:
    """Whether a point lies inside a polygon or on an edge: a ray from inside crosses an odd number of edges."""
    def touches(e: Column) -> Column:
        dx, dy = e.x2 - e.x1, e.y2 - e.y1
        near = _ON_EDGE
        return ((F.abs(dx * (lat - e.y1) - dy * (lon - e.x1)) <= near * F.sqrt(dx * dx + dy * dy))
                & lon.between(F.least(e.x1, e.x2) - near, F.greatest(e.x1, e.x2) + near)
                & lat.between(F.least(e.y1, e.y2) - near, F.greatest(e.y1, e.y2) + near))

    def crossed(e: Column) -> Column:
        return ((e.y1 > lat) != (e.y2 > lat)) & (lon < e.x1 + F.try_divide((lat - e.y1) * (e.x2 - e.x1), e.y2 - e.y1))

    return F.exists(edges, touches) | (F.size(F.filter(edges, crossed)) % 2 == 1)


def service_area_bookings(located: DataFrame, geojson: str) -> DataFrame:
    """Bookings, cancellations and mean fare of the pickups in each area; overlapping areas each count them.

    Bookings are added up per pickup point first, and the coordinate cache has few points. Only
    points inside the rectangle around a polygon are compared with its edges."""
    spark = located.sparkSession
    areas = read_areas(geojson)
    polygons = spark.createDataFrame(
        [(name, min(e[0] for e in p), min(e[1] for e in p), max(e[0] for e in p), max(e[1] for e in p), p)
         for name, parts in areas.items() for p in parts if p],
        "area string, west double, south double, east double, north double, "
        "edges array<struct<x1: double, y1: double, x2: double, y2: double>>")
    lon, lat = F.col("pickup_lon"), F.col("pickup_lat")
    points = located.where(lon.isNotNull() & lat.isNotNull()).groupBy("pickup_lon", "pickup_lat").agg(
        F.count("*").alias("bookings"), F.count_if(is_cancelled(F.col("status"))).alias("cancelled"),
        F.sum("fare").alias("fares"), F.count("fare").alias("n_fares"))
    near = (lon >= F.col("west") - _ON_EDGE) & (lon <= F.col("east") + _ON_EDGE) & (
        lat >= F.col("south") - _ON_EDGE) & (lat <= F.col("north") + _ON_EDGE)
    inside = points.join(polygons, near).where(_covers(F.col("edges"), lon, lat)).dropDuplicates(
        ["area", "pickup_lon", "pickup_lat"])
    found = inside.groupBy("area").agg(*[F.sum(c).alias(c) for c in ("bookings", "cancelled", "fares", "n_fares")])
    none = F.lit(0).cast("bigint")
    return spark.createDataFrame([(name,) for name in areas], "area string").join(found, "area", "left").select(
        "area", F.coalesce("bookings", none).alias("bookings"), F.coalesce("cancelled", none).alias("cancelled"),
        F.try_divide("fares", "n_fares").alias("avg_fare"))
