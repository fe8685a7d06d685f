"""Great-circle distance and a flat hexagonal grid over one city region."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Hex grid: edge length in km (about 0.74 km2 per cell) and the projection
# origin (latitude, longitude) in degrees.
HEX_EDGE_KM = 0.533
HEX_ORIGIN = (28.6, 77.1)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius: float = EARTH_RADIUS_KM) -> Column:
    """2R·asin(sqrt(a)), a = sin²(Δφ/2) + cos φ1 cos φ2 sin²(Δλ/2); NULL if any input is."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2 * radius) * F.asin(F.sqrt(a))


def deviation_pct(measured: Column, reported: Column) -> Column:
    """100·|measured − reported| / reported; NULL when reported is NULL or 0."""
    return F.when(reported != 0, F.lit(100.0) * F.abs(measured - reported) / reported)


def to_plane(lat: Column, lon: Column, origin=HEX_ORIGIN, radius: float = EARTH_RADIUS_KM):
    """Equirectangular projection about the origin, in km."""
    lat0, lon0 = origin
    x = F.lit(radius) * F.radians(lon - F.lit(lon0)) * F.lit(math.cos(math.radians(lat0)))
    y = F.lit(radius) * F.radians(lat - F.lit(lat0))
    return x, y


def hex_axial(lat: Column, lon: Column, edge_km: float = HEX_EDGE_KM, origin=HEX_ORIGIN):
    """Axial (q, r) of the pointy-top hexagon whose centre is nearest the point.

    Fractional axial coordinates are cube-rounded: the coordinate with the
    largest rounding error is recomputed from the other two.
    """
    x, y = to_plane(lat, lon, origin)
    qf = (x * F.lit(math.sqrt(3) / 3) - y / 3) / F.lit(edge_km)
    rf = (y * F.lit(2.0 / 3.0)) / F.lit(edge_km)
    sf = -qf - rf
    q = F.floor(qf + 0.5)
    r = F.floor(rf + 0.5)
    s = F.floor(sf + 0.5)
    dq, dr, ds = F.abs(q - qf), F.abs(r - rf), F.abs(s - sf)
    q_fixed = F.when((dq > dr) & (dq > ds), -r - s).otherwise(q)
    r_fixed = F.when((dq > dr) & (dq > ds), r).when(dr > ds, -q - s).otherwise(r)
    return q_fixed.cast("bigint"), r_fixed.cast("bigint")


def hex_cell_id(q: Column, r: Column) -> Column:
    return F.concat(q.cast("string"), F.lit(":"), r.cast("string"))


def hex_centre(q: Column, r: Column, edge_km: float = HEX_EDGE_KM, origin=HEX_ORIGIN,
               radius: float = EARTH_RADIUS_KM):
    """Centre (lat, lon) in degrees of cell (q, r)."""
    x = F.lit(edge_km * math.sqrt(3)) * (q + r / 2)
    y = F.lit(1.5 * edge_km) * r
    return plane_to_latlon(x, y, origin, radius)


def plane_to_latlon(x: Column, y: Column, origin=HEX_ORIGIN, radius: float = EARTH_RADIUS_KM):
    lat0, lon0 = origin
    lat = F.lit(lat0) + F.degrees(y / F.lit(radius))
    lon = F.lit(lon0) + F.degrees(x / F.lit(radius * math.cos(math.radians(lat0))))
    return lat, lon


def hex_ring(q: Column, r: Column, edge_km: float = HEX_EDGE_KM, origin=HEX_ORIGIN,
             radius: float = EARTH_RADIUS_KM) -> Column:
    """Closed ring of seven [lon, lat] corners: corners 0..5 at 30° + 60°·i, then 0 again."""
    cx = F.lit(edge_km * math.sqrt(3)) * (q + r / 2)
    cy = F.lit(1.5 * edge_km) * r

    def corner(i: Column) -> Column:
        angle = F.radians(F.lit(30.0) + F.lit(60.0) * (i % 6))
        lat, lon = plane_to_latlon(cx + F.lit(edge_km) * F.cos(angle),
                                   cy + F.lit(edge_km) * F.sin(angle), origin, radius)
        return F.array(lon, lat)

    return F.transform(F.sequence(F.lit(0), F.lit(6)), corner)
