"""Geocoding and mapping jobs: the coordinate cache, coordinates on
bookings, and the map layers built from located bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.operators import gazetteer as gz
from ridelens.operators import geo
from ridelens.operators.ranking import global_index
from ridelens.plans import inputs
from ridelens.plans.sqltext import CURRENT_GAZETTEER_CTE, haversine, over_clean, over_located
from ridelens.session import scratch_path
from ridelens.sources.tables import (read_clean_bookings, read_gazetteer_lines, table_versions, write_clean_bookings,
                                     write_version)

GEO_COLUMNS = ["booking_id", *gz.COORD_COLUMNS]


def current_gazetteer(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current cache entry per place name."""
    return inputs.gazetteer(spark, base_dir)


def distinct_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return gz.distinct_locations(inputs.clean(spark, base_dir))


def uncached_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return gz.uncached_locations(inputs.clean(spark, base_dir), inputs.gazetteer_lines(spark, base_dir))


def resolve_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    names = uncached_locations(spark, base_dir)
    return gz.resolve_locations(names, inputs.candidates(spark, base_dir))


def extend_gazetteer(spark: SparkSession, base_dir: str) -> DataFrame:
    return gz.extend_gazetteer(inputs.gazetteer(spark, base_dir), resolve_locations(spark, base_dir))


def geocode_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return gz.geocode_coverage(inputs.clean(spark, base_dir), inputs.gazetteer(spark, base_dir))


def merge_cached_coords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the clean table, then rewrite it with coordinates and distance checks from the cache alone."""
    clean_path = scratch_path(spark, "located-bookings")
    write_clean_bookings(inputs.clean(spark, base_dir), clean_path)
    return rewrite_with_cached_coords(spark, clean_path, inputs.gazetteer(spark, base_dir)).select(*GEO_COLUMNS)


def rewrite_with_cached_coords(spark: SparkSession, clean_path: str, cache: DataFrame) -> DataFrame:
    """The stored clean table's next version, with coordinates from ``cache``; no new name is resolved.

    Coordinates that the table has already are replaced, so a rerun gives the same rows."""
    return write_clean_bookings(gz.attach_coords(read_clean_bookings(spark, clean_path), cache), clean_path, in_folders=True)


def geocode_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coordinates from the cache extended with newly resolved names."""
    extended = extend_gazetteer(spark, base_dir)
    return gz.attach_coords(inputs.clean(spark, base_dir), extended).select(*GEO_COLUMNS)


def run_geocoding_stage(spark: SparkSession, base_dir: str, clean_path: str, gazetteer_path: str) -> dict[str, DataFrame]:
    """Resolve uncached names, store the extended cache, rewrite the clean
    table with coordinates, and return the coverage and drift reports.

    Both tables are kept in versions. The cache starts from the newest version
    that an earlier run stored, and is stored before the bookings: a rerun, or
    one after a stop, resolves only names that are still missing."""
    stored = read_clean_bookings(spark, clean_path)
    cache = cached_places(spark, base_dir, gazetteer_path)
    names = gz.uncached_locations(stored, cache)
    resolved = gz.resolve_locations(names, inputs.candidates(spark, base_dir))
    lines = global_index(gz.extend_gazetteer(cache, resolved), ["is_new", "location"], "cached_seq")
    write_version(lines.select("location", "lat", "lon", "cached_seq"), gazetteer_path)
    cache = cached_places(spark, base_dir, gazetteer_path)
    located = write_clean_bookings(gz.attach_coords(stored, cache), clean_path, in_folders=True)
    return {"geocode_coverage": gz.geocode_coverage(located, cache),
            "distance_drift_summary": gz.distance_drift_summary(located)}


def cached_places(spark: SparkSession, base_dir: str, gazetteer_path: str) -> DataFrame:
    """The coordinate cache that geocoding last stored, or else the delivered one."""
    versions = table_versions(spark, gazetteer_path)
    return gz.current_gazetteer(read_gazetteer_lines(spark, versions[-1])) if versions else inputs.gazetteer(spark, base_dir)


def distance_drift_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return gz.distance_drift_summary(inputs.located(spark, base_dir))


def zone_pair_distance_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return gz.zone_pair_drift(inputs.located(spark, base_dir))


def top_zone_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo.top_zone_bookings(inputs.clean(spark, base_dir))


def booking_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo.booking_sample(inputs.located(spark, base_dir))


def pickup_density(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo.pickup_density(inputs.located(spark, base_dir))


def assign_hex_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo.assign_hex_cells(inputs.located(spark, base_dir)).select("booking_id", "hex_q", "hex_r", "cell")


def _hex_stats(spark, base_dir):
    return geo.hex_stats(geo.assign_hex_cells(inputs.located(spark, base_dir)))


def hex_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return _hex_stats(spark, base_dir)


def dense_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo.dense_cells(_hex_stats(spark, base_dir))


def hex_color_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo.hex_color_scale(geo.dense_cells(_hex_stats(spark, base_dir)))


def hex_geometry(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo.hex_geometry(_hex_stats(spark, base_dir))


def hex_features(spark: SparkSession, base_dir: str) -> DataFrame:
    stats = _hex_stats(spark, base_dir)
    dense = geo.dense_cells(stats)
    return geo.hex_features(dense, geo.hex_geometry(dense), geo.hex_color_scale(dense))


def hex_map_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One GeoJSON FeatureCollection per map (demand, cancellation) of dense cells."""
    return geo.feature_collections(hex_features(spark, base_dir))


def top_hex_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    stats = _hex_stats(spark, base_dir)
    return geo.top_hex_cells(stats, geo.hex_geometry(stats))


def od_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo.od_flows(inputs.located(spark, base_dir))


def od_flow_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo.od_flow_weights(geo.od_flows(inputs.located(spark, base_dir)))


def hourly_zone_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo.hourly_zone_demand(inputs.located(spark, base_dir))


def zone_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo.zone_demand(geo.hourly_zone_demand(inputs.located(spark, base_dir)))


CURRENT_GAZETTEER_SQL = f"WITH {CURRENT_GAZETTEER_CTE}\nSELECT * FROM current_gazetteer"

DISTINCT_LOCATIONS_SQL = over_clean("""
SELECT pickup_zone AS location FROM clean_bookings WHERE pickup_zone IS NOT NULL
UNION SELECT drop_zone FROM clean_bookings WHERE drop_zone IS NOT NULL""")

_UNCACHED = """
, names AS (SELECT pickup_zone AS location FROM clean_bookings WHERE pickup_zone IS NOT NULL
            UNION SELECT drop_zone FROM clean_bookings WHERE drop_zone IS NOT NULL),
uncached AS (SELECT location FROM names WHERE location NOT IN (SELECT location FROM zone_gazetteer))"""

UNCACHED_LOCATIONS_SQL = over_clean(_UNCACHED + "\nSELECT location FROM uncached")

_RESOLVED = _UNCACHED + """,
resolved AS (
  SELECT u.location, c.lat, c.lon, c.rank,
         CASE WHEN c.lat BETWEEN 27.7 AND 29.0 AND c.lon BETWEEN 76.5 AND 77.8 THEN 'in_box'
              WHEN c.rank IS NOT NULL THEN 'fallback' ELSE 'none' END AS match_tier
  FROM uncached u LEFT JOIN geocode_candidates c USING (location)
  QUALIFY row_number() OVER (PARTITION BY u.location ORDER BY
      (c.lat BETWEEN 27.7 AND 29.0 AND c.lon BETWEEN 76.5 AND 77.8) DESC NULLS LAST, c.rank NULLS LAST) = 1)"""

RESOLVE_LOCATIONS_SQL = over_clean(_RESOLVED + "\nSELECT * FROM resolved")

_EXTENDED = _RESOLVED + "," + CURRENT_GAZETTEER_CTE + """,
extended AS (
  SELECT location, lat, lon, false AS is_new FROM current_gazetteer
  UNION ALL
  SELECT location, lat, lon, true FROM resolved WHERE location NOT IN (SELECT location FROM current_gazetteer))"""

EXTEND_GAZETTEER_SQL = over_clean(_EXTENDED + "\nSELECT * FROM extended")

GEOCODE_BOOKINGS_SQL = over_clean(_EXTENDED + f""",
g AS (
  SELECT b.booking_id, b.distance_km, p.lat AS pickup_lat, p.lon AS pickup_lon, d.lat AS drop_lat, d.lon AS drop_lon
  FROM clean_bookings b LEFT JOIN extended p ON b.pickup_zone = p.location
  LEFT JOIN extended d ON b.drop_zone = d.location),
h AS (SELECT *, {haversine('pickup_lat', 'pickup_lon', 'drop_lat', 'drop_lon')} AS haversine_km FROM g)
SELECT booking_id, pickup_lat, pickup_lon, drop_lat, drop_lon, haversine_km,
       CASE WHEN distance_km <> 0 THEN 100.0 * abs(haversine_km - distance_km) / distance_km END AS dist_deviation_pct
FROM h""")

GEOCODE_COVERAGE_SQL = over_clean("," + CURRENT_GAZETTEER_CTE + """
SELECT (SELECT count(*) FROM current_gazetteer) AS n_names,
       (SELECT count(*) FILTER (WHERE resolved) FROM current_gazetteer) AS n_resolved,
       count(*) AS n_bookings, count(g.location) AS n_located,
       coalesce(count(g.location) / nullif(count(*), 0), 0) AS located_rate
FROM clean_bookings b LEFT JOIN (SELECT location FROM current_gazetteer WHERE resolved) g
  ON b.pickup_zone = g.location""")

MERGE_CACHED_COORDS_SQL = over_located("""
SELECT booking_id, pickup_lat, pickup_lon, drop_lat, drop_lon, haversine_km, dist_deviation_pct
FROM located_bookings_dev""")

DISTANCE_DRIFT_SUMMARY_SQL = over_located("""
SELECT count(*) AS n_rows, count(dist_deviation_pct) AS n_measured,
       count(*) FILTER (WHERE dist_deviation_pct > 20) AS n_drift,
       coalesce(count(*) FILTER (WHERE dist_deviation_pct > 20) / nullif(count(*), 0), 0) AS drift_share_all,
       coalesce(count(*) FILTER (WHERE dist_deviation_pct > 20) / nullif(count(dist_deviation_pct), 0), 0)
         AS drift_share_measured
FROM located_bookings_dev""")

TOP_ZONE_BOOKINGS_SQL = over_clean("""
, z AS (SELECT pickup_zone, CAST(row_number() OVER (ORDER BY count(*) DESC, pickup_zone) AS INTEGER) AS zone_rank
        FROM clean_bookings WHERE pickup_zone IS NOT NULL GROUP BY pickup_zone)
SELECT b.booking_id, b.pickup_zone, b.booking_date, z.zone_rank
FROM clean_bookings b JOIN z USING (pickup_zone) WHERE z.zone_rank <= 5""")

_HEX = """
, hx AS (
  SELECT *, 6371.0 * radians(pickup_lon - 77.1) * cos(radians(28.6)) AS x,
            6371.0 * radians(pickup_lat - 28.6) AS y
  FROM located_bookings_dev WHERE pickup_lat IS NOT NULL AND pickup_lon IS NOT NULL),
fr AS (SELECT *, (x * sqrt(3) / 3 - y / 3) / 0.533 AS qf, (y * (2.0 / 3.0)) / 0.533 AS rf FROM hx),
rd AS (SELECT *, floor(qf + 0.5) AS q0, floor(rf + 0.5) AS r0, floor(-qf - rf + 0.5) AS s0 FROM fr),
cells AS (
  SELECT *,
    CAST(CASE WHEN abs(q0 - qf) > abs(r0 - rf) AND abs(q0 - qf) > abs(s0 - (-qf - rf)) THEN -r0 - s0 ELSE q0 END AS BIGINT) AS hex_q,
    CAST(CASE WHEN abs(q0 - qf) > abs(r0 - rf) AND abs(q0 - qf) > abs(s0 - (-qf - rf)) THEN r0
              WHEN abs(r0 - rf) > abs(s0 - (-qf - rf)) THEN -q0 - s0 ELSE r0 END AS BIGINT) AS hex_r
  FROM rd),
cellid AS (SELECT *, CAST(hex_q AS VARCHAR) || ':' || CAST(hex_r AS VARCHAR) AS cell FROM cells),
stats AS (
  SELECT cell, count(*) AS bookings,
         avg(CASE WHEN contains(lower(status), 'cancel') THEN 1.0 ELSE 0.0 END) AS cancel_rate,
         100 * avg(CASE WHEN contains(lower(status), 'cancel') THEN 1.0 ELSE 0.0 END) AS cancel_pct,
         avg(fare) AS avg_fare
  FROM cellid GROUP BY cell),
geom AS (
  SELECT cell, q, r,
         28.6 + degrees((1.5 * 0.533 * r) / 6371.0) AS centre_lat,
         77.1 + degrees((0.533 * sqrt(3) * (q + r / 2)) / (6371.0 * cos(radians(28.6)))) AS centre_lon,
         list_transform(range(0, 7), lambda i: [
           77.1 + degrees((0.533 * sqrt(3) * (q + r / 2) + 0.533 * cos(radians(30.0 + 60.0 * (i % 6))))
                          / (6371.0 * cos(radians(28.6)))),
           28.6 + degrees((1.5 * 0.533 * r + 0.533 * sin(radians(30.0 + 60.0 * (i % 6)))) / 6371.0)]) AS ring
  FROM (SELECT cell, CAST(split_part(cell, ':', 1) AS BIGINT) AS q, CAST(split_part(cell, ':', 2) AS BIGINT) AS r
        FROM stats))"""

ASSIGN_HEX_CELLS_SQL = over_located(_HEX + "\nSELECT booking_id, hex_q, hex_r, cell FROM cellid")
HEX_STATS_SQL = over_located(_HEX + "\nSELECT * FROM stats")
DENSE_CELLS_SQL = over_located(_HEX + "\nSELECT cell, bookings, cancel_pct, avg_fare FROM stats WHERE bookings >= 5")
HEX_GEOMETRY_SQL = over_located(_HEX + "\nSELECT cell, centre_lat, centre_lon, ring FROM geom")
HEX_COLOR_SCALE_SQL = over_located(_HEX + """,
dense AS (SELECT * FROM stats WHERE bookings >= 5),
lv AS (SELECT 'bookings' AS measure, cell, CAST(bookings AS DOUBLE) AS value FROM dense
       UNION ALL SELECT 'cancel_pct', cell, cancel_pct FROM dense),
b AS (SELECT measure, quantile_cont(value, 0.05) AS lo, quantile_cont(value, 0.95) AS hi FROM lv GROUP BY measure)
SELECT measure, cell, value,
       CASE WHEN value IS NULL THEN NULL WHEN hi = lo THEN 0.0
            ELSE (least(greatest(value, lo), hi) - lo) / (hi - lo) END AS scaled
FROM lv JOIN b USING (measure)""")
TOP_HEX_CELLS_SQL = over_located(_HEX + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY s.bookings DESC, s.cell) AS INTEGER) AS rank, s.cell, s.bookings,
         s.cancel_pct, s.avg_fare, g.centre_lat, g.centre_lon
  FROM stats s JOIN geom g USING (cell)) WHERE rank <= 10""")

_LOCATED_BOTH = ("pickup_lat IS NOT NULL AND pickup_lon IS NOT NULL AND drop_lat IS NOT NULL "
                 "AND drop_lon IS NOT NULL")

_OD = f"""
, od AS (
  SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, pickup_zone NULLS FIRST, drop_zone NULLS FIRST)
                AS INTEGER) AS rank,
           pickup_zone, drop_zone, pickup_lat, pickup_lon, drop_lat, drop_lon, count(*) AS trips
    FROM located_bookings_dev WHERE {_LOCATED_BOTH}
    GROUP BY pickup_zone, drop_zone, pickup_lat, pickup_lon, drop_lat, drop_lon) WHERE rank <= 15)"""

OD_FLOWS_SQL = over_located(_OD + "\nSELECT * FROM od")
OD_FLOW_WEIGHTS_SQL = over_located(_OD + """
SELECT rank, pickup_zone, drop_zone, trips,
       CAST(greatest(1, floor(12 * trips / max(trips) OVER ())) AS INTEGER) AS weight,
       0.4 + 0.5 * trips / max(trips) OVER () AS opacity
FROM od""")

_HOURLY = """
, hz AS (
  SELECT lpad(CAST(hour_of_day AS VARCHAR), 2, '0') AS hour_label, pickup_zone, pickup_lat, pickup_lon,
         count(*) AS rides
  FROM located_bookings_dev
  WHERE pickup_lat IS NOT NULL AND pickup_lon IS NOT NULL AND hour_of_day IS NOT NULL
  GROUP BY 1, 2, 3, 4)"""

HOURLY_ZONE_DEMAND_SQL = over_located(_HOURLY + "\nSELECT * FROM hz")
ZONE_DEMAND_SQL = over_located(_HOURLY + """
SELECT pickup_zone, pickup_lat, pickup_lon, sum(rides) AS rides FROM hz GROUP BY 1, 2, 3""")

ZONE_PAIR_DISTANCE_DRIFT_SQL = over_located("""
, m AS (SELECT pickup_zone, drop_zone, haversine_km, abs(haversine_km - distance_km) / distance_km * 100 AS dev
        FROM located_bookings WHERE haversine_km IS NOT NULL AND distance_km IS NOT NULL AND distance_km <> 0)
SELECT pickup_zone, drop_zone, count(*) AS n_measured, min(haversine_km) AS haversine_km,
       quantile_cont(dev, 0.5) AS median_deviation_pct
FROM m GROUP BY 1, 2""")
