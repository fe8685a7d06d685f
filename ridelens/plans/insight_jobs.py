"""Customers, routes, places and precomputed KPIs: questions that one booking alone can't answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import areas, metrics, reach, trips, zone_names
from ridelens.operators.cleaning import clean_bookings
from ridelens.plans import inputs
from ridelens.plans.sqltext import cancelled, over_clean, over_located
from ridelens.session import scratch_path

# The areas served unless others are given: the centre, everything around it, and a corridor of two parts across both.
SERVICE_AREAS = """{"type": "FeatureCollection", "features": [
  {"type": "Feature", "properties": {"name": "centre"}, "geometry": {"type": "Polygon", "coordinates":
    [[[77.0, 28.5], [77.2, 28.5], [77.2, 28.7], [77.0, 28.7], [77.0, 28.5]]]}},
  {"type": "Feature", "properties": {"name": "outskirts"}, "geometry": {"type": "Polygon", "coordinates":
    [[[76.5, 27.7], [77.8, 27.7], [77.8, 29.0], [76.5, 29.0], [76.5, 27.7]],
     [[77.0, 28.5], [77.0, 28.7], [77.2, 28.7], [77.2, 28.5], [77.0, 28.5]]]}},
  {"type": "Feature", "properties": {"name": "corridor"}, "geometry": {"type": "MultiPolygon", "coordinates":
    [[[[76.8, 28.3], [77.2, 28.3], [76.8, 28.7], [76.8, 28.3]]],
     [[[77.4, 28.8], [77.0, 28.8], [77.4, 28.4], [77.4, 28.8]]]]}}]}"""


def rebooking_after_cancel(spark: SparkSession, base_dir: str) -> DataFrame:
    """How soon customers book again after a cancellation, and how that ends."""
    return trips.rebooking_after_cancel(inputs.clean(spark, base_dir))


def fare_vs_last_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each fare beside the latest earlier one of the same route and vehicle type."""
    return trips.fare_vs_last_trip(inputs.clean(spark, base_dir))


def peak_waiting_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most customers waiting at once, per pickup zone and day."""
    return trips.peak_waiting_customers(inputs.clean(spark, base_dir))


def booking_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's KPIs for every combination of month, vehicle type and zone, with subtotals."""
    return metrics.booking_cube(inputs.clean(spark, base_dir))


def customer_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customers of the last day, week and month at each date, from stored daily summaries."""
    path = scratch_path(spark, "daily-customers")
    reach.write_daily_customers(inputs.clean(spark, base_dir), path)
    return reach.customer_reach(reach.read_daily_customers(spark, path))


def service_area_bookings(spark: SparkSession, base_dir: str, geojson: str = SERVICE_AREAS) -> DataFrame:
    """Bookings, cancellations and mean fare per service area."""
    return areas.service_area_bookings(inputs.located(spark, base_dir), geojson)


def zone_rename_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zone names of our own and of partner bookings that may mean one place."""
    both = inputs.raw_bookings(spark, base_dir).unionByName(inputs.partner_bookings(spark, base_dir))
    return zone_names.zone_rename_candidates(clean_bookings(both), inputs.gazetteer(spark, base_dir))


_TIMED = "booking_date IS NOT NULL AND booking_time IS NOT NULL"

REBOOKING_AFTER_CANCEL_SQL = over_clean(f"""
, b AS (SELECT *, booking_date + CAST(booking_time AS TIME) AS ts FROM clean_bookings
        WHERE customer_id IS NOT NULL AND {_TIMED}),
n AS (SELECT *, lead(ts) OVER w AS next_ts, lead(status) OVER w AS next_status FROM b
      WINDOW w AS (PARTITION BY customer_id ORDER BY ts, row_order))
SELECT booking_id, customer_id, status, next_ts IS NOT NULL AS rebooked,
       date_diff('second', ts, next_ts) / 60.0 AS minutes_to_next, next_status
FROM n WHERE {cancelled()}""")

FARE_VS_LAST_TRIP_SQL = over_clean(f"""
, b AS (SELECT *, booking_date + CAST(booking_time AS TIME) AS ts FROM clean_bookings
        WHERE fare IS NOT NULL AND pickup_zone IS NOT NULL AND drop_zone IS NOT NULL AND vehicle_type IS NOT NULL AND {_TIMED}),
n AS (SELECT *, lag(fare) OVER w AS last_fare, lag(ts) OVER w AS last_booked_at FROM b
      WINDOW w AS (PARTITION BY pickup_zone, drop_zone, vehicle_type ORDER BY ts, row_order))
SELECT booking_id, fare, last_fare, last_booked_at, CASE WHEN last_fare <> 0 THEN fare / last_fare END AS fare_ratio FROM n""")

# Every wait is compared with all others of its zone that go on at that moment.
PEAK_WAITING_CUSTOMERS_SQL = over_clean(f"""
, b AS (SELECT pickup_zone, booking_date AS ds, booking_date + CAST(booking_time AS TIME) AS s,
               to_seconds(CAST(round(vtat * 60) AS BIGINT)) AS wait
        FROM clean_bookings WHERE pickup_zone IS NOT NULL AND {_TIMED} AND vtat > 0),
w AS (SELECT *, s + wait AS e FROM b WHERE wait > INTERVAL 0 SECOND),
d AS (SELECT pickup_zone, ds, count(*) AS waits FROM w GROUP BY 1, 2),
m AS (SELECT DISTINCT pickup_zone, ds, s AS moment FROM w UNION SELECT pickup_zone, ds, CAST(ds AS TIMESTAMP) FROM d),
c AS (SELECT m.pickup_zone, m.ds, m.moment, count(w.s) AS n
      FROM m LEFT JOIN w ON w.pickup_zone = m.pickup_zone AND w.s <= m.moment AND w.e > m.moment GROUP BY 1, 2, 3)
SELECT pickup_zone, ds, waits, n AS max_waiting, moment AS peak_at FROM c JOIN d USING (pickup_zone, ds)
QUALIFY row_number() OVER (PARTITION BY pickup_zone, ds ORDER BY n DESC, moment) = 1""")

BOOKING_CUBE_SQL = over_clean(f"""
, b AS (SELECT *, CAST(date_trunc('month', booking_date) AS DATE) AS booked_month FROM clean_bookings)
SELECT grouping(booked_month) = 0 AS by_month, grouping(vehicle_type) = 0 AS by_vehicle, grouping(pickup_zone) = 0 AS by_zone,
       booked_month AS month, vehicle_type, pickup_zone, count(*) AS total_bookings,
       count(*) FILTER (WHERE status = 'Completed') AS completed,
       coalesce(count(*) FILTER (WHERE status = 'Completed') / nullif(count(*), 0), 0) AS completed_rate,
       count(*) FILTER (WHERE {cancelled()}) AS cancelled,
       coalesce(count(*) FILTER (WHERE {cancelled()}) / nullif(count(*), 0), 0) AS cancelled_rate,
       count(*) FILTER (WHERE customer_cancelled > 0) AS customer_cancelled,
       coalesce(count(*) FILTER (WHERE customer_cancelled > 0) / nullif(count(*), 0), 0) AS customer_cancel_rate,
       count(*) FILTER (WHERE driver_cancelled > 0) AS driver_cancelled,
       coalesce(count(*) FILTER (WHERE driver_cancelled > 0) / nullif(count(*), 0), 0) AS driver_cancel_rate,
       avg(fare) AS avg_fare, avg(distance_km) AS avg_distance_km, avg(driver_rating) AS avg_driver_rating,
       sum(fare) AS total_revenue
FROM b GROUP BY CUBE (booked_month, vehicle_type, pickup_zone)""")

# Exact counts, which the summaries come close to.
CUSTOMER_REACH_SQL = over_clean("""
, b AS (SELECT DISTINCT customer_id, booking_date FROM clean_bookings WHERE customer_id IS NOT NULL AND booking_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(booking_date), max(booking_date), INTERVAL 1 DAY)) AS DATE) AS ds FROM b)
SELECT ds, count(DISTINCT customer_id) FILTER (WHERE booking_date = ds) AS customers_1d,
       count(DISTINCT customer_id) FILTER (WHERE booking_date > ds - 7) AS customers_7d,
       count(DISTINCT customer_id) AS customers_30d
FROM days LEFT JOIN b ON booking_date BETWEEN ds - 29 AND ds GROUP BY ds""")

# The shapes of SERVICE_AREAS as conditions.
SERVICE_AREA_BOOKINGS_SQL = over_located(f"""
, a(area) AS (VALUES ('centre'), ('outskirts'), ('corridor')),
p AS (SELECT *, pickup_lon AS x, pickup_lat AS y FROM located_bookings_dev WHERE pickup_lat IS NOT NULL AND pickup_lon IS NOT NULL),
h AS (SELECT a.area, p.status, p.fare, p.x FROM a LEFT JOIN p ON CASE area
        WHEN 'centre' THEN x BETWEEN 77.0 AND 77.2 AND y BETWEEN 28.5 AND 28.7
        WHEN 'outskirts' THEN x BETWEEN 76.5 AND 77.8 AND y BETWEEN 27.7 AND 29.0
                              AND NOT (x > 77.0 AND x < 77.2 AND y > 28.5 AND y < 28.7)
        ELSE (x >= 76.8 AND y >= 28.3 AND x + y <= 105.5 + 1e-9) OR (x <= 77.4 AND y <= 28.8 AND x + y >= 105.8 - 1e-9) END)
SELECT area, count(x) AS bookings, count(x) FILTER (WHERE {cancelled()}) AS cancelled, avg(fare) AS avg_fare FROM h GROUP BY area""")
