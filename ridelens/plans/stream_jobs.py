"""Streaming and incremental jobs run over a data folder's booking export.

Each job keeps its state and output in a fresh folder under the session's
shared checkpoint folder (``spark.checkpoint.dir``), consumes all lines
available now, and returns its result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.plans import inputs
from ridelens.plans.sqltext import clean_bookings_cte, over_clean
from ridelens.session import scratch_path
from ridelens.sources.tables import BOOKINGS_TABLE, PARTNER_TABLE, table_path
from ridelens.streaming import alert_history, fare_alerts, incremental_merge, live_demand, sessions
from ridelens.streaming.common import file_glob


def live_hourly_zone_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings per pickup zone and booking hour from the export read as a stream."""
    work = scratch_path(spark, "live-demand")
    live_demand.start_live_demand(spark, file_glob(table_path(base_dir, BOOKINGS_TABLE)), f"{work}/out", f"{work}/checkpoint")
    return live_demand.live_demand_result(spark, f"{work}/out")


def incremental_booking_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean table built by merging arrival days one batch run at a time."""
    work = scratch_path(spark, "booking-merge")
    incremental_merge.merge_batches(spark, inputs.raw_bookings(spark, base_dir), f"{work}/table", f"{work}/commits")
    return incremental_merge.merged_table(spark, f"{work}/table", f"{work}/commits")


def fare_outlier_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings whose fare is above the 28-day fence of their vehicle type."""
    work = scratch_path(spark, "fare-alerts")
    fare_alerts.start_fare_alerts(spark, file_glob(table_path(base_dir, BOOKINGS_TABLE)), f"{work}/state", f"{work}/checkpoint")
    return fare_alerts.fare_alerts_result(spark, f"{work}/state")


def fare_alert_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each fare alert over own and partner bookings as first raised, and whether late lines have withdrawn it."""
    work = scratch_path(spark, "alert-history")
    sources = [file_glob(table_path(base_dir, table)) for table in (BOOKINGS_TABLE, PARTNER_TABLE)]
    alert_history.start_alert_history(spark, sources, f"{work}/state", f"{work}/checkpoint")
    return alert_history.alert_history(spark, f"{work}/state")


def booking_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bursts of booking attempts per customer from the export read as a stream."""
    work = scratch_path(spark, "booking-sessions")
    sessions.start_booking_sessions(spark, file_glob(table_path(base_dir, BOOKINGS_TABLE)), f"{work}/log", f"{work}/checkpoint")
    return sessions.booking_sessions_result(spark, f"{work}/log")


_FIRST_ARRIVALS = "WITH " + clean_bookings_cte(extra=" ingest_ts,") + """,
firsts AS (
  SELECT * FROM typed_lines WHERE booking_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY ingest_ts, row_order) = 1)"""

BOOKING_SESSIONS_SQL = _FIRST_ARRIVALS + """,
timed AS (SELECT *, booking_date + CAST(booking_time AS TIME) AS bts FROM firsts
          WHERE booking_date IS NOT NULL AND booking_time IS NOT NULL AND customer_id IS NOT NULL),
counted AS (SELECT *, CASE WHEN bts <= lag(bts) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens FROM timed
            WHERE ingest_ts <= bts + INTERVAL 2 HOUR WINDOW w AS (PARTITION BY customer_id ORDER BY bts, booking_id)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY customer_id ORDER BY bts, booking_id) AS session FROM counted)
SELECT customer_id, min(bts) AS session_start, max(bts) AS last_attempt, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'Completed') AS completed
FROM numbered GROUP BY customer_id, session"""

LIVE_HOURLY_ZONE_DEMAND_SQL = _FIRST_ARRIVALS + """,
timed AS (SELECT *, booking_date + CAST(booking_time AS TIME) AS bts FROM firsts
          WHERE booking_date IS NOT NULL AND booking_time IS NOT NULL AND pickup_zone IS NOT NULL)
SELECT pickup_zone, date_trunc('hour', bts) AS window_start, count(*) AS bookings,
       count(*) FILTER (WHERE status = 'Completed') AS completed,
       count(*) FILTER (WHERE contains(lower(status), 'cancel')) AS cancelled
FROM timed WHERE ingest_ts <= bts + INTERVAL 2 HOUR
GROUP BY 1, 2"""

INCREMENTAL_BOOKING_MERGE_SQL = ("WITH " + clean_bookings_cte("CAST(ingest_ts AS DATE), row_order", " ingest_ts,")
                                 + "\nSELECT * EXCLUDE (ingest_ts) FROM clean_bookings")

FARE_OUTLIER_ALERTS_SQL = over_clean("""
, f AS (SELECT * FROM clean_bookings WHERE fare IS NOT NULL AND vehicle_type IS NOT NULL AND booking_date IS NOT NULL),
ref AS (
  SELECT b.booking_id, b.booking_date, b.vehicle_type, b.pickup_zone, b.fare,
         quantile_cont(r.fare, 0.25) AS q1, quantile_cont(r.fare, 0.75) AS q3
  FROM f b JOIN f r ON r.vehicle_type = b.vehicle_type
                   AND r.booking_date BETWEEN b.booking_date - 28 AND b.booking_date - 1
  GROUP BY b.row_order, b.booking_id, b.booking_date, b.vehicle_type, b.pickup_zone, b.fare)
SELECT booking_id, booking_date, vehicle_type, pickup_zone, fare, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM ref WHERE fare > q3 + 1.5 * (q3 - q1)""")
