"""Booking KPIs, breakdowns and rankings, each over the clean bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import charts, metrics
from ridelens.plans import inputs
from ridelens.plans.sqltext import over_clean
from ridelens.session import scratch_path


def fleet_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vehicle type: bookings, cancellation rate, mean fare and distance."""
    return metrics.fleet_performance(inputs.clean(spark, base_dir))


def kpi_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline outcome volumes and rates, means and total revenue."""
    return metrics.kpi_summary(inputs.clean(spark, base_dir))


def dashboard_kpis(spark: SparkSession, base_dir: str, date_from=None, date_to=None,
                   vehicle=None, zone=None) -> DataFrame:
    """The KPI tiles over optionally filtered bookings; filters reach the
    scan as far as the deduplication allows."""
    df = metrics.filter_bookings(inputs.clean(spark, base_dir), date_from, date_to, vehicle, zone)
    return metrics.kpi_summary(df)


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.customer_retention(inputs.clean(spark, base_dir))


def filtered_chart_tables(spark: SparkSession, base_dir: str, date_from=None, date_to=None,
                          vehicle=None, zone=None) -> DataFrame:
    """Every chart of the dashboard under its filters. What the charts read of the
    selection is stored once, so that ten charts do not clean the export ten times."""
    path = scratch_path(spark, "chart-selection")
    selected = metrics.filter_bookings(inputs.clean(spark, base_dir), date_from, date_to, vehicle, zone)
    selected.select(*charts.CHART_COLUMNS).write.parquet(path)
    return charts.chart_tables(spark.read.parquet(path))


def status_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.status_breakdown(inputs.clean(spark, base_dir))


def vehicle_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.vehicle_volume(inputs.clean(spark, base_dir))


def daily_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.daily_trend(inputs.clean(spark, base_dir))


def volume_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.volume_by_hour(inputs.clean(spark, base_dir))


def cancel_rate_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.cancel_rate_by_hour(inputs.clean(spark, base_dir))


def volume_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.volume_by_weekday(inputs.clean(spark, base_dir))


def cancel_rate_by_vehicle(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.cancel_rate_by_vehicle(inputs.clean(spark, base_dir))


def payment_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.payment_share(inputs.clean(spark, base_dir))


def avg_fare_by_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.avg_fare_by_payment(inputs.clean(spark, base_dir))


def peak_vs_offpeak(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.peak_vs_offpeak(inputs.clean(spark, base_dir))


def weekend_vs_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.weekend_vs_weekday(inputs.clean(spark, base_dir))


def wait_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.wait_by_hour(inputs.clean(spark, base_dir))


def wait_by_zone_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.wait_by_zone_hour(inputs.clean(spark, base_dir))


def wait_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.wait_pivot(inputs.clean(spark, base_dir))


def rolling_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.rolling_ratings(inputs.clean(spark, base_dir))


def top_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.top_reasons(inputs.clean(spark, base_dir))


def top_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.top_zones(inputs.clean(spark, base_dir))


def busiest_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.busiest_hour(inputs.clean(spark, base_dir))


def worst_wait_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.worst_wait_hours(inputs.clean(spark, base_dir))


def best_covered_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.best_covered_zones(inputs.clean(spark, base_dir))


def headline_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.headline_findings(inputs.clean(spark, base_dir))


_CANCEL = "CASE WHEN contains(lower(status), 'cancel') THEN 1.0 ELSE 0.0 END"

FLEET_PERFORMANCE_SQL = over_clean(f"""
SELECT vehicle_type, count(*) AS bookings, avg({_CANCEL}) AS cancel_rate,
       avg(fare) AS avg_fare, avg(distance_km) AS avg_distance_km
FROM clean_bookings WHERE vehicle_type IS NOT NULL GROUP BY vehicle_type""")

_KPI_BODY = f"""
SELECT count(*) AS total_bookings,
       count(*) FILTER (WHERE status = 'Completed') AS completed,
       coalesce(count(*) FILTER (WHERE status = 'Completed') / nullif(count(*), 0), 0) AS completed_rate,
       count(*) FILTER (WHERE contains(lower(status), 'cancel')) AS cancelled,
       coalesce(count(*) FILTER (WHERE contains(lower(status), 'cancel')) / nullif(count(*), 0), 0) AS cancelled_rate,
       count(*) FILTER (WHERE customer_cancelled > 0) AS customer_cancelled,
       coalesce(count(*) FILTER (WHERE customer_cancelled > 0) / nullif(count(*), 0), 0) AS customer_cancel_rate,
       count(*) FILTER (WHERE driver_cancelled > 0) AS driver_cancelled,
       coalesce(count(*) FILTER (WHERE driver_cancelled > 0) / nullif(count(*), 0), 0) AS driver_cancel_rate,
       avg(fare) AS avg_fare, avg(distance_km) AS avg_distance_km,
       avg(driver_rating) AS avg_driver_rating, sum(fare) AS total_revenue
FROM clean_bookings"""

KPI_SUMMARY_SQL = over_clean(_KPI_BODY)
DASHBOARD_KPIS_SQL = KPI_SUMMARY_SQL

STATUS_BREAKDOWN_SQL = over_clean("""
SELECT status, count(*) AS bookings, count(*) / sum(count(*)) OVER () AS share
FROM clean_bookings WHERE status IS NOT NULL GROUP BY status""")

VEHICLE_VOLUME_SQL = over_clean("""
SELECT vehicle_type, count(*) AS bookings FROM clean_bookings
WHERE vehicle_type IS NOT NULL GROUP BY vehicle_type""")

DAILY_TREND_SQL = over_clean(f"""
SELECT booking_date, count(*) AS bookings, 100 * avg({_CANCEL}) AS cancel_pct
FROM clean_bookings WHERE booking_date IS NOT NULL GROUP BY booking_date""")

VOLUME_BY_HOUR_SQL = over_clean("""
SELECT hour_of_day, count(*) AS bookings FROM clean_bookings
WHERE hour_of_day IS NOT NULL GROUP BY hour_of_day""")

CANCEL_RATE_BY_HOUR_SQL = over_clean(f"""
SELECT hour_of_day, 100 * avg({_CANCEL}) AS cancel_pct FROM clean_bookings
WHERE hour_of_day IS NOT NULL GROUP BY hour_of_day""")

VOLUME_BY_WEEKDAY_SQL = over_clean("""
, d(day_index, day_of_week) AS (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'),
                                       (4, 'Friday'), (5, 'Saturday'), (6, 'Sunday')),
c AS (SELECT isodow(booking_date) - 1 AS day_index, count(*) AS bookings
      FROM clean_bookings WHERE booking_date IS NOT NULL GROUP BY 1)
SELECT d.day_index, d.day_of_week, c.bookings FROM d LEFT JOIN c USING (day_index)""")

CANCEL_RATE_BY_VEHICLE_SQL = over_clean(f"""
SELECT vehicle_type, 100 * avg({_CANCEL}) AS cancel_pct FROM clean_bookings
WHERE vehicle_type IS NOT NULL GROUP BY vehicle_type""")

PAYMENT_SHARE_SQL = over_clean("""
SELECT payment_method, count(*) AS bookings, count(*) / sum(count(*)) OVER () AS share
FROM clean_bookings WHERE payment_method IS NOT NULL AND lower(payment_method) <> 'null'
GROUP BY payment_method""")

AVG_FARE_BY_PAYMENT_SQL = over_clean("""
SELECT payment_method, avg(fare) AS avg_fare
FROM clean_bookings WHERE payment_method IS NOT NULL AND lower(payment_method) <> 'null'
GROUP BY payment_method""")

PEAK_VS_OFFPEAK_SQL = over_clean(f"""
SELECT avg({_CANCEL}) FILTER (WHERE peak_flag = 1) AS peak_cancel_rate,
       avg({_CANCEL}) FILTER (WHERE peak_flag <> 1 OR peak_flag IS NULL) AS offpeak_cancel_rate,
       avg({_CANCEL}) FILTER (WHERE peak_flag = 1)
         - avg({_CANCEL}) FILTER (WHERE peak_flag <> 1 OR peak_flag IS NULL) AS gap
FROM clean_bookings""")

WEEKEND_VS_WEEKDAY_SQL = over_clean("""
, c AS (SELECT count(*) FILTER (WHERE is_weekend = 1) AS weekend_rows,
               count(*) FILTER (WHERE is_weekend IS DISTINCT FROM 1) AS weekday_rows FROM clean_bookings)
SELECT weekend_rows, weekday_rows, weekend_rows / 2.0 AS weekend_per_day, weekday_rows / 5.0 AS weekday_per_day,
       CASE WHEN weekend_rows / 2.0 > weekday_rows / 5.0 THEN 'weekend' ELSE 'weekday' END AS busier
FROM c""")

WAIT_BY_HOUR_SQL = over_clean("""
SELECT hour_of_day, avg(vtat) AS avg_wait_min FROM clean_bookings
WHERE hour_of_day IS NOT NULL GROUP BY hour_of_day""")

_WAIT_ROWS = "vtat IS NOT NULL AND hour_of_day IS NOT NULL AND pickup_zone IS NOT NULL"

WAIT_BY_ZONE_HOUR_SQL = over_clean(f"""
SELECT pickup_zone, hour_of_day, count(*) AS n_rows, avg(vtat) AS avg_wait_min
FROM clean_bookings WHERE {_WAIT_ROWS} GROUP BY pickup_zone, hour_of_day""")

WAIT_PIVOT_SQL = over_clean(f"""
SELECT pickup_zone, {", ".join(f"avg(vtat) FILTER (WHERE hour_of_day = {h}) AS h{h:02d}" for h in range(24))}
FROM clean_bookings WHERE {_WAIT_ROWS} GROUP BY pickup_zone""")

ROLLING_RATINGS_SQL = over_clean("""
, d AS (SELECT booking_date, avg(driver_rating) AS daily_driver, avg(customer_rating) AS daily_customer
        FROM clean_bookings WHERE booking_date IS NOT NULL GROUP BY booking_date)
SELECT booking_date, daily_driver, daily_customer,
       CASE WHEN count(daily_driver) OVER w = 7 THEN avg(daily_driver) OVER w END AS rolling_driver,
       CASE WHEN count(daily_customer) OVER w = 7 THEN avg(daily_customer) OVER w END AS rolling_customer
FROM d WINDOW w AS (ORDER BY booking_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)""")

TOP_REASONS_SQL = over_clean("""
, r AS (SELECT 'customer' AS party, customer_reason AS reason FROM clean_bookings
          WHERE customer_reason IS NOT NULL AND lower(customer_reason) <> 'null'
        UNION ALL
        SELECT 'driver', driver_reason FROM clean_bookings
          WHERE driver_reason IS NOT NULL AND lower(driver_reason) <> 'null'),
c AS (SELECT party, reason, count(*) AS bookings FROM r GROUP BY party, reason),
k AS (SELECT party, CAST(row_number() OVER (PARTITION BY party ORDER BY bookings DESC, reason) AS INTEGER) AS rank,
             reason, bookings FROM c)
SELECT * FROM k WHERE rank <= 10""")

TOP_ZONES_SQL = over_clean(f"""
, z AS (SELECT pickup_zone, count(*) AS bookings, avg({_CANCEL}) AS cancel_rate
        FROM clean_bookings WHERE pickup_zone IS NOT NULL GROUP BY pickup_zone)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY bookings DESC, pickup_zone) AS INTEGER) AS rank,
                      pickup_zone, bookings, cancel_rate FROM z) WHERE rank <= 5""")

BUSIEST_HOUR_SQL = over_clean("""
SELECT hour_of_day, lpad(CAST(hour_of_day AS VARCHAR), 2, '0') || ':00' AS hour_label, count(*) AS bookings
FROM clean_bookings WHERE hour_of_day IS NOT NULL GROUP BY hour_of_day
ORDER BY bookings DESC, hour_of_day LIMIT 1""")

WORST_WAIT_HOURS_SQL = over_clean("""
, w AS (SELECT hour_of_day, avg(vtat) AS avg_wait_min FROM clean_bookings
        WHERE hour_of_day IS NOT NULL AND vtat IS NOT NULL GROUP BY hour_of_day)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY avg_wait_min DESC, hour_of_day) AS INTEGER) AS rank,
                      hour_of_day, lpad(CAST(hour_of_day AS VARCHAR), 2, '0') || ':00' AS hour_label,
                      avg_wait_min FROM w) WHERE rank <= 5""")

BEST_COVERED_ZONES_SQL = over_clean(f"""
, c AS (SELECT pickup_zone, CAST(count(DISTINCT hour_of_day) AS INTEGER) AS covered_hours
        FROM clean_bookings WHERE {_WAIT_ROWS} GROUP BY pickup_zone)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY covered_hours DESC, pickup_zone) AS INTEGER) AS rank,
                      pickup_zone, covered_hours FROM c) WHERE rank <= 20""")

HEADLINE_FINDINGS_SQL = over_clean(f"""
, cand AS (
  SELECT 'busiest_vehicle' AS finding, vehicle_type AS subject, CAST(count(*) AS DOUBLE) AS value
    FROM clean_bookings WHERE vehicle_type IS NOT NULL GROUP BY vehicle_type
  UNION ALL
  SELECT 'most_cancelled_vehicle', vehicle_type, avg({_CANCEL})
    FROM clean_bookings WHERE vehicle_type IS NOT NULL GROUP BY vehicle_type
  UNION ALL
  SELECT 'leading_cancel_party', 'customer', count(*) FILTER (WHERE customer_cancelled > 0) / count(*)
    FROM clean_bookings HAVING count(*) > 0
  UNION ALL
  SELECT 'leading_cancel_party', 'driver', count(*) FILTER (WHERE driver_cancelled > 0) / count(*)
    FROM clean_bookings HAVING count(*) > 0
  UNION ALL
  SELECT 'top_payment_method', payment_method, count(*) / sum(count(*)) OVER ()
    FROM clean_bookings WHERE payment_method IS NOT NULL AND lower(payment_method) <> 'null'
    GROUP BY payment_method
  UNION ALL
  SELECT 'top_pickup_zone', pickup_zone, count(*)
    FROM clean_bookings WHERE pickup_zone IS NOT NULL GROUP BY pickup_zone
  UNION ALL
  SELECT 'worst_wait_hour', lpad(CAST(hour_of_day AS VARCHAR), 2, '0') || ':00', avg(vtat)
    FROM clean_bookings WHERE hour_of_day IS NOT NULL GROUP BY hour_of_day HAVING avg(vtat) IS NOT NULL)
SELECT finding, subject, value FROM cand
QUALIFY row_number() OVER (PARTITION BY finding ORDER BY value DESC, subject) = 1""")

CUSTOMER_RETENTION_SQL = over_clean("""
, b AS (SELECT *, date_trunc('month', booking_date) AS m FROM clean_bookings
        WHERE customer_id IS NOT NULL AND booking_date IS NOT NULL),
first AS (SELECT customer_id, m AS cohort_month,
                 CASE WHEN status = 'Completed' THEN 'completed' WHEN contains(lower(status), 'cancel') THEN 'cancelled'
                      ELSE 'other' END AS first_outcome
          FROM b QUALIFY row_number() OVER (PARTITION BY customer_id
                                            ORDER BY booking_date, booking_time NULLS LAST, row_order) = 1),
sizes AS (SELECT cohort_month, first_outcome, count(*) AS customers FROM first GROUP BY 1, 2)
SELECT CAST(cohort_month AS DATE) AS cohort_month, first_outcome,
       CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_later, any_value(customers) AS customers,
       count(DISTINCT customer_id) AS active, count(DISTINCT customer_id) / any_value(customers) AS retention
FROM b JOIN first USING (customer_id) JOIN sizes USING (cohort_month, first_outcome) GROUP BY 1, 2, 3""")
