"""Cleaning stage: the clean booking table and its data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import cleaning, quality
from ridelens.plans import inputs
from ridelens.plans.sqltext import clean_id, date, nt, num, over_clean, time
from ridelens.sources.tables import write_clean_bookings


def clean_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed, deduplicated row per booking with its derived features."""
    return inputs.clean(spark, base_dir)


def duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines before and after keeping one line per cleaned booking ID."""
    return cleaning.duplicate_report(inputs.raw_bookings(spark, base_dir))


def kpi_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four outcome rates against their business targets."""
    return quality.kpi_drift(inputs.clean(spark, base_dir))


def iqr_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles, fences and outlier counts of fare and reported distance."""
    return quality.iqr_outliers(inputs.clean(spark, base_dir))


def missingness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent missing per column of the clean table."""
    return quality.missingness_profile(inputs.clean(spark, base_dir))


def consistency_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings with a cancellation reason but no cancellation count."""
    return quality.consistency_summary(inputs.clean(spark, base_dir))


def dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and date span of the clean table."""
    return quality.dataset_profile(inputs.clean(spark, base_dir))


def filter_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicle types and pickup zones offered as dashboard filters."""
    return quality.filter_domains(inputs.clean(spark, base_dir))


def dropped_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes in later lines of a booking, which cleaning leaves out."""
    return cleaning.dropped_corrections(inputs.raw_bookings(spark, base_dir))


def source_value_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered values that the booking system's owners should mend."""
    return quality.source_value_errors(inputs.raw_bookings(spark, base_dir))


def run_cleaning_stage(spark: SparkSession, base_dir: str, clean_path: str) -> dict[str, DataFrame]:
    """Write the clean table as its next version and return the quality
    reports, each computed from the written table."""
    bookings = inputs.clean(spark, base_dir).drop(*cleaning.FEATURE_COLUMNS)
    stored = write_clean_bookings(bookings, clean_path, complete=cleaning.add_features)
    return {
        "duplicate_report": cleaning.duplicate_report(inputs.raw_bookings(spark, base_dir)),
        "kpi_drift": quality.kpi_drift(stored),
        "iqr_outliers": quality.iqr_outliers(stored),
        "missingness_profile": quality.missingness_profile(stored),
        "consistency_summary": quality.consistency_summary(stored),
    }


CLEAN_BOOKINGS_SQL = over_clean("SELECT * FROM clean_bookings")

DUPLICATE_REPORT_SQL = f"""
SELECT count(*) AS rows_before,
       count(DISTINCT bid) + max(CASE WHEN bid IS NULL THEN 1 ELSE 0 END) AS rows_after,
       count(*) - (count(DISTINCT bid) + max(CASE WHEN bid IS NULL THEN 1 ELSE 0 END)) AS rows_dropped
FROM (SELECT {clean_id('booking_id')} AS bid FROM ride_bookings)"""

KPI_DRIFT_SQL = over_clean("""
, rates AS (
  SELECT coalesce(avg(CASE WHEN status = 'Completed' THEN 1.0 ELSE 0.0 END), 0) AS success_rate,
         coalesce(avg(CASE WHEN contains(lower(status), 'cancel') THEN 1.0 ELSE 0.0 END), 0) AS cancel_rate,
         coalesce(avg(CASE WHEN customer_cancelled > 0 THEN 1.0 ELSE 0.0 END), 0) AS customer_cancel_rate,
         coalesce(avg(CASE WHEN driver_cancelled > 0 THEN 1.0 ELSE 0.0 END), 0) AS driver_cancel_rate
  FROM clean_bookings),
t(kpi, target) AS (VALUES ('success_rate', 0.6596), ('cancel_rate', 0.25),
                          ('customer_cancel_rate', 0.1915), ('driver_cancel_rate', 0.0745)),
a AS (UNPIVOT rates ON success_rate, cancel_rate, customer_cancel_rate, driver_cancel_rate
      INTO NAME kpi VALUE actual)
SELECT a.kpi, a.actual, CAST(t.target AS DOUBLE) AS target, abs(a.actual - t.target) AS gap,
       CASE WHEN abs(a.actual - t.target) > 0.05 THEN 'DRIFT' ELSE 'OK' END AS verdict
FROM a JOIN t USING (kpi)""")

IQR_OUTLIERS_SQL = over_clean("""
, v AS (SELECT 'fare' AS measure, fare AS value FROM clean_bookings WHERE fare IS NOT NULL
        UNION ALL SELECT 'distance_km', distance_km FROM clean_bookings WHERE distance_km IS NOT NULL),
q AS (SELECT measure, count(*) AS n_values, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM v GROUP BY measure),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q),
m(measure) AS (VALUES ('fare'), ('distance_km'))
SELECT m.measure, coalesce(f.n_values, 0) AS n_values, f.q1, f.q3, f.iqr, f.lower_fence, f.upper_fence,
       coalesce((SELECT count(*) FROM v WHERE v.measure = m.measure
                 AND (v.value < f.lower_fence OR v.value > f.upper_fence)), 0) AS n_outliers
FROM m LEFT JOIN f USING (measure)""")

MISSINGNESS_PROFILE_SQL = over_clean(
    "SELECT * FROM (" + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
        f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_pct FROM clean_bookings"
        for c in cleaning.CLEAN_COLUMNS) + ") WHERE n_null > 0")

CONSISTENCY_SUMMARY_SQL = over_clean("""
SELECT coalesce(sum(flag_cust_reason_no_cancel), 0) AS cust_reason_no_cancel,
       coalesce(sum(flag_driver_reason_no_cancel), 0) AS driver_reason_no_cancel
FROM clean_bookings""")

DATASET_PROFILE_SQL = over_clean("""
SELECT count(*) AS n_rows, min(booking_date) AS first_date, max(booking_date) AS last_date
FROM clean_bookings""")

FILTER_DOMAINS_SQL = over_clean("""
SELECT DISTINCT 'vehicle_type' AS domain, vehicle_type AS value FROM clean_bookings WHERE vehicle_type IS NOT NULL
UNION
SELECT DISTINCT 'pickup_zone', pickup_zone FROM clean_bookings WHERE pickup_zone IS NOT NULL""")

_UNREADABLE = {"booking_date": date, "booking_time": time} | dict.fromkeys(cleaning.NUMERIC_COLUMNS, num)
SOURCE_VALUE_ERRORS_SQL = (
    "WITH lines AS (SELECT * FROM ride_bookings QUALIFY row_number() OVER (PARTITION BY row_order) = 1), v AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS field, {c} AS value, 'unreadable' AS problem FROM lines WHERE {nt(c)} IS NOT NULL AND {parse(c)} IS NULL"
                         for c, parse in _UNREADABLE.items())
    + " UNION ALL " + " UNION ALL ".join(f"SELECT '{c}', {c}, 'spelling' FROM lines WHERE {nt(c)} IS NOT NULL"
                                         for c in quality.SPELLED_COLUMNS) + """),
c AS (SELECT field, value, problem, count(*) AS lines FROM v GROUP BY 1, 2, 3),
s AS (SELECT *, CASE WHEN problem = 'spelling' THEN first_value(value) OVER (
        PARTITION BY field, problem, lower(trim(value, E' \\t\\n\\x0B\\f\\r')) ORDER BY lines DESC, value) END AS suggested FROM c)
SELECT field, value, problem, suggested, lines FROM s WHERE problem = 'unreadable' OR value <> suggested""")
