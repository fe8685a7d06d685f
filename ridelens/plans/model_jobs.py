"""Distribution, anomaly and forecasting jobs over clean bookings."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.operators import anomaly, cancel_risk, distributions, forecast, geo, metrics
from ridelens.plans import inputs
from ridelens.plans.sqltext import over_clean
from ridelens.session import checkpoint_root, scratch_path


# Distributions

def fare_distance_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.fare_distance_histograms(inputs.clean(spark, base_dir))


def fare_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.fare_box_stats(inputs.clean(spark, base_dir))


def approx_fare_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.approx_fare_quantiles(inputs.clean(spark, base_dir))


def rating_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.rating_correlation(inputs.clean(spark, base_dir))


def rating_density(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.rating_density(inputs.clean(spark, base_dir))


def rating_hexbin(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.rating_hexbin(inputs.clean(spark, base_dir))


# Anomalies

def _z(spark, base_dir):
    return anomaly.standardize(inputs.clean(spark, base_dir))


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return _z(spark, base_dir).select("booking_id", *anomaly.Z_NAMES)


def isolation_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Isolation-forest score and 2% flag per complete booking."""
    scores = anomaly.isolation_scores(_z(spark, base_dir))
    return anomaly.flag_anomalies(scores)


def _stand_in(spark, base_dir, *kept, approx=False):
    """Flagged scores by booking ID, with the ``kept`` columns: scored rows are stored, so they hold no others."""
    scored = anomaly.distance_score(_z(spark, base_dir)).select("booking_id", *kept, "anomaly_score")
    return anomaly.flag_anomalies(scored, approx=approx)


def flag_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stand_in(spark, base_dir).select("booking_id", "anomaly_score", "anomaly_flag")


def approx_anomaly_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stand_in(spark, base_dir, approx=True).select("booking_id", "anomaly_score", "anomaly_flag")


def _attached(spark, base_dir):
    clean = inputs.clean(spark, base_dir)
    return anomaly.attach_scores(clean, _stand_in(spark, base_dir))


def attach_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return _attached(spark, base_dir).select("booking_id", "anomaly_flag", "anomaly_score")


def anomaly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return anomaly.anomaly_summary(_attached(spark, base_dir))


def anomalous_bookings(spark: SparkSession, base_dir: str, date_from=None, date_to=None, vehicle=None,
                       zone=None) -> DataFrame:
    scored = metrics.filter_bookings(_attached(spark, base_dir), date_from, date_to, vehicle, zone)
    return anomaly.anomalous_bookings(scored)


def anomaly_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    return anomaly.anomaly_histograms(_stand_in(spark, base_dir, "fare", "distance_km"))


# Forecasting

def zone_daily_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.zone_daily_series(inputs.clean(spark, base_dir))


def _eligible(spark, base_dir, k=5, min_days=30):
    clean = inputs.clean(spark, base_dir)
    zones = geo.top_zone_bookings(clean, k).select("pickup_zone").distinct()
    return forecast.eligible_series(forecast.zone_daily_series(clean), zones, min_days)


def eligible_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return _eligible(spark, base_dir)


def forecast_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.forecast_frame(_eligible(spark, base_dir))


def forecast_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    series = _eligible(spark, base_dir)
    return forecast.forecast_demand(series, forecast.forecast_frame(series))


def forecast_holdout_error(spark: SparkSession, base_dir: str, history: str | None = None) -> DataFrame:
    """The forecast's error on each zone's last 30 days when fitted without them.

    ``history`` names a folder that collects the errors of all runs, each under
    its time; without one, that is ``forecast-errors`` in the shared checkpoint folder."""
    folder = f"{history or os.path.join(checkpoint_root(spark), 'forecast-errors')}/run={datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    forecast.holdout_error(_eligible(spark, base_dir)).write.parquet(folder)
    return spark.read.parquet(folder)


def gap_filled_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily demand of every pickup zone without gaps, and a forecast of the next 30 days."""
    stored = scratch_path(spark, "zone-series")
    forecast.zone_daily_series(inputs.clean(spark, base_dir)).write.parquet(stored)
    return forecast.forecast_gap_filled(forecast.gap_filled(spark.read.parquet(stored)))


def driver_shift_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides to expect in the peak windows of the next two days, zone by zone."""
    series = _eligible(spark, base_dir)
    return forecast.driver_shift_plan(inputs.clean(spark, base_dir),
                                      forecast.forecast_demand(series, forecast.forecast_frame(series)), series)


def cancel_risk_scores(spark: SparkSession, base_dir: str, days: int = 30, folder: str | None = None) -> DataFrame:
    """Each booking's chance of being cancelled on the last ``days`` calendar days, learned from all days before.

    ``folder`` gets the ``model`` and its ``log_loss`` beside that of the constant share of cancelled bookings;
    without one, a new folder under the shared checkpoint folder does. The chance is NULL when there are no earlier bookings."""
    folder = folder or scratch_path(spark, "cancel-risk")
    cancel_risk.known_when_booked(inputs.clean(spark, base_dir)).write.parquet(f"{folder}/bookings")
    bookings = spark.read.parquet(f"{folder}/bookings")
    last = bookings.agg(F.max("booking_date")).first()[0]
    recent = F.col("booking_date") > F.date_sub(F.lit(last).cast("date"), days)
    earlier = bookings.where(~recent)
    share = earlier.agg(F.avg(F.col("cancelled").cast("double"))).first()[0]
    if share is None:
        return bookings.select("booking_id", "booking_date", "cancelled", F.lit(None).cast("double").alias("cancel_probability"))
    model = cancel_risk.fit_cancel_risk(earlier)
    model.write().save(f"{folder}/model")
    scored = cancel_risk.cancel_risk(model, bookings.where(recent))
    cancel_risk.log_loss(scored, share).write.parquet(f"{folder}/log_loss")
    return scored


def _stand_in_forecast(spark, base_dir):
    series = _eligible(spark, base_dir)
    return forecast.weekday_profile_forecast(forecast.forecast_frame(series), series), series


def latest_forecast(spark: SparkSession, base_dir: str, per_zone: bool = True) -> DataFrame:
    fc, _ = _stand_in_forecast(spark, base_dir)
    return forecast.latest_forecast(fc, per_zone)


def forecast_vs_actual(spark: SparkSession, base_dir: str, zone: str | None = None) -> DataFrame:
    fc, series = _stand_in_forecast(spark, base_dir)
    return forecast.forecast_vs_actual(fc, series, zone)


# Reference SQL

def histogram_sql(values: str, groups: list[str], bins: str) -> str:
    """Histogram of ``value`` per group over a CTE named ``values``; ``bins``
    is an integer or a per-group column."""
    g = ", ".join(groups)
    group_by = g if bins.isdigit() else f"{g}, {bins}"
    on = " AND ".join(f"v.{c} = e.{c}" for c in groups)
    return f"""
, ext AS (SELECT {g}, {bins} AS nb, min(value) AS mn, max(value) AS mx, count(*) AS n FROM {values}
          GROUP BY {group_by}),
ext2 AS (SELECT *, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi
         FROM ext),
ext3 AS (SELECT *, (hi - lo) / CAST(nb AS DOUBLE) AS w FROM ext2),
b0 AS (SELECT e.*, v.value, least(greatest(floor((v.value - e.lo) / e.w), 0), e.nb - 1) AS g0
       FROM {values} v JOIN ext3 e ON {on}),
b1 AS (SELECT *, CASE WHEN g0 > 0 AND value < lo + g0 * w THEN g0 - 1 ELSE g0 END AS g1 FROM b0),
b2 AS (SELECT *, CAST(CASE WHEN g1 < nb - 1 AND value >= lo + (g1 + 1) * w THEN g1 + 1 ELSE g1 END AS INTEGER) AS bin
       FROM b1),
cnt AS (SELECT {g}, bin, count(*) AS c FROM b2 GROUP BY {g}, bin),
grid AS (SELECT {g}, lo, hi, w, n, nb, CAST(unnest(range(0, nb)) AS INTEGER) AS bin FROM ext3)
SELECT {", ".join(f"grid.{c}" for c in groups)}, grid.bin, lo + grid.bin * w AS bin_lo,
       CASE WHEN grid.bin = nb - 1 THEN hi ELSE lo + (grid.bin + 1) * w END AS bin_hi,
       coalesce(c, 0) AS count, coalesce(c, 0) / (n * w) AS density
FROM grid LEFT JOIN cnt USING ({g}, bin)"""


FARE_DISTANCE_HISTOGRAMS_SQL = over_clean("""
, lv AS (SELECT 'fare' AS measure, vehicle_type, fare AS value FROM clean_bookings
         WHERE vehicle_type IS NOT NULL AND fare IS NOT NULL
         UNION ALL SELECT 'distance_km', vehicle_type, distance_km FROM clean_bookings
         WHERE vehicle_type IS NOT NULL AND distance_km IS NOT NULL),
p AS (SELECT measure, vehicle_type, quantile_cont(value, 0.99) AS p99 FROM lv GROUP BY 1, 2),
kept AS (SELECT lv.* FROM lv JOIN p USING (measure, vehicle_type) WHERE lv.value < p.p99)"""
    + histogram_sql("kept", ["measure", "vehicle_type"], "50"))

FARE_BOX_STATS_SQL = over_clean("""
, f AS (SELECT vehicle_type, fare FROM clean_bookings WHERE vehicle_type IS NOT NULL AND fare IS NOT NULL),
q AS (SELECT vehicle_type, count(*) AS n_values, quantile_cont(fare, 0.25) AS q1, quantile_cont(fare, 0.5) AS median,
             quantile_cont(fare, 0.75) AS q3 FROM f GROUP BY vehicle_type),
qf AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT qf.vehicle_type, n_values, q1, median, q3,
       min(fare) FILTER (WHERE fare >= lf AND fare <= uf) AS lower_whisker,
       max(fare) FILTER (WHERE fare >= lf AND fare <= uf) AS upper_whisker,
       count(*) FILTER (WHERE fare < lf OR fare > uf) AS n_outliers
FROM qf JOIN f USING (vehicle_type) GROUP BY qf.vehicle_type, n_values, q1, median, q3""")

RATING_CORRELATION_SQL = over_clean("""
, p AS (SELECT driver_rating AS x, customer_rating AS y FROM clean_bookings WHERE driver_rating > 0 AND customer_rating > 0)
SELECT count(*) AS n_pairs,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS pearson_r
FROM p""")

RATING_DENSITY_SQL = over_clean("""
, p AS (SELECT driver_rating AS x, customer_rating AS y FROM clean_bookings WHERE driver_rating > 0 AND customer_rating > 0),
e AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM p),
e2 AS (SELECT CASE WHEN x0 = x1 THEN x0 - 0.5 ELSE x0 END AS xl, CASE WHEN x0 = x1 THEN x1 + 0.5 ELSE x1 END AS xh,
              CASE WHEN y0 = y1 THEN y0 - 0.5 ELSE y0 END AS yl, CASE WHEN y0 = y1 THEN y1 + 0.5 ELSE y1 END AS yh FROM e),
e3 AS (SELECT *, (xh - xl) / 20.0 AS xw, (yh - yl) / 20.0 AS yw FROM e2),
g0 AS (SELECT p.*, e3.*, least(greatest(floor((x - xl) / xw), 0), 19) AS xa, least(greatest(floor((y - yl) / yw), 0), 19) AS ya
       FROM p, e3),
g1 AS (SELECT *, CASE WHEN xa > 0 AND x < xl + xa * xw THEN xa - 1 ELSE xa END AS xb,
                 CASE WHEN ya > 0 AND y < yl + ya * yw THEN ya - 1 ELSE ya END AS yb FROM g0),
g2 AS (SELECT *, CAST(CASE WHEN xb < 19 AND x >= xl + (xb + 1) * xw THEN xb + 1 ELSE xb END AS INTEGER) AS x_bin,
                 CAST(CASE WHEN yb < 19 AND y >= yl + (yb + 1) * yw THEN yb + 1 ELSE yb END AS INTEGER) AS y_bin FROM g1)
SELECT x_bin, y_bin, xl + x_bin * xw AS x_lo, CASE WHEN x_bin = 19 THEN xh ELSE xl + (x_bin + 1) * xw END AS x_hi,
       yl + y_bin * yw AS y_lo, CASE WHEN y_bin = 19 THEN yh ELSE yl + (y_bin + 1) * yw END AS y_hi, count(*) AS count
FROM g2 GROUP BY x_bin, y_bin, xl, xh, xw, yl, yh, yw""")

_Z = """
, cr AS (SELECT * FROM clean_bookings WHERE fare IS NOT NULL AND distance_km IS NOT NULL AND hour_of_day IS NOT NULL),
st AS (SELECT avg(fare) AS mf, stddev_pop(fare) AS sf, avg(distance_km) AS md, stddev_pop(distance_km) AS sd,
              avg(hour_of_day) AS mh, stddev_pop(hour_of_day) AS sh FROM cr),
z AS (SELECT cr.*, CASE WHEN sf = 0 THEN 0.0 ELSE (fare - mf) / sf END AS z_fare,
             CASE WHEN sd = 0 THEN 0.0 ELSE (distance_km - md) / sd END AS z_distance,
             CASE WHEN sh = 0 THEN 0.0 ELSE (hour_of_day - mh) / sh END AS z_hour FROM cr, st),
sc AS (SELECT *, -(z_fare * z_fare + z_distance * z_distance + z_hour * z_hour) AS anomaly_score FROM z),
thr AS (SELECT quantile_cont(anomaly_score, 0.02) AS q FROM sc),
fl AS (SELECT sc.*, CASE WHEN anomaly_score < q THEN -1 ELSE 1 END AS anomaly_flag FROM sc, thr),
att AS (SELECT b.*, fl.anomaly_flag, fl.anomaly_score FROM clean_bookings b
        LEFT JOIN fl ON b.booking_id IS NOT DISTINCT FROM fl.booking_id)"""

STANDARDIZE_FEATURES_SQL = over_clean(_Z + "\nSELECT booking_id, z_fare, z_distance, z_hour FROM z")
FLAG_ANOMALIES_SQL = over_clean(_Z + "\nSELECT booking_id, anomaly_score, anomaly_flag FROM fl")
ATTACH_SCORES_SQL = over_clean(_Z + "\nSELECT booking_id, anomaly_flag, anomaly_score FROM att")
ANOMALY_SUMMARY_SQL = over_clean(_Z + """
SELECT count(*) AS n_rows, count(anomaly_flag) AS n_scored, count(*) FILTER (WHERE anomaly_flag = -1) AS n_anomalies,
       coalesce(count(*) FILTER (WHERE anomaly_flag = -1) / nullif(count(anomaly_flag), 0), 0) AS share_scored,
       coalesce(count(*) FILTER (WHERE anomaly_flag = -1) / nullif(count(*), 0), 0) AS share_all
FROM att""")
ANOMALOUS_BOOKINGS_SQL = over_clean(_Z + """
SELECT booking_id, booking_date, vehicle_type, pickup_zone, fare, distance_km, anomaly_score
FROM att WHERE anomaly_flag = -1""")
ANOMALY_HISTOGRAMS_SQL = over_clean(_Z + """,
hv AS (SELECT 'fare' AS measure, CASE WHEN anomaly_flag = 1 THEN 'normal' ELSE 'anomaly' END AS grp,
              CASE WHEN anomaly_flag = 1 THEN 60 ELSE 30 END AS nbins, fare AS value FROM fl
       UNION ALL
       SELECT 'distance_km', CASE WHEN anomaly_flag = 1 THEN 'normal' ELSE 'anomaly' END,
              CASE WHEN anomaly_flag = 1 THEN 60 ELSE 30 END, distance_km FROM fl)"""
    + histogram_sql("hv", ["measure", "grp"], "nbins"))

_SERIES = """
, series AS (SELECT pickup_zone AS zone, booking_date AS ds, count(*) AS y FROM clean_bookings
             WHERE pickup_zone IS NOT NULL AND booking_date IS NOT NULL GROUP BY 1, 2),
top AS (SELECT pickup_zone AS zone FROM clean_bookings WHERE pickup_zone IS NOT NULL GROUP BY pickup_zone
        ORDER BY count(*) DESC, pickup_zone LIMIT 5),
elig AS (SELECT * FROM series WHERE zone IN (SELECT zone FROM top)
         QUALIFY count(*) OVER (PARTITION BY zone) >= 30),
frame AS (SELECT zone, ds, false AS is_future FROM elig
          UNION ALL
          SELECT zone, CAST(last + INTERVAL (d) DAY AS DATE), true
          FROM (SELECT zone, max(ds) AS last FROM elig GROUP BY zone), range(1, 31) r(d)),
prof AS (SELECT zone, isodow(ds) AS wd, avg(y) AS yhat, CAST(min(y) AS DOUBLE) AS yhat_lower,
                CAST(max(y) AS DOUBLE) AS yhat_upper FROM elig GROUP BY 1, 2),
fc AS (SELECT f.zone, f.ds, f.is_future, p.yhat, p.yhat_lower, p.yhat_upper
       FROM frame f LEFT JOIN prof p ON f.zone = p.zone AND isodow(f.ds) = p.wd)"""

# Without the forecast, which SQL can't state.
GAP_FILLED_DEMAND_SQL = over_clean(_SERIES + """,
zones AS (SELECT zone, min(ds) AS first FROM series GROUP BY zone HAVING count(*) >= 30),
dates AS (SELECT zone, CAST(unnest(generate_series(first, (SELECT max(ds) FROM series) + 30, INTERVAL 1 DAY)) AS DATE) AS ds
          FROM zones)
SELECT zone, ds, ds > (SELECT max(ds) FROM series) AS is_future,
       CASE WHEN ds <= (SELECT max(ds) FROM series) THEN coalesce(y, 0) END AS y
FROM dates LEFT JOIN series USING (zone, ds)""")

ZONE_DAILY_SERIES_SQL = over_clean(_SERIES + "\nSELECT * FROM series")
ELIGIBLE_SERIES_SQL = over_clean(_SERIES + "\nSELECT * FROM elig")
FORECAST_FRAME_SQL = over_clean(_SERIES + "\nSELECT * FROM frame")
LATEST_FORECAST_SQL = over_clean(_SERIES + """
SELECT zone, ds, yhat, yhat_lower, yhat_upper FROM fc QUALIFY ds = max(ds) OVER (PARTITION BY zone)""")
FORECAST_VS_ACTUAL_SQL = over_clean(_SERIES + """
SELECT fc.zone, fc.ds, fc.yhat, fc.yhat_lower, fc.yhat_upper, e.y, fc.is_future,
       CAST(s.last + INTERVAL 1 DAY AS DATE) AS forecast_start
FROM fc LEFT JOIN elig e ON fc.zone = e.zone AND fc.ds = e.ds
LEFT JOIN (SELECT zone, max(ds) AS last FROM elig GROUP BY zone) s ON fc.zone = s.zone""")

