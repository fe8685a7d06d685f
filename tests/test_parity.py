"""Each job against its reference SQL, run on DuckDB over the same tables."""

import pytest

from ridelens.plans import booking_reports as br
from ridelens.plans import cleaning_jobs as cj
from ridelens.plans import cluster_jobs as kj
from ridelens.plans import geo_jobs as gj
from ridelens.plans import insight_jobs as ij
from ridelens.plans import model_jobs as mj
from ridelens.plans import stream_jobs as sj
from tests.conftest import ODD, SF, assert_same_rows, duck_for

CASES = [
    (cj.clean_bookings, cj.CLEAN_BOOKINGS_SQL),
    (cj.duplicate_report, cj.DUPLICATE_REPORT_SQL),
    (cj.kpi_drift, cj.KPI_DRIFT_SQL),
    (cj.iqr_outliers, cj.IQR_OUTLIERS_SQL),
    (cj.missingness_profile, cj.MISSINGNESS_PROFILE_SQL),
    (cj.consistency_summary, cj.CONSISTENCY_SUMMARY_SQL),
    (cj.dataset_profile, cj.DATASET_PROFILE_SQL),
    (cj.filter_domains, cj.FILTER_DOMAINS_SQL),
    (cj.source_value_errors, cj.SOURCE_VALUE_ERRORS_SQL),
    (br.fleet_performance, br.FLEET_PERFORMANCE_SQL),
    (br.kpi_summary, br.KPI_SUMMARY_SQL),
    (br.dashboard_kpis, br.DASHBOARD_KPIS_SQL),
    (br.customer_retention, br.CUSTOMER_RETENTION_SQL),
    (gj.zone_pair_distance_drift, gj.ZONE_PAIR_DISTANCE_DRIFT_SQL),
    (br.status_breakdown, br.STATUS_BREAKDOWN_SQL),
    (br.vehicle_volume, br.VEHICLE_VOLUME_SQL),
    (br.daily_trend, br.DAILY_TREND_SQL),
    (br.volume_by_hour, br.VOLUME_BY_HOUR_SQL),
    (br.cancel_rate_by_hour, br.CANCEL_RATE_BY_HOUR_SQL),
    (br.volume_by_weekday, br.VOLUME_BY_WEEKDAY_SQL),
    (br.cancel_rate_by_vehicle, br.CANCEL_RATE_BY_VEHICLE_SQL),
    (br.payment_share, br.PAYMENT_SHARE_SQL),
    (br.avg_fare_by_payment, br.AVG_FARE_BY_PAYMENT_SQL),
    (br.peak_vs_offpeak, br.PEAK_VS_OFFPEAK_SQL),
    (br.weekend_vs_weekday, br.WEEKEND_VS_WEEKDAY_SQL),
    (br.wait_by_hour, br.WAIT_BY_HOUR_SQL),
    (br.wait_by_zone_hour, br.WAIT_BY_ZONE_HOUR_SQL),
    (br.wait_pivot, br.WAIT_PIVOT_SQL),
    (br.rolling_ratings, br.ROLLING_RATINGS_SQL),
    (br.top_reasons, br.TOP_REASONS_SQL),
    (br.top_zones, br.TOP_ZONES_SQL),
    (br.busiest_hour, br.BUSIEST_HOUR_SQL),
    (br.worst_wait_hours, br.WORST_WAIT_HOURS_SQL),
    (br.best_covered_zones, br.BEST_COVERED_ZONES_SQL),
    (br.headline_findings, br.HEADLINE_FINDINGS_SQL),
    (ij.rebooking_after_cancel, ij.REBOOKING_AFTER_CANCEL_SQL),
    (ij.fare_vs_last_trip, ij.FARE_VS_LAST_TRIP_SQL),
    (ij.peak_waiting_customers, ij.PEAK_WAITING_CUSTOMERS_SQL),
    (ij.booking_cube, ij.BOOKING_CUBE_SQL),
    (ij.service_area_bookings, ij.SERVICE_AREA_BOOKINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, duck, job, sql):
    assert_same_rows(job(spark, SF), duck, sql)

GEO_CASES = [
    (gj.current_gazetteer, gj.CURRENT_GAZETTEER_SQL),
    (gj.distinct_locations, gj.DISTINCT_LOCATIONS_SQL),
    (gj.uncached_locations, gj.UNCACHED_LOCATIONS_SQL),
    (gj.resolve_locations, gj.RESOLVE_LOCATIONS_SQL),
    (gj.extend_gazetteer, gj.EXTEND_GAZETTEER_SQL),
    (gj.geocode_bookings, gj.GEOCODE_BOOKINGS_SQL),
    (gj.geocode_coverage, gj.GEOCODE_COVERAGE_SQL),
    (gj.merge_cached_coords, gj.MERGE_CACHED_COORDS_SQL),
    (gj.distance_drift_summary, gj.DISTANCE_DRIFT_SUMMARY_SQL),
    (gj.top_zone_bookings, gj.TOP_ZONE_BOOKINGS_SQL),
    (gj.assign_hex_cells, gj.ASSIGN_HEX_CELLS_SQL),
    (gj.hex_stats, gj.HEX_STATS_SQL),
    (gj.dense_cells, gj.DENSE_CELLS_SQL),
    (gj.hex_geometry, gj.HEX_GEOMETRY_SQL),
    (gj.hex_color_scale, gj.HEX_COLOR_SCALE_SQL),
    (gj.top_hex_cells, gj.TOP_HEX_CELLS_SQL),
    (gj.od_flows, gj.OD_FLOWS_SQL),
    (gj.od_flow_weights, gj.OD_FLOW_WEIGHTS_SQL),
    (gj.hourly_zone_demand, gj.HOURLY_ZONE_DEMAND_SQL),
    (gj.zone_demand, gj.ZONE_DEMAND_SQL),
]


@pytest.mark.parametrize("job,sql", GEO_CASES, ids=[c[0].__name__ for c in GEO_CASES])
def test_geo_job_matches_reference_sql(spark, duck, job, sql):
    assert_same_rows(job(spark, SF), duck, sql)

CLUSTER_CASES = [
    (kj.dbscan_hotspots, kj.DBSCAN_HOTSPOTS_SQL),
    (kj.cluster_summary, kj.CLUSTER_SUMMARY_SQL),
    (kj.cluster_stats, kj.CLUSTER_STATS_SQL),
    (kj.top_clusters, kj.TOP_CLUSTERS_SQL),
]


@pytest.mark.parametrize("job,sql", CLUSTER_CASES, ids=[c[0].__name__ for c in CLUSTER_CASES])
def test_cluster_job_matches_reference_sql(spark, duck, job, sql):
    assert_same_rows(job(spark, SF), duck, sql)

MODEL_CASES = [
    (mj.fare_distance_histograms, mj.FARE_DISTANCE_HISTOGRAMS_SQL),
    (mj.fare_box_stats, mj.FARE_BOX_STATS_SQL),
    (mj.rating_correlation, mj.RATING_CORRELATION_SQL),
    (mj.rating_density, mj.RATING_DENSITY_SQL),
    (mj.standardize_features, mj.STANDARDIZE_FEATURES_SQL),
    (mj.flag_anomalies, mj.FLAG_ANOMALIES_SQL),
    (mj.attach_scores, mj.ATTACH_SCORES_SQL),
    (mj.anomaly_summary, mj.ANOMALY_SUMMARY_SQL),
    (mj.anomalous_bookings, mj.ANOMALOUS_BOOKINGS_SQL),
    (mj.anomaly_histograms, mj.ANOMALY_HISTOGRAMS_SQL),
    (mj.zone_daily_series, mj.ZONE_DAILY_SERIES_SQL),
    (mj.eligible_series, mj.ELIGIBLE_SERIES_SQL),
    (mj.forecast_frame, mj.FORECAST_FRAME_SQL),
    (mj.latest_forecast, mj.LATEST_FORECAST_SQL),
    (mj.forecast_vs_actual, mj.FORECAST_VS_ACTUAL_SQL),
]


@pytest.mark.parametrize("job,sql", MODEL_CASES, ids=[c[0].__name__ for c in MODEL_CASES])
def test_model_job_matches_reference_sql(spark, duck, job, sql):
    assert_same_rows(job(spark, SF), duck, sql)

STREAM_CASES = [
    (sj.live_hourly_zone_demand, sj.LIVE_HOURLY_ZONE_DEMAND_SQL),
    (sj.booking_sessions, sj.BOOKING_SESSIONS_SQL),
    (sj.incremental_booking_merge, sj.INCREMENTAL_BOOKING_MERGE_SQL),
    (sj.fare_outlier_alerts, sj.FARE_OUTLIER_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_job_matches_reference_sql(spark, duck, job, sql):
    assert_same_rows(job(spark, SF), duck, sql)


ODD_CASES = CASES + GEO_CASES + CLUSTER_CASES + MODEL_CASES


@pytest.fixture(scope="module")
def odd_duck():
    return duck_for(ODD)


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_duck, job, sql):
    """The same comparisons over tables with NULLs, repeated rows and repeated keys."""
    assert_same_rows(job(spark, ODD), odd_duck, sql)
