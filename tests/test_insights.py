"""Jobs whose results are checked against plain Python or the operators that they combine."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ridelens.operators import distributions, metrics
from ridelens.operators.cleaning import clean_bookings, dropped_corrections
from ridelens.plans import booking_reports, cleaning_jobs, inputs, model_jobs
from ridelens.sources.tables import EXPORT_HEADINGS, RAW_TEXT_COLUMNS, import_booking_export, require_columns
from tests.conftest import DATA_ROOT, ODD, SF, SMALL


def _raw(spark, rows):
    names = ("row_order", "booking_id", "status", "fare", "distance_km")
    table = spark.createDataFrame(rows, "row_order bigint, booking_id string, status string, fare string, distance_km string")
    return table.select("row_order", *[F.col(c) if c in names else F.lit("null").alias(c) for c in RAW_TEXT_COLUMNS])


def test_corrections_in_later_lines(spark):
    rows = [(1, '"A"', "Completed", "412", "null"), (5, "A ", "Completed", "412.0", "x"), (7, "'A'", "Incomplete", "500", "3"),
            (7, "'A'", "Incomplete", "500", "3"), (8, "B", "Completed", "1", "1"), (9, None, "Completed", "1", "1"), (10, "null", "x", "2", "2")]
    got = sorted(map(tuple, dropped_corrections(_raw(spark, rows)).collect()))
    assert got == [(7, "distance_km", "A", "null", "3"), (7, "fare", "A", "412", "500"), (7, "status", "A", "Completed", "Incomplete")]
    for folder in (SMALL, ODD):
        raw = inputs.raw_bookings(spark, folder)
        found = cleaning_jobs.dropped_corrections(spark, folder)
        assert found.count() == found.select("row_order", "field").distinct().count()
        kept = clean_bookings(raw).select("row_order")
        assert found.join(kept, "row_order").count() == 0


@pytest.mark.parametrize("filters", [{}, {"date_from": "2024-03-01", "date_to": "2024-05-31"}, {"vehicle": "Auto"},
                                     {"zone": "Central Skyport T2"}, {"vehicle": "none of these"},
                                     {"date_from": "2024-03-01", "vehicle": "Auto", "zone": "Central Skyport T2"}])
def test_chart_tables_follow_the_filters(spark, filters):
    rows = booking_reports.filtered_chart_tables(spark, SMALL, **filters).collect()
    got = {(r.chart, r.series, r.item, r.measure): r.value for r in rows}
    assert len(got) == len(rows)
    clean = inputs.clean(spark, SMALL).collect()
    kept = [b for b in clean if filters.get("vehicle") in (None, b.vehicle_type) and filters.get("zone") in (None, b.pickup_zone)]
    if "date_to" in filters:
        kept = [b for b in kept if b.booking_date and dt.date(2024, 3, 1) <= b.booking_date <= dt.date(2024, 5, 31)]
    chart = {name: {k[2]: v for k, v in got.items() if k[0] == name and k[3] == "bookings"}
             for name in ("vehicle_volume", "daily_trend", "volume_by_hour")}
    for name, column in (("vehicle_volume", "vehicle_type"), ("daily_trend", "booking_date"), ("volume_by_hour", "hour_of_day")):
        values = [str(b[column]) for b in kept if b[column] is not None]
        assert chart[name] == {v: values.count(v) for v in values}
    assert bool(rows) == bool(kept)


def test_forecast_beats_the_mean_of_the_past(spark):
    busy = model_jobs.forecast_holdout_error(spark, os.path.join(DATA_ROOT, "sf0.1")).collect()
    assert len(busy) == 5
    assert all(r.mae < r.baseline_mae and 0.6 <= r.band_coverage <= 0.95 for r in busy), busy
    # A tenth of the bookings leaves one or two a day in the smaller zones: there, the zones together must gain.
    quiet = model_jobs.forecast_holdout_error(spark, SF).collect()
    assert sum(r.mae for r in quiet) < sum(r.baseline_mae for r in quiet)


def test_shift_plan_splits_the_forecast(spark):
    plan = model_jobs.driver_shift_plan(spark, SF).collect()
    zones = {r.zone for r in plan}
    assert len(plan) == 4 * len(zones) > 0
    clean = [b for b in inputs.clean(spark, SF).collect() if b.hour_of_day is not None]
    for r in plan:
        low, high = {"morning": (7, 9), "evening": (17, 20)}[r.peak_window]
        hours = [b.hour_of_day for b in clean if b.pickup_zone == r.zone]
        assert r.window_share == pytest.approx(sum(low <= h <= high for h in hours) / len(hours))
        assert r.expected_rides == pytest.approx(max(r.yhat, 0) * r.window_share)
        assert r.position_by == dt.datetime.combine(r.ds, dt.time(low - 1, 30))


def test_export_is_read_by_heading_and_position(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    columns = list(reversed(EXPORT_HEADINGS))
    values = {"Booking ID": ['"""A,1"""', "B"], "Pickup Location": ['"two\nlines"', " padded "], "Booking Value": ["", "12"]}
    for number in range(2):
        lines = [",".join(columns)] + [",".join(values.get(h, ["x", "y"])[(i + number) % 2] for h in columns) for i in range(2)]
        with open(f"{folder}/part-{number}.csv", "w") as f:
            f.write("\n".join(lines) + "\n")
    rows = import_booking_export(spark, folder, tempfile.mkdtemp(prefix="raw-") + "/raw").orderBy("row_order").collect()
    assert [r.row_order for r in rows] == [1, 2, 3, 4]
    assert [(r.booking_id, r.pickup_zone, r.fare) for r in rows[:2]] == [('"A,1"', "two\nlines", None), ("B", " padded ", "12")]
    assert [r.booking_id for r in rows[2:]] == ["B", '"A,1"']


def test_missing_columns_are_named(spark):
    with pytest.raises(ValueError, match="booking_id"):
        require_columns(spark.range(1), ("booking_id",), "table")


def test_approximate_and_hexagonal_summaries(spark):
    clean = inputs.clean(spark, SF)
    fares = {}
    for b in clean.where("fare is not null and vehicle_type is not null").collect():
        fares.setdefault(b.vehicle_type, []).append(b.fare)
    for r in distributions.approx_fare_quantiles(clean).collect():
        own = sorted(fares[r.vehicle_type])
        assert r.n_values == len(own)
        assert own[int(0.47 * len(own))] <= r.p50 <= own[min(int(0.53 * len(own)), len(own) - 1)]
    pairs = clean.where("driver_rating > 0 and customer_rating > 0").count()
    hexes = distributions.rating_hexbin(clean).collect()
    assert sum(r["count"] for r in hexes) == pairs
    assert metrics.kpi_summary(clean).first().total_bookings == clean.count()
