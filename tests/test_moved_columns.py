"""Jobs store and move only the columns that they need."""

import pytest

from ridelens.operators import anomaly, cleaning, trips
from ridelens.plans import booking_reports, cleaning_jobs, model_jobs, stages
from ridelens.sources.tables import read_clean_bookings, write_clean_bookings
from ridelens.streaming import incremental_merge
from tests.test_repeats import raw_lines

# Bookings made up for the test.
BOOKINGS = [(i, f"B{i}", {"fare": str(100 + i), "distance_km": "7", "booking_date": "2024-03-05", "booking_time": f"{i % 24}:00:00",
                          "vehicle_type": "Mini", "pickup_zone": "Fort", "status": "Completed", "vtat": "5"}) for i in range(60)]


@pytest.fixture
def folder(spark, tmp_path):
    raw_lines(spark, BOOKINGS).write.parquet(f"{tmp_path}/ride_bookings.parquet")
    return str(tmp_path)


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_scores_are_stored_without_other_columns(spark, folder, monkeypatch):
    monkeypatch.setattr(anomaly, "scratch_path", lambda _, purpose: f"{folder}/{purpose}")
    assert model_jobs.anomalous_bookings(spark, folder).count() == 2
    assert spark.read.parquet(f"{folder}/scores").columns == ["booking_id", "anomaly_score"]


def test_charts_store_only_what_they_read(spark, folder, monkeypatch):
    monkeypatch.setattr(booking_reports, "scratch_path", lambda _, purpose: f"{folder}/{purpose}")
    rows = booking_reports.filtered_chart_tables(spark, folder, zone="Fort")
    assert rows.where("chart = 'vehicle_volume'").collect()[0].value == 60
    assert not {"booking_id", "customer_id", "pickup_zone"} & set(spark.read.parquet(f"{folder}/chart-selection").columns)


def test_waits_are_selected_without_working_out_moments(spark):
    no_wait = [(i, f"B{i}", BOOKINGS[0][2] | {"vtat": vtat}) for i, vtat in ((90, None), (91, "0.001"), (92, "-3"))]
    waits = trips.peak_waiting_customers(cleaning.clean_bookings(raw_lines(spark, BOOKINGS + no_wait)))
    assert not [line for line in _plan(waits).splitlines() if "Filter" in line and "datediff" in line]
    assert [(r.waits, r.max_waiting) for r in waits.collect()] == [(60, 3)]


@pytest.mark.parametrize("job", ["merge", "stage"])
def test_features_are_derived_after_bookings_have_moved(spark, folder, monkeypatch, job):
    derive, moved = cleaning.add_features, []

    def seen(df):
        moved.append("RebalancePartitions" in _plan(df))
        return derive(df)

    for module in (cleaning, incremental_merge):
        monkeypatch.setattr(module, "add_features", seen)
    if job == "merge":
        incremental_merge.merge_batches(spark, raw_lines(spark, BOOKINGS), f"{folder}/table", f"{folder}/log")
        stored = incremental_merge.merged_table(spark, f"{folder}/table", f"{folder}/log")
    else:
        cleaning_jobs.run_cleaning_stage(spark, folder, f"{folder}/clean")
        stored = read_clean_bookings(spark, f"{folder}/clean")
    assert moved[-1]
    want = cleaning.clean_bookings(raw_lines(spark, BOOKINGS)).select(*cleaning.CLEAN_COLUMNS)
    assert sorted(map(tuple, stored.select(*cleaning.CLEAN_COLUMNS).collect())) == sorted(map(tuple, want.collect()))


def test_bookings_do_not_move_to_their_scores(spark, folder, monkeypatch):
    unscored = [(90, None, BOOKINGS[0][2] | {"fare": None}), (91, "B91", BOOKINGS[0][2] | {"distance_km": "null"})]
    raw_lines(spark, BOOKINGS + unscored).write.mode("overwrite").parquet(f"{folder}/ride_bookings.parquet")
    places = spark.createDataFrame([("Fort", 28.6, 77.2, 1)], "location string, lat double, lon double, cached_seq long")
    places.write.parquet(f"{folder}/zone_gazetteer.parquet")
    cleaning_jobs.run_cleaning_stage(spark, folder, f"{folder}/out/{stages.CLEAN_DIR}")
    written = []

    def seen(bookings, *args, **options):
        written.append((_plan(bookings), options))
        return write_clean_bookings(bookings, *args, **options)

    monkeypatch.setattr(stages, "write_clean_bookings", seen)
    stages.run_modelling_stage(spark, folder, f"{folder}/out")
    [(plan, options)] = written
    assert options["in_folders"] and "Join LeftOuter" not in plan
    stored = stages.stored_bookings(spark, f"{folder}/out")
    flags = spark.read.parquet(f"{folder}/out/modelling/anomaly_flags")
    want = anomaly.attach_scores(cleaning.clean_bookings(raw_lines(spark, BOOKINGS + unscored)), flags)
    columns = [*cleaning.CLEAN_COLUMNS, "anomaly_flag", "anomaly_score"]
    assert sorted(map(str, stored.select(*columns).collect())) == sorted(map(str, want.select(*columns).collect()))
    assert stored.where("anomaly_score IS NULL").count() == 2 and stored.where("pickup_lat = 28.6").count() == 62


def test_bookings_are_not_sorted_to_be_written_in_folders(spark, tmp_path, monkeypatch):
    clean = cleaning.clean_bookings(raw_lines(spark, BOOKINGS))
    seen = []
    monkeypatch.setattr("ridelens.sources.tables.write_version",
                        lambda df, *_, **__: seen.append(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
    write_clean_bookings(clean, str(tmp_path))
    assert int(seen[0]) > 12 and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
