"""The staged pipeline: outputs, the report, skip flags and failure handling."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ridelens.operators import metrics
from ridelens.plans import inputs, stages
from ridelens.plans.geo_jobs import cached_places
from tests.conftest import SMALL


@pytest.fixture(scope="module")
def full_run(spark):
    out = tempfile.mkdtemp(prefix="ridelens-stages-")
    status = {r["stage"]: r.asDict() for r in stages.run_stages(spark, SMALL, out).collect()}
    return out, status


def test_all_stages_succeed_in_order(full_run):
    _, status = full_run
    assert list(status) == list(stages.STAGES)
    assert all(s["status"] == "ok" for s in status.values()), status
    assert [s["step"] for s in status.values()] == list(range(1, len(stages.STAGES) + 1))


def test_exploration_outputs_equal_the_direct_queries(spark, full_run):
    out, _ = full_run
    clean = inputs.clean(spark, SMALL)
    for name, direct in (("vehicle_volume", metrics.vehicle_volume(clean)),
                         ("volume_by_weekday", metrics.volume_by_weekday(clean)),
                         ("top_reasons", metrics.top_reasons(clean))):
        stored = spark.read.parquet(os.path.join(out, "exploration", name))
        assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, direct.collect())), name


def test_geocoded_table_keeps_every_clean_row(spark, full_run):
    out, _ = full_run
    geocoded = stages.stored_bookings(spark, out)
    assert geocoded.count() == inputs.clean(spark, SMALL).count()
    assert "pickup_lat" in geocoded.columns


def test_modelling_outputs_cover_every_scored_row(spark, full_run):
    out, _ = full_run
    model_dir = os.path.join(out, "modelling")
    labels = spark.read.parquet(os.path.join(model_dir, "hotspot_labels"))
    geocoded = stages.stored_bookings(spark, out)
    located = geocoded.where("pickup_lat IS NOT NULL AND pickup_lon IS NOT NULL")
    assert labels.count() == located.count()
    flags = spark.read.parquet(os.path.join(model_dir, "anomaly_flags"))
    assert set(r[0] for r in flags.select("anomaly_flag").distinct().collect()) <= {-1, 1}


def test_report_is_one_markdown_file_with_every_section(full_run):
    out, _ = full_run
    parts = glob.glob(os.path.join(out, stages.REPORT_FILE, "part-*"))
    assert len(parts) == 1
    text = open(parts[0]).read()
    assert text.startswith("# Ride booking report")
    for heading in ("## Headline KPIs", "## Fleet performance", "## KPI drift against targets",
                    "## Hotspot clusters", "## Anomalous bookings", "## Forecast at the end of the horizon"):
        assert heading in text, heading


def test_skipped_cleaning_without_a_stored_table_stops_at_the_next_stage(spark):
    out = tempfile.mkdtemp(prefix="ridelens-stages-")
    rows = stages.run_stages(spark, SMALL, out, skip=("cleaning",)).orderBy("step").collect()
    assert [r["status"] for r in rows] == ["skipped", "failed", "not_run", "not_run", "not_run", "not_run"]
    assert rows[1]["error"]


def test_skipped_stages_reuse_what_an_earlier_run_stored(spark):
    out = tempfile.mkdtemp(prefix="ridelens-stages-")
    first = stages.run_stages(spark, SMALL, out, skip=("geocoding", "mapping", "modelling", "reporting"))
    assert [r["status"] for r in first.orderBy("step").collect()] == [
        "ok", "skipped", "ok", "skipped", "skipped", "skipped"]
    second = stages.run_stages(spark, SMALL, out, skip=("cleaning", "geocoding", "mapping", "modelling"))
    assert [r["status"] for r in second.orderBy("step").collect()] == [
        "skipped", "skipped", "ok", "skipped", "skipped", "ok"]
    text = open(glob.glob(os.path.join(out, stages.REPORT_FILE, "part-*"))[0]).read()
    assert "## Headline KPIs" in text and "## Hotspot clusters" not in text


def test_a_rerun_on_changed_data_leaves_nothing_old_behind(spark, full_run):
    out, _ = full_run
    assert {"pickup_lat", "anomaly_flag", "anomaly_score"} <= set(stages.stored_bookings(spark, out).columns)
    assert glob.glob(os.path.join(out, "mapping", "geojson", "measure=*", "part-*"))
    assert spark.read.parquet(os.path.join(out, "mapping", "dense_cell_counts")).first()["kept"] >= 0
    cached = cached_places(spark, SMALL, os.path.join(out, stages.GAZETTEER_DIR))
    changed = tempfile.mkdtemp(prefix="ridelens-changed-")
    for name in ("ride_bookings", "zone_gazetteer", "geocode_candidates"):
        table = spark.read.parquet(f"{SMALL}/{name}.parquet")
        if name == "ride_bookings":
            table = table.where("row_order % 2 = 0")
        elif name == "geocode_candidates":
            table = table.where("false")  # nothing can be resolved any more: names must come from the stored cache
        table.write.parquet(f"{changed}/{name}.parquet")
    status = stages.run_stages(spark, changed, out, skip=("exploration", "mapping", "modelling", "reporting")).collect()
    assert [r["status"] for r in status][:2] == ["ok", "ok"], status
    clean = inputs.clean(spark, changed)
    assert stages.stored_bookings(spark, out).count() == clean.count() < inputs.clean(spark, SMALL).count()
    again = cached_places(spark, changed, os.path.join(out, stages.GAZETTEER_DIR))
    assert again.where("resolved").count() == cached.where("resolved").count() > inputs.gazetteer(spark, SMALL).where("resolved").count()


def test_unknown_stage_name_is_refused(spark):
    with pytest.raises(ValueError):
        stages.run_stages(spark, SMALL, tempfile.mkdtemp(prefix="ridelens-stages-"), skip=("geocode",))


def test_markdown_table_formats_nulls_and_numbers(spark):
    df = spark.createDataFrame([("b", None, 2), ("a", 1234.5678, 1)], "name string, value double, n int")
    lines = stages.markdown_table(df, [F.col("n")]).orderBy("line_no").collect()
    assert [r["text"] for r in lines] == [
        "| name | value | n |", "| --- | --- | --- |", "| a | 1,234.57 | 1 |", "| b |  | 2 |"]
