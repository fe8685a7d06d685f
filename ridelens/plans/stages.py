"""The batch pipeline as stages: cleaning, geocoding, exploration, mapping,
modelling and reporting.

The cleaning stage writes the clean table once; every later stage reads that
stored table instead of re-running the cleaning plan, and writes each result
table to its own folder under the run's output folder::

    <out>/clean_bookings             clean table, a new version each time a stage adds to it
    <out>/gazetteer                  coordinate cache after geocoding, in versions
    <out>/<stage>/<table>            one folder per result table
    <out>/report.md                  the stakeholder report

Cleaning starts the clean table anew, geocoding adds coordinates and modelling
adds the anomaly columns. Every stage reads the newest version, so none of them
works on bookings older than the last cleaning. Stages that need coordinates
attach them from the cache themselves and also run when geocoding was skipped.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.operators import (anomaly, clustering, distributions, forecast, gazetteer, geo,
                                metrics, quality)
from ridelens.operators.cleaning import FEATURE_COLUMNS, add_features
from ridelens.plans import inputs
from ridelens.plans.cleaning_jobs import run_cleaning_stage
from ridelens.plans.geo_jobs import cached_places, run_geocoding_stage
from ridelens.session import scratch_path
from ridelens.sources.tables import read_clean_bookings, write_clean_bookings, write_table

STAGES = ("cleaning", "geocoding", "exploration", "mapping", "modelling", "reporting")

CLEAN_DIR = "clean_bookings"
GAZETTEER_DIR = "gazetteer"
REPORT_FILE = "report.md"

MANIFEST_SCHEMA = "stage string, output string, path string, rows bigint"


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def write_outputs(spark: SparkSession, stage: str, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table to ``out_dir/<name>`` and list what was written.

    Row counts are read back from the written Parquet footers, so they cost
    no second evaluation of the plans."""
    rows = []
    for name, df in tables.items():
        path = os.path.join(out_dir, name)
        write_table(df, path)
        rows.append((stage, name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def stored_bookings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest version of the clean table."""
    found = read_clean_bookings(spark, os.path.join(out_dir, CLEAN_DIR))
    if found is None:
        raise FileNotFoundError(f"no clean booking table under {out_dir}; run the cleaning stage first")
    return found


def with_coords(bookings: DataFrame, base_dir: str, out_dir: str) -> DataFrame:
    """Bookings with coordinates from the run's cache."""
    return gazetteer.attach_coords(bookings, cached_places(bookings.sparkSession, base_dir, os.path.join(out_dir, GAZETTEER_DIR)))


def stored_located(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Stored clean bookings with coordinates from the cache (re-attached, so
    a table written before geocoding works too)."""
    return with_coords(stored_bookings(spark, out_dir), base_dir, out_dir)


# Exploration

def exploration_tables(clean: DataFrame) -> dict[str, DataFrame]:
    """Every chart table of the booking analysis, keyed by output name."""
    return {
        "status_breakdown": metrics.status_breakdown(clean),
        "vehicle_volume": metrics.vehicle_volume(clean),
        "daily_trend": metrics.daily_trend(clean),
        "volume_by_hour": metrics.volume_by_hour(clean),
        "cancel_rate_by_hour": metrics.cancel_rate_by_hour(clean),
        "volume_by_weekday": metrics.volume_by_weekday(clean),
        "cancel_rate_by_vehicle": metrics.cancel_rate_by_vehicle(clean),
        "payment_share": metrics.payment_share(clean),
        "avg_fare_by_payment": metrics.avg_fare_by_payment(clean),
        "fare_distance_histograms": distributions.fare_distance_histograms(clean),
        "fare_box_stats": distributions.fare_box_stats(clean),
        "rating_correlation": distributions.rating_correlation(clean),
        "rating_density": distributions.rating_density(clean),
        "rating_hexbin": distributions.rating_hexbin(clean),
        "top_reasons": metrics.top_reasons(clean),
        "wait_by_hour": metrics.wait_by_hour(clean),
        "rolling_ratings": metrics.rolling_ratings(clean),
    }


def run_exploration_stage(spark: SparkSession, out_dir: str) -> DataFrame:
    clean = stored_bookings(spark, out_dir)
    return write_outputs(spark, "exploration", exploration_tables(clean), os.path.join(out_dir, "exploration"))


# Mapping

def run_mapping_stage(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Hexagon demand and cancellation layers, heat points, flows and hourly frames.

    Per-cell statistics are written first; the layers derived from them read
    that small stored table rather than re-binning every booking."""
    stage_dir = os.path.join(out_dir, "mapping")
    located = stored_located(spark, base_dir, out_dir)
    first = write_outputs(spark, "mapping",
                          {"hex_stats": geo.hex_stats(geo.assign_hex_cells(located)),
                           "hourly_zone_demand": geo.hourly_zone_demand(located)}, stage_dir)
    stats = spark.read.parquet(os.path.join(stage_dir, "hex_stats"))
    hourly = spark.read.parquet(os.path.join(stage_dir, "hourly_zone_demand"))
    dense = geo.dense_cells(stats)
    scale = geo.hex_color_scale(dense)
    features = geo.hex_features(dense, geo.hex_geometry(dense), scale)
    flows = geo.od_flows(located)
    rest = write_outputs(spark, "mapping", {
        "dense_cells": dense,
        "dense_cell_counts": geo.dense_cell_counts(stats),
        "hex_color_scale": scale,
        "hex_geometry": geo.hex_geometry(stats),
        "hex_maps": geo.feature_collections(features),
        "top_hex_cells": geo.top_hex_cells(stats, geo.hex_geometry(stats)),
        "pickup_density": geo.pickup_density(located),
        "booking_sample": geo.booking_sample(located),
        "od_flow_weights": geo.od_flow_weights(flows),
        "zone_demand": geo.zone_demand(hourly),
    }, stage_dir)
    # One GeoJSON text file per map, in a folder named for its measure.
    maps = spark.read.parquet(os.path.join(stage_dir, "hex_maps"))
    maps.select("measure", "value").repartition("measure").write.mode("overwrite").partitionBy("measure").text(
        os.path.join(stage_dir, "geojson"))
    return first.unionByName(rest)


# Modelling

def run_modelling_stage(spark: SparkSession, base_dir: str, out_dir: str, forecast_zones: int = 5,
                        min_days: int = 30) -> DataFrame:
    """Hotspot clusters, isolation-forest anomaly flags, per-zone forecasts
    and the zone-by-hour wait matrix, each written to its own folder.

    Cluster labels and anomaly flags are written before their summaries are
    computed, so each expensive model runs once."""
    stage_dir = os.path.join(out_dir, "modelling")
    located = stored_located(spark, base_dir, out_dir)
    series = forecast.eligible_series(
        forecast.zone_daily_series(located),
        geo.top_zone_bookings(located, forecast_zones).select("pickup_zone").distinct(), min_days)
    # Scores stay beside their bookings, so these need not move again. Columns that follow from the others are left out.
    derived = {"anomaly_flag", "anomaly_score", *gazetteer.COORD_COLUMNS, *FEATURE_COLUMNS} - set(anomaly.FEATURES)
    bare = stored_bookings(spark, out_dir).drop(*derived)
    flagged = anomaly.flag_anomalies(anomaly.isolation_scores(anomaly.standardize(bare), kept=bare.columns))
    first = write_outputs(spark, "modelling", {
        "hotspot_labels": clustering.dbscan(located),
        "anomaly_flags": flagged.select("booking_id", "anomaly_score", "anomaly_flag"),
        "forecasts": forecast.forecast_demand(series, forecast.forecast_frame(series)),
        "wait_matrix": metrics.wait_pivot(located),
    }, stage_dir)
    labels = spark.read.parquet(os.path.join(stage_dir, "hotspot_labels"))
    summary = clustering.cluster_summary(labels, located)
    scored = write_clean_bookings(anomaly.attach_scores(bare, flagged, kept=True), os.path.join(out_dir, CLEAN_DIR), in_folders=True,
                                  complete=lambda dated: with_coords(add_features(dated), base_dir, out_dir))
    rest = write_outputs(spark, "modelling", {
        "cluster_summary": summary,
        "cluster_stats": clustering.cluster_stats(labels),
        "anomaly_summary": anomaly.anomaly_summary(scored),
    }, stage_dir)
    return first.unionByName(rest)


# Reporting

def _cell(field: T.StructField):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
        c = F.format_number(c, 2)
    return F.coalesce(c.cast("string"), F.lit(""))


def markdown_table(df: DataFrame, order) -> DataFrame:
    """Render a small summary table as Markdown lines ``(line_no, text)``.

    Numbering uses one unpartitioned window, so ``df`` must be bounded in
    size (a top-k list, one row per vehicle type, a single KPI row)."""
    fields = df.schema.fields
    header = "| " + " | ".join(f.name for f in fields) + " |"
    rule = "|" + "|".join(" --- " for _ in fields) + "|"
    row = F.concat(F.lit("| "), F.concat_ws(" | ", *[_cell(f) for f in fields]), F.lit(" |"))
    body = df.select(F.row_number().over(Window.orderBy(*order)).alias("n"), row.alias("text"))
    spark = df.sparkSession
    head = spark.createDataFrame([(1, header), (2, rule)], "line_no int, text string")
    return head.unionByName(body.select((F.col("n") + 2).cast("int").alias("line_no"), "text"))


def report_sections(clean: DataFrame, located: DataFrame, models: dict[str, DataFrame] | None = None):
    """(title, table, order) for each report section; ``models`` holds the
    stored modelling outputs when the modelling stage has run."""
    sections = [
        ("Dataset", quality.dataset_profile(clean), ["n_rows"]),
        ("Headline KPIs", metrics.kpi_summary(clean), ["total_bookings"]),
        ("Fleet performance", metrics.fleet_performance(clean), [F.col("bookings").desc(), "vehicle_type"]),
        ("KPI drift against targets", quality.kpi_drift(clean), ["kpi"]),
        ("Headline findings", metrics.headline_findings(clean), ["finding"]),
        ("Busiest pickup zones", metrics.top_zones(clean), ["rank"]),
        ("Top cancellation reasons", metrics.top_reasons(clean, 3), ["party", "rank"]),
        ("Peak against off-peak cancellations", metrics.peak_vs_offpeak(clean), [F.lit(1)]),
        ("Weekend against weekday volume", metrics.weekend_vs_weekday(clean), [F.lit(1)]),
        ("Busiest hour", metrics.busiest_hour(clean), ["hour_of_day"]),
        ("Longest waits", metrics.worst_wait_hours(clean), ["rank"]),
        ("Distance drift", gazetteer.distance_drift_summary(located), [F.lit(1)]),
    ]
    if models:
        if "cluster_stats" in models:
            sections.append(("Hotspot clusters", models["cluster_stats"], [F.lit(1)]))
        if "cluster_summary" in models:
            sections.append(("Largest hotspot clusters", clustering.top_clusters(models["cluster_summary"]),
                             ["rank"]))
        if "anomaly_summary" in models:
            sections.append(("Anomalous bookings", models["anomaly_summary"], [F.lit(1)]))
        if "forecasts" in models:
            sections.append(("Forecast at the end of the horizon", forecast.latest_forecast(models["forecasts"]),
                             ["zone"]))
    return sections


def render_report(sections, title: str = "Ride booking report") -> DataFrame:
    """All report lines as ``(section_no, line_no, text)``, in reading order."""
    spark = sections[0][1].sparkSession
    parts = [spark.createDataFrame([(0, 1, f"# {title}")], "section_no int, line_no int, text string")]
    for i, (name, table, order) in enumerate(sections, start=1):
        lines = markdown_table(table, order)
        heading = spark.createDataFrame([(i, 0, f"\n## {name}\n")], "section_no int, line_no int, text string")
        parts.append(heading)
        parts.append(lines.select(F.lit(i).alias("section_no"), "line_no", "text"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_report(lines: DataFrame, path: str) -> None:
    """Write the report as one Markdown text file (a folder with one part file).

    The lines are a few hundred at most, so one task writes them in order."""
    (lines.repartition(1).sortWithinPartitions("section_no", "line_no").select("text")
          .write.mode("overwrite").text(path))


def stored_models(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    stage_dir = os.path.join(out_dir, "modelling")
    found = {}
    for name in ("cluster_stats", "cluster_summary", "anomaly_summary", "forecasts"):
        path = os.path.join(stage_dir, name)
        if _exists(spark, path):
            found[name] = spark.read.parquet(path)
    return found


def run_reporting_stage(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Render the report from the stored tables, write it and its line table."""
    located = stored_located(spark, base_dir, out_dir)
    lines = render_report(report_sections(located, located, stored_models(spark, out_dir)))
    manifest = write_outputs(spark, "reporting", {"report_lines": lines}, os.path.join(out_dir, "reporting"))
    stored = spark.read.parquet(os.path.join(out_dir, "reporting", "report_lines"))
    write_report(stored, os.path.join(out_dir, REPORT_FILE))
    return manifest


# The runner

STATUS_SCHEMA = "step int, stage string, status string, seconds double, outputs bigint, error string"


def run_stages(spark: SparkSession, base_dir: str, out_dir: str, skip=()) -> DataFrame:
    """Run the stages in order, honouring ``skip`` and stopping at the first failure.

    Returns one status row per stage: ``ok``, ``skipped``, ``failed`` (with
    the error) or ``not_run`` after a failure. A skipped
    stage leaves what an earlier run wrote in place, so the later stages pick
    up the stored tables (for example skipping cleaning reuses the stored
    clean table, and fails the next stage when there is none)."""
    unknown = set(skip) - set(STAGES)
    if unknown:
        raise ValueError(f"unknown stage(s) to skip: {', '.join(sorted(unknown))}")
    clean_path = os.path.join(out_dir, CLEAN_DIR)

    def cleaning():
        reports = run_cleaning_stage(spark, base_dir, clean_path)
        return write_outputs(spark, "cleaning", reports, os.path.join(out_dir, "cleaning")).count()

    def geocoding():
        result = run_geocoding_stage(spark, base_dir, clean_path, os.path.join(out_dir, GAZETTEER_DIR))
        return write_outputs(spark, "geocoding", result, os.path.join(out_dir, "geocoding")).count()

    steps = {
        "cleaning": cleaning,
        "geocoding": geocoding,
        "exploration": lambda: run_exploration_stage(spark, out_dir).count(),
        "mapping": lambda: run_mapping_stage(spark, base_dir, out_dir).count(),
        "modelling": lambda: run_modelling_stage(spark, base_dir, out_dir).count(),
        "reporting": lambda: run_reporting_stage(spark, base_dir, out_dir).count(),
    }
    rows, failed = [], False
    for i, stage in enumerate(STAGES, start=1):
        if failed:
            rows.append((i, stage, "not_run", None, None, None))
            continue
        if stage in skip:
            rows.append((i, stage, "skipped", None, None, None))
            continue
        start = time.perf_counter()
        try:
            n = steps[stage]()
            rows.append((i, stage, "ok", round(time.perf_counter() - start, 3), n, None))
        except Exception as err:
            failed = True
            rows.append((i, stage, "failed", round(time.perf_counter() - start, 3), None, f"{type(err).__name__}: {err}"))
    return spark.createDataFrame(rows, STATUS_SCHEMA)


# Jobs over a data folder; each run writes to a fresh folder under the
# session's shared checkpoint folder.

def _fresh_run(spark: SparkSession, base_dir: str, purpose: str) -> str:
    out_dir = scratch_path(spark, purpose)
    clean_path = os.path.join(out_dir, CLEAN_DIR)
    run_cleaning_stage(spark, base_dir, clean_path)
    return out_dir


def eda_chart_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every chart table of the booking analysis; returns the list of outputs."""
    return run_exploration_stage(spark, _fresh_run(spark, base_dir, "exploration"))


def geospatial_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the map layers of located clean bookings; returns the list of outputs."""
    return run_mapping_stage(spark, base_dir, _fresh_run(spark, base_dir, "mapping"))


def advanced_models_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write clusters, anomaly flags, forecasts and the wait matrix; returns the list of outputs."""
    return run_modelling_stage(spark, base_dir, _fresh_run(spark, base_dir, "modelling"))


def business_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the models, write the report and return its lines in reading order."""
    out_dir = _fresh_run(spark, base_dir, "report")
    run_modelling_stage(spark, base_dir, out_dir)
    run_reporting_stage(spark, base_dir, out_dir)
    return spark.read.parquet(os.path.join(out_dir, "reporting", "report_lines"))


def run_all_stages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stage in order into a fresh folder; returns the status table, or raises when a stage failed."""
    status = run_stages(spark, base_dir, scratch_path(spark, "stages"))
    for row in status.where("status = 'failed'").collect():
        raise RuntimeError(f"stage {row.stage} failed: {row.error}")
    return status
