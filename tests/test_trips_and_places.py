"""Customers' next bookings, waits, areas, zone names, gap-free demand and booking sessions."""

import datetime as dt
import itertools
import os
import random
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from ridelens.functions.parsing import parse_date, parse_number, parse_time
from ridelens.operators import areas, cancel_risk, forecast, metrics, reach, trips, zone_names
from ridelens.operators.ordering import with_neighbour
from ridelens.plans import geo_jobs, inputs, insight_jobs, model_jobs
from ridelens.sources import tables
from ridelens.sources.tables import RAW_TEXT_COLUMNS, read_clean_bookings, table_versions, write_clean_bookings
from ridelens.streaming import sessions
from ridelens.streaming.common import RAW_SCHEMA
from tests.conftest import ODD, SF, SMALL, assert_same_rows


def test_values_with_a_line_break_at_the_end_are_unreadable(spark):
    row = spark.createDataFrame([("2024-3-5\n", "7:05:09\n", "12.5\n"), ("2024-3-5", "7:05:09", "12.5")], "d string, t string, n string")
    found = row.select(parse_date(F.col("d")), parse_time(F.col("t")), parse_number(F.col("n"))).collect()
    assert [tuple(r) for r in found] == [(None, None, None), (dt.date(2024, 3, 5), "07:05:09", 12.5)]


def test_neighbours_of_busy_and_quiet_keys(spark):
    r = random.Random(3)
    rows = [(r.choice("aaaaaabcd"), r.randrange(40), i) for i in range(400)]
    rows = [(k, n // 5, n, i) for k, n, i in rows]
    table = spark.createDataFrame(rows, "key string, part int, n int, id int")
    for after in (True, False):
        want = {}
        for _, group in itertools.groupby(sorted(rows, key=lambda x: (x[0], x[2], x[3])), key=lambda x: x[0]):
            ids = [x[3] for x in group]
            pairs = zip(ids, ids[1:] + [None]) if after else zip(ids, [None] + ids[:-1])
            want |= dict(pairs)
        got = with_neighbour(table, ["key"], "part", ["n", "id"], F.col("id"), "other", after)
        assert {x["id"]: x["other"] for x in got.collect()} == want


def _waits(spark, rows):
    return spark.createDataFrame([("Z", dt.date(2024, 1, day), at, wait) for day, at, wait in rows],
                                 "pickup_zone string, booking_date date, booking_time string, vtat double")


def test_waits_across_midnight(spark):
    clean = _waits(spark, [(1, "23:50:00", 20.0), (1, "23:55:00", 5.0), (1, "23:59:00", 3000.0), (2, "00:10:00", 1.0),
                           (3, "12:00:00", 0.001), (4, "06:00:00", 1e300), (4, "06:00:00", 0.5)])
    found = sorted(map(tuple, trips.peak_waiting_customers(clean).collect()))
    assert found == [
        ("Z", dt.date(2024, 1, 1), 3, 3, dt.datetime(2024, 1, 1, 23, 59)),
        ("Z", dt.date(2024, 1, 2), 1, 2, dt.datetime(2024, 1, 2)),  # the wait of 23:55 has just ended
        ("Z", dt.date(2024, 1, 4), 2, 2, dt.datetime(2024, 1, 4, 6))]


def test_cube_of_no_bookings_is_one_row(spark):
    empty = inputs.clean(spark, SMALL).where("false")
    rows = metrics.booking_cube(empty).collect()
    assert len(rows) == 1 and rows[0]["total_bookings"] == 0 and not rows[0]["by_month"]
    assert rows[0].asDict() | metrics.kpi_summary(empty).first().asDict() == rows[0].asDict()


@pytest.mark.parametrize("base", [SF, ODD])
def test_reach_is_close_to_exact_counts(spark, duck, base):
    got = {r["ds"]: r for r in insight_jobs.customer_reach(spark, base).collect()}
    if base == ODD:
        assert got and all(r["customers_1d"] <= r["customers_7d"] + 2 for r in got.values())
        return
    exact = duck.sql(insight_jobs.CUSTOMER_REACH_SQL).fetchall()
    assert len(exact) == len(got) > 300
    for ds, *counts in exact:
        for name, n in zip(("customers_1d", "customers_7d", "customers_30d"), counts):
            assert abs(got[ds][name] - n) <= max(2, 0.05 * n)


def test_stored_summaries_answer_any_range(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="ridelens-reach-"), "daily")
    rows = [(f"c{i % 7}", dt.date(2024, 1, 1 + i % 20)) for i in range(100)] + [(None, dt.date(2024, 1, 1)), ("x", None)]
    reach.write_daily_customers(spark.createDataFrame(rows, "customer_id string, booking_date date"), path)
    daily = reach.read_daily_customers(spark, path)
    known = [r for r in rows if None not in r]
    for first, last in (("2024-01-01", "2024-01-20"), ("2024-01-03", "2024-01-04"), ("2025-01-01", "2025-02-01")):
        want = len({c for c, d in known if first <= str(d) <= last})
        assert reach.customers_between(daily, first, last).first()[0] == want
    assert reach.customer_reach(daily.where("false")).collect() == []


def test_areas_with_holes_parts_and_edges(spark):
    geojson = """{"features": [
        {"properties": {"name": "ring"}, "geometry": {"type": "Polygon", "coordinates":
            [[[0, 0], [9, 0], [9, 9], [0, 9], [0, 0]], [[3, 3], [6, 3], [6, 6], [3, 6], [3, 3]]]}},
        {"properties": {"name": "two"}, "geometry": {"type": "MultiPolygon", "coordinates":
            [[[[0, 0], [4, 0], [0, 4], [0, 0]]], [[[0, 0], [4, 0], [4, 4], [0, 0]]]]}},
        {"properties": {"name": "far"}, "geometry": {"type": "Polygon", "coordinates": [[[50, 50], [51, 50], [50, 51], [50, 50]]]}}]}"""
    points = [(1.0, 1.0, "Completed", 10.0), (3.0, 4.0, "Cancelled by Driver", None), (4.5, 4.5, None, 3.0), (2.0, 2.0, "x", 20.0),
              (9.0, 9.0, "x", 1.0), (9.1, 9.0, "x", 1.0), (2.0, 1.0, "CANCELLED", 2.0), (None, 1.0, "x", 1.0)]
    located = spark.createDataFrame(points, "pickup_lon double, pickup_lat double, status string, fare double")
    got = {r["area"]: tuple(r)[1:] for r in areas.service_area_bookings(located, geojson).collect()}
    # The two parts of one area overlap; a booking in both counts once.
    assert got == {"ring": (5, 2, 8.25), "two": (3, 1, 32 / 3), "far": (0, 0, None)}
    with pytest.raises(ValueError):
        areas.read_areas('{"features": [{"properties": {"name": "a"}, "geometry": {"type": "Point", "coordinates": [0, 0]}}]}')


def test_names_that_may_mean_one_place(spark):
    names = ["São João", "SAO-JOAO", "Joao Sao", "Straße 1", "strasse1", "कि", "का", "!!", "??", "A", "B", "C"]
    clean = spark.createDataFrame([(n, None) for n in names] + [(None, "A")], "pickup_zone string, drop_zone string")
    cache = spark.createDataFrame([("A", 0.0, 1.0), ("B", -0.0, 1.0), ("C", None, 1.0), ("SAO-JOAO", 5.0, 5.0), ("São João", 5.0, 5.0)],
                                  "location string, lat double, lon double")
    found = {tuple(r) for r in zone_names.zone_rename_candidates(clean, cache).collect()}
    assert found == {("SAO-JOAO", "São João", True, True), ("Straße 1", "strasse1", False, True), ("A", "B", True, False)}


def test_rename_candidates_over_both_tables(spark):
    pairs = insight_jobs.zone_rename_candidates(spark, SF).collect()
    assert len({(p["zone_a"], p["zone_b"]) for p in pairs}) == len(pairs) > 10
    for p in pairs:
        assert p["zone_a"].encode() < p["zone_b"].encode() and (p["same_point"] or p["same_name"])
        assert p["same_name"] == (zone_names.fold_name(p["zone_a"]) == zone_names.fold_name(p["zone_b"]) != "")


def test_gap_filled_demand(spark, duck):
    filled = forecast.gap_filled(forecast.zone_daily_series(inputs.clean(spark, SF)))
    assert_same_rows(filled, duck, model_jobs.GAP_FILLED_DEMAND_SQL)
    rows = model_jobs.gap_filled_series(spark, SF).collect()
    assert len(rows) == filled.count() > 1000
    assert all(0 <= r["yhat_lower"] <= r["yhat"] <= r["yhat_upper"] for r in rows)


def test_gap_filled_forecast_gets_the_total_right(spark):
    """Quiet zones, whose likeliest count is 0, still add up to the bookings there are."""
    r = random.Random(4)
    start, days = dt.date(2024, 1, 1), 300
    rows = [(f"z{z}", start + dt.timedelta(d), sum(r.random() < (z + 1) / 40 for _ in range(20)))
            for z in range(12) for d in range(days)]
    cut = start + dt.timedelta(days - 30)
    known = spark.createDataFrame([x for x in rows if x[2] and x[1] < cut], "zone string, ds date, y bigint")
    future = forecast.forecast_gap_filled(forecast.gap_filled(known)).where("is_future").agg(F.sum("yhat")).first()[0]
    assert abs(future / sum(y for _, ds, y in rows if ds >= cut) - 1) < 0.15


def test_clean_table_is_rewritten_from_the_cache(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="ridelens-clean-"), "clean")
    clean = inputs.clean(spark, SMALL)
    write_clean_bookings(clean, path)
    first = geo_jobs.rewrite_with_cached_coords(spark, path, inputs.gazetteer(spark, SMALL))
    again = geo_jobs.rewrite_with_cached_coords(spark, path, inputs.gazetteer(spark, SMALL))
    assert len(table_versions(spark, path)) == 3 and again.columns == first.columns
    assert first.count() == clean.count() and first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()
    assert first.where("pickup_lat is not null").count() > 0
    assert set(clean.columns) < set(read_clean_bookings(spark, path).columns)
    assert all(f.startswith("year=") for f in os.listdir(table_versions(spark, path)[-1]) if "=" in f)


def test_bookings_stay_in_their_folders_when_rewritten(spark, monkeypatch):
    """A stored table is not shuffled to add coordinates; its first version is, to get few files."""
    written, write = [], tables.write_version
    monkeypatch.setattr(tables, "write_version", lambda df, *a, **k: (written.append(df), write(df, *a, **k))[1])
    path = os.path.join(tempfile.mkdtemp(prefix="ridelens-clean-"), "clean")
    write_clean_bookings(inputs.clean(spark, SMALL), path)
    geo_jobs.rewrite_with_cached_coords(spark, path, inputs.gazetteer(spark, SMALL))
    assert ["RebalancePartitions" in df._jdf.queryExecution().optimizedPlan().toString() for df in written] == [True, False]


def _line(order, arrived, booking, customer, at, status="Completed"):
    known = {"booking_id": booking, "customer_id": customer, "booking_date": "2024-05-01", "booking_time": at, "status": status}
    return (order, arrived, *[known.get(c) for c in RAW_TEXT_COLUMNS])


def test_sessions_are_the_same_after_a_stop(spark):
    def at(h, m, s=0):
        return dt.datetime(2024, 5, 1, h, m, s)

    arrivals = [
        [_line(1, at(8, 0, 5), "b1", "c", "08:00:00", "No Driver Found"), _line(2, at(9, 0, 5), "b2", "c", "09:00:00")],
        [_line(3, at(9, 1), "b3", "c", "08:30:00", "Cancelled by Driver"),  # late, but joins both sessions
         _line(4, at(9, 1), "b2", "d", "09:00:00"), _line(1, at(8, 0, 5), "b1", "c", "08:00:00", "No Driver Found")],
        [_line(5, at(12, 0), "b4", "c", "09:30:00"),  # more than two hours late
         _line(6, at(12, 0), "b5", "c", "11:30:01"), _line(7, at(12, 0), "b6", None, "11:30:01"), _line(8, at(12, 0), None, "c", "11:40:00")]]
    work = tempfile.mkdtemp(prefix="ridelens-sessions-")
    source, log, checkpoint = (os.path.join(work, n) for n in ("in", "log", "checkpoint"))
    seen = []
    for lines in arrivals:  # each start goes on where the one before it stopped
        spark.createDataFrame(lines, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        sessions.start_booking_sessions(spark, source, log, checkpoint)
        seen.append(sorted(tuple(r) for r in sessions.booking_sessions_result(spark, log).collect()))
    assert seen[0] == [("c", at(8, 0), at(8, 0), 1, 0), ("c", at(9, 0), at(9, 0), 1, 1)]
    assert seen[1] == [("c", at(8, 0), at(9, 0), 3, 1)]
    assert seen[2] == [("c", at(8, 0), at(9, 0), 3, 1), ("c", at(11, 30, 1), at(11, 30, 1), 1, 1)]


def test_cancellation_risk_beats_the_constant_share(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="ridelens-risk-"), "run")
    scored = model_jobs.cancel_risk_scores(spark, SF, folder=folder).collect()
    report = spark.read.parquet(f"{folder}/log_loss").first()
    assert report["bookings"] == len(scored) > 500 and report["log_loss"] <= 1.02 * report["constant_log_loss"]
    assert all(0 <= r["cancel_probability"] <= 1 for r in scored)
    bookings = spark.read.parquet(f"{folder}/bookings").where("vehicle_type is not null")
    always = cancel_risk.fit_cancel_risk(bookings.withColumn("cancelled", F.col("vehicle_type") == "Bike"))
    found = cancel_risk.cancel_risk(always, bookings).join(bookings.select("booking_id", "vehicle_type"), "booking_id")
    ends = {r["bike"]: (r["low"], r["high"]) for r in found.groupBy((F.col("vehicle_type") == "Bike").alias("bike")).agg(
        F.min("cancel_probability").alias("low"), F.max("cancel_probability").alias("high")).collect()}
    assert ends[True][0] > ends[False][1]
    assert PipelineModel.load(f"{folder}/model").stages
