"""Operator behaviour on small rows built by the tests, odd values included."""

import datetime as dt
import json
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ridelens.functions import calendar as cal
from ridelens.functions.geo import haversine_km
from ridelens.functions.parsing import parse_date, parse_number, parse_time
from ridelens.functions.text import clean_id, is_valid_category, null_if_token
from ridelens.operators import anomaly, clustering, distributions, forecast, gazetteer, geo, metrics
from ridelens.operators.cleaning import keep_first
from ridelens.operators.ranking import global_index


def col_values(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_ids_strip_quotes_then_whitespace(spark):
    got = col_values(spark, ['"""B1"""', ' "B1" ', "'B2'", '"B3"\t', "null", None], clean_id)
    assert got == ["B1", '"B1"', "B2", 'B3"', None, None]


def test_null_tokens_and_valid_category(spark):
    assert col_values(spark, ["null", "NULL", "Null", "x"], null_if_token) == [None, None, "Null", "x"]
    assert col_values(spark, ["null", "NULL", "Null", "x", None], is_valid_category) == [False, False, False, True, False]


def test_dates_times_numbers(spark):
    assert col_values(spark, ["2024-3-5", "2024-02-30", "01/05/2024", "NaT"], parse_date) == [
        dt.date(2024, 3, 5), None, None, None]
    assert col_values(spark, ["7:05:09", "25:00:00", "7 pm", "23:59:59"], parse_time) == [
        "07:05:09", None, None, "23:59:59"]
    assert col_values(spark, ["12.5", "x", "NaN", "1d", "12,5", "-3", "—"], parse_number) == [
        12.5, None, None, None, None, -3.0, None]


def test_calendar_features(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (None,)], "d date")
    rows = df.select(cal.day_name(F.col("d")), cal.is_weekend(F.col("d")), F.weekofyear("d")).collect()
    assert tuple(rows[0]) == ("Monday", 0, 1)
    assert tuple(rows[1]) == (None, 0, None)
    hours = [6, 7, 9, 10, 16, 17, 20, 21, None]
    assert col_values(spark, hours, cal.peak_flag, "int") == [0, 1, 1, 0, 0, 1, 1, 0, 0]
    km = [-1.0, 4.99, 5.0, 15.0, 30.0, None]
    assert col_values(spark, km, cal.distance_bucket, "double") == [
        "Short (<5 km)", "Short (<5 km)", "Medium (5-15 km)", "Long (15-30 km)", "Very Long (>30 km)", "Unknown"]


def test_keep_first_keeps_whole_first_row_and_one_null_id(spark):
    df = spark.createDataFrame([("A", 2, 10.0), ("A", 1, None), (None, 3, 1.0), (None, 4, 2.0)],
                               "id string, o int, fare double")
    rows = sorted(keep_first(df, "id", "o").collect(), key=lambda r: r.o)
    assert [(r.id, r.o, r.fare) for r in rows] == [("A", 1, None), (None, 3, 1.0)]


def test_haversine_known_distances(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 0.0, 180.0), (0.0, 0.0, None, 1.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert got[0] == pytest.approx(111.194927, abs=1e-6)
    assert got[1] == pytest.approx(20015.086796, abs=1e-6)
    assert got[2] is None


def test_resolve_prefers_in_box_then_fallback(spark):
    names = spark.createDataFrame([("A",), ("B",), ("C",)], "location string")
    cand = spark.createDataFrame([("A", 20.0, 70.0, 1), ("A", 28.5, 77.0, 2), ("B", 10.0, 10.0, 1)],
                                 "location string, lat double, lon double, rank int")
    rows = {r.location: r for r in gazetteer.resolve_locations(names, cand).collect()}
    assert (rows["A"].rank, rows["A"].match_tier) == (2, "in_box")
    assert (rows["B"].rank, rows["B"].match_tier) == (1, "fallback")
    assert (rows["C"].lat, rows["C"].match_tier) == (None, "none")


def test_cached_failure_is_not_uncached_and_rows_are_kept(spark):
    bookings = spark.createDataFrame([("X", "Y", 1.0), ("Z", None, 2.0)],
                                     "pickup_zone string, drop_zone string, distance_km double")
    cache = spark.createDataFrame([("X", None, None, False), ("Y", 28.5, 77.0, True)],
                                  "location string, lat double, lon double, resolved boolean")
    assert [r.location for r in gazetteer.uncached_locations(bookings, cache).collect()] == ["Z"]
    out = gazetteer.attach_coords(bookings, cache)
    assert out.count() == 2
    again = gazetteer.attach_coords(out, cache)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, out.collect()), key=str)


def test_kpis_on_empty_input(spark):
    empty = spark.createDataFrame([], "status string, customer_cancelled double, driver_cancelled double, "
                                      "fare double, distance_km double, driver_rating double")
    r = metrics.kpi_summary(empty).collect()[0]
    assert r.total_bookings == 0 and r.completed_rate == 0.0 and r.avg_fare is None


def test_weekday_rows_always_seven(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 2),)], "booking_date date")
    rows = metrics.volume_by_weekday(df).orderBy("day_index").collect()
    assert len(rows) == 7 and rows[0].bookings == 1 and rows[6].bookings is None and rows[6].day_of_week == "Sunday"


def test_weekend_vs_weekday(spark):
    df = spark.createDataFrame([(1,)] * 40 + [(0,)] * 50, "is_weekend int")
    assert metrics.weekend_vs_weekday(df).collect()[0].busier == "weekend"
    assert metrics.weekend_vs_weekday(df, weekend_days=7).collect()[0].busier == "weekday"


def test_rolling_needs_seven_present_days(spark):
    days = [dt.date(2024, 1, d) for d in range(1, 11)]
    vals = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, None, 10.0]
    df = spark.createDataFrame(list(zip(days, vals, vals)), "booking_date date, driver_rating double, "
                                                            "customer_rating double")
    got = [r.rolling_driver for r in metrics.rolling_ratings(df).orderBy("booking_date").collect()]
    assert got == [None] * 6 + [4.0, 5.0, None, None]


def test_histogram_edges_and_density(spark):
    df = spark.createDataFrame([("m", 0.0), ("m", 5.0), ("m", 10.0)], "g string, value double")
    rows = distributions.histogram(df, ["g"], 2).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [1, 2]
    assert [r.density for r in rows] == pytest.approx([1 / 15, 2 / 15])


def test_trimmed_histogram_of_constant_group_is_empty(spark):
    df = spark.createDataFrame([("Auto", 5.0, 1.0)] * 4, "vehicle_type string, fare double, distance_km double")
    assert distributions.fare_distance_histograms(df).count() == 0


def test_rating_correlation_of_constant_is_null(spark):
    df = spark.createDataFrame([(4.0, 3.0), (4.0, 5.0), (4.0, 4.0)], "driver_rating double, customer_rating double")
    assert distributions.rating_correlation(df).collect()[0].pearson_r is None


def test_od_flow_weights_example(spark):
    flows = spark.createDataFrame([(i + 1, "a", "b", t) for i, t in enumerate([17, 16, 15, 14])],
                                  "rank int, pickup_zone string, drop_zone string, trips bigint")
    assert [r.weight for r in geo.od_flow_weights(flows).orderBy("rank").collect()] == [12, 11, 10, 9]


def test_dense_cells_threshold(spark):
    stats = spark.createDataFrame([("a", 4, 1.0, 1.0), ("b", 5, 1.0, 1.0)],
                                  "cell string, bookings bigint, cancel_pct double, avg_fare double")
    assert [r.cell for r in geo.dense_cells(stats).collect()] == ["b"]


def _located_rows(spark, pts):
    rows = [(f"B{i}", i, lat, lon) for i, (lat, lon) in enumerate(pts)]
    return spark.createDataFrame(rows, "booking_id string, row_order long, pickup_lat double, pickup_lon double")


def test_every_pickup_lies_within_an_edge_of_its_cell_centre(spark):
    rnd = random.Random(7)
    pts = [(28.3 + rnd.random() * 0.7, 76.8 + rnd.random() * 0.7) for _ in range(2000)]
    cells = geo.assign_hex_cells(_located_rows(spark, pts))
    geom = geo.hex_geometry(cells)
    j = cells.join(geom, "cell")
    d = haversine_km(F.col("pickup_lat"), F.col("pickup_lon"), F.col("centre_lat"), F.col("centre_lon"))
    worst = j.agg(F.max(d)).collect()[0][0]
    assert worst <= 0.533 * 1.01
    ring = geom.first().ring
    assert len(ring) == 7 and ring[0] == ring[6]


def test_sample_is_exact_and_partition_independent(spark):
    df = spark.range(1000).select(F.col("id").cast("string").alias("booking_id"), F.col("id").alias("row_order"))
    a = {r.booking_id for r in geo.sample_n(df.repartition(7), 100).collect()}
    b = {r.booking_id for r in geo.sample_n(df.repartition(3), 100).collect()}
    assert len(a) == 100 and a == b
    assert geo.sample_n(df, 5000).count() == 1000


def test_pickup_density_weights_sum_to_sample(spark):
    pts = [(28.5, 77.0)] * 30 + [(28.6, 77.1)] * 20
    df = _located_rows(spark, pts)
    dens = geo.pickup_density(df, n=40)
    assert dens.agg(F.sum("weight")).collect()[0][0] == 40
    full = {(r.lat, r.lon): r.weight for r in geo.pickup_density(df, n=None).collect()}
    assert full == {(28.5, 77.0): 30, (28.6, 77.1): 20}


def test_hex_features_are_valid_geojson(spark):
    pts = [(28.6, 77.1)] * 6 + [(28.62, 77.12)] * 5
    df = _located_rows(spark, pts).withColumn("status", F.lit("Completed")).withColumn("fare", F.lit(10.5))
    stats = geo.hex_stats(geo.assign_hex_cells(df))
    dense = geo.dense_cells(stats)
    feats = geo.hex_features(dense, geo.hex_geometry(dense), geo.hex_color_scale(dense)).collect()
    assert len(feats) == 4
    f = json.loads(feats[0].feature)
    assert f["type"] == "Feature" and f["geometry"]["type"] == "Polygon"
    assert f["properties"]["avg_fare"] == 10.0 and len(f["geometry"]["coordinates"][0]) == 7


def test_feature_collections_hold_one_feature_per_dense_cell(spark):
    pts = [(28.6, 77.1)] * 6 + [(28.62, 77.12)] * 5 + [(28.7, 77.2)] * 2
    df = _located_rows(spark, pts).withColumn("status", F.lit("Completed")).withColumn("fare", F.lit(10.5))
    dense = geo.dense_cells(geo.hex_stats(geo.assign_hex_cells(df)))
    feats = geo.hex_features(dense, geo.hex_geometry(dense), geo.hex_color_scale(dense))
    maps = {r.measure: json.loads(r.value) for r in geo.feature_collections(feats).collect()}
    assert len(maps) == 2
    for fc in maps.values():
        assert fc["type"] == "FeatureCollection" and len(fc["features"]) == 2


def brute_dbscan(pts, eps, min_samples):
    """Row-level DBSCAN by definition, for comparison."""
    n = len(pts)

    def dist(a, b):
        p1, p2 = math.radians(a[0]), math.radians(b[0])
        dp, dl = math.radians(b[0] - a[0]), math.radians(b[1] - a[1])
        h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))

    nb = [[j for j in range(n) if dist(pts[i], pts[j]) <= eps] for i in range(n)]
    core = [len(nb[i]) >= min_samples for i in range(n)]
    comp = [-1] * n
    for i in range(n):
        if core[i] and comp[i] == -1:
            stack, comp[i] = [i], i
            while stack:
                u = stack.pop()
                for v in nb[u]:
                    if core[v] and comp[v] == -1:
                        comp[v] = i
                        stack.append(v)
    roots = sorted({comp[i] for i in range(n) if core[i]})
    number = {r: k for k, r in enumerate(roots)}
    label = []
    for i in range(n):
        if core[i]:
            label.append(number[comp[i]])
        else:
            near = [number[comp[j]] for j in nb[i] if core[j]]
            label.append(min(near) if near else -1)
    return label, core


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_dbscan_equals_brute_force(spark, seed):
    rnd = random.Random(seed)
    centres = [(28.5 + rnd.random() * 0.2, 77.0 + rnd.random() * 0.2) for _ in range(12)]
    pts = []
    for _ in range(300):
        c = rnd.choice(centres)
        pts.append((round(c[0] + rnd.gauss(0, 0.002), 4), round(c[1] + rnd.gauss(0, 0.002), 4)))
    want, core = brute_dbscan(pts, 1.0, 8)
    got = {r.booking_id: (r.cluster, r.is_core) for r in clustering.dbscan(_located_rows(spark, pts), 1.0, 8).collect()}
    assert [got[f"B{i}"] for i in range(len(pts))] == list(zip(want, core))


def test_linked_cells_equal_all_pairs_when_boxes_are_halved(spark):
    rnd = random.Random(5)
    pts = [(28.5 + rnd.random() * 0.03, 77.0 + rnd.random() * 0.03) for _ in range(120)]
    side = 0.5
    cores = spark.createDataFrame([(i, *p) for i, p in enumerate(pts)], "pid long, lat double, lon double").withColumn(
        "cell", clustering._box(side))
    cell = {r.pid: tuple(r.cell) for r in cores.collect()}
    near = clustering.haversine_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon")) <= 1.0
    want = {tuple(sorted((cell[r.p], cell[r.q]))) for r in cores.alias("a").join(cores.alias("b"), near).select(
        F.col("a.pid").alias("p"), F.col("b.pid").alias("q")).collect() if cell[r.p] != cell[r.q]}
    adjacent = clustering._adjacent_cells(cores.select("cell").distinct())
    for most in (1, 4, 10_000):
        got = clustering.linked_cells(cores, adjacent, 1.0, side, most_compared=most).collect()
        assert {(tuple(r.cell), tuple(r.other)) for r in got} == want


def test_dbscan_small_cases(spark):
    pts = [(28.5, 77.0)] * 50 + [(29.5, 78.0)] * 49
    got = clustering.dbscan(_located_rows(spark, pts)).groupBy("cluster").count().collect()
    assert {r.cluster: r["count"] for r in got} == {0: 50, -1: 49}
    step = 0.78 / 111.195
    line = [(28.5, 77.0)] * 49 + [(28.5 + step, 77.0)] + [(28.5 + 2 * step, 77.0)] + [(28.5 + 3 * step, 77.0)]
    got = {r.booking_id: (r.cluster, r.is_core) for r in clustering.dbscan(_located_rows(spark, line)).collect()}
    assert got["B0"] == (0, True) and got["B49"] == (0, True) and got["B50"] == (0, False) and got["B51"] == (-1, False)


def test_global_index_is_dense_and_ordered(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(5)
    rows = global_index(df, [F.col("v")], "i", partitions=4).collect()
    assert sorted((r.i, r.v) for r in rows) == [(i, i) for i in range(5000)]


def test_exact_quantile_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "s double")
    assert anomaly.exact_quantile(df, "s", 0.25).collect()[0].q == pytest.approx(1.75)
    assert anomaly.exact_quantile(df, "s", 0.75).collect()[0].q == pytest.approx(5.5)


def test_isolation_forest_finds_planted_outliers(spark):
    rng = np.random.default_rng(0)
    tight = rng.normal(0, 0.3, size=(980, 3))
    far = rng.normal(0, 1, size=(20, 3)) + rng.choice([-6, 6], size=(20, 3))
    x = np.vstack([tight, far])
    pdf = pd.DataFrame({"booking_id": [f"B{i}" for i in range(1000)], "z_fare": x[:, 0], "z_distance": x[:, 1],
                        "z_hour": x[:, 2]})
    z = spark.createDataFrame(pdf)
    flagged = anomaly.flag_anomalies(anomaly.isolation_scores(z, trees=100)).where("anomaly_flag = -1")
    ids = {int(r.booking_id[1:]) for r in flagged.collect()}
    assert len(ids & set(range(980, 1000))) >= 18


def test_approx_threshold_rank_error(spark):
    df = spark.range(20000).select(F.rand(3).alias("anomaly_score"))
    exact = anomaly.flag_anomalies(df).where("anomaly_flag = -1").count()
    approx = anomaly.flag_anomalies(df, approx=True).where("anomaly_flag = -1").count()
    assert abs(exact - approx) <= 0.001 * 20000 + 1


def test_frame_and_eligibility(spark):
    rows = [("A", dt.date(2024, 1, 1) + dt.timedelta(days=i), 1) for i in range(29)]
    rows += [("B", dt.date(2024, 1, 1) + dt.timedelta(days=i), 1) for i in range(30)]
    series = spark.createDataFrame(rows, "zone string, ds date, y bigint")
    zones = spark.createDataFrame([("A",), ("B",)], "pickup_zone string")
    elig = forecast.eligible_series(series, zones)
    frame = forecast.forecast_frame(elig)
    assert {r.zone for r in elig.collect()} == {"B"} and frame.count() == 60


def test_latest_forecast_per_zone_or_global(spark):
    fc = spark.createDataFrame([("A", dt.date(2024, 1, 1), 1.0, 0.0, 2.0), ("A", dt.date(2024, 1, 2), 1.0, 0.0, 2.0),
                                ("B", dt.date(2024, 1, 1), 1.0, 0.0, 2.0)],
                               "zone string, ds date, yhat double, yhat_lower double, yhat_upper double")
    assert forecast.latest_forecast(fc).count() == 2
    assert forecast.latest_forecast(fc, per_zone=False).count() == 1


def test_forecast_beats_constant_on_held_out_days(spark):
    rng = np.random.default_rng(1)
    days = pd.date_range("2023-01-01", periods=730, freq="D")
    weekly = np.array([1.0, 0.9, 0.9, 1.0, 1.1, 1.4, 1.5])
    trend = 20 + 0.02 * np.arange(730)
    y = rng.poisson(trend * weekly[days.dayofweek]).astype(float)
    pdf = pd.DataFrame({"zone": "Z", "ds": days.date, "y": y.astype(int)})
    train, test = pdf.iloc[:-30], pdf.iloc[-30:]
    series = spark.createDataFrame(train, "zone string, ds date, y bigint")
    fc = forecast.forecast_demand(series, forecast.forecast_frame(series)).toPandas()
    fut = fc.merge(test, on=["zone", "ds"])
    assert len(fut) == 30
    mae = np.abs(fut["yhat"] - fut["y"]).mean()
    assert mae < np.abs(train["y"].mean() - fut["y"]).mean()
    inside = ((fut["y"] >= fut["yhat_lower"]) & (fut["y"] <= fut["yhat_upper"])).mean()
    assert 0.6 <= inside <= 0.95
    assert (fc["yhat_lower"] <= fc["yhat"]).all() and (fc["yhat"] <= fc["yhat_upper"]).all()
