"""Connected components and numbering, on graphs and rows where plain versions are easy."""

import random

from pyspark.sql import functions as F

from ridelens.operators.anomaly import exact_quantile, flag_anomalies
from ridelens.operators.clustering import dbscan, snapped_dbscan
from ridelens.operators.components import connected_components
from ridelens.operators.ranking import global_index


def test_components_of_chains_stars_and_loops(spark):
    r = random.Random(1)
    chain = r.sample(range(1000, 2000), 300)
    edges = list(zip(chain, chain[1:])) + [(1, i) for i in range(2, 40)] + [(50, 50), (60, 61), (61, 60), (None, 3), (70, 60)]
    got = {x["node"]: x["component"] for x in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    want = {**{i: min(chain) for i in chain}, **{i: 1 for i in range(1, 40)}, 60: 60, 61: 60, 70: 60}
    assert got == want


def test_long_chain_of_hotspots_is_one_cluster(spark):
    r = random.Random(2)
    order = r.sample(range(300), 300)  # numbered without regard to their place in the chain
    rows = [(f"B{i}", order[i], 28.0 + i * 0.008, 77.0) for i in range(300)] + [("FAR", 999, 10.0, 10.0)]
    table = spark.createDataFrame(rows, "booking_id string, row_order bigint, pickup_lat double, pickup_lon double")
    found = {x["booking_id"]: x["cluster"] for x in dbscan(table, 1.0, 2).collect()}
    assert found.pop("FAR") == -1
    assert set(found.values()) == {0}


def test_numbers_do_not_depend_on_shuffle_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(40_000).select((F.col("id") * 7919 % 40_009).alias("v"))
        got = global_index(rows, [F.col("v")], "i", 7).orderBy("i").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert [x["i"] for x in got] == list(range(40_000))
    assert [x["v"] for x in got] == sorted(x["v"] for x in got)


def test_equal_scores_at_the_threshold_are_not_flagged(spark):
    score = -0.1 - 0.2  # not exactly representable, so interpolation between equals could move it
    scored = spark.createDataFrame([(i, score) for i in range(173)] + [(900, -9.0)], "id int, anomaly_score double")
    assert exact_quantile(scored, "anomaly_score", 0.02).first()["q"] == score
    assert [x["id"] for x in flag_anomalies(scored).where("anomaly_flag = -1").collect()] == [900]


def test_snapped_points_cluster_like_their_grid_points(spark):
    r = random.Random(3)

    def spread(c):
        return c + r.uniform(-0.0004, 0.0004)

    rows = [(f"B{i}", i, spread(28.0 + i % 2), spread(77.0)) for i in range(80)] + [("FAR", 99, 20.0, 70.0)]
    table = spark.createDataFrame(rows, "booking_id string, row_order bigint, pickup_lat double, pickup_lon double")
    found = {x["booking_id"]: x["cluster"] for x in snapped_dbscan(table, 1.0, 30).collect()}
    assert found.pop("FAR") == -1
    assert found == {f"B{i}": i % 2 for i in range(80)}
