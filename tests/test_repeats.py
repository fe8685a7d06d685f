"""Repeated lines are found without moving the lines that occur once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelens.operators import cleaning, quality, repeats
from ridelens.sources.tables import RAW_TEXT_COLUMNS
from ridelens.streaming import alert_history


@pytest.fixture(params=[repeats.MARK_BITS, 64], ids=["many marks", "shared marks"])
def mark_bits(request, monkeypatch):
    monkeypatch.setattr(repeats, "MARK_BITS", request.param)


def raw_lines(spark, rows):
    """Booking lines made up for the test: (row_order, booking_id, other fields)."""
    schema = "row_order long, ingest_ts timestamp_ntz, " + ", ".join(f"{c} string" for c in RAW_TEXT_COLUMNS)
    return spark.createDataFrame([(order, dt.datetime(2024, 1, 1), *[({"booking_id": key} | more).get(c) for c in RAW_TEXT_COLUMNS])
                                  for order, key, more in rows], schema)


def test_equal_keys_are_never_parted(spark, mark_bits):
    rows = spark.createDataFrame([(k, i) for i, k in enumerate([None, None, "a", "b", "b", "b", *map(str, range(200))])], "k string, i long")
    once, again = (part.collect() for part in repeats.part_repeats(rows, ["k"]))
    assert sorted(r.i for r in once + again) == list(range(206))
    assert {0, 1, 3, 4, 5} <= {r.i for r in again}


def test_bookings_with_one_line_are_not_shuffled(spark):
    rows = spark.range(0, 1000, 1, 7).withColumns({"k": F.greatest("id", F.lit(3)), "read_in": F.spark_partition_id()})
    first = repeats.keep_first(rows, "k", "id").withColumn("now_in", F.spark_partition_id()).collect()
    assert sorted(r.id for r in first) == [0, *range(4, 1000)]
    assert all(r.now_in == r.read_in for r in first if r.k > 3)


def test_corrections_of_repeated_lines(spark, mark_bits):
    lines = [(1, '"A"', {"fare": "412"}), (2, "B", {"fare": "5"}), (3, "A", {"fare": "412.0"}), (4, "A", {"fare": "500"}),
             (4, "A", {"fare": "500"}), (5, None, {"fare": "1"}), (6, None, {"fare": "2"})]
    found = cleaning.dropped_corrections(raw_lines(spark, lines + [(i, f"C{i}", {}) for i in range(10, 200)])).collect()
    assert [tuple(r) for r in found] == [(4, "fare", "A", "412", "500")]


def test_value_errors_count_copies_of_a_line_once(spark, mark_bits):
    lines = [(1, "A", {"fare": "12,5"}), (1, "A", {"fare": "12,5"}), (2, "B", {"fare": "12,5"})]
    found = quality.source_value_errors(raw_lines(spark, lines + [(i, f"C{i}", {"fare": "7"}) for i in range(10, 200)])).collect()
    assert [tuple(r) for r in found] == [("fare", "12,5", "unreadable", None, 2)]


def test_lines_that_nothing_replaces_stay_in_their_task(spark):
    lines = spark.range(0, 100, 1, 5).select(
        F.greatest("id", F.lit(1)).cast("string").alias("booking_id"), F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias("arrived"),
        F.col("id").alias("row_order"), F.lit(None).cast("date").alias("booking_date"), F.lit("Mini").alias("vehicle_type"),
        F.spark_partition_id().cast("string").alias("pickup_zone"), F.lit(1.0).alias("fare"))
    counted = alert_history.counted_lines(lines).withColumn("now_in", F.spark_partition_id().cast("string")).collect()
    assert sorted(r.row_order for r in counted) == [0, *range(2, 100)] and all(r.until is None for r in counted)
    assert all(r.now_in == r.pickup_zone for r in counted if r.row_order > 1)
