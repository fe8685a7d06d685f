"""Bursts of booking attempts per customer, from the stream of arriving lines.

A batch cleans its lines and stores them in a log of its own, so a replay after a stop overwrites exactly what it wrote before, and no
batch reads what earlier ones stored. Which line of a booking came first, and
which sessions a late line joins, is settled when the log is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.functions.calendar import booking_ts
from ridelens.functions.outcomes import is_completed
from ridelens.operators.cleaning import parse_fields, with_clean_ids
from ridelens.operators.repeats import keep_first
from ridelens.streaming.common import read_arrivals, read_batches, run_available

LATENESS_SECONDS = 2 * 3600
GAP_SECONDS = 30 * 60

LINE_SCHEMA = ("booking_id string, ingest_ts timestamp_ntz, row_order long, counts boolean, customer_id string, "
               "booked_at timestamp_ntz, completed long")
_LINE = [c.split()[0] for c in LINE_SCHEMA.split(", ")]


def _first_lines(lines: DataFrame) -> DataFrame:
    """The line of each booking that arrived first."""
    return keep_first(lines.select(*_LINE), "booking_id", ["ingest_ts", "row_order"])


def attempt_lines(raw: DataFrame, max_late_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Raw lines with a booking ID; ``counts`` if customer and time are known and the line came in time."""
    typed = parse_fields(with_clean_ids(raw)).where("booking_id is not null").withColumn("booked_at", booking_ts())
    latest = F.col("booked_at") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(max_late_seconds))
    counts = F.col("customer_id").isNotNull() & (F.col("ingest_ts") <= latest)
    return typed.select("booking_id", "ingest_ts", "row_order", F.coalesce(counts, F.lit(False)).alias("counts"),
                        "customer_id", "booked_at", is_completed(F.col("status")).cast("long").alias("completed"))


def _joined(pieces: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Pieces of the same keys in one session while each starts at most the gap after the one before it ends."""
    order = Window.partitionBy(*keys).orderBy("session_start", "last_attempt")
    before = F.max("last_attempt").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.timestamp_diff("SECOND", before, F.col("session_start")) > gap_seconds, F.lit(True))
    return (pieces.withColumn("_opens", opens.cast("long")).withColumn("_session", F.sum("_opens").over(order))
                  .groupBy(*keys, "_session").agg(
                      F.min("session_start").alias("session_start"), F.max("last_attempt").alias("last_attempt"),
                      F.sum("attempts").alias("attempts"), F.sum("completed").alias("completed")).drop("_session"))


def booking_sessions(lines: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per customer and session over all lines of the log.

    Sessions are built within each day first. A customer has few of them in a
    day, however many bookings, so joining those across midnight is cheap for the busiest accounts, too."""
    attempts = _first_lines(lines).where("counts").select(
        "customer_id", F.to_date("booked_at").alias("day"), F.col("booked_at").alias("session_start"),
        F.col("booked_at").alias("last_attempt"), F.lit(1).cast("long").alias("attempts"), "completed")
    found = _joined(_joined(attempts, ["customer_id", "day"], gap_seconds), ["customer_id"], gap_seconds)
    return found.select("customer_id", "session_start", "last_attempt", "attempts", "completed")


def start_booking_sessions(spark: SparkSession, source: str, log: str, checkpoint: str,
                           files_per_batch: int | None = None, max_late_seconds: int = LATENESS_SECONDS):
    """Add every line available at ``source`` to the log and stop; rerun to resume."""
    def each(batch: DataFrame, batch_id: int) -> None:
        attempt_lines(batch, max_late_seconds).write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")

    return run_available(read_arrivals(spark, source, files_per_batch).writeStream.foreachBatch(each), checkpoint)


def booking_sessions_result(spark: SparkSession, log: str) -> DataFrame:
    return booking_sessions(read_batches(spark, log, LINE_SCHEMA))
