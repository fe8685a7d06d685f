"""Live bookings per pickup zone and booking hour.

A line counts when its cleaned booking ID, date, time and pickup zone are
known, it is the first line of its ID by (ingest_ts, row_order), and it
arrived at most two hours after the booking time.

The first-line rule needs memory per booking ID across micro-batches. Each
batch first reduces its own lines to the best line per ID in the JVM
(``min_by`` with partial aggregation), then looks up the IDs' earlier
winners in a winners log written one folder per batch, reading only the
batch's IDs (a size-checked broadcast semi-join). Where the batch's line
comes first, the batch retracts the earlier winner's contribution and adds
its own, and logs the new winner. A replayed batch reads only the log of
earlier batches and overwrites its own folders, so every batch is applied
exactly once and the result does not depend on how lines were split into
batches. The result is the sum of the signed contributions per (zone, hour
window).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.calendar import booking_ts
from ridelens.functions.outcomes import is_cancelled, is_completed
from ridelens.operators.cleaning import parse_fields, with_clean_ids
from ridelens.streaming.common import read_arrivals, read_batches, run_available

LATENESS_SECONDS = 2 * 3600


def _epoch():
    return F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))

DELTA_SCHEMA = ("pickup_zone string, window_day date, window_hour int, bookings long, completed long, "
                "cancelled long")
LINE_SCHEMA = ("booking_id string, ts long, ord long, qualifies boolean, pickup_zone string, window_day date, "
               "window_hour int, completed long, cancelled long")
LINE_COLUMNS = [c.split()[0] for c in LINE_SCHEMA.split(", ")]


def demand_lines(raw: DataFrame, max_late_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Per raw line: its ID, arrival key and the contribution it would make."""
    typed = parse_fields(with_clean_ids(raw))
    bts = booking_ts()
    known = (F.col("booking_id").isNotNull() & F.col("booking_date").isNotNull()
             & F.col("booking_time").isNotNull() & F.col("pickup_zone").isNotNull())
    on_time = F.col("ingest_ts") <= bts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(max_late_seconds))
    return typed.where(F.col("booking_id").isNotNull()).select(
        "booking_id",
        F.timestamp_diff("MICROSECOND", _epoch(), F.col("ingest_ts")).alias("ts"),
        F.col("row_order").alias("ord"),
        F.coalesce(known & on_time, F.lit(False)).alias("qualifies"),
        "pickup_zone",
        F.col("booking_date").alias("window_day"),
        F.substring("booking_time", 1, 2).cast("int").alias("window_hour"),
        is_completed(F.col("status")).cast("long").alias("completed"),
        is_cancelled(F.col("status")).cast("long").alias("cancelled"))


def first_lines(lines: DataFrame) -> DataFrame:
    """The line with the smallest (ts, ord) per booking ID."""
    best = lines.groupBy("booking_id").agg(
        F.min_by(F.struct(*LINE_COLUMNS), F.struct("ts", "ord")).alias("_b"))
    return best.select("_b.*")


def _contributions(lines: DataFrame, sign: int) -> DataFrame:
    return lines.where("qualifies").select(
        "pickup_zone", "window_day", "window_hour", F.lit(sign).cast("long").alias("bookings"),
        (F.col("completed") * sign).alias("completed"), (F.col("cancelled") * sign).alias("cancelled"))


def process_batch(spark: SparkSession, batch: DataFrame, winners_path: str, output: str, batch_id: int,
                  max_late_seconds: int = LATENESS_SECONDS) -> None:
    """Fold one batch of raw lines into the winners log and write its signed contributions."""
    best = first_lines(demand_lines(batch, max_late_seconds)).persist()
    try:
        earlier = read_batches(spark, winners_path, LINE_SCHEMA).where(F.col("batch_id") < batch_id)
        ids = best.select("booking_id")
        previous = first_lines(earlier.join(ids, "booking_id", "left_semi").select(*LINE_COLUMNS))
        p = previous.select(*[F.col(c).alias(f"p_{c}") for c in LINE_COLUMNS])
        j = best.join(p, best["booking_id"] == p["p_booking_id"], "left")
        first = (F.col("p_ts").isNull() | (F.col("ts") < F.col("p_ts"))
                 | ((F.col("ts") == F.col("p_ts")) & (F.col("ord") < F.col("p_ord"))))
        changed = j.where(first).persist()
        winners = changed.select(*LINE_COLUMNS)
        replaced = changed.where(F.col("p_ts").isNotNull()).select(
            *[F.col(f"p_{c}").alias(c) for c in LINE_COLUMNS])
        deltas = _contributions(winners, 1).unionByName(_contributions(replaced, -1))
        winners.write.mode("overwrite").parquet(f"{winners_path}/batch_id={batch_id}")
        deltas.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
        changed.unpersist()
    finally:
        best.unpersist()


def start_live_demand(spark: SparkSession, source: str, output: str, checkpoint: str,
                      files_per_batch: int | None = None, max_late_seconds: int = LATENESS_SECONDS):
    """Consume every line available at ``source`` and stop; rerun to resume.

    The winners log sits beside the checkpoint, under ``<checkpoint>_winners``."""
    winners_path = checkpoint.rstrip("/") + "_winners"

    def each(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, batch, winners_path, output, batch_id, max_late_seconds)

    writer = read_arrivals(spark, source, files_per_batch).writeStream.foreachBatch(each)
    return run_available(writer, checkpoint)


def live_demand_result(spark: SparkSession, output: str) -> DataFrame:
    """Bookings, completed and cancelled per (zone, hour window) so far."""
    d = read_batches(spark, output, DELTA_SCHEMA)
    agg = d.groupBy("pickup_zone", "window_day", "window_hour").agg(
        F.sum("bookings").alias("bookings"), F.sum("completed").alias("completed"),
        F.sum("cancelled").alias("cancelled"))
    start = F.make_timestamp_ntz(F.year("window_day"), F.month("window_day"), F.dayofmonth("window_day"),
                                 F.col("window_hour"), F.lit(0), F.lit(0))
    return agg.where(F.col("bookings") > 0).select(
        "pickup_zone", start.alias("window_start"), F.col("bookings").cast("bigint"),
        F.col("completed").cast("bigint"), F.col("cancelled").cast("bigint"))
