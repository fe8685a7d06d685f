"""Streaming fare alerts.

State is kept in four logs with a folder per micro-batch. A batch reads only
the folders of earlier batches and writes only its own, so nothing is ever
overwritten while it is read, and a replayed batch writes the same rows to the
same folders again.

* ``lines``: clean bookings that were first for their ID when they arrived.
* ``displaced``: stored lines that a late line with a smaller ``row_order`` replaced.
* ``alerts``: for every (vehicle, day) that a batch could affect, its alerts
  from then on. A row without a booking marks a day that was evaluated and has none.
* ``emitted``: alerts of bookings that had none before.

A line affects its own day and the 28 days that it is a reference for. The
current alerts are those of the last evaluation of each (vehicle, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.operators.alerts import ALERT_COLUMNS, fare_fences, fare_outliers
from ridelens.operators.cleaning import clean_bookings
from ridelens.streaming.common import read_arrivals, read_batches, run_available

LINE_SCHEMA = "row_order long, booking_id string, booking_date date, vehicle_type string, pickup_zone string, fare double"
DISPLACED_SCHEMA = "row_order long, booking_id string, booking_date date, vehicle_type string"
ALERT_SCHEMA = ("booking_id string, booking_date date, vehicle_type string, pickup_zone string, fare double, "
                "upper_fence double")
EVALUATED_SCHEMA = ALERT_SCHEMA + ", is_alert boolean"


def _before(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """The rows that batches before this one have written."""
    return read_batches(spark, path, schema).where(F.col("batch_id") < batch_id).drop("batch_id")


def _write(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    own = f"{path}/batch_id={batch_id}"
    df.write.mode("overwrite").parquet(own)
    return df.sparkSession.read.schema(df.schema).parquet(own)


def _without(lines: DataFrame, displaced: DataFrame) -> DataFrame:
    gone = displaced.select(F.col("booking_id").alias("_id"), F.col("row_order").alias("_order"))
    return lines.join(gone, lines["booking_id"].eqNullSafe(gone["_id"]) & (lines["row_order"] == gone["_order"]), "left_anti")


def process_batch(spark: SparkSession, batch: DataFrame, state_dir: str, batch_id: int,
                  days: int = 28, k: float = 1.5) -> None:
    """Add one batch of raw lines to the logs and evaluate the days it affects."""
    lines_path, displaced_path = f"{state_dir}/lines", f"{state_dir}/displaced"
    earlier = _without(_before(spark, lines_path, LINE_SCHEMA, batch_id),
                       _before(spark, displaced_path, DISPLACED_SCHEMA, batch_id))
    columns = [c.split()[0] for c in LINE_SCHEMA.split(", ")]
    new = clean_bookings(batch).select(*columns)
    stored = earlier.select(F.col("booking_id").alias("_id"), F.col("row_order").alias("_stored"))
    # A booking already stored keeps its line unless this one stands further up in the export.
    first = (new.join(stored, new["booking_id"].eqNullSafe(stored["_id"]), "left")
                .where(F.col("_stored").isNull() | (F.col("row_order") < F.col("_stored"))).select(*columns))
    first = _write(first, lines_path, batch_id)
    ids = first.select(F.col("booking_id").alias("_id"))
    displaced = _write(earlier.join(ids, earlier["booking_id"].eqNullSafe(ids["_id"]), "left_semi")
                              .select("row_order", "booking_id", "booking_date", "vehicle_type"), displaced_path, batch_id)
    touched = first.select("vehicle_type", "booking_date").unionByName(displaced.select("vehicle_type", "booking_date"))
    affected = (touched.where(F.col("booking_date").isNotNull() & F.col("vehicle_type").isNotNull()).distinct()
                       .select("vehicle_type", F.explode(F.sequence("booking_date", F.date_add("booking_date", days)))
                               .alias("booking_date")).distinct())
    span = affected.agg(F.min("booking_date").alias("low"), F.max("booking_date").alias("high")).first()
    bookings = _without(earlier, displaced).unionByName(first).where(
        F.col("booking_date").between(F.date_sub(F.lit(span.low).cast("date"), days), F.lit(span.high).cast("date")))
    fences = fare_fences(bookings, days, k, targets=affected)
    alerts = fare_outliers(bookings.join(affected, ["vehicle_type", "booking_date"], "left_semi"), fences)
    none = {c: F.lit(None) for c in ("booking_id", "pickup_zone", "fare", "upper_fence")}
    types = dict(c.split() for c in ALERT_SCHEMA.split(", "))
    marks = affected.select(*[none.get(c, F.col(c)).cast(types[c]).alias(c) for c in ALERT_COLUMNS], F.lit(False).alias("is_alert"))
    evaluated = _write(alerts.select(*ALERT_COLUMNS, F.lit(True).alias("is_alert")).unionByName(marks),
                       f"{state_dir}/alerts", batch_id)
    known = _before(spark, f"{state_dir}/emitted", ALERT_SCHEMA, batch_id).select(F.col("booking_id").alias("_id"))
    fresh = evaluated.where("is_alert").select(*ALERT_COLUMNS)
    _write(fresh.join(known, fresh["booking_id"].eqNullSafe(known["_id"]), "left_anti"), f"{state_dir}/emitted", batch_id)


def start_fare_alerts(spark: SparkSession, source: str, state_dir: str, checkpoint: str,
                      files_per_batch: int | None = None, days: int = 28, k: float = 1.5):
    """Consume every line available at ``source``, then stop; rerun to resume."""
    def each(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, batch, state_dir, batch_id, days, k)

    writer = read_arrivals(spark, source, files_per_batch).writeStream.foreachBatch(each)
    return run_available(writer, checkpoint)


def fare_alerts_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current alerts: those of the last batch that evaluated their vehicle type and day."""
    evaluated = read_batches(spark, f"{state_dir}/alerts", EVALUATED_SCHEMA)
    last = evaluated.groupBy("vehicle_type", "booking_date").agg(F.max("batch_id").alias("batch_id"))
    return (evaluated.where("is_alert").join(last, ["vehicle_type", "booking_date", "batch_id"], "left_semi")
                     .select(*ALERT_COLUMNS))


def emitted_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every alert as it was first raised, with the batch that raised it: one row per booking."""
    return read_batches(spark, f"{state_dir}/emitted", ALERT_SCHEMA)
