"""Fare outliers against the same vehicle type's recent fares.

For a booking on day d the reference set is the fares of the same vehicle
type booked on days d−28 .. d−1. Fares are reduced to (vehicle, day, fare,
count) first, each row is then fanned out to the 28 days it serves as
reference for, and exact weighted quartiles are taken per (vehicle, day):
the shuffle carries distinct fares per day, not bookings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


ALERT_COLUMNS = ("booking_id", "booking_date", "vehicle_type", "pickup_zone", "fare", "upper_fence")


def fare_fences(clean: DataFrame, days: int = 28, k: float = 1.5, targets: DataFrame | None = None) -> DataFrame:
    """Upper fence q3 + k·(q3 − q1) per (vehicle_type, booking_date) from the
    preceding ``days`` days; ``targets`` optionally restricts the days."""
    rows = clean.where(F.col("fare").isNotNull() & F.col("vehicle_type").isNotNull()
                       & F.col("booking_date").isNotNull())
    fares = rows.groupBy("vehicle_type", "booking_date", "fare").agg(F.count("*").alias("_c"))
    fanned = fares.select("vehicle_type", F.explode(F.sequence(F.date_add("booking_date", 1),
                                                               F.date_add("booking_date", days))).alias("target"),
                          "fare", "_c")
    if targets is not None:
        t = targets.select("vehicle_type", F.col("booking_date").alias("target")).distinct()
        fanned = fanned.join(t, ["vehicle_type", "target"], "left_semi")
    q = fanned.groupBy("vehicle_type", "target").agg(
        F.percentile("fare", F.array(F.lit(0.25), F.lit(0.75)), F.col("_c")).alias("_q"))
    return q.select("vehicle_type", F.col("target").alias("booking_date"),
                    (F.col("_q")[1] + k * (F.col("_q")[1] - F.col("_q")[0])).alias("upper_fence"))


def fare_outliers(clean: DataFrame, fences: DataFrame) -> DataFrame:
    """Bookings whose fare is above their (vehicle, day) fence."""
    j = clean.where(F.col("fare").isNotNull()).join(fences, ["vehicle_type", "booking_date"])
    return j.where(F.col("fare") > F.col("upper_fence")).select(*ALERT_COLUMNS)
