"""Bookings beside other bookings: the customer's next one, the route's last one, those waiting at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.calendar import booking_ts, second_of_day
from ridelens.functions.outcomes import is_cancelled
from ridelens.operators.ordering import with_neighbour

_DAY = 86_400
# A longer wait than this (some 30,000 years) is as good as endless, and its end stays a valid number.
_LONGEST_WAIT = 1e12


def rebooking_after_cancel(clean: DataFrame) -> DataFrame:
    """Per cancelled booking: whether, when and how the same customer's next booking followed.

    Bookings without a customer, date or time are left out. The next booking may
    have any status and come any time later."""
    rows = clean.where("customer_id is not null and booking_date is not null and booking_time is not null").select(
        "booking_id", "customer_id", "status", "row_order", "booking_date", booking_ts().alias("booked_at"))
    found = with_neighbour(rows, ["customer_id"], "booking_date", ["booked_at", "row_order"],
                           F.struct("booked_at", "status"), "next")
    return found.where(is_cancelled(F.col("status"))).select(
        "booking_id", "customer_id", "status", F.col("next").isNotNull().alias("rebooked"),
        (F.timestamp_diff("SECOND", F.col("booked_at"), F.col("next.booked_at")) / 60.0).alias("minutes_to_next"),
        F.col("next.status").alias("next_status"))


def fare_vs_last_trip(clean: DataFrame) -> DataFrame:
    """Each fare beside the one before it on the same route and with the same vehicle type.

    Bookings without a fare, route, vehicle type, date or time are left out."""
    route = ["pickup_zone", "drop_zone", "vehicle_type"]
    needed = ["fare", *route, "booking_date", "booking_time"]
    rows = clean.where(" and ".join(f"{c} is not null" for c in needed)).select(
        "booking_id", "fare", *route, "row_order", "booking_date", booking_ts().alias("booked_at"))
    found = with_neighbour(rows, route, "booking_date", ["booked_at", "row_order"], F.struct("fare", "booked_at"),
                           "last", after=False)
    return found.select("booking_id", "fare", F.col("last.fare").alias("last_fare"), F.col("last.booked_at").alias("last_booked_at"),
                        F.try_divide("fare", "last.fare").alias("fare_ratio"))


def peak_waiting_customers(clean: DataFrame) -> DataFrame:
    """Most bookings that wait for a vehicle at one moment, per pickup zone and day with a new wait.

    A booking waits ``vtat`` minutes (to the second) from its booking time on. Starts and ends are counted per
    second first, so a busy zone's day never has more than 86,401 rows. Waits that go on
    past midnight reach the next days as one sum."""
    seconds = F.round(F.least(F.col("vtat") * 60, F.lit(_LONGEST_WAIT))).cast("bigint")
    start = F.datediff("booking_date", F.lit("1970-01-01").cast("date")).cast("bigint") * _DAY + second_of_day()
    # The selection names no moment: Spark would work out each date and time again for it.
    waits = clean.where("pickup_zone is not null and booking_date is not null and booking_time is not null and vtat > 0").where(seconds > 0).select(
        "pickup_zone", start.alias("start"), (start + seconds).alias("end"))
    # A wait that ends at midnight ends in the last moment of the day before.
    last_day = F.floor((F.col("end") - 1) / _DAY)
    events = F.array(F.struct(F.floor(F.col("start") / _DAY).alias("day"), F.pmod("start", F.lit(_DAY)).alias("second"),
                              F.lit(1).alias("starts"), F.lit(0).alias("ends")),
                     F.struct(last_day.alias("day"), (F.col("end") - last_day * _DAY).alias("second"),
                              F.lit(0).alias("starts"), F.lit(1).alias("ends")))
    moments = waits.select("pickup_zone", F.inline(events)).groupBy("pickup_zone", "day", "second").agg(
        F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    so_far = F.sum(F.col("starts") - F.col("ends")).over(Window.partitionBy("pickup_zone", "day").orderBy("second"))
    days = moments.withColumn("waiting", so_far).groupBy("pickup_zone", "day").agg(
        F.sum("starts").alias("waits"), F.sum(F.col("starts") - F.col("ends")).alias("more"),
        F.max(F.struct("waiting", (-F.col("second")).alias("earliest"))).alias("peak"))
    before = Window.partitionBy("pickup_zone").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("carried", F.coalesce(F.sum("more").over(before), F.lit(0)))
    rises = F.col("peak.waiting") > 0
    second = F.when(rises, -F.col("peak.earliest")).otherwise(0).cast("int")
    ds = F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int"))
    return carried.where("waits > 0").withColumn("ds", ds).select(
        "pickup_zone", "ds", F.col("waits").cast("bigint").alias("waits"),
        (F.col("carried") + F.when(rises, F.col("peak.waiting")).otherwise(0)).cast("bigint").alias("max_waiting"),
        F.make_timestamp_ntz(F.year("ds"), F.month("ds"), F.dayofmonth("ds"), F.floor(second / 3600).cast("int"),
                             F.floor(second % 3600 / 60).cast("int"), second % 60).alias("peak_at"))
