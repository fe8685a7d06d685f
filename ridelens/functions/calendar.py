"""Calendar and time-of-day features of a booking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Peak windows, inclusive hours: morning and evening rush.
PEAK_WINDOWS = ((7, 9), (17, 20))

# Distance bands in km, compared with strict "<", and their labels.
DISTANCE_EDGES = (5, 15, 30)
DISTANCE_LABELS = ("Short (<5 km)", "Medium (5-15 km)", "Long (15-30 km)", "Very Long (>30 km)")

WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def hour_of_day(time_text: Column) -> Column:
    """Hour 0..23 of an ``HH:mm:ss`` time; NULL stays NULL."""
    return F.substring(time_text, 1, 2).cast("int")


def day_name(d: Column) -> Column:
    return F.date_format(d, "EEEE")


def is_weekend(d: Column) -> Column:
    """1 on Saturday or Sunday, otherwise 0 (also for a NULL date)."""
    return F.when(F.weekday(d) >= 5, 1).otherwise(0)


def peak_flag(hour: Column, windows=PEAK_WINDOWS) -> Column:
    """1 inside any inclusive peak window, otherwise 0 (NULL hour gives 0)."""
    cond = F.lit(False)
    for lo, hi in windows:
        cond = cond | hour.between(lo, hi)
    return F.when(cond, 1).otherwise(0)


def distance_bucket(km: Column, edges=DISTANCE_EDGES, labels=DISTANCE_LABELS) -> Column:
    expr = F.when(km.isNull(), F.lit("Unknown"))
    for edge, label in zip(edges, labels):
        expr = expr.when(km < edge, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def fare_per_km(fare: Column, km: Column) -> Column:
    return F.when(km > 0, fare / km)


def booking_ts(date_col: str = "booking_date", time_col: str = "booking_time") -> Column:
    """Booking timestamp (no time zone) from a parsed date and HH:mm:ss time."""
    d, t = F.col(date_col), F.col(time_col)
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d),
                                F.substring(t, 1, 2).cast("int"), F.substring(t, 4, 2).cast("int"),
                                F.substring(t, 7, 2).cast("int"))


def second_of_day(time_col: str = "booking_time") -> Column:
    """Seconds since midnight of a HH:mm:ss time."""
    t = F.col(time_col)
    return (F.substring(t, 1, 2).cast("int") * 3600 + F.substring(t, 4, 2).cast("int") * 60
            + F.substring(t, 7, 2).cast("int"))
