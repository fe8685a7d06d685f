"""The dashboard's chart tables as one long table, for any selection of bookings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators import distributions, metrics

REASONS_SHOWN = 8
# What the charts read of a booking.
CHART_COLUMNS = ("status", "vehicle_type", "booking_date", "hour_of_day", "fare", "payment_method", "vtat", "driver_rating",
                 "customer_rating", "customer_reason", "driver_reason")


def _long(df: DataFrame, chart: str, item: str, series: str | None = None, measures: list[str] | None = None) -> DataFrame:
    """One row per row of a chart's table and measure."""
    names = measures or [c for c in df.columns if c not in (item, series)]
    values = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in names])
    return df.select(F.lit(chart).alias("chart"), (F.col(series) if series else F.lit("")).cast("string").alias("series"),
                     F.col(item).cast("string").alias("item"), F.inline(values))


def chart_tables(clean: DataFrame) -> DataFrame:
    """(chart, series, item, measure, value) of every chart, over the given bookings alone.

    ``item`` is the key within a chart: a status, vehicle type, date, hour or
    reason. Charts with two keys put the other one in ``series``."""
    one_key = {
        "status_breakdown": metrics.status_breakdown(clean),
        "vehicle_volume": metrics.vehicle_volume(clean),
        "daily_trend": metrics.daily_trend(clean),
        "volume_by_hour": metrics.volume_by_hour(clean),
        "cancel_rate_by_hour": metrics.cancel_rate_by_hour(clean),
        "fare_box_stats": distributions.fare_box_stats(clean),
        "payment_share": metrics.payment_share(clean),
        "wait_by_hour": metrics.wait_by_hour(clean),
    }
    parts = [_long(table, name, table.columns[0]) for name, table in one_key.items()]
    parts.append(_long(distributions.rating_density(clean), "rating_density", "y_bin", "x_bin"))
    parts.append(_long(metrics.top_reasons(clean, REASONS_SHOWN), "top_reasons", "reason", "party", ["bookings"]))
    return reduce(DataFrame.unionByName, parts)
