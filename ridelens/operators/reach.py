"""Distinct customers of any date range, from one small stored summary per date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# 2**14 registers count with a standard error of 0.8 percent, in 16 KB a date.
LOG_REGISTERS = 14


def write_daily_customers(clean: DataFrame, path: str) -> None:
    """Store a sketch of each date's customers; a date's bookings never have to be read again."""
    known = clean.where("customer_id is not null and booking_date is not null")
    known.groupBy(F.col("booking_date").alias("ds")).agg(
        F.hll_sketch_agg("customer_id", F.lit(LOG_REGISTERS)).alias("customers")).write.parquet(path)


def read_daily_customers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _distinct(sketches: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketches)).cast("bigint")


def customers_between(daily: DataFrame, first: str, last: str) -> DataFrame:
    """One row: distinct customers with a booking from ``first`` to ``last``, both included."""
    return daily.where(F.col("ds").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).agg(
        F.coalesce(_distinct(F.col("customers")), F.lit(0)).cast("bigint").alias("customers"))


def customer_reach(daily: DataFrame, days: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Per calendar date, the distinct customers of the last 1, 7 and 30 days, that date included."""
    span = daily.agg(F.min("ds").alias("first"), F.max("ds").alias("last"))
    calendar = span.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("ds"), "last")
    # A date's summary serves that date and those after it.
    served = calendar.join(daily, "ds", "left").select(
        "customers", "last", F.explode(F.transform(F.sequence(F.lit(0), F.lit(max(days) - 1)), lambda n: F.struct(
            n.alias("age"), F.date_add("ds", n).alias("ds")))).alias("at")).select("customers", "last", "at.*")
    return served.where("ds <= last").groupBy("ds").agg(*[
        F.coalesce(_distinct(F.when(F.col("age") < n, F.col("customers"))), F.lit(0)).cast("bigint").alias(f"customers_{n}d")
        for n in days])
