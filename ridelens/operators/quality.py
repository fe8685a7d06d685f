"""Data-quality checks run after cleaning: KPI drift against targets, IQR
outliers, missing values, consistency flags, profile and filter domains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.outcomes import is_cancelled, is_completed, positive
from ridelens.functions.parsing import parse_date, parse_number, parse_time
from ridelens.functions.text import WHITESPACE, null_if_token, strip_chars
from ridelens.operators.cleaning import NUMERIC_COLUMNS
from ridelens.operators.repeats import part_repeats

# Business targets for the four outcome rates, and the allowed absolute gap.
KPI_TARGETS = (
    ("success_rate", 0.6596),
    ("cancel_rate", 0.25),
    ("customer_cancel_rate", 0.1915),
    ("driver_cancel_rate", 0.0745),
)
KPI_TOLERANCE = 0.05


def kpi_drift(df: DataFrame, targets=KPI_TARGETS, tol: float = KPI_TOLERANCE) -> DataFrame:
    """Four outcome rates beside their targets, with the gap and an OK/DRIFT verdict."""
    flags = {
        "success_rate": is_completed(F.col("status")),
        "cancel_rate": is_cancelled(F.col("status")),
        "customer_cancel_rate": positive(F.col("customer_cancelled")),
        "driver_cancel_rate": positive(F.col("driver_cancelled")),
    }
    n = F.count("*")
    rates = df.agg(*[F.coalesce(F.try_divide(F.count_if(flags[k]), n), F.lit(0.0)).alias(k)
                     for k, _ in targets])
    target_df = df.sparkSession.createDataFrame(list(targets), "kpi string, target double")
    long = rates.unpivot([], [k for k, _ in targets], "kpi", "actual")
    out = long.join(F.broadcast(target_df), "kpi")
    gap = F.abs(F.col("actual") - F.col("target"))
    return out.select("kpi", "actual", "target", gap.alias("gap"),
                      F.when(gap > tol, "DRIFT").otherwise("OK").alias("verdict"))


def iqr_outliers(df: DataFrame, cols=("fare", "distance_km"), k: float = 1.5) -> DataFrame:
    """Per measure: exact interpolated quartiles, fences, and values strictly outside.

    Values are first reduced to (measure, value, count), so the exact
    quantile buffers hold distinct values only; nothing is removed.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in cols
    ])).alias("m")).select("m.*").where(F.col("value").isNotNull())
    counts = long.groupBy("measure", "value").agg(F.count("*").alias("n"))
    quart = counts.groupBy("measure").agg(
        F.sum("n").alias("n_values"),
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.75)), F.col("n")).alias("q"))
    quart = quart.select("measure", "n_values", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1")).withColumns({
        "lower_fence": F.col("q1") - k * F.col("iqr"),
        "upper_fence": F.col("q3") + k * F.col("iqr"),
    })
    outside = (counts.join(F.broadcast(quart.select("measure", "lower_fence", "upper_fence")), "measure")
                     .where((F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence")))
                     .groupBy("measure").agg(F.sum("n").alias("n_outliers")))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "measure string")
    return (names.join(quart, "measure", "left").join(outside, "measure", "left")
                 .select("measure",
                         F.coalesce(F.col("n_values"), F.lit(0)).cast("bigint").alias("n_values"),
                         "q1", "q3", "iqr", "lower_fence", "upper_fence",
                         F.coalesce(F.col("n_outliers"), F.lit(0)).cast("bigint").alias("n_outliers")))


def missingness_profile(df: DataFrame) -> DataFrame:
    """Per column with any NULL: NULL count and percent of rows, from one pass."""
    cols = df.columns
    agg = df.agg(F.count("*").alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = agg.unpivot(["_n"], cols, "column_name", "n_null")
    return long.where(F.col("n_null") > 0).select(
        "column_name", F.col("n_null").cast("bigint"),
        (F.lit(100.0) * F.col("n_null") / F.col("_n")).alias("null_pct"))


def consistency_summary(df: DataFrame) -> DataFrame:
    """Totals of the two reason-without-cancellation flags (0 on empty input)."""
    return df.agg(
        F.coalesce(F.sum("flag_cust_reason_no_cancel"), F.lit(0)).cast("bigint").alias("cust_reason_no_cancel"),
        F.coalesce(F.sum("flag_driver_reason_no_cancel"), F.lit(0)).cast("bigint").alias("driver_reason_no_cancel"))


def dataset_profile(df: DataFrame) -> DataFrame:
    return df.agg(F.count("*").cast("bigint").alias("n_rows"),
                  F.min("booking_date").alias("first_date"), F.max("booking_date").alias("last_date"))


def filter_domains(df: DataFrame, cols=("vehicle_type", "pickup_zone")) -> DataFrame:
    """Distinct non-NULL values per column, kept exactly as stored."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("domain"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("d")).select("d.*")
    return long.where(F.col("value").isNotNull()).distinct()


SPELLED_COLUMNS = ("status", "vehicle_type", "payment_method", "pickup_zone", "drop_zone")


def source_value_errors(raw: DataFrame) -> DataFrame:
    """Delivered values that cleaning can't read, or that spell a commoner value differently.

    One row per field and value as delivered, with the number of lines that hold it.
    Lines with equal ``row_order`` are copies of one line, and missing values are no
    errors. Values that differ only in case or outer white space are spellings of one value;
    ``suggested`` is the one on most lines, and of several the first in code point order."""
    parsers = {"booking_date": parse_date, "booking_time": parse_time} | dict.fromkeys(NUMERIC_COLUMNS, parse_number)
    once, again = part_repeats(raw, ["row_order"])
    lines = once.unionByName(again.dropDuplicates(["row_order"]))
    unread = [F.struct(F.lit(c).alias("field"), F.when(parse(F.col(c)).isNull(), null_if_token(F.col(c))).alias("value"),
                       F.lit(True).alias("unreadable")) for c, parse in parsers.items()]
    spelled = [F.struct(F.lit(c).alias("field"), null_if_token(F.col(c)).alias("value"), F.lit(False).alias("unreadable"))
               for c in SPELLED_COLUMNS]
    counts = (lines.select(F.inline(F.array(*unread, *spelled))).where("value is not null")
                   .groupBy("field", "value", "unreadable").agg(F.count("*").alias("lines")))
    same = Window.partitionBy("field", "unreadable", F.when(~F.col("unreadable"), F.lower(strip_chars(F.col("value"), WHITESPACE))))
    preferred = F.first("value").over(same.orderBy(F.desc("lines"), "value"))
    found = counts.withColumn("suggested", F.when(~F.col("unreadable"), preferred))
    return found.where("unreadable or value != suggested").select(
        "field", "value", F.when(F.col("unreadable"), "unreadable").otherwise("spelling").alias("problem"), "suggested",
        F.col("lines").cast("bigint").alias("lines"))
