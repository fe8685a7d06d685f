"""From the raw export to one typed row per booking.

The whole cleaning is one lazy plan. Only lines whose cleaned booking ID occurs
again are shuffled, see ``operators/repeats.py``. Keeping the first of them is a
``row_number() == 1`` filter, which Spark executes with a partial per-key limit
before the shuffle, so a hot key (for instance the group of lines without an ID)
is reduced to one line per map task before it moves. Parsing and features are
computed after the deduplication, on surviving rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions import calendar as cal
from ridelens.functions.outcomes import reason_without_flag
from ridelens.functions.parsing import parse_date, parse_number, parse_time
from ridelens.functions.text import clean_id, null_if_token
from ridelens.operators.repeats import keep_first, part_repeats
from ridelens.sources.tables import RAW_TEXT_COLUMNS, require_columns

NUMERIC_COLUMNS = (
    "vtat", "ctat", "customer_cancelled", "driver_cancelled", "incomplete",
    "fare", "distance_km", "driver_rating", "customer_rating",
)
TEXT_COLUMNS = (
    "status", "vehicle_type", "pickup_zone", "drop_zone", "customer_reason",
    "driver_reason", "incomplete_reason", "payment_method",
)

CLEAN_COLUMNS = (
    "row_order", "booking_id", "customer_id", "booking_date", "booking_time",
    "status", "vehicle_type", "pickup_zone", "drop_zone", "vtat", "ctat",
    "customer_cancelled", "customer_reason", "driver_cancelled", "driver_reason",
    "incomplete", "incomplete_reason", "fare", "distance_km", "driver_rating",
    "customer_rating", "payment_method", "hour_of_day", "day_of_week",
    "is_weekend", "month", "week_of_year", "peak_flag", "distance_bucket",
    "fare_per_km", "flag_cust_reason_no_cancel", "flag_driver_reason_no_cancel",
)
# Those that :func:`add_features` derives from the others.
FEATURE_COLUMNS = CLEAN_COLUMNS[CLEAN_COLUMNS.index("hour_of_day"):]


def with_clean_ids(raw: DataFrame) -> DataFrame:
    """Replace ``booking_id`` and ``customer_id`` by their cleaned values."""
    return (raw.withColumn("booking_id", clean_id(F.col("booking_id")))
               .withColumn("customer_id", clean_id(F.col("customer_id"))))


def parse_fields(df: DataFrame) -> DataFrame:
    """Typed fields: dates, times and numbers parsed strictly, text nulled."""
    cols = {
        "booking_date": parse_date(F.col("booking_date")),
        "booking_time": parse_time(F.col("booking_time")),
    }
    for name in NUMERIC_COLUMNS:
        cols[name] = parse_number(F.col(name))
    for name in TEXT_COLUMNS:
        cols[name] = null_if_token(F.col(name))
    return df.withColumns(cols)


def add_features(df: DataFrame) -> DataFrame:
    """Calendar, peak, distance-band, fare-per-km and consistency features."""
    hour = cal.hour_of_day(F.col("booking_time"))
    d = F.col("booking_date")
    return df.withColumns({
        "hour_of_day": hour,
        "day_of_week": cal.day_name(d),
        "is_weekend": cal.is_weekend(d),
        "month": F.month(d),
        "week_of_year": F.weekofyear(d),
        "peak_flag": cal.peak_flag(hour),
        "distance_bucket": cal.distance_bucket(F.col("distance_km")),
        "fare_per_km": cal.fare_per_km(F.col("fare"), F.col("distance_km")),
        "flag_cust_reason_no_cancel": reason_without_flag(F.col("customer_reason"), F.col("customer_cancelled")),
        "flag_driver_reason_no_cancel": reason_without_flag(F.col("driver_reason"), F.col("driver_cancelled")),
    })


def clean_lines(raw: DataFrame) -> DataFrame:
    """Every raw line cleaned and typed, without deduplication."""
    require_columns(raw, ("row_order",) + RAW_TEXT_COLUMNS, "booking export")
    return add_features(parse_fields(with_clean_ids(raw))).select(*CLEAN_COLUMNS)


def clean_bookings(raw: DataFrame) -> DataFrame:
    """One typed row per cleaned booking ID: the line with the smallest row_order."""
    require_columns(raw, ("row_order",) + RAW_TEXT_COLUMNS, "booking export")
    first = keep_first(with_clean_ids(raw).select("row_order", *RAW_TEXT_COLUMNS),
                       "booking_id", "row_order")
    return add_features(parse_fields(first)).select(*CLEAN_COLUMNS)


def duplicate_report(raw: DataFrame) -> DataFrame:
    """Lines before and after keeping one per cleaned booking ID (NULL IDs count once)."""
    ids = raw.select(clean_id(F.col("booking_id")).alias("booking_id"))
    per_id = ids.groupBy("booking_id").agg(F.count("*").alias("n"))
    return per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.count("*").cast("bigint").alias("rows_after"),
    ).withColumn("rows_dropped", F.col("rows_before") - F.col("rows_after"))


def dropped_corrections(raw: DataFrame) -> DataFrame:
    """What later lines of a booking changed: one row per later line and field.

    Lines are compared with the booking's kept line after cleaning, so a value
    that is only written differently is no change; both texts are returned as
    delivered. Lines without a booking ID are left out, and lines with equal
    ``row_order`` are copies of one line."""
    fields = [c for c in RAW_TEXT_COLUMNS if c != "booking_id"]
    delivered = F.struct(*[F.col(c) for c in fields])
    lines = (raw.select("row_order", *RAW_TEXT_COLUMNS).withColumn("_id", clean_id(F.col("booking_id")))
                .where(F.col("_id").isNotNull()))
    # Few bookings have more than one line: only those are compared.
    _, again = part_repeats(lines, ["_id"])
    typed = parse_fields(with_clean_ids(again.dropDuplicates(["row_order"]).withColumn("delivered", delivered)))
    cleaned = F.struct(*[F.col(c) for c in fields]).alias("cleaned")
    line = typed.select(F.col("_id").alias("booking_id"), "row_order", "delivered", cleaned)
    several = line.groupBy("booking_id").agg(F.min("row_order").alias("kept_order"), F.count("*").alias("n")).where("n > 1")
    lines = line.join(several.drop("n"), "booking_id")
    kept = lines.where("row_order = kept_order").select("booking_id", F.col("delivered").alias("kept_text"),
                                                        F.col("cleaned").alias("kept"))
    later = lines.where("row_order > kept_order").join(kept, "booking_id")
    changes = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"kept_text.{c}").alias("kept_value"),
                                 F.col(f"delivered.{c}").alias("later_value"),
                                 (~F.col(f"kept.{c}").eqNullSafe(F.col(f"cleaned.{c}"))).alias("differs")) for c in fields])
    return later.select("row_order", "booking_id", F.inline(changes)).where("differs").select(
        "row_order", "field", "booking_id", "kept_value", "later_value")
