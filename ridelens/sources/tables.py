"""Scans and sinks.

The raw export, the coordinate cache and the geocoder candidates are read
with declared column lists so a missing column fails early, by name.
Results are written with ``mode("overwrite")`` to the path the caller names.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.session import scratch_path

# The 21 delivered text fields of a booking line, in our naming.
RAW_TEXT_COLUMNS = (
    "booking_date", "booking_time", "booking_id", "status", "customer_id",
    "vehicle_type", "pickup_zone", "drop_zone", "vtat", "ctat",
    "customer_cancelled", "customer_reason", "driver_cancelled", "driver_reason",
    "incomplete", "incomplete_reason", "fare", "distance_km", "driver_rating",
    "customer_rating", "payment_method",
)
RAW_COLUMNS = ("row_order", "ingest_ts") + RAW_TEXT_COLUMNS

GAZETTEER_COLUMNS = ("location", "lat", "lon", "cached_seq")
CANDIDATE_COLUMNS = ("location", "lat", "lon", "rank")

BOOKINGS_TABLE = "ride_bookings"
PARTNER_TABLE = "partner_bookings"
GAZETTEER_TABLE = "zone_gazetteer"
CANDIDATES_TABLE = "geocode_candidates"


def table_path(base_dir: str, name: str) -> str:
    """Location of a Parquet table inside a data folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def require_columns(df: DataFrame, columns, what: str) -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks column(s): {', '.join(missing)}")
    return df


def read_raw_bookings(spark: SparkSession, path: str) -> DataFrame:
    """The raw export as delivered: ``row_order``, ``ingest_ts`` and 21 text fields."""
    df = spark.read.parquet(path)
    return require_columns(df, RAW_COLUMNS, "booking export").select(*RAW_COLUMNS)


# Headings of the delivered export, in the order of RAW_TEXT_COLUMNS.
EXPORT_HEADINGS = (
    "Date", "Time", "Booking ID", "Booking Status", "Customer ID", "Vehicle Type", "Pickup Location", "Drop Location",
    "Avg VTAT", "Avg CTAT", "Cancelled Rides by Customer", "Reason for cancelling by Customer",
    "Cancelled Rides by Driver", "Driver Cancellation Reason", "Incomplete Rides", "Incomplete Rides Reason",
    "Booking Value", "Ride Distance", "Driver Ratings", "Customer Rating", "Payment Method",
)


def read_booking_export(spark: SparkSession, path: str) -> DataFrame:
    """The delivered CSV as raw booking lines: ``row_order`` and 21 text fields.

    Columns are found by their heading. Text is neither trimmed nor parsed, and
    an empty field is NULL. ``row_order`` is the position of a record, from 1;
    an export in several files is read in the order of their names. Quoted line
    breaks keep a file in one task, so a large export should come in many files."""
    df = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
          .option("inferSchema", False).csv(path))
    require_columns(df, EXPORT_HEADINGS, "booking export")
    fields = [F.when(F.col(f"`{h}`") != "", F.col(f"`{h}`")).alias(c) for h, c in zip(EXPORT_HEADINGS, RAW_TEXT_COLUMNS)]
    stored = scratch_path(spark, "booking-export")
    df.select(F.monotonically_increasing_id().alias("_id"), F.col("_metadata.file_name").alias("_file"), *fields).write.parquet(stored)
    lines = spark.read.parquet(stored)
    files = lines.groupBy("_file").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = files.select("_file", (before - F.col("_first") + 1).alias("_shift"))  # a row per file
    return lines.join(F.broadcast(places), "_file").select((F.col("_id") + F.col("_shift")).alias("row_order"), *RAW_TEXT_COLUMNS)


def import_booking_export(spark: SparkSession, export: str, path: str) -> DataFrame:
    """Write the delivered CSV as the raw booking table that cleaning reads, and return it."""
    write_table(read_booking_export(spark, export), path)
    return spark.read.parquet(path)


def read_gazetteer_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the coordinate cache, superseded lines included."""
    df = spark.read.parquet(path)
    return require_columns(df, GAZETTEER_COLUMNS, "coordinate cache").select(*GAZETTEER_COLUMNS)


def read_candidates(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return require_columns(df, CANDIDATE_COLUMNS, "geocoder candidates").select(*CANDIDATE_COLUMNS)


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: tuple[str, ...] | list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df``. CSV output has a header and escaped quotes."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True).option("escape", '"')
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read a table written by :func:`write_table`, optionally with a declared schema."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_version(df: DataFrame, path: str, partition_by: tuple[str, ...] | list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``path``; returns the version's own folder.

    Nothing is overwritten, so a table may be rewritten from its own rows, and a
    stop leaves the version before it in place."""
    versions = table_versions(df.sparkSession, path)
    number = int(versions[-1].rsplit("-", 1)[1]) + 1 if versions else 1
    own = f"{path}/version-{number:06d}"
    write_table(df, own, partition_by=partition_by)
    return own


# A task with bookings of up to this many folders writes them side by side instead of sorting them first.
OPEN_FOLDERS = 32


def write_clean_bookings(clean: DataFrame, path: str, in_folders: bool = False,
                         complete: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Write clean bookings as the next version of the table at ``path``, in a folder per year and month; returns it.

    Each folder gets few files of a good size, however many tasks the bookings come from.
    ``in_folders`` says that they are read from an earlier version and were not shuffled
    since: a task then has bookings of few folders, and they need not move again.
    ``complete`` adds columns that follow from the others, which then need not move either."""
    dated = clean.withColumns({"year": F.year("booking_date"), "month": F.month("booking_date")})
    if not in_folders:
        dated = dated.hint("rebalance", "year", "month")
    if complete:
        dated = complete(dated)
    conf, writers = clean.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(writers)
    conf.set(writers, OPEN_FOLDERS)
    try:
        write_version(dated, path, partition_by=("year", "month"))
    finally:
        conf.set(writers, before)
    return read_clean_bookings(clean.sparkSession, path)


def read_clean_bookings(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version written by :func:`write_clean_bookings`, or None."""
    found = read_newest(spark, path)
    return None if found is None else found.drop("year")


def table_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of all completely written versions, the newest last."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(folder):
        return []
    found = [f"{path}/{s.getPath().getName()}" for s in store.listStatus(folder)]
    return sorted(v for v in found if store.exists(jvm.org.apache.hadoop.fs.Path(v + "/_SUCCESS")))


def read_newest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version of a table written by :func:`write_version`, or None."""
    versions = table_versions(spark, path)
    return spark.read.parquet(versions[-1]) if versions else None
