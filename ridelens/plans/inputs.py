"""The inputs every job starts from, loaded from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators.cleaning import clean_bookings
from ridelens.operators.gazetteer import attach_coords, current_gazetteer
from ridelens.sources.tables import (BOOKINGS_TABLE, CANDIDATES_TABLE, GAZETTEER_TABLE, PARTNER_TABLE,
                                     read_candidates, read_gazetteer_lines, read_raw_bookings,
                                     table_path)


def raw_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw_bookings(spark, table_path(base_dir, BOOKINGS_TABLE))


def partner_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines of partner dispatchers, in the same form."""
    return read_raw_bookings(spark, table_path(base_dir, PARTNER_TABLE))


def clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean bookings derived from the raw export."""
    return clean_bookings(raw_bookings(spark, base_dir))


def gazetteer_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_gazetteer_lines(spark, table_path(base_dir, GAZETTEER_TABLE))


def gazetteer(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current coordinate cache: one entry per place name."""
    return current_gazetteer(gazetteer_lines(spark, base_dir))


def candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_candidates(spark, table_path(base_dir, CANDIDATES_TABLE))


def located(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean bookings with pickup and drop coordinates from the current cache."""
    return attach_coords(clean(spark, base_dir), gazetteer(spark, base_dir))
