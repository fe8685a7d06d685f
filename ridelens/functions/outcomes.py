"""Booking outcome flags. NULL inputs count as false everywhere."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_completed(status: Column) -> Column:
    return F.coalesce(status == F.lit("Completed"), F.lit(False))


def is_cancelled(status: Column) -> Column:
    """Status mentions 'cancel' in any letter case."""
    return F.coalesce(F.lower(status).contains("cancel"), F.lit(False))


def positive(count: Column) -> Column:
    """A cancellation count above 0; NULL is false."""
    return F.coalesce(count > 0, F.lit(False))


def reason_without_flag(reason: Column, count: Column) -> Column:
    """1 when a real reason is given but the matching cancel count is NULL or 0."""
    has_reason = reason.isNotNull() & (F.lower(reason) != F.lit("null"))
    no_count = count.isNull() | (count == 0)
    return F.when(has_reason & no_count, 1).otherwise(0)
