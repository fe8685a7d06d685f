"""Strict parsers for dates, times and numbers; anything else gives NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelens.functions.text import null_if_token

DATE_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}\z"
TIME_PATTERN = r"^(\d{1,2}):(\d{1,2}):(\d{1,2})\z"
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"


def parse_date(c: Column) -> Column:
    """Year-month-day with optional zero padding; impossible dates are NULL."""
    value = null_if_token(c)
    return F.when(value.rlike(DATE_PATTERN), F.try_to_date(value, "yyyy-M-d"))


def parse_time(c: Column) -> Column:
    """A valid 24-hour ``H:m:s`` time rendered as ``HH:mm:ss``, else NULL."""
    value = null_if_token(c)
    h = F.regexp_extract(value, TIME_PATTERN, 1)
    m = F.regexp_extract(value, TIME_PATTERN, 2)
    s = F.regexp_extract(value, TIME_PATTERN, 3)
    ok = value.rlike(TIME_PATTERN) & (h.cast("int") <= 23) & (m.cast("int") <= 59) & (s.cast("int") <= 59)
    return F.when(ok, F.concat_ws(":", F.lpad(h, 2, "0"), F.lpad(m, 2, "0"), F.lpad(s, 2, "0")))


def parse_number(c: Column) -> Column:
    """Plain decimal text as a double; junk such as '12,5', '1d' or 'x' is NULL."""
    value = null_if_token(c)
    return F.when(value.rlike(NUMBER_PATTERN), value.cast("double"))
