"""Text cleaning expressions for the raw booking export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact text values that mean "missing" in the export (the default missing
# markers of common CSV readers, compared case-sensitively).
NULL_TOKENS = (
    "", "null", "NULL", "None", "NA", "N/A", "n/a", "<NA>", "NaN", "nan",
    "-NaN", "-nan", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND",
    "1.#QNAN", "-1.#QNAN",
)

# Characters removed by whitespace stripping: space, tab, newline, vertical
# tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\f\r"


def null_if_token(c: Column) -> Column:
    """NULL when the text is one of the missing-value tokens."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def strip_chars(c: Column, chars: str) -> Column:
    """Remove any run of the given characters from both ends."""
    return F.btrim(c, F.lit(chars))


def clean_id(c: Column) -> Column:
    """Booking or customer ID: missing tokens become NULL, then double quotes,
    single quotes and whitespace are stripped from both ends, in that order.
    A quote behind surrounding whitespace therefore stays."""
    value = null_if_token(c)
    value = strip_chars(value, '"')
    value = strip_chars(value, "'")
    return strip_chars(value, WHITESPACE)


def is_valid_category(c: Column) -> Column:
    """True for a present value that is not the text 'null' in any case."""
    return F.coalesce(F.lower(c) != F.lit("null"), F.lit(False))


def hour_label(hour: Column, suffix: str = "") -> Column:
    """Two-digit hour, optionally followed by a suffix such as ':00'."""
    label = F.lpad(hour.cast("string"), 2, "0")
    return F.concat(label, F.lit(suffix)) if suffix else label
