"""Rows whose keys occur again, told from the rest without moving whole rows.

Few bookings are delivered more than once. To find those, only hashes of the keys
are shuffled. Rows with keys of their own stay in the task that reads them, and
only the others are grouped or sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Repeated keys are marked in this many bits, 64 to a row of a small table, however many there are.
MARK_BITS = 1 << 26


def part_repeats(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose keys occur in no other row, and the rest.

    NULL equals NULL. A few rows of the second part may have keys of their own,
    too, because several keys share a mark; rows of equal keys are never parted."""
    place = F.col("_hash").bitwiseAND(F.lit(MARK_BITS - 1))
    word, bit = F.shiftright(place, 6), place.bitwiseAND(F.lit(63)).cast("int")
    repeated = rows.select(F.xxhash64(*keys).alias("_hash")).groupBy("_hash").agg(F.count("*").alias("_n")).where("_n > 1")
    marks = repeated.groupBy(word.alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_marks"))
    hashed = rows.withColumn("_hash", F.xxhash64(*keys)).withColumn("_word", word)
    marked = hashed.join(F.broadcast(marks), "_word", "left")  # a bounded table
    again = F.coalesce(F.getbit("_marks", bit), F.lit(0)) == 1
    return marked.where(~again).select(*rows.columns), marked.where(again).select(*rows.columns)


def keep_first(df: DataFrame, keys: str | list[str], order: str | list[str]) -> DataFrame:
    """One row per key (NULL keys form one group): the row first in ``order``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, str) else list(order)
    once, several = part_repeats(df, keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    first = several.withColumn("_first", F.row_number().over(w)).where("_first = 1").drop("_first")
    return once.unionByName(first)
