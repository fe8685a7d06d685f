"""Zone names that may mean one place."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold_name(name: str) -> str:
    """Letters, numbers and marks of a name without case and accents.

    Vowel signs of Indian scripts are marks, too, and stay."""
    parts = unicodedata.normalize("NFD", name.casefold())
    return "".join(c for c in parts if unicodedata.category(c)[0] in "LNM" and not "̀" <= c <= "ͯ")


def zone_rename_candidates(clean: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """(zone_a, zone_b, same_point, same_name): pairs of names with equal coordinates or equal folded names.

    ``gazetteer`` has one entry per ``location``. Names without both coordinates share no point."""
    names = clean.select(F.explode(F.array("pickup_zone", "drop_zone")).alias("zone")).where("zone is not null").distinct()
    folded = F.arrow_udf(lambda zones: pa.array(map(fold_name, zones.to_pylist()), pa.string()), "string")
    known = names.join(gazetteer.select(F.col("location").alias("zone"), "lat", "lon"), "zone", "left").withColumn(
        "folded", folded("zone"))

    def pairs(of: DataFrame, on: list[str], point: bool) -> DataFrame:
        other = of.select(F.col("zone").alias("zone_b"), *on)
        return of.select(F.col("zone").alias("zone_a"), *on).join(other, on).where("zone_a < zone_b").select(
            "zone_a", "zone_b", F.lit(point).alias("same_point"), F.lit(not point).alias("same_name"))

    same_point = pairs(known.where("lat is not null and lon is not null"), ["lat", "lon"], True)
    same_name = pairs(known.where("folded != ''"), ["folded"], False)
    return same_point.unionByName(same_name).groupBy("zone_a", "zone_b").agg(
        F.bool_or("same_point").alias("same_point"), F.bool_or("same_name").alias("same_name"))
