"""Coordinate cache: place-name work lists, resolution from geocoder
candidates, cache extension and attaching coordinates to bookings.

The cache holds one entry per place name and is small next to the bookings,
so Spark broadcasts it by its measured size; the bookings are never shuffled to
attach coordinates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.geo import deviation_pct, haversine_km

# Service area used to prefer a geocoder match: latitude and longitude
# bounds in degrees, inclusive.
SERVICE_BOX = ((27.7, 29.0), (76.5, 77.8))

COORD_COLUMNS = ("pickup_lat", "pickup_lon", "drop_lat", "drop_lon", "haversine_km",
                 "dist_deviation_pct")


def current_gazetteer(lines: DataFrame) -> DataFrame:
    """One entry per exact place name: the line with the largest ``cached_seq``."""
    latest = lines.groupBy("location").agg(
        F.max_by(F.struct("lat", "lon"), "cached_seq").alias("c"))
    return latest.select(
        "location", F.col("c.lat").alias("lat"), F.col("c.lon").alias("lon"),
        (F.col("c.lat").isNotNull() & F.col("c.lon").isNotNull()).alias("resolved"))


def distinct_locations(bookings: DataFrame) -> DataFrame:
    """Distinct non-NULL pickup or drop names, in one scan of the bookings."""
    names = bookings.select(F.explode(F.array("pickup_zone", "drop_zone")).alias("location"))
    return names.where(F.col("location").isNotNull()).distinct()


def uncached_locations(bookings: DataFrame, cache: DataFrame) -> DataFrame:
    """Names used by bookings that the cache never looked up (a cached failure counts)."""
    return distinct_locations(bookings).join(
        cache.select("location"), "location", "left_anti")


def in_box(lat, lon, box=SERVICE_BOX):
    (lat_lo, lat_hi), (lon_lo, lon_hi) = box
    return lat.between(lat_lo, lat_hi) & lon.between(lon_lo, lon_hi)


def resolve_locations(names: DataFrame, candidates: DataFrame, box=SERVICE_BOX) -> DataFrame:
    """Coordinates per name: the best-ranked candidate inside the box ('in_box'),
    else the best-ranked candidate anywhere ('fallback'), else none ('none')."""
    cand = candidates.withColumn("_inside", in_box(F.col("lat"), F.col("lon"), box))
    joined = names.select("location").join(cand, "location", "left")
    w = Window.partitionBy("location").orderBy(F.col("_inside").desc_nulls_last(),
                                               F.col("rank").asc_nulls_last())
    best = joined.withColumn("_n", F.row_number().over(w)).where("_n = 1")
    tier = (F.when(F.col("_inside"), "in_box")
             .when(F.col("rank").isNotNull(), "fallback").otherwise("none"))
    return best.select("location", "lat", "lon", F.col("rank").cast("int").alias("rank"),
                       tier.alias("match_tier"))


def extend_gazetteer(cache: DataFrame, resolved: DataFrame) -> DataFrame:
    """The cache plus newly resolved names (failures included); existing entries stay."""
    old = cache.select("location", "lat", "lon", F.lit(False).alias("is_new"))
    new = (resolved.join(cache.select("location"), "location", "left_anti")
                   .select("location", "lat", "lon", F.lit(True).alias("is_new")))
    return old.unionByName(new)


def attach_coords(bookings: DataFrame, cache: DataFrame) -> DataFrame:
    """Pickup and drop coordinates by exact name, plus straight-line distance
    and its deviation from the reported distance. Earlier coordinate columns
    are dropped first, so the operator can be rerun on its own output; the
    row count never changes."""
    base = bookings.drop(*[c for c in COORD_COLUMNS if c in bookings.columns])
    coords = cache.select("location", "lat", "lon")
    pick = coords.select(F.col("location").alias("_pz"), F.col("lat").alias("pickup_lat"),
                         F.col("lon").alias("pickup_lon"))
    drop = coords.select(F.col("location").alias("_dz"), F.col("lat").alias("drop_lat"),
                         F.col("lon").alias("drop_lon"))
    out = (base.join(pick, base["pickup_zone"] == pick["_pz"], "left")
               .join(drop, base["drop_zone"] == drop["_dz"], "left")
               .drop("_pz", "_dz"))
    hav = haversine_km(F.col("pickup_lat"), F.col("pickup_lon"), F.col("drop_lat"), F.col("drop_lon"))
    return (out.withColumn("haversine_km", hav)
               .withColumn("dist_deviation_pct", deviation_pct(F.col("haversine_km"), F.col("distance_km"))))


def geocode_coverage(bookings: DataFrame, cache: DataFrame) -> DataFrame:
    """Cache entries and resolved entries; bookings whose pickup has coordinates."""
    names = cache.agg(F.count("*").alias("n_names"),
                      F.count_if(F.col("resolved")).alias("n_resolved"))
    resolved = cache.where("resolved").select(F.col("location").alias("_loc"))
    flagged = bookings.select("pickup_zone").join(
        resolved, F.col("pickup_zone") == F.col("_loc"), "left")
    located = flagged.agg(F.count("*").alias("n_bookings"),
                          F.count("_loc").alias("n_located"))
    return names.crossJoin(located).select(
        F.col("n_names").cast("bigint"), F.col("n_resolved").cast("bigint"),
        F.col("n_bookings").cast("bigint"), F.col("n_located").cast("bigint"),
        F.coalesce(F.try_divide(F.col("n_located"), F.col("n_bookings")), F.lit(0.0)).alias("located_rate"))


def distance_drift_summary(located: DataFrame, pct: float = 20.0) -> DataFrame:
    """Rows whose straight-line distance deviates from the reported one by more than ``pct``."""
    dev = F.col("dist_deviation_pct")
    agg = located.agg(F.count("*").alias("n_rows"), F.count(dev).alias("n_measured"),
                      F.count_if(dev > pct).alias("n_drift"))
    return agg.select(
        F.col("n_rows").cast("bigint"), F.col("n_measured").cast("bigint"), F.col("n_drift").cast("bigint"),
        F.coalesce(F.try_divide(F.col("n_drift"), F.col("n_rows")), F.lit(0.0)).alias("drift_share_all"),
        F.coalesce(F.try_divide(F.col("n_drift"), F.col("n_measured")), F.lit(0.0)).alias("drift_share_measured"))


def zone_pair_drift(located: DataFrame) -> DataFrame:
    """Median deviation between straight-line and reported distance per directed zone pair.

    A pair whose trips nearly all deviate points to wrong coordinates of a zone,
    not to single bad rows."""
    rows = located.where(F.col("dist_deviation_pct").isNotNull())
    return rows.groupBy("pickup_zone", "drop_zone").agg(
        F.count("*").alias("n_measured"), F.min("haversine_km").alias("haversine_km"),
        F.median("dist_deviation_pct").alias("median_deviation_pct"))
