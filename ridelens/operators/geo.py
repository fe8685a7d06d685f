"""Map layers over located bookings: samples and heat points, a hexagonal
demand grid with its geometry and colour scale, origin-destination flows and
hourly zone demand.

Cells are computed per row with column arithmetic (no per-row Python) and
aggregated with partial aggregation, so a busy cell costs one row per map
task in the shuffle. Cell, zone and flow tables are bounded by the service
area and the zone list, not by the number of bookings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.geo import HEX_EDGE_KM, HEX_ORIGIN, hex_axial, hex_cell_id, hex_centre, hex_ring
from ridelens.functions.outcomes import is_cancelled
from ridelens.functions.text import hour_label
from ridelens.operators.metrics import top_k


def located_pickups(df: DataFrame) -> DataFrame:
    return df.where(F.col("pickup_lat").isNotNull() & F.col("pickup_lon").isNotNull())


def sample_n(df: DataFrame, n: int | None, seed: int = 42, key: str = "booking_id",
             tiebreak: str = "row_order") -> DataFrame:
    """Exactly min(n, rows) rows without replacement, chosen by a seeded hash
    of the key; the choice does not depend on partitioning. ``n=None`` keeps all."""
    if n is None:
        return df
    h = F.xxhash64(F.lit(seed), F.col(key))
    return df.orderBy(h, F.col(key).asc_nulls_first(), F.col(tiebreak)).limit(n)


def booking_sample(located: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    rows = sample_n(located_pickups(located), n, seed)
    return rows.select("booking_id", "booking_date", "pickup_zone", "vehicle_type", "status", "fare",
                       "pickup_lat", "pickup_lon")


def pickup_density(located: DataFrame, n: int | None = 15000, seed: int = 42) -> DataFrame:
    """Heat points: sampled located pickups reduced to distinct points with weights."""
    rows = sample_n(located_pickups(located), n, seed)
    return (rows.groupBy(F.col("pickup_lat").alias("lat"), F.col("pickup_lon").alias("lon"))
                .agg(F.count("*").cast("bigint").alias("weight")))


def assign_hex_cells(located: DataFrame, edge_km: float = HEX_EDGE_KM, origin=HEX_ORIGIN) -> DataFrame:
    """Each located booking with the axial cell of the nearest hexagon centre."""
    rows = located_pickups(located)
    q, r = hex_axial(F.col("pickup_lat"), F.col("pickup_lon"), edge_km, origin)
    return (rows.withColumn("hex_q", q).withColumn("hex_r", r)
                .withColumn("cell", hex_cell_id(F.col("hex_q"), F.col("hex_r"))))


def hex_stats(cells: DataFrame) -> DataFrame:
    """Per cell: bookings, cancellation rate and percent, mean fare."""
    c = is_cancelled(F.col("status")).cast("double")
    agg = cells.groupBy("cell").agg(F.count("*").cast("bigint").alias("bookings"),
                                    F.avg(c).alias("cancel_rate"), F.avg("fare").alias("avg_fare"))
    return agg.select("cell", "bookings", "cancel_rate", (F.col("cancel_rate") * 100).alias("cancel_pct"),
                      "avg_fare")


def dense_cells(stats: DataFrame, min_bookings: int = 5) -> DataFrame:
    return stats.where(F.col("bookings") >= min_bookings).select("cell", "bookings", "cancel_pct", "avg_fare")


def dense_cell_counts(stats: DataFrame, min_bookings: int = 5) -> DataFrame:
    """Numbers of kept and dropped cells for a density threshold."""
    return stats.agg(F.count_if(F.col("bookings") >= min_bookings).cast("bigint").alias("kept"),
                     F.count_if(F.col("bookings") < min_bookings).cast("bigint").alias("dropped"))


def hex_color_scale(dense: DataFrame, lo: float = 0.05, hi: float = 0.95,
                    measures=("bookings", "cancel_pct")) -> DataFrame:
    """Per measure and cell: the value clamped to its p5..p95 over all dense
    cells and scaled to 0..1 (0 when the bounds are equal, NULL for NULL)."""
    long = dense.select("cell", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures
    ])).alias("m")).select("m.measure", "cell", "m.value")
    bounds = long.groupBy("measure").agg(
        F.percentile("value", F.array(F.lit(lo), F.lit(hi))).alias("b"))
    bounds = bounds.select("measure", F.col("b")[0].alias("_lo"), F.col("b")[1].alias("_hi"))
    j = long.join(F.broadcast(bounds), "measure")
    clamped = F.when(F.col("value") < F.col("_lo"), F.col("_lo")) \
               .when(F.col("value") > F.col("_hi"), F.col("_hi")).otherwise(F.col("value"))
    scaled = (F.when(F.col("value").isNull(), F.lit(None).cast("double"))
               .when(F.col("_hi") == F.col("_lo"), F.lit(0.0))
               .otherwise((clamped - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))))
    return j.select("measure", "cell", "value", scaled.alias("scaled"))


def _parse_cell(cells: DataFrame) -> DataFrame:
    parts = F.split(F.col("cell"), ":")
    return cells.withColumn("_q", parts[0].cast("bigint")).withColumn("_r", parts[1].cast("bigint"))


def hex_geometry(cells: DataFrame, edge_km: float = HEX_EDGE_KM, origin=HEX_ORIGIN) -> DataFrame:
    """Centre and closed [lon, lat] ring of each cell."""
    p = _parse_cell(cells.select("cell").distinct())
    lat, lon = hex_centre(F.col("_q"), F.col("_r"), edge_km, origin)
    return p.select("cell", lat.alias("centre_lat"), lon.alias("centre_lon"),
                    hex_ring(F.col("_q"), F.col("_r"), edge_km, origin).alias("ring"))


def hex_features(dense: DataFrame, geometry: DataFrame, scale: DataFrame) -> DataFrame:
    """One GeoJSON Feature (JSON text) per measure and dense cell."""
    j = (scale.select("measure", "cell", "scaled")
              .join(dense, "cell").join(geometry.select("cell", "ring"), "cell"))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Polygon").alias("type"), F.array(F.col("ring")).alias("coordinates")).alias("geometry"),
        F.struct(F.col("bookings").cast("bigint").alias("bookings"),
                 F.bround("cancel_pct", 1).alias("cancel_pct"),
                 F.bround("avg_fare", 0).alias("avg_fare"),
                 F.col("scaled").alias("fill")).alias("properties"))
    return j.select("measure", "cell", F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))


def feature_collections(features: DataFrame) -> DataFrame:
    """One GeoJSON FeatureCollection text per measure (one map each).

    A map holds one feature per dense cell, so its size is bounded by the
    service area, not by the number of bookings."""
    return (features.groupBy("measure")
                    .agg(F.concat(F.lit('{"type":"FeatureCollection","features":['),
                                  F.concat_ws(",", F.sort_array(F.collect_list("feature"))),
                                  F.lit("]}")).alias("value")))


def top_hex_cells(stats: DataFrame, geometry: DataFrame, k: int = 10) -> DataFrame:
    j = stats.join(geometry.select("cell", "centre_lat", "centre_lon"), "cell")
    ranked = top_k(j, k, [F.col("bookings").desc(), F.col("cell").asc()])
    return ranked.select(F.col("rank").cast("int"), "cell", "bookings", "cancel_pct", "avg_fare",
                         "centre_lat", "centre_lon")


def od_flows(located: DataFrame, k: int = 15) -> DataFrame:
    """The k most frequent directed zone pairs with both ends located."""
    coords = ["pickup_lat", "pickup_lon", "drop_lat", "drop_lon"]
    rows = located.where(F.col("pickup_lat").isNotNull() & F.col("pickup_lon").isNotNull()
                         & F.col("drop_lat").isNotNull() & F.col("drop_lon").isNotNull())
    pairs = rows.groupBy("pickup_zone", "drop_zone", *coords).agg(F.count("*").cast("bigint").alias("trips"))
    ranked = top_k(pairs, k, [F.col("trips").desc(), F.col("pickup_zone").asc_nulls_first(),
                              F.col("drop_zone").asc_nulls_first()])
    return ranked.select(F.col("rank").cast("int"), "pickup_zone", "drop_zone", *coords, "trips")


def od_flow_weights(flows: DataFrame) -> DataFrame:
    """Line weight max(1, floor(12·s)) and opacity 0.4 + 0.5·s, s = trips / largest trips."""
    top = flows.agg(F.max("trips").alias("_max"))
    share = F.col("trips") / F.col("_max")
    return flows.crossJoin(top).select(
        "rank", "pickup_zone", "drop_zone", "trips",
        F.greatest(F.lit(1), F.floor(share * 12).cast("int")).alias("weight"),
        (F.lit(0.4) + F.lit(0.5) * share).alias("opacity"))


def hourly_zone_demand(located: DataFrame) -> DataFrame:
    rows = located_pickups(located).where(F.col("hour_of_day").isNotNull())
    return (rows.groupBy(hour_label(F.col("hour_of_day")).alias("hour_label"), "pickup_zone",
                         "pickup_lat", "pickup_lon")
                .agg(F.count("*").cast("bigint").alias("rides")))


def zone_demand(hourly: DataFrame) -> DataFrame:
    return (hourly.groupBy("pickup_zone", "pickup_lat", "pickup_lon")
                  .agg(F.sum("rides").cast("bigint").alias("rides")))


def top_zone_bookings(clean: DataFrame, k: int | None = 5) -> DataFrame:
    """Bookings of the k busiest pickup zones with their zone rank (``k=None`` keeps all zones)."""
    counts = (clean.where(F.col("pickup_zone").isNotNull()).groupBy("pickup_zone")
                   .agg(F.count("*").alias("_n")))
    order = [F.col("_n").desc(), F.col("pickup_zone").asc()]
    if k is None:
        zones = counts.withColumn("zone_rank", F.row_number().over(Window.orderBy(*order)))
    else:
        zones = top_k(counts, k, order, "zone_rank")
    zones = zones.select("pickup_zone", F.col("zone_rank").cast("int"))
    return clean.join(zones, "pickup_zone").select("booking_id", "pickup_zone", "booking_date",
                                                                "zone_rank")
