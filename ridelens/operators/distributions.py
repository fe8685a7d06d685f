"""Histograms, box-plot statistics, quantiles and rating density grids.

Bins are equal-width over each group's own [min, max] (widened by 0.5 on
each side when min = max). A value goes to bin i when bin_lo(i) <= v <
bin_hi(i), with the edges exactly as reported (lo + i·width), and the last
bin is closed on the right. Group extents and per-bin counts are plain
aggregates; the bin grid per group is generated with ``sequence`` and
joined to the counts, so empty bins appear with count 0.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def _edges(lo, hi, bins):
    """Widened range and bin width columns."""
    same = lo == hi
    lo2 = F.when(same, lo - 0.5).otherwise(lo)
    hi2 = F.when(same, hi + 0.5).otherwise(hi)
    return lo2, hi2, (hi2 - lo2) / F.lit(float(bins))


def bin_index(v, lo, width, bins: int):
    """Bin of ``v`` against the reported edges lo + i·width; the last bin is closed."""
    guess = F.floor((v - lo) / width)
    guess = F.when(guess < 0, 0).when(guess > bins - 1, bins - 1).otherwise(guess)
    down = F.when((guess > 0) & (v < lo + guess * width), guess - 1).otherwise(guess)
    up = F.when((down < bins - 1) & (v >= lo + (down + 1) * width), down + 1).otherwise(down)
    return up.cast("int")


def histogram(values: DataFrame, group_cols, bins_col: str | int, value_col: str = "value") -> DataFrame:
    """Density histogram per group.

    ``values`` has the group columns and a non-NULL ``value``; ``bins_col``
    is a fixed bin count or the name of a per-group bin-count column.
    Output: group columns, bin, bin_lo, bin_hi, count, density."""
    group_cols = list(group_cols)
    nb = F.lit(bins_col) if isinstance(bins_col, int) else F.col(bins_col)
    extra = [] if isinstance(bins_col, int) else [bins_col]
    ext = values.groupBy(*group_cols, *extra).agg(F.min(value_col).alias("_min"), F.max(value_col).alias("_max"),
                                                  F.count("*").alias("_n"))
    same = F.col("_min") == F.col("_max")
    ext = ext.withColumns({
        "_lo": F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")),
        "_hi": F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max")),
        "_nb": nb.cast("int"),
    }).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.col("_nb").cast("double"))
    ext = ext
    v = F.col(value_col)
    guess = F.floor((v - F.col("_lo")) / F.col("_w"))
    last = F.col("_nb") - 1
    guess = F.when(guess < 0, 0).when(guess > last, last).otherwise(guess)
    down = F.when((guess > 0) & (v < F.col("_lo") + guess * F.col("_w")), guess - 1).otherwise(guess)
    up = F.when((down < last) & (v >= F.col("_lo") + (down + 1) * F.col("_w")), down + 1).otherwise(down)
    counts = (values.join(ext, group_cols + extra).withColumn("bin", up.cast("int"))
                    .groupBy(*group_cols, "bin").agg(F.count("*").alias("count")))
    grid = ext.select(*group_cols, "_lo", "_hi", "_w", "_n", "_nb",
                      F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("bin"))
    out = grid.join(counts, group_cols + ["bin"], "left")
    bin_lo = F.col("_lo") + F.col("bin") * F.col("_w")
    bin_hi = F.when(F.col("bin") == F.col("_nb") - 1, F.col("_hi")).otherwise(F.col("_lo") + (F.col("bin") + 1) * F.col("_w"))
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    return out.select(*group_cols, "bin", bin_lo.alias("bin_lo"), bin_hi.alias("bin_hi"), cnt.alias("count"),
                      (cnt / (F.col("_n") * F.col("_w"))).alias("density"))


def _long(df: DataFrame, measures, group_col: str) -> DataFrame:
    return df.select(group_col, F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures
    ])).alias("m")).select("m.measure", group_col, "m.value").where(F.col("value").isNotNull())


def fare_distance_histograms(df: DataFrame, by: str = "vehicle_type", q: float = 0.99, bins: int = 50,
                             measures=("fare", "distance_km")) -> DataFrame:
    """Per measure and group: values strictly below the group's p99, in 50 bins."""
    long = _long(df.where(F.col(by).isNotNull()), measures, by)
    counts = long.groupBy("measure", by, "value").agg(F.count("*").alias("_c"))
    p = counts.groupBy("measure", by).agg(F.percentile("value", F.lit(q), F.col("_c")).alias("_p"))
    kept = long.join(p, ["measure", by]).where(F.col("value") < F.col("_p"))
    return histogram(kept.select("measure", by, "value"), ["measure", by], bins)


def fare_box_stats(df: DataFrame, by: str = "vehicle_type", k: float = 1.5) -> DataFrame:
    """Per group: quartiles, whiskers at the farthest fares within k·IQR, outlier count."""
    rows = df.where(F.col(by).isNotNull() & F.col("fare").isNotNull())
    counts = rows.groupBy(by, "fare").agg(F.count("*").alias("_c"))
    q = counts.groupBy(by).agg(
        F.sum("_c").cast("bigint").alias("n_values"),
        F.percentile("fare", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("_c")).alias("_q"))
    q = q.select(by, "n_values", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"))
    q = q.withColumns({"_lf": F.col("q1") - k * (F.col("q3") - F.col("q1")),
                       "_uf": F.col("q3") + k * (F.col("q3") - F.col("q1"))})
    j = counts.join(q.select(by, "_lf", "_uf"), by)
    inside = (F.col("fare") >= F.col("_lf")) & (F.col("fare") <= F.col("_uf"))
    w = j.groupBy(by).agg(F.min(F.when(inside, F.col("fare"))).alias("lower_whisker"),
                          F.max(F.when(inside, F.col("fare"))).alias("upper_whisker"),
                          F.coalesce(F.sum(F.when(~inside, F.col("_c"))), F.lit(0)).cast("bigint").alias("n_outliers"))
    return q.join(w, by).select(by, "n_values", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                                "n_outliers")


def approx_fare_quantiles(df: DataFrame, by: str = "vehicle_type", accuracy: int = 10000) -> DataFrame:
    """Approximate fare quantiles per group with rank error at most about 1/accuracy of the group."""
    rows = df.where(F.col(by).isNotNull() & F.col("fare").isNotNull())
    agg = rows.groupBy(by).agg(
        F.count("*").cast("bigint").alias("n_values"),
        F.percentile_approx("fare", [0.25, 0.5, 0.75, 0.99], accuracy).alias("_p"))
    return agg.select(by, "n_values", *[F.col("_p")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75", "p99"))])


def _rating_pairs(df: DataFrame) -> DataFrame:
    return df.where((F.col("driver_rating") > 0) & (F.col("customer_rating") > 0)).select(
        F.col("driver_rating").alias("x"), F.col("customer_rating").alias("y"))


def rating_correlation(df: DataFrame) -> DataFrame:
    """Pearson r of driver against customer rating over pairs of positive ratings."""
    p = _rating_pairs(df)
    agg = p.agg(F.count("*").cast("bigint").alias("n_pairs"), F.covar_samp("x", "y").alias("_cov"),
                F.stddev_samp("x").alias("_sx"), F.stddev_samp("y").alias("_sy"))
    r = F.when((F.col("n_pairs") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0),
               F.col("_cov") / (F.col("_sx") * F.col("_sy")))
    return agg.select("n_pairs", r.alias("pearson_r"))


def rating_density(df: DataFrame, bins: int = 20) -> DataFrame:
    """2-D histogram of rating pairs, each axis over its own range; non-empty cells only."""
    p = _rating_pairs(df)
    ext = p.agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))
    xl, xh, xw = _edges(F.col("x0"), F.col("x1"), bins)
    yl, yh, yw = _edges(F.col("y0"), F.col("y1"), bins)
    ext = ext.select(xl.alias("_xl"), xh.alias("_xh"), xw.alias("_xw"), yl.alias("_yl"), yh.alias("_yh"),
                     yw.alias("_yw"))
    j = p.crossJoin(F.broadcast(ext))
    xb = bin_index(F.col("x"), F.col("_xl"), F.col("_xw"), bins)
    yb = bin_index(F.col("y"), F.col("_yl"), F.col("_yw"), bins)
    cells = j.groupBy(xb.alias("x_bin"), yb.alias("y_bin"), "_xl", "_xh", "_xw", "_yl", "_yh", "_yw").agg(
        F.count("*").cast("bigint").alias("count"))

    def lo_hi(b, lo, hi, w):
        return (F.col(lo) + F.col(b) * F.col(w),
                F.when(F.col(b) == bins - 1, F.col(hi)).otherwise(F.col(lo) + (F.col(b) + 1) * F.col(w)))

    x_lo, x_hi = lo_hi("x_bin", "_xl", "_xh", "_xw")
    y_lo, y_hi = lo_hi("y_bin", "_yl", "_yh", "_yw")
    return cells.select("x_bin", "y_bin", x_lo.alias("x_lo"), x_hi.alias("x_hi"), y_lo.alias("y_lo"),
                        y_hi.alias("y_hi"), "count")


def rating_hexbin(df: DataFrame, gridsize: int = 30) -> DataFrame:
    """Hexagon-binned counts of rating pairs over the data's extent.

    Two offset rectangular lattices (nx = gridsize columns, ny = nx / √3
    rows) cover the extent; a point goes to the nearer lattice centre under
    the metric dx² + 3·dy² (in lattice units), which makes the cells regular
    hexagons. Output: centre coordinates and count per non-empty hexagon."""
    p = _rating_pairs(df)
    nx = gridsize
    ny = int(gridsize / math.sqrt(3))
    ext = p.agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))

    def pad(a, b):
        return F.when(F.col(a) == F.col(b), F.lit(1.0)).otherwise(F.col(b) - F.col(a))

    ext = ext.select("x0", "y0", (pad("x0", "x1") / nx).alias("sx"), (pad("y0", "y1") / ny).alias("sy"))
    j = p.crossJoin(F.broadcast(ext))
    u = (F.col("x") - F.col("x0")) / F.col("sx")
    v = (F.col("y") - F.col("y0")) / F.col("sy")
    i1, j1 = F.floor(u + 0.5), F.floor(v + 0.5)
    i2, j2 = F.floor(u) + 0.5, F.floor(v) + 0.5
    d1 = F.pow(u - i1, 2) + 3 * F.pow(v - j1, 2)
    d2 = F.pow(u - i2, 2) + 3 * F.pow(v - j2, 2)
    first = d1 <= d2
    ci = F.when(first, i1).otherwise(i2)
    cj = F.when(first, j1).otherwise(j2)
    cells = j.select((F.col("x0") + ci * F.col("sx")).alias("x_centre"),
                     (F.col("y0") + cj * F.col("sy")).alias("y_centre"))
    return cells.groupBy("x_centre", "y_centre").agg(F.count("*").cast("bigint").alias("count"))
