"""Anomaly scoring of bookings by fare, distance and hour.

Features are standard scores over all complete rows (population deviation;
a constant feature scores 0). Two scores are offered:

* :func:`isolation_scores` — an isolation forest (Liu, Ting and Zhou, 2008).
  Trees are fitted on executors from seeded-hash samples of at most 256
  rows each (``groupBy("tree").applyInPandas``); the fitted nodes, bounded
  by trees × 511, are broadcast and every row is scored in Arrow batches
  where it is read.
* :func:`distance_score` — the negative squared z-score norm, a simple,
  reproducible stand-in expressed in SQL.

Lower scores are more unusual; :func:`flag_anomalies` marks rows strictly
below the score's contamination quantile.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.operators.distributions import histogram
from ridelens.operators.ranking import global_index
from ridelens.session import scratch_path

FEATURES = ("fare", "distance_km", "hour_of_day")
Z_NAMES = ("z_fare", "z_distance", "z_hour")
EULER_GAMMA = 0.5772156649


def is_complete(cols=FEATURES) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def complete_rows(df: DataFrame, cols=FEATURES) -> DataFrame:
    return df.where(is_complete(cols))


def standardize(df: DataFrame, cols=FEATURES, names=Z_NAMES) -> DataFrame:
    """z-scores of the features over complete rows (0 where the deviation is 0)."""
    rows = complete_rows(df, cols)
    stats = rows.agg(*[F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)],
                     *[F.stddev_pop(c).alias(f"_s{i}") for i, c in enumerate(cols)])
    j = rows.crossJoin(stats)
    zs = [F.when(F.col(f"_s{i}") == 0, F.lit(0.0))
           .otherwise((F.col(c) - F.col(f"_m{i}")) / F.col(f"_s{i}")).alias(n)
          for i, (c, n) in enumerate(zip(cols, names))]
    keep = [c for c in df.columns if c not in names]
    return j.select(*keep, *zs)


def distance_score(z: DataFrame, names=Z_NAMES) -> DataFrame:
    """Stand-in score: −(sum of squared z-scores)."""
    s = sum((F.col(n) * F.col(n) for n in names[1:]), F.col(names[0]) * F.col(names[0]))
    return z.withColumn("anomaly_score", -s)


def exact_quantile(df: DataFrame, col: str, p: float) -> DataFrame:
    """One-row frame with the linearly interpolated p-quantile of ``col``
    (position p·(n−1) of the sorted non-NULL values), computed with a
    distributed sort: no task holds more than its range of values."""
    vals = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull())
    n = vals.count()
    if n == 0:
        return df.sparkSession.createDataFrame([(None,)], "q double")
    pos = p * (n - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    frac = pos - lo
    idx = global_index(vals, [F.col("v")], "i").where(F.col("i").isin(lo, hi))
    low, high = (F.max(F.when(F.col("i") == i, F.col("v"))) for i in (lo, hi))
    # Between equal values there is nothing to interpolate, and rounding must not move the result off them.
    return idx.agg(F.when(low == high, low).otherwise(low * (1 - frac) + high * frac).alias("q"))


def flag_anomalies(scored: DataFrame, contamination: float = 0.02, approx: bool = False,
                   accuracy: int = 10000) -> DataFrame:
    """anomaly_flag −1 where the score is strictly below its contamination
    quantile, else 1. ``approx=True`` uses an approximate quantile whose rank
    error is at most about n / ``accuracy``.

    The scored rows are stored first: finding the threshold reads them several
    times, and scoring is the costly part."""
    path = scratch_path(scored.sparkSession, "scores")
    scored.write.parquet(path)
    scored = scored.sparkSession.read.parquet(path)
    if approx:
        thr = scored.agg(F.percentile_approx("anomaly_score", contamination, accuracy).alias("q"))
    else:
        thr = exact_quantile(scored, "anomaly_score", contamination)
    j = scored.crossJoin(F.broadcast(thr))
    return j.withColumn("anomaly_flag", F.when(F.col("anomaly_score") < F.col("q"), -1).otherwise(1)).drop("q")


def _c(m):
    """Average path length of an unsuccessful search in a binary tree of m points."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m > 2
    out[m == 2] = 1.0
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    return out


def _fit_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int):
    feature, threshold, left, right, size = [], [], [], [], []

    def node():
        for lst, v in ((feature, -1), (threshold, 0.0), (left, -1), (right, -1), (size, 0)):
            lst.append(v)
        return len(feature) - 1

    root = node()
    stack = [(root, np.arange(len(x)), 0)]
    while stack:
        nid, rows, depth = stack.pop()
        size[nid] = len(rows)
        if depth >= max_depth or len(rows) <= 1:
            continue
        sub = x[rows]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        movable = np.flatnonzero(hi > lo)
        if len(movable) == 0:
            continue
        f = int(rng.choice(movable))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < t
        li, ri = node(), node()
        feature[nid], threshold[nid], left[nid], right[nid] = f, t, li, ri
        stack.append((li, rows[go_left], depth + 1))
        stack.append((ri, rows[~go_left], depth + 1))
    return feature, threshold, left, right, size


def isolation_forest_model(z: DataFrame, key: str = "booking_id", names=Z_NAMES, trees: int = 200,
                           psi: int = 256, seed: int = 42) -> tuple[dict, int]:
    """Fit the forest on executors; returns node arrays (bounded by trees × 511) and ψ."""
    # The first trees × ψ rows in seeded-hash order (a per-task top-k, then
    # one merge). Kept for the fit, so the input is scanned once; its size
    # also gives min(n, trees × ψ), which is all the fit needs to know of n.
    ranked = (z.select(key, *names).orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key).asc_nulls_first())
               .limit(trees * psi)).persist()
    base_n = ranked.count()
    psi = min(psi, base_n)
    if psi == 0:
        ranked.unpersist()
        return {}, 0
    take = trees * psi
    # Sample row i (in hash order, wrapping round on small inputs) feeds tree i // ψ.
    base = ranked.withColumn("_i", F.row_number().over(Window.orderBy(
        F.xxhash64(F.lit(seed), F.col(key)), F.col(key).asc_nulls_first())) - 1)
    reps = max(1, math.ceil(take / base_n))
    expanded = base.withColumn("_r", F.explode(F.sequence(F.lit(0), F.lit(reps - 1))))
    expanded = expanded.withColumn("_slot", F.col("_r") * base_n + F.col("_i")).where(F.col("_slot") < take)
    expanded = expanded.withColumn("tree", (F.col("_slot") / psi).cast("int"))
    max_depth = int(math.ceil(math.log2(max(psi, 2))))
    cols = list(names)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([seed, tree])
        x = pdf[cols].to_numpy(dtype=float)
        feat, thr, lft, rgt, size = _fit_tree(x, rng, max_depth)
        return pd.DataFrame({"tree": tree, "node": np.arange(len(feat)), "feature": feat, "threshold": thr,
                             "left": lft, "right": rgt, "size": size})

    schema = "tree int, node int, feature int, threshold double, left int, right int, size int"
    nodes = expanded.select("tree", *cols).groupBy("tree").applyInPandas(fit, schema).toPandas()
    ranked.unpersist()
    nodes = nodes.sort_values(["tree", "node"])
    model = {}
    for tree, g in nodes.groupby("tree"):
        model[int(tree)] = tuple(g[c].to_numpy() for c in ("feature", "threshold", "left", "right", "size"))
    return model, psi


def isolation_scores(z: DataFrame, key: str = "booking_id", names=Z_NAMES, trees: int = 200, psi: int = 256,
                     seed: int = 42, kept=()) -> DataFrame:
    """Isolation-forest score per row: −2^(−E[h] / c(ψ)); lower is more unusual.

    The ``kept`` columns stay beside the key and the score."""
    model, psi = isolation_forest_model(z, key, names, trees, psi, seed)
    spark = z.sparkSession
    bc = spark.sparkContext.broadcast(model)
    norm = float(_c([psi])[0]) if psi > 1 else 1.0
    cols = list(names)

    @F.pandas_udf("double")
    def score(z: pd.DataFrame) -> pd.Series:
        forest = bc.value
        x = z[cols].to_numpy(dtype=float)
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for feature, threshold, left, right, size in forest.values():
            idx = np.zeros(len(x), dtype=np.int64)
            depth = np.zeros(len(x))
            while True:
                f = feature[idx]
                inner = f >= 0
                if not inner.any():
                    break
                fi = np.where(inner, f, 0)
                go_left = x[rows, fi] < threshold[idx]
                nxt = np.where(go_left, left[idx], right[idx])
                idx = np.where(inner, nxt, idx)
                depth += inner
            total += depth + _c(size[idx])
        mean_h = total / max(1, len(forest))
        return pd.Series(-np.power(2.0, -mean_h / norm))

    return z.select(key, *[c for c in kept if c != key], score(F.struct(*cols)).alias("anomaly_score"))


def attach_scores(clean: DataFrame, flagged: DataFrame, key: str = "booking_id", cols=FEATURES,
                  kept: bool = False) -> DataFrame:
    """Every clean booking with its anomaly flag and score; unscored rows get NULL.

    ``kept`` says that ``flagged`` has all complete rows of ``clean``, with all their columns
    kept. Then only the incomplete rows are added to it, and no booking moves to its score."""
    if kept:
        unscored = clean.where(~is_complete(cols)).withColumns(
            {c: F.lit(None).cast(flagged.schema[c].dataType) for c in ("anomaly_flag", "anomaly_score")})
        return flagged.select(*unscored.columns).unionByName(unscored)
    s = flagged.select(F.col(key).alias("_k"), "anomaly_flag", "anomaly_score")
    j = clean.join(s, clean[key].eqNullSafe(s["_k"]), "left").drop("_k")
    return j


def anomaly_summary(scored: DataFrame) -> DataFrame:
    agg = scored.agg(F.count("*").alias("n_rows"), F.count("anomaly_flag").alias("n_scored"),
                     F.count_if(F.col("anomaly_flag") == -1).alias("n_anomalies"))
    return agg.select(
        F.col("n_rows").cast("bigint"), F.col("n_scored").cast("bigint"), F.col("n_anomalies").cast("bigint"),
        F.coalesce(F.try_divide(F.col("n_anomalies"), F.col("n_scored")), F.lit(0.0)).alias("share_scored"),
        F.coalesce(F.try_divide(F.col("n_anomalies"), F.col("n_rows")), F.lit(0.0)).alias("share_all"))


def anomalous_bookings(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("anomaly_flag") == -1).select(
        "booking_id", "booking_date", "vehicle_type", "pickup_zone", "fare", "distance_km", "anomaly_score")


def anomaly_histograms(scored: DataFrame, normal_bins: int = 60, anomaly_bins: int = 30) -> DataFrame:
    """Density histograms of fare and distance for normal and flagged rows."""
    rows = scored.where(F.col("anomaly_flag").isin(1, -1)).select(
        F.when(F.col("anomaly_flag") == 1, "normal").otherwise("anomaly").alias("grp"),
        F.when(F.col("anomaly_flag") == 1, normal_bins).otherwise(anomaly_bins).alias("nbins"),
        F.explode(F.array(F.struct(F.lit("fare").alias("measure"), F.col("fare").cast("double").alias("value")),
                          F.struct(F.lit("distance_km").alias("measure"),
                                   F.col("distance_km").cast("double").alias("value")))).alias("m"))
    long = rows.select("m.measure", "grp", "nbins", "m.value").where(F.col("value").isNotNull())
    return histogram(long, ["measure", "grp"], "nbins")
