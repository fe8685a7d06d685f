"""Per-zone daily demand series and forecasts.

Spark reduces bookings to one row per (zone, day) with partial
aggregation; each zone's series (one row per observed day) is then fitted
in its own Python task with ``groupBy("zone").applyInPandas``, so all zones
are fitted in parallel and a group never exceeds the number of days.

The forecasting model is a piecewise-linear trend multiplied by
(1 + yearly + weekly Fourier seasonality), fitted by alternating ridge
regressions (trend given seasonality, seasonality given trend). Every
coefficient has a normal prior in units of the zone's mean demand, and the
noise around the fit decides how much a prior counts: a quiet zone with a few
bookings a day stays near its mean, a busy one follows its seasons. Daily
counts are skewed, so the forecast is the fitted value plus the median
residual; the 80% band adds the 10th and 90th percentiles instead.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


FORECAST_SCHEMA = "zone string, ds date, yhat double, yhat_lower double, yhat_upper double"


def zone_daily_series(clean: DataFrame) -> DataFrame:
    """Bookings of any status per pickup zone and observed date."""
    rows = clean.where(F.col("pickup_zone").isNotNull() & F.col("booking_date").isNotNull())
    return rows.groupBy(F.col("pickup_zone").alias("zone"), F.col("booking_date").alias("ds")).agg(
        F.count("*").cast("bigint").alias("y"))


def eligible_series(series: DataFrame, zones: DataFrame, min_days: int = 30) -> DataFrame:
    """Series rows of the given zones that have at least ``min_days`` dates."""
    z = zones.select(F.col("pickup_zone").alias("zone")).distinct()
    s = series.join(z, "zone", "left_semi")
    w = Window.partitionBy("zone")
    return s.withColumn("_days", F.count("*").over(w)).where(F.col("_days") >= min_days).drop("_days")


def forecast_frame(series: DataFrame, horizon: int = 30) -> DataFrame:
    """Observed dates plus the ``horizon`` days after each zone's own last date."""
    observed = series.select("zone", "ds", F.lit(False).alias("is_future"))
    last = series.groupBy("zone").agg(F.max("ds").alias("_last"))
    future = last.select("zone", F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon)))
                         .alias("ds"), F.lit(True).alias("is_future"))
    return observed.unionByName(future)


def weekday_profile_forecast(frame: DataFrame, series: DataFrame) -> DataFrame:
    """Reproducible stand-in forecast: per zone and weekday, the mean of the
    observed counts (band: their minimum and maximum)."""
    prof = series.groupBy("zone", F.weekday("ds").alias("_wd")).agg(
        F.avg("y").alias("yhat"), F.min("y").cast("double").alias("yhat_lower"),
        F.max("y").cast("double").alias("yhat_upper"))
    f = frame.withColumn("_wd", F.weekday("ds"))
    return f.join(prof, ["zone", "_wd"], "left").drop("_wd")


def latest_forecast(forecast: DataFrame, per_zone: bool = True) -> DataFrame:
    """Forecast rows at the last date: each zone's own, or the global last date."""
    if per_zone:
        w = Window.partitionBy("zone")
        out = forecast.withColumn("_last", F.max("ds").over(w)).where(F.col("ds") == F.col("_last"))
    else:
        last = forecast.agg(F.max("ds").alias("_last"))
        out = forecast.crossJoin(F.broadcast(last)).where(F.col("ds") == F.col("_last"))
    return out.select("zone", "ds", "yhat", "yhat_lower", "yhat_upper")


def forecast_vs_actual(forecast: DataFrame, series: DataFrame, zone: str | None = None) -> DataFrame:
    """Forecast band beside observed counts, with each zone's forecast start."""
    if zone is not None:
        forecast = forecast.where(F.col("zone") == F.lit(zone))
        series = series.where(F.col("zone") == F.lit(zone))
    start = series.groupBy("zone").agg(F.date_add(F.max("ds"), 1).alias("forecast_start"))
    j = forecast.join(series.select("zone", "ds", "y"), ["zone", "ds"], "left").join(start, "zone", "left")
    return j.select("zone", "ds", "yhat", "yhat_lower", "yhat_upper", "y", "is_future", "forecast_start")


def _fourier(t_days: np.ndarray, period: float, order: int) -> np.ndarray:
    k = np.arange(1, order + 1)
    ang = 2 * np.pi * np.outer(t_days, k) / period
    return np.hstack([np.sin(ang), np.cos(ang)])


def _ridge(x: np.ndarray, y: np.ndarray, penalty: np.ndarray, weights: np.ndarray) -> np.ndarray:
    xw = x * weights[:, None]
    return np.linalg.solve(x.T @ xw + np.diag(penalty), xw.T @ y)


def _away_from_zero(x: np.ndarray) -> np.ndarray:
    return np.where(np.abs(x) < 1e-3, 1e-3, x)


def fit_forecast(history: pd.DataFrame, future_ds: pd.Series, n_changepoints: int = 25,
                 changepoint_range: float = 0.8, changepoint_prior: float = 0.1, slope_prior: float = 0.03,
                 yearly_order: int = 10, yearly_prior: float = 0.03, weekly_order: int = 3, weekly_prior: float = 0.05,
                 interval: float = 0.8, iterations: int = 6, centre: str = "median") -> pd.DataFrame:
    """Fit one series (``ds``, ``y``) and predict on ``future_ds``.

    ``centre`` says what yhat is: the "median" of a day's likely counts, or their
    "mean", which adds up to the right totals over days and zones.

    Returns ``ds, yhat, yhat_lower, yhat_upper``. Pure NumPy on one zone's
    daily rows. Yearly terms of order k have a k-th of ``yearly_prior``."""
    h = history.sort_values("ds")
    ds0 = pd.Timestamp(h["ds"].iloc[0])
    days = (pd.to_datetime(h["ds"]) - ds0).dt.days.to_numpy(dtype=float)
    y = h["y"].to_numpy(dtype=float)
    span = max(days[-1], 1.0)
    scale = max(np.abs(y).mean(), 1e-9)
    ys = y / scale
    t = days / span
    early = t[: max(1, int(np.ceil(len(t) * changepoint_range)))]
    changes = np.quantile(early, np.linspace(0, 1, min(n_changepoints, len(early) - 1) + 2)[1:-1])

    def trend_design(tt):
        return np.column_stack([np.ones_like(tt), tt - 0.5] + [np.maximum(tt - c, 0.0) for c in changes])

    def season_design(dd):
        return np.hstack([_fourier(dd, 365.25, yearly_order), _fourier(dd, 7.0, weekly_order)])

    xt, xs = trend_design(t), season_design(days)
    trend_penalty = np.concatenate([[1e-6, slope_prior ** -2], np.full(len(changes), changepoint_prior ** -2)])
    season_penalty = np.concatenate([np.tile((np.arange(1, yearly_order + 1) / yearly_prior) ** 2, 2),
                                     np.full(2 * weekly_order, weekly_prior ** -2)])
    beta_s = np.zeros(xs.shape[1])
    noise = max(ys.var(), 1e-6)
    for _ in range(iterations):
        season = _away_from_zero(1.0 + xs @ beta_s)
        beta_t = _ridge(xt, ys / season, noise * trend_penalty, season ** 2)
        trend = _away_from_zero(xt @ beta_t)
        beta_s = _ridge(xs, ys / trend - 1.0, noise * season_penalty, trend ** 2)
        noise = max(np.mean((ys - trend * (1.0 + xs @ beta_s)) ** 2), 1e-6)
    resid = ys - (xt @ beta_t) * (1.0 + xs @ beta_s)
    low, middle, high = np.quantile(resid, [(1 - interval) / 2, 0.5, (1 + interval) / 2])
    if centre == "mean":
        middle = resid.mean()
    fd = pd.to_datetime(pd.Series(future_ds))
    fdays = (fd - ds0).dt.days.to_numpy(dtype=float)
    pred = (trend_design(fdays / span) @ beta_t) * (1.0 + season_design(fdays) @ beta_s)
    return pd.DataFrame({"ds": fd.dt.date.to_numpy(), "yhat": (pred + middle) * scale,
                         "yhat_lower": (pred + low) * scale, "yhat_upper": (pred + high) * scale})


def forecast_demand(series: DataFrame, frame: DataFrame, **params) -> DataFrame:
    """Fit every zone's series in parallel and predict on its forecast frame."""
    tagged = (series.select("zone", "ds", F.col("y").cast("double").alias("y"), F.lit(False).alias("_pred"))
                    .unionByName(frame.select("zone", "ds", F.lit(None).cast("double").alias("y"),
                                              F.lit(True).alias("_pred"))))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        zone = pdf["zone"].iloc[0]
        hist = pdf[~pdf["_pred"]][["ds", "y"]]
        want = pdf[pdf["_pred"]]["ds"]
        if len(hist) == 0 or len(want) == 0:
            return pd.DataFrame({"zone": [], "ds": [], "yhat": [], "yhat_lower": [], "yhat_upper": []})
        out = fit_forecast(hist, want.reset_index(drop=True), **params)
        out.insert(0, "zone", zone)
        return out

    return tagged.groupBy("zone").applyInPandas(run, FORECAST_SCHEMA)


def gap_filled(series: DataFrame, horizon: int = 30, min_days: int = 30) -> DataFrame:
    """(zone, ds, y, is_future): every calendar date of each zone with at least ``min_days`` dates.

    A zone's dates go from its first one to ``horizon`` days after the last date of any
    zone, so one that has gone quiet gets zeros. ``y`` is 0 on days without bookings and NULL in the future."""
    zones = series.groupBy("zone").agg(F.min("ds").alias("first"), F.count("*").alias("days"))
    last = series.agg(F.max("ds").alias("last"))
    dates = zones.where(F.col("days") >= min_days).join(F.broadcast(last)).select(
        "zone", "last", F.explode(F.sequence("first", F.date_add("last", horizon))).alias("ds"))
    future = F.col("ds") > F.col("last")
    return dates.join(series, ["zone", "ds"], "left").select(
        "zone", "ds", F.when(~future, F.coalesce("y", F.lit(0))).cast("bigint").alias("y"), future.alias("is_future"))


def forecast_gap_filled(filled: DataFrame, **params) -> DataFrame:
    """``gap_filled`` rows with a forecast of the daily mean and its band, neither ever below 0."""
    found = forecast_demand(filled.where("not is_future"), filled, centre="mean", **params)
    yhat = F.greatest("yhat", F.lit(0.0))
    return filled.join(found, ["zone", "ds"]).select(
        "zone", "ds", "y", "is_future", yhat.alias("yhat"),
        F.least(F.greatest("yhat_lower", F.lit(0.0)), yhat).alias("yhat_lower"), F.greatest("yhat_upper", yhat).alias("yhat_upper"))


def holdout_error(series: DataFrame, days: int = 30, min_days: int = 30, **params) -> DataFrame:
    """Per zone, the forecast's error on its last ``days`` observed dates when fitted without them.

    Beside the mean absolute error stand that of the mean of the earlier dates,
    and the share of held-out dates inside the band. A zone with fewer than
    ``min_days`` earlier dates has no forecast, so only the mean's error."""
    schema = ("zone string, train_days bigint, holdout_start date, mae double, baseline_mae double, "
              "band_coverage double")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        h = pdf.sort_values("ds")
        train, held = h.iloc[:-days], h.iloc[-days:]
        y = held["y"].to_numpy(dtype=float)
        mae = baseline = coverage = None
        if len(train):
            baseline = float(np.abs(y - train["y"].mean()).mean())
        if len(train) >= min_days:
            f = fit_forecast(train, held["ds"].reset_index(drop=True), **params)
            mae = float(np.abs(y - f["yhat"].to_numpy()).mean())
            coverage = float(((f["yhat_lower"].to_numpy() <= y) & (y <= f["yhat_upper"].to_numpy())).mean())
        return pd.DataFrame({"zone": [h["zone"].iloc[0]], "train_days": [len(train)], "holdout_start": [held["ds"].iloc[0]],
                             "mae": [mae], "baseline_mae": [baseline], "band_coverage": [coverage]}).astype(
                                 {"mae": float, "baseline_mae": float, "band_coverage": float})

    found = series.select("zone", "ds", F.col("y").cast("double").alias("y")).groupBy("zone").applyInPandas(run, schema)
    measures = ("mae", "baseline_mae", "band_coverage")
    return found.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) if c in measures else F.col(c) for c in found.columns])


PEAK_WINDOWS = (("morning", 7, 9), ("evening", 17, 20))


def driver_shift_plan(clean: DataFrame, forecast: DataFrame, series: DataFrame, days: int = 2) -> DataFrame:
    """Where, when and for how many rides to position drivers on the next ``days`` days.

    The forecast of a day is split by the share of the zone's bookings that fall
    into a peak window; drivers should be there half an hour before it opens."""
    zones = series.groupBy(F.col("zone")).agg(F.max("ds").alias("last"))
    window = F.array(*[F.struct(F.lit(n).alias("peak_window"), F.lit(a).alias("opens"), F.lit(b).alias("closes"))
                       for n, a, b in PEAK_WINDOWS])
    rows = clean.join(zones.select(F.col("zone").alias("pickup_zone")), "pickup_zone", "left_semi")
    hour = F.col("hour_of_day")
    measures = []
    for name, a, b in PEAK_WINDOWS:
        inside = hour.between(a, b)
        measures += [F.count_if(inside).alias(f"n_{name}"), F.avg(F.when(inside, F.col("vtat"))).alias(f"wait_{name}")]
    habits = rows.groupBy(F.col("pickup_zone").alias("zone")).agg(F.count(hour).alias("n_timed"), *measures)

    def of_window(prefix):
        found = F.lit(None)
        for name, _, _ in PEAK_WINDOWS:
            found = F.when(F.col("peak_window") == name, F.col(f"{prefix}_{name}")).otherwise(found)
        return found

    ahead = forecast.join(zones, "zone").where(F.col("ds").between(F.date_add("last", 1), F.date_add("last", days)))
    plan = ahead.select("zone", "ds", "yhat", F.inline(window)).join(habits, "zone", "left")
    share = F.coalesce(F.try_divide(of_window("n"), F.col("n_timed")), F.lit(0.0))
    position = F.make_timestamp_ntz(F.year("ds"), F.month("ds"), F.dayofmonth("ds"), F.col("opens") - 1, F.lit(30), F.lit(0))
    return plan.select("zone", "ds", "peak_window", position.alias("position_by"), share.alias("window_share"),
                       of_window("wait").alias("avg_wait_min"), "yhat",
                       (F.greatest("yhat", F.lit(0.0)) * share).alias("expected_rides"))
