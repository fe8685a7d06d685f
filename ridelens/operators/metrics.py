"""Booking KPIs, breakdowns and rankings over clean bookings.

All of them are single ``groupBy``/``agg`` plans: Spark aggregates partially
on each map task and shuffles one row per key, so a hot key (a busy zone or
vehicle type) costs no more than a quiet one. Rankings take the top k with
``orderBy(...).limit(k)`` (a bounded per-task heap, then one merge) and a
total order, so ties resolve the same way every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.calendar import WEEKDAY_NAMES
from ridelens.functions.outcomes import is_cancelled, is_completed, positive
from ridelens.functions.text import hour_label, is_valid_category


def _cancelled():
    return is_cancelled(F.col("status"))


def _rate(num, den):
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def _kpi_columns() -> list:
    """The KPIs from counts, means and revenue under their own names."""
    n = F.col("total_bookings")
    return [n.cast("bigint").alias("total_bookings"),
            F.col("completed").cast("bigint"), _rate(F.col("completed"), n).alias("completed_rate"),
            F.col("cancelled").cast("bigint"), _rate(F.col("cancelled"), n).alias("cancelled_rate"),
            F.col("customer_cancelled").cast("bigint"),
            _rate(F.col("customer_cancelled"), n).alias("customer_cancel_rate"),
            F.col("driver_cancelled").cast("bigint"),
            _rate(F.col("driver_cancelled"), n).alias("driver_cancel_rate"),
            "avg_fare", "avg_distance_km", "avg_driver_rating", "total_revenue"]


def _outcome_counts() -> list:
    return [F.count("*").alias("total_bookings"),
            F.count_if(is_completed(F.col("status"))).alias("completed"),
            F.count_if(_cancelled()).alias("cancelled"),
            F.count_if(positive(F.col("customer_cancelled"))).alias("customer_cancelled"),
            F.count_if(positive(F.col("driver_cancelled"))).alias("driver_cancelled")]


def kpi_summary(df: DataFrame) -> DataFrame:
    """One row of outcome volumes and rates, mean fare, distance and rating, and revenue."""
    return df.agg(*_outcome_counts(), F.avg("fare").alias("avg_fare"), F.avg("distance_km").alias("avg_distance_km"),
                  F.avg("driver_rating").alias("avg_driver_rating"), F.sum("fare").alias("total_revenue")).select(*_kpi_columns())


def booking_cube(df: DataFrame) -> DataFrame:
    """The KPIs by month, vehicle type and pickup zone, and for every subtotal of these.

    ``by_month``, ``by_vehicle`` and ``by_zone`` tell a subtotal from a group of
    missing values, since both have NULL there. Bookings are first added up by all three
    dimensions; only these sums are expanded into the eight groupings."""
    dimensions = ["month", "vehicle_type", "pickup_zone"]
    counts = ["total_bookings", "completed", "cancelled", "customer_cancelled", "driver_cancelled"]
    means = {"avg_fare": "fare", "avg_distance_km": "distance_km", "avg_driver_rating": "driver_rating"}
    sums = [F.sum(c).alias(f"sum_{c}") for c in means.values()] + [F.count(c).alias(f"n_{c}") for c in means.values()]
    finest = df.withColumn("month", F.trunc("booking_date", "month")).groupBy(*dimensions).agg(*_outcome_counts(), *sums)
    # An empty table has a total, too.
    nothing = df.sparkSession.range(1).select(*[
        (F.lit(None) if f.name in dimensions or f.name.startswith("sum_") else F.lit(0)).cast(f.dataType).alias(f.name)
        for f in finest.schema])
    cube = finest.unionByName(nothing).cube(*dimensions).agg(
        *[F.sum(c).alias(c) for c in counts], F.sum("sum_fare").alias("total_revenue"),
        *[F.try_divide(F.sum(f"sum_{c}"), F.sum(f"n_{c}")).alias(name) for name, c in means.items()],
        *[(F.grouping(c) == 0).alias(by) for c, by in zip(dimensions, ("by_month", "by_vehicle", "by_zone"))])
    return cube.where("total_bookings > 0 or not (by_month or by_vehicle or by_zone)").select(
        "by_month", "by_vehicle", "by_zone", *dimensions, *_kpi_columns())


def filter_bookings(df: DataFrame, date_from=None, date_to=None, vehicle=None, zone=None) -> DataFrame:
    """Dashboard filters: an inclusive date range (only when both ends are
    given; NULL dates then drop), an exact vehicle type and an exact pickup zone."""
    if date_from is not None and date_to is not None:
        df = df.where(F.col("booking_date").between(F.lit(date_from).cast("date"),
                                                    F.lit(date_to).cast("date")))
    if vehicle is not None:
        df = df.where(F.col("vehicle_type") == F.lit(vehicle))
    if zone is not None:
        df = df.where(F.col("pickup_zone") == F.lit(zone))
    return df


def count_by(df: DataFrame, key: str, name: str = "bookings") -> DataFrame:
    """Rows per non-NULL key value."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").cast("bigint").alias(name))


def status_breakdown(df: DataFrame) -> DataFrame:
    """Bookings and share per exact status; shares sum to 1."""
    counts = count_by(df, "status")
    total = counts.agg(F.sum("bookings").alias("_total"))
    return counts.crossJoin(total).select(
        "status", "bookings", (F.col("bookings") / F.col("_total")).alias("share"))


def vehicle_volume(df: DataFrame) -> DataFrame:
    return count_by(df, "vehicle_type")


def daily_trend(df: DataFrame) -> DataFrame:
    return (df.where(F.col("booking_date").isNotNull()).groupBy("booking_date")
              .agg(F.count("*").cast("bigint").alias("bookings"),
                   (F.avg(_cancelled().cast("double")) * 100).alias("cancel_pct")))


def volume_by_hour(df: DataFrame) -> DataFrame:
    return count_by(df, "hour_of_day")


def cancel_rate_by_hour(df: DataFrame) -> DataFrame:
    return (df.where(F.col("hour_of_day").isNotNull()).groupBy("hour_of_day")
              .agg((F.avg(_cancelled().cast("double")) * 100).alias("cancel_pct")))


def volume_by_weekday(df: DataFrame) -> DataFrame:
    """Always seven rows, Monday first; a weekday without bookings has NULL."""
    spark = df.sparkSession
    days = spark.createDataFrame(list(enumerate(WEEKDAY_NAMES)), "day_index int, day_of_week string")
    counts = (df.where(F.col("booking_date").isNotNull())
                .groupBy(F.weekday("booking_date").alias("day_index"))
                .agg(F.count("*").cast("bigint").alias("bookings")))
    return days.join(F.broadcast(counts), "day_index", "left").select("day_index", "day_of_week", "bookings")


def cancel_rate_by_vehicle(df: DataFrame) -> DataFrame:
    return (df.where(F.col("vehicle_type").isNotNull()).groupBy("vehicle_type")
              .agg((F.avg(_cancelled().cast("double")) * 100).alias("cancel_pct")))


def fleet_performance(df: DataFrame) -> DataFrame:
    """Per vehicle type: bookings, cancellation rate, mean fare and mean distance."""
    return (df.where(F.col("vehicle_type").isNotNull()).groupBy("vehicle_type")
              .agg(F.count("*").cast("bigint").alias("bookings"),
                   F.avg(_cancelled().cast("double")).alias("cancel_rate"),
                   F.avg("fare").alias("avg_fare"),
                   F.avg("distance_km").alias("avg_distance_km")))


def valid_payments(df: DataFrame) -> DataFrame:
    return df.where(is_valid_category(F.col("payment_method")))


def payment_share(df: DataFrame) -> DataFrame:
    counts = count_by(valid_payments(df), "payment_method")
    total = counts.agg(F.sum("bookings").alias("_total"))
    return counts.crossJoin(total).select(
        "payment_method", "bookings", (F.col("bookings") / F.col("_total")).alias("share"))


def avg_fare_by_payment(df: DataFrame) -> DataFrame:
    return valid_payments(df).groupBy("payment_method").agg(F.avg("fare").alias("avg_fare"))


def peak_vs_offpeak(df: DataFrame) -> DataFrame:
    """Cancellation rate in and out of peak hours (unknown hours are off peak)."""
    peak = F.col("peak_flag") == 1
    c = _cancelled().cast("double")
    agg = df.agg(F.avg(F.when(peak, c)).alias("peak_cancel_rate"),
                 F.avg(F.when(~peak | F.col("peak_flag").isNull(), c)).alias("offpeak_cancel_rate"))
    return agg.withColumn("gap", F.col("peak_cancel_rate") - F.col("offpeak_cancel_rate"))


def weekend_vs_weekday(df: DataFrame, weekend_days: int = 2) -> DataFrame:
    """Weekend rows per weekend day against weekday rows per weekday; ties go to weekdays."""
    agg = df.agg(F.count_if(F.col("is_weekend") == 1).cast("bigint").alias("weekend_rows"),
                 F.count_if(F.coalesce(F.col("is_weekend") != 1, F.lit(True))).cast("bigint").alias("weekday_rows"))
    out = agg.withColumns({
        "weekend_per_day": F.col("weekend_rows") / F.lit(float(weekend_days)),
        "weekday_per_day": F.col("weekday_rows") / F.lit(5.0),
    })
    return out.withColumn("busier", F.when(F.col("weekend_per_day") > F.col("weekday_per_day"), "weekend")
                          .otherwise("weekday"))


def wait_by_hour(df: DataFrame) -> DataFrame:
    return (df.where(F.col("hour_of_day").isNotNull()).groupBy("hour_of_day")
              .agg(F.avg("vtat").alias("avg_wait_min")))


def _wait_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("vtat").isNotNull() & F.col("hour_of_day").isNotNull()
                    & F.col("pickup_zone").isNotNull())


def wait_by_zone_hour(df: DataFrame) -> DataFrame:
    return (_wait_rows(df).groupBy("pickup_zone", "hour_of_day")
              .agg(F.count("*").cast("bigint").alias("n_rows"), F.avg("vtat").alias("avg_wait_min")))


def wait_pivot(df: DataFrame) -> DataFrame:
    """Zone by hour matrix of mean wait, always 24 columns h00..h23."""
    pivot = (_wait_rows(df).groupBy("pickup_zone").pivot("hour_of_day", list(range(24)))
                           .agg(F.avg("vtat")))
    return pivot.select("pickup_zone", *[F.col(str(h)).alias(f"h{h:02d}") for h in range(24)])


def rolling_ratings(df: DataFrame, n: int = 7) -> DataFrame:
    """Daily mean ratings and their mean over the last ``n`` dated rows (not
    calendar days); NULL unless all ``n`` daily values exist. The window runs
    over the per-date table, one row per day, never over bookings."""
    daily = (df.where(F.col("booking_date").isNotNull()).groupBy("booking_date")
               .agg(F.avg("driver_rating").alias("daily_driver"),
                    F.avg("customer_rating").alias("daily_customer")))
    w = Window.orderBy("booking_date").rowsBetween(-(n - 1), 0)

    def rolling(c):
        return F.when((F.count(c).over(w) == n), F.avg(c).over(w))

    return daily.select("booking_date", "daily_driver", "daily_customer",
                        rolling("daily_driver").alias("rolling_driver"),
                        rolling("daily_customer").alias("rolling_customer"))


def top_k(df: DataFrame, k: int, order, name: str = "rank") -> DataFrame:
    """The first k rows in a total order, numbered 1..k."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(name, F.row_number().over(w))


def top_reasons(df: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent valid cancellation reasons per party, ties by reason."""
    parts = []
    for party, col in (("customer", "customer_reason"), ("driver", "driver_reason")):
        counts = (df.where(is_valid_category(F.col(col))).groupBy(F.col(col).alias("reason"))
                    .agg(F.count("*").cast("bigint").alias("bookings")))
        ranked = top_k(counts, k, [F.col("bookings").desc(), F.col("reason").asc()])
        parts.append(ranked.select(F.lit(party).alias("party"), F.col("rank").cast("int"), "reason", "bookings"))
    return parts[0].unionByName(parts[1])


def zone_counts(df: DataFrame) -> DataFrame:
    return (df.where(F.col("pickup_zone").isNotNull()).groupBy("pickup_zone")
              .agg(F.count("*").cast("bigint").alias("bookings"),
                   F.avg(_cancelled().cast("double")).alias("cancel_rate")))


def top_zones(df: DataFrame, k: int = 5) -> DataFrame:
    ranked = top_k(zone_counts(df), k, [F.col("bookings").desc(), F.col("pickup_zone").asc()])
    return ranked.select(F.col("rank").cast("int"), "pickup_zone", "bookings", "cancel_rate")


def busiest_hour(df: DataFrame) -> DataFrame:
    """The hour with most bookings; the earliest wins a tie."""
    top = volume_by_hour(df).orderBy(F.col("bookings").desc(), F.col("hour_of_day").asc()).limit(1)
    return top.select("hour_of_day", hour_label(F.col("hour_of_day"), ":00").alias("hour_label"), "bookings")


def worst_wait_hours(df: DataFrame, k: int = 5) -> DataFrame:
    waits = wait_by_hour(df).where(F.col("avg_wait_min").isNotNull())
    ranked = top_k(waits, k, [F.col("avg_wait_min").desc(), F.col("hour_of_day").asc()])
    return ranked.select(F.col("rank").cast("int"), "hour_of_day",
                         hour_label(F.col("hour_of_day"), ":00").alias("hour_label"), "avg_wait_min")


def best_covered_zones(df: DataFrame, k: int = 20) -> DataFrame:
    """Zones whose wait is observed in the most distinct hours; ties by zone."""
    cover = (_wait_rows(df).groupBy("pickup_zone")
               .agg(F.count_distinct("hour_of_day").cast("int").alias("covered_hours")))
    ranked = top_k(cover, k, [F.col("covered_hours").desc(), F.col("pickup_zone").asc()])
    return ranked.select(F.col("rank").cast("int"), "pickup_zone", "covered_hours")


def headline_findings(df: DataFrame) -> DataFrame:
    """Report findings as (finding, subject, value) rows; ties go to the smallest subject."""

    def leader(frame: DataFrame, finding: str, subject, value) -> DataFrame:
        cand = frame.select(subject.cast("string").alias("subject"), value.cast("double").alias("value"))
        cand = cand.where(F.col("subject").isNotNull() & F.col("value").isNotNull())
        best = cand.orderBy(F.col("value").desc(), F.col("subject").asc()).limit(1)
        return best.select(F.lit(finding).alias("finding"), "subject", "value")

    vehicles = (df.where(F.col("vehicle_type").isNotNull()).groupBy("vehicle_type")
                  .agg(F.count("*").alias("n"), F.avg(_cancelled().cast("double")).alias("share")))
    parties = df.agg(F.count("*").alias("n"),
                     F.count_if(positive(F.col("customer_cancelled"))).alias("c"),
                     F.count_if(positive(F.col("driver_cancelled"))).alias("d"))
    party_rows = parties.where(F.col("n") > 0).select(F.explode(F.array(
        F.struct(F.lit("customer").alias("p"), (F.col("c") / F.col("n")).alias("v")),
        F.struct(F.lit("driver").alias("p"), (F.col("d") / F.col("n")).alias("v")))).alias("x"))
    pay = payment_share(df)
    zones = count_by(df, "pickup_zone")
    waits = wait_by_hour(df)
    parts = [
        leader(vehicles, "busiest_vehicle", F.col("vehicle_type"), F.col("n")),
        leader(vehicles, "most_cancelled_vehicle", F.col("vehicle_type"), F.col("share")),
        leader(party_rows, "leading_cancel_party", F.col("x.p"), F.col("x.v")),
        leader(pay, "top_payment_method", F.col("payment_method"), F.col("share")),
        leader(zones, "top_pickup_zone", F.col("pickup_zone"), F.col("bookings")),
        leader(waits, "worst_wait_hour", hour_label(F.col("hour_of_day"), ":00"), F.col("avg_wait_min")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def customer_retention(df: DataFrame) -> DataFrame:
    """Per first-booking month and outcome of that booking: customers, and how many book in each later month.

    Bookings are reduced to one row per customer and month first, so a corporate
    account with a large share of all bookings stays small."""
    rows = df.where(F.col("customer_id").isNotNull() & F.col("booking_date").isNotNull())
    first = F.struct("booking_date", F.col("booking_time").isNull().alias("late"), "booking_time", "row_order", "status")
    months = rows.groupBy("customer_id", F.trunc("booking_date", "month").alias("month")).agg(F.min(first).alias("first"))
    starts = months.groupBy("customer_id").agg(F.min("first").alias("start"))
    status = F.col("start.status")
    outcome = F.when(status == "Completed", "completed").when(is_cancelled(status), "cancelled").otherwise("other")
    cohorts = starts.select("customer_id", F.trunc("start.booking_date", "month").alias("cohort_month"),
                            outcome.alias("first_outcome"))
    group = ["cohort_month", "first_outcome"]
    later = F.months_between("month", "cohort_month").cast("int").alias("months_later")
    active = months.join(cohorts, "customer_id").groupBy(*group, later).agg(F.count("*").alias("active"))
    sizes = cohorts.groupBy(*group).agg(F.count("*").alias("customers"))
    return active.join(sizes, group).select(*group, "months_later", "customers", "active",
                                            (F.col("active") / F.col("customers")).alias("retention"))
