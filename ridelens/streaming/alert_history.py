"""History of fare alerts: what was raised on which arrival day, and whether it still stands.

Bookings arrive over weeks, and each late line can move the fences that earlier
fares were held against. After every arrival day the standing alerts are those
of the bookings known by then. Running all of them day by day would repeat
nearly the same work for each day, so a batch of any number of arrival days is
worked out in one pass over time:

* A line counts from its arrival day until a line further up in the export
  arrives for the same booking.
* A fence of one vehicle type and date is a step function of the arrival day. It
  changes only where a fare joins or leaves its 28 days, so the first fence
  is built from counted fares and each later one from the few that changed.
* An alert is raised on the first day on which its line counts and lies above the fence.

State is kept in two logs with a folder per micro-batch, ``lines`` and
``raised``. A batch reads the folders of earlier ones and writes only its own,
so a replay after a stop neither loses nor repeats an alert.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.operators.alerts import ALERT_COLUMNS, fare_fences, fare_outliers
from ridelens.operators.cleaning import parse_fields, with_clean_ids
from ridelens.operators.repeats import part_repeats
from ridelens.streaming.common import read_arrivals, read_batches, run_available

LINE_SCHEMA = ("booking_id string, arrived date, row_order long, booking_date date, vehicle_type string, "
               "pickup_zone string, fare double")
RAISED_SCHEMA = ("booking_id string, raised_on date, booking_date date, vehicle_type string, pickup_zone string, "
                 "fare double, upper_fence double")
_DETAILS = ("row_order", "booking_date", "vehicle_type", "pickup_zone", "fare")
_DAY = ("vehicle_type", "booking_date")


def _arrived_lines(raw: DataFrame, newest) -> DataFrame:
    """Cleaned lines with their arrival day; lines of days already worked out count for the newest of those."""
    return parse_fields(with_clean_ids(raw)).select(
        "booking_id", F.greatest(F.to_date("ingest_ts"), F.lit(newest).cast("date")).alias("arrived"), *_DETAILS)


def counted_lines(lines: DataFrame) -> DataFrame:
    """``lines`` that replace all earlier ones of their booking, with the day ``until`` which they count (NULL: still)."""
    once, again = part_repeats(lines, ["booking_id"])
    daily = again.groupBy("booking_id", "arrived").agg(F.min(F.struct(*_DETAILS)).alias("line"))
    by_day = Window.partitionBy("booking_id").orderBy("arrived")
    before = F.min("line.row_order").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    kept = daily.withColumn("before", before).where(F.col("before").isNull() | (F.col("line.row_order") < F.col("before")))
    replaced = kept.select("booking_id", "arrived", F.lead("arrived").over(by_day).alias("until"), "line.*")
    return once.select("booking_id", "arrived", F.lit(None).cast("date").alias("until"), *_DETAILS).unionByName(replaced)


def _fence_steps(k: float):
    """For one vehicle type and date: its upper fence after each day on which a fare of its reference changed."""
    def steps(key: tuple, changes: pd.DataFrame) -> pd.DataFrame:
        fares, at = np.unique(changes["fare"].to_numpy(), return_inverse=True)
        counts = np.zeros(len(fares), dtype=np.int64)
        since, fences = [], []
        for day, rows in sorted(changes.groupby("since").indices.items()):
            np.add.at(counts, at[rows], changes["change"].to_numpy()[rows])
            upto = np.cumsum(counts)
            fence = None
            if upto[-1]:
                place = np.array([0.25, 0.75]) * (upto[-1] - 1)
                low = np.floor(place)
                below, above = fares[np.searchsorted(upto, low, "right")], fares[np.searchsorted(upto, np.ceil(place), "right")]
                # Weighted as Spark's percentile does, so that a fare equal to its fence is judged alike.
                q1, q3 = np.where(low == place, below, (low + 1 - place) * below + (place - low) * above)
                fence = q3 + k * (q3 - q1)
            since.append(day)
            fences.append(fence)
        return pd.DataFrame({"vehicle_type": key[0], "booking_date": key[1], "since": since,
                             "upper_fence": pd.Series(fences, dtype="float64")})
    return steps


def raised_alerts(counted: DataFrame, first_day, days: int = 28, k: float = 1.5) -> DataFrame:
    """The first alert of each booking on ``first_day`` or later, in the columns of ``RAISED_SCHEMA``."""
    start = F.lit(first_day).cast("date")
    fares = counted.where(F.col("fare").isNotNull() & F.col("vehicle_type").isNotNull() & F.col("booking_date").isNotNull())
    changed = fares.where((F.col("arrived") >= start) | (F.col("until") >= start)).select(*_DAY).distinct()
    affected = changed.select("vehicle_type", F.explode(F.sequence("booking_date", F.date_add("booking_date", days)))
                              .alias("booking_date")).distinct()
    held = fares.where(F.col("until").isNull() | (F.col("until") > start)).join(affected, list(_DAY), "left_semi")
    targets = held.groupBy(*_DAY).agg(F.greatest(F.min("arrived"), start).alias("from_day"))
    changes = (fares.select(*_DAY, "fare", F.explode(F.array(
        F.struct(F.col("arrived").alias("since"), F.lit(1).alias("change")),
        F.struct(F.col("until").alias("since"), F.lit(-1).alias("change")))).alias("c"))
        .where(F.col("c.since").isNotNull()).groupBy(*_DAY, "fare", "c.since").agg(F.sum("c.change").alias("change")))
    served = changes.select("vehicle_type", F.explode(F.sequence(F.date_add("booking_date", 1), F.date_add("booking_date", days)))
                            .alias("booking_date"), "fare", "since", "change").join(targets, list(_DAY))
    # All that happened before the date's first booking arrived makes one step.
    steps = (served.groupBy(*_DAY, "fare", F.greatest("since", "from_day").alias("since")).agg(F.sum("change").alias("change"))
                   .where("change <> 0").groupBy(*_DAY)
                   .applyInPandas(_fence_steps(k), "vehicle_type string, booking_date date, since date, upper_fence double"))
    fences = steps.groupBy(*_DAY).agg(F.sort_array(F.collect_list(F.struct("since", "upper_fence"))).alias("steps"))
    spans = F.transform("steps", lambda s, i: F.struct(s["since"].alias("since"), s["upper_fence"].alias("fence"),
                                                       F.get("steps", i + 1)["since"].alias("next")))
    above = F.filter(spans, lambda s: (F.col("fare") > s["fence"]) & (F.col("until").isNull() | (s["since"] < F.col("until")))
                     & (s["next"].isNull() | (s["next"] > F.col("arrived"))))
    alerts = held.join(fences, list(_DAY)).withColumn("step", F.get(above, F.lit(0))).where(F.col("step").isNotNull())
    first = alerts.groupBy("booking_id").agg(F.min(F.struct(
        F.greatest("step.since", "arrived").alias("raised_on"), *_DAY[::-1], "pickup_zone", "fare",
        F.col("step.fence").alias("upper_fence"))).alias("alert"))
    return first.select("booking_id", "alert.*")


def process_batch(spark: SparkSession, batch: DataFrame, state_dir: str, batch_id: int, days: int = 28, k: float = 1.5) -> None:
    """Add raw lines of one or more whole arrival days to the logs, with the alerts that they raise."""
    def before(log: str, schema: str) -> DataFrame:
        return read_batches(spark, f"{state_dir}/{log}", schema).where(F.col("batch_id") < batch_id).drop("batch_id")

    earlier = before("lines", LINE_SCHEMA)
    newest = earlier.agg(F.max("arrived")).first()[0]
    own = f"{state_dir}/lines/batch_id={batch_id}"
    _arrived_lines(batch, newest).write.mode("overwrite").parquet(own)
    new = spark.read.schema(LINE_SCHEMA).parquet(own)
    first_day = new.agg(F.min("arrived")).first()[0]
    if first_day is None:
        return
    raised = raised_alerts(counted_lines(earlier.unionByName(new)), first_day, days, k)
    known = before("raised", RAISED_SCHEMA).select(F.col("booking_id").alias("_id"))
    (raised.join(known, raised["booking_id"].eqNullSafe(known["_id"]), "left_anti")
           .write.mode("overwrite").parquet(f"{state_dir}/raised/batch_id={batch_id}"))


def start_alert_history(spark: SparkSession, sources: list[str], state_dir: str, checkpoint: str,
                        days: int = 28, k: float = 1.5):
    """Consume every line available at the ``sources``, then stop; rerun to resume with newer arrival days."""
    arrivals = read_arrivals(spark, sources[0])
    for source in sources[1:]:
        arrivals = arrivals.unionByName(read_arrivals(spark, source))
    writer = arrivals.writeStream.foreachBatch(lambda batch, number: process_batch(spark, batch, state_dir, number, days, k))
    return run_available(writer, checkpoint)


def alert_history(spark: SparkSession, state_dir: str, days: int = 28, k: float = 1.5) -> DataFrame:
    """Every alert as first raised, and whether later lines have ``withdrawn`` it: one row per booking."""
    raised = read_batches(spark, f"{state_dir}/raised", RAISED_SCHEMA).drop("batch_id")
    now = counted_lines(read_batches(spark, f"{state_dir}/lines", LINE_SCHEMA).drop("batch_id")).where("until IS NULL")
    ids = raised.select(F.col("booking_id").alias("_id"))
    again = now.join(ids, now["booking_id"].eqNullSafe(ids["_id"]), "left_semi")
    standing = fare_outliers(again, fare_fences(now, days, k, targets=again)).select(
        F.col("booking_id").alias("_id"), F.lit(True).alias("stands"))
    return raised.join(standing, raised["booking_id"].eqNullSafe(standing["_id"]), "left").select(
        "booking_id", "raised_on", *ALERT_COLUMNS[1:], F.col("stands").isNull().alias("withdrawn"))
