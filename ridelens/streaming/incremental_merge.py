"""Daily merge of newly arrived raw lines into the clean booking table.

Raw lines are taken in batches by calendar day of ``ingest_ts``, oldest
first. Each batch is cleaned exactly as the batch cleaning does and merged
by cleaned booking ID (NULL IDs form one key): an ID already stored keeps
its row, a new ID inserts the batch line with the smallest ``row_order``.
Because stored rows never change, the merge is insert-only: every batch
appends its new rows as one ``arrival_day`` partition, and only the
``booking_id`` column of committed partitions is read to find IDs already
stored.

A batch is committed by appending its day to a commit log after its
partition is written. The newest committed day may still be filling up, so
each run starts with it: its partition is built again from all of its lines,
against the IDs stored on earlier days. That also repairs a partition whose
replacement was interrupted. Earlier days are complete and never read again
from the raw export, whose scan starts at the newest committed day. Several
new days may be merged per run (``max_days``): taking the first line by
(arrival day, row_order) over several days, then anti-joining the stored
IDs, gives the same rows as merging those days one after another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.operators.cleaning import CLEAN_COLUMNS, add_features, parse_fields, with_clean_ids
from ridelens.operators.repeats import keep_first
from ridelens.sources.tables import RAW_TEXT_COLUMNS

COMMIT_SCHEMA = "arrival_day date, rows_inserted long"


def _read_commits(spark: SparkSession, log_path: str) -> DataFrame:
    try:
        return spark.read.schema(COMMIT_SCHEMA).json(log_path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], COMMIT_SCHEMA)
        raise


def committed_days(spark: SparkSession, log_path: str) -> list:
    return sorted(r.arrival_day for r in _read_commits(spark, log_path).select("arrival_day").distinct().collect())


def stored_table(spark: SparkSession, table_path: str, log_path: str) -> DataFrame:
    """The clean table as of the last committed day."""
    days = _read_commits(spark, log_path).select("arrival_day").distinct()
    try:
        data = spark.read.parquet(table_path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return data.join(F.broadcast(days), "arrival_day", "left_semi")


def merge_batches(spark: SparkSession, raw: DataFrame, table_path: str, log_path: str,
                  max_days: int | None = None) -> list:
    """Merge the newest committed arrival day again and the days after it (at
    most ``max_days`` of those), and commit them; returns the days merged."""
    newest = max(committed_days(spark, log_path), default=None)
    if newest is not None:
        raw = raw.where(F.col("ingest_ts") >= F.lit(newest).cast("timestamp_ntz"))
    arrivals = raw.withColumn("arrival_day", F.to_date("ingest_ts"))
    days = sorted(r.arrival_day for r in arrivals.select("arrival_day").distinct().collect())
    pending = [d for d in days if d != newest][:max_days]
    merged = [d for d in days if d == newest] + pending
    if not merged:
        return []
    chunk = arrivals.where(F.col("arrival_day") <= F.lit(merged[-1]))
    ids = with_clean_ids(chunk).select("arrival_day", "row_order", *RAW_TEXT_COLUMNS)
    first_lines = keep_first(ids, "booking_id", ["arrival_day", "row_order"])
    stored = stored_table(spark, table_path, log_path)
    if stored is not None:
        known = stored.where(F.col("arrival_day") < F.lit(merged[0])).select(F.col("booking_id").alias("_id")).distinct()
        first_lines = first_lines.join(known, first_lines["booking_id"].eqNullSafe(known["_id"]), "left_anti")
    # Few files per day, and a busy day still spreads over several tasks. Features are derived after the
    # move, which then carries delivered fields only.
    moved = parse_fields(first_lines).hint("rebalance", "arrival_day")
    (add_features(moved).select(*CLEAN_COLUMNS, "arrival_day")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("arrival_day").parquet(table_path))
    written = (spark.read.parquet(table_path).where(F.col("arrival_day").between(F.lit(merged[0]), F.lit(merged[-1])))
                    .groupBy("arrival_day").agg(F.count("*").alias("rows_inserted")))
    log = spark.createDataFrame([(d,) for d in merged], "arrival_day date").join(written, "arrival_day", "left")
    log.select("arrival_day", F.coalesce("rows_inserted", F.lit(0)).alias("rows_inserted")) \
       .coalesce(1).write.mode("append").json(log_path)
    return merged


def merged_table(spark: SparkSession, table_path: str, log_path: str) -> DataFrame:
    """The stored clean table (committed days only) in the clean-table columns."""
    stored = stored_table(spark, table_path, log_path)
    if stored is None:
        return spark.createDataFrame([], "booking_id string").select(*[F.lit(None).alias(c) for c in CLEAN_COLUMNS])
    return stored.select(*CLEAN_COLUMNS)
