"""Distributed numbering of rows in a global order.

``row_number()`` over an unpartitioned window moves every row into one task.
:func:`global_index` instead range-partitions the rows, numbers them inside
each partition, and adds the row counts of all earlier partitions (a table
with one row per partition, small enough to broadcast).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.session import scratch_path


def global_index(df: DataFrame, order, name: str = "index", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 0, 1, 2, ... following ``order`` (which must be total).

    The numbered partitions are stored once. Positions and partition sizes are
    then read from the same copy, so they agree even if Spark would range-partition
    the rows differently when it computes them a second time."""
    spark = df.sparkSession
    order = list(order)
    n = partitions or spark.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # monotonically_increasing_id() is (partition id << 33) + position in the partition.
    path = scratch_path(spark, "numbered-rows")
    ranged.withColumn("_mono", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path).withColumn("_pid", F.shiftright("_mono", 33))
    sizes = stored.groupBy("_pid").agg(F.count("*").alias("_size"))
    offsets = sizes.select("_pid", F.coalesce(
        F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    position = F.col("_mono") - F.shiftleft("_pid", 33)
    return stored.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_offset") + position).drop("_pid", "_mono", "_offset")
