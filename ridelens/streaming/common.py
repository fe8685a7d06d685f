"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ridelens.sources.tables import RAW_TEXT_COLUMNS

RAW_SCHEMA = T.StructType(
    [T.StructField("row_order", T.LongType()), T.StructField("ingest_ts", T.TimestampNTZType())]
    + [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS])


def read_arrivals(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw lines as a stream from Parquet files at ``source`` (a folder or a
    glob), oldest file first; ``files_per_batch`` bounds a micro-batch."""
    reader = spark.readStream.schema(RAW_SCHEMA).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def file_glob(path: str) -> str:
    """A glob matching exactly ``path``. A file stream source reads folders
    or globs, so a table stored as a single file is streamed through this."""
    head, last = path.rstrip("/")[:-1], path.rstrip("/")[-1]
    return f"{head}[{last}]"


def batch_writer(path: str):
    """A foreachBatch function writing each batch to its own folder; a
    replayed batch id overwrites that folder, so output is written once."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All committed batch outputs, or an empty frame before the first batch."""
    try:
        return spark.read.schema(schema + ", batch_id long").parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema + ", batch_id long")
        raise


def run_available(query_builder, checkpoint: str):
    """Run a streaming query over everything available now, then stop."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q
