"""Batch and streaming readers for the landed tables at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from regionfeed.limits import BATCH_BYTES
from regionfeed.schema import TABLE_SCHEMAS


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table as a stream that picks up new files as they arrive.

    Micro-batches are limited to ``files_per_batch`` files if given, and by byte size otherwise.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES.of(spark))
    # Use a glob so that the path can be either a single file or a folder.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
