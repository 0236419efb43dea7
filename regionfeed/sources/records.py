"""Load alert records from JSON Lines files or in-memory collections."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regionfeed.operators.records import LOADED, parse_typed_lines
from regionfeed.schema import JSON_ALERT


def read_record_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all files under ``folder`` as ``(line_id, file_name, raw_line)``."""
    return spark.read.text(folder, recursiveFileLookup=True).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("raw_line"),
    )


def load_records(
    spark: SparkSession,
    source: str | Iterable[Mapping | Sequence],
    schema: StructType = JSON_ALERT,
) -> DataFrame:
    """Load records into a DataFrame with ``schema``, lowercasing the column names.

    ``source`` is a collection of records or a folder of JSON Lines files. Sequences are matched
    to fields by position, and mappings by field name or its lowercase form. JSON lines that do
    not match the schema are skipped.
    """
    if isinstance(source, str):
        parsed = parse_typed_lines(read_record_lines(spark, source), schema)
        return parsed.filter(F.col("outcome") == LOADED).select("record.*")

    def to_row(record: Mapping | Sequence) -> Sequence:
        if isinstance(record, Mapping):
            return [record.get(name, record.get(name.lower())) for name in schema.names]
        return record

    records = spark.createDataFrame([to_row(record) for record in source], schema)
    return records.toDF(*map(str.lower, schema.names))
