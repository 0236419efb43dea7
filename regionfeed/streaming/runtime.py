"""Helpers for starting, scheduling and stopping streaming queries."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from regionfeed.operators.relational import empty_dataframe
from regionfeed.schema import POLL_MINUTES
from regionfeed.scratch import materialize, scratch_scope
from regionfeed.sinks.table import Table
from regionfeed.storage import Storage

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# Without a watermark, state grows with the data, so store it on disk rather than on the heap.
_ROCKSDB_STATE_STORE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval for a streaming query.

    With ``interval=None``, the query processes all available data and then stops.
    """

    checkpoint: str
    interval: str | None = f"{POLL_MINUTES} minutes"

    def start(
        self, writer: DataStreamWriter, spark: SparkSession, name: str
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _use_rocksdb_state_store(spark):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.checkpoint}/{name}"
            )


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame], None],
    config: Schedule,
    name: str,
    read_once: bool = False,
) -> StreamingQuery:
    """Call ``batch_handler`` on each micro-batch of new or updated rows. It must be idempotent.

    Unless ``read_once`` is set, the batch is materialized first. Repeated reads then avoid
    recomputation and run in the caller's session, where adaptive query execution applies.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            batch_handler(batch_df if read_once else materialize(batch_df, spark))

    return config.start(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        spark,
        name,
    )


def start_upsert_stream(
    stream_df: DataFrame, table: Table, keys: Sequence[str], config: Schedule, name: str
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregate by upserting each micro-batch."""
    table.create_if_missing(stream_df.schema)
    return start_foreach_batch(
        stream_df, lambda batch_df: table.upsert(batch_df, keys), config, name
    )


def start_append_stream(
    stream_df: DataFrame,
    storage: Storage,
    config: Schedule,
    name: str,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append every row exactly once to the Parquet directory ``name`` under ``storage``."""
    writer = stream_df.writeStream.format("parquet").options(**storage.options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return config.start(
        writer.option("path", storage.path(name)), stream_df.sparkSession, name
    )


def read_committed_rows(storage: Storage, name: str, schema: StructType) -> DataFrame:
    """Read the committed rows from a directory written by :func:`start_append_stream`."""
    if not storage.exists(name):
        return empty_dataframe(storage.spark, schema)
    return storage.reader().schema(schema).parquet(storage.path(name))


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Keep the first row per key over the lifetime of the stream. Keys default to all columns.

    Spark shuffles every duplicate to the partition that holds its key's state. Each Arrow batch
    is therefore deduplicated locally first, so that a heavily duplicated key does not cause skew.
    """
    keys = list(keys or stream_df.columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices = pa.arange(0, batch.num_rows)
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_index", row_indices
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_index", "min")]
            )
            yield batch.take(first_indices["_index_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )


def process_available_and_stop(*queries: StreamingQuery) -> None:
    """Wait until the queries have processed all available data, then stop them."""
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, unless a state store provider is set."""
    session_conf = spark.conf.getAll
    keys_to_set = (
        set()
        if _STATE_STORE_PROVIDER_KEY in session_conf
        else _ROCKSDB_STATE_STORE_CONF.keys() - session_conf.keys()
    )
    for key in keys_to_set:
        spark.conf.set(key, _ROCKSDB_STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in keys_to_set:
            spark.conf.unset(key)
