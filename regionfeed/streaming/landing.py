"""Deduplicate overlapping polls into an append-only table of alert records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from regionfeed.functions.text import hash_columns
from regionfeed.functions.times import date_key, parse_time
from regionfeed.operators.pages import decode_pages
from regionfeed.schema import ALERT, ALERT_FIELDS, API_PAGES_SCHEMA, PAGE_KEY
from regionfeed.scratch import materialize
from regionfeed.sinks.distinct_rows import append_new_rows, read_distinct
from regionfeed.storage import Storage
from regionfeed.streaming.runtime import Schedule, start_foreach_batch

ALERTS, FAILED_PAGES = "alerts", "failed_pages"
_FAILED_PAGE_SCHEMA = StructType(list(API_PAGES_SCHEMA.fields)).add("fault", "string")


def land_new_alerts(
    pages: DataFrame,
    storage: Storage,
    config: Schedule,
    extra_keys: Sequence[str] = (),
    time_pattern: str | None = None,
) -> StreamingQuery:
    """Append deduplicated records from valid pages to ``alerts``, partitioned by creation date.

    Failed pages go to ``failed_pages``, partitioned by month. Revised records are appended as new
    rows, and withdrawn records are retained. ``extra_keys`` lists page columns, such as
    ``start_date``, to store and include in the deduplication key. Neither ``extra_keys`` nor
    ``time_pattern`` may change over the lifetime of the tables.

    Each task deduplicates before the shuffle, so heavily duplicated records do not cause skew. The
    stream is stateless: each batch is compared with the stored digests for its creation dates, so
    neither a replay nor a lost checkpoint produces duplicates.
    """
    rows = decode_pages(pages).select(
        *extra_keys,
        F.when(F.col("fault").isNotNull(), F.struct(*_FAILED_PAGE_SCHEMA.names)).alias(
            "page"
        ),
        F.explode_outer("records").alias("record"),
    )

    def append_batch(batch: DataFrame) -> None:
        deduplicated = materialize(batch.distinct(), storage.spark)
        alerts = deduplicated.dropna(subset="record").select(*extra_keys, "record.*")
        creation_date = F.coalesce(
            date_key(parse_time("crt_dt", time_pattern)), F.lit("undated")
        )
        key_cols = {
            "period": creation_date,
            "digest": _hash_columns([*extra_keys, *ALERT_FIELDS]),
        }
        append_new_rows(alerts.withColumns(key_cols), storage.child(ALERTS))

        failed_pages = (
            deduplicated.dropna(subset="page")
            .select("page.*")
            .dropDuplicates(list(PAGE_KEY))
        )
        key_cols = {
            "period": F.substring("start_date", 1, 6),
            "digest": _hash_columns(PAGE_KEY),
        }
        append_new_rows(failed_pages.withColumns(key_cols), storage.child(FAILED_PAGES))

    return start_foreach_batch(rows, append_batch, config, "landing", read_once=True)


def read_alerts(storage: Storage, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Read the records written by :func:`land_new_alerts`, given the same ``extra_keys``."""
    schema = StructType(
        [*(API_PAGES_SCHEMA[name] for name in extra_keys), *ALERT.fields]
    )
    return read_distinct(storage.child(ALERTS), schema)


def read_failed_pages(storage: Storage) -> DataFrame:
    """Read the quarantined responses, including their status, payload and ``fault``."""
    return read_distinct(storage.child(FAILED_PAGES), _FAILED_PAGE_SCHEMA)


def _hash_columns(col_names: Sequence[str]) -> Column:
    return hash_columns(*(F.col(name).cast("string") for name in col_names))
