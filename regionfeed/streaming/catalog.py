"""Maintain the link catalog from a stream of updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regionfeed.operators.catalog import upsert_catalog
from regionfeed.sinks.table import Table
from regionfeed.storage import Storage
from regionfeed.streaming.runtime import Schedule, start_foreach_batch


def catalog_table(storage: Storage) -> Table:
    """Return the catalog table, partitioned by month so a batch rewrites only affected months."""
    return Table(
        storage,
        partition_by="month",
        partition_value=F.substring("snapshot_date", 1, 6),
    )


def maintain_catalog(
    updates: DataFrame, catalog: Table, config: Schedule, seed: DataFrame | None = None
) -> StreamingQuery:
    """Upsert each micro-batch into ``catalog``, initializing it from ``seed`` if it does not exist.

    The highest-ranked update wins regardless of arrival order, so stale, duplicate and replayed
    updates have no effect.
    """
    if seed is not None and not catalog.exists():
        catalog.replace(seed)
    catalog.create_if_missing(updates.schema)

    def upsert_batch(batch: DataFrame) -> None:
        catalog.merge(
            batch,
            lambda existing, incoming: upsert_catalog(existing, incoming).drop(
                "action"
            ),
        )

    return start_foreach_batch(updates, upsert_batch, config, "catalog")
