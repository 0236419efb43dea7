"""An append-only Parquet dataset that deduplicates rows on write.

Rows are identified by a ``digest`` hash and partitioned by a ``period``, such as a day, derived
from their content. A row can therefore belong to only one partition, and only that partition's
digests need to be read. The dataset is the only state, which makes appends idempotent: retrying
a partial or completed append writes only the missing rows.
"""

from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regionfeed.operators.relational import (
    broadcast_if_small,
    collect_distinct_values,
    lookup_table,
    empty_dataframe,
)
from regionfeed.storage import Storage, map_in_parallel


def append_new_rows(df: DataFrame, storage: Storage) -> None:
    """Append rows whose digest is not yet stored. ``df`` must be deduplicated and cheap to scan."""
    periods = collect_distinct_values(df, "period")
    if not periods:
        return
    if existing_periods := set(periods) & set(storage.list()):
        stored_digests = (
            storage.reader()
            .schema("digest binary")
            .parquet(*map(storage.path, existing_periods))
        )
        # The stored digests are the larger side, so filter them with a semi join first, using a
        # broadcast where possible to avoid shuffling them.
        duplicates = stored_digests.join(
            broadcast_if_small(df.select("digest")), "digest", "semi"
        )
        df = df.join(lookup_table(duplicates), "digest", "anti")
    with storage.staging() as staging_dir:
        writer = storage.writer(df.hint("rebalance", F.col("period"))).partitionBy(
            "period"
        )
        writer.parquet(storage.path(f"{staging_dir}/new"))

        def move_staged_files(period: str) -> None:
            for path in storage.file_sizes(f"{staging_dir}/new/period={period}"):
                storage.move(path, f"{period}/{basename(path)}")

        map_in_parallel(move_staged_files, periods)


def read_distinct(storage: Storage, schema: StructType) -> DataFrame:
    """Read all stored rows, selecting the columns in ``schema``."""
    if not storage.list():
        return empty_dataframe(storage.spark, schema)
    return (
        storage.reader().schema(schema).parquet(storage.root, recursiveFileLookup=True)
    )
