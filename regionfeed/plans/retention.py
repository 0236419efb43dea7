"""Expire superseded snapshot files without losing messages or breaking catalog links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionfeed.functions.text import hash_columns
from regionfeed.operators.archive import (
    LINE_KEY,
    decode_lines,
    deduplicate_lines,
    get_latest_files,
)
from regionfeed.operators.relational import lookup_table
from regionfeed.schema import CATALOG_KEY, FILE_KEY, MESSAGE_FIELDS, REGION_PAIR
from regionfeed.scratch import materialize, scratch_scope
from regionfeed.sinks.table import Table
from regionfeed.storage import Storage

EXPIRED = "expired"


def retained_archive_table(storage: Storage) -> Table:
    return Table(storage.child("archive"), partition_by="snapshot_date")


def expire_files(lines: DataFrame, catalog: DataFrame, storage: Storage) -> DataFrame:
    """Write the archive, excluding expired files, to :func:`retained_archive_table`.

    That write is atomic and happens last. The returned ``files`` table holds the output of
    :func:`compute_retention_actions`, and ``summary`` holds the count and total size of the
    expired files. Neither input is modified. ``lines`` may be the previous run's retained archive,
    in which case no further files expire.
    """
    is_expired = F.col("action") == EXPIRED
    bytes_freed = F.coalesce(F.sum("n_bytes"), F.lit(0)).alias("bytes_freed")
    with scratch_scope(storage.spark):
        files_df = Table(storage.child("files")).replace(
            compute_retention_actions(lines, catalog)
        )
        expired_df = files_df.filter(is_expired)
        Table(storage.child("summary")).replace(
            expired_df.agg(F.count("*").alias("n_expired"), bytes_freed)
        )
        retained_df = lines.join(
            lookup_table(expired_df.select(*FILE_KEY)), list(FILE_KEY), "anti"
        )
        retained_archive_table(storage).replace(deduplicate_lines(retained_df))
    return files_df


def compute_retention_actions(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``n_bytes``, ``n_last_copies`` and the retention ``action`` for each file.

    A last copy is a message for a region pair that appears in no later file of the same feed and
    date. A file is retained if it is the ``newest``, is ``linked`` from the catalog, contains a
    ``last_copy``, or is ``damaged`` (the contents of an unreadable line cannot be verified).
    Otherwise it is ``expired``. Message hashes are shuffled instead of full messages.
    """
    n_bytes = F.coalesce(F.octet_length("raw_line"), F.lit(0)).cast("long") + 1
    message_hashes = F.transform(
        "messages",
        lambda message: hash_columns(
            *REGION_PAIR, *map(message.getField, MESSAGE_FIELDS)
        ),
    )
    decoded_df = decode_lines(lines.withColumn("n_bytes", n_bytes))
    decoded_df = materialize(
        decoded_df.select(
            *LINE_KEY, "n_bytes", "readable", message_hashes.alias("held")
        )
    )

    hashes_df = decoded_df.select(*FILE_KEY, F.explode("held").alias("listing"))
    last_copies_df = hashes_df.groupBy(*CATALOG_KEY, "listing").agg(
        F.max("run_id").alias("run_id")
    )
    files = deduplicate_lines(decoded_df.drop("held")).groupBy(*FILE_KEY)
    files = files.agg(
        F.sum("n_bytes").alias("n_bytes"), F.bool_and("readable").alias("readable")
    )
    for attributes_df in (
        last_copies_df.groupBy(*FILE_KEY).agg(F.count("*").alias("n_last_copies")),
        get_latest_files(decoded_df).withColumn("is_newest", F.lit(True)),
        catalog.select(*FILE_KEY).distinct().withColumn("is_linked", F.lit(True)),
    ):
        files = files.join(attributes_df, list(FILE_KEY), "left")
    action = (
        F.when(F.col("is_newest"), "newest")
        .when(F.col("is_linked"), "linked")
        .when(F.col("n_last_copies") > 0, "last_copy")
        .when(~F.col("readable"), "damaged")
        .otherwise(EXPIRED)
    )
    actions_df = files.select(
        *FILE_KEY, "n_bytes", "n_last_copies", action.alias("action")
    )
    return actions_df.fillna(0, "n_last_copies")
