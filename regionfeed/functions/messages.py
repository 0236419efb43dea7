"""Column expressions for message structs, severity levels and timeline ordering."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from regionfeed.functions.text import hash_columns
from regionfeed.functions.times import MAX_TIME_SENTINEL, as_column, time_sort_key
from regionfeed.schema import (
    ALERT_FIELDS,
    JSON_MESSAGE,
    LEVELS,
    MESSAGE_FIELDS,
    URGENT_LEVELS,
)


def message_struct(fields: Sequence[str] = MESSAGE_FIELDS) -> Column:
    return F.struct(*fields)


def with_json_keys(messages: Column | str) -> Column:
    """Rename the fields in a message array to the uppercase keys used in the JSON documents."""
    return as_column(messages).cast(ArrayType(JSON_MESSAGE))


def alert_dedup_key() -> Column:
    """Return the deduplication key: the serial number, or a hash of all alert fields if it is null."""
    content_key = F.concat(F.lit("fields:"), F.hex(hash_columns(*ALERT_FIELDS)))
    return F.coalesce(F.concat(F.lit("sn:"), F.col("sn")), content_key)


def is_urgent(level: Column | str = "emrg_step_nm") -> Column:
    return F.coalesce(as_column(level).isin(*URGENT_LEVELS), F.lit(False))


def level_rank(level: Column | str = "emrg_step_nm") -> Column:
    """Return the severity rank from 1 (lowest) to 3, or null for an unknown level."""
    return F.nullif(F.array_position(F.lit(list(LEVELS)), as_column(level)), F.lit(0))


def level_name(rank: Column | str) -> Column:
    return F.get(F.lit(list(LEVELS)), as_column(rank).cast("int") - 1)


def with_sort_keys(messages: Column | str, time_pattern: str | None = None) -> Column:
    """Wrap each array element in a ``(rank, message)`` struct that sorts in timeline order.

    Messages sort oldest first, followed by those without a valid timestamp, then null elements.
    Ties are broken by the message's fields, so the result is independent of input order.
    """

    def add_sort_key(message: Column) -> Column:
        rank = F.when(message.isNull(), MAX_TIME_SENTINEL + 1).otherwise(
            time_sort_key(message["crt_dt"], time_pattern)
        )
        return F.struct(rank.alias("rank"), message.alias("message"))

    return F.transform(messages, add_sort_key)
