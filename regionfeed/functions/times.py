"""Column functions for wall-clock timestamps and ``yyyyMMdd`` date keys.

Timestamps are timezone-naive, and nothing here depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Creation times must match yyyy/M/d H:m:s exactly; zero padding is optional.
_CREATION_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}(?:/[0-9]{1,2}){2} [0-9]{1,2}(?::[0-9]{1,2}){2}\z"
)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Years 1 to 9999, in epoch seconds.
VALID_SECONDS = range(-62_135_596_800, 253_402_300_800)
MAX_TIME_SENTINEL = VALID_SECONDS.stop


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def parse_time(text: Column | str, pattern: str | None = None) -> Column:
    """Parse ``text`` as a creation time, returning null if it is not a valid timestamp.

    ``pattern`` is a Spark datetime pattern for feeds that use a different timestamp format.
    """
    text = as_column(text)
    if pattern:
        return F.try_to_timestamp(text, F.lit(pattern)).cast("timestamp_ntz")
    iso_text = F.replace(text, F.lit("/"), F.lit("-"))
    return F.when(
        text.rlike(_CREATION_TIME_PATTERN), iso_text.try_cast("timestamp_ntz")
    )


def to_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole epoch seconds, rounded down, with no time zone conversion."""
    return F.floor((as_column(timestamp) - F.expr(_EPOCH)).cast("decimal(20,6)")).cast(
        "long"
    )


def from_seconds(seconds: Column | str) -> Column:
    return F.expr(_EPOCH) + as_column(seconds).cast("interval second")


def seconds_to_date(seconds: Column | str) -> Column:
    return from_seconds(seconds).cast("date")


def parse_seconds(text: Column | str, pattern: str | None = None) -> Column:
    """Parse ``text`` with :func:`parse_time` and return epoch seconds."""
    return (parse_time(text, pattern) - F.expr(_EPOCH)).cast("long")


def floor_to_period(seconds: Column | str, period_seconds: int) -> Column:
    """Round ``seconds`` down to a multiple of ``period_seconds``."""
    seconds = as_column(seconds)
    return seconds - F.pmod(seconds, F.lit(period_seconds))


def time_sort_key(text: Column | str, pattern: str | None = None) -> Column:
    """Return a sort key that orders creation times oldest first, with invalid values last."""
    return F.coalesce(parse_seconds(text, pattern), F.lit(MAX_TIME_SENTINEL))


def date_key(date: Column | str) -> Column:
    """Format a date or timestamp as a ``yyyyMMdd`` string."""
    return F.replace(as_column(date).cast("date").cast("string"), F.lit("-"), F.lit(""))


def month_key(date: Column | str) -> Column:
    return F.substring(date_key(date), 1, 6)


def parse_date_key(key: Column | str) -> Column:
    return F.to_date(key, "yyyyMMdd")


def date_key_to_seconds(key: Column | str) -> Column:
    """Convert a ``yyyyMMdd`` date key to epoch seconds at the start of that day."""
    return F.unix_date(parse_date_key(key)).cast("long") * DAY
