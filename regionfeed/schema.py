"""Column names, domain constants and table schemas. Schemas are never inferred."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Alert fields: serial number, creation time, message text, emergency level, disaster category
# and recipient list. Names are lowercase in tables and uppercase in JSON documents.
MESSAGE_FIELDS = ("sn", "crt_dt", "msg_cn", "emrg_step_nm", "dst_se_nm")
RECIPIENTS_COLUMN = "rcptn_rgn_nm"
ALERT_FIELDS = (*MESSAGE_FIELDS, RECIPIENTS_COLUMN)

REGION_PAIR = ("primary_region", "secondary_region")
LANDING_ORDER = ("landed_at", "record_id")
LISTING_KEY = ("feed_id", "start_date")
FETCH_KEY = (*LISTING_KEY, "fetch_id")
PAGE_KEY = (*FETCH_KEY, "page_no")
CATALOG_KEY = ("feed_id", "snapshot_date")
FILE_KEY = (*CATALOG_KEY, "run_id")

# Wildcard region name, meaning "all".
ALL_REGIONS = "전체"
# Emergency levels from lowest to highest: notice, urgent, critical.
LEVELS = ("안내", "긴급", "위급")
URGENT_LEVELS = LEVELS[1:]
# Fallback category ("other") for alerts that match no specific category.
CATCH_ALL_CATEGORY = "기타"

PAGE_SIZE = 30
POLL_MINUTES = 10
# Time zone of creation times and start dates.
FEED_TIME_ZONE = "Asia/Seoul"


@dataclass(frozen=True)
class Dialect:
    """Format options for a feed's recipient lists and creation times.

    ``time_pattern`` is a Spark datetime pattern. The default format is ``yyyy/M/d H:m:s``.
    """

    separator: str = ","
    all_label: str = ALL_REGIONS
    time_pattern: str | None = None


def _build_struct(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def _string_fields(names: Iterable[str]) -> dict[str, DataType]:
    return dict.fromkeys(names, StringType())


def string_schema(fields: Iterable[str]) -> StructType:
    return _build_struct(**_string_fields(fields))


def json_record(fields: Iterable[str]) -> StructType:
    """Build a :func:`string_schema` with the uppercase field names used in JSON documents."""
    return string_schema(map(str.upper, fields))


MESSAGE = string_schema(MESSAGE_FIELDS)
JSON_MESSAGE = json_record(MESSAGE_FIELDS)
ALERT = string_schema(ALERT_FIELDS)
JSON_ALERT = json_record(ALERT_FIELDS)

LANDED_ALERTS_SCHEMA = _build_struct(
    record_id=LongType(),
    **_string_fields(ALERT_FIELDS),
    start_date=StringType(),
    landed_at=TimestampNTZType(),
)
ALERT_HISTORY_SCHEMA = _build_struct(
    **_string_fields(ALERT_FIELDS),
    created_day=DateType(),
    sources=ArrayType(StringType()),
)
API_PAGES_SCHEMA = _build_struct(
    feed_id=LongType(),
    start_date=StringType(),
    fetch_id=LongType(),
    page_no=IntegerType(),
    fetched_at=TimestampNTZType(),
    status=IntegerType(),
    payload=StringType(),
)
RECORD_LINES_SCHEMA = _build_struct(
    line_id=LongType(), file_name=StringType(), raw_line=StringType()
)
TIMELINE_CHUNKS_SCHEMA = _build_struct(
    chunk_id=LongType(),
    start_date=StringType(),
    **_string_fields(REGION_PAIR),
    messages=ArrayType(MESSAGE),
)
TIMELINE_ENTRIES_SCHEMA = _build_struct(
    start_date=StringType(),
    **_string_fields(REGION_PAIR),
    pos=IntegerType(),
    **_string_fields(MESSAGE_FIELDS),
    action=StringType(),
)
SNAPSHOT_LINES_SCHEMA = _build_struct(
    feed_id=LongType(),
    snapshot_date=StringType(),
    run_id=LongType(),
    line_no=IntegerType(),
    raw_line=StringType(),
)
# A block's messages start at byte_offset. A line's last block also stores the line's byte range.
BLOCK_INDEX_SCHEMA = _build_struct(
    snapshot_date=StringType(),
    line_no=IntegerType(),
    **_string_fields(REGION_PAIR),
    hour=LongType(),
    messages_before=LongType(),
    n_messages=LongType(),
    byte_offset=LongType(),
    byte_length=LongType(),
    line_offset=LongType(),
    line_length=LongType(),
)
BUNDLE_INDEX_SCHEMA = _build_struct(
    snapshot_date=StringType(),
    feed_id=LongType(),
    run_id=LongType(),
    line_no=IntegerType(),
    **_string_fields(REGION_PAIR),
    n_messages=LongType(),
    byte_offset=LongType(),
    byte_length=LongType(),
)
LINKS_SCHEMA = _build_struct(
    snapshot_date=StringType(),
    link=StringType(),
    updated_at=TimestampNTZType(),
    run_id=LongType(),
)
FEED_LINKS_SCHEMA = StructType(
    [StructField("feed_id", LongType()), *LINKS_SCHEMA.fields]
)
DISTRICTS_SCHEMA = _build_struct(
    district_id=LongType(), **_string_fields(REGION_PAIR), population=LongType()
)
FEED_STATUS_SCHEMA = _build_struct(
    feed_id=LongType(),
    start_date=StringType(),
    n_fetches=LongType(),
    n_complete=LongType(),
    latest_fetch_id=LongType(),
    last_complete_fetch_id=LongType(),
    total_count=LongType(),
    n_incomplete_since=LongType(),
    needs_refetch=BooleanType(),
)
NOTIFICATIONS_SCHEMA = _build_struct(
    sn=StringType(), district_id=LongType(), **_string_fields(REGION_PAIR)
)

TABLE_SCHEMAS = {
    "alerts": LANDED_ALERTS_SCHEMA,
    "api_pages": API_PAGES_SCHEMA,
    "record_lines": RECORD_LINES_SCHEMA,
    "timeline_chunks": TIMELINE_CHUNKS_SCHEMA,
    "snapshot_lines": SNAPSHOT_LINES_SCHEMA,
    "link_catalog": FEED_LINKS_SCHEMA,
    "link_updates": FEED_LINKS_SCHEMA,
    "districts": DISTRICTS_SCHEMA,
}
