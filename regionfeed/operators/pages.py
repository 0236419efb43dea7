"""Decode logged feed responses and truncate each fetch at its first stop condition.

A *fetch* is one poll of one feed for one date. It starts at page 1 and stops at the first page
that is missing, failed, has no body, has no total count, or reaches the total count. Only the
last of these conditions makes the fetch *complete*.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StructType

from regionfeed.functions.json_text import parse_object, parse_json_strict, tag_json
from regionfeed.operators.relational import (
    with_column_evaluated_once,
    lookup_table,
    get_latest_by_key,
)
from regionfeed.schema import (
    ALERT_FIELDS,
    FETCH_KEY,
    LISTING_KEY,
    PAGE_KEY,
    PAGE_SIZE,
    json_record,
    string_schema,
)

COMPLETE = "complete"
NO_TOTAL = "no_total"
NO_BODY = "no_body"
MISSING_PAGE = "missing_page"
NO_RESPONSE = "no_response"
HTTP_ERROR = "http_error"
BAD_PAYLOAD = "bad_payload"
FAILED_FETCH_REASONS = (MISSING_PAGE, NO_RESPONSE, HTTP_ERROR, BAD_PAYLOAD)


class FailedFetchError(RuntimeError):
    """Raised when a fetch ends at a missing or failed page."""


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate logged pages by page key. The shuffle partitions by page, not by fetch."""
    return pages.dropDuplicates(list(PAGE_KEY))


def decode_pages(pages: DataFrame, fields: Sequence[str] = ALERT_FIELDS) -> DataFrame:
    """Parse each response once and add the following columns.

    - ``fault``: the failure reason, or null for a successful page
    - ``total_count``: the number of records in the whole listing, if the page reports it
    - ``has_body``, ``has_list``: whether ``body`` is non-null, and whether it is an array
    - ``records``: the objects in a successful page's array; never null

    Only the requested alert ``fields`` are parsed, which halves the parsing cost of a count.
    """
    decoded = decode_pages_with_schema(pages, json_record(fields))
    return decoded.withColumn(
        "records", F.col("records").cast(ArrayType(string_schema(fields)))
    )


def decode_pages_with_schema(pages: DataFrame, record_schema: DataType) -> DataFrame:
    """Decode pages like :func:`decode_pages`, using a custom record schema.

    For example, pass ``JSON_OBJECT_TYPE`` to keep all keys of each record.
    """
    envelope_schema = (
        StructType().add("totalCount", LongType()).add("body", ArrayType(record_schema))
    )
    parsed_payload = F.when(
        F.col("status") == 200, parse_object("payload", envelope_schema)
    )
    parsed = with_column_evaluated_once(pages, "_envelope", parsed_payload)

    envelope = F.col("_envelope")
    body = envelope["body"]
    failure_reason = (
        F.when(F.col("status").isNull(), NO_RESPONSE)
        .when(F.col("status") != 200, HTTP_ERROR)
        .when(envelope.isNull(), BAD_PAYLOAD)
    )
    # Only the rare pages without an array are reparsed, to check for a body of another type.
    has_raw_body = parse_json_strict(tag_json("payload"), string_schema(["body"]))[
        "body"
    ].isNotNull()
    has_body = (
        F.when(body.isNotNull(), True)
        .when(envelope.isNull(), False)
        .otherwise(has_raw_body)
    )
    empty_records = F.array().cast(ArrayType(record_schema))
    return parsed.withColumns(
        {
            "fault": failure_reason,
            "total_count": envelope["totalCount"],
            "has_body": has_body,
            "has_list": body.isNotNull(),
            "records": F.coalesce(
                F.when(failure_reason.isNull(), F.array_compact(body)), empty_records
            ),
        }
    ).drop("_envelope")


def explode_records(decoded: DataFrame, keep: Sequence[str] = PAGE_KEY) -> DataFrame:
    """Return one row per record: ``keep``, its 1-based ``pos`` in the page and the alert fields."""
    exploded = decoded.select(
        *keep, F.posexplode_outer("records").alias("pos", "record")
    )
    # posexplode_outer avoids the optimizer's inferred non-empty filter, which builds each array twice.
    return exploded.filter(F.col("pos").isNotNull()).select(
        *keep,
        (F.col("pos") + 1).alias("pos"),
        *(F.col("record")[name].alias(name) for name in ALERT_FIELDS),
    )


def extract_page_records(pages: DataFrame, keep: Sequence[str] = PAGE_KEY) -> DataFrame:
    """Extract the records of each successful page independently. Supports streaming input."""
    return explode_records(decode_pages(pages), keep)


def stop_reason(page_size: int = PAGE_SIZE) -> Column:
    """Return the reason a decoded page ends its fetch, or null if the fetch continues."""
    return (
        F.when(F.col("fault").isNotNull(), F.col("fault"))
        .when(~F.col("has_body"), NO_BODY)
        .when(F.col("total_count").isNull(), NO_TOTAL)
        .when(
            F.col("page_no").cast("long") * page_size >= F.col("total_count"), COMPLETE
        )
    )


def summarize_pages(
    decoded: DataFrame, page_size: int = PAGE_SIZE, **metrics: Column
) -> DataFrame:
    """Return ``stop_reason``, ``total_count``, ``n_records`` and ``metrics`` per distinct page.

    Deduplication runs after the payload is dropped, so the payload is never shuffled.
    """
    return decoded.select(
        *PAGE_KEY,
        stop_reason(page_size).alias("stop_reason"),
        "total_count",
        F.size("records").alias("n_records"),
        *(metric.alias(name) for name, metric in metrics.items()),
    ).distinct()


def find_fetch_stops(summaries: DataFrame, flag_col: str | None = None) -> DataFrame:
    """Return each fetch's ``stop_page``, ``stop_reason``, ``total_count`` and ``last_page``.

    ``total_count`` comes from the stop page, and ``last_page`` is the last page whose records are
    included. The boolean column ``flag_col`` is aggregated per fetch: true if it is true for any
    included page.

    Each page also marks the next page and page 1 as expected; an expected page that is missing is
    a stop condition. Two aggregations then find the first stop, regardless of fetch length.
    """
    page_no = F.col("page_no").cast("long")
    flagged = (F.col(flag_col) if flag_col else F.lit(False)).alias("flagged")
    expected_pages = summaries.select(
        *FETCH_KEY,
        F.struct("stop_reason", "total_count", flagged).alias("page"),
        F.posexplode(F.array(page_no, page_no + 1, F.lit(1))).alias("role", "slot"),
    ).filter(F.col("slot") >= 1)
    page = F.col("page")
    expected_page_no = F.col("slot")
    pages = expected_pages.groupBy(*FETCH_KEY, "slot").agg(
        F.max(F.when(F.col("role") == 0, page)).alias("page")
    )

    reason = F.when(page.isNull(), MISSING_PAGE).otherwise(page["stop_reason"])
    stop = F.struct(
        expected_page_no.cast("int").alias("stop_page"),
        reason.alias("stop_reason"),
        "page.total_count",
    )
    fetches = pages.groupBy(*FETCH_KEY).agg(
        F.min(F.when(reason.isNotNull(), stop)).alias("stop"),
        F.min(F.when(page["flagged"], expected_page_no)).alias("first_flagged"),
    )
    includes_stop_page = F.col("stop.stop_reason").isin(COMPLETE, NO_TOTAL)
    last_page = F.col("stop.stop_page") - F.when(includes_stop_page, 0).otherwise(1)
    flags = (
        [F.coalesce(F.col("first_flagged") <= last_page, F.lit(False)).alias(flag_col)]
        if flag_col
        else []
    )
    return fetches.select(*FETCH_KEY, "stop.*", last_page.alias("last_page"), *flags)


def is_page_included() -> Column:
    """Return whether a page's records are included. Requires its fetch's ``last_page`` column."""
    return F.col("page_no").between(1, F.col("last_page"))


def summarize_fetches(summaries: DataFrame) -> DataFrame:
    """Return each fetch's stop page and reason, ``n_records``, ``n_pages_ignored`` and ``is_complete``.

    ``summaries`` is read twice, so materialize it first.
    """
    stops = lookup_table(find_fetch_stops(summaries).drop("total_count"))
    pages = summaries.select(*PAGE_KEY, "n_records").join(stops, list(FETCH_KEY))
    outcomes = pages.groupBy(*FETCH_KEY, "stop_reason", "stop_page").agg(
        F.sum(F.when(is_page_included(), F.col("n_records")).otherwise(0)).alias(
            "n_records"
        ),
        F.count_if(F.col("page_no") > F.col("stop_page")).alias("n_pages_ignored"),
    )
    return outcomes.withColumn("is_complete", F.col("stop_reason") == COMPLETE)


def get_latest_fetches(stops: DataFrame) -> DataFrame:
    """Return the fetch with the highest ``fetch_id`` for each feed and date."""
    return get_latest_by_key(
        stops.select(*FETCH_KEY, "last_page"), LISTING_KEY, ["fetch_id"]
    )


def select_included_pages(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return each fetch's deduplicated pages up to ``last_page``, with its other columns."""
    return deduplicate_pages(
        pages.join(fetches, list(FETCH_KEY)).filter(is_page_included())
    ).drop("last_page")


def truncate_fetches(
    pages: DataFrame,
    on_error: Literal["fail", "partial"] = "fail",
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the included pages, each with its fetch's ``stop_reason`` and ``is_complete``.

    Raises :class:`FailedFetchError` if a fetch ends at a missing or failed page. With
    ``on_error="partial"``, the pages before the failure are kept instead.
    """
    if on_error not in ("fail", "partial"):
        raise ValueError(f"on_error must be 'fail' or 'partial', not {on_error!r}")
    stops = lookup_table(
        find_fetch_stops(summarize_pages(decode_pages(pages, fields=()), page_size))
    )
    if on_error == "fail":
        raise_for_failed_fetches(stops)
    included_pages = select_included_pages(
        pages, stops.select(*FETCH_KEY, "last_page", "stop_reason")
    )
    return included_pages.withColumn("is_complete", F.col("stop_reason") == COMPLETE)


def raise_for_failed_fetches(stops: DataFrame) -> None:
    failed = stops.filter(F.col("stop_reason").isin(*FAILED_FETCH_REASONS)).first()
    if failed:
        raise FailedFetchError(
            f"Fetch {failed.fetch_id} of feed {failed.feed_id} for {failed.start_date} "
            f"ended at page {failed.stop_page}: {failed.stop_reason}"
        )


def failed_pages(summaries: DataFrame) -> DataFrame:
    """Return the failed pages with their failure ``reason``."""
    failed = summaries.filter(F.col("stop_reason").isin(*FAILED_FETCH_REASONS))
    return failed.select(*PAGE_KEY, F.col("stop_reason").alias("reason"))
