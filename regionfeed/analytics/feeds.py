"""Feed health reports derived from the response log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionfeed.functions.json_text import JSON_OBJECT_TYPE, get_json_type
from regionfeed.functions.text import hash_columns
from regionfeed.functions.times import (
    MINUTE,
    date_key,
    floor_to_period,
    from_seconds,
    to_seconds,
)
from regionfeed.operators.ordering import rank_within_groups
from regionfeed.operators.pages import (
    BAD_PAYLOAD,
    COMPLETE,
    HTTP_ERROR,
    NO_RESPONSE,
    decode_pages,
    decode_pages_with_schema,
    deduplicate_pages,
    summarize_fetches,
    find_fetch_stops,
    is_page_included,
    select_included_pages,
    summarize_pages,
    extract_page_records,
)
from regionfeed.operators.relational import lookup_table
from regionfeed.schema import (
    ALERT_FIELDS,
    FETCH_KEY,
    JSON_ALERT,
    LISTING_KEY,
    PAGE_KEY,
    PAGE_SIZE,
    POLL_MINUTES,
)
from regionfeed.scratch import in_scratch_scope, materialize


@in_scratch_scope
def judge_fetches(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the stop page, stop reason, record count and completion status of each fetch."""
    return summarize_fetches(
        materialize(summarize_pages(decode_pages(pages, fields=()), page_size))
    )


@in_scratch_scope
def audit_fetch_counts(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Check each complete fetch for records missed or duplicated by changes during pagination."""
    serial_numbers = F.array_compact(F.col("records.sn"))
    summaries = materialize(
        summarize_pages(decode_pages(pages, ["sn"]), page_size, sns=serial_numbers)
    )
    complete_fetches = find_fetch_stops(summaries).filter(
        F.col("stop_reason") == COMPLETE
    )
    stops = lookup_table(
        complete_fetches.select(
            *FETCH_KEY, "last_page", F.col("total_count").alias("last_total")
        )
    )
    included_pages = summaries.join(stops, list(FETCH_KEY)).filter(is_page_included())

    totals = included_pages.groupBy(*FETCH_KEY, "last_total").agg(
        F.min_by("total_count", "page_no").alias("first_total"),
        F.bool_and(F.col("total_count") == F.col("last_total")).alias("is_steady"),
        F.sum("n_records").alias("n_records"),
    )
    records = included_pages.select(*FETCH_KEY, F.explode_outer("sns").alias("sn"))
    duplicate_counts = records.groupBy(*FETCH_KEY).agg(
        (F.count("sn") - F.count_distinct("sn")).alias("n_repeated")
    )
    shortfall = F.col("last_total") - (F.col("n_records") - F.col("n_repeated"))
    return totals.join(duplicate_counts, list(FETCH_KEY)).select(
        *FETCH_KEY,
        "first_total",
        "last_total",
        "n_records",
        "n_repeated",
        shortfall.alias("shortfall"),
        (F.col("is_steady") & (F.col("n_repeated") == 0) & (shortfall == 0)).alias(
            "consistent"
        ),
    )


def compute_daily_health(pages: DataFrame) -> DataFrame:
    """Count requests per fetch day, with failures broken down by type."""
    failure_types = [NO_RESPONSE, HTTP_ERROR, BAD_PAYLOAD, "bad_body"]
    failure = F.coalesce("fault", F.when(~F.col("has_list"), failure_types[-1]))
    classified_pages = decode_pages(pages, fields=()).select(
        *PAGE_KEY,
        F.col("fetched_at").cast("date").alias("fetch_day"),
        failure.alias("failure"),
    )
    return (
        classified_pages.distinct()
        .groupBy("fetch_day")
        .agg(
            F.count_distinct("feed_id").alias("n_feeds"),
            F.count_distinct("fetch_id").alias("n_fetches"),
            F.count("*").alias("n_pages"),
            *(
                F.count_if(F.col("failure") == kind).alias(f"n_{kind}")
                for kind in failure_types
            ),
            (F.count("failure") / F.count("*")).alias("failure_rate"),
        )
    )


def find_missed_polls(
    pages: DataFrame, interval_minutes: int = POLL_MINUTES
) -> DataFrame:
    """Find gaps within a day in which a feed missed one or more scheduled polls."""
    interval = interval_minutes * MINUTE
    fetches = pages.groupBy(*FETCH_KEY).agg(
        floor_to_period(to_seconds(F.min("fetched_at")), interval).alias("tick")
    )
    ticks = (
        fetches.filter(date_key(from_seconds("tick")) == F.col("start_date"))
        .select(*LISTING_KEY, "tick")
        .distinct()
    )
    with_previous_tick = ticks.withColumn(
        "before", F.lag("tick").over(Window.partitionBy(*LISTING_KEY).orderBy("tick"))
    )
    gap_seconds = F.col("tick") - F.col("before")
    return with_previous_tick.filter(gap_seconds > interval).select(
        *LISTING_KEY,
        from_seconds(F.col("before") + interval).alias("first_missed"),
        from_seconds("tick").alias("resumed_at"),
        (gap_seconds / interval - 1).cast("int").alias("n_missed"),
    )


@in_scratch_scope
def changes_between_polls(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the messages added, revised or withdrawn between consecutive complete polls.

    Each record is emitted for the comparisons with both the previous and the next poll, so a
    single aggregation sees both sides. Only hashes of the record contents are shuffled.
    """
    adjacent_polls = lookup_table(_pair_adjacent_polls(pages, page_size))
    records = extract_page_records(
        select_included_pages(pages, adjacent_polls),
        keep=[*PAGE_KEY, "earlier", "later"],
    )
    comparisons = F.array(
        F.struct(F.col("earlier").alias("old"), F.col("fetch_id").alias("new")),
        F.struct(F.col("fetch_id").alias("old"), F.col("later").alias("new")),
    )
    position_and_hash = F.struct(
        "page_no", "pos", hash_columns(*ALERT_FIELDS[1:]).alias("content")
    )
    comparison_rows = (
        records.filter(F.col("sn").isNotNull())
        .select(
            *FETCH_KEY, "sn", "earlier", "later", position_and_hash.alias("listing")
        )
        .select("*", F.inline(comparisons))
        .dropna(subset=["old", "new"])
    )

    def get_content_hash(poll_col: str) -> Column:
        return F.max(F.when(F.col("fetch_id") == F.col(poll_col), F.col("listing")))[
            "content"
        ]

    hash_pairs = comparison_rows.groupBy(*LISTING_KEY, "new", "old", "sn").agg(
        get_content_hash("old").alias("was"), get_content_hash("new").alias("now")
    )
    old_hash, new_hash = F.col("was"), F.col("now")
    change = (
        F.when(old_hash.isNull(), "added")
        .when(new_hash.isNull(), "withdrawn")
        .otherwise("revised")
    )
    return hash_pairs.filter(~old_hash.eqNullSafe(new_hash)).select(
        *LISTING_KEY,
        F.col("new").alias("fetch_id"),
        F.col("old").alias("previous_fetch_id"),
        "sn",
        change.alias("change"),
    )


def _pair_adjacent_polls(pages: DataFrame, page_size: int) -> DataFrame:
    """Return complete fetches that have an ``earlier`` or ``later`` one for their feed and date."""
    stops = find_fetch_stops(summarize_pages(decode_pages(pages, fields=()), page_size))
    complete_fetches = stops.filter(F.col("stop_reason") == COMPLETE).select(
        *FETCH_KEY, "last_page"
    )
    polls = rank_within_groups(
        materialize(complete_fetches), LISTING_KEY, ["fetch_id"], carry=["fetch_id"]
    )
    return polls.filter(F.col("n_rows") > 1).select(
        *complete_fetches.columns,
        F.col("previous.fetch_id").alias("earlier"),
        F.col("following.fetch_id").alias("later"),
    )


def detect_schema_drift(pages: DataFrame) -> DataFrame:
    """Profile the observed record keys and JSON types, and flag whether the schema expects them.

    A duplicate key within a record counts once, with its last value.
    """
    decoded = decode_pages_with_schema(deduplicate_pages(pages), JSON_OBJECT_TYPE)
    records = decoded.select(*LISTING_KEY, F.explode_outer("records").alias("record"))
    fields = records.select(
        *LISTING_KEY, F.explode("record").alias("field_name", "value")
    )
    typed_fields = fields.withColumn("json_type", get_json_type(F.col("value")))
    per_feed = typed_fields.groupBy("field_name", "json_type", *LISTING_KEY).count()
    profile = per_feed.groupBy("field_name", "json_type").agg(
        F.sum("count").alias("n_records"),
        F.count_distinct("feed_id").alias("n_feeds"),
        F.min("start_date").alias("first_date"),
        F.max("start_date").alias("last_date"),
    )
    is_known = F.col("field_name").isin(JSON_ALERT.names)
    return profile.withColumn(
        "expected", is_known & F.col("json_type").isin("string", "null")
    )


def compute_feed_freshness(stops: DataFrame) -> DataFrame:
    """Return the latest complete fetch per feed and date, and count incomplete fetches since."""
    is_complete = F.col("stop_reason") == COMPLETE
    listing_stats = stops.groupBy(*LISTING_KEY).agg(
        F.count("*").alias("n_fetches"),
        F.count_if(is_complete).alias("n_complete"),
        F.max("fetch_id").alias("latest_fetch_id"),
        F.max(F.when(is_complete, F.col("fetch_id"))).alias("last_complete_fetch_id"),
        F.max_by("total_count", F.when(is_complete, F.col("fetch_id"))).alias(
            "total_count"
        ),
    )
    is_after_last_complete = F.coalesce(
        F.col("fetch_id") > F.col("last_complete_fetch_id"), F.lit(True)
    )
    fetches_with_stats = stops.select(*FETCH_KEY).join(
        lookup_table(listing_stats), list(LISTING_KEY)
    )
    freshness = fetches_with_stats.groupBy(*listing_stats.columns).agg(
        F.count_if(is_after_last_complete).alias("n_incomplete_since")
    )
    return freshness.withColumn("needs_refetch", F.col("n_incomplete_since") > 0)
