"""Content and data quality reports for the published snapshot files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionfeed.functions.messages import with_sort_keys
from regionfeed.functions.times import (
    MAX_TIME_SENTINEL,
    DAY,
    floor_to_period,
    date_key_to_seconds,
    parse_seconds,
)
from regionfeed.operators.archive import (
    LINE_KEY,
    decode_lines,
    explode_messages,
    get_file_versions,
)
from regionfeed.operators.relational import (
    with_column_evaluated_once,
    lookup_table,
    get_latest_by_key,
)
from regionfeed.schema import CATALOG_KEY, FILE_KEY, REGION_PAIR


def audit_files(lines: DataFrame) -> DataFrame:
    """Count malformed or unsorted lines, duplicate regions and invalid or off-day times by file."""
    per_line = _compute_line_metrics(lines)
    metric_cols = ["n_messages", "n_bad_time", "n_other_day", "n_unsorted"]
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_cols]
    per_pair = per_line.groupBy(*FILE_KEY, "readable", *REGION_PAIR).agg(
        F.count("*").alias("n_lines"), *sums
    )
    is_readable = F.col("readable")
    per_file = per_pair.groupBy(*FILE_KEY).agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum(F.when(is_readable, 0).otherwise(F.col("n_lines"))).alias("n_unreadable"),
        F.sum(F.when(is_readable, F.col("n_lines") - 1).otherwise(0)).alias(
            "n_repeated_pairs"
        ),
        *sums,
    )
    return per_file.withColumn(
        "sound",
        F.greatest("n_unreadable", "n_repeated_pairs", "n_bad_time", "n_unsorted") == 0,
    )


def _compute_line_metrics(lines: DataFrame) -> DataFrame:
    """Return one row of metrics per distinct line, so that message text is not shuffled."""
    times = F.transform("messages", lambda message: parse_seconds(message["crt_dt"]))
    with_times = with_column_evaluated_once(
        decode_lines(lines), "times", F.array_compact(times)
    )
    with_times = with_column_evaluated_once(
        with_times, "midnight", date_key_to_seconds("snapshot_date")
    )
    other_day_times = F.filter(
        "times", lambda time: floor_to_period(time, DAY) != F.col("midnight")
    )
    return with_times.select(
        *LINE_KEY,
        "readable",
        *REGION_PAIR,
        F.array_size("messages").alias("n_messages"),
        (F.array_size("messages") - F.array_size("times")).alias("n_bad_time"),
        F.array_size(other_day_times).alias("n_other_day"),
        (F.col("times") != F.sort_array("times")).cast("int").alias("n_unsorted"),
    ).distinct()


def find_dropped_messages(lines: DataFrame) -> DataFrame:
    """Find messages in an earlier file version but not the final one, per feed, date and region."""
    overwritten = get_file_versions(lines).filter(
        F.col("first_run_id") < F.col("final_run_id")
    )
    versions = lines.join(
        lookup_table(overwritten.drop("first_run_id")), list(CATALOG_KEY)
    )
    key_cols = [*CATALOG_KEY, *REGION_PAIR, "sn", "final_run_id"]
    order_cols = ["run_id", "line_no", "pos"]
    messages = explode_messages(decode_lines(versions)).filter(F.col("sn").isNotNull())
    latest_messages = get_latest_by_key(
        messages.select(*key_cols, *order_cols, "crt_dt", "msg_cn"),
        key_cols,
        order_cols,
    )
    return latest_messages.filter(F.col("run_id") < F.col("final_run_id")).select(
        *CATALOG_KEY,
        *REGION_PAIR,
        "sn",
        F.col("run_id").alias("last_run_id"),
        "final_run_id",
        "crt_dt",
        "msg_cn",
    )


def dangling_entries(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Find catalog entries that have a null link or no matching file for their run."""
    files = lines.select(*FILE_KEY).distinct().withColumn("has_file", F.lit(True))
    no_link = F.col("link").isNull()
    no_file = F.col("has_file").isNull()
    dangling = catalog.join(files, list(FILE_KEY), "left").filter(no_link | no_file)
    problem = F.when(no_link, "null_link").otherwise("no_file")
    return dangling.select(*catalog.columns, problem.alias("problem"))


def get_latest_published_messages(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the latest message per date and region from the files that the catalog links to."""
    linked_files = catalog.filter(F.col("link").isNotNull()).select(*FILE_KEY)
    published_lines = decode_lines(lines.join(linked_files, list(FILE_KEY), "semi"))
    valid_messages = F.filter(
        with_sort_keys("messages"), lambda entry: entry["rank"] < MAX_TIME_SENTINEL
    )
    per_line = (
        with_column_evaluated_once(published_lines, "timed", valid_messages)
        .filter(F.size("timed") > 0)
        .select(
            *LINE_KEY,
            *REGION_PAIR,
            F.size("timed").alias("n"),
            F.array_max("timed").alias("latest"),
        )
        .distinct()
    )
    per_region = per_line.groupBy("snapshot_date", *REGION_PAIR).agg(
        F.count_distinct("feed_id").alias("n_feeds"),
        F.sum("n").alias("n_messages"),
        F.max("latest").alias("latest"),
    )
    return per_region.select(
        "snapshot_date", *REGION_PAIR, "n_feeds", "n_messages", "latest.message.*"
    )
