"""Reports on the current state and change history of the link catalog."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionfeed.functions.times import date_key, parse_date_key
from regionfeed.operators.catalog import WRITE_ORDER
from regionfeed.operators.ordering import find_skewed_groups, rank_within_groups
from regionfeed.schema import CATALOG_KEY, POLL_MINUTES


def audit_links(catalog: DataFrame) -> DataFrame:
    """Find each feed's dates that have no entry, or a null, malformed or misdated link.

    Each entry is expanded to the dates before its feed's next entry to detect gaps. A feed has one
    entry per date, so window partition size is bounded by the number of dates.
    """
    day = parse_date_key("snapshot_date")
    next_day = F.lead(day).over(Window.partitionBy("feed_id").orderBy("snapshot_date"))
    date_ranges = catalog.select(
        "feed_id",
        "link",
        F.sequence(day, F.coalesce(F.date_sub(next_day, 1), day)).alias("days"),
    )
    feed_dates = date_ranges.select(
        "feed_id", "link", F.posexplode("days").alias("days_after_entry", "day")
    )

    has_entry = F.col("days_after_entry") == 0
    date = date_key("day")
    linked_date = F.regexp_extract("link", r"/data/([0-9]{8})/file\.json\z", 1)
    problem = (
        F.when(~has_entry, "missing_entry")
        .when(F.col("link").isNull(), "null_link")
        .when(linked_date == "", "bad_link")
        .when(linked_date != date, "wrong_date")
    )
    return feed_dates.select(
        "feed_id",
        date.alias("snapshot_date"),
        problem.alias("problem"),
        F.when(has_entry, F.col("link")).alias("link"),
        F.when(problem == "wrong_date", linked_date).alias("link_date"),
    ).filter(F.col("problem").isNotNull())


def build_link_history(
    updates: DataFrame, overdue_minutes: int = 2 * POLL_MINUTES
) -> DataFrame:
    """Return each catalog write with its validity period and whether the next write was overdue."""
    skewed_groups = find_skewed_groups(updates, CATALOG_KEY)
    writes = rank_within_groups(
        updates.distinct(),
        CATALOG_KEY,
        WRITE_ORDER,
        carry=["link", "updated_at"],
        hot=skewed_groups,
    )
    valid_to = F.col("following.updated_at")
    is_overdue = valid_to - F.col("updated_at") > F.make_dt_interval(
        mins=F.lit(overdue_minutes)
    )
    return writes.select(
        *CATALOG_KEY,
        F.col("pos").cast("int").alias("version"),
        "run_id",
        "link",
        F.col("updated_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        F.coalesce(is_overdue, F.lit(False)).alias("overdue"),
        ((F.col("pos") > 1) & ~F.col("link").eqNullSafe(F.col("previous.link"))).alias(
            "link_changed"
        ),
    )
