"""Forecast daily alert counts per province."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionfeed.functions.times import seconds_to_date
from regionfeed.operators.alerts import get_current_alerts
from regionfeed.operators.regions import explode_distinct_primary_regions
from regionfeed.schema import RECIPIENTS_COLUMN
from regionfeed.scratch import in_scratch_scope, materialize
from regionfeed.sinks.table import Table
from regionfeed.storage import Storage

_BASELINE_DAYS = 28
_HISTORY_DAYS = 56
# Additive smoothing for the weekday ratio, so a sparse history gives a factor near 1.
_PRIOR_ALERTS = 10


@in_scratch_scope
def forecast_volumes(
    landed_df: DataFrame,
    districts_df: DataFrame,
    start_date: date,
    storage: Storage,
    n_days: int = 14,
) -> DataFrame:
    """Forecast ``n_days`` starting at ``start_date``, using only alerts created before that date.

    The forecast is the province's base level multiplied by a nationwide day-of-week factor. Both
    use quantiles of the last eight weeks, because outliers such as storm days would skew a mean.
    ``baseline`` is the simple mean of the last four weeks and ``actual`` is the observed count.
    The mean absolute errors of the forecast and the baseline are written to the ``errors`` table.
    """
    daily_df = _with_weekday_factor(
        materialize(_daily_alert_counts(landed_df, districts_df, start_date, n_days))
    )
    province_window = Window.partitionBy("primary_region")
    adjusted_count = F.when(F.col("is_history"), F.col("n") / F.col("factor"))
    recent_count = F.when(F.col("offset").between(-_BASELINE_DAYS, -1), F.col("n"))
    fitted_df = daily_df.withColumns(
        {
            "quartiles": F.percentile(adjusted_count, [0.25, 0.5, 0.75]).over(
                province_window
            ),
            "baseline": F.sum(recent_count).over(province_window) / _BASELINE_DAYS,
        }
    )
    q1, median, q3 = (F.col("quartiles")[i] for i in range(3))
    trimean = (q1 + 2 * median + q3) / 4
    forecast_df = materialize(
        fitted_df.filter(F.col("offset") >= 0).select(
            "primary_region",
            F.col("day").alias("forecast_day"),
            F.col("n").alias("actual"),
            "baseline",
            (trimean * F.col("factor")).alias("forecast"),
        )
    )
    mae_exprs = [
        F.avg(F.abs(F.col(name) - F.col("actual"))).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    ]
    Table(storage.child("errors")).replace(forecast_df.agg(*mae_exprs))
    return forecast_df


def _daily_alert_counts(
    landed_df: DataFrame, districts_df: DataFrame, start_date: date, n_days: int
) -> DataFrame:
    """Count alerts per province and day, zero-filled; ``offset`` is days since ``start_date``."""
    offsets = F.explode(F.sequence(F.lit(-_HISTORY_DAYS), F.lit(n_days - 1))).alias(
        "offset"
    )
    calendar_df = districts_df.select("primary_region").distinct().select("*", offsets)
    calendar_df = calendar_df.withColumn("day", F.date_add(F.lit(start_date), "offset"))
    exploded_df = explode_distinct_primary_regions(
        get_current_alerts(landed_df, RECIPIENTS_COLUMN)
    )
    counts_df = exploded_df.groupBy(
        "primary_region", seconds_to_date("seconds").alias("day")
    ).agg(F.count("*").alias("n"))
    daily_df = calendar_df.join(counts_df, ["primary_region", "day"], "left").fillna(
        0, ["n"]
    )
    return daily_df.withColumn("weekday", F.weekday("day"))


def _with_weekday_factor(daily_df: DataFrame) -> DataFrame:
    """Add the day-of-week ``factor`` and ``is_history``, true for past days since the first alert."""
    past_df = daily_df.filter(F.col("offset") < 0)
    first_offset = (
        past_df.filter(F.col("n") > 0).agg(F.min("offset")).first()[0] or -_HISTORY_DAYS
    )
    is_history = F.col("offset").between(first_offset, -1)

    national_df = (
        daily_df.filter(is_history)
        .groupBy("offset", "weekday")
        .agg(F.sum("n").alias("n"))
    )
    weekday_df = national_df.groupBy("weekday").agg(
        (F.median("n") + _PRIOR_ALERTS).alias("usual")
    )
    overall_mean = weekday_df.agg(F.avg("usual")).first()[0]
    factors_df = weekday_df.select(
        "weekday", (F.col("usual") / F.lit(overall_mean)).alias("factor")
    )
    joined_df = daily_df.join(factors_df, "weekday", "left").fillna(1.0, ["factor"])
    return joined_df.withColumn("is_history", is_history)
