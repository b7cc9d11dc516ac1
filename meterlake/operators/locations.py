"""Per-location usage analytics built on the daily summary.

The summary has one row per location and day, regardless of reading volume. The size of each
location's window or median input is therefore bounded by the number of days.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.measures import round_usage
from meterlake.model import SERVICE_POINT_KEY
from meterlake.operators.frames import top_n_per_key
from meterlake.operators.privacy import mask
from meterlake.operators.summary import location_days, observed_days

# A weekly mean at or below this threshold is too close to zero to use as a baseline.
_MIN_BASELINE_USAGE = 0.000001


def daily_profile(daily_summary: DataFrame) -> DataFrame:
    """Return every day of each month a location appears in; days without data have null usage."""
    metrics = ("total_usage", "peak_usage_value", "pit_usage_value")
    map_entry = F.struct("usage_date", F.struct("interval_count", *metrics))
    location_months = (
        location_days(daily_summary)
        .groupBy(*SERVICE_POINT_KEY, F.trunc("usage_date", "month").alias("month"))
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("days"))
    )
    day_metrics = F.try_element_at("days", F.col("usage_date"))
    interval_count = F.coalesce(day_metrics["interval_count"], F.lit(0))
    return location_months.withColumn(
        "usage_date", F.explode(F.sequence("month", F.last_day("month")))
    ).select(
        *SERVICE_POINT_KEY,
        "usage_date",
        (interval_count > 0).alias("has_data"),
        interval_count.alias("interval_count"),
        *(
            F.when(interval_count > 0, day_metrics[name]).alias(name)
            for name in metrics
        ),
    )


def fill_date_range(
    location_summary: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one location's metrics for every day in a range; days without data have null usage."""
    dates = F.sequence(F.lit(start_date), F.lit(end_date))
    calendar = location_summary.sparkSession.tvf.explode(dates).toDF("usage_date")
    interval_count = F.coalesce("interval_count", F.lit(0))
    extrema_columns = [
        f"{prefix}_usage_{suffix}"
        for prefix in ("peak", "pit")
        for suffix in ("value", "ts")
    ]
    return calendar.join(location_summary, "usage_date", "left").select(
        "usage_date",
        (interval_count > 0).alias("has_data"),
        interval_count.alias("interval_count"),
        *(
            F.when(interval_count > 0, F.col(name)).alias(name)
            for name in ("total_usage", *extrema_columns)
        ),
    )


def daily_peaks(single_day_summary: DataFrame) -> DataFrame:
    """Return each location's peak reading, its start time and the total usage for one day."""
    return observed_days(single_day_summary).select(
        *SERVICE_POINT_KEY, "peak_usage_value", "peak_usage_ts", "total_usage"
    )


def lowest_usage(daily_summary: DataFrame, n: int, min_days: int) -> DataFrame:
    """Return the `n` locations per utility with the lowest mean daily usage.

    Locations with fewer than `min_days` days of data are excluded.
    """
    location_stats = (
        observed_days(daily_summary)
        .groupBy(*SERVICE_POINT_KEY)
        .agg(
            F.count("*").alias("days_with_data"),
            F.avg("total_usage").alias("mean_daily_usage"),
            F.min("pit_usage_value").alias("lowest_pit"),
        )
        .filter(F.col("days_with_data") >= min_days)
    )
    order_by = [round_usage("mean_daily_usage"), "service_point_id"]
    return top_n_per_key(
        location_stats, ["utility_id"], order_by, n, "usage_rank"
    ).select("utility_id", "usage_rank", *location_stats.drop("utility_id").columns)


def zero_streaks(daily_summary: DataFrame, min_days: int) -> DataFrame:
    """Find runs of at least `min_days` consecutive days on which a location only read 0."""
    zero_days = location_days(daily_summary).filter(
        (F.col("peak_usage_value") == 0) & (F.col("pit_usage_value") == 0)
    )
    # Gaps and islands: date minus row number is constant within a run, so it identifies the run.
    row_number = F.row_number().over(
        Window.partitionBy(*SERVICE_POINT_KEY).orderBy("usage_date")
    )
    return (
        zero_days.withColumn("run", F.unix_date("usage_date") - row_number)
        .groupBy(*SERVICE_POINT_KEY, "run")
        .agg(
            F.min("usage_date").alias("first_date"),
            F.max("usage_date").alias("last_date"),
            F.count("*").alias("day_count"),
        )
        .filter(F.col("day_count") >= min_days)
        .drop("run")
    )


def weekly_trend(daily_summary: DataFrame) -> DataFrame:
    """Compare each observed day's rolling mean over seven calendar days with the prior week's."""
    location_window = Window.partitionBy(*SERVICE_POINT_KEY).orderBy("day_number")
    current_week = location_window.rangeBetween(-6, 0)
    prior_week = location_window.rangeBetween(-13, -7)
    baseline = F.col("prior_week_mean")
    return (
        observed_days(daily_summary)
        .withColumn("day_number", F.unix_date("usage_date"))
        .select(
            *SERVICE_POINT_KEY,
            "usage_date",
            "total_usage",
            F.count("*").over(current_week).alias("week_days"),
            F.avg("total_usage").over(current_week).alias("week_mean"),
            F.avg("total_usage").over(prior_week).alias("prior_week_mean"),
        )
        .withColumn(
            "week_ratio",
            F.when(baseline > _MIN_BASELINE_USAGE, F.col("week_mean") / baseline),
        )
    )


def top_usage_ranges(
    daily_summary: DataFrame, service_points: DataFrame, n: int, min_days: int
) -> DataFrame:
    """Return the top `n` locations per ZIP region by median daily usage range (max minus min)."""
    daily_range = F.col("peak_usage_value") - F.col("pit_usage_value")
    location_stats = (
        daily_summary.filter(F.col("peak_usage_ts") != F.col("pit_usage_ts"))
        .groupBy(*SERVICE_POINT_KEY)
        .agg(
            F.count("*").alias("day_count"),
            round_usage(F.median(daily_range)).alias("median_swing"),
            F.count_if(F.col("pit_usage_value") < 0).alias("export_days"),
        )
        .filter(F.col("day_count") >= min_days)
    )
    regions = mask(service_points).select(*SERVICE_POINT_KEY, "zip").dropna()
    candidates = location_stats.join(regions, list(SERVICE_POINT_KEY))
    order_by = [F.desc("median_swing"), *SERVICE_POINT_KEY]
    return top_n_per_key(candidates, ["zip"], order_by, n, "site_rank").select(
        "zip", "site_rank", *location_stats.columns
    )
