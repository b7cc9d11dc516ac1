"""Analytical queries over the usage layers for the app, dashboards and grid planners."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.times import inclusive_date_range
from meterlake.operators import load, locations, rollups
from meterlake.plans.layers import Layers, daily_summary_table
from meterlake.sources.feeds import SUB_DAILY_UTILITY
from meterlake.sources.warehouse import Warehouse


def location_usage_lookup(
    spark: SparkSession,
    source: str,
    utility_id: str,
    service_point_id: str,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Return one location's daily total, peak and minimum usage over a date range.

    Reads only the stored summary's partitions for that utility and range. Nothing is rebuilt.
    """
    if last_day < first_day:
        raise ValueError("The last day is before the first")
    summary = daily_summary_table(Warehouse(spark, source))
    partitions = (
        summary.partition_folder(day, utility_id)
        for day in inclusive_date_range(first_day, last_day)
    )
    rows = _filter_by_service_point(
        summary.read_folders(summary.stored_folders(partitions)), service_point_id
    )
    id_columns = F.lit(utility_id).alias("utility_id"), F.lit(service_point_id).alias(
        "service_point_id"
    )
    return locations.fill_date_range(rows, first_day, last_day).select(*id_columns, "*")


def location_daily_profile(
    spark: SparkSession, source: str, service_point_id: str | None = None
) -> DataFrame:
    """Return each location's daily usage by month, reporting gaps as missing rather than 0."""
    summary = Layers.open(spark, source).daily_summary()
    return locations.daily_profile(_filter_by_service_point(summary, service_point_id))


def peak_on_day(
    spark: SparkSession,
    source: str,
    today: date = date(2024, 3, 16),
    service_point_id: str | None = None,
) -> DataFrame:
    """Return the time of peak usage on the day before `today`, for one or all locations."""
    summary = Layers.open(spark, source).daily_summary(on=today - timedelta(days=1))
    return locations.daily_peaks(_filter_by_service_point(summary, service_point_id))


def lowest_usage_locations(
    spark: SparkSession, source: str, count: int = 20, min_days: int = 7
) -> DataFrame:
    """Rank each utility's locations by lowest daily usage, to find faults or on-site generation."""
    return locations.lowest_usage(
        Layers.open(spark, source).daily_summary(), count, min_days
    )


def zero_usage_streaks(
    spark: SparkSession, source: str, min_days: int = 3
) -> DataFrame:
    """Find consecutive zero-usage days per location, a sign of vacancy or a failed meter."""
    return locations.zero_streaks(Layers.open(spark, source).daily_summary(), min_days)


def rolling_usage_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compute each location's seven-day rolling mean usage and its week-over-week change."""
    return locations.weekly_trend(Layers.open(spark, source).daily_summary())


def der_siting_screen(
    spark: SparkSession, source: str, count: int = 5, min_days: int = 3
) -> DataFrame:
    """Shortlist sites for distributed energy resources by widest daily usage range per region."""
    layers = Layers.open(spark, source)
    return locations.top_usage_ranges(
        layers.daily_summary(), layers.service_points(), count, min_days
    )


def usage_dashboard_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate usage by utility, month, state and meter type, with subtotals."""
    return rollups.dashboard_rollup(**Layers.open(spark, source).standardized())


def hourly_load_shape(
    spark: SparkSession, source: str, utility_id: str = SUB_DAILY_UTILITY
) -> DataFrame:
    """Return each location's typical energy use for every UTC hour of the day."""
    return load.load_shapes(
        load.hourly_energy(Layers.open(spark, source).values(utility_id))
    )


def system_peak_contributors(
    spark: SparkSession,
    source: str,
    utility_id: str = SUB_DAILY_UTILITY,
    count: int = 10,
) -> DataFrame:
    """Find each month's system peak hour and its top contributing locations."""
    hourly = load.hourly_energy(Layers.open(spark, source).values(utility_id))
    return load.peak_contributors(hourly, count)


def _filter_by_service_point(
    rows: DataFrame, service_point_id: str | None
) -> DataFrame:
    if service_point_id is None:
        return rows
    return rows.filter(F.col("service_point_id") == service_point_id)
