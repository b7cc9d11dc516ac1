"""Usage summaries for time buckets and groupings that the app's daily table does not cover."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.periods import DAY, Period
from meterlake.operators.frames import preview
from meterlake.operators.joins import sorted_lookup
from meterlake.operators.standardize import meter_linked_utilities
from meterlake.operators.summary import (
    SUMMARY_COLUMNS,
    SUMMARY_KEY,
    summarize,
    summarize_periods,
)
from meterlake.operators.usage import USAGE_FACT_COLUMNS, usage_fact
from meterlake.plans.layers import Layers
from meterlake.sources.feeds import SUB_DAILY_UTILITY
from meterlake.sources.scratch import Scratch


def summary_hourly(spark: SparkSession, source: str, bucket: str = "hour") -> DataFrame:
    """Summarize usage per location and UTC hour, or any other `bucket` from a second to a year."""
    return summarize(Layers.open(spark, source).values(), Period.named(bucket))


def summary_daily_by_channel(spark: SparkSession, source: str) -> DataFrame:
    """Summarize daily usage per location and channel, separating energy and reactive readings."""
    return summarize(Layers.open(spark, source).values(), DAY, by=["channel"])


def summary_local_days(
    spark: SparkSession,
    source: str,
    utility_id: str = SUB_DAILY_UTILITY,
    time_zone: str = "America/New_York",
) -> DataFrame:
    """Summarize a utility's usage per location and local calendar day in `time_zone`.

    UTC day boundaries split the evening peak. Local days have 23 or 25 hours at DST transitions.
    """
    local_start = F.from_utc_timestamp("interval_start_ts", time_zone)
    readings = Layers.open(spark, source).values(utility_id)
    return summarize(readings.withColumn("interval_start_ts", local_start), DAY)


def summary_calendar_periods(spark: SparkSession, source: str) -> DataFrame:
    """Summarize usage per location by week (Monday to Sunday), month, quarter and year."""
    periods = {unit: Period(unit) for unit in ("week", "month", "quarter", "year")}
    return summarize_periods(Layers.open(spark, source).values(), periods)


def summary_anchored_periods(
    spark: SparkSession,
    source: str,
    week_ends_on: str = "WED",
    year_ends_in: str = "JAN",
) -> DataFrame:
    """Summarize usage per location by billing week, fiscal quarter and fiscal year."""
    periods = {
        "billing_week": Period("week", week_ends_on),
        "fiscal_quarter": Period("quarter", year_ends_in),
        "fiscal_year": Period("year", year_ends_in),
    }
    return summarize_periods(Layers.open(spark, source).values(), periods)


def summary_preview(spark: SparkSession, source: str, rows: int = 5) -> DataFrame:
    """Return the daily summary's row count and first rows in key order, as a post-build check."""
    layers = Layers.open(spark, source)
    layers.pin_daily_summary()
    return preview(layers.daily_summary().select(*SUMMARY_COLUMNS), SUMMARY_KEY, rows)


def usage_fact_preview(spark: SparkSession, source: str, rows: int = 5) -> DataFrame:
    """Return the masked usage fact's row count and earliest arrivals, as a post-build check.

    Counting and ranking use only the sort keys. Full rows are needed only for previewed readings.
    """
    layers = Layers.open(spark, source)
    sort_keys = ["utility_id", "arrival_seq"]
    arrivals = Scratch(spark).keep_packed(
        layers.values(linked=False).select(*sort_keys)
    )
    cutoff_key = (
        arrivals.orderBy(*sort_keys)
        .limit(rows)
        .agg(F.max(F.struct(*sort_keys)))
        .scalar()
    )
    first_readings = layers.intervals(
        linked=False, arrived=F.struct(*sort_keys) <= cutoff_key
    )
    preview_rows = preview(first_readings, sort_keys, rows, total_of=arrivals)
    tables = layers.service_points(), layers.meters(), preview_rows
    fact = usage_fact(
        *tables, to_link=meter_linked_utilities(layers.raw.feeds), join=sorted_lookup
    )
    return fact.select("row_position", *USAGE_FACT_COLUMNS, "total_rows")
