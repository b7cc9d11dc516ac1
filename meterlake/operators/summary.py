"""Total, peak and pit (minimum) usage per service point and calendar bucket.

Each summary is a single aggregation with map-side partial aggregation, so even a skewed service
point with a third of all readings costs no more than its share of the scan.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from meterlake.functions import cells
from meterlake.functions.measures import round_usage
from meterlake.functions.periods import DAY, Period
from meterlake.functions.times import to_utc_timestamp_ntz
from meterlake.model import SERVICE_POINT_KEY, UNKNOWN_SERVICE_POINT, UNKNOWN_UTILITY

SUMMARY_KEY = (*SERVICE_POINT_KEY, "bucket_start")
SUMMARY_COLUMNS = (
    *SUMMARY_KEY,
    "bucket_end",
    "total_usage",
    "interval_count",
    "peak_usage_value",
    "peak_usage_ts",
    "pit_usage_value",
    "pit_usage_ts",
)


def summarize(
    readings: DataFrame,
    period: Period = DAY,
    by: Sequence[str] = (),
    extra_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate readings by service point, the `by` columns and start time bucket.

    Ties for peak or pit are broken by earliest arrival. A bucket whose values are all null has a
    total and count of 0 and a null peak and pit. `extra_aggs` maps output column names to
    additional aggregate expressions.
    """
    group_cols, extra_aggs = [*SERVICE_POINT_KEY, *by], extra_aggs or {}
    totals = _partial_aggregates(
        readings,
        period,
        group_cols,
        *(expr.alias(name) for name, expr in extra_aggs.items()),
    )
    return _finalize_summary(totals, group_cols, period.end_of("bucket"), *extra_aggs)


def summarize_periods(readings: DataFrame, periods: Mapping[str, Period]) -> DataFrame:
    """Summarize readings for several periods of a day or longer, labeled by a `period` column.

    The readings are aggregated once by day, then rolled up into the longer buckets.
    """
    if sub_daily := [
        name for name, period in periods.items() if not period.holds_whole_days
    ]:
        raise ValueError(
            f"Periods shorter than a day cannot be combined: {', '.join(sub_daily)}"
        )
    buckets = [
        F.struct(
            F.lit(name).alias("period"),
            period.start_of("day").alias("bucket"),
            period.end_of(period.start_of("day")).alias("last_instant"),
        )
        for name, period in periods.items()
    ]
    group_cols = ["period", *SERVICE_POINT_KEY]
    totals = (
        _partial_aggregates(readings, DAY, SERVICE_POINT_KEY)
        .withColumnRenamed("bucket", "day")
        .select("*", F.inline(F.array(*buckets)))
        .groupBy(*group_cols, "bucket", "last_instant")
        .agg(
            F.sum("usage").alias("usage"),
            F.sum("interval_count").alias("interval_count"),
            F.max("peak").alias("peak"),
            F.min("pit").alias("pit"),
        )
    )
    return _finalize_summary(totals, group_cols, F.col("last_instant"))


def with_time_bucket(readings: DataFrame, period: Period) -> DataFrame:
    """Add the `bucket` start, drop rows with no timestamp and fill null IDs with placeholders."""
    start_ts = F.col("interval_start_ts")
    if isinstance(readings.schema["interval_start_ts"].dataType, StringType):
        parsed_ts = cells.prevent_filter_pushdown(cells.iso_time(start_ts))
        readings = readings.withColumn("interval_start_ts", parsed_ts)
    return (
        readings.filter(start_ts.isNotNull())
        .fillna(
            {"utility_id": UNKNOWN_UTILITY, "service_point_id": UNKNOWN_SERVICE_POINT}
        )
        .withColumn("bucket", period.start_of(start_ts))
    )


def with_usage_date(daily_summary: DataFrame) -> DataFrame:
    """Add `usage_date`, the partition column of stored summaries, if it is missing."""
    if "usage_date" in daily_summary.columns:
        return daily_summary
    return daily_summary.withColumn("usage_date", F.col("bucket_start").cast("date"))


def location_days(daily_summary: DataFrame) -> DataFrame:
    """Return daily rows for known service points, excluding the unlinked readings placeholder."""
    return with_usage_date(daily_summary).filter(
        F.col("service_point_id") != UNKNOWN_SERVICE_POINT
    )


def observed_days(daily_summary: DataFrame) -> DataFrame:
    """Return the `location_days` rows that have at least one non-null reading value."""
    return location_days(daily_summary).filter(F.col("interval_count") > 0)


def _partial_aggregates(
    readings: DataFrame, period: Period, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute partial aggregates per group and bucket that can be rolled up to longer buckets."""

    def build_sort_key(tie_breaker: Column) -> Column:
        sort_key = F.struct(
            "value", tie_breaker.alias("tie_break"), "interval_start_ts"
        )
        return F.when(F.col("value").isNotNull(), sort_key)

    return (
        with_time_bucket(readings, period)
        .groupBy("bucket", *group_cols)
        .agg(
            F.sum("value").alias("usage"),
            F.count("value").alias("interval_count"),
            F.max(build_sort_key(F.bitwise_not("arrival_seq"))).alias("peak"),
            F.min(build_sort_key(F.col("arrival_seq"))).alias("pit"),
            *extra_aggs,
        )
    )


def _finalize_summary(
    totals: DataFrame, group_cols: Sequence[str], bucket_end: Column, *extra_cols: str
) -> DataFrame:
    return totals.select(
        *group_cols,
        to_utc_timestamp_ntz("bucket").alias("bucket_start"),
        to_utc_timestamp_ntz(bucket_end).alias("bucket_end"),
        round_usage(F.coalesce("usage", F.lit(0.0))).alias("total_usage"),
        "interval_count",
        F.col("peak.value").alias("peak_usage_value"),
        to_utc_timestamp_ntz("peak.interval_start_ts").alias("peak_usage_ts"),
        F.col("pit.value").alias("pit_usage_value"),
        to_utc_timestamp_ntz("pit.interval_start_ts").alias("pit_usage_ts"),
        *extra_cols,
    )
