"""Coverage checks for meter readings: gaps, overlaps and reporting lag."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterlake.functions.periods import DAY, Period
from meterlake.functions.times import seconds_between, whole_days_between
from meterlake.model import EARLIEST_PLAUSIBLE_START, METER_KEY, SERIES_KEY
from meterlake.operators.frames import (
    PARTITION_GROUP_COLUMN,
    union_by_name,
    get_grouping_key,
)
from meterlake.sources.scratch import Scratch


def gaps_and_overlaps(intervals: DataFrame, slices: Period = DAY) -> DataFrame:
    """Find gaps and overlaps between the intervals of each meter and channel.

    Each reading's start is compared with the maximum end time of the preceding readings. Series
    in partition groups are small enough to scan within their existing partitions. All others are
    split into time `slices`.
    """
    start = F.col("interval_start_ts")
    end = F.col("interval_end_ts")
    partition_key = get_grouping_key(intervals, SERIES_KEY)
    valid_df = intervals.filter(
        F.col("meter_id").isNotNull()
        & (start >= EARLIEST_PLAUSIBLE_START)
        & (end > start)
    ).select(*partition_key, "arrival_seq", start, end)
    if PARTITION_GROUP_COLUMN not in partition_key:
        valid_df = _with_time_slices(valid_df, slices)
        partition_key = ["slice", *SERIES_KEY]

    window = _preceding_rows_window(partition_key).orderBy(
        start.asc_nulls_first(), "arrival_seq"
    )
    prev_max_end = F.col("covered")
    is_gap = start > prev_max_end
    return (
        valid_df.withColumn("covered", F.max(end).over(window))
        .filter(start != prev_max_end)
        .select(
            "utility_id",
            "arrival_seq",
            "meter_id",
            "channel",
            F.when(is_gap, "gap").otherwise("overlap").alias("kind"),
            F.least(start, prev_max_end).alias("from_ts"),
            F.when(is_gap, start).otherwise(F.least(prev_max_end, end)).alias("to_ts"),
        )
        .withColumn("length_seconds", seconds_between("from_ts", "to_ts"))
    )


def get_latest_reports(readings: DataFrame) -> DataFrame:
    """Return each meter's latest interval start with a non-null value. Supports streaming input."""
    return (
        readings.dropna(subset=["meter_id", "interval_start_ts", "value"])
        .groupBy(*METER_KEY)
        .agg(F.max("interval_start_ts").alias("last_start"))
    )


def compute_reporting_lag(reports: DataFrame, threshold_days: int) -> DataFrame:
    """Compute how many days each meter's last report lags behind its utility's latest report.

    Data arrives in monthly drops, so every meter would look stale against wall-clock time.
    """
    latest_per_utility = reports.groupBy("utility_id").agg(
        F.max("last_start").alias("latest")
    )
    lag_days = whole_days_between("last_start", "latest")
    return reports.join(F.broadcast(latest_per_utility), "utility_id").select(
        *METER_KEY,
        "last_start",
        lag_days.alias("silent_days"),
        (lag_days >= threshold_days).alias("is_silent"),
    )


def _with_time_slices(intervals: DataFrame, slices: Period) -> DataFrame:
    """Add a time `slice` column so that no task has to sort an entire series.

    A window over one row per slice computes the maximum end time of all earlier slices. That value
    is added to each slice as a boundary row with a null start, which sorts first, so the slices
    can be scanned independently.
    """
    sliced = Scratch(intervals.sparkSession).keep_packed(intervals)
    sliced = sliced.withColumn("slice", slices.start_of(F.col("interval_start_ts")))
    max_end = F.max("interval_end_ts")
    boundary_rows = (
        sliced.groupBy(*SERIES_KEY, "slice")
        .agg(max_end.alias("interval_end_ts"))
        .withColumn(
            "interval_end_ts",
            max_end.over(_preceding_rows_window(SERIES_KEY).orderBy("slice")),
        )
    )
    return union_by_name([sliced, boundary_rows])


def _preceding_rows_window(key: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*key).rowsBetween(Window.unboundedPreceding, -1)
