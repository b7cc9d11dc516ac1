"""Data quality metrics per delivery, and the quality gate that blocks bad ones from publication."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.measures import percent
from meterlake.model import EARLIEST_PLAUSIBLE_START, METER_KEY, SERVICE_POINT_KEY
from meterlake.operators.joins import SMALL_SALT_FACTOR, flag_matched_keys

_HEALTH_COUNTS = (
    "row_count",
    "null_values",
    "zero_values",
    "negative_values",
    "null_starts",
    "early_starts",
    "incomplete_rows",
    "orphan_rows",
)

_DELIVERY_KEY = ("utility_id", "drop_month")
_GATE_METRICS = {
    "nulls": "incomplete_rows",
    "orphans": "orphan_rows",
    "negatives": "negative_values",
}

# Round increases to this precision before comparing, so that floating-point error does not
# fail an increase that is exactly at the threshold.
_INCREASE_DECIMALS = 10


def compute_meter_health(readings: DataFrame) -> DataFrame:
    """Count suspect rows per meter, service point and drop date.

    This is the coarsest grain that still retains the keys needed for linking and lookups.
    """
    value = F.col("value")
    start = F.col("interval_start_ts")
    return readings.groupBy(*METER_KEY, "service_point_id", "drop_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(value.isNull()).alias("null_values"),
        F.count_if(value == 0).alias("zero_values"),
        F.count_if(value < 0).alias("negative_values"),
        F.count_if(start.isNull()).alias("null_starts"),
        F.count_if(start < EARLIEST_PLAUSIBLE_START).alias("early_starts"),
        F.count_if(value.isNull() | start.isNull()).alias("incomplete_rows"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )


def compute_delivery_health(
    meter_health: DataFrame, service_points: DataFrame
) -> DataFrame:
    """Aggregate linked `compute_meter_health` rows by utility and drop date; add `orphan_rows`."""
    flagged = flag_matched_keys(
        meter_health, service_points, SERVICE_POINT_KEY, "listed", SMALL_SALT_FACTOR
    )
    orphan_rows = F.when(F.col("listed"), 0).otherwise(F.col("row_count"))
    return (
        flagged.withColumn("orphan_rows", orphan_rows)
        .groupBy("utility_id", "drop_date")
        .agg(
            *(F.sum(name).alias(name) for name in _HEALTH_COUNTS),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
    )


def evaluate_quality_gate(delivery_health: DataFrame, max_increase: float) -> DataFrame:
    """Evaluate the gate metrics of `compute_delivery_health` per utility and delivery month.

    A metric is marked `failed` when its percentage of rows exceeds that of the utility's previous
    delivery by more than `max_increase` percentage points. A delivery is `promoted` if none fail.
    """
    percentages = [
        percent(F.sum(count_col), F.sum("row_count")).alias(metric)
        for metric, count_col in _GATE_METRICS.items()
    ]
    monthly_metrics = (
        delivery_health.groupBy("utility_id", drop_month().alias("drop_month"))
        .agg(*percentages)
        .unpivot(list(_DELIVERY_KEY), list(_GATE_METRICS), "metric", "current_pct")
    )
    metric_window = Window.partitionBy("utility_id", "metric").orderBy("drop_month")
    increase = F.round(F.col("current_pct") - F.col("previous_pct"), _INCREASE_DECIMALS)
    return (
        monthly_metrics.withColumn(
            "previous_pct", F.lag("current_pct").over(metric_window)
        )
        .withColumn("failed", F.coalesce(increase > max_increase, F.lit(False)))
        .withColumn(
            "promoted", ~F.bool_or("failed").over(Window.partitionBy(*_DELIVERY_KEY))
        )
    )


def is_promoted(gate_results: DataFrame) -> Column:
    """Return a predicate that selects the readings of promoted deliveries.

    There is one delivery per utility and month, so few are blocked. A literal predicate is used
    instead of a join so that it is pushed down to the scan and excluded deliveries are not parsed.
    """
    failures = (
        gate_results.filter("failed")
        .groupBy("utility_id")
        .agg(F.collect_set("drop_month"))
    )
    blocked_conditions = [
        (F.col("utility_id") == utility_id) & drop_month().isin(months)
        for utility_id, months in failures.collect()
    ]
    return ~reduce(operator.or_, blocked_conditions, F.lit(False))


def drop_month() -> Column:
    return F.trunc("drop_date", "month")
