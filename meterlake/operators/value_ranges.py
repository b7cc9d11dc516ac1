"""Detect value drift between each delivery and the last accepted delivery."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.measures import (
    compute_iqr_fences,
    is_outside_fences,
    percent,
    round_usage,
)
from meterlake.operators.deliveries import drop_month
from meterlake.operators.frames import first_per_key, union_by_name
from meterlake.operators.joins import lookup
from meterlake.operators.quantiles import exact_quantiles
from meterlake.sources.scratch import Scratch

_CHANNEL = ("utility_id", "channel")
_KEY = ("utility_id", "drop_month", "channel")
_FENCES = ("lower_fence", "upper_fence")


@dataclass(frozen=True)
class RangeLimits:
    least_count: int
    max_outside_pct: float
    min_ratio: float
    max_ratio: float


def range_verdicts(
    readings: DataFrame, limits: RangeLimits, scratch: Scratch
) -> DataFrame:
    """Check non-zero values against their baseline per utility, delivery month and channel.

    Months are evaluated in order because a blocked delivery cannot serve as a baseline. The
    readings are scanned only once, to count the frequency of each value.
    """
    counts = scratch.keep(
        readings.filter(F.col("value") != 0)
        .groupBy(*_CHANNEL, drop_month().alias("drop_month"), "value")
        .agg(F.count("*").alias("frequency")),
        partition_by=["drop_month"],
    )
    profiles = scratch.keep(_channel_profiles(counts))
    months = sorted(
        month for (month,) in profiles.select("drop_month").distinct().collect()
    )

    results = [profiles.limit(0).withColumn("promoted", F.lit(True))]
    for month in months or [date.max]:
        in_month = F.col("drop_month") == month
        baselines = _latest_baselines(union_by_name(results), limits)
        compared = _compare_to_baselines(
            counts.filter(in_month), profiles.filter(in_month), baselines
        )
        results.append(scratch.keep(_with_verdicts(compared, limits)))
    return union_by_name(results[1:]).drop(*_FENCES)


def _channel_profiles(counts: DataFrame) -> DataFrame:
    """Compute each channel's value count, median absolute value and signed-value IQR fences."""
    quantiles = F.col("quantiles")
    abs_counts = counts.withColumn("value", F.abs("value"))
    parts = [
        counts.groupBy(*_KEY).agg(F.sum("frequency").alias("value_count")),
        exact_quantiles(abs_counts, _KEY, [0.5]).withColumn(
            "typical_value", quantiles[0]
        ),
        exact_quantiles(counts, _KEY, [0.25, 0.75]).withColumns(
            compute_iqr_fences(quantiles[0], quantiles[1])
        ),
    ]
    return _merge_partial_rows(union_by_name(parts).drop("quantiles"))


def _latest_baselines(results: DataFrame, limits: RangeLimits) -> DataFrame:
    eligible = results.filter(
        F.col("promoted") & (F.col("value_count") >= limits.least_count)
    )
    return first_per_key(eligible, _CHANNEL, [F.desc("drop_month")]).selectExpr(
        *_CHANNEL,
        *_FENCES,
        "drop_month AS baseline_month",
        "typical_value AS baseline_value",
    )


def _compare_to_baselines(
    counts: DataFrame, profiles: DataFrame, baselines: DataFrame
) -> DataFrame:
    outlier_count = F.sum(
        F.when(is_outside_fences(F.col("value")), F.col("frequency")).otherwise(0)
    )
    outlier_rates = (
        lookup(
            counts, baselines, _CHANNEL, "inner", spread_by=["value"], nulls_match=True
        )
        .groupBy(*_KEY, "baseline_month", "baseline_value")
        .agg(percent(outlier_count, F.sum("frequency")).alias("outside_pct"))
    )
    return _merge_partial_rows(union_by_name([profiles, outlier_rates]))


def _with_verdicts(compared: DataFrame, limits: RangeLimits) -> DataFrame:
    ratio = F.try_divide("typical_value", "baseline_value")
    median_drifted = ~round_usage(ratio).between(limits.min_ratio, limits.max_ratio)
    too_many_outliers = F.col("outside_pct") > limits.max_outside_pct
    failed = (
        (F.col("value_count") >= limits.least_count)
        & (median_drifted | too_many_outliers)
    ).eqNullSafe(True)
    return compared.select(
        *_KEY,
        *_FENCES,
        "value_count",
        "typical_value",
        "baseline_month",
        ratio.alias("typical_ratio"),
        "outside_pct",
        failed.alias("failed"),
        (~F.bool_or(failed).over(Window.partitionBy("utility_id"))).alias("promoted"),
    )


def _merge_partial_rows(partial_rows: DataFrame) -> DataFrame:
    """Merge rows that each populate a subset of the columns into one row per key."""
    metric_columns = [name for name in partial_rows.columns if name not in _KEY]
    return partial_rows.groupBy(*_KEY).agg(
        *(F.max(name).alias(name) for name in metric_columns)
    )
