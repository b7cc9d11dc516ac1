"""Exact and approximate distribution statistics and outlier detection for reading values."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.measures import (
    compute_iqr_fences,
    is_outside_fences,
    percent,
    sum_or_zero,
)
from meterlake.model import READING_KEY, SERIES_KEY
from meterlake.operators.joins import lookup
from meterlake.operators.quantiles import exact_quantiles, value_counts
from meterlake.sources.scratch import materialize

_QUARTILES = (0.25, 0.75)


class ValueDistribution:
    """Exact statistics over all reading values, computed from materialized `value_counts`."""

    def __init__(self, counts: DataFrame):
        self._counts = counts
        quartiles = exact_quantiles(counts, (), (0.25, 0.5, 0.75)).first().quantiles
        self._quartiles = [
            F.lit(q).cast("double") for q in quartiles or (None, None, None)
        ]

    def profile(self) -> DataFrame:
        """Return the min, max, mean, median, and counts of zero and negative values.

        Percentages include readings with a null value in the denominator.
        """
        value = F.col("value")
        _, median, _ = self._quartiles
        mean = F.try_divide(
            F.sum(value * F.col("frequency")), _count_readings_where(value.isNotNull())
        )
        return self._counts.agg(
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            mean.alias("mean_value"),
            median.alias("median_value"),
            _count_readings_where(value == 0).alias("zero_count"),
            percent(_count_readings_where(value == 0), sum_or_zero("frequency")).alias(
                "zero_pct"
            ),
            _count_readings_where(value < 0).alias("negative_count"),
        )

    def outliers(self) -> DataFrame:
        """Return the quartiles, global IQR fences, and the count and percentage of outliers."""
        q1, _, q3 = self._quartiles
        fences = compute_iqr_fences(q1, q3)
        outlier_count = _count_readings_where(is_outside_fences(F.col("value")))
        return self._counts.withColumns(fences).agg(
            q1.alias("q1"),
            q3.alias("q3"),
            *(fence.alias(name) for name, fence in fences.items()),
            outlier_count.alias("outlier_count"),
            percent(outlier_count, sum_or_zero("frequency")).alias("outlier_pct"),
        )


def find_series_outliers(readings: DataFrame) -> DataFrame:
    """Return the readings outside the IQR fences of their own meter and channel."""
    valid_readings = materialize(
        readings.dropna(subset=["meter_id", "value"]).select(*READING_KEY, "value")
    )
    quartiles = exact_quantiles(
        value_counts(valid_readings, SERIES_KEY), SERIES_KEY, _QUARTILES
    )
    fences = quartiles.withColumns(
        compute_iqr_fences(F.col("quantiles")[0], F.col("quantiles")[1])
    )
    with_fences = lookup(
        valid_readings,
        materialize(fences.drop("quantiles")),
        SERIES_KEY,
        nulls_match=True,
    )
    return with_fences.filter(is_outside_fences(F.col("value")))


def estimate_quantiles(
    readings: DataFrame, percentiles: tuple[int, ...], rank_error: float
) -> DataFrame:
    """Compute approximate quantiles per utility and channel by merging per-task sketches."""
    estimates = _approx_quantiles(
        [percentile / 100 for percentile in percentiles], rank_error
    )
    return (
        readings.filter(F.col("value").isNotNull())
        .groupBy("utility_id", "channel")
        .agg(
            F.count("*").alias("value_count"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("*", F.explode("estimates").alias("quantile_pct", "estimate"))
        .select("utility_id", "channel", "quantile_pct", "value_count", "estimate")
    )


def estimate_outliers(readings: DataFrame, rank_error: float) -> DataFrame:
    """Compute approximate quartiles per utility and the exact count outside their IQR fences.

    Quantile sketches depend on merge order. The fences are materialized before counting, so that
    a retried task uses the same ones.
    """
    readings = materialize(readings.select("utility_id", "value"))
    quartiles = _approx_quantiles(list(_QUARTILES), rank_error)
    utility_fences = materialize(
        readings.filter(F.col("value").isNotNull())
        .groupBy("utility_id")
        .agg(
            F.count("*").alias("value_count"),
            quartiles[0].alias("q1"),
            quartiles[1].alias("q3"),
        )
        .withColumns(compute_iqr_fences(F.col("q1"), F.col("q3")))
    )
    outlier_count = F.count_if(is_outside_fences(F.col("value")))
    return (
        readings.join(F.broadcast(utility_fences), "utility_id")
        .groupBy(*utility_fences.columns)
        .agg(
            outlier_count.alias("outlier_count"),
            percent(outlier_count, F.count("*")).alias("outlier_pct"),
        )
    )


def _count_readings_where(condition: Column) -> Column:
    return sum_or_zero(F.when(condition, F.col("frequency")))


def _approx_quantiles(probabilities: list[float], rank_error: float) -> Column:
    """Estimate quantiles at a quarter of `rank_error`, as a margin for merging many sketches."""
    return F.percentile_approx("value", probabilities, math.ceil(4 / rank_error))
