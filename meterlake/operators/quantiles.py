"""Exact quantiles of groups that are too large for one task.

Spark's `percentile` keeps every distinct value of a group in one task's memory. However, a
quantile depends only on the one or two values at its rank and the number of preceding values.
Values are therefore assigned to narrow, ordered bins, and each bin that contains no target rank
is collapsed into a single value with the bin's total frequency. `percentile` then processes far
fewer values and still returns the exact result.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.operators.joins import SMALL_SALT_FACTOR, lookup
from meterlake.sources.scratch import materialize

MAX_VALUES_PER_GROUP = 250_000

# Bins per natural-log unit for each pass. The first pass has at most 47,000 bins across all
# doubles, each later pass splits a retained bin into at most 16,384 bins, and a bin in the final
# pass spans only about 2,000 distinct doubles.
_BINS_PER_LOG_UNIT = (2**4, 2**18, 2**32, 2**42)

# Offset that makes the natural logarithm positive, even for the smallest positive double.
_LOG_OFFSET = 746


def value_counts(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute and materialize the `frequency` of each `value` per group, including nulls."""
    return materialize(
        df.groupBy(*group_cols, "value").agg(F.count("*").alias("frequency"))
    )


def exact_quantiles(
    counts: DataFrame,
    group_cols: Sequence[str],
    probabilities: Sequence[float],
    max_values_per_group: int = MAX_VALUES_PER_GROUP,
) -> DataFrame:
    """Compute an array of linearly interpolated `quantiles` per group from `value_counts`."""
    counts = counts.filter(F.col("value").isNotNull())
    for bins_per_log_unit in _BINS_PER_LOG_UNIT:
        if (
            counts.groupBy(*group_cols)
            .count()
            .filter(F.col("count") > max_values_per_group)
            .isEmpty()
        ):
            break
        counts = materialize(
            _collapse_non_quantile_bins(
                counts, group_cols, probabilities, bins_per_log_unit
            )
        )
    quantiles = F.percentile("value", list(probabilities), F.col("frequency"))
    return counts.groupBy(*group_cols).agg(quantiles.alias("quantiles"))


def _collapse_non_quantile_bins(
    counts: DataFrame,
    group_cols: Sequence[str],
    probabilities: Sequence[float],
    bins_per_log_unit: int,
) -> DataFrame:
    binned = counts.withColumn("bin", _log_bin(F.col("value"), bins_per_log_unit))
    bins = binned.groupBy(*group_cols, "bin").agg(
        F.min("value").alias("value"), F.sum("frequency").alias("frequency")
    )

    window = Window.partitionBy(*group_cols)
    next_rank = F.sum("frequency").over(window.orderBy("bin"))
    first_rank = next_rank - F.col("frequency")
    max_rank = F.sum("frequency").over(window) - 1
    contains_target_rank = [
        (F.ceil(p * max_rank) >= first_rank) & (F.floor(p * max_rank) < next_rank)
        for p in probabilities
    ]
    bins = materialize(
        bins.withColumn("wanted", reduce(operator.or_, contains_target_rank))
    )

    target_bin_values = lookup(
        binned,
        bins.filter("wanted").select(*group_cols, "bin"),
        [*group_cols, "bin"],
        "left_semi",
        spread=SMALL_SALT_FACTOR,
        spread_by=["value"],
        nulls_match=True,
    )
    return target_bin_values.unionByName(
        bins.filter(~F.col("wanted")).drop("wanted")
    ).drop("bin")


def _log_bin(value: Column, bins_per_log_unit: int) -> Column:
    """Return a log-scale bin index that is monotonically non-decreasing in `value`."""
    magnitude = F.floor((F.log(F.abs(value)) + _LOG_OFFSET) * float(bins_per_log_unit))
    return F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)
