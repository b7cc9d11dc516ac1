"""Aggregates and ratios that apply the same conventions across all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Readings have at most three decimal places. Rounding to six preserves them and removes the
# floating-point error from summing doubles in nondeterministic partition order.
USAGE_DECIMALS = 6

# Tukey's rule: outliers lie more than this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5


def round_usage(amount: Column | str) -> Column:
    return F.round(amount, USAGE_DECIMALS)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum a group's non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))


def sum_usage(amount: Column | str) -> Column:
    return round_usage(sum_or_zero(amount))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is zero."""
    return F.try_divide(100.0 * numerator, denominator)


def compute_iqr_fences(q1: Column, q3: Column) -> dict[str, Column]:
    """Return the `lower_fence` and `upper_fence` columns for the given quartiles."""
    margin = IQR_MULTIPLIER * (q3 - q1)
    return {
        "lower_fence": round_usage(q1 - margin),
        "upper_fence": round_usage(q3 + margin),
    }


def is_outside_fences(amount: Column) -> Column:
    return (amount < F.col("lower_fence")) | (amount > F.col("upper_fence"))
