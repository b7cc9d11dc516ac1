"""Helpers for building outlier-robust features and fitting linear models."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SATURDAY = 5


def is_weekend(day: Column | str) -> Column:
    return F.weekday(day) >= _SATURDAY


def array_median(values: Column) -> Column:
    """Return the median of a small array with no null elements, or null if it is empty."""
    ordered = F.sort_array(values)
    size = F.array_size(values)
    return (
        F.get(ordered, F.shiftright(size - 1, 1))
        + F.get(ordered, F.shiftright(size, 1))
    ) / 2


def clip_feature(feature: Column, low: float, high: float) -> Column:
    """Replace null and NaN with 0, then clip the feature to [`low`, `high`]."""
    imputed = F.coalesce(F.nanvl(feature, F.lit(0.0)), F.lit(0.0))
    return F.least(F.greatest(imputed, F.lit(low)), F.lit(high))


def fit_linear(
    estimator: Estimator, train_df: DataFrame, features: Sequence[str]
) -> Column:
    """Fit a linear model to `label` and return its linear predictor as a column expression."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = estimator.fit(assembler.transform(train_df))
    terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
    return sum((F.col(name) * weight for name, weight in terms), F.lit(model.intercept))
