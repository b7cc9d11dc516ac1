"""Week-ahead forecast of each location's daily usage.

Usage has weekly seasonality, so each forecast starts from the location's median for the day type
(weekday or weekend). A single linear model, shared by all locations and trained on all earlier
weeks, predicts the deviation from that median based on recent usage. Features and target are
relative to the median and clipped, which makes the model scale-invariant and robust to outliers.
"""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.measures import round_usage
from meterlake.model import SERVICE_POINT_KEY
from meterlake.models.features import array_median, clip_feature, fit_linear, is_weekend
from meterlake.sources.scratch import materialize

HISTORY_WEEKS = 4
MIN_HISTORY_DAYS = 14

_FEATURES = ("same_weekday", "last_week", "last_week_same_kind", "all_days")
_MAX_DEVIATION = 0.25
_REGULARIZATION = 0.001


def forecast_week(daily_usage: DataFrame, origin: date) -> DataFrame:
    """Forecast seven days from `origin` for locations with enough data in the prior four weeks.

    The model uses only days before `origin`. Later observations are returned as `actual_usage`,
    and the four-week mean as `baseline_usage`.
    """
    examples = materialize(_build_examples(daily_usage, origin))
    train_df = examples.filter(
        (F.col("forecast_date") < origin) & F.col("actual_usage").isNotNull()
    )
    return examples.filter(F.col("forecast_date") >= origin).select(
        *SERVICE_POINT_KEY,
        "forecast_date",
        round_usage(
            F.col("typical_usage") * (1 + _fit_deviation_model(train_df))
        ).alias("forecast_usage"),
        "baseline_usage",
        "actual_usage",
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean and approximate median absolute error of the model and the baseline.

    Days without actual usage are excluded.
    """
    errors = forecasts.filter(F.col("actual_usage").isNotNull()).select(
        F.abs(F.col("forecast_usage") - F.col("actual_usage")).alias("model"),
        F.abs(F.col("baseline_usage") - F.col("actual_usage")).alias("baseline"),
    )
    return (
        errors.unpivot([], errors.columns, "method", "error")
        .groupBy("method")
        .agg(
            F.count("*").alias("scored_days"),
            F.percentile_approx("error", 0.5).alias("median_absolute_error"),
            F.avg("error").alias("mean_absolute_error"),
        )
    )


def _build_examples(daily_usage: DataFrame, origin: date) -> DataFrame:
    """Build one row per location and day, with features from the four weeks before its week."""
    day = F.col("forecast_date")
    typical = F.coalesce(_median_usage("history", like=day), F.col("level"))
    same_weekday = F.filter(
        "history", lambda obs: F.weekday(obs.usage_date) == F.weekday(day)
    )
    actuals = F.filter("outcome", lambda obs: obs.usage_date == day)
    return (
        _collect_weekly_history(daily_usage, origin)
        .withColumn(
            "forecast_date", F.explode(F.sequence("week", F.date_add("week", 6)))
        )
        .withColumns(
            {"typical_usage": typical, "actual_usage": F.get(actuals.total_usage, 0)}
        )
        .select(
            *SERVICE_POINT_KEY,
            "forecast_date",
            "typical_usage",
            "baseline_usage",
            "actual_usage",
            _relative_deviation(array_median(same_weekday.total_usage)).alias(
                "same_weekday"
            ),
            _relative_deviation(F.col("recent_level"), of="level").alias("last_week"),
            _relative_deviation(_median_usage("recent", like=day)).alias(
                "last_week_same_kind"
            ),
            _relative_deviation(F.col("level")).alias("all_days"),
            _relative_deviation(F.col("actual_usage")).alias("label"),
        )
    )


def _collect_weekly_history(daily_usage: DataFrame, origin: date) -> DataFrame:
    """Collect daily usage into arrays for each location and `week`, up to the origin week.

    `outcome` holds the days in that week and `history` holds the preceding 28 days.
    """
    day, week = F.col("usage_date"), F.col("week")
    week_start = F.date_sub(day, F.pmod(F.datediff(day, F.lit(origin)), 7))
    target_weeks = F.array(
        *(F.date_add(week_start, 7 * n) for n in range(HISTORY_WEEKS + 1))
    )
    observation = F.struct("usage_date", "total_usage")
    return (
        daily_usage.withColumn("week", F.explode(target_weeks))
        .filter(week <= origin)
        .groupBy(*SERVICE_POINT_KEY, "week")
        .agg(
            F.collect_list(F.when(day < week, observation)).alias("history"),
            F.collect_list(F.when(day >= week, observation)).alias("outcome"),
            F.avg(F.when(day < week, F.col("total_usage"))).alias("baseline_usage"),
        )
        .filter(F.array_size("history") >= MIN_HISTORY_DAYS)
        .withColumn(
            "recent", F.filter("history", lambda obs: obs.usage_date >= week - 7)
        )
        .withColumns(
            {"level": _median_usage("history"), "recent_level": _median_usage("recent")}
        )
    )


def _median_usage(days_col: str, like: Column | None = None) -> Column:
    """Return the median usage in an array of days, optionally only for the day type of `like`."""
    if like is None:
        return array_median(F.col(days_col).total_usage)
    same_day_type = F.filter(
        days_col, lambda obs: is_weekend(obs.usage_date) == is_weekend(like)
    )
    return array_median(same_day_type.total_usage)


def _relative_deviation(usage: Column, of: str = "typical_usage") -> Column:
    return clip_feature(F.try_divide(usage, of) - 1, -_MAX_DEVIATION, _MAX_DEVIATION)


def _fit_deviation_model(train_df: DataFrame) -> Column:
    """Fit the model and return the predicted deviation as a column, or 0 if all labels are 0."""
    if train_df.filter(F.col("label") != 0).isEmpty():
        return F.lit(0.0)
    return fit_linear(
        LinearRegression(solver="normal", regParam=_REGULARIZATION), train_df, _FEATURES
    )
