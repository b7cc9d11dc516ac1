"""Anomaly scoring for daily usage per location, trained on analyst verdicts.

Features measure how far a day's usage is above or below three baselines for its location: the
median for the day type (weekday or weekend), a rolling median, and typical usage per reading. The
rolling median distinguishes a sudden drop from a vacancy, and usage per reading distinguishes it
from a day with missing readings.
"""

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.measures import sum_or_zero
from meterlake.model import SERVICE_POINT_KEY
from meterlake.models.features import array_median, clip_feature, fit_linear, is_weekend
from meterlake.sources.scratch import materialize

_DAY_KEY = (*SERVICE_POINT_KEY, "usage_date")
_NEARBY_DAYS = 3

# Clip log ratios, since deviations beyond a factor of about seven add no further signal.
_MAX_LOG_RATIO = 2.0
_REGULARIZATION = 0.01
_SCORE_DECIMALS = 6


def score_days(
    daily_usage: DataFrame, reviews: DataFrame, start_date: date
) -> DataFrame:
    """Return the days on or after `start_date` with an `anomaly_score` between 0 and 1.

    The model is trained only on verdicts for earlier days. Verdicts for scored days are returned
    as `reviewed_anomaly` for evaluation.
    """
    features = _build_features()
    days = materialize(
        _with_median_baselines(daily_usage)
        .withColumns(features)
        .select(*_DAY_KEY, "total_usage", *features)
        .join(get_latest_verdicts(reviews), list(_DAY_KEY), "left")
    )
    is_scored = F.col("usage_date") >= start_date
    score = _fit_anomaly_model(
        days.filter(~is_scored).dropna(subset="reviewed_anomaly"), list(features)
    )
    return days.filter(is_scored).select(
        *_DAY_KEY,
        "total_usage",
        F.round(score, _SCORE_DECIMALS).alias("anomaly_score"),
        "reviewed_anomaly",
    )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null verdict for each location and day."""
    return (
        reviews.filter(F.col("is_anomaly").isNotNull())
        .groupBy(*_DAY_KEY)
        .agg(F.max_by("is_anomaly", "review_id").alias("reviewed_anomaly"))
    )


def compute_roc_auc(scored_days: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC over labelled days, counting ties as half.

    Scores are rounded to six decimals, so the unpartitioned window is limited to about a million
    rows.
    """
    counts_by_score = scored_days.groupBy("anomaly_score").agg(
        F.count_if("reviewed_anomaly").alias("faults"),
        F.count_if(~F.col("reviewed_anomaly")).alias("sound"),
    )
    negatives_below = (
        F.sum("sound").over(Window.orderBy("anomaly_score")) - F.col("sound") / 2
    )
    pair_count = sum_or_zero("faults").cast("double") * sum_or_zero("sound")
    return counts_by_score.withColumn("beaten", negatives_below).agg(
        sum_or_zero("faults").alias("faulty_days"),
        sum_or_zero("sound").alias("sound_days"),
        F.try_divide(F.sum(F.col("faults") * F.col("beaten")), pair_count).alias(
            "area_under_roc"
        ),
    )


def _with_median_baselines(daily_usage: DataFrame) -> DataFrame:
    """Add per-location medians and the usage values for the rolling median.

    Each window partition has one row per day, regardless of the number of readings.
    """
    by_location = Window.partitionBy(*SERVICE_POINT_KEY)
    rolling_window = by_location.orderBy("usage_date").rowsBetween(
        -_NEARBY_DAYS, _NEARBY_DAYS
    )
    usage = F.col("total_usage")
    weekend = is_weekend("usage_date")
    return daily_usage.withColumns(
        {
            "usual": F.when(
                weekend, F.median(F.when(weekend, usage)).over(by_location)
            ).otherwise(F.median(F.when(~weekend, usage)).over(by_location)),
            "usual_count": F.median("interval_count").over(by_location),
            "nearby": F.collect_list(usage).over(rolling_window),
        }
    )


def _build_features() -> dict[str, Column]:
    usage = F.col("total_usage")
    ratio_to_median = F.try_divide(usage, "usual")
    ratios = {
        "usual": ratio_to_median,
        "nearby": F.try_divide(usage, array_median(F.col("nearby"))),
        "per_reading": ratio_to_median * F.col("usual_count") / F.col("interval_count"),
    }
    features = {
        "is_zero": (usage == 0).cast("double"),
        "is_negative": (usage < 0).cast("double"),
    }
    for name, ratio in ratios.items():
        features[f"above_{name}"] = clip_feature(F.log(ratio), 0.0, _MAX_LOG_RATIO)
        features[f"below_{name}"] = clip_feature(-F.log(ratio), 0.0, _MAX_LOG_RATIO)
    return features


def _fit_anomaly_model(labelled_days: DataFrame, features: list[str]) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression.

    Falls back to the scaled deviation from the median unless both classes are present.
    """
    if labelled_days.select("reviewed_anomaly").distinct().count() < 2:
        return (F.col("above_usual") + F.col("below_usual")) / _MAX_LOG_RATIO
    train_df = labelled_days.withColumn(
        "label", F.col("reviewed_anomaly").cast("double")
    )
    # With so few features, iteratively reweighted least squares needs far fewer passes than L-BFGS.
    estimator = GeneralizedLinearRegression(family="binomial", regParam=_REGULARIZATION)
    log_odds = fit_linear(estimator, train_df, features)
    return 1 / (1 + F.exp(-log_odds))
