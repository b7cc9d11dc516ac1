"""Jobs that train a model and write its predictions and evaluation metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterlake.models import anomalies, forecast, segments
from meterlake.operators.summary import observed_days
from meterlake.plans.insights.jobs import hourly_load_shape
from meterlake.plans.layers import Layers
from meterlake.sources.feeds import SUB_DAILY_UTILITY
from meterlake.sources.warehouse import Warehouse

FORECASTS_TABLE = "models/forecasts"
FORECAST_ERRORS_TABLE = "models/forecast_errors"
ANOMALY_SCORES_TABLE = "models/anomaly_scores"
ANOMALY_QUALITY_TABLE = "models/anomaly_quality"
LOAD_SEGMENTS_TABLE = "models/load_segments"

_REVIEWS_SCHEMA = (
    "review_id bigint, utility_id string, service_point_id string, usage_date date, "
    "is_anomaly boolean"
)


def forecast_daily_usage(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    origin: date = date(2024, 3, 25),
) -> DataFrame:
    """Forecast each location's usage for the week from `origin` and write the forecast errors."""
    warehouse = Warehouse(spark, output)
    daily_usage = observed_days(Layers.open(spark, source).daily_summary())
    forecasts = warehouse.store(
        FORECASTS_TABLE, forecast.forecast_week(daily_usage, origin)
    )
    warehouse.table(FORECAST_ERRORS_TABLE).replace(
        forecast.compute_forecast_errors(forecasts)
    )
    return forecasts


def detect_usage_anomalies(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    first_scored_day: date = date(2024, 3, 1),
    reviews: str | None = None,
) -> DataFrame:
    """Train an anomaly classifier on analyst labels, score new days and evaluate with ROC AUC.

    `reviews` is the path to the Parquet labels, by default `usage_reviews.parquet` in `source`.
    """
    warehouse = Warehouse(spark, output)
    daily_usage = observed_days(Layers.open(spark, source).daily_summary())
    labels = spark.read.schema(_REVIEWS_SCHEMA).parquet(
        reviews or f"{source}/usage_reviews.parquet"
    )
    scores = anomalies.score_days(daily_usage, labels, first_scored_day)
    scores = warehouse.store(ANOMALY_SCORES_TABLE, scores)
    warehouse.table(ANOMALY_QUALITY_TABLE).replace(anomalies.compute_roc_auc(scores))
    return scores


def cluster_load_shapes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    utility_id: str = SUB_DAILY_UTILITY,
    segment_count: int = 4,
) -> DataFrame:
    """Cluster locations by hourly load shape and write each segment's centroid and size."""
    warehouse = Warehouse(spark, output)
    assignments = segments.assign_segments(
        hourly_load_shape(spark, source, utility_id), segment_count
    )
    centroids = warehouse.store(
        LOAD_SEGMENTS_TABLE, segments.compute_centroids(assignments)
    )
    return segments.compute_centroid_distances(assignments, centroids)
