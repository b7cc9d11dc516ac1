"""Tests for model accuracy on holdout days and for leakage of holdout data into training."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.check_sql import build_check_sql
from meterlake.models import anomalies, forecast, segments
from meterlake.plans.learning import jobs
from meterlake.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows, run_sql
from tests.feeds import collect_sorted, write_source

ORIGIN = date(2024, 3, 25)
FIRST_SCORED_DAY = date(2024, 3, 1)
LOCATION = ["utility_id", "service_point_id"]


@pytest.fixture(scope="module")
def source(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def observed(source):
    return run_sql(build_check_sql("observed_days"), source)


def make_usage_history(spark, usage_by_service_point: dict[str, list[float]]):
    rows = [
        ("UTILITY1", service_point_id, ORIGIN - timedelta(days_back), usage, 1)
        for service_point_id, usages in usage_by_service_point.items()
        for days_back, usage in enumerate(usages, start=1)
    ]
    return spark.createDataFrame(
        rows, [*LOCATION, "usage_date", "total_usage", "interval_count"]
    )


def test_forecast_beats_mean_baseline_without_data_leakage(
    spark, source, observed, tmp_path
):
    forecast_df = jobs.forecast_daily_usage(spark, source, tmp_path)
    forecast_pdf = forecast_df.toArrow().to_pandas()
    daily_pdf = observed.to_pandas()

    recent_pdf = daily_pdf[
        (daily_pdf.usage_date >= ORIGIN - timedelta(28))
        & (daily_pdf.usage_date < ORIGIN)
    ]
    history_stats = (
        recent_pdf.groupby(LOCATION)
        .total_usage.agg(["count", "mean"])
        .query("count >= 14")
    )
    assert (
        len(forecast_pdf) == 7 * len(history_stats)
        and np.isfinite(forecast_pdf.forecast_usage).all()
    )
    np.testing.assert_allclose(
        forecast_pdf.groupby(LOCATION).baseline_usage.first(), history_stats["mean"]
    )
    joined_pdf = forecast_pdf.merge(
        daily_pdf.rename(columns={"usage_date": "forecast_date"}), how="left"
    )
    np.testing.assert_array_equal(joined_pdf.actual_usage, joined_pdf.total_usage)

    errors = {
        "model": (forecast_pdf.forecast_usage - forecast_pdf.actual_usage)
        .abs()
        .median(),
        "baseline": (forecast_pdf.baseline_usage - forecast_pdf.actual_usage)
        .abs()
        .median(),
    }
    assert errors["model"] <= 0.7 * errors["baseline"]
    metrics_df = Warehouse(spark, tmp_path).read(jobs.FORECAST_ERRORS_TABLE)
    assert dict(
        collect_sorted(metrics_df, "method", "median_absolute_error")
    ) == pytest.approx(errors, 0.05)

    masked_df = spark.createDataFrame(observed).withColumn(
        "total_usage",
        F.when(F.col("usage_date") < ORIGIN, F.col("total_usage")).otherwise(-1.0),
    )
    masked_forecast_df = forecast.forecast_week(masked_df, ORIGIN)
    assert_same_rows(
        masked_forecast_df.drop("actual_usage"), forecast_df.drop("actual_usage")
    )


def test_forecasts_are_finite_for_edge_case_histories(spark):
    histories = {
        "vacant": [0.0] * 40,
        "exporting": [-3.0] * 14,
        "one fill value": [2.0] * 10 + [999999.0] + [2.0] * 30,
        "too new": [5.0] * 13,
    }
    forecast_df = forecast.forecast_week(make_usage_history(spark, histories), ORIGIN)
    max_forecasts = dict(
        collect_sorted(forecast_df.groupBy("service_point_id").max("forecast_usage"))
    )
    assert max_forecasts == pytest.approx(
        {"vacant": 0, "exporting": -3, "one fill value": 2}, rel=0.05
    )


def test_anomalies_rank_highest_without_label_leakage(
    spark, source, observed, tmp_path
):
    scored_df = jobs.detect_usage_anomalies(spark, source, tmp_path)
    scored_pdf = scored_df.toArrow().to_pandas()
    assert (
        len(scored_pdf) == (observed.to_pandas().usage_date >= FIRST_SCORED_DAY).sum()
    )
    assert scored_pdf.anomaly_score.between(0, 1).all()

    scores = scored_pdf.groupby("reviewed_anomaly").anomaly_score
    margins = (
        scores.get_group(True).to_numpy()[:, None] - scores.get_group(False).to_numpy()
    )
    auc = (np.sign(margins).mean() + 1) / 2
    assert auc >= 0.85
    metrics_df = Warehouse(spark, tmp_path).read(jobs.ANOMALY_QUALITY_TABLE)
    assert collect_sorted(metrics_df, "area_under_roc") == [pytest.approx(auc)]

    flipped_labels_df = spark.read.parquet(
        f"{source}/usage_reviews.parquet"
    ).withColumn(
        "is_anomaly", F.col("is_anomaly") != (F.col("usage_date") >= FIRST_SCORED_DAY)
    )
    rescored_df = anomalies.score_days(
        spark.createDataFrame(observed), flipped_labels_df, FIRST_SCORED_DAY
    )
    assert_same_rows(
        rescored_df.drop("reviewed_anomaly"), scored_df.drop("reviewed_anomaly")
    )


def test_largest_deviation_scores_highest_without_training_labels(spark):
    previous_day_key = ("UTILITY1", "SP-1", ORIGIN - timedelta(1))
    reviews_df = spark.createDataFrame(
        [
            (1, *previous_day_key, False),
            (2, *previous_day_key, True),
            (3, *previous_day_key, None),
        ],
        ["review_id", *LOCATION, "usage_date", "is_anomaly"],
    )
    daily_df = make_usage_history(
        spark, {"SP-1": [50.0] + [5.0] * 20, "SP-2": [0.0, -1.0]}
    )
    top, *others = (
        anomalies.score_days(daily_df, reviews_df, FIRST_SCORED_DAY)
        .orderBy(-5)
        .collect()
    )
    assert (top.total_usage, top.anomaly_score, top.reviewed_anomaly) == (
        50.0,
        1.0,
        True,
    )
    assert all(0 <= row.anomaly_score < 0.5 for row in others)


def test_segments_are_compact_and_locations_are_assigned_to_nearest_centroid(
    spark, source, tmp_path
):
    assignments_pdf = (
        jobs.cluster_load_shapes(spark, source, tmp_path).toArrow().to_pandas()
    )
    assignments_pdf = assignments_pdf.set_index("service_point_id").sort_index()
    hourly_pdf = run_sql(build_check_sql("hourly_load_shape"), source).to_pandas()
    shapes = hourly_pdf.pivot(
        index="service_point_id", columns="hour_of_day", values="mean_usage"
    )
    shapes = shapes.div(shapes.abs().max(axis=1), axis=0).dropna()
    assert assignments_pdf.index.equals(shapes.index)

    centroids = shapes.groupby(assignments_pdf.segment).mean()
    distances = ((shapes.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert centroids.index.tolist() == [0, 1, 2, 3]
    np.testing.assert_allclose(
        assignments_pdf.distance, distances.min(axis=1), atol=1e-9
    )
    assert (
        assignments_pdf.distance.sum()
        <= 0.4 * ((shapes - shapes.mean()) ** 2).to_numpy().sum()
    )
    segments_df = Warehouse(spark, tmp_path).read(jobs.LOAD_SEGMENTS_TABLE)
    assert (
        dict(collect_sorted(segments_df, "segment", "size"))
        == assignments_pdf.segment.value_counts().to_dict()
    )


def test_segments_are_scale_invariant_and_skip_all_zero_or_incomplete_shapes(spark):
    shapes = {
        "small": [float(hour) for hour in range(24)],
        "large": [1024.0 * hour for hour in range(24)],
        "solar": [-2.0 if 10 < hour < 16 else 1.0 for hour in range(24)],
        "vacant": [0.0] * 24,
        "patchy": [1.0] * 23,
    }
    rows = [
        (location, hour, usage)
        for location in shapes
        for hour, usage in enumerate(shapes[location])
    ]
    shapes_df = spark.createDataFrame(
        rows, ["service_point_id", "hour_of_day", "mean_usage"]
    )
    assignments = dict(
        collect_sorted(
            segments.assign_segments(shapes_df, 4), "service_point_id", "segment"
        )
    )
    assert assignments.keys() == {"small", "large", "solar"}
    assert assignments["small"] == assignments["large"] != assignments["solar"]


@pytest.mark.parametrize(
    "job",
    [jobs.forecast_daily_usage, jobs.detect_usage_anomalies, jobs.cluster_load_shapes],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_source(tmp_path)).isEmpty()
