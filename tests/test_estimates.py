"""Tests that approximate aggregates match exact results within their stated error bounds."""

import pandas as pd
import pytest

from meterlake.check_sql import build_check_sql
from meterlake.plans.estimates import jobs
from tests.awkward import write_edge_case_source
from tests.comparison import run_sql
from tests.feeds import write_source


@pytest.fixture(scope="module", params=["sample", "awkward"])
def source(request, data_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_dir / "sf0.01")
    return write_edge_case_source(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def intervals(source) -> pd.DataFrame:
    return run_sql(build_check_sql("standardize_intervals"), source).to_pandas()


def assert_rank_within_error(
    values: pd.Series, estimate: float, quantile: float
) -> None:
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_approx_quantiles_are_within_rank_error(spark, source, intervals):
    non_null_pdf = intervals.dropna(subset="value").fillna({"channel": ""})
    groups = non_null_pdf.groupby(["utility_id", "channel"]).value
    actual = jobs.approx_value_quantiles(spark, source).collect()
    assert len(actual) == 5 * groups.ngroups
    for row in actual:
        values = groups.get_group((row.utility_id, row.channel or ""))
        assert row.value_count == len(values)
        assert_rank_within_error(values, row.estimate, row.quantile_pct / 100)


def test_outlier_counts_are_exact_for_estimated_iqr_fences(spark, source, intervals):
    actual = jobs.approx_value_outliers(spark, source).collect()
    assert len(actual) == 2
    for row in actual:
        readings = intervals.value[intervals.utility_id == row.utility_id]
        assert_rank_within_error(readings.dropna(), row.q1, 0.25)
        assert_rank_within_error(readings.dropna(), row.q3, 0.75)
        assert row.upper_fence == pytest.approx(row.q3 + 1.5 * (row.q3 - row.q1))
        is_outlier = (readings < row.lower_fence) | (readings > row.upper_fence)
        assert row.outlier_count == is_outlier.sum()
        assert row.outlier_pct == pytest.approx(100 * is_outlier.mean())


def test_approx_active_counts_are_within_tolerance(spark, source, intervals):
    expected = {}
    for period, freq in {"day": "D", "month": "M"}.items():
        period_starts = intervals.interval_start_ts.dt.to_period(freq).dt.start_time
        for (utility_id, period_start), group in intervals.groupby(
            ["utility_id", period_starts]
        ):
            counts = (group.meter_id.nunique(), group.service_point_id.nunique())
            expected[utility_id, period, period_start.date()] = pytest.approx(
                counts, rel=0.05, abs=2
            )
    actual = jobs.approx_active_counts(spark, source).collect()
    assert {row[:3]: row[3:] for row in actual} == expected


def test_cumulative_duplicate_rate_is_within_tolerance(spark, source):
    raw_pdf = run_sql(build_check_sql("reading_listings"), source).to_pandas()
    actual = jobs.approx_duplicate_rate(spark, source).collect()
    assert len(actual) == raw_pdf.groupby(["utility_id", "drop_date"]).ngroups
    for row in actual:
        cumulative_pdf = raw_pdf[
            (raw_pdf.utility_id == row.utility_id)
            & (raw_pdf.drop_date <= row.drop_date)
        ]
        distinct_count = len(
            cumulative_pdf.drop_duplicates(["meter_id", "start_text", "channel"])
        )
        assert row.distinct_keys == pytest.approx(distinct_count, rel=0.03, abs=2)
        assert row.distinct_keys <= row.raw_rows == len(cumulative_pdf)


def test_empty_input_returns_no_estimates(spark, tmp_path):
    source = write_source(tmp_path)
    assert jobs.approx_value_quantiles(spark, source).isEmpty()
    assert jobs.approx_value_outliers(spark, source).isEmpty()
    assert jobs.approx_active_counts(spark, source).isEmpty()
    assert jobs.approx_duplicate_rate(spark, source).isEmpty()
