from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meterlake.functions.periods import HOUR, Period
from meterlake.operators.summary import summarize, summarize_periods
from meterlake.plans.builds.jobs import build_daily_summary
from meterlake.plans.insights.jobs import peak_on_day
from meterlake.plans.layers import DAILY_SUMMARY_TABLE, Layers
from meterlake.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows
from tests.feeds import (
    daily_reading,
    list_parquet_files,
    reading,
    collect_sorted,
    write_source,
)


@pytest.fixture
def readings(spark):
    """Return a factory building readings with null IDs from (start, value) pairs in arrival order."""
    schema = (
        "utility_id string, service_point_id string, arrival_seq bigint, "
        "interval_start_ts string, value double"
    )
    return lambda *pairs: spark.createDataFrame(
        [(None, None, seq, *pair) for seq, pair in enumerate(pairs)], schema
    )


def test_ties_are_broken_by_arrival_order_not_timestamp(readings):
    df = readings(
        ("2024-01-01 10:00:00", 5.0), ("2024-01-01 08:00:00", 5.0), ("soon", 9.0)
    )
    expected_ts = datetime(2024, 1, 1, 10)
    day_bounds = (datetime(2024, 1, 1), datetime(2024, 1, 1, 23, 59, 59, 999_999))
    assert collect_sorted(summarize(df)) == [
        (
            "UNKNOWN_UTILITY",
            "UNKNOWN_SERVICE_POINT",
            *day_bounds,
            10.0,
            2,
            5.0,
            expected_ts,
            5.0,
            expected_ts,
        )
    ]


def test_null_values_are_excluded_from_count_and_minimum(readings):
    df = readings(
        ("2024-01-01 01:00:00", None),
        ("2024-01-02 01:00:00", None),
        ("2024-01-02 02:00:00", 3.0),
    )
    assert collect_sorted(
        summarize(df), "total_usage", "interval_count", "pit_usage_ts"
    ) == [
        (0.0, 0, None),
        (3.0, 1, datetime(2024, 1, 2, 2)),
    ]


def test_weekly_rollup_of_daily_summaries_matches_direct_aggregation(spark, data_dir):
    intervals_df = Layers.from_feeds(spark, str(data_dir / "sf0.001")).intervals()
    week = Period("week", "FRI")
    rollup_df = summarize_periods(intervals_df, {"week": week}).drop("period")
    assert_same_rows(
        rollup_df, summarize(intervals_df.repartition(5, F.col("value")), week)
    )


def test_rollup_rejects_hourly_period(readings):
    with pytest.raises(ValueError, match="hour"):
        summarize_periods(readings(), {"hour": HOUR})


def test_stored_summary_is_partitioned_and_queryable_without_raw_feeds(spark, tmp_path):
    source = write_source(
        tmp_path / "in",
        utility1_intervals=[reading("4", "2024-03-14T22:00:00-04:00")],
        utility2_intervals=[daily_reading("6", "20240314")],
    )
    warehouse = Warehouse(spark, tmp_path / "out")
    build_daily_summary(spark, source, warehouse.location)

    files = sorted(list_parquet_files(warehouse.table(DAILY_SUMMARY_TABLE).path))
    assert [list(file.parts[-3:-1]) for file in files] == [
        ["usage_date=2024-03-14", "utility_id=UTILITY2"],
        ["usage_date=2024-03-15", "utility_id=UTILITY1"],
    ]
    peaks_df = peak_on_day(spark, warehouse.location)
    assert collect_sorted(peaks_df) == [
        ("UTILITY1", "SP-1", 4.0, datetime(2024, 3, 15, 2), 4.0)
    ]
