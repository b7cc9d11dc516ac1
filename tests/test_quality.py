import shutil
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from meterlake.operators import integrity
from meterlake.plans.builds.jobs import build_daily_summary
from meterlake.plans.layers import Layers
from meterlake.plans.quality import jobs
from meterlake.sources.warehouse import Warehouse
from tests.feeds import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    add_rows,
    daily_reading,
    reading,
    collect_sorted,
    service_point,
    write_source,
)


def test_quartiles_are_interpolated_and_time_span_counts_whole_days(spark, tmp_path):
    starts = ["01T23", "02T00", "02T01", "02T02", "03T01"]
    values = ["1", "2", "4", "10", None]
    rows = [
        reading(v, f"2024-01-{start}:00:00Z")
        for v, start in zip(values, starts, strict=True)
    ]
    source = write_source(tmp_path, utility1_intervals=rows)
    assert collect_sorted(jobs.dq_value_outliers(spark, source)) == [
        (1.75, 5.5, -3.875, 11.125, 0, 0.0)
    ]
    assert collect_sorted(jobs.dq_time_range(spark, source), "span_days") == [1]


def test_issue_is_reported_only_when_metric_exceeds_threshold(spark, tmp_path):
    source = write_source(
        tmp_path, utility2_intervals=[daily_reading("0"), daily_reading("-1")]
    )
    assert collect_sorted(jobs.dq_issues(spark, source)) == []
    add_rows(source, "utility2_intervals", [daily_reading("0")] * 2)
    assert collect_sorted(jobs.dq_issues(spark, source)) == [
        ("duplicate_readings", 75.0, 50.0)
    ]


def test_snapshots_are_appended_by_run_time(spark, tmp_path):
    source = write_source(tmp_path / "in", utility1_intervals=[reading()])
    output = tmp_path / "out"
    for month in (1, 2):
        latest_df = jobs.dq_snapshot(
            spark, source, output, datetime(2024, month, 1, 6, tzinfo=UTC)
        )
    counts_df = (
        Warehouse(spark, output).read(jobs.SNAPSHOTS_TABLE).groupBy("run_time").count()
    )
    assert collect_sorted(counts_df) == [
        (f"20240{month}01T060000Z", latest_df.count()) for month in (1, 2)
    ]


def test_release_checks_are_evaluated_independently(spark, tmp_path):
    source = write_source(
        tmp_path,
        utility1_service_points=[service_point()],
        utility1_intervals=[reading(meter="77")],
        utility2_meters=[{"meter_id": "77"}],
    )
    tables = Layers.from_feeds(spark, source).standardized()
    tables["service_points"] = tables["service_points"].union(tables["service_points"])
    assert collect_sorted(
        integrity.evaluate_release_checks(integrity.find_release_violations(**tables))
    ) == [
        ("duplicate_service_point", False, 1, 2),
        ("null_service_point_id", True, 0, 0),
        ("unknown_meter", False, 1, 1),
    ]


def test_stale_summary_fails_reconciliation(spark, tmp_path, caplog):
    source = write_source(
        tmp_path, utility1_intervals=[reading(), reading(), reading(at=None)]
    )
    build_daily_summary(spark, source, source)
    add_rows(source, "utility2_intervals", [daily_reading()])
    jobs.reconcile_layers(spark, source, source)

    reconciliation_df = Warehouse(spark, source).read(jobs.RECONCILIATION_TABLE)
    assert collect_sorted(reconciliation_df, "utility_id", "balanced") == [
        ("UTILITY1", True),
        ("UTILITY2", False),
    ]
    assert "UTILITY2" in caplog.text and "UTILITY1" not in caplog.text


def test_quality_gate_blocks_deliveries_with_metric_spikes(spark, tmp_path):
    negative_counts = {JANUARY: 1, FEBRUARY: 7, APRIL: 14}
    rows = [
        reading("-1" if i < negative_count else "1", drop_date=delivery_date)
        for delivery_date, negative_count in negative_counts.items()
        for i in range(300)
    ]
    warehouse = Warehouse(spark, tmp_path / "out")
    source = write_source(tmp_path / "in", utility1_intervals=rows)
    results_df = jobs.quality_gate(spark, source, warehouse.location)

    def count_by_delivery(table_name: str) -> list:
        return collect_sorted(warehouse.read(table_name).groupBy("drop_date").count())

    failures = collect_sorted(
        results_df.filter(F.col("failed")), "drop_month", "metric"
    )
    assert failures == [(date(2024, 4, 1), "negatives")]
    assert count_by_delivery(jobs.PROMOTED_READINGS_TABLE) == [
        (JANUARY, 300),
        (FEBRUARY, 300),
    ]
    assert count_by_delivery(jobs.BLOCKED_READINGS_TABLE) == [(APRIL, 300)]


def test_gap_and_overlap_detection_handles_multi_day_readings(spark, tmp_path):
    rows = [
        daily_reading(at="20240101", duration=str(4 * 86400)),
        daily_reading(at="20240102"),
        daily_reading(at="20240104"),
        daily_reading(at="20240105"),
        daily_reading(at="20240108"),
    ]
    result_df = jobs.reading_gaps_and_overlaps(
        spark, write_source(tmp_path, utility2_intervals=rows)
    )
    assert collect_sorted(result_df, "arrival_seq", "kind", "length_seconds") == [
        (1, "overlap", 86400),
        (2, "overlap", 86400),
        (4, "gap", 2 * 86400),
    ]


def test_dq_issues_does_not_require_meter_feed_without_service_point_ids(
    spark, tmp_path
):
    source = write_source(tmp_path / "whole", utility1_intervals=[reading("-1")])
    ignore_meter_feed = shutil.ignore_patterns("utility1_meters.parquet")
    trimmed_source = shutil.copytree(
        source, tmp_path / "trimmed", ignore=ignore_meter_feed
    )
    issues = collect_sorted(jobs.dq_issues(spark, str(trimmed_source)))
    assert issues == [("missing_service_points", 1, 0), ("negative_values", 1, 0)]


def test_snapshot_diff_lists_changed_metrics_and_inverts_when_runs_are_swapped(
    spark, tmp_path
):
    rows = [reading("1"), reading("-1", meter="MTR-2", drop_date=APRIL)]
    source = write_source(tmp_path / "in", utility1_intervals=rows)
    output = str(tmp_path / "out")
    changes = {
        row[:3]: row[3:]
        for row in collect_sorted(jobs.dq_snapshot_changes(spark, source, output))
    }
    assert changes["layer_counts", "intervals.ALL", "row_count"] == ("changed", 1, 2, 1)
    assert changes["issues", "negative_values", "threshold"] == ("added", None, 0, None)
    assert not any(
        section in ("duplicate_rate", "time_range") for section, _, _ in changes
    )

    runs = Warehouse(spark, output).table(jobs.SNAPSHOTS_TABLE).batches()
    old_run, new_run = map(datetime.fromisoformat, runs)
    reversed_changes = {
        row[:3]: row[3:]
        for row in collect_sorted(
            jobs.compare_snapshots(spark, output, new_run, old_run)
        )
    }
    assert reversed_changes.keys() == changes.keys()
    assert reversed_changes["issues", "negative_values", "threshold"] == (
        "removed",
        0,
        None,
        None,
    )
    with pytest.raises(AnalysisException):
        jobs.compare_snapshots(spark, output, datetime(2020, 1, 1, tzinfo=UTC), new_run)


def test_delivery_with_wrong_unit_is_blocked_and_excluded_from_baseline(
    spark, tmp_path
):
    values_by_group = {
        (JANUARY, "kWh"): ["1", "-2", "3", "0", None],
        (JANUARY, None): ["5", "5", "5"],
        (FEBRUARY, "kWh"): ["1000", "2000", "3000"],
        (FEBRUARY, None): ["5", "5", "5"],
        (MARCH, "kWh"): ["2", "998"],
        (APRIL, None): ["5", "6", "6", "6"],
    }
    rows = [
        daily_reading(value, channel=channel, drop_date=delivery_date)
        for (delivery_date, channel), values in values_by_group.items()
        for value in values
    ]
    source = write_source(tmp_path / "in", utility2_intervals=rows)
    output = tmp_path / "out"
    results_df = jobs.value_range_gate(spark, source, output, least_count=3).drop(
        "utility_id"
    )

    january, february, march, april = (date(2024, month, 1) for month in range(1, 5))
    assert collect_sorted(results_df) == [
        (january, None, 3, 5, None, None, None, False, True),
        (january, "kWh", 3, 2, None, None, None, False, True),
        (february, None, 3, 5, january, 1, 0, False, False),
        (february, "kWh", 3, 2000, january, 1000, 100, True, False),
        (march, "kWh", 2, 500, january, 250, 50, False, True),
        (april, None, 4, 6, january, 1.2, 75, True, False),
    ]
    published_df = Warehouse(spark, output).read(jobs.IN_RANGE_READINGS_TABLE)
    assert collect_sorted(published_df.groupBy("drop_date").count()) == [
        (JANUARY, 8),
        (MARCH, 2),
    ]
    assert Warehouse(spark, output).read(jobs.OUT_OF_RANGE_READINGS_TABLE).count() == 10


def test_value_range_gate_returns_no_rows_for_empty_input(spark, tmp_path):
    assert collect_sorted(jobs.value_range_gate(spark, write_source(tmp_path))) == []
