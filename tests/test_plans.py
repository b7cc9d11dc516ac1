"""Tests for physical plan properties that affect performance at scale but not query results."""

import re
from datetime import date

import pytest

from meterlake.catalog import JOBS
from meterlake.operators import dedup, standardize
from meterlake.plans.builds.jobs import build_daily_summary
from meterlake.plans.layers import Layers
from meterlake.plans.quality.report import QualityReport
from meterlake.sources.raw_feeds import RawFeeds
from meterlake.sources.scratch import Scratch
from tests.feeds import daily_reading, reading, write_source


@pytest.fixture(scope="module")
def source(data_dir) -> str:
    return str(data_dir / "sf0.001")


def formatted_plan(df) -> str:
    """Return the physical plan in formatted explain mode, which does not truncate expressions."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def find_plan_nodes(plan: str, node_name: str) -> list[str]:
    return re.findall(rf"^\(\d+\) {node_name}\b.*?\n\n", plan, re.MULTILINE | re.DOTALL)


def test_skewed_meter_is_partially_deduplicated_before_single_shuffle(spark, tmp_path):
    rows = [reading(meter=f"MTR-{i}") for i in range(200)] + [reading()] * 100
    source = write_source(tmp_path, utility1_intervals=rows)
    plan = formatted_plan(
        standardize.intervals(RawFeeds.read(spark, source).of_utility("UTILITY1"))
    )
    (shuffle,) = find_plan_nodes(plan, "Exchange")
    assert re.search(r"hashpartitioning\(.*interval_start_ts", shuffle)
    assert any("Partial" in node for node in find_plan_nodes(plan, "WindowGroupLimit"))


@pytest.mark.parametrize(
    "rule", [dedup.keep_first, dedup.keep_last, dedup.keep_corrected]
)
def test_each_feed_is_shuffled_once_without_eager_scan(spark, source, rule):
    raw = RawFeeds.read(spark, source)
    raw.items("intervals")
    jobs_before = spark.sparkContext.statusTracker().getJobIdsForGroup()
    plan = formatted_plan(standardize.reduced_readings(raw, rule, linked=False))
    assert len(find_plan_nodes(plan, "Exchange")) == 2
    assert set(spark.sparkContext.statusTracker().getJobIdsForGroup()) <= set(
        jobs_before
    )


def test_reports_deduplicate_without_sorting(spark, source):
    plan = formatted_plan(Layers.from_feeds(spark, source).values(linked=False))
    assert len(find_plan_nodes(plan, "Exchange")) == 2
    assert "partial_min_by" in plan and "Sort" not in plan


def test_usage_fact_joins_meters_once_for_link_and_attributes(
    spark_without_broadcast, source
):
    plan = formatted_plan(
        Layers.from_feeds(spark_without_broadcast, source).usage_fact()
    )
    assert len(find_plan_nodes(plan, "SortMergeJoin")) == 2
    assert len(find_plan_nodes(plan, "Scan")) == 6


def test_preview_enriches_only_returned_rows(spark_without_broadcast, source):
    plan = formatted_plan(JOBS["usage_fact_preview"](spark_without_broadcast, source))
    assert len(find_plan_nodes(plan, "SortMergeJoin")) == 2
    assert plan.index("SortMergeJoin") < plan.index("TakeOrderedAndProject")


def test_snapshot_sections_scan_aggregates_instead_of_raw_feeds(
    spark_without_broadcast, source
):
    with Scratch(spark_without_broadcast) as scratch:
        report = QualityReport(Layers.from_feeds(spark_without_broadcast, source))
        plans = [formatted_plan(section()) for section in report.sections(scratch)]
    scans = "".join(scan for plan in plans for scan in find_plan_nodes(plan, "Scan"))
    assert max(len(find_plan_nodes(plan, "Exchange")) for plan in plans) <= 7
    assert "row_count" in scans
    assert not re.search("utility[12]_|interval_start_ts|arrival_seq", scans)


def test_lookup_prunes_partitions_and_pushes_down_id_filter(spark, tmp_path):
    rows = [reading(at=f"2024-01-0{day}T10:00:00Z") for day in (1, 2, 3)]
    source = write_source(
        tmp_path, utility1_intervals=rows, utility2_intervals=[daily_reading()]
    )
    build_daily_summary(spark, source, source)
    lookup_args = ("UTILITY1", "SP-1", date(2023, 12, 31), date(2024, 1, 1))
    result_df = JOBS["location_usage_lookup"](spark, source, *lookup_args)
    (file,) = result_df.inputFiles()
    assert "usage_date=2024-01-01/utility_id=UTILITY1" in file
    assert "EqualTo(service_point_id,SP-1)" in formatted_plan(result_df)


def test_interval_start_filter_does_not_reparse_timestamp(spark, source):
    plan = formatted_plan(JOBS["hourly_load_shape"](spark, source))
    assert plan.count("as timestamp)") == 1


def test_summary_scans_only_required_columns_and_feeds(spark, source):
    scans = "".join(
        find_plan_nodes(formatted_plan(JOBS["summary_hourly"](spark, source)), "Scan")
    )
    assert "value:string" in scans
    assert not re.search(
        "quality|duration|exported_at|meter_type|service_points", scans
    )


def test_peak_on_day_prunes_partitions_without_shuffle(spark, source, tmp_path):
    build_daily_summary(spark, source, tmp_path)
    plan = formatted_plan(JOBS["peak_on_day"](spark, str(tmp_path)))
    assert re.search(r"PartitionFilters: .*usage_date#\d+ = 2024-03-15", plan)
    assert not find_plan_nodes(plan, "Exchange")


@pytest.mark.parametrize(
    "job",
    [
        "dq_issues",
        "dq_value_outliers",
        "location_daily_profile",
        "misattributed_readings",
        "summary_preview",
        "system_peak_contributors",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, source, job):
    assert not re.search(
        "Cartesian|NestedLoop|Python", formatted_plan(JOBS[job](spark, source))
    )
