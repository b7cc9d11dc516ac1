"""Tests for CSV ingestion using synthetic files, some of them deliberately malformed."""

import csv
import gzip
import io
from datetime import date

import pytest

from meterlake.plans.builds.jobs import build_daily_summary, refresh_layers_from_files
from meterlake.plans.landing import jobs
from meterlake.plans.layers import STANDARDIZED_TABLES, USAGE_FACT_TABLE
from meterlake.sources import csv_files
from meterlake.sources.feeds import FEEDS, FeedSchemaError
from meterlake.sources.raw_feeds import conform
from meterlake.sources.scratch import Scratch
from meterlake.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows
from tests.feeds import (
    FEBRUARY,
    FEEDS_BY_NAME,
    MARCH,
    list_parquet_files,
    inbox_lines,
    collect_sorted,
    write_files,
    write_source,
)
from tests.test_plans import formatted_plan, find_plan_nodes

METERS = FEEDS_BY_NAME["utility1_meters"]
HEADERS_ONLY = {feed.csv_path: ",".join(feed.required) + "\n" for feed in FEEDS}

DELIVERY = {
    "utility2/utility2_service_points.csv": (
        "premise_id,premise_house_num,premise_street,premise_city,premise_zip,premise_region\n"
        '042,1,"Sample Street, rear",Testville,01234,XX\n'
    ),
    "utility2/utility2_meters.csv": "PREMISE_ID,meter_id,meter_number,meter_type\n042,77,N1,DIAL\n",
    "utility2/utility2_intervals.csv": (
        "\ufeffmeter_id,timestamp,duration,value,quality,channel\r\n"
        "77,20240101,86400,5,A,kWh\r\n77,20240101,86400,9,A,kWh\r\n77,20240101,86400,2,A,kW\r\n"
    ),
}


@pytest.fixture
def spark_with_tiny_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    return session


def read_meters(spark, root):
    return conform(csv_files.read_feed_csv(spark, str(root), METERS), METERS)


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_preserves_cell_values(spark_with_tiny_splits, tmp_path, quoting, line_end):
    single_line = [
        "007",
        " padded ",
        'a "b", c',
        "back\\",
        '\\"',
        "#hash",
        "\U0001f50c",
    ]
    multiline = [
        "two\nlines",
        "a\r\nb\rc\r",
        '\n"\n\n,"",\n',
        "longer than a split\n" * 60,
    ]
    cells = (single_line + multiline) * 5
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=quoting, lineterminator=line_end)
    writer.writerows([(" Meter_ID ", "METER_TYPE"), *((cell, "N/A") for cell in cells)])
    write_files(
        tmp_path / METERS.csv_path, dict.fromkeys("ab", "\ufeff" + buffer.getvalue())
    )

    meters_df = read_meters(spark_with_tiny_splits, tmp_path).orderBy("arrival_seq")
    assert meters_df.select(*METERS.columns).collect() == [
        (cell, None, None) for cell in cells * 2
    ]


def test_arrival_order_matches_file_order_across_files_and_splits(
    spark_with_tiny_splits, tmp_path
):
    part_files = {
        "a 1%.csv": range(50),
        "b\u00e9.csv": range(50, 3000),
        "c.csv": range(3000, 3400),
    }
    for name, ids in part_files.items():
        write_files(
            tmp_path / METERS.csv_path, {name: "\n".join(["meter_id", *map(str, ids)])}
        )

    meters_df = read_meters(spark_with_tiny_splits, tmp_path)
    rows = collect_sorted(meters_df, "arrival_seq", "meter_id")
    assert [int(meter_id) for _, meter_id in rows] == list(range(3400))
    assert len(dict(rows)) == 3400


def test_checkpoint_size_is_close_to_gzipped_input_size(spark, tmp_path):
    lines = (f"MTR-{i * 7919 % 1000:010d},SMART-{i % 3}P" for i in range(50_000))
    text = "\n".join(
        ["meter_id,meter_type", *(f"{line} {n}" for n, line in enumerate(lines))]
    )
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path / "scratch"))
    assert (
        read_meters(session, write_files(tmp_path, {METERS.csv_path: text})).count()
        == 50_000
    )
    checkpoint_bytes = sum(
        file.stat().st_size for file in list_parquet_files(tmp_path / "scratch")
    )
    assert 0 < checkpoint_bytes < 1.2 * len(gzip.compress(text.encode()))


def test_finds_header_beyond_first_split_without_sorting(
    spark_with_tiny_splits, tmp_path, monkeypatch
):
    original_keep, plans = Scratch.keep, []

    def spy_keep(scratch, df):
        plans.append(formatted_plan(df))
        return original_keep(scratch, df)

    monkeypatch.setattr(Scratch, "keep", spy_keep)
    text = "\r\n" * 600 + '"meter_id","meter_type"\n"1","A,B"\n"2","C"'
    meters_df = read_meters(
        spark_with_tiny_splits, write_files(tmp_path, {METERS.csv_path: text})
    )
    assert collect_sorted(meters_df, "meter_id", "meter_type") == [
        ("1", "A,B"),
        ("2", "C"),
    ]
    assert plans and not any(find_plan_nodes(plan, "SortAggregate") for plan in plans)


def test_report_sorts_only_first_and_last_rows_of_each_drop(spark, tmp_path):
    text = "meter_id,meter_type\nN/A,A\n9,B\n1,\n5,D"
    write_files(tmp_path / f"in/{MARCH}", {METERS.csv_path: text})
    report_df = jobs.land_monthly_drops(spark, str(tmp_path / "in"), tmp_path / "out")
    plan = formatted_plan(report_df)
    assert collect_sorted(report_df) == [
        ("utility1", "meters", MARCH, 4, 6, 6, 0, None, "5")
    ]
    assert not any("meter_type" in node for node in find_plan_nodes(plan, "Sort"))
    assert any(
        "arrival_seq" in node for node in find_plan_nodes(plan, "BroadcastHashJoin")
    )


def test_rejects_part_file_with_different_column_order(spark, tmp_path):
    part_files = {
        "a.csv": "meter_id,meter_type\n1,DIAL",
        "b.csv": "meter_type,meter_id\nDIAL,2",
    }
    write_files(tmp_path / METERS.csv_path, part_files)
    with pytest.raises(Exception, match="header"):
        read_meters(spark, tmp_path).collect()


@pytest.mark.parametrize(
    "lines, problem",
    [
        ('1 "wide\n2\n3 "wide\n', "stray quote"),
        ('1\n"cut off\n3\n4\n', "broken quoting"),
        ('"cut off\n2\n"cut off\n4\n', "stray quote"),
        ('5" dial\n', "broken quoting"),
        ('"a"b"c"\n', "broken quoting"),
        ("1\n2,surplus\n", "more fields"),
    ],
)
def test_malformed_record_raises_error_with_file_name(spark, tmp_path, lines, problem):
    write_files(tmp_path, {METERS.csv_path: "meter_id\n" + lines})
    with pytest.raises(Exception, match=f"utility1_meters.csv has .*{problem}"):
        read_meters(spark, tmp_path).count()


def test_blank_lines_short_records_and_empty_part_files_cause_no_data_loss(
    spark, tmp_path
):
    part_files = {
        "a": "\n\r\nmeter_id,meter_type\n\n1\n2,DIAL",
        "b": "",
        "c": "meter_id,meter_type",
    }
    write_files(tmp_path / METERS.csv_path, part_files)
    meters_df = read_meters(spark, tmp_path)
    assert collect_sorted(meters_df, "meter_id", "meter_type") == [
        ("1", None),
        ("2", "DIAL"),
    ]


def test_empty_file_fails_header_validation(spark, tmp_path):
    source = write_files(
        tmp_path, {METERS.csv_path: "", "a b/utility1_meters.csv": "meter_id\n1"}
    )
    report_df = jobs.validate_file_headers(spark, source)
    assert collect_sorted(report_df, "status", "data_lines") == [
        ("accepted", 1),
        ("no_header", 0),
    ]
    with pytest.raises(FeedSchemaError, match="header"):
        read_meters(spark, tmp_path)


def test_drops_are_ordered_by_date_and_redelivery_overwrites_only_its_drop(
    spark, tmp_path
):
    deliveries = [
        (MARCH, "9,OLD\n8,OLD"),
        (MARCH, '3,"A\nB"\nN/A,C'),
        (FEBRUARY, "1\n1\n2"),
    ]
    for drop_date, records in deliveries:
        write_files(
            tmp_path / f"in/{drop_date}",
            {METERS.csv_path: f"meter_id,meter_type\n{records}"},
        )
        report_df = jobs.land_monthly_drops(
            spark, str(tmp_path / "in"), tmp_path / "out", drop_date
        )
    assert collect_sorted(report_df) == [
        ("utility1", "meters", FEBRUARY, 3, 3, 3, 0, "1", "2"),
        ("utility1", "meters", MARCH, 2, 3, 5, 3, "3", None),
    ]


def test_missing_required_column_is_reported_before_any_write(spark, tmp_path):
    source = write_files(
        tmp_path / "in", {**HEADERS_ONLY, METERS.csv_path: "meter_type\nDIAL"}
    )
    with pytest.raises(
        FeedSchemaError, match="utility1_meters lacks required columns: meter_id"
    ):
        jobs.land_raw_feeds(spark, source, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_landing_is_idempotent_and_builds_same_summary_as_source_files(spark, tmp_path):
    source = write_files(tmp_path / "in", HEADERS_ONLY | DELIVERY)
    output = str(tmp_path / "out")
    jobs.land_raw_feeds(spark, source, output)
    report = {
        row[:3]: row[3:]
        for row in collect_sorted(jobs.land_raw_feeds(spark, source, output))
    }
    assert report["utility2", "intervals", "channel"] == (3, 3, 8)
    assert report["utility2", "meters", "installed_at"] == (1, 0, 0)
    assert report["utility1", "meters", "meter_id"] == (0, 0, 0)

    landing_summary_df = build_daily_summary(spark, output, output)
    assert collect_sorted(landing_summary_df, "service_point_id", "total_usage") == [
        ("042", 7.0)
    ]
    assert_same_rows(build_daily_summary(spark, source), landing_summary_df)


def test_header_validation_reports_first_matching_status(spark, tmp_path):
    files = {
        "1/notes.txt": ["done"],
        "2/utility1_meters.csv": ["", None],
        "3/utility1_meters.csv": ['meter"id', "1"],
        "4/utility1_meters.csv": ["route, ROUTE"],
        "5/utility1_meters.csv": ["meter_type"],
        "6/utility1_meters.csv": ["", '\ufeff"Meter_ID",zone,area', "1", "", "2"],
    }
    source = write_source(tmp_path / "in", inbox_lines=inbox_lines(files))
    report_df = jobs.validate_file_headers(spark, source, tmp_path / "out")
    assert [row[1:] for row in collect_sorted(report_df)] == [
        ("unknown_file", None, None, None, 0),
        ("no_header", None, None, None, 0),
        ("no_header", None, None, None, 1),
        ("repeated_column", "meter_id", "meter_category,meter_type", "route", 0),
        ("missing_column", "meter_id", "meter_category", "", 0),
        ("accepted", "", "meter_category,meter_type", "area,zone", 2),
    ]
    assert (
        Warehouse(spark, tmp_path / "out").read(jobs.REJECTED_FILES_TABLE).count() == 5
    )


def test_malformed_line_does_not_affect_next_line(spark, tmp_path):
    lines = [
        "channel,quality,value,duration,timestamp,meter_id",
        'kW,"A',
        "kWh,A,1",
        ",,,,,,",
    ]
    source = write_source(
        tmp_path, inbox_lines=inbox_lines({"utility2_intervals.csv": lines})
    )
    malformed_df = jobs.quarantine_malformed_lines(spark, source).drop("file_path")
    assert collect_sorted(malformed_df) == [
        (1, "bad_quoting", 6, None),
        (3, "too_many_fields", 6, 7),
    ]
    valid_df = jobs.land_interval_files(spark, source)
    assert collect_sorted(valid_df, "line_seq", "channel", "value", "meter_id") == [
        (2, "kWh", "1", None)
    ]


def test_interrupted_refresh_resumes_and_new_file_triggers_rebuild(
    spark, tmp_path, stop_before_publishing
):
    inbox = tmp_path / "in"
    warehouse = Warehouse(spark, tmp_path / "out")
    write_files(inbox / "2024-02-03", DELIVERY)

    def refresh() -> list:
        summary_df = refresh_layers_from_files(spark, str(inbox), warehouse.location)
        return collect_sorted(
            summary_df, "service_point_id", "total_usage", "city", "zip"
        )

    stop_before_publishing(USAGE_FACT_TABLE)
    with pytest.raises(InterruptedError):
        refresh()
    intervals_table = warehouse.table(STANDARDIZED_TABLES["intervals"])
    committed_files = list_parquet_files(intervals_table.path)
    assert refresh() == [("042", 7.0, "Testville", "012**")]
    assert list_parquet_files(intervals_table.path) == committed_files

    write_files(inbox / "2024-02-17" / "corrected", DELIVERY)
    assert refresh() == [("042", 7.0, "Testville", "012**")]
    drop_counts_df = (
        warehouse.read("landing/utility2_intervals")
        .groupBy("drop_date", "drop_kind")
        .count()
    )
    assert collect_sorted(drop_counts_df) == [
        (FEBRUARY, "original", 3),
        (date(2024, 2, 17), "corrected", 3),
    ]
