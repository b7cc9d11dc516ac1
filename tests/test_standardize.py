from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from meterlake.model import INTERVALS, METERS, SERVICE_POINTS
from meterlake.operators import standardize
from meterlake.plans.builds import jobs
from meterlake.plans.duplicates import jobs as duplicates
from meterlake.plans.layers import Layers
from meterlake.plans.quality.report import QualityReport
from meterlake.sources.feeds import Feed, FeedSchemaError
from meterlake.sources.raw_feeds import RawFeeds
from tests.feeds import (
    FEEDS_BY_NAME,
    JANUARY,
    daily_reading,
    reading,
    collect_sorted,
    service_point,
    write_source,
)


def make_raw_df(spark, schema: str, *rows: tuple):
    rows_with_metadata = [
        (seq, JANUARY, "original", *row) for seq, row in enumerate(rows)
    ]
    metadata_schema = "arrival_seq bigint, drop_date date, drop_kind string"
    return spark.createDataFrame(rows_with_metadata, f"{metadata_schema}, {schema}")


def test_service_point_dedup_keeps_first_record_within_each_utility(spark, tmp_path):
    source = write_source(
        tmp_path,
        utility1_service_points=[
            service_point("42", city=None),
            service_point("42", city="Later"),
            service_point("N/A", city="No id"),
            service_point(None, city="No id either"),
        ],
        utility2_service_points=[{"premise_id": "42"}, {"premise_id": "042"}],
    )
    service_points_df = jobs.standardize_service_points(spark, source)
    assert collect_sorted(
        service_points_df, "utility_id", "service_point_id", "city"
    ) == [
        ("UTILITY1", None, "No id"),
        ("UTILITY1", "42", None),
        ("UTILITY2", "042", None),
        ("UTILITY2", "42", None),
    ]


def test_deduplicates_equivalent_timestamps_within_each_channel(spark, tmp_path):
    rows = [
        reading("5", "2024-01-01T05:00:00-05:00", duration=None),
        reading("9", "2024-01-01 10:00:00"),
        reading("3", "2024-01-01T10:00:00Z", channel="KVARH 15M"),
    ]
    intervals_df = jobs.standardize_intervals(
        spark, write_source(tmp_path, utility1_intervals=rows)
    )
    assert collect_sorted(
        intervals_df, "value", "duration_seconds", "interval_end_ts"
    ) == [
        (3.0, 900.0, datetime(2024, 1, 1, 10, 15, tzinfo=UTC)),
        (5.0, None, datetime(2024, 1, 1, 10, 0, tzinfo=UTC)),
    ]


def test_each_dedup_rule_keeps_expected_record(spark, tmp_path):
    kind_by_value = {
        "1": "original",
        "2": "corrected",
        "3": "corrected",
        "4": "original",
    }
    rows = [
        daily_reading(value, drop_kind=kind) for value, kind in kind_by_value.items()
    ]
    source = write_source(tmp_path, utility2_intervals=rows)
    assert collect_sorted(duplicates.dedup_last_write_wins(spark, source), "value") == [
        4.0
    ]
    corrected_df = duplicates.dedup_corrected_over_original(spark, source)
    assert collect_sorted(corrected_df, "value", "is_corrected", "first_value") == [
        (3.0, True, 1.0)
    ]


def test_join_keys_match_regardless_of_data_type_and_header_case(spark):
    readings_schema = "` Meter_ID ` int, timestamp int, duration int, value int, quality int, channel int"
    meters_schema = (
        "METER_ID string, meter_number int, meter_type string, premise_id int"
    )
    raw = RawFeeds.of(
        spark,
        {
            FEEDS_BY_NAME["utility2_intervals"]: make_raw_df(
                spark, readings_schema, (77, 20250304, 60, 1, 0, 0)
            ),
            FEEDS_BY_NAME["utility2_meters"]: make_raw_df(
                spark, meters_schema, ("77", 1, "", 5), ("77", 1, "", 6)
            ),
        },
    )
    actual = collect_sorted(
        standardize.intervals(raw), "service_point_id", "interval_start_ts"
    )
    assert actual == [("5", datetime(2025, 3, 4, tzinfo=UTC))]


def test_stored_feeds_are_validated_against_declared_schema(spark, tmp_path):
    feed = FEEDS_BY_NAME["utility1_meters"]
    for source, schema in {
        "a": "` Meter_ID ` string",
        "b": "meter_type string",
    }.items():
        make_raw_df(spark, schema, ("1",)).write.parquet(
            f"{tmp_path}/{source}/{feed.parquet_path}"
        )

    required_only_df = RawFeeds.read(spark, f"{tmp_path}/a")[feed]
    assert collect_sorted(required_only_df, *feed.columns) == [("1", None, None)]
    with pytest.raises(FeedSchemaError, match="meter_id"):
        standardize.meters(RawFeeds.read(spark, f"{tmp_path}/b", [feed]))


def test_new_utility_requires_only_feed_definitions(spark):
    interval_columns = {"meter_id": "device", "interval_start_ts": "at", "value": "kwh"}
    dfs_by_feed = {
        Feed("coop", SERVICE_POINTS, {"service_point_id": "site"}): make_raw_df(
            spark, "site string", ("A",)
        ),
        Feed(
            "coop", METERS, {"meter_id": "device", "service_point_id": "site"}
        ): make_raw_df(spark, "device string, site string", ("1", "A")),
        Feed("coop", INTERVALS, interval_columns): make_raw_df(
            spark,
            "device string, at string, kwh string",
            ("1", "2024-01-01 10:00:00", "2"),
        ),
    }
    layers = Layers(RawFeeds.of(spark, dfs_by_feed))
    summary = collect_sorted(
        layers.daily_summary(), "utility_id", "service_point_id", "total_usage"
    )
    assert summary == [("COOP", "A", 2.0)]
    counts_df = QualityReport(layers).layer_counts().filter(F.col("layer") == "product")
    assert collect_sorted(counts_df, "utility_id", "row_count") == [
        ("ALL", 1),
        ("COOP", 1),
    ]


def test_utility_id_is_inferred_only_when_null(spark):
    rows = [
        ("KEPT", "SP-1", "1"),
        (None, None, "MTR-2"),
        (None, "sp-3", "MTR-3"),
        (None,) * 3,
    ]
    df = spark.createDataFrame(rows, ["utility_id", "service_point_id", "meter_id"])
    filled_rows = standardize.fill_utility(df, METERS).collect()
    assert [row.utility_id for row in filled_rows] == [
        "KEPT",
        "UTILITY1",
        "UTILITY2",
        "UTILITY2",
    ]
