"""Tests that incremental monthly loads match a full warehouse rebuild. All files are synthetic."""

import random

from meterlake.catalog import JOBS
from meterlake.sources.feeds import FEEDS
from tests.feeds import (
    FEBRUARY,
    JANUARY,
    daily_reading,
    premise_meter,
    premise,
    reading,
    collect_sorted,
    service_point,
    write_files,
)

FIRST_DELIVERY = {
    "utility1_service_points": [service_point("SP-1", "Oldtown")],
    "utility1_intervals": [
        reading("9"),
        reading("3", place="SP-2"),
        reading("4", at=None),
    ],
    "utility2_intervals": [daily_reading("5"), daily_reading("6", meter="78")],
}
INCORRECT_DELIVERY = {
    "utility1_service_points": [
        service_point("SP-1", "Wrongtown"),
        service_point("SP-9"),
    ],
    "utility1_intervals": [reading("1"), reading("7", "2024-03-09T10:00:00Z")],
    "utility2_meters": [premise_meter("77", "41")],
}
REDELIVERY = {
    "utility1_service_points": [
        service_point("SP-1", "Newtown"),
        service_point("SP-2"),
    ],
    "utility1_intervals": [reading("2"), reading("8", "2024-03-02T10:00:00Z")],
    "utility2_meters": [premise_meter("77", "42")],
}
LATE_DELIVERY = {
    "utility2_service_points": [premise("43")],
    "utility1_intervals": [reading("99"), reading("1", "2024-01-01T11:00:00Z")],
    "utility2_meters": [premise_meter("77", "43", meter_type="DIAL")],
}


def land(
    spark,
    delivery_dir,
    warehouse: str,
    delivery_date,
    rows_by_feed: dict[str, list[dict]],
) -> None:
    def to_csv(feed) -> str:
        csv_rows = [
            [row.get(name) or "" for name in feed.columns]
            for row in rows_by_feed.get(feed.name, [])
        ]
        return "\n".join(map(",".join, [feed.columns, *csv_rows]))

    delivery = write_files(
        delivery_dir, {feed.csv_path: to_csv(feed) for feed in FEEDS}
    )
    JOBS["land_raw_feeds"](spark, delivery, warehouse, delivery_date)


def test_checks_and_reports_do_not_use_stale_layers_after_new_delivery(spark, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    valid_delivery = {
        "utility1_meters": [{"meter_id": "MTR-1"}],
        "utility1_intervals": [reading()],
    }
    land(spark, tmp_path / "first", warehouse, JANUARY, valid_delivery)
    JOBS["build_standardized_layer"](spark, warehouse, warehouse)
    assert "standardized" in JOBS["summary_hourly"](spark, warehouse).inputFiles()[0]

    unknown_meter_delivery = {"utility1_intervals": [reading("-5", meter="MTR-2")]}
    land(spark, tmp_path / "second", warehouse, FEBRUARY, unknown_meter_delivery)
    checks_df = JOBS["release_check_verdicts"](spark, warehouse, warehouse)
    assert collect_sorted(checks_df.filter("NOT passed"), "check_name") == [
        "unknown_meter"
    ]
    assert collect_sorted(JOBS["summary_hourly"](spark, warehouse), "total_usage") == [
        -4
    ]
    snapshot_df = JOBS["dq_snapshot"](spark, warehouse, warehouse)
    metrics = dict(collect_sorted(snapshot_df, "metric", "metric_value"))
    assert (metrics["total_rows"], metrics["negative_count"]) == (2, 1)
