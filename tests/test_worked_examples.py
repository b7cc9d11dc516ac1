"""Tests that run jobs on small synthetic datasets and compare against hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta

import pytest

from meterlake.catalog import JOBS
from tests.feeds import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    daily_reading,
    premise_meter,
    premise,
    reading,
    collect_sorted,
    service_point,
    write_source,
)

U1 = "UTILITY1"
U2 = "UTILITY2"
POOL = "UNKNOWN_SERVICE_POINT"


@dataclass
class Example:
    tables: dict[str, list[dict]]
    expected: list
    columns: str = ""
    options: dict = field(default_factory=dict)


def jan(day: int) -> date:
    return date(2024, 1, day)


def utc(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, day, hour, tzinfo=UTC)


def days(
    service_point_id: str, values: dict[int, str | None], hour: int = 10
) -> list[dict]:
    return [
        reading(value, utc(day, hour).isoformat(), service_point_id)
        for day, value in values.items()
    ]


# A utility 1 reading references service point "42", which exists only in utility 2. Meter 78
# references missing premise "43", meter 79 is missing from the meter feed, one service point has
# a null ID, and premise "44" has a meter but no readings.
LINKS = {
    "utility1_service_points": [
        service_point(),
        service_point(),
        service_point(None, None),
    ],
    "utility2_service_points": [
        premise("42", zip_code="01299", premise_house_num="7"),
        premise("44", zip_code=None),
    ],
    "utility1_meters": [
        {"meter_id": "MTR-1", "meter_type": "AMI"},
        {"meter_id": "MTR-2"},
    ],
    "utility2_meters": [
        premise_meter(),
        premise_meter("78", "43"),
        premise_meter("80", "44"),
    ],
    "utility1_intervals": [
        reading("2"),
        reading("9"),
        reading("-1", "2024-01-01T11:00:00Z", place="42"),
        reading("0", at=None, place=None),
    ],
    "utility2_intervals": [
        daily_reading("5"),
        daily_reading("4", "20240102", meter="78"),
        daily_reading(None, meter="79"),
    ],
}
# One reading is delivered four times, the third time as a correction. Another has a duplicate
# that differs only in number formatting.
DUPLICATES = {
    "utility1_intervals": [
        reading("1"),
        reading(None, "2024-01-01T05:00:00-05:00"),
        reading("7", drop_kind="corrected", drop_date=FEBRUARY),
        reading("4", drop_date=MARCH),
        reading("1.5", channel="KVARH 15M"),
        reading("1.500", channel="KVARH 15M"),
    ]
}
# Meter 77 moves from premise 42 to 43 and back; its second February record is ignored.
METER_MOVES = {
    "utility2_meters": [
        premise_meter(installed_at="20240203", removed_at="20240402"),
        premise_meter(place="43", drop_date=FEBRUARY),
        premise_meter(place="99", drop_date=FEBRUARY),
        premise_meter(place="43", drop_date=MARCH),
        premise_meter(drop_date=APRIL),
    ],
    "utility2_intervals": [
        daily_reading("1", "20240202"),
        daily_reading("2", "20240203"),
        daily_reading(None, "20240402"),
        daily_reading("8", "20240403"),
    ],
}
# Energy totals exclude sentinel values, reactive channels, timestamps from reset clocks and
# readings without a service point.
LOAD = {
    "utility1_intervals": [
        *days("SP-1", {1: "2", 2: "3"}),
        reading("1", "2024-01-01T10:45:00Z", meter="MTR-2", channel="kwh net 15m"),
        *days("SP-2", {1: "3", 2: "3"}),
        reading("99999", "2024-01-01T11:00:00Z"),
        reading("50", channel="KVARH 15M"),
        reading("50", "2019-12-31T10:00:00Z"),
        reading("50", place=None),
    ]
}

EXAMPLES = {
    "dq_referential_integrity": Example(LINKS, [(1, 1, 3, 6, 3, 50)]),
    "dq_orphans_by_utility": Example(LINKS, [(U1, 1), (U2, 1)]),
    "dq_completeness": Example(
        LINKS,
        [
            ("intervals", "interval_start_ts", 1, 500 / 6, True),
            ("intervals", "meter_id", 0, 100, False),
            ("intervals", "service_point_id", 2, 400 / 6, True),
            ("intervals", "value", 1, 500 / 6, True),
            ("meters", "meter_id", 0, 100, False),
            ("meters", "service_point_id", 2, 60, True),
            ("service_points", "city", 1, 75, True),
            ("service_points", "service_point_id", 1, 75, True),
            ("service_points", "zip", 1, 75, True),
        ],
    ),
    "dq_value_profile": Example(LINKS, [(-1, 5, 2, 2, 1, 100 / 6, 1)]),
    "dq_summary_sanity": Example(LINKS, [(5, 4, 2, 5, False)]),
    "build_standardized_layer": Example(
        LINKS,
        [
            ("ALL", 5, 5, 7, 4, 5, 6, 1, 3, 2, 2, utc(1), utc(2)),
            (U1, 3, 2, 4, 2, 2, 3, 0, 1, 1, 2, utc(1, 10), utc(1, 11)),
            (U2, 2, 3, 3, 2, 3, 3, 1, 2, 1, 0, utc(1), utc(2)),
        ],
    ),
    "pii_column_audit": Example(
        LINKS,
        [
            (
                table,
                column,
                filled_count,
                0 if table == "usage_external" else filled_count,
            )
            for table, counts in {
                "service_points": (1, 0, 4, 3),
                "usage_external": (1, 0, 2, 2),
                "usage_internal": (1, 0, 2, 2),
            }.items()
            for column, filled_count in zip(
                ("house_num", "house_supp", "street", "zip"), counts
            )
        ],
        "table_name column_name filled_count exposed_count",
    ),
    "masked_group_sizes": Example(
        {
            "utility1_service_points": [
                service_point("SP-1"),
                service_point("SP-2", zip_code="01299-1234"),
                service_point("SP-3", "TESTVILLE"),
                service_point(None, "TESTVILLE"),
            ]
        },
        [
            (U1, "XX", "TESTVILLE", "012**", 1, True),
            (U1, "XX", "Testville", "012**", 2, False),
        ],
        options={"smallest_safe_size": 2},
    ),
    "usage_by_zip3": Example(
        LINKS,
        [
            (None, jan(1), 1, 1, -1, -1),
            (None, jan(2), 1, 1, 4, 4),
            ("012**", jan(1), 2, 2, 7, 5),
        ],
    ),
    "usage_dashboard_rollup": Example(
        LINKS,
        [
            (0, None, None, None, 5, 4, 10),
            (1, U1, None, None, 2, 2, 1),
            (1, U2, None, None, 3, 2, 9),
            (2, U1, None, None, 2, 2, 1),
            (2, U2, None, None, 3, 2, 9),
            (3, U1, None, None, 1, 1, -1),
            (3, U1, "XX", None, 1, 1, 2),
            (3, U2, None, None, 2, 1, 4),
            (3, U2, "YY", None, 1, 1, 5),
            (4, U1, None, "AMI", 1, 1, -1),
            (4, U1, "XX", "AMI", 1, 1, 2),
            (4, U2, None, None, 2, 1, 4),
            (4, U2, "YY", None, 1, 1, 5),
        ],
        "detail_level utility_id state meter_type reading_count service_points total_usage",
    ),
    "summary_preview": Example(
        LINKS,
        [(1, U1, "42", -1, 5), (2, U1, "SP-1", 2, 5), (3, U2, "42", 5, 5)],
        "row_position utility_id service_point_id total_usage total_rows",
        {"rows": 3},
    ),
    "usage_fact_preview": Example(
        LINKS,
        [
            (1, "SP-1", 2, "***MASKED***", 6),
            (2, "42", -1, None, 6),
            (3, None, 0, None, 6),
            (4, "42", 5, "***MASKED***", 6),
            (5, "43", 4, None, 6),
        ],
        "row_position service_point_id value street total_rows",
    ),
    "missing_premise_tickets": Example(
        LINKS,
        [
            (U1, "42", 0, 1, -1, utc(1, 11), utc(1, 11)),
            (U2, "43", 1, 1, 4, utc(2), utc(2)),
        ],
    ),
    "unused_service_points": Example(LINKS, [(U2, "44", "Testville", None, 1)]),
    "infer_meter_links": Example(
        LINKS,
        [
            (U1, "MTR-1", "42", "inferred", 2, True),
            (U1, "MTR-2", None, "none", 0, False),
            (U2, "77", "42", "feed", 1, False),
            (U2, "78", "43", "feed", 1, False),
            (U2, "80", "44", "feed", 0, False),
        ],
    ),
    "orphan_id_near_matches": Example(
        {
            "utility1_meters": [
                {"meter_id": meter_id} for meter_id in ("MTR-07", "7", "0", " ", "É")
            ],
            "utility1_intervals": [
                reading(meter=meter_id)
                for meter_id in (" mtr-07", "MTR-7", "7", "00.0", "7.00", "  ", "é")
            ],
            "utility2_service_points": [premise("7"), premise("07")],
            "utility2_meters": [premise_meter("07", "007.0")],
        },
        [
            ("meter_service_point", U2, "007.0", "07", "7", 2, 1),
            ("meter_service_point", U2, "007.0", "7", "7", 2, 1),
            ("reading_meter", U1, " mtr-07", "MTR-07", "MTR-07", 1, 1),
            ("reading_meter", U1, "00.0", "0", "0", 1, 1),
        ],
    ),
    "stream_usage_fact": Example(
        LINKS,
        [(None, None), (-1, None), (0, None), (2, "012**"), (4, None), (5, "012**")],
        "value zip",
    ),
    "stream_daily_summary": Example(
        LINKS,
        [
            (U1, "42", -1),
            (U1, "SP-1", 9),
            (U2, "42", 5),
            (U2, "43", 4),
            (U2, POOL, None),
        ],
        "utility_id service_point_id peak_usage_value",
    ),
    "stream_quality_monitor": Example(
        LINKS,
        [
            (U1, JANUARY, 4, 0, 1, 1, 1, 0, 2, -1, 9),
            (U2, JANUARY, 3, 1, 0, 0, 0, 0, 2, 4, 5),
        ],
    ),
    "stream_silent_meters": Example(
        {
            "utility1_intervals": [
                reading(at="2024-01-04T10:00:00Z"),
                reading(at="2024-01-01T10:00:00Z", meter="MTR-2"),
                reading(None, "2024-01-09T10:00:00Z", meter="MTR-2"),
                reading(at="2024-01-01T10:00:01Z", meter="MTR-3"),
            ],
            "utility2_intervals": [daily_reading(at="20230101")],
        },
        [
            ("77", 0, False),
            ("MTR-1", 0, False),
            ("MTR-2", 3, True),
            ("MTR-3", 2, False),
        ],
        "meter_id silent_days is_silent",
    ),
    "summary_daily_by_channel": Example(
        DUPLICATES,
        [("KVARH 15M", 1.5, 1), ("KWH 15M", 1, 1)],
        "channel total_usage interval_count",
    ),
    "duplicate_conflicts": Example(
        DUPLICATES,
        [(2, 1, False, 1.5, 1.5, 1.5, 1.5), (4, 4, True, 1, 7, 1, 4)],
        "copies distinct_values is_conflict min_value max_value first_value last_value",
    ),
    "dedup_rule_impact": Example(
        DUPLICATES,
        [
            (U1, "ignore_channel", 1, 500 / 6, 1),
            (U1, "keep_all", 6, 0, 15),
            (U1, "keep_corrected", 2, 400 / 6, 8.5),
            (U1, "keep_first", 2, 400 / 6, 2.5),
            (U1, "keep_last", 2, 400 / 6, 5.5),
        ],
    ),
    "meter_premise_history": Example(
        METER_MOVES,
        [
            (1, "42", JANUARY, FEBRUARY),
            (2, "43", FEBRUARY, APRIL),
            (3, "42", APRIL, None),
        ],
        "version_no service_point_id valid_from valid_to",
    ),
    "misattributed_readings": Example(
        METER_MOVES, [("77", "42", "43", 2, 2, FEBRUARY, date(2024, 4, 2))]
    ),
    "readings_outside_meter_life": Example(
        METER_MOVES, [(1, "before_install"), (8, "after_removal")], "value reason"
    ),
    "hourly_load_shape": Example(LOAD, [("SP-1", 10, 2, 3), ("SP-2", 10, 2, 3)]),
    "system_peak_contributors": Example(
        LOAD,
        [
            (jan(1), rank, datetime(2024, 1, 1, 10), 6, f"SP-{rank}", 3)
            for rank in (1, 2)
        ],
    ),
    "summary_local_days": Example(
        {
            "utility1_intervals": [
                reading(at=(start + timedelta(hours=hour)).isoformat())
                for start in map(
                    datetime.fromisoformat, ("2024-03-10T05Z", "2024-11-03T04Z")
                )
                for hour in range(26)
            ]
        },
        [
            (datetime(2024, 3, 10), 23),
            (datetime(2024, 3, 11), 3),
            (datetime(2024, 11, 3), 25),
            (datetime(2024, 11, 4), 1),
        ],
        "bucket_start interval_count",
    ),
    "location_daily_profile": Example(
        {"utility1_intervals": days("SP-1", {1: "0", 2: None}) + days(None, {3: "1"})},
        [(jan(1), True, 1, 0), *((jan(day), False, 0, None) for day in range(2, 32))],
        "usage_date has_data interval_count total_usage",
    ),
    "peak_on_day": Example(
        LINKS,
        [(U1, -1), (U2, 5)],
        "utility_id peak_usage_value",
        {"today": jan(2), "service_point_id": "42"},
    ),
    "lowest_usage_locations": Example(
        {
            "utility1_intervals": [
                *days("SP-9", {1: "1", 2: "1"}),
                *days("SP-10", {1: "-1", 2: "3"}),
                *days("SP-2", {1: "0", 2: None}),
                *days("SP-3", {1: "2", 2: "2"}),
            ]
        },
        [(U1, 1, "SP-10", 2, 1, -1), (U1, 2, "SP-9", 2, 1, 1)],
        options={"count": 2, "min_days": 2},
    ),
    "zero_usage_streaks": Example(
        {
            "utility1_intervals": [
                reading("0", "2023-12-31T10:00:00Z"),
                *days(
                    "SP-1",
                    {1: "0", 2: "0", 3: None, 4: "0", 5: "0", 6: "1", 7: "0", 9: "0"},
                ),
                *days("SP-1", {6: "-1"}, hour=11),
            ]
        },
        [(U1, "SP-1", date(2023, 12, 31), jan(2), 3)],
    ),
    "rolling_usage_trend": Example(
        {
            "utility1_intervals": days(
                "SP-1", {1: "2", 7: "4", 8: "8", 9: None, 15: "3"}
            )
        },
        [(1, 2, None, None), (1, 3, 6, 0.5), (2, 3, None, None), (2, 6, 2, 3)],
        "week_days week_mean prior_week_mean week_ratio",
    ),
    "der_siting_screen": Example(
        {
            "utility1_service_points": [service_point("SP-1"), service_point("SP-2")],
            "utility1_intervals": [
                *days("SP-1", {1: "-1", 2: "1", 3: "7"}),
                *days("SP-1", {1: "3", 2: "3", 3: "7"}, hour=18),
                *days("SP-2", {1: "0", 2: "0"}),
                *days("SP-2", {1: "3", 2: "3"}, hour=18),
                *days("SP-3", {1: "0", 2: "0"}),
                *days("SP-3", {1: "9", 2: "9"}, hour=18),
            ],
        },
        [("012**", 1, U1, "SP-1", 2, 3, 1), ("012**", 2, U1, "SP-2", 2, 3, 0)],
        options={"min_days": 2},
    ),
    "parse_failure_report": Example(
        {
            "utility1_intervals": [
                reading("N/A", duration="900.0"),
                reading("1d"),
                reading("1d"),
            ],
            "utility2_intervals": [daily_reading(" ", "20240230")],
        },
        [
            (U1, "value", "1d", 2, 1),
            (U2, "timestamp", "20240230", 1, 0),
            (U2, "value", " ", 1, 0),
        ],
    ),
    "outlier_readings_by_meter": Example(
        {
            "utility1_intervals": [
                *days("SP-1", {1: "-1", 2: "2", 3: "3", 4: "4", 5: "7.5"}),
                reading("1000", channel=None),
            ]
        },
        [(7.5, -1, 7)],
        "value lower_fence upper_fence",
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since jobs this small spend most of their time idle."""

    def run_example(job: str, source_dir) -> list:
        example = EXAMPLES[job]
        result_df = JOBS[job](
            spark, write_source(source_dir, **example.tables), **example.options
        )
        return collect_sorted(result_df, *example.columns.split())

    items = [item for item in request.session.items if item.path == request.path]
    jobs = [item.callspec.params["job"] for item in items]
    pool = ThreadPoolExecutor(6)
    yield {
        job: pool.submit(run_example, job, tmp_path_factory.mktemp(job)) for job in jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(results, job):
    assert results[job].result() == EXAMPLES[job].expected
