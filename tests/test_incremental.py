"""Tests that resumed or rerun incremental jobs give the same result as one uninterrupted run."""

from datetime import date

import pytest

from meterlake.check_sql import build_check_sql
from meterlake.plans.linkage import jobs as linkage
from meterlake.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows, run_sql
from tests.feeds import (
    APRIL,
    add_rows,
    daily_reading,
    list_parquet_files,
    reading,
    collect_sorted,
    service_point,
    write_source,
)


@pytest.fixture
def source(tmp_path) -> str:
    """Write a source where SP-1 changes city, SP-2 arrives late and SP-3 never arrives.

    The April drop contains corrections and late-arriving readings for January.
    """
    return write_source(
        tmp_path / "in",
        utility1_service_points=[
            service_point("SP-1", "Oldtown"),
            service_point(None),
            service_point("SP-1", "Newtown", drop_date=APRIL),
            service_point("SP-2", drop_date=APRIL),
        ],
        utility1_intervals=[
            reading("7", "2023-12-31T10:00:00Z"),
            reading("9", "2024-01-01T10:00:00Z"),
            reading("2", "2024-01-01T11:00:00Z"),
            reading("3", place="SP-2"),
            reading("4", place="SP-3", at=None),
            reading("1", "2024-01-01T10:00:00Z", drop_date=APRIL),
            reading("8", "2024-01-01T10:00:00Z", drop_date=APRIL),
            reading("5", "2024-01-02T10:00:00Z", drop_date=APRIL),
        ],
        utility2_intervals=[
            daily_reading("1", "20240201"),
            daily_reading("6", "20240201"),
        ],
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "out")


@pytest.mark.parametrize(
    "job, table, nth_write",
    [
        (linkage.release_quarantined_readings, linkage.WAITING_READINGS_TABLE, 1),
    ],
)
def test_interrupted_job_resumes_and_rerun_writes_nothing(
    spark, source, warehouse, stop_before_publishing, job, table, nth_write
):
    expected = run_sql(build_check_sql(job.__name__), source)
    stop_before_publishing(table, nth_write)
    with pytest.raises(InterruptedError):
        job(spark, source, warehouse.location)
    assert_same_rows(job(spark, source, warehouse.location), expected)

    committed_files = list_parquet_files(warehouse.table(table).path)
    assert_same_rows(job(spark, source, warehouse.location), expected)
    assert list_parquet_files(warehouse.table(table).path) == committed_files


def test_every_reading_is_either_linked_or_quarantined(spark, source, warehouse):
    add_rows(source, "utility1_meters", [{"meter_id": "MTR-1"}])
    for _ in range(2):
        quarantined_df = linkage.quarantine_unlinked_readings(
            spark, source, warehouse.location
        )
    assert collect_sorted(quarantined_df, "value", "reason") == [
        (1, "unknown_meter"),
        (4, "unknown_service_point"),
    ]
    assert collect_sorted(warehouse.read(linkage.LINKED_READINGS_TABLE), "value") == [
        2,
        3,
        5,
        7,
        9,
    ]
