"""Helpers for building small test feeds. All IDs, addresses and readings are synthetic."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from meterlake.sources.feeds import FEEDS

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (date(2024, month, 3) for month in range(1, 6))

FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}

_ARROW_TYPES = {"bigint": pa.int64(), "date": pa.date32(), "string": pa.string()}
_SCHEMAS = {
    "inbox_lines": {
        "line_seq": pa.int64(),
        "file_path": pa.string(),
        "line_text": pa.string(),
    },
    "usage_reviews": {
        "review_id": pa.int64(),
        "utility_id": pa.string(),
        "service_point_id": pa.string(),
        "usage_date": pa.date32(),
        "is_anomaly": pa.bool_(),
    },
    **{
        feed.name: {
            **{name: _ARROW_TYPES[dtype] for name, dtype in feed.receipt_types.items()},
            **dict.fromkeys(feed.columns, pa.string()),
        }
        for feed in FEEDS
    },
}


def reading(
    value="1", at="2024-01-01T10:00:00Z", place="SP-1", meter="MTR-1", **overrides
) -> dict:
    """Build a utility1_intervals row."""
    row = {
        "service_delivery_point_id": place,
        "meter_id": meter,
        "timestamp": at,
        "value": value,
    }
    return {"channel": "KWH 15M", "duration": "900", **row, **overrides}


def daily_reading(value="1", at="20240101", meter="77", **overrides) -> dict:
    """A row of utility2_intervals."""
    row = {"meter_id": meter, "timestamp": at, "value": value}
    return {"channel": "kWh", "duration": "86400", **row, **overrides}


def service_point(
    place="SP-1", city="Testville", zip_code="01234", **overrides
) -> dict:
    """Build a utility1_service_points row."""
    row = {
        "service_point_id": place,
        "service_point_city": city,
        "service_point_zip": zip_code,
    }
    return {
        "service_point_street": "1 Sample Street",
        "service_point_state": "XX",
        **row,
        **overrides,
    }


def premise(place="42", city="Testville", zip_code="01234", **overrides) -> dict:
    """Build a utility2_service_points row."""
    row = {"premise_id": place, "premise_city": city, "premise_zip": zip_code}
    return {
        "premise_street": "Sample Street",
        "premise_region": "YY",
        **row,
        **overrides,
    }


def premise_meter(meter="77", place="42", **overrides) -> dict:
    """Build a utility2_meters row."""
    return {"meter_id": meter, "premise_id": place, **overrides}


def write_source(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to a source directory. Tables without supplied rows are empty."""
    for name in _SCHEMAS:
        add_rows(folder, name, tables.pop(name, []))
    assert not tables, f"no such tables: {list(tables)}"
    return str(folder)


def add_rows(folder: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet file to a table. By default, its rows are sequenced after existing rows."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    sequence_column = next(iter(_SCHEMAS[table_name]))
    records = [
        {sequence_column: seq, "drop_date": JANUARY, "drop_kind": "original", **row}
        for seq, row in enumerate(rows, start=part_index * 1_000_000)
    ]
    table = pa.Table.from_pylist(records, pa.schema(_SCHEMAS[table_name]))
    pq.write_table(table, table_dir / f"part-{part_index:03d}.parquet")


def inbox_lines(files: dict[str, list[str | None]]) -> list[dict]:
    return [
        {"file_path": path, "line_text": line} for path in files for line in files[path]
    ]


def write_files(folder: Path, files: dict[str, str]) -> str:
    for path, text in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(text.encode())
    return str(folder)


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows (nulls first) as tuples, or as scalars if there is only one column."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if table.num_columns == 1 else rows


def list_parquet_files(folder: Path | str) -> set[Path]:
    """Recursively list the Parquet part files in a table or warehouse directory."""
    return set(Path(folder).rglob("part-*.parquet"))


def count_parquet_rows(files: set[Path]) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)
