"""Feed definitions for each utility, with column mappings to the common data model.

Feeds are declarative. To onboard another utility, add its three entries to `FEEDS`.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column

from meterlake.functions import cells
from meterlake.functions.csv_text import BYTE_ORDER_MARK
from meterlake.model import INTERVALS, METERS, SERVICE_POINTS


class FeedSchemaError(ValueError):
    """Raised when a feed's columns do not match the schema agreed with its utility."""


@dataclass(frozen=True, eq=False)
class Feed:
    """The source schema of one entity from one utility.

    `mapping` maps each model column that the feed populates to its source column. Source columns
    are required unless listed in `optional`. `read_start` parses an interval feed's start time
    into a timestamp.
    """

    utility: str
    entity: str
    mapping: Mapping[str, str]
    optional: tuple[str, ...] = ()
    read_start: Callable[[Column], Column] = cells.iso_time

    @property
    def name(self) -> str:
        return f"{self.utility}_{self.entity}"

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def csv_path(self) -> str:
        return f"{self.utility}/{self.file_name}"

    @property
    def parquet_path(self) -> str:
        return f"{self.name}.parquet"

    @property
    def landing_table(self) -> str:
        return f"landing/{self.name}"

    @property
    def utility_id(self) -> str:
        return self.utility.upper()

    @property
    def columns(self) -> tuple[str, ...]:
        """The distinct source column names."""
        return tuple(dict.fromkeys(self.mapping.values()))

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(name for name in self.columns if name not in self.optional)

    @property
    def receipt_types(self) -> dict[str, str]:
        """Types of the ingestion metadata columns, which give a row's arrival order and drop."""
        types = {"arrival_seq": "bigint", "drop_date": "date"}
        return {**types, "drop_kind": "string"} if self.entity == INTERVALS else types

    @property
    def names_service_point(self) -> bool:
        return "service_point_id" in self.mapping

    def checked_header(
        self, header: Iterable[str], also_required: Iterable[str] = ()
    ) -> list[str]:
        """Return trimmed, lowercase column names, raising on missing or duplicate columns."""
        names = [name.removeprefix(BYTE_ORDER_MARK).strip().lower() for name in header]
        if missing := [
            name for name in (*also_required, *self.required) if name not in names
        ]:
            raise FeedSchemaError(
                f"{self.name} lacks required columns: {', '.join(missing)}"
            )
        if duplicates := sorted({name for name in names if names.count(name) > 1}):
            raise FeedSchemaError(
                f"{self.name} repeats columns: {', '.join(duplicates)}"
            )
        return names


FEEDS = (
    Feed(
        "utility1",
        SERVICE_POINTS,
        mapping={
            "service_point_id": "service_point_id",
            "service_point_number": "service_point_number",
            "street": "service_point_street",
            "city": "service_point_city",
            "zip": "service_point_zip",
            "state": "service_point_state",
            "installed_at": "installed_at",
            "removed_at": "removed_at",
            "created_at": "created",
            "updated_at": "updated",
        },
        optional=("installed_at", "removed_at", "created", "updated"),
    ),
    Feed(
        "utility1",
        METERS,
        mapping={
            "meter_id": "meter_id",
            "serial_number": "meter_id",
            "meter_type": "meter_type",
            "meter_category": "meter_category",
        },
        optional=("meter_type", "meter_category"),
    ),
    Feed(
        "utility1",
        INTERVALS,
        mapping={
            "service_point_id": "service_delivery_point_id",
            "meter_id": "meter_id",
            "channel": "channel",
            "duration_seconds": "duration",
            "value": "value",
            "quality": "quality",
            "interval_start_ts": "timestamp",
            "last_update_time": "last_update_time",
            "exported_at": "exported_at",
        },
        optional=("last_update_time", "exported_at"),
        read_start=cells.iso_time,
    ),
    Feed(
        "utility2",
        SERVICE_POINTS,
        mapping={
            "service_point_id": "premise_id",
            "house_num": "premise_house_num",
            "street": "premise_street",
            "house_supp": "premise_house_supp",
            "city": "premise_city",
            "zip": "premise_zip",
            "state": "premise_region",
            "created_at": "created_date",
        },
        optional=("premise_house_supp", "created_date"),
    ),
    Feed(
        "utility2",
        METERS,
        mapping={
            "meter_id": "meter_id",
            "serial_number": "meter_number",
            "meter_type": "meter_type",
            "meter_category": "meter_channel",
            "service_point_id": "premise_id",
            "installed_at": "installed_at",
            "removed_at": "removed_at",
            "created_at": "created",
            "updated_at": "updated",
        },
        optional=("meter_channel", "installed_at", "removed_at", "created", "updated"),
    ),
    Feed(
        "utility2",
        INTERVALS,
        mapping={
            "meter_id": "meter_id",
            "interval_start_ts": "timestamp",
            "duration_seconds": "duration",
            "value": "value",
            "quality": "quality",
            "channel": "channel",
        },
        read_start=cells.compact_date_midnight,
    ),
)

# Default utilities for jobs that apply to only some feeds. The first has hourly or finer
# readings, the second maps meters to service points, and the third sends duplicate records.
SUB_DAILY_UTILITY = "UTILITY1"
METER_LISTING_UTILITY = "UTILITY2"
REPEATING_UTILITY = "UTILITY2"
