"""The common data model that every utility's feeds are conformed to."""

from datetime import UTC, datetime

SERVICE_POINTS = "service_points"
METERS = "meters"
INTERVALS = "intervals"

SERVICE_POINT_KEY = ("utility_id", "service_point_id")
METER_KEY = ("utility_id", "meter_id")
LINK_KEY = ("utility_id", "service_point_id", "meter_id")
SERIES_KEY = ("utility_id", "meter_id", "channel")
READING_KEY = (
    "utility_id",
    "service_point_id",
    "meter_id",
    "interval_start_ts",
    "channel",
)
KEYS = {SERVICE_POINTS: SERVICE_POINT_KEY, METERS: METER_KEY, INTERVALS: READING_KEY}

# Key that identifies duplicate rows within a single interval feed, before parsing.
RAW_READING_KEY = ("meter_id", "interval_start_ts", "channel")

LIFECYCLE_COLUMNS = ("installed_at", "removed_at", "created_at", "updated_at")

SERVICE_POINT_COLUMNS = (
    *SERVICE_POINT_KEY,
    "service_point_number",
    "house_num",
    "street",
    "house_supp",
    "city",
    "zip",
    "state",
    *LIFECYCLE_COLUMNS,
)

METER_COLUMNS = (
    *METER_KEY,
    "serial_number",
    "meter_type",
    "meter_category",
    "service_point_id",
    *LIFECYCLE_COLUMNS,
)

INTERVAL_COLUMNS = (
    "utility_id",
    "service_point_id",
    "meter_id",
    "interval_start_ts",
    "duration_seconds",
    "value",
    "quality",
    "channel",
    "last_update_time",
    "exported_at",
    "interval_end_ts",
    "arrival_seq",
)

# Placeholders for null IDs in published tables, and the label for totals across all utilities.
UNKNOWN_UTILITY = "UNKNOWN_UTILITY"
UNKNOWN_SERVICE_POINT = "UNKNOWN_SERVICE_POINT"
ALL = "ALL"

# Delivery types: the original monthly drop, and a later drop of corrected readings.
ORIGINAL_DROP = "original"
CORRECTED_DROP = "corrected"

# Readings that start before this come from meters whose clock was reset.
EARLIEST_PLAUSIBLE_START = datetime(2020, 1, 1, tzinfo=UTC)

# Values at or above this threshold are sentinels that meters send for a missing measurement.
MIN_FILL_VALUE = 99_999
