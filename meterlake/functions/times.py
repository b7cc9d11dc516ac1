"""UTC date and timestamp arithmetic that is independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Inclusive bounds of the years 1 to 9999, in microseconds since the Unix epoch.
_MIN_TIMESTAMP_MICROS = -62_135_596_800_000_000
_MAX_TIMESTAMP_MICROS = 253_402_300_799_999_999


def add_seconds(timestamp: Column | str, seconds: Column) -> Column:
    """Add fractional seconds to `timestamp`. Results outside the years 1 to 9999 become null."""
    offset_micros = F.rint(seconds * MICROS_PER_SECOND).try_cast("bigint")
    micros = F.try_add(F.unix_micros(timestamp), offset_micros)
    return F.when(
        micros.between(_MIN_TIMESTAMP_MICROS, _MAX_TIMESTAMP_MICROS),
        F.timestamp_micros(micros),
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Count complete 24-hour intervals elapsed, rather than calendar day boundaries crossed."""
    elapsed_micros = F.unix_micros(end) - F.unix_micros(start)
    return F.call_function(
        "div", elapsed_micros, F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND)
    )


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_hour_of_day(timestamp: Column | str) -> Column:
    return (F.pmod(F.unix_seconds(timestamp), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast(
        "int"
    )


def utc_midnight(day: Column | str) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert `timestamp` to UTC wall-clock time, as a timestamp without time zone."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def inclusive_date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from `start_date` to `end_date`, inclusive."""
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
