"""UTC calendar periods for time bucketing, at granularities from a second to a year."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    utc_date,
    utc_midnight,
    utc_month,
)

_WEEKDAYS = ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")
_MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)

_LENGTH_IN_SECONDS = {
    "second": 1,
    "minute": 60,
    "hour": SECONDS_PER_HOUR,
    "day": SECONDS_PER_DAY,
    "week": 7 * SECONDS_PER_DAY,
}
_LENGTH_IN_MONTHS = {"month": 1, "quarter": 3, "year": 12}
_ANCHORS_BY_UNIT = {"week": _WEEKDAYS, "quarter": _MONTHS, "year": _MONTHS}

# Maps lowercase pandas period aliases to units.
_UNIT_CODES = {
    "s": "second",
    "t": "minute",
    "min": "minute",
    "h": "hour",
    "d": "day",
    "w": "week",
    "m": "month",
    "q": "quarter",
    "y": "year",
    "a": "year",
}


@dataclass(frozen=True)
class Period:
    """A calendar granularity for bucketing timestamps.

    `ending` anchors a week on its last day (`WED`), and a quarter or year on the year's last
    month (`JAN`). By default, weeks end on Sunday and years in December.
    """

    unit: str
    ending: str | None = None

    def __post_init__(self) -> None:
        if self.unit not in _LENGTH_IN_SECONDS and self.unit not in _LENGTH_IN_MONTHS:
            units = ", ".join([*_LENGTH_IN_SECONDS, *_LENGTH_IN_MONTHS])
            raise ValueError(f"Unknown period {self.unit!r}; expected one of {units}")
        if self.ending is not None and self.ending not in _ANCHORS_BY_UNIT.get(
            self.unit, ()
        ):
            raise ValueError(f"A {self.unit} cannot end on {self.ending!r}")

    @classmethod
    def named(cls, name: str) -> Self:
        """Parse a period name such as `day` or `week-WED`, or an alias such as `D` or `Q-JAN`."""
        unit, _, ending = name.partition("-")
        return cls(_UNIT_CODES.get(unit.lower(), unit.lower()), ending.upper() or None)

    @property
    def holds_whole_days(self) -> bool:
        return _LENGTH_IN_SECONDS.get(self.unit, SECONDS_PER_DAY) >= SECONDS_PER_DAY

    def start_of(self, timestamp: Column | str) -> Column:
        """Truncate `timestamp` to the start of its period."""
        if self.unit in _LENGTH_IN_MONTHS:
            month = utc_month(timestamp)
            first_month = _MONTHS.index(self.ending or "DEC") + 2
            month_offset = F.pmod(
                F.month(month) - first_month, _LENGTH_IN_MONTHS[self.unit]
            )
            return utc_midnight(F.add_months(month, -month_offset))
        if self.unit == "week":
            day = utc_date(timestamp)
            first_weekday = _WEEKDAYS.index(self.ending or "SUN") + 1
            return utc_midnight(
                F.date_sub(day, F.pmod(F.weekday(day) - first_weekday, 7))
            )
        seconds = F.unix_seconds(timestamp)
        return F.timestamp_seconds(
            seconds - F.pmod(seconds, _LENGTH_IN_SECONDS[self.unit])
        )

    def end_of(self, start: Column | str) -> Column:
        """Return the last microsecond of the period that begins at `start`."""
        if self.unit in _LENGTH_IN_MONTHS:
            next_start_date = F.add_months(
                utc_date(start), _LENGTH_IN_MONTHS[self.unit]
            )
            next_start = F.unix_micros(utc_midnight(next_start_date))
        else:
            next_start = (
                F.unix_micros(start) + _LENGTH_IN_SECONDS[self.unit] * MICROS_PER_SECOND
            )
        return F.timestamp_micros(next_start - 1)


HOUR = Period("hour")
DAY = Period("day")
