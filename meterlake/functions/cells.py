"""Parsers for a feed's text cells. Malformed values become null instead of failing the job.

Spark's casts alone are too permissive: they accept `1d` as a number and `2024` as a timestamp.
Each parser therefore validates the format first and uses the cast only for conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions.times import utc_midnight

# Strings that represent a missing value. They are matched exactly.
MISSING_TOKENS = (
    "",
    "null",
    "NULL",
    "None",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_PLAIN_NUMBER_PATTERN = r"-?+\d{1,18}+\.?+\d{0,18}+"
_NUMBER_PATTERN = r" *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+"
_DATETIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_COMPACT_DATE_PATTERN = r"(?!0000)\d{8}"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether `text` matches the regex in full."""
    return text.rlike(rf"\A{pattern}\z")


def null_if_missing(name: str) -> Column:
    """Cast the named column to string and replace missing-value tokens with null."""
    cast_expr = f"CAST(`{name}` AS STRING)"
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return F.expr(
        f"CASE WHEN {cast_expr} NOT IN ({tokens}) THEN {cast_expr} END"
    ).alias(name)


def number(text: Column) -> Column:
    """Parse a finite decimal number, allowing a sign, an exponent and surrounding spaces."""
    parsed = text.try_cast("double")
    is_finite = is_full_match(text, _NUMBER_PATTERN) & (F.abs(parsed) < float("inf"))
    # Fast path: nearly all cells are plain numbers, which cannot overflow and need only one cast.
    return F.when(is_full_match(text, _PLAIN_NUMBER_PATTERN) | is_finite, parsed)


def iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    with_offset = F.when(
        is_full_match(text, _DATETIME_PATTERN + _UTC_OFFSET_PATTERN), text
    ).when(is_full_match(text, _DATETIME_PATTERN), F.concat(text, F.lit("Z")))
    return with_offset.try_cast("timestamp_ltz")


def parse_compact_date(text: Column) -> Column:
    """Parse a `yyyyMMdd` string as a date."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(is_full_match(text, _COMPACT_DATE_PATTERN), iso_date.try_cast("date"))


def compact_date_midnight(text: Column) -> Column:
    """Parse a `yyyyMMdd` string as a timestamp at the start of that UTC day."""
    return utc_midnight(parse_compact_date(text))


def prevent_filter_pushdown(column: Column) -> Column:
    """Wrap `column` in a predicate pushdown barrier. Use on at most one column per `select`.

    Catalyst pushes a filter below a projection by inlining the projected expression, so each
    predicate on a parsed column would parse the cell again. Filters cannot be pushed through a
    generator, and exploding a single-element array is the cheapest generator available.
    """
    return F.explode(F.array(column))
