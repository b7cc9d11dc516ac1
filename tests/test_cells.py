"""Tests for parsing individual cell values. The invalid inputs are deliberately malformed."""

from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from meterlake.functions import cells, times


def parse_cells(spark, parser, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "cell string")
    table = df.select("cell", parser(F.col("cell")).alias("result")).toArrow()
    return dict(
        zip(table["cell"].to_pylist(), table["result"].to_pylist(), strict=True)
    )


def test_only_exact_missing_tokens_become_null(spark):
    non_missing = ["Null", " ", "NA ", "none", "0", "007"]
    actual = parse_cells(
        spark,
        lambda _: cells.null_if_missing("cell"),
        [*cells.MISSING_TOKENS, *non_missing],
    )
    assert actual == {
        **dict.fromkeys(cells.MISSING_TOKENS),
        **{text: text for text in non_missing},
    }


def test_parses_only_valid_finite_numbers(spark):
    valid = {
        "900.0": 900,
        " +1.5 ": 1.5,
        "-.5": -0.5,
        "2.": 2,
        "2.8E-01": 0.28,
        "9" * 30: 1e30,
    }
    invalid = [
        "1d",
        "7f",
        "0x1F",
        "1,204.5",
        "1.2.3",
        ".",
        " ",
        "1e",
        "\t1",
        "1\n",
        "\u22124",
    ]
    non_finite = ["NaN", "Infinity", "1e999", "9" * 400]
    expected = {**valid, **dict.fromkeys([*invalid, *non_finite, None])}
    assert parse_cells(spark, cells.number, expected) == expected


def test_iso_timestamps_are_parsed_per_row_and_default_to_utc(spark):
    timestamp = datetime(2024, 3, 10, 2, 30, tzinfo=UTC)
    valid = [
        "2024-03-10T02:30:00Z",
        "2024-03-10 02:30:00",
        "2024-03-09T21:30:00-05:00",
        "2024-03-10T08:00:00.000000+05:30",
    ]
    invalid = [
        "2024-03-10",
        "2024-03-10T02:30",
        "2024-02-30T00:00:00",
        "2024-03-10T24:00:00",
        "2024-03-10T02:30:00 EST",
        "2024-03-10T02:30:00.1234567",
        "0000-01-01T00:00:00",
        " 2024-03-10T02:30:00",
    ]
    expected = {**dict.fromkeys(valid, timestamp), **dict.fromkeys(invalid)}
    assert parse_cells(spark, cells.iso_time, expected) == expected


def test_compact_dates_are_not_parsed_as_epoch_timestamps(spark):
    invalid = ["20250230", "00000101", "2025034", "20250304.0", "2025-03-04"]
    expected = {"20250304": datetime(2025, 3, 4, tzinfo=UTC), **dict.fromkeys(invalid)}
    assert parse_cells(spark, cells.compact_date_midnight, expected) == expected


def test_dates_are_extracted_in_utc(spark):
    expected = {
        "2025-03-04T22:00:00-05:00": date(2025, 3, 5),
        "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
    }
    assert (
        parse_cells(spark, lambda cell: times.utc_date(cells.iso_time(cell)), expected)
        == expected
    )


def test_add_seconds_ignores_dst_and_returns_null_on_overflow(spark):
    start = F.lit(datetime(2024, 3, 9, 12, tzinfo=UTC))
    expected = {
        "86400": datetime(2024, 3, 10, 12, tzinfo=UTC),
        "-0.25": datetime(2024, 3, 9, 11, 59, 59, 750_000, tzinfo=UTC),
        **dict.fromkeys(["1e12", "-1e11", "9.2e12", "1e300"]),
    }
    actual = parse_cells(
        spark, lambda cell: times.add_seconds(start, cells.number(cell)), expected
    )
    assert actual == expected
