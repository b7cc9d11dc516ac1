import csv
import itertools

from pyspark.sql import functions as F

from meterlake.functions.csv_text import split_fields, unescape


def reference_split(line: str) -> list[str] | None:
    """Parse a line with Python's csv module, or return None if it is invalid or cannot round-trip."""
    try:
        (fields,) = csv.reader([line], strict=True)
    except csv.Error:
        return None
    quoting_variants = [
        [
            '"' + field.replace('"', '""') + '"',
            *([] if set(field) & set('",') else [field]),
        ]
        for field in fields
    ]
    return (
        fields if line in map(",".join, itertools.product(*quoting_variants)) else None
    )


def split_with_spark(spark, lines: list[str]) -> dict:
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    return dict(
        df.select("line", F.transform(split_fields(F.col("line")), unescape)).collect()
    )


def test_split_matches_reference_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for n in range(1, 8)
        for chars in itertools.product('a,"\\', repeat=n)
    ]
    assert split_with_spark(spark, lines) == {
        line: reference_split(line) for line in lines
    }


def test_splits_very_long_lines_without_truncation(spark):
    many_quotes = '"' + 'a""' * 200_000 + '"'
    many_fields = ",".join(['"a"'] * 200_000)
    actual = split_with_spark(spark, [many_quotes, many_fields, many_fields + '"'])
    assert actual[many_quotes] == ['a"' * 200_000]
    assert actual[many_fields] == ["a"] * 200_000
    assert actual[many_fields + '"'] is None
