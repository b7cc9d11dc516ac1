"""Parse the lines of delivered CSV files into feed records, using each file's own header.

Lines are never collected per file. Headers are extracted in a single aggregation and joined back
to the distributed lines, so a very large file is split across tasks like any other input.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.cells import null_if_missing, prevent_filter_pushdown
from meterlake.functions.csv_text import parse_header_names, split_fields, unescape
from meterlake.model import CORRECTED_DROP, ORIGINAL_DROP
from meterlake.operators.joins import lookup
from meterlake.sources.feeds import FEEDS, Feed

ACCEPTED = "accepted"

HEADER_REPORT_COLUMNS = (
    "file_path",
    "status",
    "missing_required",
    "absent_optional",
    "extra_columns",
    "data_lines",
)


def check_headers(lines: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return one row per file with its feed, header, schema differences and validation status."""
    non_empty_seq = F.when(F.col("line_text") != "", F.col("line_seq"))
    files = lines.groupBy("file_path").agg(
        F.min(non_empty_seq).alias("header_seq"),
        F.max("line_seq").alias("last_seq"),
        F.min_by("line_text", non_empty_seq).alias("header"),
        F.greatest(F.count(non_empty_seq) - 1, F.lit(0)).alias("data_lines"),
    )
    file_name = F.substring_index("file_path", "/", -1)
    files = files.withColumns(
        {
            "expected": F.try_element_at(_expectations_by_file_name(feeds), file_name),
            "column_names": prevent_filter_pushdown(
                parse_header_names(F.col("header"))
            ),
        }
    )

    expected = F.col("expected")
    column_names = F.col("column_names")
    missing_required = F.array_except(expected["required"], column_names)
    status = (
        F.when(expected.isNull(), "unknown_file")
        .when(column_names.isNull(), "no_header")
        .when(
            F.array_size(F.array_distinct(column_names)) < F.array_size(column_names),
            "repeated_column",
        )
        .when(F.array_size(missing_required) > 0, "missing_column")
        .otherwise(ACCEPTED)
    )
    return files.select(
        "file_path",
        status.alias("status"),
        _to_sorted_csv(missing_required).alias("missing_required"),
        _to_sorted_csv(F.array_except(expected["optional"], column_names)).alias(
            "absent_optional"
        ),
        _to_sorted_csv(F.array_except(column_names, expected["columns"])).alias(
            "extra_columns"
        ),
        "data_lines",
        expected["utility"].alias("feed"),
        expected["entity"].alias("entity"),
        "header_seq",
        "last_seq",
        "column_names",
    )


def filter_accepted_files(files: DataFrame) -> DataFrame:
    return files.filter(F.col("status") == ACCEPTED)


def filter_rejected_files(files: DataFrame) -> DataFrame:
    return files.filter(F.col("status") != ACCEPTED).select(*HEADER_REPORT_COLUMNS)


def find_malformed_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the lines of accepted files that have bad quoting or more fields than the header.

    The raw text is omitted because it may contain an address; use `line_seq` to trace it.
    """
    field_count = F.array_size("fields")
    reason = F.when(field_count.isNull(), "bad_quoting").otherwise("too_many_fields")
    return (
        _split_lines(lines, filter_accepted_files(files))
        .filter(field_count.isNull() | (field_count > F.col("expected_fields")))
        .select(
            "line_seq",
            "file_path",
            reason.alias("reason"),
            "expected_fields",
            field_count.alias("found_fields"),
        )
    )


def parse_feed_records(lines: DataFrame, files: DataFrame, feed: Feed) -> DataFrame:
    """Parse the well-formed lines of the feed's accepted files into its string columns.

    Missing values, omitted trailing fields and absent optional columns become null.
    """
    is_feed_file = F.col("file_path").endswith(feed.file_name)
    feed_files = filter_accepted_files(files).filter(
        (F.col("feed") == feed.utility) & (F.col("entity") == feed.entity)
    )
    positions = F.transform(
        F.lit(list(feed.columns)),
        lambda name: (F.array_position("column_names", name) - 1).cast("int"),
    )
    parsed_columns = [
        unescape(F.get("fields", F.col("positions")[index])).alias(name)
        for index, name in enumerate(feed.columns)
    ]
    return (
        _split_lines(
            lines.filter(is_feed_file), feed_files, positions.alias("positions")
        )
        .filter(F.array_size("fields") <= F.col("expected_fields"))
        .select("line_seq", "file_path", *parsed_columns)
        .select("line_seq", "file_path", *map(null_if_missing, feed.columns))
    )


def to_landing_schema(
    feed_records: DataFrame, feed: Feed, received_on: date
) -> DataFrame:
    """Convert `parse_feed_records` output to the landing schema: metadata, source file and data.

    The drop date comes from a directory like `2024-02-03` in the file path and defaults to
    `received_on`. A directory named `corrected` marks a delivery of restated readings.
    """
    path_date = F.regexp_extract("file_path", r"\A(?:.*/)?(\d{4}-\d\d-\d\d)/", 1)
    is_corrected = F.array_contains(F.split("file_path", "/"), CORRECTED_DROP)
    ingestion_metadata = {
        "arrival_seq": F.col("line_seq"),
        "drop_date": F.coalesce(path_date.try_cast("date"), F.lit(received_on)),
        "drop_kind": F.when(is_corrected, CORRECTED_DROP).otherwise(ORIGINAL_DROP),
    }
    return feed_records.withColumns(ingestion_metadata).select(
        *feed.receipt_types, "file_path", *feed.columns
    )


def count_null_cells(feed: Feed) -> Column:
    """Return the number of null feed columns in each record."""
    return sum(F.col(name).isNull().cast("int") for name in feed.columns)


def _split_lines(
    lines: DataFrame, files: DataFrame, *file_columns: Column
) -> DataFrame:
    """Split the data lines of `files` into `fields` and add the header's `expected_fields`."""
    expected_fields = F.array_size("column_names").alias("expected_fields")
    headers = files.select("file_path", "header_seq", expected_fields, *file_columns)
    return (
        lookup(lines, headers, ["file_path"], "inner", spread_by=["line_seq"])
        .filter((F.col("line_text") != "") & (F.col("line_seq") > F.col("header_seq")))
        .withColumn("fields", prevent_filter_pushdown(split_fields(F.col("line_text"))))
    )


def _expectations_by_file_name(feeds: Sequence[Feed]) -> Column:
    def to_string_array(columns: Sequence[str]) -> Column:
        return F.array_remove(F.split(F.lit(",".join(columns)), ","), "")

    expectations = [
        F.struct(
            F.lit(feed.utility).alias("utility"),
            F.lit(feed.entity).alias("entity"),
            to_string_array(feed.columns).alias("columns"),
            to_string_array(feed.required).alias("required"),
            to_string_array(feed.optional).alias("optional"),
        )
        for feed in feeds
    ]
    return F.map_from_arrays(
        F.lit([feed.file_name for feed in feeds]), F.array(*expectations)
    )


def _to_sorted_csv(names: Column) -> Column:
    return F.array_join(F.sort_array(names), ",")
