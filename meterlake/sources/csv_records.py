"""Parse the numbered lines of a feed's files into CSV records, including multiline records.

Spark's multiline CSV mode reads each file in one task, alters line breaks in fields, and lets an
unclosed quote consume subsequent records. Tracking quote parity avoids all three: a line starts
inside quotes exactly when an odd number of quotes precede it (a running sum over splits and lines).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.cells import prevent_filter_pushdown
from meterlake.functions.csv_text import parse_header_names, split_fields, unescape
from meterlake.operators.joins import SMALL_SALT_FACTOR, lookup
from meterlake.sources.feeds import Feed, FeedSchemaError
from meterlake.sources.scratch import Scratch

SPLIT_KEY = ("file_path", "block_start")


def feed_records(lines: DataFrame, feed: Feed, scratch: Scratch) -> DataFrame:
    """Parse records into columns by header name, with their first line number as `arrival_seq`.

    `lines` must include line endings. Empty lines are skipped and missing trailing fields are null.
    Malformed quoting or an extra field raises an error naming the file; no record is dropped.
    """
    quote_count = F.octet_length("line_text") - F.octet_length(
        F.replace("line_text", F.lit('"'))
    )
    lines = lines.withColumn("unbalanced", quote_count % 2)
    splits = scratch.keep(_split_metadata(lines))
    lines = lookup(
        lines, splits, SPLIT_KEY, spread=SMALL_SALT_FACTOR, spread_by=["line_seq"]
    )
    header = _shared_header(lines.filter("line_seq = header_seq"), feed)

    data_lines = lines.filter("line_seq > header_seq")
    single_lines = data_lines.filter(~F.col("tangled")).select(
        "file_path", "line_seq", "line_text"
    )
    fields = F.coalesce(
        split_fields(F.col("record")), _raise_file_error("a record with broken quoting")
    )
    has_valid_field_count = F.when(F.size("fields") <= len(header), True)
    feed_columns = [name for name in header if name in feed.columns]
    return (
        single_lines.unionByName(_joined(data_lines.filter("tangled")))
        .filter(_is_non_empty_line())
        .withColumn("record", _strip_line_ending())
        .withColumn("fields", prevent_filter_pushdown(fields))
        .filter(
            has_valid_field_count.otherwise(
                _raise_file_error("a record with more fields than its header")
            )
        )
        .select(
            F.col("line_seq").alias("arrival_seq"),
            *(
                unescape(F.get("fields", header.index(name))).alias(name)
                for name in feed_columns
            ),
        )
    )


def _split_metadata(lines: DataFrame) -> DataFrame:
    """Compute, per split, the file's header position and a multiline record flag (`tangled`).

    Only numeric columns are aggregated: a string aggregate would sort, and likely spill, all lines.
    """
    file_window = Window.partitionBy("file_path")
    non_empty_seq = F.when(_is_non_empty_line(), F.col("line_seq"))
    unbalanced = F.col("within")
    prior_unbalanced = (
        F.sum(unbalanced).over(file_window.orderBy("block_start")) - unbalanced
    )
    return (
        lines.groupBy(*SPLIT_KEY)
        .agg(
            F.sum("unbalanced").alias("within"),
            F.min(non_empty_seq).alias("first_line"),
        )
        .select(
            *SPLIT_KEY,
            F.min("first_line").over(file_window).alias("header_seq"),
            prior_unbalanced.alias("before"),
            ((unbalanced > 0) | (prior_unbalanced % 2 == 1)).alias("tangled"),
            (F.sum(unbalanced).over(file_window) % 2 == 1).alias("unclosed"),
        )
    )


def _shared_header(header_lines: DataFrame, feed: Feed) -> list[str]:
    headers = (
        header_lines.groupBy(parse_header_names(_strip_line_ending()).alias("names"))
        .agg(
            F.min(F.when(F.col("unclosed"), F.col("file_path"))).alias("unclosed_file")
        )
        .take(2)
    )
    if len(headers) != 1:
        raise FeedSchemaError(
            f"The files of {feed.name} need one header, the same in all"
        )
    if headers[0].unclosed_file:
        raise FeedSchemaError(
            f"{headers[0].unclosed_file} has a record with broken quoting"
        )
    return feed.checked_header(headers[0].names or [])


def _joined(lines: DataFrame) -> DataFrame:
    """Reassemble lines into one row per record.

    A stray quote raises an error on its own line, before it can consume subsequent records.
    """
    split_window = Window.partitionBy(*SPLIT_KEY).orderBy("line_seq")
    lines = lines.withColumn(
        "after", F.col("before") + F.sum("unbalanced").over(split_window)
    )
    prior_unbalanced = F.col("after") - F.col("unbalanced")
    starts_quoted = prior_unbalanced % 2 == 1
    ends_quoted = F.col("after") % 2 == 1
    balanced = F.concat_ws(
        "", F.when(starts_quoted, '"'), _strip_line_ending(), F.when(ends_quoted, '"')
    )
    text = F.when(
        split_fields(balanced).isNull(), _raise_file_error("a stray quote")
    ).otherwise(lines.line_text)
    fragments = F.sort_array(F.collect_list(F.struct("line_seq", text.alias("text"))))[
        "text"
    ]
    multiline = (
        lines.filter(starts_quoted | ends_quoted)
        .groupBy("file_path", F.shiftright(prior_unbalanced, 1).alias("record"))
        .agg(
            F.min("line_seq").alias("line_seq"),
            F.array_join(fragments, "").alias("line_text"),
        )
        .drop("record")
    )
    return multiline.unionByName(
        lines.filter(~starts_quoted & ~ends_quoted).select(*multiline.columns)
    )


def _is_non_empty_line() -> Column:
    return F.ltrim("line_text", F.lit("\r\n")) != ""


def _strip_line_ending() -> Column:
    return F.rtrim("line_text", F.lit("\r\n"))


def _raise_file_error(reason: str) -> Column:
    return F.raise_error(F.concat("file_path", F.lit(f" has {reason}")))
