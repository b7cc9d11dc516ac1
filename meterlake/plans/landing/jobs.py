"""Landing jobs that preserve raw string values and row arrival order."""

import uuid
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.model import INTERVALS, ORIGINAL_DROP, SERVICE_POINTS
from meterlake.operators import inbox
from meterlake.operators.frames import union_by_name
from meterlake.operators.quality import column_volumes
from meterlake.session import run_concurrently
from meterlake.sources.csv_files import read_feed_csv, read_inbox
from meterlake.sources.feeds import FEEDS, Feed
from meterlake.sources.folders import Folder
from meterlake.sources.raw_feeds import conform
from meterlake.sources.scratch import Scratch, materialize
from meterlake.sources.warehouse import Warehouse

FILES_TABLE = "landing/files"
INTERVAL_FILES_TABLE = "landing/interval_files"
REJECTED_FILES_TABLE = "quarantine/rejected_files"
MALFORMED_LINES_TABLE = "quarantine/malformed_lines"


def land_raw_feeds(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    drop_date: date | None = None,
    drop_kind: str = ORIGINAL_DROP,
) -> DataFrame:
    """Ingest each `<source>/<utility>/<feed>.csv` into a landing table and report its volumes.

    The files form one delivery, dated `drop_date` (today by default). It replaces any earlier
    delivery with that date and leaves the others unchanged. All headers are validated before
    anything is written, and a feed with a malformed record is rejected entirely. The report is
    computed from the landed rows.
    """
    warehouse, drop_date = Warehouse(spark, output), drop_date or date.today()
    _land_drop(warehouse, source, FEEDS, drop_date, drop_kind)

    def compute_volumes(feed: Feed) -> DataFrame:
        landed = warehouse.table(feed.landing_table).read(_drop_batch_name(drop_date))
        return column_volumes(landed, feed.columns).select(*_feed_names(feed), "*")

    return union_by_name(map(compute_volumes, FEEDS))


def land_monthly_drops(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    drop_date: date | None = None,
    drop_kind: str = ORIGINAL_DROP,
) -> DataFrame:
    """Ingest the delivery in `<source>/<drop_date>/`, or all deliveries if no date is given.

    A delivery may contain any of the feeds. Rows are ordered by delivery date, then by position
    within the delivery, regardless of when it arrives. Existing deliveries are retained, and a
    redelivery replaces only its own date. Returns one row per feed and landed delivery, with its
    volume, preceding row count, and first and last ID.
    """
    warehouse = Warehouse(spark, output)
    source_dir = Folder(spark, source)
    for day in (
        [drop_date]
        if drop_date
        else map(date.fromisoformat, source_dir.find("????-??-??"))
    ):
        feeds = [feed for feed in FEEDS if source_dir.holds(f"{day}/{feed.csv_path}")]
        if not feeds:
            raise FileNotFoundError(f"{source_dir.path}/{day} holds no feed")
        _land_drop(warehouse, f"{source_dir.path}/{day}", feeds, day, drop_kind)
    return union_by_name(_landed_drops(warehouse, feed) for feed in FEEDS)


def validate_file_headers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate each delivered file's header against its feed schema and record rejected files."""
    warehouse = Warehouse(spark, output)
    files = materialize(inbox.check_headers(read_inbox(spark, source)))
    warehouse.table(REJECTED_FILES_TABLE).replace(
        inbox.filter_rejected_files(files), _new_batch_name()
    )
    return files.select(*inbox.HEADER_REPORT_COLUMNS)


def quarantine_malformed_lines(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Store the lines with broken quoting or too many fields, so that the others can land."""
    lines = read_inbox(spark, source)
    malformed = inbox.find_malformed_lines(
        lines, materialize(inbox.check_headers(lines))
    )
    return Warehouse(spark, output).store(
        MALFORMED_LINES_TABLE, malformed, batch=_new_batch_name()
    )


def land_interval_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest all interval files, regardless of column order, into one table partitioned by feed."""
    lines = read_inbox(spark, source)
    files = materialize(inbox.check_headers(lines))
    records = union_by_name(
        inbox.parse_feed_records(lines, files, feed).select(
            "line_seq", "file_path", F.lit(feed.utility).alias("feed"), *feed.columns
        )
        for feed in FEEDS
        if feed.entity == INTERVALS
    )
    return Warehouse(spark, output).store(
        INTERVAL_FILES_TABLE, records, partition_by=["feed"]
    )


def landing_outputs(
    lines: DataFrame, files: DataFrame, received_on: date
) -> dict[str, DataFrame]:
    """Return DataFrames for the six landing tables and the quarantine tables, keyed by name."""
    landed = {
        feed.landing_table: inbox.to_landing_schema(
            inbox.parse_feed_records(lines, files, feed), feed, received_on
        )
        for feed in FEEDS
    }
    return {
        **landed,
        REJECTED_FILES_TABLE: inbox.filter_rejected_files(files),
        MALFORMED_LINES_TABLE: inbox.find_malformed_lines(lines, files),
    }


def _land_drop(
    warehouse: Warehouse, folder: str, feeds: Sequence[Feed], day: date, kind: str
) -> None:
    spark = warehouse.spark

    def write_feed(feed: Feed, df: DataFrame) -> None:
        warehouse.table(feed.landing_table).replace_batch(
            conform(df, feed), _drop_batch_name(day)
        )

    with Scratch(spark) as scratch:
        read_tasks = [
            partial(read_feed_csv, spark, folder, feed, day, kind, scratch)
            for feed in feeds
        ]
        feed_dfs = zip(feeds, run_concurrently(spark, read_tasks), strict=True)
        run_concurrently(
            spark, [partial(write_feed, feed, df) for feed, df in feed_dfs]
        )


def _landed_drops(warehouse: Warehouse, feed: Feed) -> DataFrame:
    table = warehouse.table(feed.landing_table)
    column_types = {**feed.receipt_types, **dict.fromkeys(feed.columns, "string")}
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in column_types.items()
    ]
    rows = (
        table.read()
        if table.exists()
        else warehouse.spark.range(0).selectExpr(*null_exprs)
    )

    id_column = feed.mapping[
        "service_point_id" if feed.entity == SERVICE_POINTS else "meter_id"
    ]
    delivery_stats = rows.groupBy("drop_date").agg(
        F.count("*").alias("row_count"),
        F.sum(len(feed.columns) - inbox.count_null_cells(feed)).alias("filled_count"),
        F.sum(F.length(F.concat_ws("", *feed.columns))).alias("char_count"),
        F.min("arrival_seq").alias("first_arrival"),
    )
    boundary_ids = F.broadcast(_first_and_last_ids(rows, id_column))
    delivery_stats = delivery_stats.join(
        boundary_ids, F.col("drop_date").eqNullSafe(F.col("day"))
    )
    rows_before = F.sum("row_count").over(Window.orderBy("first_arrival")) - F.col(
        "row_count"
    )
    volume_columns = ("drop_date", "row_count", "filled_count", "char_count")
    return delivery_stats.select(
        *_feed_names(feed),
        *volume_columns,
        rows_before.alias("rows_before"),
        "first_id",
        "last_id",
    )


def _first_and_last_ids(rows: DataFrame, id_column: str) -> DataFrame:
    """Return the first and last ID of each delivery in arrival order, keyed by `day`.

    Spark uses sort-based aggregation for string values, which quickly spills. The rows are
    therefore first filtered to each delivery's minimum and maximum `arrival_seq`.
    """
    bounds = rows.groupBy(F.col("drop_date").alias("day")).agg(
        F.min("arrival_seq").alias("earliest"), F.max("arrival_seq").alias("latest")
    )
    is_boundary = F.col("arrival_seq").isin(F.col("earliest"), F.col("latest"))
    boundary_rows = rows.join(
        F.broadcast(bounds), F.col("drop_date").eqNullSafe(F.col("day")) & is_boundary
    )
    return boundary_rows.groupBy("day").agg(
        F.min_by(id_column, "arrival_seq").alias("first_id"),
        F.max_by(id_column, "arrival_seq").alias("last_id"),
    )


def _new_batch_name() -> str:
    """Generate a unique batch name for overwriting a table that a stream may later append to."""
    return f"check_{uuid.uuid4().hex}"


def _drop_batch_name(drop_date: date) -> str:
    return f"drop_{drop_date}"


def _feed_names(feed: Feed) -> list[Column]:
    return [F.lit(feed.utility).alias("feed"), F.lit(feed.entity).alias("entity")]
