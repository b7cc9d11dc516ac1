"""Exactly-once streaming ingestion of delivered CSV files into the landing tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.measures import sum_or_zero
from meterlake.operators import inbox
from meterlake.operators.frames import union_by_name
from meterlake.plans.landing.jobs import MALFORMED_LINES_TABLE, landing_outputs
from meterlake.session import run_concurrently
from meterlake.sources import csv_files
from meterlake.sources.feeds import FEEDS
from meterlake.sources.scratch import Scratch
from meterlake.sources.warehouse import Warehouse
from meterlake.streaming.runner import process_available_batches

LANDING_LOG_TABLE = "landing/log"


def stream_land_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append newly delivered files to the six landing tables, and return the landing log.

    `source` is either a folder that CSV files are moved into, or a folder with an inbox table.
    Each Parquet file appended to the inbox table must contain complete deliveries.
    """
    warehouse = Warehouse(spark, output)
    log = warehouse.table(LANDING_LOG_TABLE)
    if csv_files.has_inbox_table(spark, source):
        stream = csv_files.stream_inbox_table(spark, source, files_per_batch)
        land_batch = partial(_land_lines, warehouse)
    else:
        stream = csv_files.stream_lines(spark, source, files_per_batch)
        land_batch = partial(_land_unnumbered_lines, warehouse)
    process_available_batches(stream, log, land_batch)
    return inbox.filter_accepted_files(log.read()).drop("status", "last_seq")


def _land_unnumbered_lines(warehouse: Warehouse, lines: DataFrame, batch: str) -> None:
    """Assign sequence numbers continuing from the highest in the log, then land the lines."""
    log = warehouse.table(LANDING_LOG_TABLE)
    next_seq = (
        log.read().agg(F.max("last_seq") + 1).first()[0] if log.exists() else None
    )
    with Scratch(warehouse.spark) as scratch:
        _land_lines(
            warehouse, csv_files.number_lines(lines, scratch, next_seq or 0), batch
        )


def _land_lines(warehouse: Warehouse, lines: DataFrame, batch: str) -> None:
    """Land the files that are not yet in the log. The log is written last to commit the batch."""
    log = warehouse.table(LANDING_LOG_TABLE)
    files_df = inbox.check_headers(lines)
    if log.exists():
        files_df = files_df.join(log.read(), "file_path", "left_anti")
    with Scratch(warehouse.spark) as scratch:
        files_df = scratch.keep(files_df)
        appends = [
            partial(warehouse.table(name).append, df, batch)
            for name, df in landing_outputs(lines, files_df, date.today()).items()
        ]
        run_concurrently(warehouse.spark, appends)
        log.append(_log_entries(warehouse, files_df, batch), batch)


def _log_entries(warehouse: Warehouse, files_df: DataFrame, batch: str) -> DataFrame:
    """Build one log entry per file in the batch, with counts computed from the written rows."""
    landed_dfs = [
        warehouse.table(feed.landing_table)
        .read(batch)
        .select("file_path", inbox.count_null_cells(feed).alias("null_cells"))
        for feed in FEEDS
    ]
    malformed_df = (
        warehouse.table(MALFORMED_LINES_TABLE).read(batch).select("file_path", "reason")
    )
    counts_df = (
        union_by_name([*landed_dfs, malformed_df])
        .groupBy("file_path")
        .agg(
            F.count("null_cells").alias("landed_rows"),
            F.count("reason").alias("malformed_lines"),
            sum_or_zero("null_cells").alias("null_cells"),
        )
    )
    file_metadata_df = files_df.select(
        "file_path", "status", "feed", "entity", "last_seq"
    )
    return file_metadata_df.join(counts_df, "file_path", "left").fillna(0)
