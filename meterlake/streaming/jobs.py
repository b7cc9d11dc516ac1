"""Streaming jobs that incrementally update tables from the landed feeds."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.model import INTERVALS, METER_COLUMNS, METER_KEY, METERS, READING_KEY
from meterlake.operators import coverage, deliveries, standardize
from meterlake.operators.frames import first_per_key
from meterlake.operators.merge import latest_drop_first
from meterlake.operators.summary import SUMMARY_COLUMNS
from meterlake.operators.usage import USAGE_FACT_COLUMNS
from meterlake.plans.incremental import tables
from meterlake.plans.incremental.drops import Intake, laid_out_by_day
from meterlake.plans.incremental.revisions import RevisedTable
from meterlake.sources.raw_feeds import RawFeeds
from meterlake.sources.warehouse import Table, Warehouse, batch_folder
from meterlake.streaming.runner import (
    process_available_batches,
    reset_stream_if_redelivered,
)

USAGE_FACT_TABLE = "live/usage_fact"
DAILY_SUMMARY_TABLE = "live/daily_summary"
METERS_TABLE = "live/meters"
METER_HEALTH_TABLE = "live/meter_health"
DROP_HEALTH_TABLE = "live/drop_health"
LAST_REPORTS_TABLE = "live/last_reports"
UNIDENTIFIED_METERS_TABLE = "quarantine/meters_without_id"


def stream_usage_fact(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the masked usage fact table, deduplicating readings however late they arrive.

    The stream's log table tracks the readings seen so far. Spark's state store would have to keep
    every key indefinitely, and could not prefer a row that arrived earlier but was streamed later.
    Duplicates within and across batches are removed in the same shuffle that builds the table.
    """
    warehouse = Warehouse(spark, output)
    fact = tables.UsageFact(warehouse, USAGE_FACT_TABLE)
    raw = RawFeeds.stream(spark, source, INTERVALS, files_per_batch)
    dimensions = Intake.of(warehouse, service_points=raw, meters=raw)
    stream = standardize.parsed_readings(raw).drop("drop_kind")
    _maintain_derived_table(fact, source, stream, laid_out_by_day, dimensions)
    return fact.read().select(*USAGE_FACT_COLUMNS)


def stream_daily_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the daily summary, applying late corrections to earlier readings."""
    warehouse = Warehouse(spark, output)
    summary = tables.DailySummary(
        warehouse, DAILY_SUMMARY_TABLE, [F.desc("arrival_seq")]
    )
    raw = RawFeeds.stream(spark, source, INTERVALS, files_per_batch)
    meters = Intake.of(warehouse, meters=standardize.meter_linked_feeds(raw))
    input_columns = [*READING_KEY, "value", "arrival_seq", "drop_date"]
    stream = standardize.parsed_readings(raw).select(*input_columns)
    _maintain_derived_table(summary, source, stream, laid_out_by_day, meters)
    return summary.read().select(*SUMMARY_COLUMNS)


def stream_merge_meters(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each meter from its latest drop. A late-arriving older drop never overwrites it."""
    warehouse = Warehouse(spark, output)
    meters = tables.Meters(warehouse, METERS_TABLE)
    stream = standardize.union_entity_feeds(
        RawFeeds.stream(spark, source, METERS, files_per_batch), METERS
    )
    has_id = F.col("meter_id").isNotNull()

    def deduplicate_meters(batch_df: DataFrame) -> DataFrame:
        latest_df = first_per_key(
            batch_df.filter(has_id), METER_KEY, latest_drop_first()
        )
        return latest_df.union(batch_df.filter(~has_id))

    log = _maintain_derived_table(
        meters, source, stream, deduplicate_meters, Intake.of(warehouse)
    )
    warehouse.table(UNIDENTIFIED_METERS_TABLE).replace(log.read().filter(~has_id))
    return meters.read().select(*METER_COLUMNS, "drop_date")


def stream_quality_monitor(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update running counts of suspect readings per utility and drop, for a quality dashboard.

    Batches are aggregated per meter, so orphan readings resolve once their service point arrives.
    """
    warehouse = Warehouse(spark, output)
    per_meter = warehouse.table(METER_HEALTH_TABLE)
    per_drop = warehouse.table(DROP_HEALTH_TABLE)
    raw = RawFeeds.stream(spark, source, INTERVALS, files_per_batch)
    service_points_df = standardize.service_points(raw)

    def refresh_delivery_health() -> None:
        linked_df = standardize.link(per_meter.read(), raw)
        per_drop.replace(
            deliveries.compute_delivery_health(linked_df, service_points_df)
        )

    def apply_batch(readings_df: DataFrame, batch: str) -> None:
        per_meter.append(deliveries.compute_meter_health(readings_df), batch)
        refresh_delivery_health()

    reset_stream_if_redelivered(source, INTERVALS, per_meter)
    previous_batches = per_meter.batches()
    process_available_batches(standardize.parsed_readings(raw), per_meter, apply_batch)
    if per_meter.batches() == previous_batches:
        refresh_delivery_health()
    return per_drop.read().drop("incomplete_rows")


def stream_silent_meters(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    silent_after_days: int = 3,
) -> DataFrame:
    """Track when each meter last reported, and flag meters that lag behind the others.

    Spark's state store keeps one timestamp per meter across micro-batches, and each micro-batch
    writes only the meters that reported in it.
    """
    warehouse = Warehouse(spark, output)
    reports = warehouse.table(LAST_REPORTS_TABLE)
    raw = RawFeeds.stream(spark, source, INTERVALS, files_per_batch)
    stream = coverage.get_latest_reports(standardize.parsed_readings(raw))
    reset_stream_if_redelivered(source, INTERVALS, reports)
    process_available_batches(stream, reports, reports.append, output_mode="update")
    latest_df = (
        reports.read().groupBy(*METER_KEY).agg(F.max("last_start").alias("last_start"))
    )
    return coverage.compute_reporting_lag(latest_df, silent_after_days)


def _maintain_derived_table(
    derived: RevisedTable,
    source: str,
    stream: DataFrame,
    transform_batch: Callable[[DataFrame], DataFrame],
    dimensions: Intake,
) -> Table:
    """Append each micro-batch to a log table and refresh `derived` from it. Return the log table.

    A final refresh picks up dimension changes even if the stream had no new data.
    """
    log = Table(derived.table.spark, f"{derived.table.path}_log")

    def refresh() -> None:
        batch_folders = {batch: batch_folder(batch) for batch in log.batches()}
        logs = {**dimensions.logs, derived.entity: log}
        derived.refresh(
            Intake(logs, {**dimensions.folders, derived.entity: batch_folders})
        )

    def apply_batch(batch_df: DataFrame, batch: str) -> None:
        log.append(transform_batch(batch_df), batch)
        refresh()

    reset_stream_if_redelivered(source, derived.entity, log, derived.table)
    process_available_batches(stream, log, apply_batch)
    refresh()
    return log
