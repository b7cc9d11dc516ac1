"""Data quality jobs. Findings are reported as table rows and never fail a run or drop data."""

import logging
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.model import EARLIEST_PLAUSIBLE_START, INTERVALS, METER_KEY
from meterlake.operators import (
    coverage,
    deliveries,
    distribution,
    integrity,
    quality,
    standardize,
)
from meterlake.operators.dedup import keep_first
from meterlake.operators.value_ranges import RangeLimits, range_verdicts
from meterlake.plans.layers import Layers
from meterlake.plans.quality.report import QualityReport
from meterlake.session import run_concurrently
from meterlake.sources.feeds import REPEATING_UTILITY
from meterlake.sources.raw_feeds import RawFeeds
from meterlake.sources.scratch import Scratch
from meterlake.sources.warehouse import Warehouse

SNAPSHOTS_TABLE = "quality/snapshots"
VIOLATIONS_TABLE = "quality/release_violations"
RELEASE_VERDICTS_TABLE = "quality/release_verdicts"
RECONCILIATION_TABLE = "quality/reconciliation"
GATE_VERDICTS_TABLE = "quality/gate_verdicts"
PROMOTED_READINGS_TABLE = "official/promoted_deliveries"
BLOCKED_READINGS_TABLE = "quarantine/blocked_deliveries"
RANGE_VERDICTS_TABLE = "quality/range_verdicts"
IN_RANGE_READINGS_TABLE = "official/in_range_deliveries"
OUT_OF_RANGE_READINGS_TABLE = "quarantine/out_of_range_deliveries"

_log = logging.getLogger(__name__)


def dq_snapshot(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write all quality metrics in long format under `run_time`, preserving earlier runs.

    Every report section is computed from the same fresh build of the feeds.
    """
    warehouse = Warehouse(spark, output)
    run_time = run_time or datetime.now(UTC)
    _store_snapshot(warehouse, Layers.from_feeds(spark, source), run_time)
    return _read_snapshot(warehouse, run_time)


def dq_snapshot_changes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    since: date = date(2024, 4, 1),
) -> DataFrame:
    """List the quality metrics changed by drops on or after `since`, for release notes.

    Writes and compares snapshots without and with those drops, timestamped one second apart.
    """
    warehouse = Warehouse(spark, output)
    now = datetime.now(UTC)
    builds = {
        now - timedelta(seconds=1): Layers(RawFeeds.read(spark, source).before(since)),
        now: Layers.from_feeds(spark, source),
    }
    run_concurrently(
        spark, [partial(_store_snapshot, warehouse, builds[run], run) for run in builds]
    )
    return compare_snapshots(spark, warehouse.location, *builds)


def compare_snapshots(
    spark: SparkSession,
    source: str,
    old_run: datetime,
    new_run: datetime,
    tolerance: float = 1e-6,
) -> DataFrame:
    """List the metrics that differ between two snapshots in the warehouse at `source`."""
    old, new = (
        _read_snapshot(Warehouse(spark, source), run) for run in (old_run, new_run)
    )
    return quality.metric_changes(old, new, tolerance)


def dq_layer_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows of every layer, per utility and in total."""
    return _report(spark, source).with_stored_tallies().layer_counts()


def dq_duplicate_rate(
    spark: SparkSession, source: str, utility_id: str = REPEATING_UTILITY
) -> DataFrame:
    """Compute the duplicate rate of a utility's raw intervals, keyed by meter, time and channel."""
    return _report(spark, source).duplicate_rate(utility_id)


def dq_referential_integrity(spark: SparkSession, source: str) -> DataFrame:
    """Count the orphan IDs referenced by readings, and the readings usable for analysis."""
    return _report(spark, source).referential_integrity()


def dq_orphans_by_utility(spark: SparkSession, source: str) -> DataFrame:
    """Count the orphan service point IDs in each utility's readings."""
    return _report(spark, source).orphans_by_utility()


def dq_completeness(spark: SparkSession, source: str) -> DataFrame:
    """Report the nulls in the critical columns of the standardized tables."""
    return _report(spark, source).completeness()


def dq_value_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the reading values: range, mean, exact median, zeros and negatives."""
    return _report(spark, source).value_profile()


def dq_value_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Count the readings more than 1.5 interquartile ranges outside the exact quartiles."""
    return _report(spark, source).value_outliers()


def dq_time_range(
    spark: SparkSession, source: str, cutoff: datetime = EARLIEST_PLAUSIBLE_START
) -> DataFrame:
    """Report the readings' time range, and start timestamps that are null or before `cutoff`."""
    return QualityReport(Layers.open(spark, source), cutoff).time_range()


def dq_summary_sanity(spark: SparkSession, source: str) -> DataFrame:
    """Check that the daily summary is non-empty, and report its row count and usage statistics."""
    return quality.summary_sanity(Layers.open(spark, source).daily_summary())


def dq_issues(spark: SparkSession, source: str) -> DataFrame:
    """List issues to raise with the utilities: missing premises, duplicates and negative usage."""
    return _report(spark, source).with_stored_tallies().issues()


def parse_failure_report(spark: SparkSession, source: str) -> DataFrame:
    """Report which raw timestamps, durations and values failed to parse, and how often."""
    return quality.parse_failures(RawFeeds.read(spark, source))


def outlier_readings_by_meter(spark: SparkSession, source: str) -> DataFrame:
    """List the readings that are outliers for their meter and channel."""
    return distribution.find_series_outliers(Layers.open(spark, source).values())


def reading_gaps_and_overlaps(spark: SparkSession, source: str) -> DataFrame:
    """Find gaps and overlaps between reading intervals, per meter and channel."""
    return Layers.open(spark, source).by_meter(
        keep_first, coverage.gaps_and_overlaps, METER_KEY
    )


def check_standardized_layer(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run the release checks on keys and meter links, write the results and return violations."""
    warehouse = Warehouse(spark, output)
    tables = Layers.from_feeds(spark, source).standardized()
    violations = warehouse.store(
        VIOLATIONS_TABLE, integrity.find_release_violations(**tables)
    )
    warehouse.table(RELEASE_VERDICTS_TABLE).replace(
        integrity.evaluate_release_checks(violations)
    )
    return violations


def release_check_verdicts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run the release checks and return a pass/fail result per check, for gating a release."""
    warehouse = Warehouse(spark, output)
    check_standardized_layer(spark, source, warehouse.location)
    return warehouse.read(RELEASE_VERDICTS_TABLE)


def reconcile_layers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Reconcile reading counts and usage totals from the raw feeds through to the daily summary.

    The stored table also records whether each utility's totals balance; a warning is logged for
    each utility whose totals do not.
    """
    layers = Layers.as_stored(spark, source)
    layers.pin_values()
    reconciliation = quality.reconciliation(
        standardize.union_entity_feeds(layers.raw, INTERVALS),
        layers.values(),
        layers.usage_fact(),
        layers.daily_summary(),
        layers.raw.utility_ids,
    )
    reconciliation = Warehouse(spark, output).store(
        RECONCILIATION_TABLE, reconciliation
    )
    for row in reconciliation.filter(~F.col("balanced")).collect():
        _log.warning("The layers do not balance: %s", row.asDict())
    return reconciliation.drop("balanced")


def quality_gate(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    allowed_rise: float = 2.0,
) -> DataFrame:
    """Publish each monthly delivery unless nulls, orphans or negatives spiked since the last one.

    Readings from blocked deliveries are quarantined for investigation. Returns the gate results.
    """
    warehouse = Warehouse(spark, output)
    layers = Layers.open(spark, source)
    counts = deliveries.compute_meter_health(standardize.parsed_readings(layers.raw))
    health = deliveries.compute_delivery_health(
        standardize.link(counts, layers.raw), layers.service_points()
    )
    results = warehouse.store(
        GATE_VERDICTS_TABLE, deliveries.evaluate_quality_gate(health, allowed_rise)
    )
    _publish(
        warehouse, layers.raw, results, PROMOTED_READINGS_TABLE, BLOCKED_READINGS_TABLE
    )
    return results


def value_range_gate(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    least_count: int = 100,
    max_outside_pct: float = 50.0,
    min_ratio: float = 0.1,
    max_ratio: float = 10.0,
) -> DataFrame:
    """Publish each monthly delivery unless a channel is out of range (e.g. Wh instead of kWh).

    A channel's baseline is the latest promoted delivery with at least `least_count` of its values.
    It fails if its typical value has changed by more than the ratios allow, or if too many values
    are outliers against the baseline. Blocked deliveries are quarantined. Returns the gate results.
    """
    warehouse = Warehouse(spark, output)
    raw = RawFeeds.read(spark, source)
    limits = RangeLimits(least_count, max_outside_pct, min_ratio, max_ratio)
    with Scratch(spark) as scratch:
        range_checks = range_verdicts(standardize.parsed_readings(raw), limits, scratch)
        results = warehouse.store(RANGE_VERDICTS_TABLE, range_checks)
    _publish(
        warehouse, raw, results, IN_RANGE_READINGS_TABLE, OUT_OF_RANGE_READINGS_TABLE
    )
    return results


def _publish(
    warehouse: Warehouse,
    raw: RawFeeds,
    results: DataFrame,
    official_table: str,
    blocked_table: str,
) -> None:
    readings = standardize.linked_readings(raw)
    is_promoted = deliveries.is_promoted(results)
    warehouse.replace_all(
        {
            official_table: readings.filter(is_promoted),
            blocked_table: readings.filter(~is_promoted),
        }
    )


def _store_snapshot(warehouse: Warehouse, layers: Layers, run_time: datetime) -> None:
    run_name = _run_name(run_time)
    metrics = QualityReport(layers).snapshot().withColumn("run_time", F.lit(run_name))
    warehouse.table(SNAPSHOTS_TABLE).replace_batch(metrics, run_name)


def _read_snapshot(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    return warehouse.table(SNAPSHOTS_TABLE).read(_run_name(run_time)).drop("run_time")


def _run_name(run_time: datetime) -> str:
    return run_time.astimezone(UTC).strftime("%Y%m%dT%H%M%SZ")


def _report(spark: SparkSession, source: str) -> QualityReport:
    return QualityReport(Layers.open(spark, source))
