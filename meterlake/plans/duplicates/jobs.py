"""Jobs for agreeing with a utility on how to interpret its duplicate readings."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.model import INTERVAL_COLUMNS
from meterlake.operators import dedup, standardize
from meterlake.sources.raw_feeds import RawFeeds


def dedup_last_write_wins(spark: SparkSession, source: str) -> DataFrame:
    """Standardize readings, treating duplicates as updates and keeping the last arrival."""
    return standardize.intervals(RawFeeds.read(spark, source), dedup.keep_last)


def dedup_corrected_over_original(spark: SparkSession, source: str) -> DataFrame:
    """Standardize readings, preferring corrections to originals regardless of arrival order."""
    readings = standardize.reduced_readings(
        RawFeeds.read(spark, source), dedup.keep_corrected
    )
    return readings.select(*INTERVAL_COLUMNS, "is_corrected", "first_value")


def duplicate_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """List duplicate readings, distinguishing exact duplicates from conflicting values."""
    return standardize.reduced_readings(
        RawFeeds.read(spark, source), dedup.repeated_readings
    )


def dedup_rule_impact(spark: SparkSession, source: str) -> DataFrame:
    """Compare the reading count and total usage that each deduplication rule would retain."""
    raw = RawFeeds.read(spark, source)
    return standardize.reduced_readings(raw, dedup.rule_impact, linked=False)
