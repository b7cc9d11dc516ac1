"""Approximate metrics with stated error bounds and memory use independent of data volume."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.model import INTERVALS
from meterlake.operators import distribution, sketches, standardize
from meterlake.operators.frames import union_by_name
from meterlake.plans.layers import Layers
from meterlake.sources.raw_feeds import RawFeeds
from meterlake.sources.warehouse import Warehouse

ACTIVITY_SKETCHES_TABLE = "quality/daily_activity_sketches"


def approx_value_quantiles(
    spark: SparkSession,
    source: str,
    percents: tuple[int, ...] = (1, 25, 50, 75, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate value quantiles per utility and channel, each within `rank_error` of its rank."""
    readings = Layers.open(spark, source).values(linked=False)
    return distribution.estimate_quantiles(readings, percents, rank_error)


def approx_value_outliers(
    spark: SparkSession, source: str, rank_error: float = 0.001
) -> DataFrame:
    """Run the IQR outlier check per utility using approximate quartiles."""
    readings = Layers.open(spark, source).values(linked=False)
    return distribution.estimate_outliers(readings, rank_error)


def approx_active_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    periods: tuple[str, ...] = ("day", "month"),
) -> DataFrame:
    """Estimate distinct active meters and service points per period from stored daily sketches."""
    readings = standardize.linked_readings(RawFeeds.read(spark, source))
    daily_sketches = Warehouse(spark, output).store(
        ACTIVITY_SKETCHES_TABLE, sketches.daily_activity_sketches(readings)
    )
    return union_by_name(
        sketches.active_counts(daily_sketches, period) for period in periods
    )


def approx_duplicate_rate(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each utility's cumulative duplicate rate after each delivery."""
    raw_readings = standardize.union_entity_feeds(
        RawFeeds.read(spark, source), INTERVALS
    )
    return sketches.running_duplicate_rate(raw_readings)
