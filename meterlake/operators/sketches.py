"""Approximate distinct counts using fixed-size, mergeable HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.measures import percent
from meterlake.functions.times import utc_date
from meterlake.model import RAW_READING_KEY

# Log2 of the number of sketch buckets, giving standard errors of 0.8% and 0.4% respectively.
_ACTIVITY_PRECISION = 14
_READING_KEY_PRECISION = 16


def daily_activity_sketches(readings: DataFrame) -> DataFrame:
    """Build sketches of the active `meters` and `service_points` per utility and UTC day.

    Sketches ignore duplicates, so the readings need no deduplication and are never shuffled.
    """
    return (
        readings.filter(F.col("interval_start_ts").isNotNull())
        .groupBy("utility_id", utc_date("interval_start_ts").alias("usage_date"))
        .agg(
            F.hll_sketch_agg("meter_id", _ACTIVITY_PRECISION).alias("meters"),
            F.hll_sketch_agg("service_point_id", _ACTIVITY_PRECISION).alias(
                "service_points"
            ),
        )
    )


def active_counts(daily_sketches: DataFrame, period: str) -> DataFrame:
    """Merge daily sketches to estimate active ID counts per day, week, month, quarter or year."""
    period_start = (
        F.col("usage_date") if period == "day" else F.trunc("usage_date", period)
    )
    return daily_sketches.groupBy(
        "utility_id", F.lit(period).alias("period"), period_start.alias("period_start")
    ).agg(
        F.hll_sketch_estimate(F.hll_union_agg("meters")).alias("active_meters"),
        F.hll_sketch_estimate(F.hll_union_agg("service_points")).alias(
            "active_service_points"
        ),
    )


def running_duplicate_rate(raw_readings: DataFrame) -> DataFrame:
    """Estimate each utility's cumulative duplicate rate as of each drop date."""
    drop_sketches = raw_readings.groupBy("utility_id", "drop_date").agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(_key_hash(), _READING_KEY_PRECISION).alias("keys"),
    )
    window = Window.partitionBy("utility_id").orderBy("drop_date")
    raw_rows = F.sum("rows").over(window)
    distinct_keys = F.least(
        F.hll_sketch_estimate(F.hll_union_agg("keys").over(window)), raw_rows
    )
    return drop_sketches.select(
        "utility_id",
        "drop_date",
        raw_rows.alias("raw_rows"),
        distinct_keys.alias("distinct_keys"),
    ).withColumn(
        "duplicate_pct",
        percent(F.col("raw_rows") - F.col("distinct_keys"), F.col("raw_rows")),
    )


def _key_hash() -> Column:
    """Hash the raw reading key, preserving the position of nulls.

    `xxhash64` skips nulls, so they are replaced with empty strings, which never occur in the data.
    """
    return F.xxhash64(*(F.coalesce(name, F.lit("")) for name in RAW_READING_KEY))
