"""Intraday energy usage, for feeds with hourly or finer readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.measures import round_usage, sum_usage
from meterlake.functions.periods import HOUR
from meterlake.functions.times import utc_hour_of_day, utc_month, to_utc_timestamp_ntz
from meterlake.model import EARLIEST_PLAUSIBLE_START, MIN_FILL_VALUE
from meterlake.operators.frames import first_per_key, top_n_per_key
from meterlake.sources.scratch import materialize

# Case-insensitive prefix of the channels that measure energy consumption. Other channels
# measure exports or reactive energy.
_ENERGY_CHANNEL_PREFIX = "KWH"


def hourly_energy(intervals: DataFrame) -> DataFrame:
    """Sum one utility's plausible energy readings into `usage` per service point and UTC `hour`."""
    return (
        intervals.filter(
            F.col("service_point_id").isNotNull()
            & (F.col("value") < MIN_FILL_VALUE)
            & (F.col("interval_start_ts") >= EARLIEST_PLAUSIBLE_START)
            & F.upper("channel").startswith(_ENERGY_CHANNEL_PREFIX)
        )
        .groupBy("service_point_id", HOUR.start_of("interval_start_ts").alias("hour"))
        .agg(F.sum("value").alias("usage"))
    )


def load_shapes(hourly_usage: DataFrame) -> DataFrame:
    """Compute mean usage per location and hour of day, over the days with data for that hour."""
    return hourly_usage.groupBy(
        "service_point_id", utc_hour_of_day("hour").alias("hour_of_day")
    ).agg(
        F.count("*").alias("day_count"),
        (sum_usage("usage") / F.count("*")).alias("mean_usage"),
    )


def peak_contributors(hourly_usage: DataFrame, n: int) -> DataFrame:
    """Return each month's system peak hour and the top `n` locations by usage in that hour."""
    hourly_usage = materialize(hourly_usage)
    system_load = (
        hourly_usage.groupBy("hour")
        .agg(sum_usage("usage").alias("system_usage"))
        .withColumn("usage_month", utc_month("hour"))
    )
    peak_order = [F.desc("system_usage"), "hour"]
    monthly_peaks = first_per_key(system_load, ["usage_month"], peak_order)
    peak_hour_usage = hourly_usage.join(F.broadcast(monthly_peaks), "hour").withColumn(
        "location_usage", round_usage("usage")
    )
    order_by = [F.desc("location_usage"), "service_point_id"]
    return top_n_per_key(
        peak_hour_usage, ["usage_month"], order_by, n, "usage_rank"
    ).select(
        "usage_month",
        "usage_rank",
        to_utc_timestamp_ntz("hour").alias("peak_hour"),
        "system_usage",
        "service_point_id",
        "location_usage",
    )
