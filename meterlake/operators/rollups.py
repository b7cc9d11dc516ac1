"""Usage rollups across service points, equivalent to aggregating the usage fact table.

Readings are pre-aggregated per service point before the dimension joins. The joins then process
a few rows per service point instead of every reading, and exact service point counts are cheap.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.measures import sum_or_zero, sum_usage
from meterlake.functions.times import utc_date, utc_month
from meterlake.model import METER_KEY, SERVICE_POINT_KEY
from meterlake.operators.frames import union_by_name
from meterlake.operators.joins import SMALL_SALT_FACTOR, lookup
from meterlake.operators.privacy import mask

_DASHBOARD_DIMENSIONS = ("utility_id", "usage_month", "state", "meter_type")


def usage_by_region(service_points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Aggregate usage by day and masked ZIP code, without exposing IDs or addresses."""
    regions = mask(service_points.select(*SERVICE_POINT_KEY, "zip"))
    return (
        _aggregate_per_service_point(
            intervals, utc_date("interval_start_ts").alias("usage_date")
        )
        .join(regions, list(SERVICE_POINT_KEY), "left")
        .groupBy("zip", "usage_date")
        .agg(
            F.count("service_point_id").alias("service_points"),
            F.sum("values").alias("interval_count"),
            sum_usage("usage").alias("total_usage"),
            F.max("peak").alias("peak_usage_value"),
        )
    )


def dashboard_rollup(
    service_points: DataFrame, meters: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Roll up usage by utility, month, state and meter type, with subtotals at each level.

    `detail_level` is the number of dimensions a row is grouped by. It distinguishes a subtotal
    from a group whose state or meter type is null.
    """
    usage_month = utc_month("interval_start_ts").alias("usage_month")
    totals = _aggregate_per_service_point(intervals, "meter_id", usage_month)
    for dimension, join_keys, attribute in (
        (meters, METER_KEY, "meter_type"),
        (service_points, SERVICE_POINT_KEY, "state"),
    ):
        totals = lookup(
            totals,
            dimension.select(*join_keys, attribute),
            join_keys,
            spread=SMALL_SALT_FACTOR,
        )

    location_key = F.when(
        F.col("service_point_id").isNotNull(), F.struct(*SERVICE_POINT_KEY)
    )
    levels = F.sequence(F.lit(0), F.lit(len(_DASHBOARD_DIMENSIONS)))
    exploded_totals = (
        totals.withColumn("location", location_key)
        .withColumn("detail_level", F.explode(levels))
        .withColumns(
            {
                name: F.when(F.col("detail_level") > depth, F.col(name))
                for depth, name in enumerate(_DASHBOARD_DIMENSIONS)
            }
        )
    )
    # Unlike `rollup`, this keeps the grand total when there are no readings.
    grand_total = intervals.sparkSession.sql("SELECT 0 AS detail_level")
    return (
        union_by_name([exploded_totals, grand_total])
        .groupBy("detail_level", *_DASHBOARD_DIMENSIONS)
        .agg(
            sum_or_zero("readings").alias("reading_count"),
            F.count_distinct("location").alias("service_points"),
            sum_usage("usage").alias("total_usage"),
            F.max("peak").alias("peak_usage_value"),
        )
    )


def _aggregate_per_service_point(
    intervals: DataFrame, *dimensions: Column | str
) -> DataFrame:
    return (
        intervals.filter(F.col("interval_start_ts").isNotNull())
        .groupBy(*SERVICE_POINT_KEY, *dimensions)
        .agg(
            F.count("*").alias("readings"),
            F.count("value").alias("values"),
            F.sum("value").alias("usage"),
            F.max("value").alias("peak"),
        )
    )
