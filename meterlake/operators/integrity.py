"""Key constraints and referential integrity across readings, meters and service points.

Where only counts are needed, readings are aggregated per ID before joining a dimension. Both
sides then have one row per ID, so skew in the readings does not affect the join. These counts
can also be computed from `quality.aggregate_reading_counts` instead of the readings.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.measures import percent, sum_or_zero, sum_usage
from meterlake.model import (
    INTERVALS,
    METER_KEY,
    METERS,
    SERVICE_POINT_KEY,
    SERVICE_POINTS,
)
from meterlake.operators.frames import union_by_name, get_row_weight
from meterlake.operators.joins import flag_matched_keys
from meterlake.operators.privacy import mask
from meterlake.operators.quality import combine_utility_metrics, row_counts

RELEASE_CHECKS = ("null_service_point_id", "duplicate_service_point", "unknown_meter")


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that contain a null or are duplicated, with their `row_count`."""
    has_null = F.array_contains(F.array(*(F.col(name).isNull() for name in key)), True)
    return _count_rows_per_key(df, key).filter(has_null | (F.col("row_count") > 1))


def find_orphan_keys(
    child: DataFrame, parent: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return `child` keys missing from `parent`, with their `row_count`. Nulls never match."""
    return _count_rows_per_key(child, key).join(parent, list(key), "left_anti")


def find_release_violations(
    service_points: DataFrame, meters: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Return one row per ID that fails one of the `RELEASE_CHECKS`; empty if all checks pass."""
    null_id_check, duplicate_check, unknown_meter_check = RELEASE_CHECKS
    key_violations = find_key_violations(service_points, SERVICE_POINT_KEY).withColumns(
        {
            "check_name": F.when(
                F.col("service_point_id").isNull(), null_id_check
            ).otherwise(duplicate_check),
            "offending_id": F.col("service_point_id"),
        }
    )
    foreign_key_violations = find_orphan_keys(intervals, meters, METER_KEY).withColumns(
        {"check_name": F.lit(unknown_meter_check), "offending_id": F.col("meter_id")}
    )
    return union_by_name([key_violations, foreign_key_violations]).select(
        "check_name", "utility_id", "offending_id", "row_count"
    )


def evaluate_release_checks(violations: DataFrame) -> DataFrame:
    """Summarize `find_release_violations` per check, marking those without violations `passed`."""
    checks = violations.sparkSession.tvf.explode(F.lit(list(RELEASE_CHECKS))).toDF(
        "check_name"
    )
    return (
        union_by_name([checks, violations])
        .groupBy("check_name")
        .agg(
            (F.count("row_count") == 0).alias("passed"),
            F.count("row_count").alias("violations"),
            sum_or_zero("row_count").alias("row_count"),
        )
    )


def referential_integrity(
    service_points: DataFrame, meters: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Count the IDs in readings that no utility lists, and the percentage of usable readings."""
    foreign_keys = ["meter_id", "service_point_id"]
    referenced_ids = (
        _count_rows_per_key(intervals, foreign_keys)
        .unpivot("row_count", foreign_keys, "link", "id")
        .groupBy("link", "id")
        .agg(F.sum("row_count").alias("row_count"))
    )
    dimension_ids = union_by_name(
        dimension.select(
            F.lit(foreign_key).alias("link"), F.col(foreign_key).alias("id")
        )
        for foreign_key, dimension in zip(
            foreign_keys, (meters, service_points), strict=True
        )
    )
    flagged_ids = referenced_ids.join(
        dimension_ids.distinct().withColumn("listed", F.lit(True)),
        ["link", "id"],
        "left",
    )

    is_meter = F.col("link") == "meter_id"
    is_orphan = F.col("listed").isNull()
    total_rows = sum_or_zero(F.when(~is_meter, F.col("row_count")))
    orphan_rows = sum_or_zero(F.when(~is_meter & is_orphan, F.col("row_count")))
    return flagged_ids.agg(
        F.count(F.when(is_meter & is_orphan, F.col("id"))).alias("orphan_meter_ids"),
        F.count(F.when(~is_meter & is_orphan, F.col("id"))).alias(
            "orphan_service_point_ids"
        ),
        orphan_rows.alias("orphan_rows"),
        total_rows.alias("total_rows"),
        (total_rows - orphan_rows).alias("ready_rows"),
        percent(total_rows - orphan_rows, total_rows).alias("ready_pct"),
    )


def orphans_by_utility(service_points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Count the readings' orphan service point IDs per utility, omitting utilities with none."""
    return (
        find_orphan_keys(intervals, service_points, SERVICE_POINT_KEY)
        .filter(F.col("service_point_id").isNotNull())
        .groupBy("utility_id")
        .agg(F.count("*").alias("missing_service_points"))
    )


def build_report(
    raw_tables: Mapping[str, DataFrame],
    tables: Mapping[str, DataFrame],
    utility_ids: Sequence[str],
) -> DataFrame:
    """Report the standardized layer's row counts, orphans and time range, per utility and overall.

    `raw_tables` and `tables` hold each entity's rows before and after standardization.
    """
    service_point_id = F.col("service_point_id")
    known_service_points = (
        tables[SERVICE_POINTS]
        .select(service_point_id, F.lit(True).alias("listed"))
        .distinct()
    )
    reading_stats = (
        tables[INTERVALS]
        .groupBy(*SERVICE_POINT_KEY)
        .agg(F.count("*").alias(INTERVALS), *_start_range_aggregates())
        .join(known_service_points, "service_point_id", "left")
    )
    meter_counts = (
        tables[METERS]
        .groupBy("utility_id")
        .agg(
            F.count("*").alias(METERS),
            F.count_if(service_point_id.isNull()).alias("unlinked_meters"),
        )
    )
    raw_counts = [row_counts(df, f"raw_{entity}") for entity, df in raw_tables.items()]

    is_orphan = F.col("listed").isNull()
    reading_count = F.col(INTERVALS)
    return combine_utility_metrics(
        [
            *raw_counts,
            row_counts(tables[SERVICE_POINTS], SERVICE_POINTS),
            meter_counts,
            reading_stats,
        ],
        utility_ids,
        [
            *(
                sum_or_zero(f"raw_{entity}").alias(f"raw_{entity}")
                for entity in raw_tables
            ),
            *(sum_or_zero(entity).alias(entity) for entity in tables),
            F.count_distinct(F.when(is_orphan, service_point_id)).alias(
                "orphan_service_point_ids"
            ),
            sum_or_zero(F.when(is_orphan, reading_count)).alias("orphan_rows"),
            sum_or_zero(F.when(service_point_id.isNull(), reading_count)).alias(
                "unlinked_intervals"
            ),
            sum_or_zero("unlinked_meters").alias("unlinked_meters"),
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
        ],
    ).withColumnRenamed("utility_id", "scope")


def with_quarantine_reason(
    service_points: DataFrame, meters: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Add the first applicable quarantine `reason` to each reading, or null if it is valid."""
    flagged = flag_matched_keys(intervals, meters, METER_KEY, "meter_listed")
    flagged = flag_matched_keys(
        flagged, service_points, SERVICE_POINT_KEY, "service_point_listed"
    )
    reason = (
        F.when(~F.col("meter_listed"), "unknown_meter")
        .when(F.col("service_point_id").isNull(), "no_service_point")
        .when(~F.col("service_point_listed"), "unknown_service_point")
    )
    return flagged.select(*intervals.columns, reason.alias("reason"))


def find_missing_service_points(
    service_points: DataFrame, meters: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Return service points referenced by meters or readings but not listed by their utility."""
    reading_stats = intervals.groupBy(*SERVICE_POINT_KEY).agg(
        F.count("*").alias("reading_count"),
        F.sum("value").alias("usage"),
        *_start_range_aggregates(),
    )
    return (
        union_by_name([_count_rows_per_key(meters, SERVICE_POINT_KEY), reading_stats])
        .filter(F.col("service_point_id").isNotNull())
        .groupBy(*SERVICE_POINT_KEY)
        .agg(
            sum_or_zero("row_count").alias("listed_meters"),
            sum_or_zero("reading_count").alias("reading_count"),
            sum_usage("usage").alias("total_usage"),
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
        )
        .join(service_points, list(SERVICE_POINT_KEY), "left_anti")
    )


def find_service_points_without_readings(
    service_points: DataFrame, meters: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Return the masked service points that have no readings, with their meter counts."""
    join_key = list(SERVICE_POINT_KEY)
    return (
        mask(service_points.filter(F.col("service_point_id").isNotNull()))
        .join(intervals.select(*join_key).distinct(), join_key, "left_anti")
        .join(_count_rows_per_key(meters, join_key), join_key, "left")
        .select(
            *join_key,
            "city",
            "zip",
            F.coalesce("row_count", F.lit(0)).alias("listed_meters"),
        )
    )


def _count_rows_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.groupBy(*key).agg(F.sum(get_row_weight(df)).alias("row_count"))


def _start_range_aggregates() -> list[Column]:
    return [
        F.min("interval_start_ts").alias("first_start"),
        F.max("interval_start_ts").alias("last_start"),
    ]
