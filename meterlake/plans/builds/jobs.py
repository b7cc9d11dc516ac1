"""Full build jobs. Each derives its tables from the raw feeds and overwrites them on rerun."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.model import (
    INTERVALS,
    METERS,
    SERVICE_POINT_KEY,
    SERVICE_POINTS,
    UNKNOWN_SERVICE_POINT,
)
from meterlake.operators import inbox, integrity, standardize
from meterlake.operators.frames import union_by_name
from meterlake.operators.privacy import EXTERNAL, INTERNAL, mask
from meterlake.operators.summary import SUMMARY_COLUMNS
from meterlake.operators.usage import USAGE_FACT_COLUMNS
from meterlake.plans.landing.jobs import FILES_TABLE, landing_outputs
from meterlake.plans.layers import Layers
from meterlake.sources.csv_files import read_inbox
from meterlake.sources.warehouse import Warehouse


def standardize_service_points(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all utilities' service points and premises to one deduplicated table."""
    layers = Layers.from_feeds(spark, source)
    layers.store_standardized(Warehouse(spark, output), SERVICE_POINTS)
    return layers.service_points()


def standardize_meters(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all utilities' meters to one deduplicated table, with their premise where known."""
    layers = Layers.from_feeds(spark, source)
    layers.store_standardized(Warehouse(spark, output), METERS)
    return layers.meters()


def standardize_intervals(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all utilities' parsed, linked readings to one table, keeping each first arrival."""
    layers = Layers.from_feeds(spark, source)
    layers.store_standardized(Warehouse(spark, output), INTERVALS)
    return layers.intervals()


def build_standardized_layer(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the three standardized tables and report their volumes, links and time range."""
    layers = Layers.from_feeds(spark, source)
    layers.store_standardized(Warehouse(spark, output))
    tables = layers.standardized()
    raw_tables = {
        entity: standardize.union_entity_feeds(layers.raw, entity) for entity in tables
    }
    return integrity.build_report(raw_tables, tables, layers.raw.utility_ids)


def build_usage_fact(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    access_level: str = EXTERNAL,
) -> DataFrame:
    """Write the usage fact table, masking addresses unless `access_level` is `internal`."""
    layers = Layers.from_feeds(spark, source)
    layers.store_usage_fact(Warehouse(spark, output), access_level)
    return layers.usage_fact(access_level).select(*USAGE_FACT_COLUMNS)


def build_usage_fact_internal(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the usage fact table with unmasked addresses, tagged as PII, for governance users."""
    return build_usage_fact(spark, source, output, access_level=INTERNAL)


def build_daily_summary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write total, max and min usage per location and UTC day, partitioned by date and utility."""
    layers = Layers.from_feeds(spark, source)
    layers.store_daily_summary(Warehouse(spark, output))
    return layers.daily_summary().select(*SUMMARY_COLUMNS)


def refresh_layers_from_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run a full refresh from delivered CSV files and return the daily summary with locations.

    Each table is stored under a fingerprint of the delivery. After an interruption, a rerun on
    the same files skips completed tables; a run on different files rebuilds them all.
    """
    warehouse = Warehouse(spark, output)
    lines = read_inbox(spark, source)
    batch_name = _fingerprint(lines)

    files = warehouse.store(FILES_TABLE, inbox.check_headers(lines), batch=batch_name)
    warehouse.replace_all(landing_outputs(lines, files, date.today()), batch_name)

    layers = Layers.open(spark, warehouse.location)
    layers.store_standardized(warehouse)
    layers.store_usage_fact(warehouse)
    layers.store_daily_summary(warehouse)

    locations = mask(layers.service_points()).filter(
        F.col("service_point_id") != UNKNOWN_SERVICE_POINT
    )
    return (
        layers.daily_summary()
        .join(locations, list(SERVICE_POINT_KEY), "left")
        .select(*SUMMARY_COLUMNS, "city", "zip")
    )


def infer_utility_from_ids(spark: SparkSession, source: str) -> DataFrame:
    """Measure how often the utility inferred from a row's ID prefix matches its source utility."""
    return union_by_name(
        df.groupBy(
            F.lit(entity).alias("entity"),
            "utility_id",
            standardize.inferred_utility(entity).alias("inferred_utility_id"),
        ).agg(F.count("*").alias("row_count"))
        for entity, df in Layers.open(spark, source).standardized().items()
    )


def _fingerprint(lines: DataFrame) -> str:
    count, checksum = lines.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*lines.columns))
    ).first()
    return f"inbox_{count}_{checksum}"
