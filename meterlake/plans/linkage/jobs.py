"""Jobs that validate and resolve the links between readings, meters and service points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.model import INTERVALS, METERS, READING_KEY
from meterlake.operators import integrity, meter_links, near_matches, standardize
from meterlake.operators.frames import union_by_name
from meterlake.plans.incremental.drops import Intake
from meterlake.plans.incremental.tables import ReleasedReadings, WaitingReadings
from meterlake.plans.layers import Layers
from meterlake.sources.feeds import METER_LISTING_UTILITY
from meterlake.sources.raw_feeds import RawFeeds
from meterlake.sources.scratch import materialize
from meterlake.sources.warehouse import Warehouse

LINKED_READINGS_TABLE = "official/linked_readings"
UNLINKED_READINGS_TABLE = "quarantine/unlinked_readings"
RELEASED_READINGS_TABLE = "official/released_readings"
WAITING_READINGS_TABLE = "quarantine/waiting_readings"
TICKETS_TABLE = "quality/missing_premise_tickets"
PREMISE_HISTORY_TABLE = "standardized/meter_premise_history"


def quarantine_unlinked_readings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish readings with a known meter and service point, and quarantine the rest."""
    warehouse = Warehouse(spark, output)
    layers = Layers.open(spark, source)
    tables = layers.service_points(), layers.meters(), layers.intervals()
    flagged = integrity.with_quarantine_reason(*tables)
    flagged = materialize(
        flagged.withColumn("held", F.col("reason").isNotNull()), ["held"]
    )
    warehouse.replace_all(
        {
            LINKED_READINGS_TABLE: flagged.filter(~F.col("held")).drop(
                "held", "reason"
            ),
            UNLINKED_READINGS_TABLE: flagged.filter("held").drop("held"),
        }
    )
    return warehouse.read(UNLINKED_READINGS_TABLE).select(
        *READING_KEY, "value", "reason"
    )


def release_quarantined_readings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Quarantine readings with a late-arriving service point, and release them once it arrives.

    Only new and re-delivered drops are parsed, and only new or released readings are written.
    Returns every reading that was ever quarantined.
    """
    warehouse = Warehouse(spark, output)
    raw = RawFeeds.read(spark, source)
    official = ReleasedReadings(warehouse, RELEASED_READINGS_TABLE)
    quarantine = WaitingReadings(warehouse, WAITING_READINGS_TABLE)
    meter_linked_feeds = standardize.meter_linked_feeds(raw)
    intake = Intake.of(
        warehouse, service_points=raw, meters=meter_linked_feeds, intervals=raw
    )
    # Refresh the official table first, so a failure in between leaves readings safe in quarantine.
    official.refresh(intake)
    quarantine.refresh(intake)

    released_late = official.read().filter(F.col("released_on") > F.col("drop_date"))
    return union_by_name([released_late, quarantine.read()]).select(
        *READING_KEY,
        F.col("drop_date").alias("held_on"),
        "released_on",
        F.datediff("released_on", "drop_date").alias("days_held"),
    )


def missing_premise_tickets(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the premises that are referenced but never listed, partitioned by utility."""
    tickets = integrity.find_missing_service_points(
        **Layers.open(spark, source).standardized()
    )
    return Warehouse(spark, output).store(
        TICKETS_TABLE, tickets, partition_by=["utility_id"]
    )


def unused_service_points(spark: SparkSession, source: str) -> DataFrame:
    """List the service points without readings, and whether each has a meter."""
    return integrity.find_service_points_without_readings(
        **Layers.open(spark, source).standardized()
    )


def orphan_id_near_matches(spark: SparkSession, source: str) -> DataFrame:
    """List orphan IDs that differ from a known ID only in padding, case or number formatting."""
    return near_matches.orphan_matches(**Layers.open(spark, source).standardized())


def infer_meter_links(spark: SparkSession, source: str) -> DataFrame:
    """Infer meters' missing service points from their readings, flagging uncertain links."""
    layers = Layers.open(spark, source)
    return meter_links.infer_links(layers.meters(), layers.values())


def meter_premise_history(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    utility_id: str = METER_LISTING_UTILITY,
) -> DataFrame:
    """Write the history of a utility's meter-to-premise assignments across drops."""
    history = Warehouse(spark, output).table(
        PREMISE_HISTORY_TABLE, partition_by=["utility_id"]
    )
    versions = _premise_history(RawFeeds.read(spark, source), utility_id)
    history.replace_partitions(versions, clear=[(utility_id,)])
    return history.read().filter(F.col("utility_id") == utility_id).drop("utility_id")


def misattributed_readings(
    spark: SparkSession, source: str, utility_id: str = METER_LISTING_UTILITY
) -> DataFrame:
    """Find usage still attributed to a meter's first premise after the meter has moved."""
    layers = Layers.open(spark, source)
    history = _premise_history(layers.raw, utility_id)
    return meter_links.misattributed_usage(layers.values(utility_id), history).drop(
        "utility_id"
    )


def readings_outside_meter_life(
    spark: SparkSession, source: str, utility_id: str = METER_LISTING_UTILITY
) -> DataFrame:
    """List the readings dated before their meter was installed or after it was removed."""
    layers = Layers.open(spark, source)
    violations = meter_links.readings_outside_service_period(
        layers.values(utility_id), layers.meters(utility_id)
    )
    return violations.drop("utility_id")


def meter_site_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group service points connected by shared or moved meters, so they can be resolved together.

    Links come from every raw row that references both a meter and a service point.
    """
    raw = RawFeeds.read(spark, source)
    links = union_by_name(
        standardize.to_model(raw[feed], feed)
        for feed in raw.feeds
        if feed.entity in (METERS, INTERVALS) and feed.names_service_point
    )
    return meter_links.site_groups(links)


def _premise_history(raw: RawFeeds, utility_id: str) -> DataFrame:
    return meter_links.premise_history(
        standardize.union_entity_feeds(raw.of_utility(utility_id), METERS)
    )
