"""Meter-to-service-point links, their history, and readings that conflict with meter records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.cells import parse_compact_date
from meterlake.functions.measures import sum_usage
from meterlake.functions.times import utc_date
from meterlake.model import METER_KEY, SERVICE_POINT_KEY
from meterlake.operators.components import find_connected_components
from meterlake.operators.frames import first_per_key
from meterlake.operators.joins import SMALL_SALT_FACTOR, lookup
from meterlake.sources.scratch import materialize


def infer_links(meters: DataFrame, intervals: DataFrame) -> DataFrame:
    """Resolve each meter's service point from the feed, falling back to its latest reading."""
    recency = F.struct("interval_start_ts", "arrival_seq")
    inferred_links = (
        intervals.dropna(subset=["service_point_id", "interval_start_ts"])
        .groupBy(*METER_KEY, "service_point_id")
        .agg(F.max(recency).alias("last_seen"))
        .groupBy(*METER_KEY)
        .agg(
            F.max_by("service_point_id", "last_seen").alias("inferred"),
            F.count("*").alias("candidates"),
        )
    )
    link_source = (
        F.when(F.col("service_point_id").isNotNull(), "feed")
        .when(F.col("inferred").isNotNull(), "inferred")
        .otherwise("none")
    )
    candidate_count = F.coalesce("candidates", F.lit(0))
    return (
        meters.filter(F.col("meter_id").isNotNull())
        .join(inferred_links, list(METER_KEY), "left")
        .select(
            *METER_KEY,
            F.coalesce("service_point_id", "inferred").alias("service_point_id"),
            link_source.alias("link_source"),
            candidate_count.alias("candidate_count"),
            (candidate_count > 1).alias("is_ambiguous"),
        )
    )


def premise_history(meter_listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a new version whenever a meter's premise changes.

    Each drop is deduplicated first, so a meter's window has at most one row per drop.
    """
    deduplicated = first_per_key(
        meter_listings.filter(F.col("meter_id").isNotNull()),
        [*METER_KEY, "drop_date"],
        ["arrival_seq"],
    )
    window = Window.partitionBy(*METER_KEY).orderBy("drop_date")
    is_first = F.row_number().over(window) == 1
    has_moved = ~F.col("service_point_id").eqNullSafe(
        F.lag("service_point_id").over(window)
    )
    return (
        deduplicated.withColumn("starts_version", is_first | has_moved)
        .filter("starts_version")
        .select(
            *METER_KEY,
            F.row_number().over(window).alias("version_no"),
            "service_point_id",
            F.col("drop_date").alias("valid_from"),
            F.lead("drop_date").over(window).alias("valid_to"),
        )
    )


def misattributed_usage(intervals: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate usage booked to one service point on days its meter was listed at another."""
    usage_date = utc_date("interval_start_ts")
    booked_col = "booked_service_point_id"
    listed_col = "listed_service_point_id"
    is_effective = (usage_date >= F.col("valid_from")) & F.coalesce(
        usage_date < F.col("valid_to"), F.lit(True)
    )
    return (
        lookup(
            intervals.withColumnRenamed("service_point_id", booked_col),
            history.withColumnRenamed("service_point_id", listed_col),
            METER_KEY,
            "inner",
        )
        .filter(is_effective & ~F.col(booked_col).eqNullSafe(F.col(listed_col)))
        .groupBy(*METER_KEY, booked_col, listed_col)
        .agg(
            F.count("*").alias("reading_count"),
            sum_usage("value").alias("total_usage"),
            F.min(usage_date).alias("first_date"),
            F.max(usage_date).alias("last_date"),
        )
    )


def readings_outside_service_period(
    intervals: DataFrame, meters: DataFrame
) -> DataFrame:
    """Return readings dated before their meter's installation or after its removal."""
    service_periods = meters.select(
        *METER_KEY,
        parse_compact_date(F.col("installed_at")).alias("installed_on"),
        parse_compact_date(F.col("removed_at")).alias("removed_on"),
    )
    usage_date = utc_date("interval_start_ts")
    before_install = usage_date < F.col("installed_on")
    after_removal = usage_date > F.col("removed_on")
    return (
        lookup(intervals, service_periods, METER_KEY, "inner")
        .filter(before_install | after_removal)
        .select(
            *METER_KEY,
            "interval_start_ts",
            "channel",
            "value",
            "installed_on",
            "removed_on",
            F.when(before_install, "before_install")
            .otherwise("after_removal")
            .alias("reason"),
        )
    )


def site_groups(links: DataFrame) -> DataFrame:
    """Group service points into connected components based on shared meters.

    Each of a meter's service points gets an edge to the one with the lowest ID (the anchor). This
    yields the same components as pairwise edges, with only one edge per link.
    """
    links = materialize(
        links.select(*METER_KEY, "service_point_id").dropna().distinct()
    )
    anchors = links.groupBy(*METER_KEY).agg(F.min("service_point_id").alias("anchor"))
    anchored_links = lookup(links, anchors, METER_KEY, spread=SMALL_SALT_FACTOR)
    edges = anchored_links.withColumnsRenamed(
        {"service_point_id": "one", "anchor": "other"}
    )
    components = find_connected_components(edges, ["utility_id"]).withColumnRenamed(
        "node", "service_point_id"
    )

    # Each meter has exactly one anchor, so counting at the anchor avoids double counting.
    members = (
        anchored_links.groupBy(*SERVICE_POINT_KEY)
        .agg(
            F.count_if(F.col("anchor") == F.col("service_point_id")).alias(
                "anchored_meters"
            )
        )
        .join(components, list(SERVICE_POINT_KEY), "left")
        .withColumn("group_id", F.coalesce("root", "service_point_id"))
    )
    members = materialize(members)
    group_sizes = members.groupBy("utility_id", "group_id").agg(
        F.count("*").alias("group_service_points"),
        F.sum("anchored_meters").alias("group_meters"),
    )
    return lookup(
        members.select(*SERVICE_POINT_KEY, "group_id"),
        group_sizes,
        ["utility_id", "group_id"],
        spread=SMALL_SALT_FACTOR,
    )
