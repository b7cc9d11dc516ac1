"""Standardize each utility's feeds to the common data model."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake import model
from meterlake.functions import cells
from meterlake.functions.times import add_seconds
from meterlake.operators.dedup import keep_first
from meterlake.operators.frames import first_per_key, union_by_name
from meterlake.operators.joins import Join, lookup
from meterlake.sources.feeds import Feed
from meterlake.sources.raw_feeds import RawFeeds

ReadingRule = Callable[[DataFrame], DataFrame]

_MODEL_COLUMNS = {
    model.SERVICE_POINTS: model.SERVICE_POINT_COLUMNS,
    model.METERS: model.METER_COLUMNS,
    model.INTERVALS: model.INTERVAL_COLUMNS,
}

# ID prefixes used by UTILITY1. UTILITY2's IDs contain only digits.
_SERVICE_POINT_PREFIX = "SP-"
_METER_PREFIX = "MTR-"


def to_model(df: DataFrame, feed: Feed) -> DataFrame:
    """Map a feed's columns to the model's names, keeping string types and ingestion metadata."""
    source_exprs = {
        "utility_id": f"'{feed.utility_id}'",
        **{name: f"`{source}`" for name, source in feed.mapping.items()},
    }
    model_cols = [
        name for name in _MODEL_COLUMNS[feed.entity] if name not in feed.receipt_types
    ]
    select_exprs = [
        f"{source_exprs.get(name, 'CAST(NULL AS STRING)')} AS {name}"
        for name in model_cols
    ]
    return df.selectExpr(*select_exprs, *feed.receipt_types)


def union_entity_feeds(raw: RawFeeds, entity: str) -> DataFrame:
    """Union all feeds for an entity using the model's column names, without deduplicating."""
    return union_by_name(to_model(df, feed) for feed, df in raw.items(entity))


def service_points(raw: RawFeeds) -> DataFrame:
    """Return the first record received for each utility and service point."""
    return _deduplicate_entity(raw, model.SERVICE_POINTS, model.SERVICE_POINT_KEY)


def meters(raw: RawFeeds) -> DataFrame:
    """Return the first record received per utility and meter, keeping its original premise."""
    return _deduplicate_entity(raw, model.METERS, model.METER_KEY)


def intervals(raw: RawFeeds, rule: ReadingRule = keep_first) -> DataFrame:
    """Return one row per reading, deduplicated by `rule`."""
    return reduced_readings(raw, rule).select(*model.INTERVAL_COLUMNS)


def parsed_readings(raw: RawFeeds) -> DataFrame:
    """Parse timestamps and numbers in all raw readings, without deduplicating or linking."""
    return union_by_name(_parse(df, feed) for feed, df in raw.items(model.INTERVALS))


def with_interval_end(readings: DataFrame) -> DataFrame:
    """Set `interval_end_ts` to the start plus the duration, treating a null duration as zero."""
    duration = F.coalesce("duration_seconds", F.lit(0.0))
    return readings.withColumn(
        "interval_end_ts", add_seconds("interval_start_ts", duration)
    )


def linked_readings(raw: RawFeeds) -> DataFrame:
    """Return all parsed readings with a service point from the feed or a meter lookup."""
    feed_dfs = [(feed, _parse(df, feed)) for feed, df in raw.items(model.INTERVALS)]
    return union_by_name(
        df if feed.names_service_point else link(df, raw) for feed, df in feed_dfs
    )


def reduced_readings(
    raw: RawFeeds, rule: ReadingRule, linked: bool = True
) -> DataFrame:
    """Apply `rule`, which groups by the reading key, to each feed's parsed readings.

    Rules deduplicate map-side and shuffle on the full key, so neither a hot meter nor a heavily
    duplicated reading causes skew. A meter has one service point, so linking cannot change which
    rows are duplicates. It runs last, so the join only processes the remaining rows.
    """
    feed_dfs = [
        (feed, rule(_parse(df, feed))) for feed, df in raw.items(model.INTERVALS)
    ]
    return union_by_name(
        link(df, raw) if linked and not feed.names_service_point else df
        for feed, df in feed_dfs
    )


def meter_linked_utilities(feeds: Sequence[Feed]) -> list[str]:
    """Return the utilities whose interval feeds have no service point column."""
    interval_feeds = [feed for feed in feeds if feed.entity == model.INTERVALS]
    return [feed.utility_id for feed in interval_feeds if not feed.names_service_point]


def meter_linked_feeds(raw: RawFeeds) -> RawFeeds:
    """Return the feeds of `meter_linked_utilities`; only their meters are needed for linking."""
    return raw.of_utility(*meter_linked_utilities(raw.feeds))


def link(readings: DataFrame, raw: RawFeeds, join_fn: Join = lookup) -> DataFrame:
    """Look up the service point by meter for readings whose feed does not provide one."""
    if not meter_linked_utilities(raw.feeds):
        return readings
    return fill_service_point_from_meter(
        readings,
        meter_service_point_lookup(meters(meter_linked_feeds(raw)), raw.feeds),
        join_fn,
    )


def meter_service_point_lookup(
    meters_df: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Map each meter of the meter-linked utilities to its service point (`meter_place`)."""
    lookup_meters = meters_df.filter(
        F.col("utility_id").isin(meter_linked_utilities(feeds))
    )
    return lookup_meters.select(
        *model.METER_KEY, F.col("service_point_id").alias("meter_place")
    )


def fill_service_point_from_meter(
    readings: DataFrame, meter_lookup: DataFrame, join_fn: Join = lookup
) -> DataFrame:
    return (
        join_fn(readings, meter_lookup, model.METER_KEY)
        .withColumn("service_point_id", F.coalesce("service_point_id", "meter_place"))
        .drop("meter_place")
    )


def inferred_utility(entity: str) -> Column:
    """Infer a row's utility from its ID prefix, ignoring any existing `utility_id`."""
    if entity == model.SERVICE_POINTS:
        has_prefix = F.col("service_point_id").startswith(_SERVICE_POINT_PREFIX)
    else:
        identifier = F.coalesce("service_point_id", "meter_id")
        has_prefix = identifier.startswith(
            _SERVICE_POINT_PREFIX
        ) | identifier.startswith(_METER_PREFIX)
    return F.when(has_prefix, "UTILITY1").otherwise("UTILITY2")


def fill_utility(df: DataFrame, entity: str) -> DataFrame:
    """Fill null `utility_id` values with the inferred utility, preserving existing values."""
    return df.withColumn(
        "utility_id", F.coalesce("utility_id", inferred_utility(entity))
    )


def _deduplicate_entity(
    raw: RawFeeds, entity: str, key_cols: Sequence[str]
) -> DataFrame:
    deduplicated = first_per_key(
        union_entity_feeds(raw, entity), key_cols, ["arrival_seq"]
    )
    return deduplicated.select(*_MODEL_COLUMNS[entity])


def _parse(df: DataFrame, feed: Feed) -> DataFrame:
    parsed_df = to_model(df, feed).withColumns(
        {
            "interval_start_ts": cells.prevent_filter_pushdown(
                feed.read_start(F.col("interval_start_ts"))
            ),
            "duration_seconds": cells.number(F.col("duration_seconds")),
            "value": cells.number(F.col("value")),
        }
    )
    return with_interval_end(parsed_df)
