"""Data layers for a single refresh: raw feeds, standardized tables, usage fact and daily summary."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property, partial
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.times import utc_date, utc_month
from meterlake.model import (
    INTERVAL_COLUMNS,
    INTERVALS,
    LINK_KEY,
    METERS,
    SERVICE_POINTS,
)
from meterlake.operators import standardize
from meterlake.operators.dedup import first_values, keep_first
from meterlake.operators.frames import range_partition_and_sort
from meterlake.operators.joins import Join, fits_broadcast, lookup
from meterlake.operators.lots import (
    Enricher,
    Transform,
    transform_and_enrich_by_group,
    transform_by_group,
)
from meterlake.operators.privacy import EXTERNAL, INTERNAL, mask
from meterlake.operators.standardize import meter_linked_utilities
from meterlake.operators.summary import summarize, with_usage_date
from meterlake.operators.usage import usage_fact
from meterlake.session import run_concurrently
from meterlake.sources.raw_feeds import RawFeeds, feed_files_fingerprint
from meterlake.sources.scratch import Scratch, materialize
from meterlake.sources.warehouse import Table, Warehouse

STANDARDIZED_TABLES = {
    SERVICE_POINTS: "standardized/service_points",
    METERS: "standardized/meters",
    INTERVALS: "standardized/intervals",
}
USAGE_FACT_TABLE = "product/usage_fact"
INTERNAL_USAGE_FACT_TABLE = "restricted/usage_fact"
DAILY_SUMMARY_TABLE = "experience/daily_summary"
DAILY_SUMMARY_PARTITIONS = ("usage_date", "utility_id")


class Layers:
    """Expose each layer as a lazy DataFrame, read from its table if reusable or else derived."""

    def __init__(
        self,
        raw: RawFeeds,
        source: Warehouse | None = None,
        reuse: Literal["none", "current", "any"] = "none",
    ):
        self.raw = raw
        self._source = source
        self._reuse = reuse
        self._stored: dict[str, DataFrame] = {}

    @classmethod
    def from_feeds(cls, spark: SparkSession, source: str) -> Self:
        """Derive all layers from the raw feeds, for builds and release checks."""
        return cls(RawFeeds.read(spark, source), Warehouse(spark, source))

    @classmethod
    def open(cls, spark: SparkSession, source: str) -> Self:
        """Open layers for reporting, reusing stored tables unless the feeds have since changed."""
        return cls(RawFeeds.read(spark, source), Warehouse(spark, source), "current")

    @classmethod
    def as_stored(cls, spark: SparkSession, source: str) -> Self:
        """Open layers for jobs that inspect stored data, reusing tables even if they are stale."""
        return cls(RawFeeds.read(spark, source), Warehouse(spark, source), "any")

    def service_points(self) -> DataFrame:
        return self._layer(
            STANDARDIZED_TABLES[SERVICE_POINTS],
            lambda: mask(standardize.service_points(self.raw), INTERNAL),
        )

    def meters(self, utility_id: str | None = None) -> DataFrame:
        return self._standardized(METERS, standardize.meters, utility_id)

    def intervals(
        self, linked: bool = True, arrived: Column | None = None
    ) -> DataFrame:
        """Return full reading records. Unless `linked`, meter-derived service points may be null.

        `arrived` is a predicate selecting each feed's rows up to an arrival cutoff. Later rows
        cannot replace those during deduplication, so they are filtered out before the shuffle.
        """

        def apply_cutoff(df: DataFrame) -> DataFrame:
            return df if arrived is None else df.filter(arrived)

        def derive(raw: RawFeeds) -> DataFrame:
            deduplicated = standardize.reduced_readings(
                raw, lambda df: keep_first(apply_cutoff(df)), linked
            )
            return deduplicated.select(*INTERVAL_COLUMNS)

        return apply_cutoff(self._standardized(INTERVALS, derive, None))

    def values(self, utility_id: str | None = None, linked: bool = True) -> DataFrame:
        """Return a cheaper `intervals` for reports needing only key, value and arrival order."""
        derive = partial(standardize.reduced_readings, rule=first_values, linked=linked)
        return self._standardized(INTERVALS, derive, utility_id)

    def by_meter(
        self,
        rule: Transform,
        post_transform: Transform = lambda df: df,
        group_by: Sequence[str] = LINK_KEY,
    ) -> DataFrame:
        """Return readings deduplicated by `rule`, co-located by meter and not yet linked.

        `post_transform` runs afterwards and reuses the same shuffle; see `transform_by_group`.
        """
        if self._is_stored(STANDARDIZED_TABLES[INTERVALS]):
            return post_transform(self.intervals())
        return transform_by_group(
            standardize.parsed_readings(self.raw),
            lambda df: post_transform(rule(df)),
            group_by,
        )

    def link(self, df: DataFrame) -> DataFrame:
        """Fill in service points after a job has filtered or aggregated unlinked readings."""
        is_linked = self._is_stored(STANDARDIZED_TABLES[INTERVALS])
        return df if is_linked else standardize.link(df, self.raw)

    def standardized(self) -> dict[str, DataFrame]:
        """Return the three standardized tables for reporting, keyed by entity."""
        return {
            SERVICE_POINTS: self.service_points(),
            METERS: self.meters(),
            INTERVALS: self.values(),
        }

    def usage_fact(self, access_level: str = EXTERNAL) -> DataFrame:
        return self._layer(
            _fact_table(access_level), partial(self._derive_fact, access_level)
        )

    def daily_summary(self, on: date | None = None) -> DataFrame:
        """Return the full summary, or a single UTC day without reading or shuffling other days."""

        def filter_by_day(df: DataFrame, day: Column) -> DataFrame:
            return df if on is None else df.filter(day == on)

        def derive() -> DataFrame:
            return summarize(
                filter_by_day(self.values(), utc_date("interval_start_ts"))
            )

        summary = with_usage_date(self._layer(DAILY_SUMMARY_TABLE, derive))
        return filter_by_day(summary, F.col("usage_date"))

    def pin_values(self) -> None:
        """Materialize `values` for jobs that need only those columns and read them repeatedly."""

        def link(df: DataFrame, join: Join) -> DataFrame:
            return standardize.link(df, self.raw, join)

        def materialize_values() -> DataFrame:
            return Scratch(self.raw.spark).keep_packed(
                self._described(first_values, link)
            )

        self._pin(STANDARDIZED_TABLES[INTERVALS], materialize_values)

    def pin_daily_summary(self) -> None:
        self._pin(DAILY_SUMMARY_TABLE, lambda: materialize(self.daily_summary()))

    def store_standardized(self, warehouse: Warehouse, *entities: str) -> None:
        """Write the standardized tables for the given entities, or all three by default."""
        layers = {
            SERVICE_POINTS: self.service_points,
            METERS: self.meters,
            INTERVALS: self.intervals,
        }
        write_tasks = [
            partial(
                self._store, warehouse, STANDARDIZED_TABLES[entity], layers[entity]()
            )
            for entity in entities or layers
        ]
        run_concurrently(warehouse.spark, write_tasks)

    def store_usage_fact(
        self, warehouse: Warehouse, access_level: str = EXTERNAL
    ) -> None:
        """Write the fact partitioned by month. Unmasked data has its own path for access control."""
        month = utc_month("interval_start_ts")
        fact = self.usage_fact(access_level).withColumn("usage_month", month)
        self._store(warehouse, _fact_table(access_level), fact, ["usage_month"])

    def store_daily_summary(self, warehouse: Warehouse) -> None:
        summary = repartition_for_write(summarize(self.values()))
        self._store(warehouse, DAILY_SUMMARY_TABLE, summary, DAILY_SUMMARY_PARTITIONS)

    def _store(
        self,
        warehouse: Warehouse,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write a layer with its feed fingerprint, unless it is reused from the same location."""
        table = warehouse.table(name, partition_by)
        same_location = self._source and self._source.location == warehouse.location
        if not (same_location and self._is_stored(name)):
            table.replace(df, note=None if warehouse.is_scratch else self._fingerprint)
        self._stored[name] = table.read()

    def _standardized(
        self,
        entity: str,
        derive: Callable[[RawFeeds], DataFrame],
        utility_id: str | None,
    ) -> DataFrame:
        raw = self.raw if utility_id is None else self.raw.of_utility(utility_id)
        df = self._layer(STANDARDIZED_TABLES[entity], partial(derive, raw))
        return (
            df if utility_id is None else df.filter(F.col("utility_id") == utility_id)
        )

    def _derive_fact(self, access_level: str) -> DataFrame:
        dimensions = self.service_points(), self.meters()
        to_link = meter_linked_utilities(self.raw.feeds)

        def enrich(df: DataFrame, join: Join) -> DataFrame:
            return usage_fact(*dimensions, df, access_level, to_link=to_link, join=join)

        def deduplicate(df: DataFrame) -> DataFrame:
            """Keep first arrivals, adding the interval end afterwards to reduce shuffle size."""
            return standardize.with_interval_end(keep_first(df))

        if not self._is_stored(STANDARDIZED_TABLES[INTERVALS]):
            return self._described(deduplicate, enrich)
        if all(map(fits_broadcast, dimensions)):
            return enrich(self.intervals(), lookup)
        return transform_and_enrich_by_group(self.intervals(), lambda df: df, enrich)

    def _described(self, rule: Transform, enrich: Enricher) -> DataFrame:
        """Deduplicate and enrich readings, taking their IDs from the raw feeds to avoid parsing."""
        readings = standardize.parsed_readings(self.raw).select(*INTERVAL_COLUMNS)
        ids = standardize.union_entity_feeds(self.raw, INTERVALS)
        return transform_and_enrich_by_group(readings, rule, enrich, ids)

    def _pin(self, name: str, materialize_layer: Callable[[], DataFrame]) -> None:
        self._stored[name] = self._layer(name, materialize_layer)

    def _layer(self, name: str, derive: Callable[[], DataFrame]) -> DataFrame:
        return self._stored[name] if self._is_stored(name) else derive()

    def _is_stored(self, name: str) -> bool:
        if name not in self._stored and self._reuse != "none":
            table = self._source.table(name)
            if table.exists() and (self._reuse == "any" or self._is_current(table)):
                self._stored[name] = table.read()
        return name in self._stored

    def _is_current(self, table: Table) -> bool:
        """Return whether the table matches the feed fingerprint, or the source has no feeds."""
        return self._fingerprint in (None, table.note())

    @cached_property
    def _fingerprint(self) -> str | None:
        return self._source and feed_files_fingerprint(
            self.raw.spark, self._source.location
        )


def daily_summary_table(warehouse: Warehouse) -> Table:
    return warehouse.table(DAILY_SUMMARY_TABLE, DAILY_SUMMARY_PARTITIONS)


def repartition_for_write(daily_summary: DataFrame) -> DataFrame:
    """Range-partition the summary evenly and sort it by date, utility and service point.

    Small table partitions get one file each, large ones are split across tasks, and queries for
    a single location can skip other files using file statistics.
    """
    sort_columns = [*DAILY_SUMMARY_PARTITIONS, "service_point_id"]
    return range_partition_and_sort(with_usage_date(daily_summary), sort_columns)


def _fact_table(access_level: str) -> str:
    return INTERNAL_USAGE_FACT_TABLE if access_level == INTERNAL else USAGE_FACT_TABLE
