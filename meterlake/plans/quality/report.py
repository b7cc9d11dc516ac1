"""Sections of the data quality report, all computed from the same layers."""

from collections.abc import Callable
from datetime import datetime
from functools import cached_property, partial
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.model import (
    EARLIEST_PLAUSIBLE_START,
    INTERVALS,
    METERS,
    RAW_READING_KEY,
    SERVICE_POINTS,
)
from meterlake.operators import integrity, quality, standardize
from meterlake.operators.dedup import first_values
from meterlake.operators.distribution import ValueDistribution
from meterlake.operators.frames import union_by_name
from meterlake.operators.quantiles import value_counts
from meterlake.plans.layers import Layers
from meterlake.session import run_concurrently
from meterlake.sources.feeds import REPEATING_UTILITY
from meterlake.sources.scratch import Scratch, materialize

# Columns required to link, locate or aggregate a row.
CRITICAL_COLUMNS = {
    INTERVALS: ("service_point_id", "meter_id", "interval_start_ts", "value"),
    METERS: ("meter_id", "service_point_id"),
    SERVICE_POINTS: ("service_point_id", "city", "zip"),
}

# Thresholds above which an issue is reported.
MAX_MISSING_SERVICE_POINTS = 0
MAX_DUPLICATE_PCT = 50
MAX_NEGATIVE_VALUES = 0


class QualityReport:
    """Data quality report with one method per section; `snapshot` combines them into one table.

    Sections use counts pre-aggregated per meter and day, or per value, not individual readings.
    """

    def __init__(self, layers: Layers, cutoff: datetime = EARLIEST_PLAUSIBLE_START):
        self._layers = layers
        self._cutoff = cutoff
        self._kept: dict[str, DataFrame] = {}

    def layer_counts(self) -> DataFrame:
        """Count the rows in each layer.

        Assumes one fact row per reading; `reconcile_layers` verifies this for a stored fact table.
        """
        counts = self._table(INTERVALS)
        layers = {
            **self._tables(),
            "product": counts,
            "experience": quality.daily_summary_from_counts(counts),
        }
        return quality.layer_counts(layers, self._layers.raw.utility_ids)

    def duplicate_rate(self, utility_id: str = REPEATING_UTILITY) -> DataFrame:
        def compute_rate() -> DataFrame:
            df = standardize.union_entity_feeds(
                self._layers.raw.of_utility(utility_id), INTERVALS
            )
            return quality.duplicate_rate(df, RAW_READING_KEY)

        return self._once(utility_id, compute_rate)

    def referential_integrity(self) -> DataFrame:
        return integrity.referential_integrity(**self._tables())

    def orphans_by_utility(self) -> DataFrame:
        return integrity.orphans_by_utility(
            self._table(SERVICE_POINTS), self._table(INTERVALS)
        )

    def completeness(self) -> DataFrame:
        return union_by_name(
            quality.completeness(df, CRITICAL_COLUMNS[entity]).select(
                F.lit(entity).alias("table_name"), "*"
            )
            for entity, df in self._tables().items()
        )

    def value_profile(self) -> DataFrame:
        return self._values.profile()

    def value_outliers(self) -> DataFrame:
        return self._values.outliers()

    def time_range(self) -> DataFrame:
        return quality.time_range(self._kept.get(INTERVALS) or self._tallies_to_link())

    def summary_sanity(self) -> DataFrame:
        return quality.summary_sanity(
            quality.daily_summary_from_counts(self._table(INTERVALS))
        )

    def issues(self) -> DataFrame:
        counts = self._table(INTERVALS)
        orphans = integrity.find_orphan_keys(
            counts, self._table(SERVICE_POINTS), ["service_point_id"]
        )
        rules = {
            "missing_service_points": (
                orphans.agg(F.count("service_point_id")),
                MAX_MISSING_SERVICE_POINTS,
            ),
            "duplicate_readings": (
                self.duplicate_rate().select("duplicate_pct"),
                MAX_DUPLICATE_PCT,
            ),
            "negative_values": (
                counts.agg(F.sum("negative_count")),
                MAX_NEGATIVE_VALUES,
            ),
        }
        return union_by_name(
            quality.issue_if_above_threshold(issue, *rule)
            for issue, rule in rules.items()
        )

    def with_stored_tallies(self) -> Self:
        """Materialize the reading counts, for sections that read them more than once."""
        self._kept[INTERVALS] = materialize(self._table(INTERVALS))
        return self

    def snapshot(self) -> DataFrame:
        """Collect all sections concurrently into one table. Each has a few rows per utility."""
        spark = self._layers.raw.spark
        with Scratch(spark) as scratch:
            actions = [
                lambda build=build: build().toArrow()
                for build in self.sections(scratch)
            ]
            metrics = pa.concat_tables(
                run_concurrently(spark, actions), promote_options="default"
            )
        # An empty section produces an empty chunk, at which Spark would stop reading the table.
        return spark.createDataFrame(metrics.combine_chunks()).coalesce(1)

    def sections(self, scratch: Scratch) -> list[Callable[[], DataFrame]]:
        """Return one callable per section that builds its metrics.

        Shared inputs are first materialized in `scratch`, with one pass over the readings.
        """

        def persist(name: str, compute: Callable[[], DataFrame]) -> None:
            self._kept[name] = scratch.keep(compute())

        def cache_distribution(counts: DataFrame) -> None:
            self._values = ValueDistribution(
                counts.selectExpr("value", "row_count AS frequency")
            )

        def persist_counts() -> None:
            counts = scratch.keep(self._tallies_to_link(by_value=True), ["of_value"])
            link = partial(
                self._layers.link,
                counts.filter("NOT of_value").drop("value", "of_value"),
            )
            distribution_action = partial(cache_distribution, counts.filter("of_value"))
            run_concurrently(
                spark, [partial(persist, INTERVALS, link), distribution_action]
            )

        spark = self._layers.raw.spark
        builders = {
            entity: partial(self._table, entity) for entity in (SERVICE_POINTS, METERS)
        }
        builders[REPEATING_UTILITY] = self.duplicate_rate
        run_concurrently(
            spark,
            [persist_counts, *(partial(persist, *item) for item in builders.items())],
        )

        sections = {
            self.layer_counts: ("layer", "utility_id"),
            self.duplicate_rate: (),
            self.referential_integrity: (),
            self.orphans_by_utility: ("utility_id",),
            self.completeness: ("table_name", "column_name"),
            self.value_profile: (),
            self.value_outliers: (),
            self.time_range: (),
            self.summary_sanity: (),
            self.issues: ("issue",),
        }
        return [partial(_metrics, section, key) for section, key in sections.items()]

    def _tables(self) -> dict[str, DataFrame]:
        return {
            entity: self._table(entity)
            for entity in (SERVICE_POINTS, METERS, INTERVALS)
        }

    def _table(self, entity: str) -> DataFrame:
        """Return a dimension's critical columns, or the linked reading counts for `INTERVALS`."""
        if entity == INTERVALS:
            return self._once(
                entity, lambda: self._layers.link(self._tallies_to_link())
            )
        load = (
            self._layers.service_points
            if entity == SERVICE_POINTS
            else self._layers.meters
        )
        return self._once(
            entity, lambda: load().select("utility_id", *CRITICAL_COLUMNS[entity])
        )

    def _tallies_to_link(self, by_value: bool = False) -> DataFrame:
        return quality.aggregate_reading_counts(self._readings, self._cutoff, by_value)

    def _once(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        return self._kept[name] if name in self._kept else compute()

    @cached_property
    def _readings(self) -> DataFrame:
        """Deduplicated readings, co-located by meter and day to aggregate before reshuffling."""
        return self._layers.by_meter(first_values)

    @cached_property
    def _values(self) -> ValueDistribution:
        return ValueDistribution(value_counts(self._layers.values(linked=False)))


def _metrics(section: Callable[[], DataFrame], key: tuple[str, ...]) -> DataFrame:
    return quality.as_metrics(section.__name__, section(), key)
