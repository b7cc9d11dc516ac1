"""Co-locate readings so that several transformations share a single shuffle.

A *partition group* is the set of readings with the same IDs. Once a group is in one partition,
deduplicating it, aggregating it and joining it to its meter and location need no further shuffle.
Its rows are also shuffled and stored contiguously, which greatly improves compression.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.measures import sum_or_zero
from meterlake.functions.times import utc_date
from meterlake.model import LINK_KEY
from meterlake.operators.frames import PARTITION_GROUP_COLUMN, union_by_name
from meterlake.operators.joins import Join, lookup, sorted_lookup
from meterlake.sources.splits import estimated_bytes

Transform = Callable[[DataFrame], DataFrame]
Enricher = Callable[[DataFrame, Join], DataFrame]

ROWS_PER_TASK = 400_000
SAMPLE_MODULUS = 64

# Up to this size on disk, estimating group sizes takes longer than the shuffles it would save.
SMALL_INPUT_BYTES = 2**20


def is_small_input(readings: DataFrame) -> bool:
    return estimated_bytes(readings) <= SMALL_INPUT_BYTES


def transform_by_group(
    readings: DataFrame, transform: Transform, group_key: Sequence[str] = LINK_KEY
) -> DataFrame:
    """Compute `transform(readings)` with the readings co-located by `group_key`.

    `transform` must group via `get_grouping_key`, on keys that include the `group_key` columns.

    The partition count scales with the row count. Skewed groups are not co-located: `transform`
    shuffles their rows by its own finer-grained keys, after collapsing duplicates map-side.
    """
    if is_small_input(readings):
        return transform(readings)
    colocated, skewed, skewed_groups = _split_skewed_groups(readings, group_key)
    transformed = transform(colocated).drop(PARTITION_GROUP_COLUMN)
    return (
        union_by_name([transformed, transform(skewed)])
        if skewed_groups
        else transformed
    )


def transform_and_enrich_by_group(
    readings: DataFrame,
    transform: Transform,
    enrich: Enricher,
    ids: DataFrame | None = None,
) -> DataFrame:
    """Compute `enrich(transform(readings))`, for lookups that depend only on a reading's IDs.

    Lookups run once per distinct ID combination, and the results are joined to each group in its
    existing partition. `ids` is an optional, cheaper source of the same combinations.
    """
    if is_small_input(readings):
        return enrich(transform(readings), lookup)
    enriched_ids = enrich_distinct_ids(readings if ids is None else ids, enrich)
    attributes = enriched_ids.select(
        F.xxhash64("named").alias("_fact_lot"),
        F.col("named").alias("_named"),
        F.struct(*enriched_ids.drop("named").columns).alias("_facts"),
    )
    colocated, skewed, skewed_groups = _split_skewed_groups(readings, LINK_KEY)
    results = [_join_group_attributes(transform(colocated), attributes.hint("merge"))]
    if skewed_groups:
        skewed_attributes = F.broadcast(
            attributes.filter(F.col("_fact_lot").isin(skewed_groups))
        )
        results.append(
            _join_group_attributes(
                transform(skewed).withColumn(
                    PARTITION_GROUP_COLUMN, F.xxhash64(*LINK_KEY)
                ),
                skewed_attributes,
            )
        )
    schema = enrich(transform(readings), sorted_lookup).schema
    return union_by_name(results).select(
        *(
            F.col(field.name).alias(field.name, metadata=field.metadata)
            for field in schema
        )
    )


def enrich_distinct_ids(readings: DataFrame, enrich: Enricher) -> DataFrame:
    """Apply `enrich` to each distinct ID combination, keeping the original IDs in `named`."""
    distinct_ids = readings.select(*LINK_KEY).distinct()
    return enrich(distinct_ids.withColumn("named", F.struct(*LINK_KEY)), sorted_lookup)


def repartition_by_ids_and_day(readings: DataFrame, row_count: int) -> DataFrame:
    """Repartition roughly `row_count` readings into one group per ID combination and day.

    Assumes few rows per key. Without duplicates these groups are small, so skew is not checked.
    """
    group_hash = F.xxhash64(*LINK_KEY, utc_date("interval_start_ts"))
    return readings.withColumn(PARTITION_GROUP_COLUMN, group_hash).repartition(
        _num_partitions(readings.sparkSession, row_count), PARTITION_GROUP_COLUMN
    )


def _split_skewed_groups(
    readings: DataFrame, group_key: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[int]]:
    """Return the co-located non-skewed rows, the skewed rows and the skewed groups' hashes.

    Group sizes are estimated from a hash-based sample, which affects only load balancing. There
    are at most twice as many skewed groups as partitions.
    """
    with_group = readings.withColumn(PARTITION_GROUP_COLUMN, F.xxhash64(*group_key))
    estimated_size = F.col("count") * SAMPLE_MODULUS
    sample_counts = (
        with_group.filter(F.xxhash64("arrival_seq") % SAMPLE_MODULUS == 0)
        .groupBy(PARTITION_GROUP_COLUMN)
        .count()
    )
    skewed_groups_agg = F.collect_list(
        F.when(estimated_size > ROWS_PER_TASK / 2, F.col(PARTITION_GROUP_COLUMN))
    )
    row_count, skewed_groups = sample_counts.agg(
        sum_or_zero(estimated_size), skewed_groups_agg
    ).first()

    is_skewed = F.col(PARTITION_GROUP_COLUMN).isin(skewed_groups)
    num_partitions = _num_partitions(readings.sparkSession, row_count)
    colocated = (
        with_group.filter(~is_skewed)
        .sortWithinPartitions(PARTITION_GROUP_COLUMN)
        .repartition(num_partitions, PARTITION_GROUP_COLUMN)
    )
    return (
        colocated,
        with_group.filter(is_skewed).drop(PARTITION_GROUP_COLUMN),
        skewed_groups,
    )


def _num_partitions(spark: SparkSession, row_count: int) -> int:
    return max(
        math.ceil(row_count / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )


def _join_group_attributes(df: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left-join `attributes` on the partition group.

    IDs are compared with a range predicate, because an equality would make Spark shuffle on them.
    """
    ids_match = F.struct(*LINK_KEY).between(F.col("_named"), F.col("_named"))
    joined = df.join(
        attributes,
        (F.col(PARTITION_GROUP_COLUMN) == F.col("_fact_lot")) & ids_match,
        "left",
    )
    return joined.select(
        *df.drop(PARTITION_GROUP_COLUMN, *LINK_KEY).columns, "_facts.*"
    )
