"""Broadcast and salted joins that handle skewed join keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.model import READING_KEY
from meterlake.session import shuffle_partitions
from meterlake.sources.splits import estimated_bytes

# A function that left-joins rows to a dimension on the given columns.
Join = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

# Number of salt buckets per key in a shuffle join. The dimension is replicated once per bucket,
# so use the large factor only when the dimension is much smaller than the left side.
LARGE_SALT_FACTOR = 16
SMALL_SALT_FACTOR = 4

_SLICES_PER_PARTITION = 4
_SAMPLING_FACTOR = 32


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    spread: int = LARGE_SALT_FACTOR,
    spread_by: Sequence[str] = (),
    nulls_match: bool = False,
) -> DataFrame:
    """Join `rows` to a `dimension` with few rows per key: left, inner, left_semi or left_anti.

    A dimension within the session's broadcast threshold is broadcast to avoid shuffling `rows`.
    A larger one uses a salted shuffle join, which distributes each key's rows across `spread`
    salt buckets. The salt is a hash of `spread_by` (by default, the columns that identify a
    reading), so it is deterministic across task retries.

    Salting also lets adaptive query execution (AQE) split any remaining skewed partitions. AQE
    only does so when both sides of the join come directly from a shuffle, and a dimension that
    was just deduplicated on the unsalted key would otherwise not be shuffled again.

    Spark's size estimate ignores the replication from salting and shrinks with column pruning.
    Without the merge hint, it would broadcast every replica of an already oversized dimension.
    """
    if fits_broadcast(dimension):
        return _equi_join(rows, F.broadcast(dimension), on, how, nulls_match)
    row_hash = F.xxhash64(*(spread_by or _reading_salt_columns(rows)))
    hinted_dimension = dimension.hint("merge") if spread > 1 else dimension
    sides = (
        side.withColumn("_spread", F.lit(spread)) for side in (rows, hinted_dimension)
    )
    return _salted_join(*sides, on, how, nulls_match, row_hash)


def sorted_lookup(
    rows: DataFrame, dimension: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left-join by sort-merge, for inputs too small to justify a broadcast or replicated dimension.

    The single salt bucket still lets AQE split a skewed key.
    """
    sides = (
        side.withColumn("_spread", F.lit(1)) for side in (rows, dimension.hint("merge"))
    )
    return _salted_join(*sides, on, "left", False, F.xxhash64(*on))


def proportional_lookup(
    rows: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str],
    nulls_match: bool = False,
) -> DataFrame:
    """Join like `lookup`, with each key's salt factor proportional to its share of the rows.

    A key with a third of the rows is distributed across most tasks at any cluster size, while
    dimension rows for infrequent keys are not replicated. Shares are estimated from a hash-based
    sample, which affects only load balancing. Each side scans the keys for that sample, so `rows`
    must be deterministic and should ideally be materialized.
    """
    if fits_broadcast(dimension):
        return _equi_join(rows, F.broadcast(dimension), on, how, nulls_match)
    row_hash = F.xxhash64(*spread_by)
    salt_factors = F.broadcast(
        _estimate_salt_factors(rows.filter(row_hash % _SAMPLING_FACTOR == 0), on)
    )
    sides = (
        _equi_join(side, salt_factors, on, "left", nulls_match=True).fillna(
            {"_spread": 1}
        )
        for side in (rows, dimension)
    )
    return _salted_join(*sides, on, how, nulls_match, row_hash)


def flag_matched_keys(
    rows: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    flag_col: str,
    spread: int = LARGE_SALT_FACTOR,
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether each row's key exists in the dimension."""
    dimension_keys = dimension.select(*on, F.lit(True).alias(flag_col))
    return lookup(rows, dimension_keys, on, spread=spread).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate is within the broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def _reading_salt_columns(rows: DataFrame) -> list[Column | str]:
    """Return the salt inputs: `arrival_seq`, or the remaining key columns of aggregated readings.

    `arrival_seq` is bucketed in blocks of 256, which keeps adjacent rows together for better
    compression and aggregation.
    """
    if "arrival_seq" in rows.columns:
        return [F.shiftright("arrival_seq", 8)]
    return [name for name in READING_KEY if name in rows.columns]


def _estimate_salt_factors(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return salt factors for the skewed keys, which hold over `1 / num_slices` of the rows.

    The result always has fewer than `num_slices` rows.
    """
    num_slices = _SLICES_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    key_counts = rows.groupBy(*on).agg(F.count("*").alias("_size"))
    key_fraction = F.col("_size") / key_counts.agg(F.sum("_size")).scalar()
    salt_factors = key_counts.select(
        *on, F.ceil(key_fraction * num_slices).cast("int").alias("_spread")
    )
    return salt_factors.filter("_spread > 1")


def _salted_join(
    rows: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str,
    nulls_match: bool,
    row_hash: Column,
) -> DataFrame:
    """Join on the key plus a salt. Both sides must agree on each key's salt factor, `_spread`."""
    salted = rows.withColumn("_salt", F.pmod(row_hash, "_spread").cast("int")).drop(
        "_spread"
    )
    salts = F.explode(F.sequence(F.lit(0), F.col("_spread") - 1))
    replicated = dimension.withColumn("_salt", salts).drop("_spread")
    return _equi_join(salted, replicated, [*on, "_salt"], how, nulls_match).drop(
        "_salt"
    )


def _equi_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    """Equi-join two DataFrames, keeping the left column order and one copy of the join key."""
    right_names = {name: f"_right_{name}" for name in on}
    conditions = [
        (
            F.col(name).eqNullSafe(F.col(right_name))
            if nulls_match
            else F.col(name) == F.col(right_name)
        )
        for name, right_name in right_names.items()
    ]
    return left.join(right.withColumnsRenamed(right_names), conditions, how).drop(
        *right_names.values()
    )
