"""Skew-resistant joins, prefix sums and pairwise comparisons within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.operators.joins import lookup, proportional_lookup
from meterlake.sources.scratch import materialize

# Each row has only a few numeric columns, so this caps a broadcast at about 100 MB.
MAX_BROADCAST_ROWS = 2_000_000

_RANGE_BITS = 12


def broadcast_if_small(ids_df: DataFrame) -> DataFrame:
    """Add a join hint to a materialized DataFrame of ids and a few numeric columns.

    Triggers a count. A small DataFrame is broadcast to avoid shuffling the texts it is joined to.
    A larger one uses a shuffle hash join on the id, which partitions evenly and avoids sorting
    the texts.
    """
    return ids_df.hint(
        "broadcast" if ids_df.count() <= MAX_BROADCAST_ROWS else "shuffle_hash"
    )


def join_skewed_groups(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join a materialized DataFrame to `lookup_df`, which has one row per join key.

    Hot keys are salted by `salt_col` across a number of tasks proportional to their share of rows.
    """
    return proportional_lookup(
        df, lookup_df, key, how, spread_by=[salt_col], nulls_match=True
    )


def join_unskewed_groups(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join `rows` to `lookup_df` on a join key that is known not to be skewed."""
    return lookup(rows, lookup_df, key, spread=1, spread_by=key, nulls_match=True)


def with_prefix_sum(
    rows: DataFrame, group_col: str, draw: str, amount: Column
) -> DataFrame:
    """Add `total_before`, the exclusive prefix sum of `amount` per group, ordered by `draw`.

    `draw` is a 64-bit hash column whose leading bits split each group into even ranges. Windows
    run within a range or over the range totals, never over all rows of a group.
    """
    ranged_df = rows.withColumns(
        {"range": F.shiftright(draw, 64 - _RANGE_BITS), "amount": amount}
    )
    return _prefix_sum_by_range(ranged_df, [group_col], draw).select(
        *rows.columns, "total_before"
    )


def with_global_index(rows: DataFrame, order_by: Column) -> DataFrame:
    """Add `place`, each row's zero-based index when sorted by `order_by`.

    Each task sorts at most one range partition. The partitions are materialized first because
    Spark may sample different range boundaries on each evaluation.
    """
    range_cols = {"range": F.spark_partition_id(), "amount": F.lit(1)}
    ranged_df = materialize(rows.repartitionByRange(order_by).withColumns(range_cols))
    row_index = F.col("total_before").alias("place")
    return _prefix_sum_by_range(ranged_df, [], order_by).select(
        *rows.columns, row_index
    )


def replicate_to_tiles(df: DataFrame, id_col: str, is_unlinked: Column) -> DataFrame:
    """Replicate each group member to the tiles needed for its pairwise comparisons.

    Members matching `is_unlinked` must be compared with the whole group; the rest are already
    linked to each other. They are hashed into the group's `apart_blocks` and `joined_blocks`
    respectively. A tile is a pair of blocks, `low` and `high`, small enough for one task. That
    task compares the two blocks, or one block with itself if they are the same.
    """
    unlinked_blocks = F.col("apart_blocks")
    linked_blocks = F.col("joined_blocks")
    id_hash = F.xxhash64(id_col)
    block = F.when(is_unlinked, F.pmod(id_hash, unlinked_blocks)).otherwise(
        unlinked_blocks + F.pmod(id_hash, linked_blocks)
    )
    partner_block = F.explode(
        F.sequence(
            F.lit(0),
            F.when(is_unlinked, unlinked_blocks + linked_blocks).otherwise(
                unlinked_blocks
            )
            - 1,
        )
    )
    paired_df = df.filter(unlinked_blocks > 0).select(
        "*", block.alias("block"), partner_block.alias("partner")
    )
    return paired_df.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    ).drop("partner", "apart_blocks", "joined_blocks")


def _prefix_sum_by_range(
    df: DataFrame, key: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Add `total_before`, summing `amount` over earlier ranges and earlier rows in this range."""
    range_key = [*key, "range"]
    totals_df = df.groupBy(*range_key).agg(F.sum("amount").alias("amount"))
    offsets_df = totals_df.select(
        *range_key, _sum_preceding_rows(key, "range").alias("range_start")
    )
    prefix_sum = F.col("range_start") + _sum_preceding_rows(range_key, order_by)
    return join_unskewed_groups(df, offsets_df, range_key).withColumn(
        "total_before", prefix_sum
    )


def _sum_preceding_rows(key: Sequence[str], order_by: Column | str) -> Column:
    window = (
        Window.partitionBy(*key)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("amount").over(window) - F.col("amount")
