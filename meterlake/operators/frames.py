"""DataFrame helpers for unions, ranking and partitioning."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.session import shuffle_partitions

# The partitioning column that `meterlake.operators.lots` uses to co-locate each group's rows.
PARTITION_GROUP_COLUMN = "_lot"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_row_weight(df: DataFrame) -> Column:
    """Return each row's weight: `row_count` for pre-aggregated data, otherwise 1."""
    return F.col("row_count") if "row_count" in df.columns else F.lit(1)


def get_grouping_key(df: DataFrame, key: Sequence[str]) -> list[str]:
    """Return `key`, prefixed with the partition group column if present to avoid a shuffle."""
    return (
        [PARTITION_GROUP_COLUMN, *key]
        if PARTITION_GROUP_COLUMN in df.columns
        else list(key)
    )


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`.

    Spark applies the limit on both sides of the shuffle, so each task emits at most `n` rows
    per key, regardless of skew.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*get_grouping_key(df, key)).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, with all columns. Nulls in a key compare as equal."""
    return top_n_per_key(df, key, order_by, 1, "_position").drop("_position")


def preview(
    df: DataFrame, order_by: Sequence[str], n: int, total_of: DataFrame | None = None
) -> DataFrame:
    """Return the first `n` rows, each with its `row_position` and the table's `total_rows`.

    If `df` is already truncated, pass a DataFrame with the full table's row count as `total_of`.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    total_rows = (df if total_of is None else total_of).agg(F.count("*")).scalar()
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(row_number.alias("row_position"), "*", total_rows.alias("total_rows"))
    )


def range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition `df` into the initial number of shuffle partitions and sort within each."""
    num_partitions = shuffle_partitions(df.sparkSession)
    return df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
        *order_by
    )
