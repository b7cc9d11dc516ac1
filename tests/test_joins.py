import pytest
from pyspark.sql import functions as F

from meterlake.operators.frames import first_per_key
from meterlake.operators.joins import lookup, proportional_lookup
from tests.comparison import assert_same_rows, executed_plan


def skewed_rows(spark, num_rows: int):
    """Build a skewed DataFrame where a third of the rows have key 0 and some have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 50 != 1, row_id % 200)
    return spark.range(num_rows, numPartitions=8).select(
        row_id.alias("arrival_seq"), key.alias("key")
    )


def dimension(spark):
    raw_df = spark.range(300).select(
        F.nullif(F.col("id") % 150, F.lit(7)).alias("key"), "id"
    )
    return first_per_key(raw_df, ["key"], ["id"])


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark_without_broadcast, how, nulls_match):
    fact_df = skewed_rows(spark_without_broadcast, 3000)
    dim_df = dimension(spark_without_broadcast)
    condition = F.expr("key <=> other" if nulls_match else "key = other")
    expected_df = fact_df.join(
        dim_df.withColumnRenamed("key", "other"), condition, how
    ).drop("other")
    assert_same_rows(
        lookup(fact_df, dim_df, ["key"], how, nulls_match=nulls_match), expected_df
    )


@pytest.mark.parametrize(
    "how, nulls_match",
    [("left", True), ("inner", False), ("left_semi", True), ("left_anti", False)],
)
def test_proportional_salting_matches_unsalted_join(
    spark_without_broadcast, how, nulls_match
):
    """Null is also a hot key, and the join key has a different type on each side."""
    key = F.when(F.col("arrival_seq") % 5 > 0, F.col("key")).cast("int")
    fact_df = skewed_rows(spark_without_broadcast, 3000).withColumn("key", key)
    dim_df = dimension(spark_without_broadcast)
    condition = F.expr("key <=> other" if nulls_match else "key = other")
    expected_df = fact_df.join(
        dim_df.withColumnRenamed("key", "other"), condition, how
    ).drop("other")
    options = {"spread_by": ["arrival_seq"], "nulls_match": nulls_match}
    assert_same_rows(
        proportional_lookup(fact_df, dim_df, ["key"], how, **options), expected_df
    )
    assert proportional_lookup(
        fact_df.limit(0), dim_df, ["key"], how, **options
    ).isEmpty()


def test_dimension_is_broadcast_only_within_threshold(spark, spark_without_broadcast):
    def get_lookup_plan(session) -> str:
        return executed_plan(
            lookup(skewed_rows(session, 100), dimension(session), ["key"])
        )

    assert "BroadcastHashJoin" in get_lookup_plan(spark)
    assert "Broadcast" not in get_lookup_plan(spark_without_broadcast)


def max_rows_per_task(spark, join_fn, num_rows: int, partitions: int) -> int:
    """Join `num_rows` skewed rows with AQE disabled and return the largest per-task row count."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    fact_df = skewed_rows(session, num_rows)
    joined_df = join_fn(fact_df, dimension(session), ["key"], spread_by=["arrival_seq"])
    return (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )


def test_hot_key_is_distributed_across_tasks(spark):
    assert max_rows_per_task(spark, lookup, 30_000, partitions=32) < 30_000 / 10


@pytest.mark.parametrize("partitions", [32, 256])
def test_proportional_salting_balances_tasks_regardless_of_partition_count(
    spark, partitions
):
    assert (
        max_rows_per_task(spark, proportional_lookup, 300_000, partitions)
        < 4 * 300_000 / partitions
    )


def test_aqe_splits_partitions_still_skewed_after_salting(spark):
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }.items():
        session.conf.set(name, value)
    joined_df = lookup(
        skewed_rows(session, 200_000), dimension(session), ["key"], spread=2
    )
    aggregated_df = joined_df.groupBy("key").agg(F.max("id"), F.max("arrival_seq"))
    assert "skew=true" in executed_plan(aggregated_df)


def test_large_replicated_dimension_is_not_broadcast_after_column_pruning(
    spark, tmp_path
):
    padding_cols = [
        F.sha2(F.format_string(f"{n} %d", "id"), 256).alias(f"text_{n}")
        for n in range(20)
    ]
    spark.range(200).select(F.col("id").alias("key"), *padding_cols).write.parquet(
        f"{tmp_path}/wide"
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    joined_df = lookup(
        skewed_rows(session, 1000), session.read.parquet(f"{tmp_path}/wide"), ["key"]
    )
    assert "Broadcast" not in executed_plan(joined_df.select("arrival_seq"))
