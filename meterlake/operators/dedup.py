"""Deduplication rules for readings, and reports on the rows each rule drops."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.measures import percent, sum_or_zero, sum_usage
from meterlake.model import CORRECTED_DROP, READING_KEY
from meterlake.operators.frames import first_per_key, get_grouping_key
from meterlake.operators.lots import transform_by_group


def keep_first(readings: DataFrame) -> DataFrame:
    """Keep the earliest arrival of each reading, treating duplicates as resends."""
    return first_per_key(readings, READING_KEY, ["arrival_seq"])


def first_values(readings: DataFrame) -> DataFrame:
    """Return the key, `value` and `arrival_seq` of the rows `keep_first` keeps, without a sort."""
    return readings.groupBy(*get_grouping_key(readings, READING_KEY)).agg(
        F.min_by("value", "arrival_seq").alias("value"),
        F.min("arrival_seq").alias("arrival_seq"),
    )


def keep_last(readings: DataFrame) -> DataFrame:
    """Keep the latest arrival of each reading, treating duplicates as updates."""
    return first_per_key(readings, READING_KEY, [F.desc("arrival_seq")])


def keep_corrected(readings: DataFrame) -> DataFrame:
    """Keep the latest correction of each reading, or its earliest arrival if it has none.

    Adds `is_corrected` and `first_value` (the value first received) to show what was changed.
    """
    non_key_columns = [name for name in readings.columns if name not in READING_KEY]
    return (
        readings.groupBy(*READING_KEY)
        .agg(
            F.max_by(F.struct(*non_key_columns), _correction_priority()).alias(
                "winner"
            ),
            F.min_by("value", "arrival_seq").alias("first_value"),
        )
        .select(*READING_KEY, "winner.*", "first_value")
        .withColumn("is_corrected", _is_correction())
    )


def repeated_readings(readings: DataFrame) -> DataFrame:
    """Return one row per duplicated reading, flagging those with conflicting values.

    Meters of normal size need one shuffle. For larger meters, rows are pre-aggregated by value, so
    a hot key with many resends or many distinct values is never collected in a single task.
    """
    return transform_by_group(readings, _summarize_duplicates)


def rule_impact(readings: DataFrame) -> DataFrame:
    """Compute the row count and usage each deduplication rule retains per utility, in one pass.

    In addition to the rules above, this evaluates `ignore_channel`, which omits the channel from
    the key to show how much data an overly coarse key would drop.
    """
    per_interval = transform_by_group(readings, _compare_dedup_rules_per_interval)
    counts_by_rule = {
        "keep_all": sum_or_zero("raw_rows"),
        "keep_first": sum_or_zero("channels"),
        "keep_last": sum_or_zero("channels"),
        "keep_corrected": sum_or_zero("channels"),
        "ignore_channel": F.count("*"),
    }
    rule_metrics = [
        F.struct(
            F.lit(rule).alias("dedup_rule"),
            count.alias("kept_rows"),
            percent(sum_or_zero("raw_rows") - count, sum_or_zero("raw_rows")).alias(
                "dropped_pct"
            ),
            sum_usage(rule).alias("total_usage"),
        )
        for rule, count in counts_by_rule.items()
    ]
    return (
        per_interval.groupBy("utility_id")
        .agg(F.array(*rule_metrics).alias("outcomes"))
        .select("utility_id", F.inline("outcomes"))
    )


def _summarize_duplicates(readings: DataFrame) -> DataFrame:
    key = get_grouping_key(readings, READING_KEY)
    per_value = readings.groupBy(*key, "value").agg(
        F.count("*").alias("copies"),
        F.min("arrival_seq").alias("first_seq"),
        F.max("arrival_seq").alias("last_seq"),
    )
    return (
        per_value.groupBy(*key)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("distinct_values"),
            (F.count("*") > 1).alias("is_conflict"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.min_by("value", "first_seq").alias("first_value"),
            F.max_by("value", "last_seq").alias("last_value"),
        )
        .filter(F.col("copies") > 1)
    )


def _compare_dedup_rules_per_interval(readings: DataFrame) -> DataFrame:
    """Compute row count, channel count and each rule's usage per meter and interval start."""
    correction_seq = F.when(_is_correction(), F.col("arrival_seq"))
    first_value = F.min_by("value", "arrival_seq")
    per_reading = readings.groupBy(*get_grouping_key(readings, READING_KEY)).agg(
        F.count("*").alias("raw_rows"),
        F.min("arrival_seq").alias("first_seq"),
        F.sum("value").alias("keep_all"),
        first_value.alias("keep_first"),
        F.max_by("value", "arrival_seq").alias("keep_last"),
        F.when(F.count(correction_seq) > 0, F.max_by("value", correction_seq))
        .otherwise(first_value)
        .alias("keep_corrected"),
    )
    sum_columns = ("raw_rows", "keep_all", "keep_first", "keep_last", "keep_corrected")
    interval_key = [name for name in READING_KEY if name != "channel"]
    return per_reading.groupBy(*get_grouping_key(readings, interval_key)).agg(
        F.count("*").alias("channels"),
        F.min_by("keep_first", "first_seq").alias("ignore_channel"),
        *(F.sum(name).alias(name) for name in sum_columns),
    )


def _is_correction() -> Column:
    return F.col("drop_kind") == CORRECTED_DROP


def _correction_priority() -> Column:
    """Return a sort key that ranks the latest correction highest, or else the earliest arrival."""
    arrival_seq = F.col("arrival_seq")
    return F.struct(
        _is_correction(),
        F.when(_is_correction(), arrival_seq).otherwise(F.bitwise_not(arrival_seq)),
    )
