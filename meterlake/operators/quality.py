"""Data quality metrics. Each is an aggregation that returns a small, queryable table."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from meterlake.functions import cells
from meterlake.functions.measures import percent, sum_or_zero, sum_usage
from meterlake.functions.times import MICROS_PER_SECOND, utc_date, whole_days_between
from meterlake.model import ALL, INTERVALS, SERVICE_POINT_KEY, UNKNOWN_SERVICE_POINT
from meterlake.operators.frames import union_by_name, get_row_weight
from meterlake.sources.raw_feeds import RawFeeds

# Absolute and relative tolerances for rounding error when reconciling usage totals.
_BALANCE_TOLERANCE = 1e-3
_BALANCE_RELATIVE_TOLERANCE = 1e-9

_READING_COUNT_KEY = (*SERVICE_POINT_KEY, "meter_id", "usage_date")
_METRIC_KEY = ("section", "subject", "metric")


def combine_utility_metrics(
    metric_dfs: Sequence[DataFrame],
    utility_ids: Sequence[str],
    agg_exprs: Sequence[Column],
    with_total: bool = True,
) -> DataFrame:
    """Combine small DataFrames of partial metrics into one row per `utility_id`.

    Each given utility, and the total if requested, gets a row even when it has no data.
    """
    df = union_by_name(
        [_utilities(metric_dfs[0].sparkSession, utility_ids), *metric_dfs]
    )
    if with_total:
        df = df.withColumn("utility_id", F.explode(F.array("utility_id", F.lit(ALL))))
    return df.groupBy("utility_id").agg(*agg_exprs)


def row_counts(df: DataFrame, output_col: str = "row_count") -> DataFrame:
    return df.groupBy("utility_id").agg(F.sum(get_row_weight(df)).alias(output_col))


def layer_counts(
    layers: Mapping[str, DataFrame], utility_ids: Sequence[str]
) -> DataFrame:
    """Count the rows in each layer, per utility and in total."""
    counts = [row_counts(df, layer) for layer, df in layers.items()]
    return (
        combine_utility_metrics(
            counts, utility_ids, [sum_or_zero(layer).alias(layer) for layer in layers]
        )
        .unpivot("utility_id", list(layers), "layer", "row_count")
        .select("layer", "utility_id", "row_count")
    )


def column_volumes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count, non-null count and total character count for each string column."""
    return _aggregate_per_column(
        df,
        {
            name: [
                F.count("*").alias("row_count"),
                F.count(name).alias("filled_count"),
                sum_or_zero(F.length(name)).alias("char_count"),
            ]
            for name in columns
        },
    )


def completeness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count and non-null percentage per column, skipping missing columns.

    Also accepts the output of `aggregate_reading_counts`, which has precomputed non-null counts
    for start timestamps and values.
    """
    count_columns = {"interval_start_ts": "start_count", "value": "value_count"}
    non_null_counts = {
        name: count_col
        for name, count_col in count_columns.items()
        if count_col in df.columns
    }
    for name in set(columns) & set(df.columns):
        non_null_counts[name] = F.when(F.col(name).isNotNull(), get_row_weight(df))
    total_rows = sum_or_zero(get_row_weight(df))
    return _aggregate_per_column(
        df,
        {
            name: [
                (total_rows - sum_or_zero(non_null_counts[name])).alias("null_count"),
                percent(sum_or_zero(non_null_counts[name]), total_rows).alias(
                    "filled_pct"
                ),
                (sum_or_zero(non_null_counts[name]) < total_rows).alias("incomplete"),
            ]
            for name in columns
            if name in non_null_counts
        },
    )


def duplicate_rate(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the count and percentage of duplicate rows by key, including keys with nulls."""
    raw_rows = sum_or_zero("count")
    distinct_keys = F.count("*")
    return (
        df.groupBy(*key_cols)
        .count()
        .agg(
            raw_rows.alias("raw_rows"),
            distinct_keys.alias("distinct_keys"),
            (raw_rows - distinct_keys).alias("duplicate_rows"),
            percent(raw_rows - distinct_keys, raw_rows).alias("duplicate_pct"),
        )
    )


def parse_failures(raw: RawFeeds) -> DataFrame:
    """Count occurrences of each raw timestamp, duration or value that failed to parse."""
    failures = []
    for feed, df in raw.items(INTERVALS):
        parsers = {
            feed.mapping["interval_start_ts"]: feed.read_start,
            feed.mapping["duration_seconds"]: cells.number,
            feed.mapping["value"]: cells.number,
        }
        unparseable = [
            F.when(parse(F.col(name)).isNull(), F.col(name)).alias(name)
            for name, parse in parsers.items()
        ]
        failures.append(
            df.select(
                F.lit(feed.utility_id).alias("utility_id"), "arrival_seq", *unparseable
            )
            .unpivot(
                ["utility_id", "arrival_seq"], list(parsers), "column_name", "raw_text"
            )
            .filter(F.col("raw_text").isNotNull())
        )
    return (
        union_by_name(failures)
        .groupBy("utility_id", "column_name", "raw_text")
        .agg(
            F.count("*").alias("row_count"),
            F.min("arrival_seq").alias("first_arrival_seq"),
        )
    )


def aggregate_reading_counts(
    readings: DataFrame, cutoff: datetime, by_value: bool = False
) -> DataFrame:
    """Pre-aggregate readings by meter, service point and day for use in reports.

    With `by_value`, the same pass also aggregates by `value`, in rows flagged `of_value`.
    """
    start_ts = F.col("interval_start_ts")
    value = F.col("value")
    agg_exprs = [
        F.count("*").alias("row_count"),
        F.count(value).alias("value_count"),
        F.count_if(value < 0).alias("negative_count"),
        F.sum(value).alias("usage"),
        F.max(value).alias("peak"),
        F.count(start_ts).alias("start_count"),
        F.count_if(start_ts < cutoff).alias("early_starts"),
        F.min(start_ts).alias("first_start"),
        F.max(start_ts).alias("last_start"),
    ]
    dated_readings = readings.withColumn("usage_date", utc_date(start_ts))
    if not by_value:
        return dated_readings.groupBy(*_READING_COUNT_KEY).agg(*agg_exprs)
    grouped = dated_readings.groupingSets(
        [_READING_COUNT_KEY, ["value"]], *_READING_COUNT_KEY, "value"
    )
    return grouped.agg((F.grouping("value") == 0).alias("of_value"), *agg_exprs)


def daily_summary_from_counts(reading_counts: DataFrame) -> DataFrame:
    """Derive daily summary totals and peaks from linked `aggregate_reading_counts` output."""
    return (
        reading_counts.dropna(subset="usage_date")
        .fillna({"service_point_id": UNKNOWN_SERVICE_POINT})
        .groupBy(*SERVICE_POINT_KEY, "usage_date")
        .agg(
            sum_usage("usage").alias("total_usage"),
            F.max("peak").alias("peak_usage_value"),
        )
    )


def time_range(reading_counts: DataFrame) -> DataFrame:
    """Return the start time range and null and early counts from `aggregate_reading_counts`."""
    first_start = F.min("first_start")
    last_start = F.max("last_start")
    return reading_counts.agg(
        first_start.alias("first_start"),
        last_start.alias("last_start"),
        whole_days_between(first_start, last_start).alias("span_days"),
        (sum_or_zero("row_count") - sum_or_zero("start_count")).alias("null_starts"),
        sum_or_zero("early_starts").alias("early_starts"),
    )


def summary_sanity(daily_summary: DataFrame) -> DataFrame:
    """Compute sanity-check statistics for a daily summary. An empty one suggests a broken join."""
    return daily_summary.agg(
        F.count("*").alias("summary_rows"),
        F.count_distinct("service_point_id").alias("service_points"),
        F.avg("total_usage").alias("mean_daily_usage"),
        F.max("peak_usage_value").alias("highest_peak"),
        (F.count("*") == 0).alias("is_empty"),
    )


def issue_if_above_threshold(
    issue: str, metric_df: DataFrame, threshold: float
) -> DataFrame:
    """Return an issue row only if the scalar in `metric_df` is strictly above the threshold."""
    observed = F.col("observed").cast("double")
    return (
        metric_df.toDF("observed")
        .filter(observed > threshold)
        .select(
            F.lit(issue).alias("issue"),
            observed,
            F.lit(float(threshold)).alias("threshold"),
        )
    )


def as_metrics(
    section: str, report: DataFrame, key_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot a report to (section, subject, metric, metric_value) so reports can be unioned."""

    def to_numeric(name: str) -> Column:
        if isinstance(report.schema[name].dataType, TimestampType):
            return (F.unix_micros(name) / MICROS_PER_SECOND).alias(name)
        return F.col(name).cast("double").alias(name)

    subject = F.concat_ws(".", *key_cols) if key_cols else F.lit(ALL)
    metric_cols = [name for name in report.columns if name not in key_cols]
    return report.select(
        F.lit(section).alias("section"),
        subject.alias("subject"),
        *map(to_numeric, metric_cols),
    ).unpivot(["section", "subject"], metric_cols, "metric", "metric_value")


def metric_changes(
    old_metrics: DataFrame, new_metrics: DataFrame, tolerance: float
) -> DataFrame:
    """Return `as_metrics` rows that were added, removed, or changed by more than `tolerance`."""
    old_df, new_df = (
        df.select(*_METRIC_KEY, F.struct("metric_value").alias(version))
        for version, df in {"old": old_metrics, "new": new_metrics}.items()
    )
    old_value = F.col("old.metric_value")
    new_value = F.col("new.metric_value")
    change_kind = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(
            old_value.eqNullSafe(new_value)
            | (F.abs(new_value - old_value) <= tolerance),
            None,
        )
        .otherwise("changed")
    )
    diff_cols = {
        "change_kind": change_kind,
        "old_value": old_value,
        "new_value": new_value,
        "delta": new_value - old_value,
    }
    diff_df = old_df.join(new_df, list(_METRIC_KEY), "full").withColumns(diff_cols)
    return diff_df.dropna(subset="change_kind").drop("old", "new")


def layer_metrics(
    service_points: DataFrame,
    meters: DataFrame,
    fact: DataFrame,
    daily_summary: DataFrame,
    utility_ids: Sequence[str],
) -> DataFrame:
    """Compute layer row counts, unmatched fact row counts and summary totals per utility."""
    link_columns = {
        "unlinked": "service_point_id",
        "untyped": "meter_type",
        "unlocated": "zip",
    }
    null_counts = {
        f"{label}_rows": F.count_if(F.col(name).isNull())
        for label, name in link_columns.items()
    }
    fact_metrics = fact.groupBy("utility_id").agg(
        F.count("*").alias("fact_rows"),
        *(count.alias(name) for name, count in null_counts.items()),
    )
    summary_metrics = daily_summary.groupBy("utility_id").agg(
        F.count("*").alias("summary_rows"),
        F.sum("interval_count").alias("interval_count"),
        F.sum("total_usage").alias("total_usage"),
        F.sum("peak_usage_value").alias("peak_sum"),
    )
    dimension_counts = [
        row_counts(service_points, "service_points"),
        row_counts(meters, "meters"),
    ]
    count_cols = (
        "service_points",
        "meters",
        "fact_rows",
        "summary_rows",
        *null_counts,
        "interval_count",
    )
    agg_exprs = [
        *(sum_or_zero(name).alias(name) for name in count_cols),
        *(sum_usage(name).alias(name) for name in ("total_usage", "peak_sum")),
    ]
    return combine_utility_metrics(
        [*dimension_counts, fact_metrics, summary_metrics],
        utility_ids,
        agg_exprs,
        with_total=False,
    )


def reconciliation(
    raw_readings: DataFrame,
    intervals: DataFrame,
    fact: DataFrame,
    daily_summary: DataFrame,
    utility_ids: Sequence[str],
) -> DataFrame:
    """Reconcile row counts and usage totals across layers for each utility.

    Each layer is aggregated independently, so a join that drops or duplicates rows, or a stale
    summary, produces a row where `balanced` is false.
    """
    has_timestamp = F.col("interval_start_ts").isNotNull()
    value = F.col("value")
    fact_metrics = fact.groupBy("utility_id").agg(
        F.count("*").alias("fact_rows"),
        F.count_if(~has_timestamp).alias("untimed_rows"),
        F.count_if(has_timestamp & value.isNull()).alias("valueless_rows"),
        F.sum(value).alias("fact_usage"),
        F.sum(F.when(~has_timestamp, value)).alias("untimed_usage"),
    )
    summary_metrics = daily_summary.groupBy("utility_id").agg(
        F.sum("interval_count").alias("summarized_rows"),
        F.sum("total_usage").alias("summary_usage"),
    )
    count_cols = ("fact_rows", "untimed_rows", "valueless_rows", "summarized_rows")
    usage_cols = ("fact_usage", "untimed_usage", "summary_usage")
    totals = combine_utility_metrics(
        [
            row_counts(raw_readings, "raw_rows"),
            row_counts(intervals, "kept"),
            fact_metrics,
            summary_metrics,
        ],
        utility_ids,
        [
            sum_or_zero("raw_rows").alias("raw_rows"),
            (sum_or_zero("raw_rows") - sum_or_zero("kept")).alias("duplicate_rows"),
            *(sum_or_zero(name).alias(name) for name in count_cols),
            *(sum_usage(name).alias(name) for name in usage_cols),
        ],
        with_total=False,
    )
    tolerance = _BALANCE_TOLERANCE + _BALANCE_RELATIVE_TOLERANCE * F.abs("fact_usage")
    return totals.withColumn(
        "balanced",
        F.expr("raw_rows = duplicate_rows + fact_rows")
        & F.expr("fact_rows = untimed_rows + valueless_rows + summarized_rows")
        & (F.expr("abs(fact_usage - untimed_usage - summary_usage)") <= tolerance),
    )


def _aggregate_per_column(
    df: DataFrame, aggs_by_column: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Compute one row of aggregates per column in a single pass over the table."""
    column_stats = [
        F.struct(F.lit(name).alias("column_name"), *aggs)
        for name, aggs in aggs_by_column.items()
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def _utilities(spark: SparkSession, utility_ids: Sequence[str]) -> DataFrame:
    return spark.tvf.explode(F.lit(list(utility_ids))).toDF("utility_id")
