"""Match orphan IDs to reference IDs that differ only in formatting."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.operators.frames import union_by_name
from meterlake.sources.scratch import materialize


def normalize_id(identifier: Column | str) -> Column:
    """Trim an ID, uppercase ASCII letters, and strip leading zeros and `.0` from integer IDs."""
    uppercased = F.translate(
        F.trim(identifier), string.ascii_lowercase, string.ascii_uppercase
    )
    return F.regexp_replace(uppercased, r"\A(?:0+(?=[0-9]))?+([0-9]++)(?:\.0)?\z", "$1")


def orphan_matches(
    service_points: DataFrame, meters: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Match each orphan ID to every reference ID with the same utility and `normal_id`.

    Three foreign keys are checked: reading to meter, reading to service point, and meter to
    service point. `row_count` is the number of rows that reference the orphan, and
    `candidate_count` is its number of matches.
    """
    id_columns = {"meter": "meter_id", "service_point": "service_point_id"}
    id_exprs = [F.col(name).alias(kind) for kind, name in id_columns.items()]
    reading_fks = intervals.select(
        "utility_id", F.lit("reading").alias("side"), *id_exprs
    )
    meter_fks = meters.select("utility_id", F.lit("meter").alias("side"), id_exprs[1])
    fk_counts = (
        union_by_name([reading_fks, meter_fks])
        .unpivot(["utility_id", "side"], list(id_columns), "kind", "id")
        .groupBy("utility_id", "side", "kind", "id")
        .agg(F.count("*").alias("row_count"))
    )
    dimension_keys = [
        meters.select("utility_id", id_exprs[0]),
        service_points.select("utility_id", id_exprs[1]),
    ]
    reference_ids = materialize(
        union_by_name(dimension_keys)
        .unpivot("utility_id", list(id_columns), "kind", "id")
        .withColumn("normal_id", normalize_id("id"))
        .filter(F.col("normal_id") != "")
    )
    orphans = fk_counts.join(reference_ids, ["utility_id", "kind", "id"], "left_anti")
    join_keys = ["utility_id", "kind", "normal_id"]
    candidate_count = F.count("*").over(
        Window.partitionBy(*join_keys, "side", "orphan_id")
    )
    return (
        orphans.withColumn("normal_id", normalize_id("id"))
        .withColumnRenamed("id", "orphan_id")
        .join(reference_ids.withColumnRenamed("id", "listed_id"), join_keys)
        .select(
            F.concat_ws("_", "side", "kind").alias("link"),
            "utility_id",
            "orphan_id",
            "listed_id",
            "normal_id",
            candidate_count.alias("candidate_count"),
            "row_count",
        )
    )
