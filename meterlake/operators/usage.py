"""Build the usage fact table by enriching readings with meter and location attributes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.model import (
    LIFECYCLE_COLUMNS,
    METER_KEY,
    SERVICE_POINT_KEY,
    UNKNOWN_UTILITY,
)
from meterlake.operators.joins import Join, lookup
from meterlake.operators.privacy import EXTERNAL, mask

ADDRESS_COLUMNS = ("city", "zip", "state", "street", "house_num", "house_supp")

# For each dimension, a mapping from fact column name to dimension column name.
METER_ATTRIBUTES = {
    "serial_number": "serial_number",
    "meter_type": "meter_type",
    "meter_category": "meter_category",
    "service_point_id_meter": "service_point_id",
    **{name: name for name in LIFECYCLE_COLUMNS},
}
LOCATION_ATTRIBUTES = {
    **{name: name for name in ADDRESS_COLUMNS},
    "service_point_number": "service_point_number",
    **{f"{name}_sp": name for name in LIFECYCLE_COLUMNS},
}

USAGE_FACT_COLUMNS = (
    "utility_id",
    "service_point_id",
    "meter_id",
    "interval_start_ts",
    "interval_end_ts",
    "duration_seconds",
    "value",
    "channel",
    "quality",
    *ADDRESS_COLUMNS,
    "last_update_time",
    "exported_at",
    *METER_ATTRIBUTES,
    *(name for name in LOCATION_ATTRIBUTES if name not in ADDRESS_COLUMNS),
)


def usage_fact(
    service_points: DataFrame,
    meters: DataFrame,
    intervals: DataFrame,
    access_level: str = EXTERNAL,
    attributes: Sequence[str] = USAGE_FACT_COLUMNS,
    to_link: Sequence[str] = (),
    join: Join = lookup,
) -> DataFrame:
    """Return exactly one row per reading, masking addresses unless `access_level` is `internal`.

    Locations are joined on the reading's service point, not the meter's. Null join keys never
    match, so an unlinked reading cannot get another customer's address. A dimension that supplies
    none of the requested `attributes` is not joined. Extra input columns, such as the arrival
    order used as a tiebreaker in summaries, are appended after the fact columns.

    `to_link` lists the utilities whose readings still need a service point from their meter.
    It is filled in from the meter attribute join, which avoids an extra join.
    """
    fact = intervals
    attributes = [*attributes, "service_point_id_meter"] if to_link else attributes
    fallback_id = F.when(
        F.col("utility_id").isin(*to_link), F.col("service_point_id_meter")
    )
    for dimension, key, column_map in (
        (meters, METER_KEY, METER_ATTRIBUTES),
        (mask(service_points, access_level), SERVICE_POINT_KEY, LOCATION_ATTRIBUTES),
    ):
        available = {
            name: src for name, src in column_map.items() if src in dimension.columns
        }
        if selected := {
            name: src for name, src in available.items() if name in attributes
        }:
            fact = join(fact, _select_attributes(dimension, key, selected), key)
        if to_link and key == METER_KEY:
            fact = fact.withColumn(
                "service_point_id", F.coalesce("service_point_id", fallback_id)
            )
    fact_columns = [name for name in USAGE_FACT_COLUMNS if name in fact.columns]
    extra_columns = [name for name in fact.columns if name not in USAGE_FACT_COLUMNS]
    return fact.fillna({"utility_id": UNKNOWN_UTILITY}).select(
        *fact_columns, *extra_columns
    )


def masked_location_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return old and new values for service points whose city, state or masked ZIP code changed.

    A service point missing from one side has nulls in that side's columns.
    """
    columns = ("city", "state", "zip")
    sides = {"old": old, "new": new}
    before, after = (
        mask(df).select(*SERVICE_POINT_KEY, F.struct(*columns).alias(side))
        for side, df in sides.items()
    )
    old_values, new_values = (
        F.array(*(F.col(side)[name] for name in columns)) for side in sides
    )
    return (
        before.join(after, list(SERVICE_POINT_KEY), "full")
        .filter(old_values != new_values)
        .select(
            *SERVICE_POINT_KEY,
            *(
                F.col(side)[name].alias(f"{side}_{name}")
                for name in columns
                for side in sides
            ),
        )
    )


def _select_attributes(
    dimension: DataFrame, key: Sequence[str], attributes: Mapping[str, str]
) -> DataFrame:
    return dimension.selectExpr(
        *key, *(f"{src} AS {name}" for name, src in attributes.items())
    )
