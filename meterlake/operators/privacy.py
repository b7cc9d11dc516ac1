"""Mask, tag and audit columns that contain personally identifiable information (PII)."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.measures import sum_or_zero
from meterlake.operators.frames import union_by_name, get_row_weight

INTERNAL = "internal"
EXTERNAL = "external"

# PII classification. Direct identifiers are fully redacted; quasi-identifiers are generalized.
DIRECT = "direct"
QUASI = "quasi"
PII_CLASSES = {
    "street": DIRECT,
    "house_num": DIRECT,
    "house_supp": DIRECT,
    "zip": QUASI,
}

# External users see a placeholder for direct identifiers and only the ZIP code's region prefix.
REDACTED = "***MASKED***"
ZIP_REGION_LENGTH = 3
ZIP_FILLER = "**"


def pii_columns() -> list[str]:
    return list(PII_CLASSES)


def mask(df: DataFrame, access_level: str = EXTERNAL) -> DataFrame:
    """Mask PII columns for the given access level and tag them in the schema metadata.

    Only an exact match on `internal` exposes addresses, so a misspelled level cannot leak PII.
    Nulls are preserved, and PII columns missing from the DataFrame are skipped.
    """
    should_mask = access_level != INTERNAL

    def project_column(name: str) -> Column | str:
        pii_class = PII_CLASSES.get(name.lower())
        if pii_class is None:
            return f"`{name}`"
        column = _mask_column(F.col(name), pii_class) if should_mask else F.col(name)
        return column.alias(
            name, metadata={"pii_class": pii_class, "masked": should_mask}
        )

    return df.select(*map(project_column, df.columns))


def redact_addresses(df: DataFrame) -> DataFrame:
    """Remove the address details that `mask` hides, for rows that are stored and masked later."""
    direct_columns = [
        name for name, pii_class in PII_CLASSES.items() if pii_class == DIRECT
    ]
    redacted = {name: _mask_column(F.col(name), DIRECT) for name in direct_columns}
    return df.withColumns({**redacted, "zip": F.substring("zip", 1, ZIP_REGION_LENGTH)})


def pii_exposure(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count non-null and unmasked values per table and PII column.

    Tables may be pre-aggregated, in which case each row is weighted by `row_count`.
    """

    def audit_table(table_name: str, df: DataFrame) -> DataFrame:
        def weighted_count_if(condition: Column) -> Column:
            return sum_or_zero(F.when(condition, get_row_weight(df)))

        findings = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(pii_class).alias("pii_class"),
                weighted_count_if(F.col(name).isNotNull()).alias("filled_count"),
                weighted_count_if(~_is_masked(F.col(name), pii_class)).alias(
                    "exposed_count"
                ),
            )
            for name, pii_class in PII_CLASSES.items()
            if name in df.columns
        ]
        return df.agg(F.array(*findings).alias("findings")).select(
            F.lit(table_name).alias("table_name"), F.inline("findings")
        )

    return union_by_name(audit_table(name, df) for name, df in tables.items())


def masked_group_sizes(service_points: DataFrame, min_group_size: int) -> DataFrame:
    """Count service points per masked location and flag groups that violate k-anonymity."""
    return (
        mask(service_points.filter(F.col("service_point_id").isNotNull()))
        .groupBy("utility_id", "state", "city", "zip")
        .agg(F.count("*").alias("service_points"))
        .withColumn("at_risk", F.col("service_points") < min_group_size)
    )


def _mask_column(column: Column, pii_class: str) -> Column:
    if pii_class == DIRECT:
        return F.when(column.isNotNull(), REDACTED)
    return F.concat(
        column.cast("string").substr(1, ZIP_REGION_LENGTH), F.lit(ZIP_FILLER)
    )


def _is_masked(column: Column, pii_class: str) -> Column:
    if pii_class == DIRECT:
        return column == REDACTED
    return column.endswith(ZIP_FILLER) & (
        F.length(column) <= ZIP_REGION_LENGTH + len(ZIP_FILLER)
    )
