"""Jobs that publish location data by access level and audit the remaining PII exposure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.model import SERVICE_POINT_KEY
from meterlake.operators import privacy, rollups
from meterlake.operators.frames import union_by_name
from meterlake.operators.privacy import EXTERNAL, INTERNAL
from meterlake.operators.usage import usage_fact
from meterlake.plans.layers import Layers
from meterlake.sources.scratch import materialize
from meterlake.sources.warehouse import Warehouse

REGIONAL_USAGE_TABLE = "experience/usage_by_zip3"

_PUBLISHED_COLUMNS = (
    "utility_id",
    "service_point_id",
    "house_num",
    "street",
    "house_supp",
    "city",
    "zip",
    "state",
)


def mask_service_points(
    spark: SparkSession,
    source: str,
    access_levels: tuple[str, ...] = (INTERNAL, EXTERNAL, "INTERNAL"),
) -> DataFrame:
    """Return the service points with the masking of each access level applied.

    The defaults include a misspelled level, to show that unknown levels are masked as external.
    """
    service_points = (
        Layers.open(spark, source).service_points().select(*_PUBLISHED_COLUMNS)
    )
    return union_by_name(
        privacy.mask(service_points, level).select(
            F.lit(level).alias("access_level"), "*"
        )
        for level in access_levels
    )


def pii_column_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the unmasked values per published table and PII column."""
    layers = Layers.open(spark, source)
    per_meter = layers.values(linked=False).groupBy(*SERVICE_POINT_KEY, "meter_id")
    counts = materialize(layers.link(per_meter.agg(F.count("*").alias("row_count"))))
    service_points = layers.service_points()
    meters = layers.meters()
    facts = {
        f"usage_{level}": usage_fact(
            service_points, meters, counts, level, privacy.pii_columns()
        )
        for level in (INTERNAL, EXTERNAL)
    }
    return privacy.pii_exposure({"service_points": service_points, **facts})


def masked_group_sizes(
    spark: SparkSession, source: str, smallest_safe_size: int = 5
) -> DataFrame:
    """Find masked locations with too few service points to satisfy k-anonymity."""
    service_points = Layers.open(spark, source).service_points()
    return privacy.masked_group_sizes(service_points, smallest_safe_size)


def usage_by_zip3(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write daily usage by three-digit ZIP region, for users without location-level access."""
    layers = Layers.open(spark, source)
    regional_usage = rollups.usage_by_region(layers.service_points(), layers.values())
    return Warehouse(spark, output).store(REGIONAL_USAGE_TABLE, regional_usage)
