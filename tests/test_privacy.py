"""Tests for PII masking. All addresses are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterlake.operators import privacy
from meterlake.operators.usage import usage_fact
from meterlake.plans.builds import jobs
from meterlake.plans.layers import INTERNAL_USAGE_FACT_TABLE, USAGE_FACT_TABLE, Layers
from tests.comparison import assert_same_rows
from tests.feeds import reading, collect_sorted, service_point, write_source


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("feeds"),
        utility1_service_points=[
            service_point("SP-1"),
            service_point(None, city="Nowhere"),
        ],
        utility1_intervals=[reading(place="SP-1"), reading(place=None)],
    )


def stored_text(table_dir: Path) -> str:
    return str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in table_dir.rglob("*.parquet")
        ]
    )


@pytest.mark.parametrize("level", ["external", "INTERNAL", "internal ", ""])
def test_masks_all_access_levels_except_internal(spark, level):
    rows = [("1 Sample Street", "01234"), (None, "12"), ("", None)]
    masked_df = privacy.mask(
        spark.createDataFrame(rows, "street string, zip string"), level
    )
    assert masked_df.collect() == [
        ("***MASKED***", "012**"),
        (None, "12**"),
        ("***MASKED***", None),
    ]


def test_masking_matches_pii_columns_case_insensitively(spark):
    df = spark.createDataFrame(
        [("1 Sample Street", "01234")], "Street string, ZIP string"
    )
    assert privacy.mask(df).collect() == [("***MASKED***", "012**")]


def test_fact_tables_are_stored_separately_and_differ_only_by_masking(
    spark, source, tmp_path
):
    external_df = jobs.build_usage_fact(spark, source, tmp_path)
    internal_df = jobs.build_usage_fact_internal(spark, source, tmp_path)

    assert_same_rows(privacy.mask(internal_df), external_df)
    assert "Sample Street" in stored_text(tmp_path / INTERNAL_USAGE_FACT_TABLE)
    assert "Sample Street" not in stored_text(tmp_path / USAGE_FACT_TABLE)
    tags = {field.name: field.metadata.get("pii_class") for field in internal_df.schema}
    assert {name: tag for name, tag in tags.items() if tag} == privacy.PII_CLASSES


def test_null_service_point_id_does_not_join_to_an_address(spark, source):
    fact_df = Layers.from_feeds(spark, source).usage_fact("internal")
    assert collect_sorted(fact_df, "service_point_id", "city") == [
        (None, None),
        ("SP-1", "Testville"),
    ]


def test_null_utility_id_is_replaced_with_placeholder(spark, source):
    tables = Layers.from_feeds(spark, source).standardized()
    tables["intervals"] = tables["intervals"].withColumn(
        "utility_id", F.lit(None).cast("string")
    )
    assert (
        collect_sorted(usage_fact(**tables), "utility_id", "city")
        == [("UNKNOWN_UTILITY", None)] * 2
    )
