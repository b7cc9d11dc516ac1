from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meterlake.sources.folders import Folder
from meterlake.sources.scratch import Scratch, materialize, scratch_folder
from meterlake.sources.warehouse import Warehouse
from tests.feeds import list_parquet_files, collect_sorted


@pytest.fixture
def table(spark, tmp_path):
    return Warehouse(spark, tmp_path / "a warehouse").table("layer/things", ["part"])


@pytest.fixture
def things(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "part string, amount int")


def test_rerun_overwrites_table(table, things):
    table.replace(things(("a", 1), ("b", 2)))
    table.replace(things(("007", 3), (None, 4)))
    assert collect_sorted(table.read()) == [(None, 4), ("007", 3)]
    assert len(table.superseded_folders()) == 1


def test_empty_table_preserves_schema(table, things):
    table.replace(things())
    assert table.read().dtypes == [("part", "string"), ("amount", "int")]
    assert table.read().isEmpty()


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_partition_overwrite_preserves_files_in_other_partitions(table, things):
    table.replace(things(("a", 1), ("b", 2), ("c", 3)))
    untouched_files = list_parquet_files(f"{table.path}/part=c")
    table.replace_partitions(things(("a", 10), ("d", 4)), clear=[("b",)])
    assert collect_sorted(table.read()) == [("a", 10), ("c", 3), ("d", 4)]
    assert untouched_files and untouched_files <= list_parquet_files(table.path)
    assert collect_sorted(table.spark.read.parquet(*table.superseded_folders())) == [
        1,
        2,
    ]


def test_direct_parquet_read_has_no_duplicates_after_reruns(spark, table, things):
    for amount in (1, 2):
        table.replace(things(("a", amount), ("b", amount)))
    table.replace_partitions(things(("b", 3)))
    assert collect_sorted(spark.read.parquet(table.path), "part", "amount") == [
        ("a", 2),
        ("b", 3),
    ]


def test_batch_append_is_idempotent(table, things):
    for batch_id, amount in [("first", 1), ("second", 2), ("first", 1)]:
        table.append(things(("a", amount)), batch_id)
    assert collect_sorted(table.read(), "amount") == [1, 2]
    assert collect_sorted(table.read("second"), "amount") == [2]


def test_append_rejects_table_written_without_batch_id(table, things):
    table.replace(things(("a", 1)))
    with pytest.raises(ValueError, match="written whole"):
        table.append(things(("a", 2)), "batch")


def test_overwritten_batch_id_can_be_reused(table, things):
    for batch_id, amount in [("first", 1), ("second", 2), ("first", 1)]:
        table.replace(things(("a", amount)), batch_id)
    assert collect_sorted(table.read(), "amount") == [1]


def test_failed_or_interrupted_write_leaves_table_unchanged(
    table, things, stop_before_publishing
):
    table.replace(things(("a", 1)), "first")
    with pytest.raises(PySparkException):
        table.replace(
            things(("a", 0)).withColumn("amount", F.raise_error("lost executor") + 1)
        )
    stop_before_publishing("layer/things")
    with pytest.raises(InterruptedError):
        table.append(things(("a", 2)), "batch")
    assert collect_sorted(table.read()) == [("a", 1)]

    table.append(things(("a", 2)), "batch")
    assert collect_sorted(table.read()) == [("a", 1), ("a", 2)]


def test_overwrite_preserves_existing_rows_when_publish_fails(
    table, things, stop_before_publishing
):
    table.replace(things(("a", 1)))
    stop_before_publishing("layer/things")
    with pytest.raises(InterruptedError):
        table.replace(things(("a", 2)))
    assert collect_sorted(table.read()) == [("a", 1)]


def test_create_and_move_fail_when_destination_exists(spark, tmp_path):
    first = Folder(spark, tmp_path / "first")
    second = Folder(spark, tmp_path / "second")
    first.create_text("1.json", "first")
    second.create_text("1.json", "second")
    with pytest.raises(FileExistsError):
        first.create_text("1.json", "second")
    with pytest.raises(FileExistsError):
        second.move_to(first.path)
    assert first.read_text("1.json") == "first"


def test_scratch_data_is_deleted_on_context_exit(spark):
    with Scratch(spark) as scratch:
        (file,) = scratch.keep(spark.range(3).coalesce(1)).inputFiles()
        assert Path(file.removeprefix("file:")).exists()
    assert not Path(file.removeprefix("file:")).parents[1].exists()


def test_scratch_data_is_written_to_shared_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(file.removeprefix("file:")).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )
    assert scratch_folder(spark) != scratch_folder(spark)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
