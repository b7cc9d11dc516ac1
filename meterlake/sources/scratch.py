"""Intermediate results on the storage that `spark.checkpoint.dir` names.

Writing a result there cuts its lineage in a way that survives the loss of executors. Unlike
`checkpoint()`, it also lets later steps prune columns, and gives joins the result's real size.
"""

import tempfile
import uuid
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from meterlake.sources.folders import ManagedFolder
from meterlake.sources.splits import read_with_small_splits


class Scratch:
    """Temporary storage, deleted when its `with` block ends or otherwise on application exit."""

    def __init__(self, spark: SparkSession):
        self._folder = ManagedFolder(spark, _shared_folder(spark))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.close()

    def close(self) -> None:
        self._folder.remove()

    def keep(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize `df` as Parquet and read it back."""
        path = f"{self._folder.path}/{uuid.uuid4().hex}"
        df.write.parquet(path, partitionBy=list(partition_by))
        materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
        return materialized_df.select(*df.columns) if partition_by else materialized_df

    def keep_packed(self, df: DataFrame) -> DataFrame:
        """Like `keep`, but with zstd and small read splits, for large numbers of narrow rows."""
        path = f"{self._folder.path}/{uuid.uuid4().hex}"
        df.write.parquet(path, compression="zstd")
        return read_with_small_splits(
            df.sparkSession,
            lambda session: session.read.schema(df.schema).parquet(path),
        )


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize `df` for the lifetime of the application."""
    return Scratch(df.sparkSession).keep(df, partition_by)


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted on application exit, and return its path."""
    return ManagedFolder(spark, _shared_folder(spark)).path


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="meterlake-")
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir
