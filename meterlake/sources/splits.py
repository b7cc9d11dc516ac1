"""Read highly compressed files in input splits small enough to fit in task memory.

A reading takes 5 to 10 bytes in Parquet and about 200 in memory. A split of Spark's default
128 MB therefore expands to gigabytes in any task that sorts or aggregates it.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

SPLIT_BYTES = 8 * 2**20

_MAX_FILES_PER_SPLIT = 8


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on the input files, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def read_with_small_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Run a batch or streaming `read` with input splits of at most `SPLIT_BYTES`.

    Spark takes the split size from the session that opened the files. They are read in a copy of
    `spark` and returned through a global temp view, leaving the caller's configuration unchanged.
    """
    df = read(spark)
    split_limit = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    if split_limit <= SPLIT_BYTES or (
        not df.isStreaming and estimated_bytes(df) <= SPLIT_BYTES
    ):
        return df
    view = f"meterlake_{uuid.uuid4().hex}"
    read(_small_split_session(spark)).createGlobalTempView(view)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        ).select("*")
    finally:
        spark.catalog.dropGlobalTempView(view)


def _small_split_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    session.conf.set("spark.sql.files.maxPartitionBytes", SPLIT_BYTES)
    session.conf.set(
        "spark.sql.files.openCostInBytes", SPLIT_BYTES // _MAX_FILES_PER_SPLIT
    )
    return session
