"""Run a streaming query until all available data has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from meterlake.sources.feeds import FEEDS
from meterlake.sources.folders import Folder
from meterlake.sources.warehouse import Table, Warehouse


def reset_stream_if_redelivered(
    source: str, entity: str, target: Table, *others: Table
) -> None:
    """Archive a stream's tables if a drop it may have consumed has since been overwritten.

    A file stream only detects new files, so it cannot retract the rows of a replaced drop.
    """
    warehouse = Warehouse(target.spark, source)
    tables = [
        warehouse.table(feed.landing_table) for feed in FEEDS if feed.entity == entity
    ]
    commit_markers = {marker for table in tables for marker in table.batch_writes()}
    seen_folder = Folder(target.spark, f"{target.path}/_seen")
    if not commit_markers.issuperset(seen_folder.find("*.json")):
        for table in (*others, target):
            table.set_aside()
    for marker in commit_markers.difference(seen_folder.find("*.json")):
        seen_folder.create_text(marker, "")


def process_available_batches(
    stream: DataFrame,
    target: Table,
    apply_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> None:
    """Call `apply_batch` on each available micro-batch, then stop the query.

    The checkpoint is stored under `target`, the table that each batch writes last, so the two can
    only be reset together. On restart, Spark replays an unfinished batch under the same name, so
    tables that already committed it skip the write. If no data has ever arrived, one empty batch
    is applied to create the tables.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        apply_batch(batch_df, f"stream_{query_id}_{batch_id:08d}")

    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{target.path}/_checkpoint")
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not target.exists():
        apply_batch(target.spark.createDataFrame([], stream.schema), "no rows")
