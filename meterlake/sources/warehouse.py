"""Tables stored as plain Parquet folders, which any tool can read by path.

Overwriting Parquet in place deletes the old data before the new data is committed. Instead, writes
are staged in a sibling `_drafts` folder and then renamed into place: the whole table, selected
partitions, or one `batch=<name>` folder. The replaced data is archived in `_superseded`.
"""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterlake.session import run_concurrently
from meterlake.sources.folders import Folder, ManagedFolder, file_stream
from meterlake.sources.scratch import scratch_folder
from meterlake.sources.splits import read_with_small_splits

# Stored alongside the data files of each write. Records the schema, which an empty table would
# otherwise lose, and the writer's lineage metadata (`note`).
_COMMIT_MARKER = "_write-{}.json"


class Table:
    """A Parquet table. Concurrent writers are not supported."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.partition_by = tuple(partition_by)
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        return self._last_receipt() is not None

    def batches(self) -> list[str]:
        return [name.removeprefix("batch=") for name in self._folder.find("batch=*")]

    def holds(self, batch: str) -> bool:
        return self._folder.holds(batch_folder(batch))

    def batch_writes(self) -> dict[str, str]:
        """Map commit marker names to batch names. Overwriting a batch gives it a new marker."""
        parts = (
            path.split("/")
            for path in self._folder.find(f"batch=*/{_COMMIT_MARKER.format('*')}")
        )
        return {marker: folder.removeprefix("batch=") for folder, marker in parts}

    def note(self, batch: str | None = None) -> Any:
        """Return the writer's metadata for the table or one batch, or None if there is none."""
        marker = self._folder.find_last(
            batch_folder(batch) + _COMMIT_MARKER.format("*")
        )
        return marker and json.loads(self._folder.read_text(marker))["note"]

    def superseded_folders(self) -> list[str]:
        """List the archived tables, partitions and batches, for cleanup by a retention policy."""
        archive = Folder(self.spark, self._beside("_superseded"))
        return [f"{archive.path}/{name}" for name in archive.find("*")]

    def partition_folder(self, *values: object) -> str:
        return "/".join(map("{}={}".format, self.partition_by, values))

    def stored_folders(self, folders: Iterable[str]) -> list[str]:
        return list(filter(self._folder.holds, folders))

    def read(self, batch: str | None = None) -> DataFrame:
        """Read the whole table or a single batch."""
        return self.read_folders([batch_folder(batch)])

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read the given partition or batch folders, without listing other folders' data files."""
        if (marker := self._last_receipt()) is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        schema = StructType.fromJson(
            json.loads(self._folder.read_text(marker))["schema"]
        )
        paths = [f"{self.path}/{name}" for name in folders]

        def read(session: SparkSession) -> DataFrame:
            return (
                session.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )

        return read_with_small_splits(self.spark, read).select(*schema.names)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream an unpartitioned table's batches as they are appended."""
        schema = self.read_folders([]).schema
        batch_glob = f"{self.path}/batch=*"

        def read(session: SparkSession) -> DataFrame:
            return (
                file_stream(session, files_per_batch).schema(schema).parquet(batch_glob)
            )

        return read_with_small_splits(self.spark, read)

    def replace(
        self, df: DataFrame, batch: str | None = None, note: Any = None
    ) -> None:
        """Overwrite the whole table with `df`. No-op if `batch` is given and already exists."""
        if batch is None or not self.holds(batch):
            self._swap_in(self._draft(df, note, batch_folder(batch)), "")

    def append(self, df: DataFrame, batch: str, note: Any = None) -> None:
        """Append a batch idempotently, skipping it if it already exists."""
        if not self.holds(batch):
            self.replace_batch(df, batch, note)

    def replace_batch(self, df: DataFrame, batch: str, note: Any = None) -> None:
        if self._folder.find_last(_COMMIT_MARKER.format("*")):
            raise ValueError(f"{self.path} was written whole, and cannot take batches")
        self._swap_in(self._draft(df, note), batch_folder(batch))

    def replace_partitions(self, df: DataFrame, clear: Sequence[tuple] = ()) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        Partitions whose values are listed in `clear` are removed if `df` has no rows for them.
        """
        if not self.exists():
            return self.replace(df)
        staging = self._draft(df, None)
        written = staging.find(self.partition_folder(*"*" * len(self.partition_by)))
        for partition in written:
            self._swap_in(staging, partition, part=partition)
        for partition in {
            self.partition_folder(*values) for values in clear
        }.difference(written):
            self.set_aside(partition)
        staging.remove()

    def set_aside(self, folder: str = "") -> str | None:
        """Archive the table or one of its folders. Return the new path, or None if it is absent."""
        if not self._folder.holds(folder):
            return None
        archive_path = f"{self._beside('_superseded')}/{uuid.uuid4().hex}"
        self._folder.move_to(archive_path, folder)
        return archive_path

    def _swap_in(self, staging: Folder, folder: str, part: str = "") -> None:
        archive_path = self.set_aside(folder)
        try:
            staging.move_to(f"{self.path}/{folder}", part)
        except BaseException:
            if archive_path:
                Folder(self.spark, archive_path).move_to(f"{self.path}/{folder}")
            raise

    def _draft(self, df: DataFrame, note: Any, prefix: str = "") -> ManagedFolder:
        staging = ManagedFolder(self.spark, self._beside("_drafts"))
        df.write.parquet(
            f"{staging.path}/{prefix}", "append", list(self.partition_by), "zstd"
        )
        metadata = {"schema": df.schema.jsonValue(), "note": note}
        staging.create_text(
            prefix + _COMMIT_MARKER.format(uuid.uuid4().hex), json.dumps(metadata)
        )
        return staging

    def _last_receipt(self) -> str | None:
        pattern = _COMMIT_MARKER.format("*")
        return self._folder.find_last(pattern) or self._folder.find_last(
            f"batch=*/{pattern}"
        )

    def _beside(self, sibling_folder: str) -> str:
        parent, _, name = self.path.rpartition("/")
        return f"{parent}/{sibling_folder}/{name}"


def batch_folder(batch: str | None) -> str:
    return "" if batch is None else f"batch={batch}/"


class Warehouse:
    """The root folder for a job's tables. Defaults to a scratch folder if no location is given."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.is_scratch = not location
        self.location = str(location).rstrip("/") if location else scratch_folder(spark)

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        return Table(self.spark, f"{self.location}/{name}", partition_by)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def store(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        batch: str | None = None,
    ) -> DataFrame:
        """Overwrite the named table with `df` and read it back."""
        table = self.table(name, partition_by)
        table.replace(df, batch)
        return table.read()

    def replace_all(
        self, tables: Mapping[str, DataFrame], batch: str | None = None
    ) -> None:
        """Overwrite several unpartitioned tables concurrently."""
        writes = [
            partial(self.table(name).replace, df, batch) for name, df in tables.items()
        ]
        run_concurrently(self.spark, writes)
