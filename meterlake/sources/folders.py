"""File operations for any Hadoop-compatible file system."""

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


class Folder:
    """A folder on local disk, HDFS or an object store, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._to_path(self.path).getFileSystem(hadoop_conf)

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not know the default file system."""
        return self._files.makeQualified(self._to_path(self.path)).toUri().toString()

    def holds(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def find(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, sorted and relative to this folder."""
        statuses = self._files.globStatus(self._child(pattern)) or []
        return [_relative_path(status, pattern) for status in statuses]

    def find_last(self, pattern: str) -> str | None:
        """Return the last path that `find` would, without fetching the others from the JVM."""
        statuses = self._files.globStatus(self._child(pattern))
        return _relative_path(statuses[-1], pattern) if statuses else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically, failing if it already exists."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move_to(f"{self.path}/{name}", temp_name)

    def move_to(self, path: str, name: str = "") -> None:
        """Rename this folder, or its child `name`, to `path`, which must not already exist."""
        target = self._to_path(path)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._child(name), target
        ):
            raise FileExistsError(f"{path} was written by another job")

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")


class ManagedFolder(Folder):
    """A uniquely named temporary folder. The library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/meterlake-{uuid.uuid4().hex}")
        self._files.mkdirs(self._to_path(self.path))
        self._files.deleteOnExit(self._to_path(self.path))

    def remove(self) -> None:
        """Delete the folder now rather than on application exit."""
        self._files.delete(self._to_path(self.path), True)
        self._files.cancelDeleteOnExit(self._to_path(self.path))


def file_stream(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """Return a stream reader limited to `files_per_batch` files per trigger (None for no limit)."""
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.options(**options)


def build_glob(folder: str, names: Sequence[str]) -> str:
    """Build a glob for `names`, since file streams accept neither path lists nor single files."""
    return f"{folder}/{{{','.join(names)}}}"


def _relative_path(status, pattern: str) -> str:
    depth = pattern.count("/") + 1
    return "/".join(status.getPath().toString().split("/")[-depth:])
