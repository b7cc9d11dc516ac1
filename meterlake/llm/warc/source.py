"""Spark data source for reading and writing WARC files."""

import gzip
import io
import json
import operator
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake.llm.warc.records import (
    FIELDS,
    Record,
    compress_record,
    format_record,
    read_compressed_records,
    read_records,
)
from meterlake.sources.folders import Folder

FILE_BYTES = 128 << 20

_BATCH_BYTES = 8 << 20
_BATCH_RECORDS = 4096
_BUFFER_BYTES = 1 << 16
_OPEN_COST_BYTES = 1 << 16
_HEADER_COLUMNS = (*FIELDS, "content_length")
_COLUMNS = (*_HEADER_COLUMNS, "headers", "http_head", "payload")
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    payloads: bool = True,
    header_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a `.warc` or `.warc.gz` file, or all such files under a directory, one row per record.

    The schema contains `records.FIELDS`, `content_length` and a `headers` map of the remaining
    headers, keyed by lowercase name. If `payloads` is true, it also contains `http_head` and the
    decoded `payload`. Missing headers are null. A corrupt file fails the job with an error that
    includes its path. A directory with no WARC files produces an empty DataFrame.

    `header_columns` promotes extra headers to columns, e.g. `{"address": "WARC-IP-Address"}`. Spark
    does not push down filters on map entries, so promote a header to skip payloads based on it.

    Filters on header columns are evaluated before the payload is read. To allow this, the function
    enables `spark.sql.python.filterPushdown.enabled` on the session. Spark keeps one set of pushed
    filters per loaded DataFrame, so a query that filters the files in two different ways must call
    this function twice.
    """
    header_columns = dict(header_columns or {})
    for name, field in header_columns.items():
        if field.lower() in map(str.lower, (*FIELDS.values(), "Content-Length")):
            raise ValueError(f"{field} is a column already")
        if not re.fullmatch("[a-z][a-z0-9_]*", name) or name in _COLUMNS:
            raise ValueError(
                f"{name!r} is not a free, lower-case name for a header column"
            )
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    _register_data_source(spark)
    partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    records = spark.read.load(
        Folder(spark, path).uri,
        WarcSource.name(),
        payloads=payloads,
        header_columns=json.dumps(header_columns),
        partition_bytes=partition_bytes,
        least_partitions=spark.sparkContext.defaultParallelism,
    )
    # Always push a filter, or an unfiltered query would inherit the previous query's filters.
    return records.where("content_length >= 0")


def write_warc(records: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Append rows with the `read_warc` schema to a directory as `.warc.gz` files.

    `record_type`, `record_id` and `date` are required. Other columns may be null or missing, and
    unknown columns are ignored. Files are committed only after all tasks succeed, so task retries
    do not create duplicate records. Existing files are never overwritten.
    """
    spark = records.sparkSession
    _register_data_source(spark)
    records.write.save(
        Folder(spark, path).uri, WarcSource.name(), "append", file_bytes=file_bytes
    )


def _register_data_source(spark: SparkSession) -> None:
    """Set the active session and register the WARC data source.

    Spark resolves Python data sources through the thread's active session, which may be unset.
    """
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(WarcSource)


class WarcSource(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        columns = [
            f"`{name}` string" for name in (*FIELDS, *_header_columns(self.options))
        ]
        columns += ["content_length long", "headers map<string, string>"]
        if self.options.get("payloads", "true").lower() == "true":
            columns += ["http_head string", "payload binary"]
        return ", ".join(columns)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are only ever added to; write with the mode 'append'"
            )
        return WarcWriter(self.options)


class WarcReader(datasource.DataSourceReader):
    def __init__(self, options: Mapping[str, str], schema: StructType):
        self._uri = options["path"]
        self._partition_bytes = int(options.get("partition_bytes", FILE_BYTES))
        self._least_partitions = int(options.get("least_partitions", 1))
        self._header_columns = _header_columns(options)
        self._schema = to_arrow_schema(schema)
        self._filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        pushdown_columns = {
            (name,) for name in (*_HEADER_COLUMNS, *self._header_columns)
        }
        self._filters = [
            f for f in filters if _get_filter_column(f) in pushdown_columns
        ]
        return [f for f in filters if _get_filter_column(f) not in pushdown_columns]

    def partitions(self) -> list[datasource.InputPartition]:
        """Bin-pack whole files into input partitions, largest first.

        Files are not splittable because a payload can contain bytes that look like a record start.
        """
        files = sorted(self._archives(), key=lambda file: (-file.size, file.path))
        costs = [file.size + _OPEN_COST_BYTES for file in files]
        target_bytes = min(self._partition_bytes, sum(costs) / self._least_partitions)
        groups, group_bytes = [[]], 0
        for file, cost in zip(files, costs, strict=True):
            if group_bytes and group_bytes + cost > target_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(file.path)
            group_bytes += cost
        return [datasource.InputPartition(group) for group in groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        batch, batch_bytes = [], 0
        for path in partition.value:
            for record in self._records(path):
                batch.append(self._as_row(record))
                batch_bytes += len(record.get("payload", b""))
                if batch_bytes >= _BATCH_BYTES or len(batch) == _BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(batch, self._schema)
                    batch, batch_bytes = [], 0
        if batch:
            yield pa.RecordBatch.from_pylist(batch, self._schema)

    def _archives(self) -> list[pyarrow.fs.FileInfo]:
        fs, root = _resolve_filesystem(self._uri)
        if (root_info := fs.get_file_info(root)).is_file:
            return [root_info]
        entries = fs.get_file_info(pyarrow.fs.FileSelector(root, recursive=True))
        return [
            e for e in entries if e.is_file and e.path.endswith((".warc", ".warc.gz"))
        ]

    def _records(self, path: str) -> Iterator[Record]:
        fs, _ = _resolve_filesystem(self._uri)
        include_payloads = not {"http_head", "payload"}.isdisjoint(self._schema.names)
        with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as file:
            read_fn = read_compressed_records if path.endswith(".gz") else read_records
            try:
                yield from read_fn(file, self._wanted, include_payloads)
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error

    def _wanted(self, record: Record) -> bool:
        row = self._as_row(record)
        return all(_evaluate_filter(condition, row) for condition in self._filters)

    def _as_row(self, record: Record) -> Record:
        headers = record["headers"]
        return record | {
            name: headers.get(field) for name, field in self._header_columns.items()
        }


@dataclass
class _WarcCommitMessage(datasource.WriterCommitMessage):
    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Write staging files per task attempt and rename those of successful attempts on commit."""

    def __init__(self, options: Mapping[str, str]):
        self._uri = options["path"]
        self._file_bytes = int(options.get("file_bytes", FILE_BYTES))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        fs, root = _resolve_filesystem(self._uri)
        fs.create_dir(root)
        gzip_members = (
            compress_record(format_record(row.as_py()))
            for batch in iterator
            for row in batch.to_struct_array()
        )
        names = []
        for first_member in gzip_members:
            names.append(f"part-{uuid.uuid4().hex}")
            staging_path = f"{root}/.{names[-1]}.draft"
            with fs.open_output_stream(staging_path, buffer_size=_BUFFER_BYTES) as file:
                bytes_written = file.write(first_member)
                while bytes_written < self._file_bytes and (
                    member := next(gzip_members, None)
                ):
                    bytes_written += file.write(member)
        return _WarcCommitMessage(names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        fs, root = _resolve_filesystem(self._uri)
        for message in messages:
            for name in message.names:
                fs.move(f"{root}/.{name}.draft", f"{root}/{name}.warc.gz")

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        fs, root = _resolve_filesystem(self._uri)
        for message in filter(None, messages):
            for name in message.names:
                fs.delete_file(f"{root}/.{name}.draft")


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the filesystem and path for a URI, mapping Hadoop's `s3a` scheme to Arrow's `s3`."""
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _header_columns(options: Mapping[str, str]) -> dict[str, str]:
    column_to_header = json.loads(options.get("header_columns", "{}"))
    return {name: field.lower() for name, field in column_to_header.items()}


def _get_filter_column(condition: datasource.Filter) -> tuple[str, ...]:
    is_negation = isinstance(condition, datasource.Not)
    return _get_filter_column(condition.child) if is_negation else condition.attribute


def _evaluate_filter(condition: datasource.Filter, record: Record) -> bool | None:
    """Evaluate a filter on a record's headers using SQL three-valued logic (None is null)."""
    if isinstance(condition, datasource.Not):
        child_result = _evaluate_filter(condition.child, record)
        return None if child_result is None else not child_result
    value = record[condition.attribute[0]]
    match condition:
        case datasource.IsNull():
            return value is None
        case datasource.IsNotNull():
            return value is not None
        case datasource.EqualNullSafe():
            return value == condition.value
        case _ if value is None or condition.value is None:
            return None
        case datasource.In():
            return value in condition.value or (
                None if None in condition.value else False
            )
    return _COMPARISONS[type(condition)](value, condition.value)
