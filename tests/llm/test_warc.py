"""Tests for WARC I/O using synthetic archives, some of them deliberately corrupted."""

import base64
import gzip
import hashlib
import io
import zlib

import pytest
from pyspark.sql import datasource
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.llm.warc.pages import archive_pages, index_pages
from meterlake.llm.warc.records import (
    compress_record,
    format_record,
    read_compressed_records,
    read_records,
)
from meterlake.llm.warc.source import WarcReader, read_warc, write_warc
from tests.feeds import collect_sorted
from tests.llm.corpus import make_input_df, random_text


def record(record_type: str, record_number: int, **fields) -> bytes:
    required_fields = {
        "record_id": f"<urn:test:{record_number}>",
        "date": "2024-01-01T00:00:00Z",
    }
    return format_record({"record_type": record_type, **required_fields, **fields})


def read_all(data: bytes) -> list[dict]:
    return list(read_records(io.BytesIO(data), lambda headers: True, payloads=True))


def length_and_digest(html: str) -> tuple[int, str]:
    return (
        len(html.encode()),
        base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(),
    )


def test_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    long_text = random_text(200_000, seed=1)
    nested_warc = "\r\n\r\n" + record("response", 1).decode()
    rows = [
        (5, "u", long_text),
        (3, "a\r\nWARC-Type: forged", long_text),
        (9, None, long_text),
        (9, None, long_text),
    ]
    rows += [
        (1, "é", None),
        (2, "u", ""),
        (4, "u", nested_warc),
        (4, "u", nested_warc),
        (None, "u", long_text),
    ]
    archive_dir = str(tmp_path / "an archive")
    archive_pages(make_input_df(spark, "pages", rows), archive_dir)

    assert collect_sorted(index_pages(spark, archive_dir)) == [
        (None, *length_and_digest(long_text), "response", None),
        (1, *length_and_digest(""), "response", None),
        (2, *length_and_digest(""), "revisit", 1),
        (3, *length_and_digest(long_text), "response", None),
        *[(4, *length_and_digest(nested_warc), "response", None)] * 2,
        *[
            (page_id, *length_and_digest(long_text), "revisit", 3)
            for page_id in (5, 9, 9)
        ],
    ]
    files = (tmp_path / "an archive").iterdir()
    archive_bytes = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert archive_bytes.count(long_text.encode()) == 2
    assert b"WARC-Target-URI: a%0D%0AWARC-Type: forged\r\n" in archive_bytes


def test_small_payloads_are_not_deduplicated(spark_without_broadcast, tmp_path):
    rows = [(n, "u", "tiny" if n < 2 else "large") for n in range(4)]
    archive_pages(
        make_input_df(spark_without_broadcast, "pages", rows),
        str(tmp_path),
        min_revisit_bytes=5,
    )
    records = read_all(
        b"".join(gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir())
    )
    assert [
        rec["headers"]["page-id"] for rec in records if rec["record_type"] == "revisit"
    ] == ["3"]


def test_header_filters_are_pushed_down_and_residual_filters_still_apply(
    spark, tmp_path
):
    records = [
        record(record_type, n, target_uri=uri, payload=b"x" * n)
        for n, (record_type, uri) in enumerate(
            (record_type, uri)
            for record_type in ("resource", "metadata")
            for uri in ("a", "b", "c", None)
        )
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[1::2]))
    )
    (tmp_path / "notes.txt").write_text("no archive")

    warc_df = read_warc(spark, str(tmp_path))
    filtered_df = warc_df.filter(
        "record_type IN ('resource', 'other') AND target_uri != 'b' AND length(payload) > 0"
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    (residual_filter,) = [node for node in plan.splitlines() if " Filter " in node]
    assert "record_type" not in residual_filter and "target_uri" not in residual_filter
    assert collect_sorted(filtered_df, "target_uri", "payload") == [("c", b"xx")]
    assert warc_df.count() == len(records)


def test_filter_on_custom_header_column_skips_payloads(spark, tmp_path):
    """The first payload is corrupt, so the job fails if it is ever decompressed."""
    large_payload = random_text(100_000, seed=1).encode()
    compressed = compress_record(
        record("resource", 1, headers={"Language": "fr"}, payload=large_payload)
    )
    valid_records = [
        record("resource", 2, headers={"LANGUAGE": "de"}, payload=b"ja"),
        record("resource", 3, payload=b"?"),
    ]
    members = [compressed[:-1000] + bytes(1000), *map(compress_record, valid_records)]
    (tmp_path / "mixed.warc.gz").write_bytes(b"".join(members))

    warc_df = read_warc(spark, str(tmp_path), header_columns={"language": "Language"})
    filtered_df = warc_df.filter(~F.col("language").eqNullSafe("fr"))
    assert collect_sorted(filtered_df, "language", "payload") == [
        (None, b"?"),
        ("de", b"ja"),
    ]


@pytest.mark.parametrize(
    "columns", [{"payload": "A"}, {"a b": "A"}, {"kind": "warc-type"}]
)
def test_rejects_invalid_or_conflicting_header_columns(spark, tmp_path, columns):
    with pytest.raises(ValueError, match="column"):
        read_warc(spark, str(tmp_path), header_columns=columns)


def test_filtered_out_payloads_are_not_read():
    class TrackingStream(io.BytesIO):
        sizes = []

        def read(self, size=-1):
            self.sizes.append(size)
            return super().read(size)

    stream = TrackingStream(
        record("request", 1, payload=b"x" * 999) + record("resource", 2, payload=b"y")
    )
    records = read_records(
        stream, lambda headers: headers["record_type"] == "resource", True
    )
    assert [rec["payload"] for rec in records] == [b"y"]
    assert TrackingStream.sizes == [1]


def test_filtered_out_payloads_are_not_decompressed():
    def read_payloads(data: bytes, *record_types: str) -> list[bytes]:
        stream = io.BytesIO(data)
        records = read_compressed_records(
            stream, lambda headers: headers["record_type"] in record_types, True
        )
        return [rec["payload"] for rec in records]

    compressed = compress_record(
        record("request", 1, payload=random_text(100_000, seed=1).encode())
    )
    corrupt_archive = (
        compressed[:-1000]
        + bytes(1000)
        + compress_record(record("resource", 2, payload=b"y"))
    )
    assert read_payloads(corrupt_archive, "resource") == [b"y"]
    with pytest.raises(zlib.error):
        read_payloads(corrupt_archive, "request")
    with pytest.raises(EOFError):
        read_payloads(compressed[:-1000])


@pytest.mark.parametrize(
    "condition, numbers",
    [
        (datasource.IsNull(("target_uri",)), [2]),
        (datasource.Not(datasource.EqualTo(("target_uri",), "ab")), [1]),
        (datasource.Not(datasource.EqualNullSafe(("target_uri",), "ab")), [1, 2]),
        (datasource.Not(datasource.In(("target_uri",), ("ab", None))), []),
        (datasource.StringEndsWith(("target_uri",), "c"), [1]),
        (datasource.GreaterThanOrEqual(("content_length",), 1), [1, 2]),
    ],
)
def test_pushed_filters_use_sql_null_semantics_for_missing_headers(
    tmp_path, condition, numbers
):
    uris = enumerate(["ab", "bc", None])
    records = [
        record("resource", n, target_uri=uri, payload=b"x" * n) for n, uri in uris
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    reader = WarcReader(
        {"path": str(tmp_path)}, StructType().add("content_length", "long")
    )
    assert not reader.pushFilters([condition])
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    assert [
        n for batch in batches for n in batch["content_length"].to_pylist()
    ] == numbers


def test_small_files_share_partitions_and_large_files_do_not(tmp_path):
    for name, size in {
        "large": 900_000,
        **{f"small{n}": 1000 for n in range(8)},
    }.items():
        (tmp_path / f"{name}.warc").write_bytes(bytes(size))
    reader = WarcReader(
        {"path": str(tmp_path), "partition_bytes": "300000"}, StructType()
    )
    assert [len(partition.value) for partition in reader.partitions()] == [1, 4, 4]


def test_parses_third_party_headers_and_http_encodings():
    compressed = gzip.compress(b"<p>hello</p>")
    block = b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n\r\n"
    block += b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in (compressed[:9], compressed[9:], b"")
    )
    header = b"WARC/1.0\r\nwarc-type:response\r\nNote: two\r\n\tlines\r\n"
    header += b"CONTENT-TYPE: application/http\r\nContent-Length: %d\r\n\r\n" % len(
        block
    )
    (parsed,) = read_all(header + block + b"\r\n\r\n")
    assert (parsed["record_type"], parsed["payload"]) == ("response", b"<p>hello</p>")
    assert parsed["headers"] == {"note": "two lines"}


@pytest.mark.parametrize("keep", [slice(1, None), slice(20), slice(-10)])
def test_rejects_truncated_record(keep):
    with pytest.raises(ValueError):
        read_all(record("resource", 1, payload=b"x" * 100)[keep])


def test_files_roll_over_and_failed_write_commits_nothing(spark, tmp_path):
    records_df = spark.range(6, numPartitions=2).select(
        F.lit("resource").alias("record_type"),
        F.col("id").cast("string").alias("record_id"),
        F.when(F.col("id") < 5, "2024-01-01T00:00:00Z").alias("date"),
    )
    with pytest.raises(Exception, match="needs date"):
        write_warc(records_df, str(tmp_path))
    assert not list(tmp_path.glob("*.warc.gz"))
    write_warc(records_df.dropna(), str(tmp_path), file_bytes=1)
    assert len(list(tmp_path.glob("*.warc.gz"))) == 5
