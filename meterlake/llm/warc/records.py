"""Parse and serialize WARC records: header fields followed by a block of `Content-Length` bytes."""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from typing import Any, BinaryIO
from urllib.parse import quote

# Header fields exposed as dedicated columns, keyed by column name.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}

_MAX_LINE_BYTES = 1 << 26
_HEADER_STEP_BYTES = 512
_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
_FIELD_NAME_PATTERN = re.compile(r"[!-9;-~]+")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    r"^transfer-encoding:.*chunked", re.IGNORECASE | re.MULTILINE
)
_CONTENT_ENCODING_PATTERN = re.compile(
    r"^content-encoding:.*(gzip|deflate)", re.IGNORECASE | re.MULTILINE
)

# A gzip header with one extra field, "sl", holding the member's compressed and uncompressed sizes.
_GZIP_HEADER_FORMAT = "<4s6xH2sHII"
_GZIP_HEADER_BYTES = struct.calcsize(_GZIP_HEADER_FORMAT)
_SKIPPABLE_HEADER_PREFIX = [b"\x1f\x8b\x08\x04", 12, b"sl", 8]

Record = dict[str, Any]
RecordPredicate = Callable[[Record], bool]


def format_record(record: Mapping[str, Any]) -> bytes:
    """Serialize a WARC record. Control characters in header values are percent-encoded."""
    missing = [
        name
        for name in ("record_type", "record_id", "date")
        if record.get(name) is None
    ]
    if missing:
        raise ValueError(f"A WARC record needs {', '.join(missing)}")
    block = record.get("payload") or b""
    if record.get("http_head") is not None:
        block = record["http_head"].encode("latin-1") + b"\r\n\r\n" + block
    fields = {field: record.get(name) for name, field in FIELDS.items()}
    fields |= dict(record.get("headers") or ()) | {"Content-Length": str(len(block))}
    lines = ["WARC/1.1"]
    for field, value in fields.items():
        if not _FIELD_NAME_PATTERN.fullmatch(field):
            raise ValueError(f"{field!r} cannot be the name of a WARC header")
        if value is not None:
            lines.append(
                f"{field}: {_CONTROL_CHAR_PATTERN.sub(lambda match: quote(match[0]), value)}"
            )
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def compress_record(record: bytes) -> bytes:
    """Compress a record into its own gzip member, with the offset to the next member in `sl`."""
    body = zlib.compress(record, level=1, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    size = _GZIP_HEADER_BYTES + len(body) + len(trailer)
    return (
        struct.pack(_GZIP_HEADER_FORMAT, *_SKIPPABLE_HEADER_PREFIX, size, len(record))
        + body
        + trailer
    )


def read_records(
    stream: BinaryIO, wanted: RecordPredicate, payloads: bool
) -> Iterator[Record]:
    """Yield records whose headers match the `wanted` predicate, seeking past unneeded blocks."""
    while record := _read_headers(stream):
        is_match = wanted(record)
        record |= _read_block(stream, record, decode=is_match and payloads)
        if is_match:
            yield record


def read_compressed_records(
    file: BinaryIO, wanted: RecordPredicate, payloads: bool
) -> Iterator[Record]:
    """Yield matching records from a gzip file, like `read_records`.

    If a member's header includes its size, unneeded blocks are skipped without decompression.
    """
    start, end = 0, file.seek(0, io.SEEK_END)
    while start < end:
        file.seek(start)
        gzip_header = file.read(_GZIP_HEADER_BYTES)
        *prefix, size, _ = struct.unpack(
            _GZIP_HEADER_FORMAT, gzip_header.ljust(_GZIP_HEADER_BYTES)
        )
        if (
            prefix != _SKIPPABLE_HEADER_PREFIX
            or not _GZIP_HEADER_BYTES < size <= end - start
        ):
            file.seek(start)
            yield from read_records(gzip.GzipFile(fileobj=file), wanted, payloads)
            return
        if record := _read_member(
            file, gzip_header, size - _GZIP_HEADER_BYTES, wanted, payloads
        ):
            yield record
        start += size


def _read_member(
    file: BinaryIO,
    gzip_header: bytes,
    bytes_left: int,
    wanted: RecordPredicate,
    payloads: bool,
) -> Record | None:
    """Decompress a gzip member's WARC headers, and the rest only if its payload is needed."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    content = decompressor.decompress(gzip_header)
    while bytes_left and not _HEADER_END_PATTERN.search(content):
        read_size = min(_HEADER_STEP_BYTES + len(content), bytes_left)
        content += decompressor.decompress(file.read(read_size))
        bytes_left -= read_size
    stream = io.BytesIO(content)
    record = _read_headers(stream)
    if not record or not wanted(record):
        return None
    if payloads:
        remainder = stream.read() + decompressor.decompress(file.read(bytes_left))
        if not decompressor.eof:
            raise zlib.error(
                f"Record {record['record_id']} does not end where its member does"
            )
        record |= _read_block(io.BytesIO(remainder), record, decode=True)
    return record


def _read_block(stream: BinaryIO, record: Record, decode: bool) -> Record:
    content = {}
    if decode:
        content = _decode_http_message(
            stream.read(record["content_length"]), record["content_type"]
        )
    else:
        stream.seek(record["content_length"], io.SEEK_CUR)
    if not stream.readline(2).isspace():
        raise ValueError(
            f"Record {record['record_id']} is not as long as its header says"
        )
    return content


def _read_headers(stream: BinaryIO) -> Record | None:
    """Parse the next record's headers, or return None at the end of the stream.

    Field names are case-insensitive, lines may be folded, and repeated fields are comma-joined.
    """
    while (version := stream.readline(_MAX_LINE_BYTES)).isspace():
        pass
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(f"Expected a WARC record but found {version[:40]!r}")
    headers: dict[str, str] = {}
    name = None
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and name is not None:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name, value = name.strip().lower(), value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    length = headers.pop("content-length", "")
    if not length.isdecimal():
        raise ValueError("A WARC record has no valid Content-Length")
    columns = {name: headers.pop(field.lower(), None) for name, field in FIELDS.items()}
    return columns | {"content_length": int(length), "headers": headers}


def _decode_http_message(block: bytes, content_type: str | None) -> Record:
    """Split an HTTP message into head and body, and decode its transfer and content encodings.

    If the body does not match a declared encoding, that decoding step is skipped.
    """
    if not (content_type or "").lower().startswith("application/http"):
        return {"payload": block}
    separator = _HEADER_END_PATTERN.search(block)
    head = (block[: separator.start()] if separator else block).decode("latin-1")
    body = block[separator.end() :] if separator else b""
    if _CHUNKED_ENCODING_PATTERN.search(head):
        with suppress(ValueError):
            body = _decode_chunked_body(io.BytesIO(body))
    if _CONTENT_ENCODING_PATTERN.search(head):
        with suppress(zlib.error):
            body = zlib.decompress(body, zlib.MAX_WBITS | 32)
    return {"http_head": head, "payload": body}


def _decode_chunked_body(body: BinaryIO) -> bytes:
    chunks = []
    while size := int(body.readline().partition(b";")[0], 16):
        chunks.append(body.read(size))
        body.readline()
    return b"".join(chunks)
