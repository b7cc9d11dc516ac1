"""Archive web pages with payload deduplication, and index the resulting archives."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.spreading import broadcast_if_small, join_skewed_groups
from meterlake.llm.warc.source import read_warc, write_warc
from meterlake.sources.scratch import Scratch, materialize

_PAGE_ID = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
# The base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages_df: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Append one WARC record per row (`page_id`, `url`, `html`) to the directory `path`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest
    id becomes a response record, and the others become revisit records that refer to it and have
    no payload.

    Null html becomes an empty payload, and payloads are never truncated. A null URL defaults to
    `about:blank`. A page with a null id is always a response. Duplicate rows produce duplicate
    records. Other columns are ignored, and empty input produces a directory with no archives.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures_df = pages_df.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with Scratch(pages_df.sparkSession) as scratch:
        eligible_df = captures_df.filter(F.octet_length("payload") >= min_revisit_bytes)
        revisits_df = scratch.keep(
            _find_revisits(scratch.keep(eligible_df.select("page_id", "content")))
        )
        joined_df = captures_df.join(
            broadcast_if_small(revisits_df), ["page_id", "content"], "left"
        )
        write_warc(_to_warc_records(joined_df, date), path)


def index_pages(spark: SparkSession, path: str) -> DataFrame:
    """Build an index from the archive contents, with one row per response or revisit record.

    Returns `page_id`; `payload_bytes` and `payload_digest`, computed from the stored payload;
    `record_type`; and `refers_to`, the page whose response holds a revisit's payload. The payload
    columns and `refers_to` are null for a revisit whose response is missing from the archives.
    """
    record_type = F.col("record_type")
    page_id = F.col("page_id").try_cast("long").alias("page_id")
    read_archives = partial(
        read_warc, spark, path, header_columns={"page_id": _PAGE_ID}
    )
    responses_df = materialize(
        read_archives(payloads=True)
        .filter(record_type == "response")
        .select(
            page_id,
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            _base32_sha1("payload").alias("payload_digest"),
            "record_type",
            "record_id",
        )
    )
    revisits_df = materialize(
        read_archives(payloads=False)
        .filter(record_type == "revisit")
        .select(page_id, "record_type", F.col("refers_to").alias("record_id"))
    )
    originals_df = (
        responses_df.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved_df = join_skewed_groups(
        revisits_df, originals_df, ["record_id"], "page_id", "left"
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).drop(
        "record_id"
    )


def _find_revisits(hashes_df: DataFrame) -> DataFrame:
    """Return pages with duplicate content, with the original (lowest) page id as `first_id`."""
    originals_df = (
        hashes_df.groupBy("content")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
        .filter("first_id < last_id")
        .drop("last_id")
    )
    duplicates_df = join_skewed_groups(hashes_df, originals_df, ["content"], "page_id")
    return duplicates_df.filter("page_id > first_id").distinct()


def _to_warc_records(captures_df: DataFrame, date: str) -> DataFrame:
    is_revisit = F.col("first_id").isNotNull()
    headers = F.map_from_arrays(
        F.lit([_PAGE_ID, "WARC-Profile"]),
        F.array(F.col("page_id").cast("string"), F.when(is_revisit, _REVISIT_PROFILE)),
    )
    return captures_df.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        F.lit(date).alias("date"),
        F.coalesce("url", F.lit("about:blank")).alias("target_uri"),
        F.concat(F.lit("sha1:"), _base32_sha1("payload")).alias("payload_digest"),
        F.when(is_revisit, _record_id("first_id")).alias("refers_to"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        headers.alias("headers"),
        F.concat(F.lit(_HTTP_HEAD), F.octet_length("payload").cast("string")).alias(
            "http_head"
        ),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from the page id and content hash, stable across task retries."""
    digest = F.md5(
        F.concat_ws(":", F.col(page_id_col).cast("string"), F.hex("content"))
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _base32_sha1(payload_col: str) -> Column:
    """Return the SHA-1 digest in base32, converting every ten hex digits to eight base32 digits."""
    hex_chunks = (
        F.substring(F.sha1(payload_col), start, 10) for start in (1, 11, 21, 31)
    )
    digits = F.concat(*(F.lpad(F.conv(chunk, 16, 32), 8, "0") for chunk in hex_chunks))
    return F.translate(digits, _CONV_DIGITS, _BASE32_DIGITS)
