"""Exact deduplication using polynomial fingerprints and byte-for-byte verification.

A text's fingerprint is its bytes interpreted as a base-256 integer, modulo a prime (Karp and Rabin,
1987). Fingerprints are composable: a text's fingerprint is the sum of its chunks' fingerprints,
each shifted by the number of bytes that follow it. The chunks of a very large document can
therefore be hashed by different tasks. Because fingerprints can collide, each candidate is then
compared chunk by chunk with the first document in its group.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from meterlake.llm.spreading import broadcast_if_small, join_skewed_groups
from meterlake.sources.scratch import Scratch, materialize

CHUNK_BYTES = 1 << 16
# A safe prime far from any power of two, so that no small edit leaves a fingerprint unchanged.
MODULUS = 6_521_908_912_666_392_263

_COPIES_PER_SLICE = 64
_FINGERPRINT_KEY = ["n_bytes", "fingerprint"]


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space. Null becomes an empty string."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )


def find_exact_duplicates(
    documents: DataFrame, chunk_bytes: int = CHUNK_BYTES, modulus: int = MODULUS
) -> DataFrame:
    """Group documents (`doc_id`, `text`) whose texts are identical after `normalize_whitespace`.

    Returns one row per id with `keep_id`, the group's smallest id; `group_size`; `kept`; and
    `n_rows`, the number of input rows with that id. The result is independent of `chunk_bytes`
    and `modulus`.

    Null and empty texts form one group, and texts of any length are compared in full. Rows with a
    null id are excluded. Rows that share an id count as one document, using the text with the
    smallest hash. Other columns are ignored, and empty input gives empty output.
    """
    texts = _get_versioned_documents(documents)
    with Scratch(documents.sparkSession) as scratch:
        fingerprints = scratch.keep(
            compute_fingerprints(documents, chunk_bytes, modulus)
        )
        unresolved, matches = fingerprints, []
        while True:
            candidates = scratch.keep(_find_duplicate_candidates(unresolved))
            comparisons = scratch.keep(
                _verify_candidates(texts, candidates, chunk_bytes)
            )
            matches.append(comparisons.filter("same").select("doc_id", "keep_id"))
            collisions = comparisons.filter(~F.col("same"))
            if collisions.isEmpty():
                break
            unresolved = fingerprints.join(collisions, "doc_id", "left_semi")
        return materialize(
            _build_dedup_results(fingerprints, reduce(DataFrame.union, matches))
        )


def drop_exact_duplicates(
    documents: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Keep one full row per `find_exact_duplicates` group, plus all rows with a null id."""
    dedup_results = find_exact_duplicates(documents, chunk_bytes)
    keep_as_is = F.col("kept") & (F.col("n_rows") == 1)
    excluded_ids = broadcast_if_small(
        dedup_results.filter(~keep_as_is).select("doc_id")
    )
    repeated_ids = broadcast_if_small(
        dedup_results.filter(~keep_as_is & F.col("kept")).select("doc_id")
    )
    unique_rows = documents.join(
        excluded_ids, documents.doc_id == excluded_ids.doc_id, "left_anti"
    )
    if repeated_ids.isEmpty():
        return unique_rows
    repeated_rows = documents.join(
        repeated_ids, documents.doc_id == repeated_ids.doc_id, "left_semi"
    )
    deduplicated = repeated_rows.groupBy("doc_id").agg(
        F.min_by(F.struct("*"), F.xxhash64("text")).alias("row")
    )
    return unique_rows.union(deduplicated.select("row.*"))


def compute_fingerprints(
    documents: DataFrame, chunk_bytes: int = CHUNK_BYTES, modulus: int = MODULUS
) -> DataFrame:
    """Compute the normalized text's `n_bytes` and `fingerprint`, `version` and `n_rows` per id.

    Single-chunk texts are hashed map-side. Only the chunks of longer texts are shuffled.
    """

    @F.arrow_udf(LongType())
    def shifted_hash(chunks: pa.Array, bytes_after: pa.Array) -> pa.Array:
        hashes = (
            int.from_bytes(chunk.as_py() or b"")
            % modulus
            * pow(256, shift, modulus)
            % modulus
            for chunk, shift in zip(chunks, bytes_after.to_pylist(), strict=True)
        )
        return pa.array(hashes, pa.int64())

    is_single_chunk = F.col("n_bytes") <= chunk_bytes
    text_key = ["doc_id", "version", "n_bytes"]
    chunk_rows = _split_into_chunks(
        _get_versioned_documents(documents), chunk_bytes
    ).select(
        *text_key,
        "start",
        shifted_hash(F.when(is_single_chunk, F.col("chunk")), F.lit(0)).alias("term"),
        F.when(~is_single_chunk, F.col("chunk")).alias("chunk"),
    )
    bytes_after = F.greatest(F.col("n_bytes") - F.col("start") - chunk_bytes, F.lit(0))
    total = F.sum(F.col("term").cast("decimal(28)"))
    return (
        chunk_rows.repartition("doc_id", "start")
        .withColumn("term", F.col("term") + shifted_hash("chunk", bytes_after))
        .groupBy(*text_key, "start")
        .agg(F.min("term").alias("term"), F.count("*").alias("n_rows"))
        .repartition("doc_id")
        .groupBy(*text_key)
        .agg(
            (total % modulus).cast("long").alias("fingerprint"),
            F.min("n_rows").alias("n_rows"),
        )
        .groupBy("doc_id")
        .agg(
            *(
                F.min_by(name, "version").alias(name)
                for name in (*_FINGERPRINT_KEY, "version")
            ),
            F.sum("n_rows").alias("n_rows"),
        )
    )


def _get_versioned_documents(documents: DataFrame) -> DataFrame:
    """Drop rows with a null id and add a `version` hash to distinguish texts that share an id."""
    with_id = documents.filter(F.col("doc_id").isNotNull())
    return with_id.select("doc_id", F.xxhash64("text").alias("version"), "text")


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode normalized texts into `chunk` rows with `start` offsets. Empty text gives one row."""
    normalized = texts.withColumn("text", normalize_whitespace("text").cast("binary"))
    n_bytes = F.octet_length("text")
    offsets = F.sequence(
        F.lit(0), F.greatest(n_bytes - 1, F.lit(0)), F.lit(chunk_bytes)
    )
    return (
        normalized.select(
            "*", n_bytes.alias("n_bytes"), F.explode(offsets).alias("start")
        )
        .withColumn("chunk", F.substring("text", F.col("start") + 1, chunk_bytes))
        .drop("text")
    )


def _find_duplicate_candidates(fingerprints: DataFrame) -> DataFrame:
    """Return documents that share a fingerprint, with the group's `keep_id` and `slices` count."""
    groups = (
        fingerprints.groupBy(*_FINGERPRINT_KEY)
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    n_slices = F.ceil(F.col("members") / _COPIES_PER_SLICE).alias("slices")
    candidates = join_skewed_groups(fingerprints, groups, _FINGERPRINT_KEY, "doc_id")
    return candidates.select("doc_id", "version", "keep_id", n_slices)


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Flag each candidate as `same` if every chunk matches its `keep_id` document.

    Each group is salted into slices, and the `keep_id` document's chunks are replicated to all of
    them, so a task holds at most one chunk from each of a few dozen documents at a time.
    """
    chunks = _split_into_chunks(
        texts.join(broadcast_if_small(candidates), ["doc_id", "version"]), chunk_bytes
    )
    all_slices = F.sequence(F.lit(0), F.col("slices") - 1)
    own_slice = F.array(F.pmod(F.xxhash64("doc_id"), "slices"))
    slices = F.when(F.col("doc_id") == F.col("keep_id"), all_slices).otherwise(
        own_slice
    )
    chunk_window = Window.partitionBy("keep_id", "start", "slice").orderBy("doc_id")
    return (
        chunks.withColumn("slice", F.explode(slices))
        .withColumn("same", F.col("chunk") == F.first("chunk").over(chunk_window))
        .groupBy("doc_id", "keep_id")
        .agg(F.bool_and("same").alias("same"))
    )


def _build_dedup_results(fingerprints: DataFrame, matches: DataFrame) -> DataFrame:
    group_sizes = matches.groupBy("keep_id").agg(F.count("*").alias("group_size"))
    matches_with_size = join_skewed_groups(matches, group_sizes, ["keep_id"], "doc_id")
    keep_id = F.coalesce("keep_id", "doc_id")
    return fingerprints.join(matches_with_size, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "n_rows",
    )
