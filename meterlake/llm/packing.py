"""Build training batches from length buckets whose boundaries minimise padding.

Every sequence is padded to its bucket's length, so all batches in a bucket have the same shape.
The boundaries are chosen by dynamic programming over the sequence length histogram, which has at
most `max_length` entries regardless of corpus size.
"""

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.spreading import with_prefix_sum
from meterlake.sources.scratch import materialize

_COPIES_PER_CHUNK = 1 << 12


def pack_batches(
    lengths_df: DataFrame,
    max_length: int = 4096,
    n_buckets: int = 16,
    batch_tokens: int = 65536,
    seed: int = 0,
    repeats: str | None = None,
) -> DataFrame:
    """Split documents (`doc_id`, `n_tokens`) into sequences and assign each to a batch.

    Sequences have at most `max_length` tokens; nothing is truncated. Returns one row per
    sequence: `doc_id`, `copy`, `token_start`, `n_tokens`, `bucket_length`, `padding`, `batch_id`
    and `slot`. A batch holds as many padded sequences from one bucket as fit in `batch_tokens`,
    in a pseudorandom order determined by `seed`. Only a bucket's last batch can be partial.

    Duplicate rows are all packed and numbered by `copy`, as are the copies requested through the
    `repeats` column. A null id is treated like any other id. A document with a null, zero or
    negative length gets a row with 0 tokens and no batch. Other columns are ignored, and empty
    input produces empty output.
    """
    if not 0 < max_length <= batch_tokens or n_buckets < 1:
        raise ValueError(
            "A batch must hold the longest sequence, and there must be a bucket"
        )
    sequences_df = materialize(_split_into_sequences(lengths_df, max_length, repeats))
    non_empty_df = sequences_df.filter("n_tokens > 0")
    histogram = dict(non_empty_df.groupBy("n_tokens").count().collect())
    boundaries = find_optimal_boundaries(histogram, n_buckets) or [max_length]

    bucket = F.size(
        F.filter(F.lit(boundaries), lambda boundary: boundary < F.col("n_tokens"))
    )
    sort_hash = F.xxhash64(
        F.lit(seed), "doc_id", "copy", "token_start", "document_tokens"
    )
    bucketed_df = non_empty_df.withColumns({"bucket": bucket, "draw": sort_hash})
    ranked_df = with_prefix_sum(bucketed_df, "bucket", "draw", F.lit(1))

    def get_bucket_value(values: list[int]) -> Column:
        return F.lit(values)[F.col("bucket")].cast("long")

    batch_size = get_bucket_value([batch_tokens // boundary for boundary in boundaries])
    batch_offset = get_bucket_value(
        _compute_batch_offsets(histogram, boundaries, batch_tokens)
    )
    sequence_cols = ["doc_id", "copy", "token_start", "n_tokens"]
    batched_df = ranked_df.select(
        *sequence_cols,
        get_bucket_value(boundaries).alias("bucket_length"),
        (get_bucket_value(boundaries) - F.col("n_tokens")).alias("padding"),
        (batch_offset + F.floor(F.col("total_before") / batch_size)).alias("batch_id"),
        (F.col("total_before") % batch_size).alias("slot"),
    )
    empty_docs_df = sequences_df.filter("n_tokens = 0").select(*sequence_cols)
    return batched_df.unionByName(empty_docs_df, allowMissingColumns=True)


def find_optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return at most `n_buckets` ascending bucket lengths that minimise total padding.

    `min_cost[k, j]` is the minimum token count, including padding, for the `j` shortest lengths
    in `k` buckets. Ties are broken by starting the last bucket as early as possible.
    """
    lengths = sorted(histogram)
    n_buckets = min(n_buckets, len(lengths))
    cum_counts = np.cumsum(
        [0, *(histogram[length] for length in lengths)], dtype=np.float64
    )
    min_cost = np.full((n_buckets + 1, len(cum_counts)), np.inf)
    min_cost[0, 0] = 0
    last_bucket_start = np.zeros(min_cost.shape, int)
    for end, length in enumerate(lengths, 1):
        costs = min_cost[:-1, :end] + length * (cum_counts[end] - cum_counts[:end])
        min_cost[1:, end], last_bucket_start[1:, end] = costs.min(axis=1), costs.argmin(
            axis=1
        )

    boundaries, end = [], len(lengths)
    for remaining_buckets in range(n_buckets, 0, -1):
        boundaries.insert(0, lengths[end - 1])
        end = last_bucket_start[remaining_buckets, end]
    return boundaries


def _split_into_sequences(
    lengths_df: DataFrame, max_length: int, repeats: str | None
) -> DataFrame:
    doc_tokens = F.col("document_tokens")
    copies = F.col("copies")
    first_copy = F.col("first_copy")
    documents_df = lengths_df.select(
        "doc_id",
        F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("document_tokens"),
        F.coalesce(repeats or F.lit(1), F.lit(1)).alias("copies"),
    )
    chunk_starts = F.sequence(F.lit(0), copies - 1, F.lit(_COPIES_PER_CHUNK))
    last_copy = F.least(first_copy + _COPIES_PER_CHUNK, copies) - 1
    token_starts = F.sequence(
        F.lit(0), F.greatest(doc_tokens - 1, F.lit(0)), F.lit(max_length)
    )
    return (
        documents_df.groupBy("doc_id", "document_tokens")
        .agg(F.sum("copies").alias("copies"))
        .filter(copies > 0)
        .withColumn("first_copy", F.explode(chunk_starts))
        .withColumn("copy", F.explode(F.sequence(first_copy, last_copy)))
        .withColumn("token_start", F.explode(token_starts))
        .withColumn(
            "n_tokens", F.least(doc_tokens - F.col("token_start"), F.lit(max_length))
        )
        .drop("copies", "first_copy")
    )


def _compute_batch_offsets(
    histogram: Mapping[int, int], boundaries: list[int], batch_tokens: int
) -> list[int]:
    """Return each bucket's first batch id, with batches numbered consecutively from 0."""
    bucket_counts = Counter()
    for length, count in histogram.items():
        bucket_counts[bisect_left(boundaries, length)] += count
    offsets = [0]
    for bucket, boundary in enumerate(boundaries[:-1]):
        offsets.append(
            offsets[-1] + math.ceil(bucket_counts[bucket] / (batch_tokens // boundary))
        )
    return offsets
