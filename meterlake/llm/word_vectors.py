"""Word vectors from random indexing (Kanerva et al., 2000) and pooled document embeddings.

Every word has a fixed, sparse random *index vector*. Its *context vector* is the sum of the index
vectors of its neighbours across the corpus. The sum is associative, so each task computes partial
sums that Spark then aggregates. Words are hashed to a fixed number of slots, which limits the
vectors to `HASH_SLOTS` x `DIMENSIONS` values (8 MB) regardless of vocabulary size.
"""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.hashing import iter_utf8_texts, hash_words

HASH_SLOTS = 1 << 15
DIMENSIONS = 64
POOLED_DIMENSIONS = 2 * DIMENSIONS + 3

_CONTEXT_WINDOW = 2
_INDEX_SIGNS = (1, -1, 1, -1)
_WORDS_PER_BATCH = 1 << 16
# A word is a run of letters and digits, a run of punctuation, or a line break.
_TOKEN_PATTERN = re.compile(rb"[A-Za-z0-9\x80-\xff]+|[!-/:-@\[-`{-~]+|\n")


def learn_word_vectors(documents: DataFrame, seed: int = 0) -> np.ndarray:
    """Learn one unit vector per hash slot from the `text` column.

    Each vector combines the slot's index vector and context vector. The context vector is first
    centred by subtracting the context expected by chance for a word of the same frequency.
    """
    index_positions = _generate_index_positions(seed)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        texts = (text for batch in batches for text in iter_utf8_texts(batch["text"]))
        sums = _sum_context_vectors(map(word_slots, texts), index_positions)
        slots = np.flatnonzero(sums[:, -1])
        rows = pa.array(list(sums[slots]), pa.list_(pa.int64()))
        yield pa.record_batch({"slot": slots, "sums": rows})

    partial_sums = documents.select("text").mapInArrow(
        compute_partial_sums, "slot long, sums array<long>"
    )
    elementwise_sum = F.array(*(F.sum(F.col("sums")[i]) for i in range(DIMENSIONS + 1)))
    totals = partial_sums.groupBy("slot").agg(elementwise_sum.alias("sums")).toArrow()
    sums = np.zeros((HASH_SLOTS, DIMENSIONS + 1))
    flat_sums = totals["sums"].combine_chunks().flatten().to_numpy()
    sums[totals["slot"].to_numpy()] = flat_sums.reshape(-1, DIMENSIONS + 1)

    context = sums[:, :-1]
    neighbour_counts = sums[:, -1:]
    context -= neighbour_counts * context.sum(axis=0) / max(neighbour_counts.sum(), 1)
    index = np.zeros_like(context)
    index[np.arange(HASH_SLOTS), index_positions] = np.array(_INDEX_SIGNS)[:, None]
    return _l2_normalize(_l2_normalize(context) + _l2_normalize(index)).astype(
        np.float32
    )


def word_slots(text: bytes) -> np.ndarray:
    return (hash_words(text, _TOKEN_PATTERN.findall) % np.uint64(HASH_SLOTS)).astype(
        np.intp
    )


def pool_word_vectors(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return an embedding of size `POOLED_DIMENSIONS` per text, all zeros if it has no words.

    Each embedding concatenates the mean vector of all words, the mean vector of distinct words,
    the mean similarity of adjacent words, the fraction of distinct words and the log word count.
    """
    pooled = np.zeros((len(texts), POOLED_DIMENSIONS), np.float32)
    for row, slots in zip(pooled, map(word_slots, iter_utf8_texts(texts)), strict=True):
        if count := len(slots):
            vector_sum, similarity_sum = 0.0, 0.0
            for start in range(0, count, _WORDS_PER_BATCH):
                batch_vectors = vectors.take(
                    slots[start : start + _WORDS_PER_BATCH + 1], axis=0
                )
                vector_sum += batch_vectors[:_WORDS_PER_BATCH].sum(axis=0)
                similarity_sum += np.vdot(batch_vectors[:-1], batch_vectors[1:])
            sorted_slots = np.sort(slots)
            distinct_slots = sorted_slots[
                np.append(True, sorted_slots[1:] != sorted_slots[:-1])
            ]
            row[:DIMENSIONS] = vector_sum / count
            row[DIMENSIONS:-3] = vectors.take(distinct_slots, axis=0).mean(axis=0)
            row[-3:] = (
                similarity_sum / count,
                len(distinct_slots) / count,
                np.log(count),
            )
    return pooled


def _generate_index_positions(seed: int) -> np.ndarray:
    """Generate the positions of the non-zero `_INDEX_SIGNS` entries in each slot's index vector."""
    order = (
        np.random.default_rng(seed)
        .random((HASH_SLOTS, DIMENSIONS), np.float32)
        .argsort(axis=1)
    )
    return np.ascontiguousarray(order[:, : len(_INDEX_SIGNS)].T, np.uint8)


def _sum_context_vectors(
    texts: Iterable[np.ndarray], index_positions: np.ndarray
) -> np.ndarray:
    """Return each slot's sum of neighbour index vectors, followed by its neighbour count."""
    sums = np.zeros(HASH_SLOTS * (DIMENSIONS + 1), np.int64)
    for slots in texts:
        for start in range(0, len(slots), _WORDS_PER_BATCH):
            right = [
                slots[start + offset :][:_WORDS_PER_BATCH]
                for offset in range(1, _CONTEXT_WINDOW + 1)
            ]
            left = [slots[start : start + len(shifted)] for shifted in right]
            row_offsets = np.concatenate(left + right) * (DIMENSIONS + 1)
            neighbours = np.concatenate(right + left)
            np.add.at(sums, row_offsets + DIMENSIONS, 1)
            for positions, sign in zip(index_positions, _INDEX_SIGNS, strict=True):
                np.add.at(sums, row_offsets + positions.take(neighbours), sign)
    return sums.reshape(HASH_SLOTS, -1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
