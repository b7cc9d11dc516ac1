"""Executor-side word hashing, and false negative bounds for hash-based candidate filtering."""

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

_CHUNK_BYTES = 1 << 20
_WHITESPACE_PATTERN = re.compile(rb"\s")


def iter_utf8_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating null as empty."""
    for text in texts.cast(pa.large_binary()):
        yield text.as_py() or b""


def hash_words(
    text: bytes, tokenize: Callable[[bytes], list[bytes]] = bytes.split
) -> np.ndarray:
    """Return a 64-bit hash per word. Long texts are processed in chunks that end at whitespace."""
    hashes, start = [np.empty(0, np.uint64)], 0
    while start < len(text):
        boundary = _WHITESPACE_PATTERN.search(text, start + _CHUNK_BYTES)
        end = boundary.start() if boundary else len(text)
        words = tokenize(text[start:end])
        hashes.append(
            np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        )
        start = end
    return np.concatenate(hashes)


def binomial_lower_bound(trials: int, p: float, alpha: float) -> int:
    """Return the largest k such that P(X < k) < `alpha`, where X ~ Binomial(`trials`, `p`)."""
    cdf = 0.0
    for k in range(trials):
        cdf += math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
        if cdf >= alpha:
            return k
    return trials
