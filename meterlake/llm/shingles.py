"""Near-duplicate detection within bounded groups, using word shingles and bottom-k sketches."""

from fractions import Fraction

import numpy as np

from meterlake.llm.hashing import binomial_lower_bound, hash_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_SENTINEL = np.iinfo(np.int64).max


class ShingleSimilarity:
    """Detect near-duplicates: texts whose shingle sets have Jaccard similarity >= `threshold`.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    `shingle_words` words is a single shingle, and a text with no words has no shingles.

    A sketch is the `sketch_size` smallest values of one hash function over the set. The smallest
    values of two merged sketches are a uniform sample of the sets' union. For a pair exactly at
    the threshold, the probability of sharing fewer than `least_shared` of them (a false negative)
    is below `miss`.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        sketch_size: int = 64,
        miss: float = 1e-9,
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "Shingles need a word or more, and a threshold above 0 and up to 1"
            )
        self.shingle_words = shingle_words
        self.threshold = Fraction(str(threshold))
        self.sketch_size = sketch_size
        self.least_shared = max(1, binomial_lower_bound(sketch_size, threshold, miss))

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingles as sorted 64-bit hashes. The sketch is a prefix of these."""
        word_hashes = hash_words(text.lower())
        width = min(self.shingle_words, len(word_hashes))
        count = len(word_hashes) - width + 1
        hashes = word_hashes[:count]
        for offset in range(1, width):
            hashes = (
                hashes ^ (hashes >> np.uint64(32))
            ) * _HASH_MULTIPLIER + word_hashes[offset:][:count]
        hashes = np.sort(hashes.view(np.int64))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def reached(self, overlap, size_sum):
        """Check the Jaccard threshold, given the intersection size and the sum of the set sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return denominator * overlap >= numerator * (size_sum - overlap)

    def group(
        self,
        sets: list[np.ndarray],
        overlap_bounds: np.ndarray,
        candidate_counts: np.ndarray,
    ) -> np.ndarray:
        """Label each set with its connected component in the near-duplicate graph.

        Set `i` is compared with the first `candidate_counts[i]` sets and can share at most
        `overlap_bounds[i]` shingles. Pairs that are already connected are skipped. The rest are
        pruned by size, then by sketch, and finally verified against the full sets.
        """
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        sketches = np.full((len(sets), self.sketch_size), _EMPTY_SENTINEL)
        for sketch, shingle_set in zip(sketches, sets, strict=True):
            sketch[: len(shingle_set)] = shingle_set[: self.sketch_size]

        labels = np.arange(len(sets))
        for i in np.flatnonzero(candidate_counts):
            candidates = np.flatnonzero(labels[: candidate_counts[i]] != labels[i])
            max_overlap = np.minimum(overlap_bounds[i], overlap_bounds[candidates])
            candidates = candidates[
                self.reached(max_overlap, sizes[i] + sizes[candidates])
            ]
            for j in candidates[self._plausible(sketches[i], sketches[candidates])]:
                if labels[j] != labels[i]:
                    overlap = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if self.reached(overlap, sizes[i] + sizes[j]):
                        labels[labels == labels[i]] = labels[j]
        return labels

    def _plausible(self, sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of candidates for which enough of the union's sketch is in both sets."""
        merged = np.sort(
            np.hstack([np.broadcast_to(sketch, candidates.shape), candidates])
        )
        present = merged[:, 1:] != _EMPTY_SENTINEL
        in_both = present & (merged[:, 1:] == merged[:, :-1])
        rank = 1 + np.cumsum(present & ~in_both, axis=1)
        overlap = np.count_nonzero(in_both & (rank <= self.sketch_size), axis=1)
        sample_size = np.minimum(rank[:, -1], self.sketch_size)
        return (overlap >= self.least_shared) | self.reached(
            overlap, sample_size + overlap
        )
