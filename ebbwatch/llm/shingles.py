"""Task-local operations on word shingles (n-grams): hashing, MinHash LSH banding and exact Jaccard similarity."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbwatch.llm.arrays import TokenizedTexts, hash_each, concat_ranges

# The odd 64-bit multiplier used in Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(texts: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every shingle of `ngram_size` lowercased words, and the offsets delimiting each text.

    Words are split on whitespace. A text with fewer words, including an empty text, produces one shingle.
    """
    words = TokenizedTexts.of(pc.utf8_split_whitespace(texts))
    word_counts = np.bincount(words.owners, minlength=len(texts))
    padded = np.zeros(len(words.codes) + ngram_size * len(texts), np.uint64)
    padded[np.arange(len(words.codes)) + ngram_size * words.owners] = hash_each(
        pc.utf8_lower(words.distinct)
    )[words.codes]
    hashes = np.zeros(len(padded) - ngram_size + 1, np.uint64)
    for i in range(ngram_size):
        hashes = (hashes + padded[i : i + len(hashes)]) * _HASH_MULTIPLIER
    shingle_counts = np.maximum(word_counts - ngram_size + 1, 1)
    return hashes[
        concat_ranges(
            np.cumsum(word_counts + ngram_size) - word_counts - ngram_size,
            shingle_counts,
        )
    ], np.append(0, np.cumsum(shingle_counts))


class Banding(NamedTuple):
    """LSH parameters. Two sets are a candidate pair if all `rows` MinHash values match in any of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Banding:
        """Return the most selective banding within `max_hashes` that achieves `recall` at the similarity threshold."""
        for rows in range(max_hashes, 0, -1):
            collision_prob = threshold**rows
            bands = (
                1
                if collision_prob == 1
                else math.log1p(-recall) / math.log1p(-max(collision_prob, 1e-12))
            )
            if math.ceil(bands) * rows <= max_hashes:
                return cls(math.ceil(bands), rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def band_hashes(
        self, shingles: np.ndarray, offsets: np.ndarray, seed: int
    ) -> np.ndarray:
        """Return hashes with one row per text and one column per band. Each band uses different hash functions."""
        rng = np.random.default_rng(seed)
        values = (shingles >> 32).astype(np.uint32)
        permuted = np.empty(len(shingles), np.uint32)
        hashes = np.zeros((self.bands, len(offsets) - 1), np.uint64)
        for band in hashes:
            for multiplier, increment in rng.integers(
                0, 2**32, (self.rows, 2), np.uint32
            ):
                np.add(
                    np.multiply(values, multiplier | 1, out=permuted),
                    increment,
                    out=permuted,
                )
                band += np.minimum.reduceat(permuted, offsets[:-1]) * rng.integers(
                    0, 2**64, dtype=np.uint64
                )
        return hashes.T.view(np.int64)


class ShingleSetIndex:
    """Inverted index for computing the intersection size of a query set with each indexed set.

    Only each set's differences from the majority are stored: the rare shingles it contains and the common ones
    it is missing. Near-duplicates have few differences, so comparing against thousands costs about one addition each.
    """

    def __init__(self, shingle_sets: Sequence[np.ndarray]):
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        set_ids = np.repeat(np.arange(len(shingle_sets), dtype=np.int32), self._sizes)
        self._shingles, shingle_ids, counts = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        self._is_common = 2 * counts > len(shingle_sets)
        common_ids = np.flatnonzero(self._is_common)
        common_mask = self._is_common[shingle_ids]
        is_missing = np.ones((len(common_ids), len(shingle_sets)), bool)
        is_missing[
            np.searchsorted(common_ids, shingle_ids[common_mask]), set_ids[common_mask]
        ] = False
        missing_common_indices, missing_set_ids = np.nonzero(is_missing)

        order = np.argsort(
            np.concatenate(
                [shingle_ids[~common_mask], common_ids[missing_common_indices]]
            )
        )
        self._departing = np.concatenate([set_ids[~common_mask], missing_set_ids])[
            order
        ]
        self._lengths = np.where(self._is_common, len(shingle_sets) - counts, counts)
        self._starts = np.cumsum(self._lengths) - self._lengths

    def similarities(self, shingles: np.ndarray) -> np.ndarray:
        """Return the exact Jaccard similarity between `shingles` and each indexed set."""
        indices = np.minimum(
            self._shingles.searchsorted(shingles), len(self._shingles) - 1
        )
        indices = indices[self._shingles[indices] == shingles]
        is_common = self._is_common[indices]
        lengths = self._lengths[indices]
        signs = np.repeat(np.where(is_common, -1.0, 1.0), lengths)
        deltas = np.bincount(
            self._departing[concat_ranges(self._starts[indices], lengths)],
            signs,
            len(self._sizes),
        )
        intersection_sizes = is_common.sum() + deltas
        return intersection_sizes / (self._sizes + len(shingles) - intersection_sizes)
