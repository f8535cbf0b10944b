"""Approximate nearest neighbour search with an LSH forest (Bawa, Condie and Ganesan 2005).

Each tree is a sorted array of long hashes with one bit per random hyperplane, so rows that share a prefix form a
contiguous slice. A query descends to its longest matching prefix and then ascends all trees in lockstep. It stops
once a row scoring as high as its k-th result would have been found with the target probability (Aumueller et al.
2019). Recall therefore needs no tuning: easy queries terminate early, and hard ones scan more candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists

from ebbwatch.llm import vector_search
from ebbwatch.llm.arrays import concat_ranges
from ebbwatch.llm.vector_search import TILE_COMPONENTS, TopK, filter_finite_vectors

HASH_BITS = 40

# Sized so that a batch of candidates fits in the CPU cache.
_ROWS_PER_BATCH = 2048


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    trees: int = 96,
    seed: int = 42,
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return each query's approximate top k by inner product: `query_id`, `rank`, `vec_id` and the exact `score`.

    Every row is indexed, and each true neighbour is found with a probability of at least `recall`. If a query has
    k or fewer candidates, all of them are returned.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query never matches its own id, and ties
    go to the smaller id. Rows with a null id, a null or zero vector, or a null or non-finite component are dropped.
    Duplicate ids are resolved by keeping the greatest vector. Shorter vectors are zero-padded. The result is empty
    if there are no queries or no candidates.
    """
    valid_dfs = (
        filter_finite_vectors(df).filter(exists("embedding", lambda x: x != 0))
        for df in (vectors, queries)
    )
    build_index = partial(HashForest, recall=recall, trees=trees, seed=seed)
    return vector_search.search(*valid_dfs, k, build_index, "double", tile_components)


class HashForest:
    """An LSH forest with all trees concatenated in one sorted array. Each key is a tree index followed by a hash."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, recall: float, trees: int, seed: int
    ):
        self._ids = ids
        self._vectors = vectors
        self._recall = recall
        self._lengths, self._directions = _normalize_vectors(vectors)
        self._shortest, self._longest = self._lengths.min(), self._lengths.max()
        self._planes = np.random.default_rng(seed).standard_normal(
            (trees * HASH_BITS, vectors.shape[1]), np.float32
        )
        self._roots = np.arange(trees) << HASH_BITS
        keys = np.empty((trees, len(ids)), np.int64)
        rows = np.empty((trees, len(ids)), np.int32)
        for tree, planes in enumerate(np.split(self._planes, trees)):
            hashes = self._roots[tree] | _pack_sign_bits(self._directions @ planes.T)
            rows[tree] = order = np.argsort(hashes)
            keys[tree] = hashes[order]
        self._keys = keys.ravel()
        self._rows = rows.ravel()

    def search(self, query: np.ndarray, top_k: TopK) -> None:
        query_norm, unit_query = _normalize_vectors(query)
        for depth, rows in self.ascend(unit_query):
            for start in range(0, len(rows), _ROWS_PER_BATCH):
                candidates = self._promising(
                    rows[start : start + _ROWS_PER_BATCH],
                    unit_query,
                    query_norm,
                    top_k.floor,
                )
                # Unlike a matrix product, einsum sums every row in the same order, so equal vectors tie exactly.
                top_k.offer(
                    self._ids[candidates],
                    np.einsum("ij,j->i", self._vectors[candidates], query),
                )
            if (
                top_k.floor is not None
                and self._chance_found(top_k.floor, query_norm, depth) >= self._recall
            ):
                return

    def ascend(self, unit_query: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield decreasing prefix lengths, each with the unseen rows that match the query's prefix in any tree."""
        keys = self._roots | _pack_sign_bits(self._planes @ unit_query)
        starts = ends = self._keys.searchsorted(keys)
        seen = np.zeros(len(self._ids), bool)
        depth = self._longest_match(keys, starts)
        while True:
            suffix_bits = HASH_BITS - depth
            first_keys = keys >> suffix_bits << suffix_bits
            lower = self._keys.searchsorted(first_keys)
            upper = self._keys.searchsorted(first_keys + (1 << suffix_bits))
            new_positions = concat_ranges(
                np.concatenate([lower, ends]),
                np.concatenate([starts - lower, upper - ends]),
            )
            starts, ends, was_seen = lower, upper, seen.copy()
            seen.put(self._rows.take(new_positions), True)
            yield depth, np.flatnonzero(seen != was_seen)
            if seen.all():
                return
            # Skip levels while the slices are nearly empty, since per-step overhead dominates the scan cost.
            depth = max(
                depth - (3 if len(new_positions) < _ROWS_PER_BATCH // 4 else 1), 0
            )

    def _promising(
        self,
        rows: np.ndarray,
        unit_query: np.ndarray,
        query_norm: float,
        min_score: float | None,
    ) -> np.ndarray:
        """Return the rows that could reach `min_score`, based on a float32 cosine plus its rounding error bound."""
        if min_score is None:
            return rows
        cosines = (
            self._directions.take(rows, axis=0) @ unit_query
            + (len(unit_query) + 4) * np.finfo(np.float32).eps
        )
        return rows[cosines * self._lengths.take(rows) * query_norm >= min_score]

    def _longest_match(self, keys: np.ndarray, insertion_points: np.ndarray) -> int:
        """Return the longest matching prefix length in any tree. The best match is adjacent to an insertion point."""
        min_xor = min(
            (self._keys.take(insertion_points + offset, mode="clip") ^ keys).min()
            for offset in (-1, 0)
        )
        return HASH_BITS - int(min_xor).bit_length()

    def _chance_found(self, score: float, query_norm: float, depth: int) -> float:
        """Return the minimum probability that a row with this score matches `depth` prefix bits in some tree."""
        norm_product = query_norm * (self._longest if score > 0 else self._shortest)
        cosine = (
            min(max(score / norm_product, -1.0), 1.0)
            if 0 < norm_product < math.inf
            else -1.0
        )
        return 1 - (1 - (1 - math.acos(cosine) / math.pi) ** depth) ** len(self._roots)


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return L2 norms and float32 unit vectors. Scaling first prevents overflow and underflow when squaring."""
    scales = np.abs(vectors).max(axis=-1, keepdims=True)
    scaled_norms = np.linalg.norm(vectors / scales, axis=-1, keepdims=True)
    return (scales * scaled_norms)[..., 0], (vectors / scales / scaled_norms).astype(
        np.float32
    )


def _pack_sign_bits(projections: np.ndarray) -> np.ndarray:
    """Pack the signs of each group of `HASH_BITS` projections into one integer."""
    signs = np.packbits(projections > 0).reshape(-1, HASH_BITS // 8)
    padded_bytes = np.zeros((len(signs), 8), np.uint8)
    padded_bytes[:, : HASH_BITS // 8] = signs
    return padded_bytes.view("<i8").ravel()
