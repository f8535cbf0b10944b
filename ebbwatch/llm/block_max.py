"""Exact top-k search by block-max pruning (Mallia, Suel and Tonellotto 2024).

Each vector component is a term with an integer impact. A block is a range of consecutive documents, and its per-term
min and max impacts bound all of its scores. Blocks are scored by descending upper bound until no bound reaches the
k-th best score. Pruning is effective when documents with nearby ids are similar; the result is exact either way.
"""

from __future__ import annotations

from functools import cached_property, partial

import numpy as np
from pyspark.sql import DataFrame

from ebbwatch.llm import vector_search
from ebbwatch.llm.vector_search import TILE_COMPONENTS, TopK, filter_finite_vectors

_MAX_SCORE = 2**63 - 1
_MAX_COMPONENT = 2.0**256
# Integer addition and multiplication are exact in double precision up to this limit.
_EXACT_DOUBLE_LIMIT = 2.0**52

_as_integers = np.frompyfunc(int, 1, 1)


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: int = 1024,
    block_rows: int = 8,
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return each query's top k inner products of floor(scale * x) as `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query never matches its own id, and ties
    go to the smaller id. Rows with a null id, a null vector or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded, and scores are clamped to the
    64-bit range. The result is empty if there are no queries or no candidates.
    """
    build_index = partial(BlockIndex, scale=scale, block_rows=block_rows)
    return vector_search.search(
        filter_finite_vectors(vectors),
        filter_finite_vectors(queries),
        k,
        build_index,
        "long",
        tile_components,
    )


class BlockIndex:
    """A forward index per block, with each block's max and min impact per term."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, scale: int, block_rows: int
    ):
        self._scale = scale
        row_indices = np.arange(-(-len(ids) // block_rows) * block_rows).reshape(
            -1, block_rows
        )
        self._is_row = row_indices < len(ids)
        self._ids = ids.take(row_indices, mode="clip")
        self._forward = self._impacts(vectors).take(row_indices, axis=0, mode="clip")
        self._extremes = np.hstack(
            [self._forward.max(axis=1), self._forward.min(axis=1)]
        )
        self._largest = np.abs(self._extremes).max()

    def search(self, query: np.ndarray, top_hits: TopK) -> None:
        weights = self._impacts(query)
        forward_index = self._forward
        impact_bounds = self._extremes
        if np.abs(weights).sum() * self._largest > _EXACT_DOUBLE_LIMIT:
            weights, (forward_index, impact_bounds) = (
                _as_integers(weights),
                self._as_big_integers,
            )
        # For a negative weight, the minimum impact gives the upper bound.
        upper_bounds = _clip_scores(
            impact_bounds
            @ np.concatenate([np.maximum(weights, 0), np.minimum(weights, 0)])
        )
        pending_blocks = np.argsort(-upper_bounds)
        batch_size = 4
        while len(pending_blocks):
            if top_hits.floor is not None:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= top_hits.floor
                ]
            # Double the batch size to limit calls while scoring at most about twice as many blocks as necessary.
            blocks = pending_blocks[:batch_size]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 2 * batch_size
            scores = _clip_scores(
                forward_index[blocks].reshape(-1, len(weights)) @ weights
            )
            is_valid = self._is_row[blocks].ravel()
            top_hits.offer(self._ids[blocks].ravel()[is_valid], scores[is_valid])

    @cached_property
    def _as_big_integers(self) -> tuple[np.ndarray, np.ndarray]:
        return _as_integers(self._forward), _as_integers(self._extremes)

    def _impacts(self, values: np.ndarray) -> np.ndarray:
        return np.floor(np.clip(values, -_MAX_COMPONENT, _MAX_COMPONENT) * self._scale)


def _clip_scores(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, -_MAX_SCORE, _MAX_SCORE).astype(np.int64)
