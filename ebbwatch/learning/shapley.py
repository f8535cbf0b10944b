"""Exact SHAP values for boosted trees, marginalizing absent features by each branch's cover (training row count).

This uses the value function of path-dependent TreeSHAP (Lundberg et al., 2018). A leaf's contribution depends
only on which of its path conditions a row satisfies, so it is precomputed once and looked up for every row.
"""

from __future__ import annotations

import math
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from ebbwatch.learning.scoring import matrix_udf
from ebbwatch.learning.trees import BoostedTrees, Tree
from ebbwatch.schemas import MODEL_FEATURES


class _PathCondition(NamedTuple):
    """A path's condition on one feature: split and direction bitmasks, and the fraction of rows that satisfy it."""

    asked: int = 0
    expected: int = 0
    share: float = 1.0


class _Leaf:
    """Precomputed leaf contributions. `table` has a row per path feature and a column per satisfied subset."""

    def __init__(self, value: float, conditions: dict[int, _PathCondition]):
        self.features = list(conditions)
        self.asked = np.array(
            [condition.asked for condition in conditions.values()], np.intp
        )
        self.expected = np.array(
            [condition.expected for condition in conditions.values()], np.intp
        )
        cover_fractions = np.array(
            [condition.share for condition in conditions.values()]
        )
        self.mean_output = float(value * cover_fractions.prod())
        self.table = value * _unit_leaf_shapley_values(cover_fractions)


class Explainer:
    """TreeSHAP explainer. A row's margin equals `base_value` plus the sum of its contributions."""

    def __init__(self, model: BoostedTrees):
        self._trees = [(tree, _extract_leaves(tree)) for tree in model.trees]
        self.base_value = math.fsum(
            leaf.mean_output for _, leaves in self._trees for leaf in leaves
        )

    def contributions(self) -> Column:
        """Return an array column of feature contributions in log-odds, in `MODEL_FEATURES` order."""
        return matrix_udf(self.explain, MODEL_FEATURES, "array<double>")

    def explain(self, features: np.ndarray) -> np.ndarray:
        """Compute SHAP values. Rows with the same split outcomes in a tree share a single lookup."""
        totals = np.zeros(features.shape[::-1])
        for tree, leaves in self._trees:
            split_masks = np.zeros(
                len(totals), np.min_scalar_type(2 ** len(tree.splits) - 1)
            )
            for split in reversed(tree.splits):
                split_masks += split_masks + (
                    features[split.feature] <= split.threshold
                )
            unique_masks, _, inverse_indices = np.unique(
                split_masks, return_index=True, return_inverse=True
            )
            totals += _look_up(leaves, unique_masks.astype(np.intp)).take(
                inverse_indices, axis=0
            )
        return totals.T


def _look_up(leaves: list[_Leaf], split_masks: np.ndarray) -> np.ndarray:
    """Return one row of contributions per bitmask, where bit `k` is set if split `k` goes left."""
    contributions = np.zeros((len(MODEL_FEATURES), len(split_masks)))
    for leaf in leaves:
        is_satisfied = split_masks & leaf.asked[:, None] == leaf.expected[:, None]
        contributions[leaf.features] += leaf.table[
            :, 2 ** np.arange(len(leaf.features)) @ is_satisfied
        ]
    return contributions.T.copy()


def _extract_leaves(tree: Tree) -> list[_Leaf]:
    cover = np.array(tree.rows, float)
    for i, split in reversed(list(enumerate(tree.splits))):
        cover[split.node] = cover[2 * i + 1] + cover[2 * i + 2]
    leaf_paths = {0: {}}
    for i, split in enumerate(tree.splits):
        conditions = leaf_paths.pop(split.node)
        mask, expected, fraction = conditions.get(split.feature, _PathCondition())
        for child, is_left in ((2 * i + 1, 1), (2 * i + 2, 0)):
            condition = _PathCondition(
                mask | 1 << i,
                expected | is_left << i,
                fraction * cover[child] / cover[split.node],
            )
            leaf_paths[child] = conditions | {split.feature: condition}
    return [
        _Leaf(tree.values[leaf], conditions) for leaf, conditions in leaf_paths.items()
    ]


def _unit_leaf_shapley_values(cover_fractions: np.ndarray) -> np.ndarray:
    """Compute the Shapley values of a leaf with value 1, for every subset of satisfied path conditions.

    A feature's value is its marginal contribution averaged over t from 0 to 1, where every other feature is
    present with probability t (Owen, 1972). This is a polynomial in t, which the quadrature integrates exactly.
    """
    satisfied, probabilities, weights = _subsets_and_quadrature(len(cover_fractions))
    effects = satisfied - cover_fractions[:, None]
    factors = cover_fractions[:, None, None] + effects[..., None] * probabilities
    return effects * ((factors.prod(axis=0) / factors) @ weights)


@cache
def _subsets_and_quadrature(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    points, weights = np.polynomial.legendre.leggauss(size // 2 + 1)
    return (
        np.arange(2**size) >> np.arange(size)[:, None] & 1,
        (points + 1) / 2,
        weights / 2,
    )
