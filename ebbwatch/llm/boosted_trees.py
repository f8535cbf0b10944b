"""Gradient-boosted trees with calibrated probabilities, for a labelled sample that fits in memory."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from ebbwatch.llm.factorization import sigmoid

BINS = 48
LEAF_L2 = 1.0


class Tree(NamedTuple):
    """A perfect binary tree. Node i has children 2i+1 and 2i+2; values above the threshold `cuts[i]` go right."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def values(self, samples: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(samples), np.int64)
        row_indices = np.arange(len(samples))
        for _ in range(len(self.cuts).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (samples[row_indices, self.features[nodes]] > self.cuts[nodes])
            )
        return self.leaves[nodes - len(self.cuts)]


@dataclass(frozen=True)
class Booster:
    trees: tuple[Tree, ...]
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, samples: np.ndarray) -> np.ndarray:
        return sum(
            (tree.values(samples) for tree in self.trees), np.zeros(len(samples))
        )

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.margins(samples) + self.intercept)

    def calibrated(self, samples: np.ndarray, labels: np.ndarray) -> Booster:
        """Fit Platt scaling (Platt 1999) on held-out samples, using smoothed targets and Newton's method."""
        positives = labels.sum()
        negatives = (~labels).sum()
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        design_matrix = np.column_stack([self.margins(samples), np.ones(len(samples))])
        coefficients = np.zeros(2)
        for _ in range(25):
            probs = sigmoid(design_matrix @ coefficients)
            hessian = design_matrix.T @ (
                design_matrix * (probs * (1 - probs))[:, None]
            ) + 1e-6 * np.eye(2)
            coefficients -= np.linalg.solve(
                hessian, design_matrix.T @ (probs - targets)
            )
        return replace(
            self, slope=float(coefficients[0]), intercept=float(coefficients[1])
        )


def fit(
    samples: np.ndarray,
    labels: np.ndarray,
    tree_count: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> Booster:
    """Train a model by second-order boosting on log loss, using histogram-based split finding."""
    bin_edges = np.stack([_compute_bin_edges(column) for column in samples.T])
    bin_ids = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)],
        axis=1,
    )
    bin_ids += np.arange(len(bin_edges)) * BINS
    margins, trees = np.zeros(len(samples)), []
    for _ in range(tree_count):
        probs = sigmoid(margins)
        tree = _grow_tree(
            bin_ids, bin_edges, labels - probs, probs * (1 - probs), depth
        )
        trees.append(tree._replace(leaves=learning_rate * tree.leaves))
        margins += trees[-1].values(samples)
    return Booster(tuple(trees))


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges, evenly spaced by rank over the distinct values and ending with infinity."""
    distinct = np.append(np.unique(column), np.inf)
    return distinct[np.linspace(0, len(distinct) - 1, BINS).round().astype(int)]


def _grow_tree(
    bin_ids: np.ndarray,
    bin_edges: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> Tree:
    """Grow a tree level by level. `bin_ids` holds each row's bin per feature, numbered globally across features."""
    nodes = np.zeros(len(bin_ids), np.int64)
    row_indices = np.arange(len(bin_ids))
    splits_by_level = []
    histogram_weights = [
        np.repeat(values, len(bin_edges)) for values in (residuals, hessians)
    ]
    for level in range(depth):
        histogram_indices = (nodes[:, None] * bin_edges.size + bin_ids).ravel()
        cum_resid, cum_hess = (
            np.bincount(histogram_indices, values, bin_edges.size << level)
            .reshape(-1, *bin_edges.shape)
            .cumsum(axis=2)
            for values in histogram_weights
        )
        gain = cum_resid**2 / (cum_hess + LEAF_L2) + (
            cum_resid[..., -1:] - cum_resid
        ) ** 2 / (cum_hess[..., -1:] - cum_hess + LEAF_L2)
        best_splits = gain.reshape(1 << level, -1).argmax(axis=1)
        nodes = 2 * nodes + (
            bin_ids[row_indices, best_splits[nodes] // BINS] > best_splits[nodes]
        )
        splits_by_level.append(best_splits)
    splits = np.concatenate(splits_by_level)
    leaves = np.bincount(nodes, residuals, 1 << depth) / (
        np.bincount(nodes, hessians, 1 << depth) + LEAF_L2
    )
    return Tree(splits // BINS, bin_edges.ravel()[splits], leaves)
