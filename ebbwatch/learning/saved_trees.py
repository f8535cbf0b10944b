"""Serialize a deployed boosted model as a table with one row per perfect binary tree of depth 4.

Nodes are indexed from 0 at the root, and node `i` has children `2i + 1` and `2i + 2`. Each row's arrays hold
the 15 splits and 16 leaves in that order.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ebbwatch.learning.trees import BoostedTrees, Split, Tree
from ebbwatch.schemas import SAVED_TREE, create_small_df

# Limit the model size because every task holds a full copy. This many trees take about 5 MB.
MAX_TREES = 10_000

_SPLITS_PER_TREE = 15


def load_model(model_df: DataFrame) -> BoostedTrees:
    rows = model_df.limit(MAX_TREES + 1).collect()
    if len(rows) > MAX_TREES:
        raise ValueError(f"a stored model may have {MAX_TREES} trees at most")
    trees = []
    for row in sorted(rows, key=lambda row: row.tree_no):
        splits = [
            Split(node, *condition)
            for node, condition in enumerate(zip(row.split_feature, row.split_value))
        ]
        values, weights = (
            np.array([0.0] * len(splits) + leaves)
            for leaves in (row.leaf_value, row.leaf_rows)
        )
        trees.append(Tree(row.tree_no, splits, values, weights))
    return BoostedTrees(trees)


def model_to_dataframe(spark: SparkSession, model: BoostedTrees) -> DataFrame:
    """Serialize a model with a maximum depth of 4 to a DataFrame that `load_model` can read.

    A leaf above the last level is padded with splits whose children each get its value and half its
    weight, so scores and explanations are unchanged. Weights are scaled by 16 to remain integers.
    """
    return create_small_df(spark, map(_tree_to_row, model.trees), SAVED_TREE)


def _tree_to_row(tree: Tree) -> tuple:
    split_idx_by_node = {
        split.node: split_idx for split_idx, split in enumerate(tree.splits)
    }
    padding = Split(0, 0, sys.float_info.max)
    splits, nodes = [], [(0, _SPLITS_PER_TREE + 1)]
    while len(splits) < _SPLITS_PER_TREE:
        node, scale = nodes[len(splits)]
        if node in split_idx_by_node:
            splits.append(tree.splits[split_idx_by_node[node]])
            nodes += [
                (2 * split_idx_by_node[node] + child_offset, scale)
                for child_offset in (1, 2)
            ]
        else:
            splits.append(padding)
            nodes += [(node, scale // 2)] * 2

    leaves = nodes[_SPLITS_PER_TREE:]
    if any(node in split_idx_by_node for node, _ in leaves):
        raise ValueError(f"tree {tree.number} is too deep to store")
    values = [float(tree.values[node]) for node, _ in leaves]
    weights = [max(int(tree.rows[node]), 1) * scale for node, scale in leaves]
    return (
        tree.number,
        [split.feature for split in splits],
        [split.threshold for split in splits],
        values,
        weights,
    )
