"""Hyperparameters and search spaces for the compared models."""

from __future__ import annotations

from dataclasses import replace

from ebbwatch.learning.boosting import BoostSettings
from ebbwatch.learning.groves import ForestSettings
from ebbwatch.learning.tree_growth import TreeSettings
from ebbwatch.schemas import MODEL_FEATURES

# Effectively unlimited depth.
MAX_TREE_DEPTH = 30

_ENTROPY_TREE = ForestSettings(
    max_depth=6, features_per_split=len(MODEL_FEATURES), impurity="entropy"
)
DECISION_TREE = replace(
    _ENTROPY_TREE, tree_count=1, sample_share=None, min_leaf_rows=5, min_split_rows=10
)
BAGGED_TREES = replace(_ENTROPY_TREE, tree_count=50, sample_share=0.8)
RANDOM_FOREST = ForestSettings(tree_count=200, max_depth=10, features_per_split=3)

ADABOOST_STUMPS = 200
ADABOOST_LEARNING_RATE = 0.1

_RESIDUAL_TREE = TreeSettings(max_depth=4, max_leaves=16, second_order=False)
GRADIENT_BOOSTING = BoostSettings(_RESIDUAL_TREE, tree_count=200, rate=0.05)
STOCHASTIC_BOOSTING = replace(GRADIENT_BOOSTING, row_share=0.8)

# Second-order boosters used in the stacking and cascade ensembles: 200 trees on all features.
LEVELWISE_BASE = BoostSettings(
    TreeSettings(max_depth=4, max_leaves=16, l2=1.0, min_leaf_curvature=1.0),
    row_share=0.8,
)
LEAFWISE_BASE = BoostSettings(
    TreeSettings(
        max_depth=MAX_TREE_DEPTH,
        max_leaves=31,
        min_leaf_rows=20,
        min_leaf_curvature=1e-3,
    )
)

# The standalone variants use L1/L2 regularization, feature subsampling and early stopping.
REGULARIZED_BOOSTING, LEAFWISE_BOOSTING = (
    replace(
        base,
        tree=replace(base.tree, l1=0.1, l2=1.0),
        tree_count=1000,
        feature_share=0.8,
    )
    for base in (LEVELWISE_BASE, LEAFWISE_BASE)
)

# Inclusive probability thresholds for high-confidence predictions.
CONFIDENT_ACTIVE = 0.2
CONFIDENT_CHURN = 0.8

NEIGHBOR_COUNTS = range(3, 22, 2)
SVM_PENALTIES = (0.1, 1.0, 10.0, 100.0)
SVM_SWEEP_FOLDS = 3
TREE_DEPTHS = range(2, 20)

# Number of features (out of 11) considered per split for each feature subset strategy.
FEATURE_RULES = {"sqrt": 3, "log2": 3, "0.3": 3, "0.5": 5}

FOREST_GRID = {
    "max_depth": (10, 20, None),
    "feature_rule": ("sqrt", "log2"),
    "min_leaf_rows": (1, 5),
    "tree_count": (100, 200, 300),
}

FOREST_SEARCH_ITERATIONS = 20
FOREST_RANGES = {
    "tree_count": range(100, 500),
    "max_depth": (5, 10, 20, 30, None),
    "feature_rule": tuple(FEATURE_RULES),
    "min_leaf_rows": range(1, 10),
    "min_split_rows": range(2, 20),
}
