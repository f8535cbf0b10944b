import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from ebbwatch.learning import classifiers, saved_trees, settings
from ebbwatch.learning.shapley import Explainer
from ebbwatch.schemas import ID, MODEL_FEATURES
from tests import odd_tables
from tests.helpers import to_feature_label_arrays, read

SUBSETS = np.arange(2 ** len(MODEL_FEATURES))


@pytest.fixture(scope="module")
def rows(odd) -> pd.DataFrame:
    return read(odd, "model_inputs").to_pandas().set_index(ID)[list(MODEL_FEATURES)]


@pytest.fixture(scope="module")
def worths(rows) -> np.ndarray:
    """Compute the coalition value (expected model output) of every feature subset for each row."""

    def evaluate_subtree(tree: tuple, node: int) -> tuple[np.ndarray, int]:
        _, features, thresholds, leaf_values, leaf_weights = tree
        if node >= 15:
            return leaf_values[node - 15], leaf_weights[node - 15]
        (left, left_count), (right, right_count) = evaluate_subtree(
            tree, 2 * node + 1
        ), evaluate_subtree(tree, 2 * node + 2)
        branch_value = np.where(
            rows.to_numpy()[:, [features[node]]] <= thresholds[node], left, right
        )
        weighted_mean = (left * left_count + right * right_count) / (
            left_count + right_count
        )
        return (
            np.where(SUBSETS >> features[node] & 1, branch_value, weighted_mean),
            left_count + right_count,
        )

    return sum(evaluate_subtree(tree, 0)[0] for tree in odd_tables.make_tree_rows())


@pytest.fixture(scope="module")
def contributions(rows, worths) -> pd.DataFrame:
    """Compute exact Shapley values by brute force over all feature subsets."""
    shapley_values = {}
    for index, name in enumerate(MODEL_FEATURES):
        subsets_without = SUBSETS[SUBSETS >> index & 1 == 0]
        weights = [
            1 / (11 * math.comb(10, size)) for size in np.bitwise_count(subsets_without)
        ]
        shapley_values[name] = (
            worths[:, subsets_without | 1 << index] - worths[:, subsets_without]
        ) @ weights
    return pd.DataFrame(shapley_values, rows.index)


def test_model_round_trip_preserves_margins_and_shapley_values(spark, odd_data):
    model = classifiers.fit_gradient_boosting(
        odd_data, replace(settings.REGULARIZED_BOOSTING, tree_count=5)
    )
    reloaded = saved_trees.load_model(saved_trees.model_to_dataframe(spark, model))
    features = to_feature_label_arrays(odd_data.test)[0].T
    features[0, :5] = np.nan

    assert any(len(tree.splits) < 15 for tree in model.trees)
    assert list(reloaded.margins(features)) == list(model.margins(features))
    np.testing.assert_allclose(
        Explainer(reloaded).explain(features),
        Explainer(model).explain(features),
        atol=1e-12,
    )
