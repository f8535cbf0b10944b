import tracemalloc
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from ebbwatch.learning.binning import BIN_COUNT
from tests.helpers import to_feature_label_arrays, to_sorted_tuples


def impurity(labels: np.ndarray, criterion: str) -> float:
    probs = np.array([p for p in (labels.mean(), 1 - labels.mean()) if p])
    return len(labels) * (
        1 - probs @ probs if criterion == "gini" else -probs @ np.log(probs)
    )


def test_bins_are_balanced_and_tied_values_get_their_own_bin(odd_data):
    train_features, _ = to_feature_label_arrays(odd_data.train)
    assert odd_data.bins.thresholds[7] == []
    assert odd_data.bins.thresholds[9] == [1.5, 2.5, 3.5, 4.5]
    tied_bin_size, *other_bin_sizes = sorted(
        np.bincount(odd_data.bins.apply(train_features.T)[4]), reverse=True
    )
    assert tied_bin_size == np.unique_counts(train_features[:, 4]).counts.max()
    assert max(other_bin_sizes) < 2 * len(train_features) / BIN_COUNT
