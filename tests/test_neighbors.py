import numpy as np
import pytest
from ebbwatch.operators.scaling import SCALED_FEATURES
from ebbwatch.plans.classifiers import approx_neighbors, load_training_data
from ebbwatch.schemas import ID
from tests.helpers import to_pandas_by_id, to_sorted_tuples


def squared_distances(train_pdf, query_pdf) -> np.ndarray:
    """Return squared distances from each query row to each training row, or infinity for pairs in the same fold."""
    squared = sum(
        (query_pdf[name].to_numpy()[:, None] - train_pdf[name].to_numpy()) ** 2
        for name in SCALED_FEATURES
    )
    return np.where(
        query_pdf.fold_no.to_numpy()[:, None] == train_pdf.fold_no.to_numpy(),
        np.inf,
        squared,
    )


def nearest_positions(train_pdf, query_pdf, k: int) -> np.ndarray:
    return np.argsort(squared_distances(train_pdf, query_pdf).round(9), kind="stable")[
        :, :k
    ]


def test_approx_neighbors_have_exact_distances_and_high_recall(spark, medium):
    data = load_training_data(spark, medium)
    train_pdf, test_pdf = (
        to_pandas_by_id(data.scaler.apply(df)) for df in (data.train, data.test)
    )
    distances = np.sqrt(squared_distances(train_pdf, test_pdf))
    neighbors_pdf = (
        approx_neighbors(spark, medium)
        .toArrow()
        .to_pandas()
        .sort_values([ID, "neighbor_no"])
    )
    positions = train_pdf.index.get_indexer(neighbors_pdf.neighbor_id).reshape(
        len(test_pdf), 21
    )

    reported_distances = neighbors_pdf.distance.to_numpy().reshape(positions.shape)
    np.testing.assert_allclose(
        reported_distances, np.take_along_axis(distances, positions, axis=1)
    )
    assert (np.diff(reported_distances) >= 0).all() and (
        np.diff(np.sort(positions)) > 0
    ).all()
    assert (reported_distances <= np.sort(distances)[:, [20]] + 1e-9).mean() > 0.95
