"""Holdout quality tests for the classifiers at full settings, using at least 1,000 test and 4,000 training rows."""

import pytest

from ebbwatch.catalog import all_jobs
from ebbwatch.plans.classifiers import load_training_data
from ebbwatch.schemas import MODEL_FEATURES
from tests.helpers import to_pandas_by_id, pairwise_auc, read

FORESTS = ("decision_tree", "bagged_trees", "random_forest")
BOOSTERS = (
    "adaboost",
    "gradient_boosting",
    "stochastic_boosting",
    "regularized_boosting",
    "leafwise_boosting",
)


def best_single_feature_auc(pdf, min_rows: int) -> float:
    assert len(pdf) >= min_rows
    return max(
        abs(pairwise_auc(pdf.churned, pdf[feature]) - 0.5) + 0.5
        for feature in MODEL_FEATURES
    )


def assert_beats_every_feature(scored_pdf, test_pdf) -> None:
    assert scored_pdf.churned.equals(test_pdf.churned)
    assert scored_pdf.score.between(0, 1).all()
    assert pairwise_auc(scored_pdf.churned, scored_pdf.score) > best_single_feature_auc(
        test_pdf, 1000
    )


@pytest.fixture(scope="module")
def data(spark, medium):
    return load_training_data(spark, medium)


@pytest.mark.parametrize("name", ["rbf_svm", *FORESTS])
def test_model_auc_exceeds_best_single_feature(spark, medium, data, name):
    assert_beats_every_feature(
        to_pandas_by_id(all_jobs()[name](spark, medium)), to_pandas_by_id(data.test)
    )


def test_end_to_end_auc_is_comparable_to_best_single_feature(spark, large, target):
    scores = to_pandas_by_id(all_jobs()["churn_end_to_end"](spark, large, target)).score
    test_pdf = to_pandas_by_id(load_training_data(spark, target).test)
    assert (
        pairwise_auc(test_pdf.churned, scores[test_pdf.index])
        >= best_single_feature_auc(test_pdf, 1000) - 0.04
    )
