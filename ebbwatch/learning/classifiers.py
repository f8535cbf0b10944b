"""Standalone classifiers, each fitted on the training set and used to score the test set."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ebbwatch.learning import settings
from ebbwatch.learning.bayes import NaiveBayes
from ebbwatch.learning.boosting import AdaBooster, BoostSettings, GradientBooster, boost
from ebbwatch.learning.early_stopping import (
    AUC,
    LOG_LOSS,
    StoppedFit,
    boost_each_until_stale,
)
from ebbwatch.learning.forests import grow_forests
from ebbwatch.learning.groves import ForestSettings
from ebbwatch.learning.linear import fit_logistic
from ebbwatch.learning.neighbors import nearest_neighbors, neighbor_votes
from ebbwatch.learning.scoring import predictions, margin_to_probability
from ebbwatch.learning.svm import svm_predictions
from ebbwatch.learning.training_data import TrainingData
from ebbwatch.learning.trees import BoostedTrees
from ebbwatch.operators.scaling import SCALED_FEATURES
from ebbwatch.runtime import spread

EARLY_STOPPED_BOOSTERS = ("regularized_boosting", "leafwise_boosting")


class FeatureImportance(NamedTuple):
    """A tree model's feature importance: the metric name and its value for each feature."""

    measure: str
    values: np.ndarray


class TreeFit(NamedTuple):
    """A tree model's test predictions and a callable that returns its feature importance."""

    predictions: DataFrame
    importance: Callable[[], FeatureImportance]


def predict_knn(data: TrainingData, k: int) -> DataFrame:
    neighbors = nearest_neighbors(
        data.scaler.apply(data.train), data.scaler.apply(data.test), k
    )
    return predictions(neighbor_votes(neighbors, [k]), col("score"))


def naive_bayes(data: TrainingData) -> DataFrame:
    return predictions(
        data.scaler.apply(data.test),
        NaiveBayes.fit(data.scaler.apply(data.train)).score(),
    )


def support_vector_machine(data: TrainingData, c: float = 1.0) -> DataFrame:
    return svm_predictions(
        data.scaler.apply(data.folded), data.scaler.apply(data.test), c, data.seed
    )


def predict_logistic_regression(data: TrainingData, c: float = 1.0) -> DataFrame:
    margin = fit_logistic(data.scaler.apply(data.train), SCALED_FEATURES, c)
    return predictions(data.scaler.apply(data.test), margin_to_probability(margin))


def fit_forest_classifier(data: TrainingData, params: ForestSettings) -> TreeFit:
    """Fit a decision tree, bagged trees or a random forest, depending on `params`."""
    forest = grow_forests(
        data.train.union(data.test), data.bins, [params], seed=data.seed
    )
    return TreeFit(
        predictions(forest.scores(), col("score")),
        lambda: FeatureImportance("impurity", _normalize(forest.gains())),
    )


def fit_adaboost(data: TrainingData) -> BoostedTrees:
    return boost(
        data.train,
        data.bins,
        [AdaBooster(settings.ADABOOST_STUMPS, settings.ADABOOST_LEARNING_RATE)],
        data.seed,
    )[0]


def fit_gradient_boosting(data: TrainingData, params: BoostSettings) -> BoostedTrees:
    return boost(data.train, data.bins, [GradientBooster(params)], data.seed)[0]


def predict_boosted(data: TrainingData, model: BoostedTrees) -> DataFrame:
    return predictions(spread(data.test), margin_to_probability(model.margin()))


def gradient_boosting(data: TrainingData, params: BoostSettings) -> DataFrame:
    return predict_boosted(data, fit_gradient_boosting(data, params))


def fit_early_stopped_boosters(
    data: TrainingData, names: Sequence[str] = EARLY_STOPPED_BOOSTERS
) -> dict[str, StoppedFit]:
    """Fit the named boosters with early stopping, sharing passes over the data."""
    configs = {
        "regularized_boosting": (settings.REGULARIZED_BOOSTING, AUC),
        "leafwise_boosting": (settings.LEAFWISE_BOOSTING, LOG_LOSS),
    }
    return dict(
        zip(names, boost_each_until_stale(data, [configs[name] for name in names]))
    )


def fit_levelwise_booster(data: TrainingData) -> StoppedFit:
    return fit_early_stopped_boosters(data, ["regularized_boosting"])[
        "regularized_boosting"
    ]


def fit_leafwise_booster(data: TrainingData) -> StoppedFit:
    return fit_early_stopped_boosters(data, ["leafwise_boosting"])["leafwise_boosting"]


def regularized_boosting(data: TrainingData, fit: StoppedFit | None = None) -> TreeFit:
    """Return predictions and mean-gain importance, reusing a `fit` from `fit_early_stopped_boosters` if given."""
    model = (fit or fit_levelwise_booster(data)).model
    counts, gains = model.split_totals()
    return _build_early_stopped_fit(
        data,
        model,
        FeatureImportance("gain", _normalize(gains / np.maximum(counts, 1))),
    )


def leafwise_boosting(data: TrainingData, fit: StoppedFit | None = None) -> TreeFit:
    """Return predictions and split-count importance, reusing a `fit` from `fit_early_stopped_boosters` if given."""
    model = (fit or fit_leafwise_booster(data)).model
    return _build_early_stopped_fit(
        data, model, FeatureImportance("splits", model.split_totals()[0])
    )


def stopped_boosters(
    data: TrainingData, names: Sequence[str] = EARLY_STOPPED_BOOSTERS
) -> dict[str, TreeFit]:
    """Fit the named early-stopped boosters in shared passes and return their predictions and feature importance."""
    predictors = dict(
        zip(EARLY_STOPPED_BOOSTERS, (regularized_boosting, leafwise_boosting))
    )
    return {
        name: predictors[name](data, fit)
        for name, fit in fit_early_stopped_boosters(data, names).items()
    }


def _build_early_stopped_fit(
    data: TrainingData, model: BoostedTrees, importance: FeatureImportance
) -> TreeFit:
    predictions_df = predict_boosted(data, model).withColumn(
        "tree_count", lit(len(model.trees))
    )
    return TreeFit(predictions_df, lambda: importance)


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / (values.sum() or 1)
