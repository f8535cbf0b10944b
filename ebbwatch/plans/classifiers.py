"""Jobs that fit one classifier on the training split of `model_inputs` and predict on its test split.

Rows with missing features are skipped. `score` is the churn probability and `prediction` is the predicted class.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from ebbwatch.catalog import job
from ebbwatch.learning import classifiers, ensembles, settings
from ebbwatch.learning.neighbors import (
    APPROXIMATE_REACH,
    NEIGHBOR_COUNT,
    nearest_neighbors,
)
from ebbwatch.learning.training_data import TrainingData
from ebbwatch.schemas import ID
from ebbwatch.sources.tables import Target, read_table


@job
def knn_scores(spark: SparkSession, source: str, k: int = NEIGHBOR_COUNT) -> DataFrame:
    """Score each test row by the churn rate of its exact k nearest neighbors in the training set."""
    return classifiers.predict_knn(load_training_data(spark, source), k)


@job
def approx_neighbors(
    spark: SparkSession,
    source: str,
    k: int = NEIGHBOR_COUNT,
    reach: float = APPROXIMATE_REACH,
) -> DataFrame:
    """Find the approximate k nearest training rows for each test row, scanning fewer cells than the exact search."""
    data = load_training_data(spark, source)
    neighbors_df = nearest_neighbors(
        data.scaler.apply(data.train), data.scaler.apply(data.test), k, reach
    )
    neighbor_no = row_number().over(
        Window.partitionBy(ID).orderBy("distance", "neighbor_id")
    )
    return neighbors_df.select(
        ID,
        neighbor_no.alias("neighbor_no"),
        "neighbor_id",
        "neighbor_churned",
        "distance",
    )


@job
def gaussian_nb(spark: SparkSession, source: str) -> DataFrame:
    """Predict churn with Gaussian naive Bayes."""
    return classifiers.naive_bayes(load_training_data(spark, source))


@job
def rbf_svm(spark: SparkSession, source: str, c: float = 1.0) -> DataFrame:
    """Predict churn with an RBF-kernel support vector classifier and calibrated probabilities."""
    return classifiers.support_vector_machine(load_training_data(spark, source), c)


@job
def logistic_regression(spark: SparkSession, source: str, c: float = 1.0) -> DataFrame:
    """Predict churn with regularized logistic regression."""
    return classifiers.predict_logistic_regression(load_training_data(spark, source), c)


@job
def decision_tree(
    spark: SparkSession, source: str, max_depth: int = settings.DECISION_TREE.max_depth
) -> DataFrame:
    """Predict churn with a single decision tree using the entropy criterion."""
    tree_settings = replace(settings.DECISION_TREE, max_depth=max_depth)
    return classifiers.fit_forest_classifier(
        load_training_data(spark, source), tree_settings
    ).predictions


@job
def bagged_trees(
    spark: SparkSession, source: str, max_depth: int = settings.BAGGED_TREES.max_depth
) -> DataFrame:
    """Predict churn with 50 bagged decision trees using the entropy criterion."""
    tree_settings = replace(settings.BAGGED_TREES, max_depth=max_depth)
    return classifiers.fit_forest_classifier(
        load_training_data(spark, source), tree_settings
    ).predictions


@job
def random_forest(spark: SparkSession, source: str) -> DataFrame:
    """Predict churn with a random forest of 200 trees."""
    return classifiers.fit_forest_classifier(
        load_training_data(spark, source), settings.RANDOM_FOREST
    ).predictions


@job
def adaboost(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Predict churn with AdaBoost on 200 decision stumps, and write the training and test error per round."""
    data = load_training_data(spark, source)
    model = classifiers.fit_adaboost(data)
    Target(spark, target).replace("adaboost_errors", model.staged_errors(data.rows))
    return classifiers.predict_boosted(data, model)


@job
def gradient_boosting(spark: SparkSession, source: str) -> DataFrame:
    """Predict churn with 200 gradient-boosted trees, each fitted on the full training set."""
    return classifiers.gradient_boosting(
        load_training_data(spark, source), settings.GRADIENT_BOOSTING
    )


@job
def stochastic_boosting(spark: SparkSession, source: str) -> DataFrame:
    """Predict churn with the recommended model: gradient boosting with 80% row subsampling per tree."""
    return classifiers.gradient_boosting(
        load_training_data(spark, source), settings.STOCHASTIC_BOOSTING
    )


@job
def regularized_boosting(spark: SparkSession, source: str) -> DataFrame:
    """Predict churn with regularized second-order boosting, grown level-wise with early stopping on validation AUC."""
    return classifiers.regularized_boosting(
        load_training_data(spark, source)
    ).predictions


@job
def leafwise_boosting(spark: SparkSession, source: str) -> DataFrame:
    """Predict churn with regularized second-order boosting, grown leaf-wise with early stopping on validation log loss."""
    return classifiers.leafwise_boosting(load_training_data(spark, source)).predictions


@job
def stacked_ensemble(spark: SparkSession, source: str) -> DataFrame:
    """Predict churn with a logistic regression stacked on the out-of-fold scores of a forest and two boosters."""
    return ensembles.stack(load_training_data(spark, source))


@job
def cascade_classifier(spark: SparkSession, source: str) -> DataFrame:
    """Classify high-confidence rows with naive Bayes and route the rest to a boosted model."""
    return ensembles.cascade(load_training_data(spark, source))


@job
def cascade_routing(spark: SparkSession, source: str) -> DataFrame:
    """Count the test rows routed to each stage of the cascade."""
    return ensembles.stage_sizes(gaussian_nb(spark, source))


def load_training_data(spark: SparkSession, source: str) -> TrainingData:
    return TrainingData(read_table(spark, source, "model_inputs"))
