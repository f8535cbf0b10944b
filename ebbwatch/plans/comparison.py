"""Model comparison job: tune, fit and evaluate all 14 classifiers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import cache, partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, lit

from ebbwatch.catalog import job
from ebbwatch.learning import classifiers, ensembles, settings, tuning
from ebbwatch.learning.blocks import TEST_FOLD
from ebbwatch.learning.boosting import AdaBooster, GradientBooster, boost
from ebbwatch.learning.classifiers import TreeFit
from ebbwatch.learning.explanations import importance_table
from ebbwatch.learning.groves import ForestSettings
from ebbwatch.learning.training_data import TrainingData
from ebbwatch.learning.trees import BoostedTrees
from ebbwatch.operators import metrics
from ebbwatch.plans.classifiers import load_training_data
from ebbwatch.plans.evaluation import publish_leaderboard
from ebbwatch.plans.stages import Stages
from ebbwatch.runtime import run_in_parallel
from ebbwatch.schemas import FOLD, MODEL, SCORED_ROW, conform_to_schema
from ebbwatch.sources import files
from ebbwatch.sources.tables import Target

# A stage returns sweep results or test predictions, a fitted tree model, or a forest hyperparameter search.
StageResult = DataFrame | TreeFit | tuning.Search
StageChain = dict[str, Callable[[TrainingData], StageResult]]

_SEARCH_STAGES = ("forest_grid_search", "forest_random_search")
_ALWAYS_EXPLAINED = ("decision_tree", "regularized_boosting", "leafwise_boosting")


@job
def model_comparison(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Tune and fit 14 classifiers on the training set, and rank them on the test set.

    Writes each model's predictions and tuning results, the evaluation tables and the leaderboard to `target`.
    A rerun with the same target and input fits only the models that did not finish.
    """
    output = Target(spark, target)
    data = load_training_data(spark, source)
    stages = Stages(output)
    input_version = files.version(spark, files.table_path(source, "model_inputs"))

    def run_stage(name: str, fit: Callable[[TrainingData], StageResult]) -> None:
        stages.ensure(
            name, input_version, lambda: _write_stage_result(name, fit(data), output)
        )

    def run_chain(chain: StageChain) -> None:
        for name, fit in chain.items():
            run_stage(name, fit)

    def is_pending(name: str) -> bool:
        return stages.output_version(name, input_version) is None

    chains = (
        *_build_stage_chains(output),
        _build_boosting_chain(output, is_pending),
        _build_early_stopping_chain(is_pending),
    )
    run_in_parallel(spark, *(partial(run_chain, chain) for chain in chains))
    return _evaluate_models(output)


def _build_stage_chains(target: Target) -> list[StageChain]:
    """Build chains of named stages that can run independently of one another."""

    def get_best_params(sweep_name: str) -> Row:
        return target.read(f"tuning/{sweep_name}").filter("is_best").first()

    def predict_with_best_k(data: TrainingData) -> DataFrame:
        return classifiers.predict_knn(data, get_best_params("knn_k_sweep").k)

    def fit_with_best_depth(
        tree_settings: ForestSettings, data: TrainingData
    ) -> TreeFit:
        return classifiers.fit_forest_classifier(
            data,
            replace(
                tree_settings, max_depth=get_best_params("tree_depth_sweep").max_depth
            ),
        )

    return [
        {"stacked_ensemble": ensembles.stack},
        {
            "gaussian_nb": classifiers.naive_bayes,
            "cascade_classifier": ensembles.cascade,
        },
        {
            "svm_c_sweep": tuning.sweep_svm_penalty,
            "rbf_svm": classifiers.support_vector_machine,
        },
        {"knn_k_sweep": tuning.sweep_neighbor_count, "knn_scores": predict_with_best_k},
        {
            "tree_depth_sweep": tuning.sweep_tree_depth,
            "decision_tree": partial(fit_with_best_depth, settings.DECISION_TREE),
            "bagged_trees": partial(fit_with_best_depth, settings.BAGGED_TREES),
        },
        {
            "forest_grid_search": tuning.search_forest_grid,
            "forest_random_search": tuning.search_forests_at_random,
        },
    ]


def _build_boosting_chain(
    target: Target, is_pending: Callable[[str], bool]
) -> StageChain:
    """Build stages for the boosters with a fixed number of rounds. Pending boosters share each pass over the data."""
    boosters = {
        "adaboost": AdaBooster(
            settings.ADABOOST_STUMPS, settings.ADABOOST_LEARNING_RATE
        ),
        "gradient_boosting": GradientBooster(settings.GRADIENT_BOOSTING),
        "stochastic_boosting": GradientBooster(settings.STOCHASTIC_BOOSTING),
    }
    pending = list(filter(is_pending, boosters))

    @cache
    def fit_models(data: TrainingData) -> dict[str, BoostedTrees]:
        return dict(
            zip(
                pending,
                boost(
                    data.train,
                    data.bins,
                    [boosters[name] for name in pending],
                    data.seed,
                ),
            )
        )

    def predict(name: str, data: TrainingData) -> DataFrame:
        model = fit_models(data)[name]
        target.replace(f"{name}_errors", model.staged_errors(data.rows))
        return classifiers.predict_boosted(data, model)

    return {name: partial(predict, name) for name in pending}


def _build_early_stopping_chain(is_pending: Callable[[str], bool]) -> StageChain:
    """Build stages for the boosters with early stopping. Pending boosters share each pass over the data."""
    pending = list(filter(is_pending, classifiers.EARLY_STOPPED_BOOSTERS))
    fit_models = cache(partial(classifiers.stopped_boosters, names=pending))

    def get_fit_result(name: str, data: TrainingData) -> TreeFit:
        return fit_models(data)[name]

    return {name: partial(get_fit_result, name) for name in pending}


def _write_stage_result(name: str, stage_result: StageResult, target: Target) -> None:
    match stage_result:
        case tuning.Search(results_df, best_fit):
            _write_stage_result(name, results_df, target)
            _write_stage_result(name, best_fit, target)
        case TreeFit(predictions_df, get_importance):
            _write_stage_result(name, predictions_df, target)
            target.replace(
                f"importance/{name}",
                importance_table(target.spark, {name: get_importance()}),
            )
        case results_df if "cv_auc" in results_df.columns:
            target.replace(f"tuning/{name}", results_df)
        case predictions_df:
            score = col("score") if "score" in predictions_df.columns else lit(None)
            scored_df = predictions_df.withColumns(
                {MODEL: lit(name), FOLD: lit(TEST_FOLD), "score": score}
            )
            target.replace(
                f"predictions/{name}", conform_to_schema(scored_df, SCORED_ROW)
            )


def _evaluate_models(target: Target) -> DataFrame:
    """Write the evaluation tables from the stored predictions, and return the leaderboard."""
    scored_df = target.replace(
        "scored_rows", _read_stage_outputs(target, "predictions")
    )
    report_fns = metrics.confusion_counts, metrics.per_class_report, metrics.roc_points
    leaderboard_df, *_ = run_in_parallel(
        target.spark,
        partial(publish_leaderboard, metrics.build_leaderboard(scored_df), target),
        *(
            partial(target.replace, report_fn.__name__, report_fn(scored_df))
            for report_fn in report_fns
        ),
    )
    best_search = (
        leaderboard_df.filter(col(MODEL).isin(*_SEARCH_STAGES))
        .orderBy(desc("roc_auc"), desc(MODEL))
        .first()
    )
    include_importance = col(MODEL).isin(*_ALWAYS_EXPLAINED, best_search[MODEL])
    target.replace(
        "feature_importance",
        _read_stage_outputs(target, "importance").filter(include_importance),
    )
    return leaderboard_df


def _read_stage_outputs(target: Target, folder: str) -> DataFrame:
    stage_names = files.list_names(target.spark, f"{target.folder}/{folder}")
    return target.spark.read.parquet(
        *(f"{target.folder}/{folder}/{name}" for name in stage_names)
    )
