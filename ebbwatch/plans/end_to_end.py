"""End-to-end pipeline, from the raw sheets to a churn score for every distributor."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, when

from ebbwatch.catalog import job
from ebbwatch.learning import classifiers, settings
from ebbwatch.learning.saved_trees import model_to_dataframe
from ebbwatch.learning.scoring import margin_to_probability
from ebbwatch.operators import metrics, splits
from ebbwatch.operators.audits import require
from ebbwatch.operators.scaling import is_complete
from ebbwatch.plans.classifiers import load_training_data
from ebbwatch.plans.features import publish_feature_store, read_sales, write_features
from ebbwatch.plans.loading import store_ledger
from ebbwatch.plans.preparation import store_training_set
from ebbwatch.plans.scoring import load_inputs_and_model
from ebbwatch.plans.stages import Stages
from ebbwatch.schemas import ID, LABEL, MODEL, SPLIT
from ebbwatch.sources import files
from ebbwatch.sources.tables import SHEET_TABLES, Target, read_sheets


@job
def churn_end_to_end(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    stage: str | None = None,
) -> DataFrame:
    """Load the sheets, build features and the training set, fit the recommended model and score all distributors.

    Each stage reads the stored output of the previous stage. A rerun with the same target resumes at the
    first incomplete or stale stage. Pass `stage` (load, features, store, prepare, train or score) to force
    only that stage to run and return its main table.
    """
    output = Target(spark, target)
    pipeline = {
        "load": (
            "order_lines",
            lambda: store_ledger(read_sheets(spark, source), output),
        ),
        "features": (
            "distributor_features",
            lambda: write_features(read_sales(spark, output.folder), output),
        ),
        "store": (
            "feature_store",
            lambda: publish_feature_store(output.read("distributor_features"), output),
        ),
        "prepare": (
            "model_inputs",
            lambda: store_training_set(output.read("feature_store"), output),
        ),
        "train": ("saved_trees", partial(_train, output)),
        "score": ("churn_scores", partial(_score, output)),
    }
    if stage and stage not in pipeline:
        raise ValueError(
            f"there is no stage {stage!r}; choose from {', '.join(pipeline)}"
        )

    stages = Stages(output)
    version = " ".join(
        files.version(spark, files.table_path(source, name)) for name in SHEET_TABLES
    )
    for name, (table_name, stage_fn) in pipeline.items():
        if name == stage:
            stages.run(name, version, stage_fn)
            break
        version = (
            stages.output_version(name, version)
            if stage
            else stages.ensure(name, version, stage_fn)
        )
        require(version is not None, f"stage {name} has to finish before stage {stage}")
    return output.read(table_name)


def _train(target: Target) -> None:
    model = classifiers.fit_gradient_boosting(
        load_training_data(target.spark, target.folder), settings.STOCHASTIC_BOOSTING
    )
    saved_trees_df = target.replace(
        "saved_trees", model_to_dataframe(target.spark, model)
    )
    require(
        saved_trees_df.count() == settings.STOCHASTIC_BOOSTING.tree_count,
        "the saved model lacks some of its trees",
    )


def _score(target: Target) -> None:
    inputs_df, model = load_inputs_and_model(target.spark, target.folder)
    scored_df = inputs_df.select(
        ID,
        SPLIT,
        when(is_complete(), margin_to_probability(model.margin())).alias("score"),
    )
    store_df = target.read("feature_store").select(ID, "monetary", "rfm_segment", LABEL)
    churn_scores_df = target.replace(
        "churn_scores",
        store_df.join(scored_df, ID).selectExpr("*", "int(score > 0.5) AS prediction"),
    )

    test_df = (
        splits.test_rows(churn_scores_df)
        .filter("score IS NOT NULL")
        .withColumn(MODEL, lit("stochastic_boosting"))
    )
    report = target.report(
        "churn_scores",
        test_metrics=target.replace(
            "test_metrics", metrics.build_leaderboard(test_df).drop("place")
        ),
        scored_rows=churn_scores_df.groupBy().count(),
        store_rows=store_df.groupBy().count(),
    )
    require(
        report["scored_rows"] == report["store_rows"],
        "not every distributor of the store has a score row",
    )
