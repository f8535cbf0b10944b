"""Production scoring jobs that use the saved boosted model or retrain on the latest transactions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, expr, lit

from ebbwatch.catalog import job
from ebbwatch.functions.labels import CHURN_DAYS
from ebbwatch.learning import classifiers, settings
from ebbwatch.learning.explanations import with_main_reasons
from ebbwatch.learning.risk_model import RiskModel
from ebbwatch.learning.saved_trees import load_model
from ebbwatch.learning.scoring import margin_to_probability
from ebbwatch.learning.training_data import TrainingData
from ebbwatch.learning.trees import BoostedTrees
from ebbwatch.operators import features, metrics, reports, segments
from ebbwatch.operators.capping import Caps
from ebbwatch.plans.features import load_feature_store, resolve_as_of_date, read_sales
from ebbwatch.runtime import run_in_parallel, materialize, spread
from ebbwatch.schemas import (
    ID,
    LABEL,
    MODEL,
    MODEL_FEATURES,
    MODEL_INPUT,
    SPLIT,
    conform_to_schema,
)
from ebbwatch.sources.tables import Target, read_table


@job
def saved_model_scores(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Score every row of `model_inputs` with the saved model, overwriting the previous run's scores."""
    inputs_df, model = load_inputs_and_model(spark, source)
    margins_df = inputs_df.select(ID, model.margin().alias("margin"))
    scored_df = margins_df.withColumns(
        {
            "score": margin_to_probability(col("margin")),
            "prediction": expr("int(margin > 0)"),
        }
    )
    return Target(spark, target).replace("model_scores", scored_df)


@job
def staged_error(spark: SparkSession, source: str) -> DataFrame:
    """Compute the saved model's train and test error after each boosting iteration."""
    inputs_df, model = load_inputs_and_model(spark, source)
    return model.staged_errors(inputs_df)


@job
def daily_risk_scoring(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Train a naive Bayes model on churn in the past 90 days, and flag currently active distributors at risk.

    The model and scores are stored by snapshot date, so a rerun overwrites only that date's output.
    """
    output = Target(spark, target)
    sales = read_sales(spark, source)
    snapshot_date = features.get_snapshot_date_iso(sales)
    labeled_df, active_df = _build_forecast_inputs(sales, features.day(snapshot_date))
    output.save_document(
        f"risk_models/{snapshot_date}",
        RiskModel.fit(labeled_df, Caps.fit(labeled_df)).to_document(),
    )

    model = RiskModel.from_document(
        output.load_document(f"risk_models/{snapshot_date}")
    )
    scored_df = (
        model.with_score(active_df)
        .filter("score IS NOT NULL")
        .withColumn("snapshot_date", features.day(snapshot_date))
    )
    flagged_df = scored_df.selectExpr(
        ID,
        "snapshot_date",
        "recency_days",
        "rfm_segment",
        "score",
        "score > 0.5 AS at_risk",
    )
    history_df = output.replace_partitions("risk_scores", flagged_df, "snapshot_date")
    return history_df.filter(col("snapshot_date") == features.day(snapshot_date))


@job
def weekly_churn_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecast churn among active distributors and the spend at risk in each market, using a random forest.

    The model is trained on churn in the past 90 days. Returns one row per country and segment.
    """
    sales = read_sales(spark, source)
    labeled_df, active_df = _build_forecast_inputs(
        sales, features.get_snapshot_date_column(sales)
    )
    predictions = classifiers.fit_forest_classifier(
        _build_out_of_time_split(labeled_df, active_df), settings.RANDOM_FOREST
    ).predictions
    scored_df = active_df.join(predictions.select(ID, "score"), ID, "left")
    return reports.build_churn_forecast(
        scored_df, read_table(spark, source, "distributors")
    )


@job
def monthly_model_review(
    spark: SparkSession, source: str, target: str | None = None, bands: int = 10
) -> DataFrame:
    """Backtest the recommended model: train on data available 90 days ago and evaluate on subsequent churn.

    Writes the predictions and their metrics, and returns expected versus actual churn per score band.
    """
    output = Target(spark, target)
    sales = read_sales(spark, source)
    as_of_date = resolve_as_of_date(sales, None)
    train_df, test_df = run_in_parallel(
        spark,
        partial(
            _build_forward_labeled_features, sales, date_sub(as_of_date, CHURN_DAYS)
        ),
        partial(_build_forward_labeled_features, sales, as_of_date),
    )
    predictions = classifiers.gradient_boosting(
        _build_out_of_time_split(train_df, test_df), settings.STOCHASTIC_BOOSTING
    )
    saved_predictions = output.replace(
        "review_predictions", predictions.withColumn(MODEL, lit("stochastic_boosting"))
    )
    output.report(
        "monthly_model_review",
        metrics=metrics.build_leaderboard(saved_predictions).drop("place"),
    )
    return reports.evaluate_forecast(saved_predictions, bands)


@job
def account_risk_briefs(spark: SparkSession, source: str) -> DataFrame:
    """Score every active distributor with the saved model and list the top contributing features for sales teams.

    Features are computed from the latest order lines, so no prior preprocessing or training run is required.
    """
    active_df = load_feature_store(spark, source).filter(f"{LABEL} = 0")
    inputs_df = spread(
        active_df.withColumns(
            {name: col(name).cast("double") for name in MODEL_FEATURES}
        )
    )
    explained_df = with_main_reasons(
        inputs_df, load_model(read_table(spark, source, "saved_trees"))
    )
    enriched_df = explained_df.join(
        read_table(spark, source, "distributors").select(ID, "country"), ID, "left"
    )
    return enriched_df.select(
        ID,
        "country",
        "rfm_segment",
        "recency_days",
        "spend_last_90d",
        "score",
        "main_risk",
        "main_strength",
    )


def load_inputs_and_model(
    spark: SparkSession, source: str
) -> tuple[DataFrame, BoostedTrees]:
    return spread(read_table(spark, source, "model_inputs")), load_model(
        read_table(spark, source, "saved_trees")
    )


def _build_forecast_inputs(sales: DataFrame, snapshot_date: Column) -> list[DataFrame]:
    """Return forward-labelled features from 90 days ago and feature store rows for currently active distributors."""

    def build_active_features() -> DataFrame:
        store_df = segments.feature_store(
            materialize(features.distributor_features(sales, snapshot_date))
        )
        return materialize(store_df.filter(f"{LABEL} = 0"))

    return run_in_parallel(
        sales.sparkSession,
        partial(
            _build_forward_labeled_features, sales, date_sub(snapshot_date, CHURN_DAYS)
        ),
        build_active_features,
    )


def _build_forward_labeled_features(sales: DataFrame, as_of: Column) -> DataFrame:
    """Build point-in-time model features at `as_of`, labelled by churn in the following 90 days."""
    labeled_df = materialize(features.forward_labeled_features(sales, as_of))
    return segments.with_rfm_scores(labeled_df).withColumn(
        LABEL, col("churned_next_90d")
    )


def _build_out_of_time_split(
    earlier_df: DataFrame, later_df: DataFrame
) -> TrainingData:
    """Use active distributors from the earlier snapshot for training and those from the later one for scoring.

    Recency is not a model feature, so training on already churned distributors would overestimate churn.
    """
    train_df, test_df = (
        conform_to_schema(
            df.filter(col("recency_days") <= CHURN_DAYS).withColumn(
                SPLIT, lit(split_name)
            ),
            MODEL_INPUT,
        )
        for df, split_name in ((earlier_df, "train"), (later_df, "test"))
    )
    return TrainingData(train_df.union(test_df))
