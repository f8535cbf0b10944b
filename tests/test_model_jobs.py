"""Tests for jobs that combine multiple models or pipeline stages."""

import csv
import math
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest

from ebbwatch.catalog import all_jobs
from ebbwatch.plans import scoring
from ebbwatch.plans.comparison import _build_boosting_chain
from ebbwatch.plans.end_to_end import churn_end_to_end
from ebbwatch.sources.tables import Target
from tests.helpers import (
    assert_same_rows,
    run_reference_query,
    read,
    sql,
    to_sorted_tuples,
    write,
)


def read_stage_records(target: str) -> dict[str, str]:
    """Return the JSON record of each completed stage, keyed by stage name."""
    records = {
        path.stem: path.read_text() for path in Path(target, "stages").glob("*.json")
    }
    return {name: record for name, record in records.items() if record != "{}"}


def test_boosting_chain_matches_standalone_jobs_and_skips_completed_models(
    odd_data, odd, few_trees
):
    chain = _build_boosting_chain(
        Target(odd_data.spark), lambda name: name != "gradient_boosting"
    )
    assert list(chain) == ["adaboost", "stochastic_boosting"]
    for name, fit in chain.items():
        assert_same_rows(fit(odd_data), all_jobs()[name](odd_data.spark, odd))


def test_weekly_forecast_covers_active_distributors_and_predicts_lower_churn_for_loyal_segments(
    spark, medium
):
    forecast_df = scoring.weekly_churn_forecast(spark, medium)
    active_clause = (
        "feature_store JOIN distributors USING (distributor_id) WHERE churned = 0"
    )
    totals_sql = f"SELECT country, rfm_segment, count(*), sum(spend_last_90d) FROM {active_clause} GROUP BY ALL"
    expected = sql(
        totals_sql, medium, feature_store=run_reference_query("feature_store", medium)
    )
    assert_same_rows(
        forecast_df.select(
            "country", "rfm_segment", "distributor_count", "spend_last_90d"
        ),
        expected,
    )

    totals = (
        forecast_df.drop("country")
        .toPandas()
        .groupby("rfm_segment")
        .sum()
        .astype(float)
    )
    churn_rates = totals.expected_lapses / totals.scored_count
    assert (
        0
        < churn_rates["Champions"]
        < churn_rates["Loyal"]
        < churn_rates["Needs Attention"]
        < 1
    )
    assert (totals.spend_at_risk <= totals.spend_last_90d).all()
