"""Test the forecast reports and the saved model's score explanations against pandas reference implementations."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from ebbwatch.plans import reports, scoring
from tests.helpers import read_json_document, read, sql, to_sorted_tuples, write


def expected_bin_numbers(values: pd.Series, bin_count: int) -> pd.Series:
    return (2 * values.rank() - 1) * bin_count // (2 * len(values)) + 1


def test_monthly_review_forecast_beats_chance_and_approximates_actual_churn(
    spark, large, target
):
    review_pdf = scoring.monthly_model_review(spark, large, target).toPandas()
    assert (
        read_json_document(target, "run_reports/monthly_model_review")["metrics"][0][
            "roc_auc"
        ]
        > 0.65
    )
    assert float(review_pdf.expected_lapses.sum()) == pytest.approx(
        review_pdf.actual_lapses.sum(), rel=0.1
    )
