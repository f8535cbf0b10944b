"""Build margin, score and prediction columns from fitted models."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, exp, expr

from ebbwatch.learning.blocks import columns_to_matrix
from ebbwatch.runtime import ship_package
from ebbwatch.schemas import ID, LABEL


def matrix_udf(
    func: Callable[[np.ndarray], np.ndarray], columns: Sequence[str], return_type: str
) -> Column:
    """Apply `func` as an Arrow UDF, passing each batch as a matrix of shape (n_columns, n_samples).

    A result of shape (n_outputs, n_samples) becomes an array column with n_outputs elements per row.
    """

    def evaluate_batch(*inputs: pa.Array) -> pa.Array:
        result = func(columns_to_matrix(inputs))
        if result.ndim == 1:
            return pa.array(result)
        return pa.ListArray.from_arrays(
            np.arange(result.shape[1] + 1, dtype=np.int32) * len(result),
            result.T.ravel(),
        )

    ship_package(SparkSession.active())
    # Mark the UDF as nondeterministic to prevent filter pushdown from evaluating the model twice.
    return arrow_udf(evaluate_batch, return_type).asNondeterministic()(*columns)


def margin_to_probability(margin: Column) -> Column:
    """Convert log-odds to a probability with the sigmoid function."""
    return 1 / (1 + exp(-margin))


def predictions(df: DataFrame, score: Column) -> DataFrame:
    """Select the id, label and `score`, and add a `prediction` that is 1 when the score exceeds 0.5."""
    return df.select(ID, LABEL, score.alias("score")).withColumn(
        "prediction", expr("int(score > 0.5)")
    )
