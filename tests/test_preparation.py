import math

import numpy as np
import pandas as pd
import pytest

from ebbwatch.operators import splits
from ebbwatch.schemas import ID, LABEL, create_small_df
from tests.helpers import to_pandas_by_id, to_sorted_tuples


def make_labeled_df(spark, active_count: int, churned_count: int):
    rows = [
        (str(i), int(i >= active_count)) for i in range(active_count + churned_count)
    ]
    return create_small_df(spark, rows, {ID: "string", LABEL: "int"})


@pytest.mark.parametrize(("active", "churned"), [(1, 0), (0, 7), (3, 3), (2889, 2989)])
def test_splits_have_exact_sizes(spark, active, churned):
    labeled_df = make_labeled_df(spark, active, churned)
    total = active + churned
    splits_pdf = to_pandas_by_id(
        splits.with_folds(splits.with_validation_role(splits.with_holdout(labeled_df)))
    )
    assert (splits_pdf.split_name == "test").sum() == math.ceil(total / 5)

    validation_pdf = splits_pdf[splits_pdf.role_name == "validation"]
    assert len(validation_pdf) == math.ceil(total / 10)
    assert abs(validation_pdf.churned.sum() - len(validation_pdf) * churned / total) < 1
    for subset in (
        splits_pdf,
        splits_pdf[splits_pdf.churned == 0],
        splits_pdf[splits_pdf.churned == 1],
    ):
        assert np.ptp(np.bincount(subset.fold_no, minlength=5)) <= 1


def test_holdout_assignment_depends_on_seed_not_row_or_id_order(spark):
    labeled_df = make_labeled_df(spark, 500, 500)
    baseline = to_sorted_tuples(splits.with_holdout(labeled_df))
    assert (
        to_sorted_tuples(splits.with_holdout(labeled_df.repartition(7, LABEL)))
        == baseline
    )
    assert to_sorted_tuples(splits.with_holdout(labeled_df, seed=1)) != baseline
    assert (
        400
        < np.mean([int(row_id) for row_id, _, split in baseline if split == "test"])
        < 600
    )
