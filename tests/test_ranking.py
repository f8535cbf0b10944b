import math
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import col, lit, ntile

from ebbwatch.functions.numbers import rounded_ratio
from ebbwatch.operators import metrics, ranking
from ebbwatch.schemas import ID, LABEL, create_small_df
from tests.helpers import pairwise_auc, to_sorted_tuples

few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)
tied_values = st.lists(
    st.integers(-3, 3) | st.integers(-1000, 1000), min_size=1, max_size=80
)


def make_values_df(spark, values: list[int]):
    rows = [(str(9990 + i), value, i % 2) for i, value in enumerate(values)]
    return create_small_df(spark, rows, {ID: "string", "value": "bigint", LABEL: "int"})


@few_examples
@given(values=tied_values)
@example(values=[1] * 23)
@example(values=[3, 1, 2])
def test_rank_buckets_match_single_partition_ntile(spark, values):
    df = make_values_df(spark, values)
    value_col = col("value")
    buckets = ranking.RankBuckets(
        df, lit(0), value_col, lambda sizes: {0: ranking.even_bucket_sizes(sizes[0], 5)}
    )
    ntiles_df = df.select(
        buckets.number(0, value_col) + 1, ntile(5).over(Window.orderBy(value_col, ID))
    )
    assert all(actual == expected for actual, expected in ntiles_df.collect())


@few_examples
@given(values=tied_values)
@example(values=[1, 2, 3, 100])
def test_quantiles_interpolate_linearly(spark, values):
    probs = [0, 0.25, 0.5, 0.75, 1]
    quantiles = ranking.exact_quantiles(
        make_values_df(spark, values), lit(0), col("value"), list(map(Decimal, probs))
    )
    assert list(map(float, quantiles[0])) == np.quantile(values, probs).tolist()


@few_examples
@given(values=tied_values.filter(lambda values: len(values) > 1))
def test_roc_auc_matches_pairwise_auc(spark, values):
    auc = (
        metrics.roc_auc(
            make_values_df(spark, values).selectExpr(LABEL, "double(value) AS score"),
            by=[],
        )
        .first()
        .roc_auc
    )
    assert auc == pytest.approx(pairwise_auc(np.arange(len(values)) % 2, values))


@few_examples
@given(
    pairs=st.lists(
        st.tuples(st.integers(-(10**12), 10**12), st.integers(1, 10**15)), min_size=1
    )
)
@example(pairs=[(1, 200), (-1, 200), (1, -200), (4_999_999_999_999, 10**15)])
def test_ratios_round_half_away_from_zero_without_double_rounding(spark, pairs):
    df = create_small_df(spark, pairs, {"top": "bigint", "bottom": "bigint"})
    for numerator, denominator, ratio in df.select(
        "*", rounded_ratio("top", "bottom", 2)
    ).collect():
        exact = Fraction(numerator, denominator)
        assert ratio * 100 == math.floor(abs(exact) * 100 + Fraction(1, 2)) * (
            1 if exact > 0 else -1
        )


def test_sequential_ids_have_no_gaps_across_uneven_partitions(spark):
    df = spark.range(0, 100, 1, 7).filter("id < 10 OR id > 60").toDF("value")
    rows_with_ids = sorted(
        to_sorted_tuples(ranking.with_sequential_ids(df, "id", first_id=5))
    )
    assert [row_id for row_id, _ in rows_with_ids] == list(range(5, 54))
