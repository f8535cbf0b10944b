"""Random splits with exact sizes: holdout set, validation set and cross-validation folds.

Rows are ordered by a seeded hash of their id and split at exact ranks. Unlike `randomSplit`, the assignment
therefore depends only on the seed, the ids and, for stratified splits, the labels.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, xxhash64

from ebbwatch.functions.numbers import percentage
from ebbwatch.operators.ranking import RankBuckets, GroupSizes, even_bucket_sizes
from ebbwatch.schemas import FOLD, ID, LABEL, SPLIT

SEED = 42
TEST_FRACTION = Fraction(1, 5)
VALIDATION_FRACTION = Fraction(1, 10)
FOLD_COUNT = 5


def draw(salt: str, seed: int = SEED) -> Column:
    """Return a seeded 64-bit hash of the distributor id. Different salts give independent pseudorandom values."""
    return xxhash64(lit(f"{salt}:{seed}"), ID)


def filter_train_rows(df: DataFrame) -> DataFrame:
    return df.filter(f"{SPLIT} = 'train'")


def test_rows(df: DataFrame) -> DataFrame:
    return df.filter(f"{SPLIT} = 'test'")


def with_holdout(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add `split_name`: 'test' for 20% of the rows (rounded up, not stratified), otherwise 'train'."""

    def get_bucket_sizes(sizes: GroupSizes) -> dict[int, list[int]]:
        return {
            group: _two_way_split_sizes(size, math.ceil(size * TEST_FRACTION))
            for group, size in sizes.items()
        }

    sort_key = draw("holdout", seed)
    buckets = RankBuckets(df, lit(0), sort_key, get_bucket_sizes)
    return df.withColumn(
        SPLIT, when(buckets.number(0, sort_key) == 0, "test").otherwise("train")
    )


def with_validation_role(train_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add `role_name`: 'validation' for 10% of the rows (rounded up, stratified by label), otherwise 'fit'."""

    def get_bucket_sizes(sizes: GroupSizes) -> dict[int, list[int]]:
        total = sum(sizes.values())
        val_size = math.ceil(total * VALIDATION_FRACTION)
        val_churned = round(Fraction(val_size * sizes.get(1, 0), max(total, 1)))
        return {
            label: _two_way_split_sizes(
                size, val_churned if label else val_size - val_churned
            )
            for label, size in sizes.items()
        }

    bucket = _assign_stratified_bucket(
        train_df, draw("validation", seed), get_bucket_sizes
    )
    return train_df.withColumn(
        "role_name", when(bucket == 0, "validation").otherwise("fit")
    )


def with_folds(
    train_df: DataFrame, num_folds: int = FOLD_COUNT, seed: int = SEED
) -> DataFrame:
    """Add a stratified `fold_no`. Fold sizes differ by at most 1, overall and within each label."""

    def get_bucket_sizes(sizes: GroupSizes) -> dict[int, list[int]]:
        # Assign the churned remainder rows starting after the folds that received the active remainder rows.
        return {
            label: even_bucket_sizes(size, num_folds, sizes.get(0, 0) if label else 0)
            for label, size in sizes.items()
        }

    return train_df.withColumn(
        FOLD, _assign_stratified_bucket(train_df, draw("folds", seed), get_bucket_sizes)
    )


def summarize_splits(df: DataFrame) -> DataFrame:
    """Return the row count and churn rate of each split."""
    counts_df = df.groupBy(SPLIT).agg(
        count("*").alias("row_count"), F.sum(LABEL).alias("churned_count")
    )
    return counts_df.withColumn(
        "churn_rate_pct", percentage("churned_count", "row_count")
    )


def _two_way_split_sizes(total_size: int, first_size: int) -> list[int]:
    return [first_size, total_size - first_size]


def _assign_stratified_bucket(
    df: DataFrame,
    sort_key: Column,
    get_bucket_sizes: Callable[[GroupSizes], Mapping[int, Sequence[int]]],
) -> Column:
    buckets = RankBuckets(df, col(LABEL), sort_key, get_bucket_sizes)
    return when(col(LABEL) == 1, buckets.number(1, sort_key)).otherwise(
        buckets.number(0, sort_key)
    )
