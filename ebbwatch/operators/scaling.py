"""Model input preprocessing: filtering incomplete rows, standardizing features and encoding segments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    collect_set,
    count,
    expr,
    lit,
    stddev_pop,
)

from ebbwatch.functions.numbers import double_literal, finite_sql
from ebbwatch.schemas import MODEL_FEATURES, SPLIT

SCALED_FEATURES = tuple(f"z_{name}" for name in MODEL_FEATURES)

# Models limit standardized features to this many standard deviations so that squaring them cannot overflow.
MAX_SCALED_MAGNITUDE = 1e100


def is_complete() -> Column:
    """Return a predicate that is true when all model features are non-null and finite."""
    return expr(f"({' AND '.join(map(finite_sql, MODEL_FEATURES))}) IS TRUE")


def filter_complete_rows(df: DataFrame) -> DataFrame:
    """Keep the rows usable for training, where all model features are non-null and finite."""
    return df.filter(is_complete())


@dataclass(frozen=True)
class Scaler:
    """Z-score scaler using the population standard deviation. MLlib's scaler uses the sample standard deviation."""

    means: Mapping[str, float]
    deviations: Mapping[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame, names: Sequence[str] = MODEL_FEATURES) -> Scaler:
        """Compute each feature's mean and standard deviation.

        Constant features get a standard deviation of 1. Comparing min and max detects them without rounding error.
        """
        mean_exprs = (
            f"IF(min({name}) < max({name}), avg({name}), coalesce(min({name}), 0))"
            for name in names
        )
        stddev_exprs = (
            f"IF(min({name}) < max({name}), stddev_pop({name}), 1)" for name in names
        )
        stats = train_df.selectExpr(
            f"array({', '.join(mean_exprs)})", f"array({', '.join(stddev_exprs)})"
        ).first()
        return cls(
            dict(zip(names, stats[0])),
            {name: stddev or 1.0 for name, stddev in zip(names, stats[1])},
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add a standardized `z_` column for each feature."""
        scaled_exprs = (
            f"({name} - {double_literal(mean)}) / {double_literal(self.deviations[name])} AS z_{name}"
            for name, mean in self.means.items()
        )
        return df.selectExpr("*", *scaled_exprs)


def compute_scaled_moments(scaled_df: DataFrame) -> DataFrame:
    """Compute the count, mean and population standard deviation of each standardized feature per split."""
    feature_cols = [
        col(z_name).alias(name) for name, z_name in zip(MODEL_FEATURES, SCALED_FEATURES)
    ]
    unpivoted_df = scaled_df.unpivot(SPLIT, feature_cols, "feature", "value")
    return unpivoted_df.groupBy(SPLIT, "feature").agg(
        count("value").alias("value_count"),
        avg("value").alias("scaled_mean"),
        stddev_pop("value").alias("scaled_deviation"),
    )


def get_distinct_segments(store_df: DataFrame) -> list[str]:
    """Return the distinct segments (at most six) in alphabetical order. A segment's index is its encoded value."""
    return sorted(store_df.agg(collect_set("rfm_segment")).first()[0])


def with_segment_code(store_df: DataFrame, segments: Sequence[str]) -> DataFrame:
    """Add `rfm_segment_encoded`, the segment's index in `segments`, or -1 if it is not listed."""
    position = array_position(
        lit(list(segments)).cast("array<string>"), col("rfm_segment")
    )
    return store_df.withColumn("rfm_segment_encoded", (position - 1).cast("int"))
