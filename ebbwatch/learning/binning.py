"""Quantile binning for tree models: compute candidate split thresholds and map features to bin indices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, posexplode

from ebbwatch.operators.ranking import aggregate_by_quantile_bin
from ebbwatch.runtime import run_in_parallel
from ebbwatch.schemas import FOLD, MODEL_FEATURES

BIN_COUNT = 64


@dataclass(frozen=True)
class Bins:
    """Ascending thresholds per feature. A value is in bin `b` or below if it is at or below threshold `b`."""

    thresholds: Sequence[Sequence[float]]

    @classmethod
    def fit(cls, train_df: DataFrame) -> Bins:
        """Fit roughly equal-frequency bins. Exact ranks over all rows make the result independent of partitioning."""
        values_df = train_df.select(
            posexplode(array(*MODEL_FEATURES)).alias("feature", "value")
        )
        bins_df = aggregate_by_quantile_bin(values_df, ["feature"], "value", BIN_COUNT)
        ranges = sorted(bins_df.select("feature", "lowest", "highest").collect())
        if not ranges:
            raise ValueError("there are no train rows to fit on")

        thresholds = [[] for _ in MODEL_FEATURES]
        for (feature, _, bin_max), (next_feature, next_bin_min, _) in zip(
            ranges, ranges[1:]
        ):
            if feature == next_feature:
                thresholds[feature].append(_rounded_midpoint(bin_max, next_bin_min))
        return cls(thresholds)

    def apply(self, values: np.ndarray) -> np.ndarray:
        """Return bin indices for a matrix of shape (n_features, n_samples)."""
        return np.stack(
            [
                np.searchsorted(edges, row).astype(np.uint8)
                for edges, row in zip(self.thresholds, values)
            ]
        )

    def without(self, held_out_fold: int) -> Bins:
        """Return the bins to use when the given fold is held out."""
        return self

    def lines(self, held_out_fold: int) -> slice:
        """Return the feature-axis slice of the `apply` output to use when the given fold is held out."""
        return slice(None)


@dataclass(frozen=True)
class FoldBins:
    """Bins for each held-out fold, fitted only on the remaining folds. Can be used in place of `Bins`."""

    by_fold: Mapping[int, Bins]

    @classmethod
    def fit(cls, train_df: DataFrame, held_out_folds: Sequence[int]) -> FoldBins:
        fit_tasks = (
            partial(Bins.fit, train_df.filter(col(FOLD) != fold))
            for fold in held_out_folds
        )
        return cls(
            dict(
                zip(held_out_folds, run_in_parallel(train_df.sparkSession, *fit_tasks))
            )
        )

    def apply(self, values: np.ndarray) -> np.ndarray:
        return np.concatenate([bins.apply(values) for bins in self.by_fold.values()])

    def without(self, held_out_fold: int) -> Bins:
        return self.by_fold[held_out_fold]

    def lines(self, held_out_fold: int) -> slice:
        start = list(self.by_fold).index(held_out_fold) * len(MODEL_FEATURES)
        return slice(start, start + len(MODEL_FEATURES))


def _rounded_midpoint(lower: float, upper: float) -> float:
    """Return the midpoint, rounded to keep floating-point noise out of printed rules."""
    midpoint = float(f"{lower / 2 + upper / 2:.12g}")
    return midpoint if lower <= midpoint < upper else lower
