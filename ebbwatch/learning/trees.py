"""Gradient-boosted tree models, either trained in-process or loaded from a table, and their scoring logic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ebbwatch.learning.blocks import either, columns_to_matrix
from ebbwatch.learning.scoring import matrix_udf
from ebbwatch.runtime import ship_package
from ebbwatch.schemas import FOLD, LABEL, MODEL_FEATURES, SPLIT


class Split(NamedTuple):
    node: int
    feature: int
    threshold: float
    gain: float = 0.0


@dataclass(frozen=True)
class Tree:
    """A decision tree where split `k` routes values <= its threshold to node `2k + 1` and the rest to `2k + 2`.

    NaN goes to `2k + 2`. `values` and `rows` hold each leaf's log-odds contribution and its weight in training
    rows, indexed by node id.
    """

    number: int
    splits: Sequence[Split]
    values: np.ndarray
    rows: np.ndarray

    def output(self, features: np.ndarray) -> np.ndarray:
        """Return each row's leaf value, evaluating splits bottom-up to select the left or right subtree's leaf."""
        index_type = np.min_scalar_type(len(self.values)).type
        leaf_ids = {}
        for split_idx, split in reversed(list(enumerate(self.splits))):
            left, right = (
                leaf_ids.pop(child, index_type(child))
                for child in (2 * split_idx + 1, 2 * split_idx + 2)
            )
            leaf_ids[split.node] = either(
                features[split.feature] <= split.threshold, left, right
            )
        return (
            self.values.take(leaf_ids[0])
            if leaf_ids
            else np.full(features.shape[1], self.values[0])
        )


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose outputs sum to the margin (the log-odds of churn)."""

    trees: Sequence[Tree]

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (tree.output(features) for tree in self.trees), np.zeros(features.shape[1])
        )

    def staged_margins(self, features: np.ndarray) -> Iterator[np.ndarray]:
        return accumulate(tree.output(features) for tree in self.trees)

    def margin(self) -> Column:
        return matrix_udf(self.margins, MODEL_FEATURES, "double")

    def margins_by_round(self, base_margin_col: str, skipped_rounds: int) -> Column:
        """Return an array column of per-round margins, accumulated from `base_margin_col`, after `skipped_rounds`."""

        def compute_staged_margins(columns: np.ndarray) -> np.ndarray:
            staged = accumulate(
                (tree.output(columns[1:]) for tree in self.trees), initial=columns[0]
            )
            return np.stack(list(islice(staged, skipped_rounds + 1, None)))

        return matrix_udf(
            compute_staged_margins, (base_margin_col, *MODEL_FEATURES), "array<double>"
        )

    def staged_errors(self, df: DataFrame) -> DataFrame:
        """Return the error rate per dataset split and boosting round. Tasks emit counts, not per-row margins."""
        ship_package(df.sparkSession)
        schema = f"{SPLIT} string, tree_no bigint, row_count bigint, wrong_rows bigint"
        counts = df.select(SPLIT, LABEL, *MODEL_FEATURES).mapInArrow(
            self._count_errors, schema
        )
        totals = counts.groupBy(SPLIT, "tree_no").agg(
            F.sum("row_count").alias("row_count"),
            F.sum("wrong_rows").alias("wrong_rows"),
        )
        return totals.withColumn("error_rate", col("wrong_rows") / col("row_count"))

    def split_totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the split count and total gain for each feature."""
        counts, gains = np.zeros((2, len(MODEL_FEATURES)))
        for split in (split for tree in self.trees for split in tree.splits):
            counts[split.feature] += 1
            gains[split.feature] += split.gain
        return counts, gains

    def _count_errors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        row_counts, error_counts = Counter(), Counter()
        for batch in batches:
            for split_name in batch[SPLIT].unique().to_pylist():
                subset = batch.filter(pc.equal(batch[SPLIT], split_name))
                features = columns_to_matrix(subset[name] for name in MODEL_FEATURES)
                labels = subset[LABEL].to_numpy()
                for tree, margins in zip(self.trees, self.staged_margins(features)):
                    row_counts[split_name, tree.number] += len(subset)
                    error_counts[split_name, tree.number] += np.count_nonzero(
                        (margins > 0) != labels
                    )
        if row_counts:
            columns = zip(
                *((*key, row_counts[key], error_counts[key]) for key in row_counts)
            )
            yield pa.record_batch(
                list(map(list, columns)),
                names=[SPLIT, "tree_no", "row_count", "wrong_rows"],
            )


def out_of_fold_margin(models: Mapping[int, BoostedTrees]) -> Column:
    """Return each row's margin from the model trained with that row's fold held out."""

    def compute_margins(columns: np.ndarray) -> np.ndarray:
        folds = columns[0]
        features = columns[1:]
        result = np.full(columns.shape[1], np.nan)
        for fold, model in models.items():
            result[folds == fold] = model.margins(
                features.compress(folds == fold, axis=1)
            )
        return result

    return matrix_udf(compute_margins, (FOLD, *MODEL_FEATURES), "double")
