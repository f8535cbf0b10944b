"""Training and test sets, with cached preprocessing shared across models."""

from __future__ import annotations

import threading
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ebbwatch.learning.binning import Bins, FoldBins
from ebbwatch.learning.blocks import TEST_FOLD
from ebbwatch.operators import splits
from ebbwatch.operators.scaling import Scaler, filter_complete_rows
from ebbwatch.schemas import FOLD


class _locked_cached_property(cached_property):
    """A thread-safe cached property that is computed only once, even under concurrent access."""

    def __init__(self, func: Callable):
        super().__init__(func)
        self._computing = threading.Lock()

    def __get__(self, instance: object, owner: type | None = None):
        with self._computing:
            return super().__get__(instance, owner)


class TrainingData:
    """Model inputs, excluding rows with missing features. Preprocessing is fitted on the training set only."""

    def __init__(self, model_inputs: DataFrame, seed: int = splits.SEED):
        self.spark = model_inputs.sparkSession
        self.seed = seed
        self.rows = filter_complete_rows(model_inputs)
        self.train = splits.filter_train_rows(self.rows).withColumn(FOLD, lit(0))
        self.test = splits.test_rows(self.rows).withColumn(FOLD, lit(TEST_FOLD))

    @_locked_cached_property
    def scaler(self) -> Scaler:
        return Scaler.fit(self.train)

    @_locked_cached_property
    def bins(self) -> Bins:
        return Bins.fit(self.train)

    @_locked_cached_property
    def folded(self) -> DataFrame:
        """The training set with cross-validation folds assigned."""
        return splits.with_folds(self.train, seed=self.seed)

    @_locked_cached_property
    def fold_bins(self) -> FoldBins:
        """Bins for cross-validation, with each fold's thresholds fitted on the other folds only."""
        return FoldBins.fit(self.folded, range(splits.FOLD_COUNT))

    @_locked_cached_property
    def with_roles(self) -> DataFrame:
        """The training set, split into 'fit' and 'validation' rows for early stopping."""
        return splits.with_validation_role(self.train, self.seed)
