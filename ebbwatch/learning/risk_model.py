"""Deployable naive Bayes model, serialized with its outlier caps and scaler as a single document."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from ebbwatch.functions.columns import with_columns_no_inline
from ebbwatch.learning.bayes import NaiveBayes
from ebbwatch.operators.capping import Caps
from ebbwatch.operators.scaling import Scaler, filter_complete_rows, is_complete
from ebbwatch.schemas import MODEL_FEATURES

NO_CAPS = Caps({})


@dataclass(frozen=True)
class RiskModel:
    caps: Caps
    scaler: Scaler
    bayes: NaiveBayes

    @classmethod
    def fit(cls, train_df: DataFrame, caps: Caps = NO_CAPS) -> RiskModel:
        """Cap outliers, then fit the scaler and classifier on rows with no missing features."""
        complete_df = filter_complete_rows(
            caps.apply(_cast_features_to_double(train_df))
        )
        scaler = Scaler.fit(complete_df)
        return cls(caps, scaler, NaiveBayes.fit(scaler.apply(complete_df)))

    def to_document(self) -> dict:
        return {"features": MODEL_FEATURES, **asdict(self)}

    @classmethod
    def from_document(cls, document: dict) -> RiskModel:
        if tuple(document["features"]) != MODEL_FEATURES:
            raise ValueError(
                f"the saved model takes other features: {document['features']}"
            )
        return cls(
            Caps(**document["caps"]),
            Scaler(**document["scaler"]),
            NaiveBayes(**document["bayes"]),
        )

    def with_score(self, df: DataFrame) -> DataFrame:
        """Add the churn probability as `score`, or null if a feature is missing. Supports streaming DataFrames."""
        scaled_df = self.scaler.apply(self.caps.apply(_cast_features_to_double(df)))
        return with_columns_no_inline(
            scaled_df, score=when(is_complete(), self.bayes.score())
        )


def _cast_features_to_double(df: DataFrame) -> DataFrame:
    return df.withColumns({name: col(name).cast("double") for name in MODEL_FEATURES})
