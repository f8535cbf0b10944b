"""Recency, frequency and monetary (RFM) quintile scores, and the segments derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number

from ebbwatch.functions.columns import with_columns_no_inline
from ebbwatch.functions.labels import SCORE_COLUMNS, segment_name
from ebbwatch.functions.numbers import SKETCH_ACCURACY, double_literal, percentage
from ebbwatch.operators.ranking import RankBuckets, GroupSizes, even_bucket_sizes
from ebbwatch.schemas import FEATURE_STORE, ID, LABEL

NUM_QUANTILES = 5

# Ascending sort key for each score. Recency is at least 1, so a null recency, coalesced to 0, ranks highest.
_SCORE_SORT_EXPRESSIONS = dict(
    zip(SCORE_COLUMNS, ("-coalesce(recency_days, 0)", "frequency", "monetary"))
)


def with_rfm_scores(features_df: DataFrame) -> DataFrame:
    """Add exact quintile scores, where 5 is best. Ties are broken by id, so the five buckets are evenly sized.

    `features_df` is scanned several times, so it should be read from storage or materialized first.
    """
    sort_keys = {
        score: expr(key).cast("decimal(18,2)")
        for score, key in _SCORE_SORT_EXPRESSIONS.items()
    }
    unpivoted_df = features_df.unpivot(
        ID, [key.alias(score) for score, key in sort_keys.items()], "score", "value"
    )
    buckets = RankBuckets(unpivoted_df, col("score"), col("value"), _quintile_sizes)
    return with_columns_no_inline(
        features_df,
        **{score: buckets.number(score, key) + 1 for score, key in sort_keys.items()},
    )


def _quintile_sizes(sizes: GroupSizes) -> dict[str, list[int]]:
    return {
        score: even_bucket_sizes(size, NUM_QUANTILES) for score, size in sizes.items()
    }


def with_approx_rfm_scores(features_df: DataFrame) -> DataFrame:
    """Add quintile scores from approximate percentiles, avoiding a sort. Tied values get the same score."""
    percentiles_sql = ", ".join(str(i / NUM_QUANTILES) for i in range(1, NUM_QUANTILES))
    sort_keys = {
        score: f"CAST({key} AS double)"
        for score, key in _SCORE_SORT_EXPRESSIONS.items()
    }
    cutoffs_by_score = features_df.selectExpr(
        *(
            f"percentile_approx({key}, array({percentiles_sql}), {SKETCH_ACCURACY})"
            for key in sort_keys.values()
        )
    ).first()
    score_exprs = {
        score: expr(
            " + ".join(
                [
                    "1",
                    *(
                        f"int({key} > {double_literal(cutoff)})"
                        for cutoff in cutoffs or []
                    ),
                ]
            )
        )
        for (score, key), cutoffs in zip(sort_keys.items(), cutoffs_by_score)
    }
    return features_df.withColumns(score_exprs)


def with_segments(features_df: DataFrame) -> DataFrame:
    """Add the three exact RFM scores, their total and the segment."""
    total_score = expr(" + ".join(SCORE_COLUMNS))
    return with_rfm_scores(features_df).withColumns(
        {"rfm_total_score": total_score, "rfm_segment": segment_name()}
    )


def feature_store(features_df: DataFrame) -> DataFrame:
    """Build the feature store used by reports and models: non-date features, RFM scores and segment."""
    return with_segments(features_df).select(*FEATURE_STORE)


def compute_segment_migration(
    previous_df: DataFrame, current_df: DataFrame
) -> DataFrame:
    """Compute the distributor count and current spend for each transition from previous to current segment."""
    previous_segments_df = previous_df.selectExpr(ID, "rfm_segment AS from_segment")
    transitions_df = current_df.join(previous_segments_df, ID, "left").fillna(
        "None", ["from_segment"]
    )
    totals_df = transitions_df.groupBy(
        "from_segment", col("rfm_segment").alias("to_segment")
    ).agg(
        count("*").alias("distributor_count"),
        F.sum("monetary").cast("decimal(18,2)").alias("monetary"),
    )
    from_segment_total = "sum(distributor_count) OVER (PARTITION BY from_segment)"
    return totals_df.withColumn(
        "pct_of_from", percentage("distributor_count", from_segment_total)
    )


def build_win_back_list(
    store_df: DataFrame, distributors_df: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the `top_n` highest-spending 'At Risk' distributors in each country.

    Spark applies the rank limit within each partition before the shuffle, so even a heavily skewed country
    shuffles only its top rows from each partition.
    """
    at_risk_df = store_df.filter("rfm_segment = 'At Risk'").join(
        distributors_df.select(ID, "country"), ID, "left"
    )
    spend_rank = row_number().over(
        Window.partitionBy("country").orderBy(desc("monetary"), ID)
    )
    top_spenders_df = at_risk_df.withColumn("place", spend_rank).filter(
        col("place") <= top_n
    )
    return top_spenders_df.select(
        "country", "place", ID, "monetary", "frequency", "recency_days", LABEL
    )
