"""Descriptive reports over the feature table and the feature store. Each returns a small summary DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    concat_ws,
    count,
    desc,
    expr,
    lit,
    try_divide,
    when,
)

from ebbwatch.functions.labels import SCORE_COLUMNS, status_name
from ebbwatch.functions.numbers import clip, percentage, rounded_ratio
from ebbwatch.operators.metrics import COMPARISON_DECIMALS, roc_auc
from ebbwatch.operators.ranking import (
    exact_quantiles,
    aggregate_by_quantile_bin,
    with_rank,
)
from ebbwatch.schemas import FEATURE_STORE, FEATURES, ID, LABEL, MODEL_FEATURES

HISTOGRAM_FEATURES = (
    "recency_days",
    "frequency",
    "monetary",
    "order_gap_std",
    "spend_trend_pct",
)
HISTOGRAM_BINS = 40
HISTOGRAM_TREND_RANGE = (-2, 5)

PROFILE_FEATURES = (
    "recency_days",
    "frequency",
    "monetary",
    "order_gap_std",
    "unique_skus",
    "spend_trend_pct",
)

NUMERIC_COLUMNS = tuple(
    name for name, dtype in FEATURE_STORE.items() if dtype != "string"
)
SIGNAL_FEATURES = tuple(
    name for name in NUMERIC_COLUMNS if name in FEATURES and name != LABEL
)

# A single column that reaches this AUC is more likely leaking the label than predicting it.
LEAKAGE_THRESHOLD = 0.9

# Each entry is (output column, feature, decimal places).
_MEAN_CHECKS = (
    ("avg_recency", "recency_days", 1),
    ("avg_frequency", "frequency", 1),
    ("avg_monetary", "monetary", 2),
    ("avg_gap_std", "order_gap_std", 2),
    ("avg_skus", "unique_skus", 1),
    ("avg_spend_trend", "spend_trend_pct", 4),
)
_NULL_CHECKS = {
    "null_recency": "recency_days",
    "null_frequency": "frequency",
    "null_monetary": "monetary",
    "null_label": LABEL,
}

# Represents every feature exactly, since none has more than four decimal places.
_EXACT_DECIMAL_TYPE = "decimal(20,4)"


def churn_distribution(labeled: DataFrame) -> DataFrame:
    """Return the count and percentage of active and churned distributors."""
    return (
        labeled.groupBy(LABEL)
        .count()
        .select(
            LABEL,
            status_name(F.col(LABEL)).alias("status"),
            F.col("count").alias("distributor_count"),
            percentage("count", "sum(count) OVER ()").alias("pct"),
        )
    )


def compute_feature_checks(features: DataFrame) -> DataFrame:
    """Return a single row with the row count, six feature means and four null counts."""
    means = (
        rounded_ratio(
            f"sum(CAST({feature} AS {_EXACT_DECIMAL_TYPE}))",
            f"count({feature})",
            decimals,
        ).alias(name)
        for name, feature, decimals in _MEAN_CHECKS
    )
    null_counts = (
        expr(f"count_if({feature} IS NULL) AS {name}")
        for name, feature in _NULL_CHECKS.items()
    )
    return features.agg(count("*").alias("distributor_count"), *means, *null_counts)


def preview_feature_store(store: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the RFM scores, segment and label of the first `num_rows` distributors by id."""
    return (
        store.select(ID, *SCORE_COLUMNS, "rfm_total_score", "rfm_segment", LABEL)
        .orderBy(ID)
        .limit(num_rows)
    )


def segment_report(store: DataFrame) -> DataFrame:
    """Return the size, mean spend and churn rate of each segment, ranked by descending churn rate."""
    totals_df = store.groupBy("rfm_segment").agg(
        count("*").alias("distributor_count"),
        F.sum("monetary").alias("spend"),
        F.sum(LABEL).alias("churned_count"),
    )
    report_df = totals_df.select(
        "rfm_segment",
        "distributor_count",
        percentage("distributor_count", "sum(distributor_count) OVER ()").alias("pct"),
        rounded_ratio("spend", "distributor_count", 2).alias("avg_monetary"),
        "churned_count",
        percentage("churned_count", "distributor_count").alias("churn_rate_pct"),
    )
    return with_rank(report_df, desc("churn_rate_pct"), asc("rfm_segment"))


def density_histograms(features: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute equal-width histograms per feature and status, each over its own range and normalized to unit area."""
    clipped_df = features.withColumn(
        "spend_trend_pct", clip(F.col("spend_trend_pct"), *HISTOGRAM_TREND_RANGE)
    )
    unpivoted_df = _unpivot_features_by_status(clipped_df, HISTOGRAM_FEATURES).filter(
        "value IS NOT NULL"
    )
    group_cols = ["feature", "status"]
    ranges_df = unpivoted_df.groupBy(group_cols).agg(
        count("*").alias("total"),
        expr("min(value) - IF(min(value) = max(value), 0.5, 0) AS low"),
        expr("IF(min(value) = max(value), 1, max(value) - min(value)) AS span"),
    )
    bin_no = expr(f"int(least((value - low) * {bins} div span + 1, {bins})) AS bin_no")
    # Safe to broadcast: there is only one row per feature and status.
    counts_df = (
        unpivoted_df.join(broadcast(ranges_df), group_cols)
        .groupBy(*group_cols, bin_no)
        .count()
    )
    all_bins_df = ranges_df.selectExpr("*", f"explode(sequence(1, {bins})) AS bin_no")

    def bin_edge_sql(edge_index: str) -> str:
        return f"CAST(low + CAST(span * ({edge_index}) AS decimal(26,4)) / {bins} AS decimal(24,7))"

    return all_bins_df.join(counts_df, [*group_cols, "bin_no"], "left").selectExpr(
        *group_cols,
        "bin_no",
        f"{bin_edge_sql('bin_no - 1')} AS bin_low",
        f"{bin_edge_sql('bin_no')} AS bin_high",
        "coalesce(count, 0) AS distributor_count",
        f"coalesce(count, 0) / (total * double(span) / {bins}) AS density",
    )


def correlation_matrix(store: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of numeric columns, using rows where both are non-null."""
    return _compute_correlations(store, first_a=1)


def label_correlations(store: DataFrame) -> DataFrame:
    """Rank the numeric columns by their signed correlation with churn."""
    return rank_by_label_correlation(
        _compute_correlations(store, first_a=NUMERIC_COLUMNS.index(LABEL))
    )


def rank_by_label_correlation(corr_df: DataFrame) -> DataFrame:
    """Derive the `label_correlations` ranking from a precomputed correlation matrix."""
    label_corr_df = corr_df.filter(F.col("feature_a") == LABEL).selectExpr(
        "feature_b AS feature", "correlation"
    )
    return with_rank(
        label_corr_df,
        F.round("correlation", COMPARISON_DECIMALS).asc_nulls_last(),
        asc("feature"),
    )


def status_profile(features: DataFrame) -> DataFrame:
    """Compute the mean and exact median of each profile feature for active and churned distributors."""
    unpivoted_df = _unpivot_features_by_status(features, PROFILE_FEATURES)
    group_key = concat_ws(" ", "status", "feature")
    quantiles = exact_quantiles(
        unpivoted_df, group_key, F.col("value"), [Decimal("0.5")]
    )
    median = coalesce(
        *(when(group_key == name, value) for name, (value,) in quantiles.items()),
        lit(None),
    )
    return unpivoted_df.groupBy("status", "feature").agg(
        count("value").alias("value_count"),
        rounded_ratio("sum(value)", "count(value)", 2).alias("mean_value"),
        median.cast("decimal(18,2)").alias("median_value"),
    )


def build_churn_forecast(scored_df: DataFrame, distributors_df: DataFrame) -> DataFrame:
    """Estimate churn and spend at risk by country and segment.

    `scored_df` holds the feature store's active distributors with a churn `score`.
    """
    enriched_df = scored_df.join(distributors_df.select(ID, "country"), ID, "left")
    return enriched_df.groupBy("country", "rfm_segment").agg(
        count("*").alias("distributor_count"),
        count("score").alias("scored_count"),
        expr("count_if(score > 0.5) AS at_risk_count"),
        expr("CAST(coalesce(sum(score), 0) AS decimal(18,2)) AS expected_lapses"),
        expr("CAST(sum(spend_last_90d) AS decimal(18,2)) AS spend_last_90d"),
        expr(
            "CAST(coalesce(sum(score * spend_last_90d), 0) AS decimal(18,2)) AS spend_at_risk"
        ),
    )


def compute_feature_lift(forward_labeled_df: DataFrame, num_bins: int) -> DataFrame:
    """Compute the next-90-day churn rate per feature and quantile bin for distributors active at the snapshot.

    `lift` is a bin's churn rate divided by the overall rate, so values well above 1 indicate elevated churn risk.
    """
    active_df = forward_labeled_df.filter(f"{LABEL} = 0").withColumnRenamed(
        "churned_next_90d", "lapsed_count"
    )
    feature_cols = [F.col(name).cast("double") for name in SIGNAL_FEATURES]
    unpivoted_df = active_df.unpivot("lapsed_count", feature_cols, "feature", "value")
    bin_rate = F.col("lapsed_count") / F.col("row_count")
    overall_rate = expr(
        "sum(lapsed_count) OVER (PARTITION BY feature) / sum(row_count) OVER (PARTITION BY feature)"
    )
    lift_df = aggregate_by_quantile_bin(
        unpivoted_df, ["feature"], "value", num_bins, ["lapsed_count"]
    ).withColumns(
        {
            "lapse_rate_pct": percentage("lapsed_count", "row_count"),
            "lift": try_divide(bin_rate, overall_rate),
        }
    )
    return lift_df.withColumnRenamed("row_count", "distributor_count")


def evaluate_forecast(predictions_df: DataFrame, num_bins: int) -> DataFrame:
    """Compare expected and actual churn counts in each score quantile bin.

    `caught_pct` is the cumulative gain: the percentage of all churners in this bin and the higher-risk bins.
    """
    outcomes_df = predictions_df.selectExpr(
        "score", "score AS expected", f"{LABEL} AS actual_lapses"
    )
    cumulative_gain = percentage(
        "sum(actual_lapses) OVER (ORDER BY band_no DESC)", "sum(actual_lapses) OVER ()"
    )
    return aggregate_by_quantile_bin(
        outcomes_df, [], "score", num_bins, ["expected", "actual_lapses"]
    ).select(
        "band_no",
        F.col("lowest").alias("lowest_score"),
        F.col("highest").alias("highest_score"),
        F.col("row_count").alias("distributor_count"),
        F.col("expected").cast("decimal(18,2)").alias("expected_lapses"),
        "actual_lapses",
        cumulative_gain.alias("caught_pct"),
    )


def audit_leakage(store: DataFrame) -> DataFrame:
    """Rank numeric columns by univariate ROC AUC, ignoring direction, and flag likely label leakage."""
    feature_cols = [
        F.col(name).cast("double") for name in NUMERIC_COLUMNS if name != LABEL
    ]
    auc_df = roc_auc(
        store.unpivot(LABEL, feature_cols, "feature", "score"), ["feature"]
    )
    audit_df = auc_df.selectExpr(
        "feature", "roc_auc", "greatest(roc_auc, 1 - roc_auc) AS separation"
    ).withColumns(
        {
            "is_model_feature": F.col("feature").isin(*MODEL_FEATURES),
            "is_suspect": expr(f"(separation >= {LEAKAGE_THRESHOLD}) IS TRUE"),
        }
    )
    return with_rank(
        audit_df,
        F.round("separation", COMPARISON_DECIMALS).desc_nulls_last(),
        asc("feature"),
    )


def _unpivot_features_by_status(features: DataFrame, names: Sequence[str]) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', CAST({name} AS {_EXACT_DECIMAL_TYPE})" for name in names
    )
    return features.withColumn("status", status_name(F.col(LABEL))).selectExpr(
        ID, "status", f"stack({len(names)}, {stack_args}) AS (feature, value)"
    )


def _compute_correlations(store: DataFrame, first_a: int) -> DataFrame:
    """Correlate each numeric column from index `first_a` onward with all preceding columns.

    Column pairs are used as grouping keys and partially aggregated before the shuffle. This needs only one small
    aggregation, whereas separate expressions for each pair would be too wide for code generation.
    """
    values_sql = ", ".join(f"double({name})" for name in NUMERIC_COLUMNS)
    index_a_sql = f"explode(sequence({first_a}, {len(NUMERIC_COLUMNS) - 1})) AS a"
    # An all-null row affects no statistic, but ensures every pair appears even if the feature store is empty.
    null_row_df = store.sparkSession.range(1).selectExpr(
        f"array_repeat(double(NULL), {len(NUMERIC_COLUMNS)})"
    )
    arrays_df = store.selectExpr(f"array({values_sql}) AS row").union(null_row_df)
    pairs_df = arrays_df.selectExpr("row", index_a_sql).selectExpr(
        "a", "row[a] AS x", "posexplode(slice(row, 1, a)) AS (b, y)"
    )
    has_variance = " AND ".join(
        f"min({col}) FILTER (WHERE {other_col} IS NOT NULL) < max({col}) FILTER (WHERE {other_col} IS NOT NULL)"
        for col, other_col in ("xy", "yx")
    )
    corr_df = pairs_df.groupBy("a", "b").agg(
        expr("regr_count(x, y) AS pair_count"),
        expr(
            f"IF({has_variance}, regr_sxy(x, y) / sqrt(regr_sxx(x, y) * regr_syy(x, y)), NULL) AS correlation"
        ),
    )
    names = f"array({', '.join(map(repr, NUMERIC_COLUMNS))})"
    return corr_df.selectExpr(
        f"{names}[a] AS feature_a",
        f"{names}[b] AS feature_b",
        "pair_count",
        "correlation",
    )
