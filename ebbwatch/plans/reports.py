"""Descriptive reports on who churns, and lists for the sales teams.

A job with a `store` option builds its features from the source's 'lines' by default. Given 'table' or 'database',
it reads only the source's `feature_store` table or the configured database's view of that name.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from ebbwatch.catalog import job
from ebbwatch.operators import cleaning, features, history, orders, reports, segments
from ebbwatch.plans.features import (
    FROM_LINES,
    load_current_features,
    load_feature_store,
    forward_labeled_features,
    resolve_as_of_date,
    read_sales,
)
from ebbwatch.runtime import run_in_parallel
from ebbwatch.sources.tables import Target, read_sheets, read_table

# The item, detail and figure that each report's chart shows.
_CHART_METRICS = {
    "churn_distribution": [("status", "'distributor_count'", "distributor_count")],
    "segment_report": [("rfm_segment", "'churn_rate_pct'", "churn_rate_pct")],
    "density_histograms": [("feature", "status || ':' || bin_no", "density")],
    "correlation_matrix": [("feature_a", "feature_b", "correlation")],
    "label_correlations": [("feature", "'place'", "place")],
    "status_profile": [
        ("feature", "status || ':mean'", "mean_value"),
        ("feature", "status || ':median'", "median_value"),
    ],
}


@job
def sheets_to_segment_report(spark: SparkSession, source: str) -> DataFrame:
    """Go from the raw sheets straight to which segments churn most and what they are worth, in one scan."""
    return reports.segment_report(
        _segmented(orders.to_sales(cleaning.loadable_lines(read_sheets(spark, source))))
    )


@job
def churn_distribution(
    spark: SparkSession, source: str, store: str = FROM_LINES
) -> DataFrame:
    """Count active and churned distributors, with their shares."""
    if store != FROM_LINES:
        return reports.churn_distribution(load_feature_store(spark, source, store))
    return reports.churn_distribution(features.churn_labels(read_sales(spark, source)))


@job
def feature_checks(
    spark: SparkSession, source: str, store: str = FROM_LINES
) -> DataFrame:
    """Check the feature table by its size, six feature means and four null counts."""
    if store != FROM_LINES:
        return reports.compute_feature_checks(load_feature_store(spark, source, store))
    sales = read_sales(spark, source)
    return reports.compute_feature_checks(
        features.distributor_features(sales, features.get_snapshot_date_column(sales))
    )


@job
def segment_report(
    spark: SparkSession, source: str, store: str = FROM_LINES
) -> DataFrame:
    """Show each segment's size, mean spend and churn rate, highest churn first."""
    return reports.segment_report(_load_current_segments(spark, source, store))


@job
def density_histograms(
    spark: SparkSession,
    source: str,
    bins: int = reports.HISTOGRAM_BINS,
    store: str = FROM_LINES,
) -> DataFrame:
    """Give density histograms of five features, separately for active and churned distributors."""
    return reports.density_histograms(load_current_features(spark, source, store), bins)


@job
def correlation_matrix(
    spark: SparkSession, source: str, store: str = FROM_LINES
) -> DataFrame:
    """Give the Pearson correlation of every pair of the store's numeric columns."""
    return reports.correlation_matrix(load_feature_store(spark, source, store))


@job
def label_correlations(
    spark: SparkSession, source: str, store: str = FROM_LINES
) -> DataFrame:
    """Rank the store's numeric columns by their signed correlation with churn."""
    return reports.label_correlations(load_feature_store(spark, source, store))


@job
def leakage_audit(
    spark: SparkSession, source: str, store: str = FROM_LINES
) -> DataFrame:
    """Rank the store's numeric columns by the AUC that each reaches alone, to catch any that give the label away."""
    return reports.audit_leakage(load_feature_store(spark, source, store))


@job
def early_warning_signals(
    spark: SparkSession, source: str, as_of: str | None = None, bands: int = 5
) -> DataFrame:
    """Show which ranges of each feature came before a lapse, among those active on a day 90 days ago."""
    return reports.compute_feature_lift(
        forward_labeled_features(spark, source, as_of), bands
    )


@job
def status_profile(
    spark: SparkSession, source: str, store: str = FROM_LINES
) -> DataFrame:
    """Compare active and churned distributors by the mean and exact median of six features."""
    return reports.status_profile(load_current_features(spark, source, store))


@job
def segment_migration(
    spark: SparkSession, source: str, as_of: str | None = None
) -> DataFrame:
    """Show how distributors and their spend moved between segments since a past day, by default 90 days ago."""
    sales = read_sales(spark, source)
    then = resolve_as_of_date(sales, as_of)
    earlier, current = run_in_parallel(
        spark,
        partial(_segmented, features.sales_before(sales, then), then),
        partial(_segmented, sales),
    )
    return segments.compute_segment_migration(earlier, current)


@job
def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Follow each month's new distributors through all later months: how many order, and what they spend."""
    return history.cohort_retention(read_sales(spark, source))


@job
def pre_churn_trajectory(
    spark: SparkSession, source: str, period_days: int = 30
) -> DataFrame:
    """Show whether distributors fade or stop at once, by their trade in each period before their last order."""
    return history.activity_before_last_order(read_sales(spark, source), period_days)


@job
def win_back_list(
    spark: SparkSession, source: str, per_country: int = 20, store: str = FROM_LINES
) -> DataFrame:
    """List each country's highest-spending 'At Risk' distributors, for recovery visits."""
    segmented = _load_current_segments(spark, source, store)
    return segments.build_win_back_list(
        segmented, read_table(spark, source, "distributors"), per_country
    )


@job
def exploration_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    store: str = FROM_LINES,
    url: str | None = None,
) -> DataFrame:
    """Write the six descriptive reports from one state of the store, and return the figures to chart."""
    output = Target(spark, target)
    rows = load_feature_store(spark, source, store, url)
    builders = (
        reports.churn_distribution,
        reports.segment_report,
        reports.density_histograms,
        reports.correlation_matrix,
        reports.status_profile,
    )

    def write(build: Callable[[DataFrame], DataFrame]) -> tuple[str, DataFrame]:
        return build.__name__, output.replace(build.__name__, build(rows))

    stored = dict(
        run_in_parallel(spark, *(partial(write, build) for build in builders))
    )
    ranking = reports.rank_by_label_correlation(stored["correlation_matrix"])
    stored["label_correlations"] = output.replace("label_correlations", ranking)
    return reduce(
        DataFrame.union,
        (_select_chart_metrics(name, report) for name, report in stored.items()),
    )


def _load_current_segments(spark: SparkSession, source: str, store: str) -> DataFrame:
    return (
        _segmented(read_sales(spark, source))
        if store == FROM_LINES
        else load_feature_store(spark, source, store)
    )


def _segmented(sales: DataFrame, snapshot: Column | None = None) -> DataFrame:
    """The part of the store that segments need, which spares the gaps and the product counts."""
    return segments.with_segments(features.rfm_values(sales, snapshot))


def _select_chart_metrics(name: str, report: DataFrame) -> DataFrame:
    cells = ", ".join(
        f"{item}, {detail}, double({figure})"
        for item, detail, figure in _CHART_METRICS[name]
    )
    figures = expr(f"stack({len(_CHART_METRICS[name])}, {cells})").alias(
        "item", "detail", "figure"
    )
    return report.select(lit(name).alias("report"), figures)
