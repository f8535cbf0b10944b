"""Jobs that build order summaries, behavioural features, scores and the feature store from order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub

from ebbwatch.catalog import job
from ebbwatch.functions.labels import CHURN_DAYS
from ebbwatch.operators import features, history, orders, reports, segments
from ebbwatch.operators.audits import require
from ebbwatch.runtime import materialize
from ebbwatch.schemas import FEATURE_STORE, ID, LABEL
from ebbwatch.sources.database import Database
from ebbwatch.sources.tables import Target, read_table

# Values for a job's `store` option: compute features from the source order lines, or read a persisted feature store.
FROM_LINES = "lines"
PERSISTED_STORES = ("table", "database")


@job
def order_summary(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate order lines to one row per distributor, invoice and date."""
    return orders.order_summary(read_sales(spark, source))


@job
def rfm_base(spark: SparkSession, source: str) -> DataFrame:
    """Compute each distributor's recency, frequency, monetary value, lifespan and churn label."""
    sales = read_sales(spark, source)
    return features.rfm_base(
        orders.compute_order_values(sales), features.get_snapshot_date_column(sales)
    )


@job
def order_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Compute the days between each order and the same distributor's previous order."""
    return orders.compute_order_gaps(read_sales(spark, source))


@job
def order_gap_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean and standard deviation of the days between orders for each distributor."""
    return features.order_gap_stats(
        orders.compute_order_values(read_sales(spark, source))
    )


@job
def product_diversity(spark: SparkSession, source: str) -> DataFrame:
    """Count the distinct products and product categories that each distributor has bought."""
    return features.product_diversity(read_sales(spark, source))


@job
def approx_distinct_features(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each distributor's distinct invoice, product and category counts in a single shuffle."""
    return features.estimated_distinct_features(read_sales(spark, source))


@job
def spend_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compare each distributor's spend in the last 90 days with the previous 90 days."""
    sales = read_sales(spark, source)
    return features.spend_trend(sales, features.get_snapshot_date_column(sales))


@job
def rfm_scores(spark: SparkSession, source: str) -> DataFrame:
    """Rank all distributors into exact quintiles of recency, frequency and monetary value."""
    return segments.with_rfm_scores(_load_rfm_values(spark, source))


@job
def approx_rfm_scores(spark: SparkSession, source: str) -> DataFrame:
    """Assign approximate RFM quintile scores without a sort, giving tied values the same score."""
    return segments.with_approx_rfm_scores(_load_rfm_values(spark, source))


@job
def distributor_features(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the order summary and feature tables, and return the features."""
    return write_features(read_sales(spark, source), Target(spark, target))


@job
def feature_store(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    view: str = "feature_store",
) -> DataFrame:
    """Add quintile scores and a segment to the features, write the result and publish it as a view.

    An unqualified view name is session-scoped; a qualified name like `churn.feature_store` is saved in the catalog.
    """
    return publish_feature_store(
        load_current_features(spark, source), Target(spark, target), view
    )


@job
def forward_labeled_features(
    spark: SparkSession, source: str, as_of: str | None = None
) -> DataFrame:
    """Compute point-in-time features at `as_of` (default: 90 days ago), labelled by subsequent churn."""
    sales = read_sales(spark, source)
    return features.forward_labeled_features(sales, resolve_as_of_date(sales, as_of))


@job
def monthly_rfm_backfill(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    snapshot_date: str | None = None,
) -> DataFrame:
    """Backfill RFM values and churn labels for every monthly snapshot, and return the full history.

    The table is partitioned by snapshot date. Pass `snapshot_date` to overwrite only that partition.
    """
    snapshots = history.monthly_rfm(read_sales(spark, source))
    if snapshot_date:
        snapshots = snapshots.filter(
            col("snapshot_date") == features.day(snapshot_date)
        )
    return Target(spark, target).replace_partitions(
        "monthly_rfm", snapshots, "snapshot_date"
    )


def read_sales(spark: SparkSession, source: str) -> DataFrame:
    return orders.to_sales(read_table(spark, source, "order_lines"))


def resolve_as_of_date(sales: DataFrame, as_of: str | None) -> Column:
    """Return the given ISO date, defaulting to the latest date with a complete 90-day label window."""
    return (
        features.day(as_of)
        if as_of
        else date_sub(features.get_snapshot_date_column(sales), CHURN_DAYS)
    )


def load_current_features(
    spark: SparkSession, source: str, store: str = FROM_LINES
) -> DataFrame:
    """Compute features from the source order lines and materialize them for reuse, or read a persisted copy."""
    if store != FROM_LINES:
        return load_feature_store(spark, source, store)
    sales = read_sales(spark, source)
    return materialize(
        features.distributor_features(sales, features.get_snapshot_date_column(sales))
    )


def load_feature_store(
    spark: SparkSession, source: str, store: str = FROM_LINES, url: str | None = None
) -> DataFrame:
    """Build the feature store from the source 'lines', or read it from the source 'table' or the 'database' view."""
    if store == FROM_LINES:
        return segments.feature_store(load_current_features(spark, source))
    if store == "table":
        return read_table(spark, source, "feature_store")
    if store == "database":
        # Materialize so that all consumers see the same snapshot and the database is scanned only once.
        return materialize(
            Database.configured(spark, url).read(
                "feature_store", FEATURE_STORE, split_by="read_slice"
            )
        )
    raise ValueError(f"store must be one of {(FROM_LINES, *PERSISTED_STORES)}")


def publish_to_database(store_df: DataFrame, database: Database) -> None:
    """Replace the database's `feature_store` view. IDs are strings, so add `read_slice` to partition reads evenly."""
    database.publish(
        "feature_store",
        store_df.withColumn("read_slice", F.hash(ID)),
        table="feature_store_rows",
    )


def write_features(sales: DataFrame, target: Target) -> DataFrame:
    """Write the order summary and features for one snapshot date, then validate and return the features."""
    summary_df = target.replace("order_summary", orders.order_summary(sales))
    snapshot_date = features.get_snapshot_date_iso(summary_df)
    features_df = target.replace(
        "distributor_features",
        features.combine_features(summary_df, sales, features.day(snapshot_date)),
    )
    [checks] = target.report(
        "distributor_features",
        snapshot_date=snapshot_date,
        order_rows=summary_df.groupBy().count(),
        churn_distribution=reports.churn_distribution(features_df),
        checks=reports.compute_feature_checks(features_df),
    )["checks"]
    require(
        checks["null_frequency"] + checks["null_label"] == 0,
        "a distributor lacks a frequency or a label",
    )
    return features_df


def publish_feature_store(
    features_df: DataFrame, target: Target, view: str = "feature_store"
) -> DataFrame:
    """Write the scored and segmented features, and publish the view only after validating the row count."""
    store_df = target.replace("feature_store", segments.feature_store(features_df))
    report = target.report(
        "feature_store",
        feature_rows=features_df.groupBy().count(),
        store_rows=store_df.groupBy().count(),
        segments=reports.segment_report(store_df),
        preview=reports.preview_feature_store(store_df),
    )
    require(
        report["store_rows"] == report["feature_rows"],
        "the store and the feature table differ in size",
    )
    target.publish_view("feature_store", view)
    return store_df


def _load_rfm_values(spark: SparkSession, source: str) -> DataFrame:
    return features.rfm_values(read_sales(spark, source)).drop(LABEL)
