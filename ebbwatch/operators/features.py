"""Per-distributor behavioural features and churn labels.

The data may be heavily skewed towards one distributor. To avoid collecting its lines or orders in a single task,
distinct counts include the counted value in the grouping key, and order gaps are computed from daily aggregates.

A `snapshot` is a literal date column: the reference date for recency and the spend lookback periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    date_add,
    datediff,
    expr,
    flatten,
    lag,
    lit,
    size,
    substring,
    theta_sketch_agg,
    theta_sketch_estimate,
    transform,
    when,
    zeroifnull,
)

from ebbwatch.functions.labels import CHURN_DAYS, churn_label
from ebbwatch.functions.numbers import rounded_ratio
from ebbwatch.operators.large_groups import get_skew_split_keys
from ebbwatch.operators.orders import compute_order_values
from ebbwatch.runtime import materialize
from ebbwatch.schemas import FEATURES, ID, LABEL, conform_to_schema

PERIOD_DAYS = 90
CATEGORY_WIDTH = 2

SPEND_COLUMNS = ("spend_last_90d", "spend_prev_90d", "spend_trend_pct")
RFM_COLUMNS = (
    ID,
    "recency_days",
    "frequency",
    "monetary",
    "avg_order_value",
    "first_order_date",
    "last_order_date",
    "customer_lifespan_days",
    LABEL,
)


def get_snapshot_date_iso(sales: DataFrame, date_col: str = "order_date") -> str | None:
    """Return the day after the latest sale or order as an ISO string, or None if there are no dates."""
    return sales.selectExpr(f"CAST(date_add(max({date_col}), 1) AS string)").first()[0]


def day(iso_date: str | None) -> Column:
    """Convert an ISO date string to a literal date column."""
    return lit(iso_date).cast("date")


def get_snapshot_date_column(sales: DataFrame, date_col: str = "order_date") -> Column:
    return day(get_snapshot_date_iso(sales, date_col))


def with_recency(df: DataFrame, snapshot: Column) -> DataFrame:
    """Add `recency_days` and the churn label, both derived from `last_order_date`."""
    recency = datediff(snapshot, "last_order_date")
    return df.withColumns({"recency_days": recency, LABEL: churn_label(recency)})


def churn_labels(sales: DataFrame) -> DataFrame:
    """Return each distributor's current churn label, materializing the aggregation for reuse."""
    return _resolve_snapshot(
        sales.groupBy(ID).agg(F.max("order_date").alias("last_order_date"))
    ).select(ID, LABEL)


def rfm_values(sales: DataFrame, snapshot: Column | None = None) -> DataFrame:
    """Compute only the inputs to scoring and segmentation: recency, frequency, monetary value and churn label.

    The aggregation is materialized for reuse. `snapshot` defaults to the day after the latest sale.
    """
    totals = sales.groupBy(ID).agg(
        count_distinct("invoice_no").alias("frequency"), *_lifetime_totals()
    )
    columns = (ID, "recency_days", "frequency", "monetary", LABEL)
    return conform_to_schema(
        _resolve_snapshot(totals, snapshot), {name: FEATURES[name] for name in columns}
    )


def rfm_base(orders: DataFrame, snapshot: Column) -> DataFrame:
    """Compute RFM values, average order value, lifespan and churn label from one row per order."""
    return conform_to_schema(
        _with_lifetime_features(_order_totals(orders), snapshot),
        {name: FEATURES[name] for name in RFM_COLUMNS},
    )


def order_gap_stats(orders: DataFrame) -> DataFrame:
    """Compute the count, mean and population stddev of day gaps between dated orders, from one row per order."""
    totals = _aggregate_daily_orders(orders).groupBy(ID).agg(*_gap_totals())
    return _with_order_gap_features(totals).select(
        ID, "gap_count", "avg_order_gap_days", "order_gap_std"
    )


def spend_trend(sales: DataFrame, snapshot: Column) -> DataFrame:
    """Compute spend in the last and previous 90 days and the relative change, from sales or orders."""
    return _with_spend_trend(sales.groupBy(ID).agg(*_period_totals(snapshot)))


def product_diversity(sales: DataFrame) -> DataFrame:
    """Count distinct products and categories (product code prefixes) per distributor.

    Products are normally shuffled as one set per distributor. Skewed distributors are split by product first.
    """
    product_sets = sales.groupBy(
        ID, *get_skew_split_keys(sales, [ID], ["product"])
    ).agg(collect_set("product").alias("products"))
    categories = collect_set(array_distinct(transform("products", category)))
    return product_sets.groupBy(ID).agg(
        F.sum(size("products")).alias("unique_skus"),
        size(array_distinct(flatten(categories)))
        .cast("bigint")
        .alias("product_categories"),
    )


def estimated_distinct_features(sales: DataFrame) -> DataFrame:
    """Estimate distinct invoice, product and category counts with theta sketches.

    Uses one shuffle and bounded state per distributor. Counts are exact up to 4,096 and within about 1.6%
    above that, regardless of row order.
    """
    sketch_inputs = {
        "frequency": "invoice_no",
        "unique_skus": "product",
        "product_categories": category(),
    }
    # Sketches ignore empty strings, so prefix every value. Nulls stay null.
    estimates = (
        theta_sketch_estimate(theta_sketch_agg(concat(lit("="), value), 12)).alias(name)
        for name, value in sketch_inputs.items()
    )
    return sales.groupBy(ID).agg(count("*").alias("line_count"), *estimates)


def combine_features(
    orders: DataFrame, products: DataFrame, snapshot: Column
) -> DataFrame:
    """Build the full feature table from one row per order and any DataFrame of purchased products.

    Both sides of the inner join read the same order columns, so Spark computes and shuffles them only once.
    """
    temporal_totals = (
        _aggregate_daily_orders(orders)
        .groupBy(ID)
        .agg(*_gap_totals(), *_period_totals(snapshot))
    )
    joined = (
        _order_totals(orders)
        .join(temporal_totals, ID)
        .join(product_diversity(products), ID, "left")
    )
    return build_features_from_totals(
        joined.fillna(0, ["unique_skus", "product_categories"]), snapshot
    )


def build_features_from_totals(totals: DataFrame, snapshot: Column) -> DataFrame:
    """Build the full feature table from per-distributor counts, first and last dates, and spend and gap sums."""
    return conform_to_schema(
        _with_spend_trend(
            _with_order_gap_features(_with_lifetime_features(totals, snapshot))
        ),
        FEATURES,
    )


def distributor_features(sales: DataFrame, snapshot: Column) -> DataFrame:
    """Build the full feature table directly from sales."""
    return combine_features(compute_order_values(sales), sales, snapshot)


def sales_before(sales: DataFrame, as_of: Column) -> DataFrame:
    """Return sales dated before `as_of`. Undated sales are excluded because they may have occurred later."""
    return sales.filter(col("order_date") < as_of)


def forward_labeled_features(sales: DataFrame, as_of: Column) -> DataFrame:
    """Build point-in-time features for `as_of`, labeled by whether the next 90 days had no orders.

    The standard churn label covers the same period as the features. This label's window starts after the
    feature period ends, so a model trained on it predicts future churn.
    """
    future_sales = sales.filter(
        col("order_date").between(as_of, date_add(as_of, CHURN_DAYS - 1))
    )
    retained = future_sales.select(ID).distinct().withColumn("returned", lit(True))
    labeled = distributor_features(sales_before(sales, as_of), as_of).join(
        retained, ID, "left"
    )
    churned = col("returned").isNull().cast("int")
    return labeled.select(
        *FEATURES, as_of.alias("as_of"), churned.alias("churned_next_90d")
    )


def _resolve_snapshot(totals: DataFrame, snapshot: Column | None = None) -> DataFrame:
    """Add recency and label, deriving the default snapshot from materialized totals to avoid rescanning sales."""
    totals = materialize(totals)
    return with_recency(
        totals,
        (
            get_snapshot_date_column(totals, "last_order_date")
            if snapshot is None
            else snapshot
        ),
    )


def category(product: Column | str = "product") -> Column:
    return substring(product, 1, CATEGORY_WIDTH)


def _order_totals(orders: DataFrame) -> DataFrame:
    counts = count("*").alias("orders"), count_distinct("invoice_no").alias("frequency")
    return orders.groupBy(ID).agg(*counts, *_lifetime_totals())


def _aggregate_daily_orders(orders: DataFrame) -> DataFrame:
    """Aggregate order count and value by distributor and day, adding the days since the previous order date."""
    daily_totals = orders.groupBy(ID, "order_date").agg(
        count("*").alias("orders"), F.sum("order_value").alias("order_value")
    )
    previous_date = lag("order_date").over(Window.partitionBy(ID).orderBy("order_date"))
    return daily_totals.withColumn(
        "gap", datediff("order_date", previous_date).cast("bigint")
    )


def _lifetime_totals() -> list[Column]:
    return [
        expr("sum(order_value) AS monetary"),
        expr("min(order_date) AS first_order_date"),
        expr("max(order_date) AS last_order_date"),
    ]


def _gap_totals() -> list[Column]:
    """Return the gap aggregates. Additional same-day orders are zero-day gaps, so they affect only the count."""
    return [
        expr(
            "coalesce(sum(orders) FILTER (WHERE order_date IS NOT NULL) - 1, 0) AS gap_count"
        ),
        expr("coalesce(sum(gap), 0) AS gap_sum"),
        expr("coalesce(sum(gap * gap), 0) AS gap_squares"),
    ]


def _period_totals(snapshot: Column) -> list[Column]:
    age_days = datediff(snapshot, "order_date")

    def sum_period_spend(min_age_days: int) -> Column:
        value = when(
            age_days.between(min_age_days, min_age_days + PERIOD_DAYS - 1),
            col("order_value"),
        )
        return zeroifnull(F.sum(value)).cast("decimal(18,2)")

    return [
        sum_period_spend(1).alias("spend_last_90d"),
        sum_period_spend(PERIOD_DAYS + 1).alias("spend_prev_90d"),
    ]


def _with_lifetime_features(totals: DataFrame, snapshot: Column) -> DataFrame:
    return with_recency(totals, snapshot).withColumns(
        {
            "avg_order_value": rounded_ratio("monetary", "orders", 2),
            "customer_lifespan_days": datediff("last_order_date", "first_order_date"),
        }
    )


def _with_order_gap_features(totals: DataFrame) -> DataFrame:
    # The radicand is an integer, so a standard deviation on a rounding tie (x.xx5) is computed exactly.
    radicand = "CAST(gap_count AS decimal(18,0)) * gap_squares - gap_sum * gap_sum"
    return totals.withColumns(
        {
            "avg_order_gap_days": rounded_ratio("gap_sum", "greatest(gap_count, 1)", 2),
            "order_gap_std": expr(
                f"round(sqrt({radicand}) / greatest(gap_count, 1), 2)"
            ),
        }
    )


def _with_spend_trend(totals: DataFrame) -> DataFrame:
    relative_change = rounded_ratio(
        "spend_last_90d - spend_prev_90d", "spend_prev_90d", 4
    )
    return totals.withColumn("spend_trend_pct", zeroifnull(relative_change))
