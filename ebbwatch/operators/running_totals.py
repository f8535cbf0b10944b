"""Exact running totals per distributor, updated incrementally so features need no rescan of past order lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from ebbwatch.operators import features
from ebbwatch.schemas import ID

_DISTINCT_COUNTS = ("frequency", "unique_skus", "product_categories")


def counted_values(sales_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Return each distributor's distinct invoices, products and categories, tagged by the `feature` that counts them.

    Invoices come from the orders and categories from the distinct products, since both are smaller than `sales_df`.
    """
    products_df = (
        sales_df.filter("product IS NOT NULL").select(ID, "product").distinct()
    )
    invoices_df = (
        orders_df.filter("invoice_no IS NOT NULL").select(ID, "invoice_no").distinct()
    )
    distinct_dfs = (
        invoices_df,
        products_df,
        products_df.select(ID, features.category()).distinct(),
    )
    tagged_dfs = (
        df.toDF(ID, "value").select(ID, lit(name).alias("feature"), "value")
        for name, df in zip(_DISTINCT_COUNTS, distinct_dfs)
    )
    return reduce(DataFrame.union, tagged_dfs)


def exclude_stored_rows(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the batch rows that are not already stored, using null-safe equality.

    A semi join first filters the stored rows to those in the batch. Unlike a direct anti join, this lets Spark
    broadcast a small batch instead of shuffling the stored rows.
    """
    batch_keys, stored_keys = (
        df.select(struct(*batch_df.columns).alias("key"))
        for df in (batch_df, stored_df)
    )
    return batch_keys.join(
        stored_keys.join(batch_keys, "key", "semi"), "key", "anti"
    ).select("key.*")


def update_totals(
    totals_df: DataFrame | None,
    sales_df: DataFrame,
    new_orders_df: DataFrame,
    new_values_df: DataFrame,
) -> DataFrame:
    """Merge a batch's spend, new orders and new `counted_values` into the running totals.

    `order_days` is deduplicated, so its size is bounded by the number of calendar days regardless of order volume.
    """
    spend_df = sales_df.groupBy(ID).agg(F.sum("order_value").alias("monetary"))
    order_stats_df = new_orders_df.groupBy(ID).agg(
        count("*").alias("orders"),
        count("order_date").alias("dated_orders"),
        collect_set("order_date").alias("order_days"),
    )
    count_exprs = (
        count_if(col("feature") == name).alias(name) for name in _DISTINCT_COUNTS
    )
    counts_df = new_values_df.groupBy(ID).agg(*count_exprs)
    combined_df = spend_df
    for df in (
        (order_stats_df, counts_df)
        if totals_df is None
        else (order_stats_df, counts_df, totals_df)
    ):
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    return combined_df.groupBy(ID).agg(
        F.sum("monetary").cast("decimal(28,2)").alias("monetary"),
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in ("orders", "dated_orders", *_DISTINCT_COUNTS)
        ),
        sort_array(array_distinct(flatten(collect_list("order_days")))).alias(
            "order_days"
        ),
    )


def latest_snapshot(totals_df: DataFrame) -> Column:
    return features.get_snapshot_date_column(totals_df, "array_max(order_days)")


def totals_to_features(
    totals_df: DataFrame, recent_orders_df: DataFrame, snapshot_date: Column
) -> DataFrame:
    """Build the feature table from running totals. Only the two spend windows need the last 180 days of orders."""
    gaps_sql = "transform(order_days, (day, at) -> bigint(coalesce(datediff(day, get(order_days, at - 1)), 0)))"
    stats_df = totals_df.selectExpr(
        "*",
        "array_min(order_days) AS first_order_date",
        "array_max(order_days) AS last_order_date",
        "greatest(dated_orders - 1, 0) AS gap_count",
        "bigint(coalesce(datediff(last_order_date, first_order_date), 0)) AS gap_sum",
        f"aggregate({gaps_sql}, 0L, (total, gap) -> total + gap * gap) AS gap_squares",
    )
    spend_df = features.spend_trend(recent_orders_df, snapshot_date)
    return features.build_features_from_totals(
        stats_df.join(spend_df, ID, "left").fillna(0, list(features.SPEND_COLUMNS)),
        snapshot_date,
    )
