"""Order-level aggregations. An order is the set of lines sharing a distributor, invoice number and date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    lag,
    size,
    struct,
)

from ebbwatch.operators.large_groups import get_skew_split_keys
from ebbwatch.schemas import ID, ORDER_SUMMARY, conform_to_schema

ORDER_KEY = (ID, "invoice_no", "order_date")

_LINE_TOTALS = ("line_items", "total_qty", "order_value")


def to_sales(lines: DataFrame) -> DataFrame:
    """Project stored lines to the feature inputs: order key, quantity, value and uppercased product code."""
    return lines.selectExpr(
        ID,
        "invoice_no",
        "to_date(invoice_date) AS order_date",
        "quantity",
        "CAST(quantity * unit_price AS decimal(12,2)) AS order_value",
        "upper(stock_code) AS product",
    )


def order_summary(sales: DataFrame) -> DataFrame:
    """Compute each order's line count, quantity, value and distinct product count. Null keys are grouped too.

    Each order is shuffled as one row with its product set, whereas `count_distinct` would shuffle all lines twice.
    Values are summed as integer cents because Spark sums decimals of this precision much more slowly.
    """
    split_keys = get_skew_split_keys(sales, [ID, "invoice_no"], ["product"])
    partial_totals = sales.groupBy(*ORDER_KEY, *split_keys).agg(
        count("*").alias("line_items"),
        F.sum("quantity").alias("total_qty"),
        expr("sum(bigint(order_value * 100)) * 0.01BD").alias("order_value"),
        size(collect_set("product")).alias("unique_products"),
    )
    return conform_to_schema(
        _aggregate_orders(partial_totals) if split_keys else partial_totals,
        ORDER_SUMMARY,
    )


def compute_order_values(sales: DataFrame) -> DataFrame:
    """Compute only each order's value, which, unlike its distinct product count, reduces well before the shuffle."""
    return sales.groupBy(*ORDER_KEY).agg(F.sum("order_value").alias("order_value"))


def order_items(sales: DataFrame) -> DataFrame:
    """Aggregate lines, quantity and value by order and product. Storing these allows exact incremental updates."""
    return _aggregate_items(_to_items(sales))


def summarize_changed_orders(
    new_items: DataFrame, existing_items: DataFrame | None
) -> DataFrame:
    """Summarize the orders that new items create or update, including any existing items of those orders."""
    items = (
        new_items
        if existing_items is None
        else _aggregate_items(new_items.unionByName(existing_items))
    )
    return _aggregate_orders(
        items.withColumn("unique_products", isnotnull("product").cast("int"))
    )


def summarize_streamed_orders(
    new_sales: DataFrame, existing_sales: DataFrame | None
) -> DataFrame:
    """Summarize the orders that newly streamed sales create or update, including any existing sales of those orders."""
    sales = (
        new_sales if existing_sales is None else new_sales.unionByName(existing_sales)
    )
    # Avoid `order_summary`, whose skew detection would evaluate these sales a second time.
    return summarize_changed_orders(order_items(sales), None)


def filter_by_orders(df: DataFrame, orders: DataFrame) -> DataFrame:
    """Keep rows whose order key appears in `orders`, using a null-safe semi join."""
    order_keys = orders.select(*(col(name).alias(f"_{name}") for name in ORDER_KEY))
    return df.join(
        order_keys,
        [col(name).eqNullSafe(col(f"_{name}")) for name in ORDER_KEY],
        "semi",
    )


def compute_order_gaps(sales: DataFrame) -> DataFrame:
    """Return each order with the distributor's previous order date and the gap in days.

    Only the first order of a day needs an earlier date. The window therefore runs over one row per day, which
    keeps it bounded even for a skewed distributor with many orders.
    """
    orders = sales.select(*ORDER_KEY).distinct()
    orders_by_day = orders.groupBy(ID, "order_date")
    first_daily_orders = orders_by_day.agg(
        expr("IF(any(invoice_no IS NULL), NULL, min(invoice_no)) AS invoice_no")
    ).select(
        _order_key_struct().alias("opener"),
        lag("order_date")
        .over(Window.partitionBy(ID).orderBy("order_date"))
        .alias("day_before"),
    )
    previous_date = "IF(opener IS NULL, order_date, day_before)"
    return orders.join(
        first_daily_orders, _order_key_struct() == col("opener"), "left"
    ).selectExpr(
        *ORDER_KEY,
        f"{previous_date} AS previous_order_date",
        f"datediff(order_date, {previous_date}) AS gap_days",
    )


def _order_key_struct() -> Column:
    """Return the order key as a struct, which makes equality on its fields null-safe."""
    return struct(*ORDER_KEY)


def _to_items(sales: DataFrame) -> DataFrame:
    return sales.selectExpr(
        *ORDER_KEY, "product", "1 AS line_items", "quantity AS total_qty", "order_value"
    )


def _aggregate_items(items: DataFrame) -> DataFrame:
    return items.groupBy(*ORDER_KEY, "product").agg(*map(_total, _LINE_TOTALS))


def _aggregate_orders(partial_totals: DataFrame) -> DataFrame:
    return partial_totals.groupBy(*ORDER_KEY).agg(
        *map(_total, (*_LINE_TOTALS, "unique_products"))
    )


def _total(name: str) -> Column:
    return F.sum(name).cast(ORDER_SUMMARY[name]).alias(name)
