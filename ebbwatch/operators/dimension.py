"""Build and upsert the distributor dimension, with one row per distributor, from cleaned invoice lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct, try_sum

from ebbwatch.operators.repeats import deduplicate
from ebbwatch.schemas import DISTRIBUTOR, DISTRIBUTOR_ACTIVITY, ID, conform_to_schema

# Preserves all 17 significant digits of a double, from 1e-6 up to the largest storable total.
_EXACT_PRICE = "try_cast(unit_price AS decimal(38,22))"
# Fast path: nearly all prices are whole cents and can be summed as integers, avoiding the slow cast above.
_CENTS = "rint(unit_price * 100)"
_IS_IN_CENTS = f"unit_price < 1e7 AND {_CENTS} / 100 = unit_price"


def trade_by_country(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Aggregate totals by distributor and country, with fixed-size state per group. Supports streaming.

    `invoices` is any DataFrame with distributor IDs and invoice numbers. Each invoice is counted once, under
    the null country, because it may span several countries. Revenue cents and fractional amounts are
    summed separately because together they exceed Spark's maximum decimal precision.
    """
    whole_cents = f"try_cast(quantity * floor({_EXACT_PRICE}) * 100 AS bigint)"
    overflowed = (
        "count(line) > 0 AND (try_sum(cents) IS NULL OR try_sum(fraction) IS NULL)"
    )
    sales = lines.selectExpr(
        ID,
        "country",
        "1 AS line",
        "to_date(invoice_date) AS day",
        f"IF({_IS_IN_CENTS}, quantity * bigint({_CENTS}), {whole_cents}) AS cents",
        f"IF({_IS_IN_CENTS}, 0, quantity * ({_EXACT_PRICE} % 1)) AS fraction",
        "cents IS NULL AS too_large",
    )
    orders = deduplicate(
        invoices.filter("invoice_no IS NOT NULL").select(ID, "invoice_no")
    )
    events = sales.unionByName(
        orders.selectExpr(ID, "1 AS invoice"), allowMissingColumns=True
    )
    return events.groupBy(ID, "country").agg(
        count("line").alias("lines"),
        count("invoice").alias("invoices"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        try_sum("cents").alias("cents"),
        try_sum("fraction").alias("fraction"),
        expr(f"any(too_large) OR ({overflowed})").alias("too_large"),
    )


def roll_up_country_totals(country_totals: DataFrame) -> DataFrame:
    """Roll up the output of `trade_by_country` to one dimension row per distributor."""
    revenue = "try_sum(cents) * 0.01BD + try_cast(try_sum(fraction) AS decimal(18,2))"
    return country_totals.groupBy(ID).agg(
        expr(
            "min_by(country, (-lines, country)) FILTER (WHERE country IS NOT NULL)"
        ).alias("country"),
        F.min("first_day").alias("first_seen_date"),
        F.max("last_day").alias("last_seen_date"),
        F.sum("invoices").alias("total_orders"),
        expr(f"IF(any(too_large), NULL, try_cast({revenue} AS decimal(18,2)))").alias(
            "total_revenue"
        ),
    )


def build_dimension(lines: DataFrame) -> DataFrame:
    """Compute each distributor's most frequent country, first and last dates, distinct invoice count and revenue.

    Revenue is summed from unrounded prices and rounded once. It is null on overflow.
    """
    return roll_up_country_totals(trade_by_country(lines, invoices=lines))


def upsert_dimension(
    dimension: DataFrame, updates: DataFrame, load_time: datetime
) -> DataFrame:
    """Merge new activity into the existing dimension and tag each row with its `change_kind`."""
    incoming = updates.select(ID, struct(*DISTRIBUTOR_ACTIVITY).alias("new"))
    joined = dimension.withColumn("is_stored", lit(True)).join(incoming, ID, "full")
    change_kind = "CASE WHEN new IS NULL THEN 'unchanged' WHEN is_stored THEN 'updated' ELSE 'inserted' END"

    def merge_total(name: str) -> str:
        sum_expr = f"try_cast(coalesce({name}, 0) + coalesce(new.{name}, 0) AS {DISTRIBUTOR[name]})"
        return f"IF(change_kind = 'updated', {sum_expr}, coalesce({name}, new.{name})) AS {name}"

    return joined.withColumns(
        {"change_kind": expr(change_kind), "load_time": lit(load_time)}
    ).selectExpr(
        ID,
        "coalesce(new.country, country) AS country",
        "least(first_seen_date, new.first_seen_date) AS first_seen_date",
        "greatest(last_seen_date, new.last_seen_date) AS last_seen_date",
        merge_total("total_orders"),
        merge_total("total_revenue"),
        "IF(is_stored, created_at, load_time) AS created_at",
        "change_kind",
    )


def infer_missing_distributors(
    lines: DataFrame, dimension: DataFrame, load_time: datetime
) -> DataFrame:
    """Build default rows (inferred members) for distributors in `lines` that are missing from the dimension."""
    defaults = {"total_orders": 0, "total_revenue": 0, "created_at": load_time}
    missing_ids = lines.select(ID).distinct().join(dimension, ID, "left_anti")
    inferred = missing_ids.withColumns(
        {name: lit(defaults.get(name)) for name in DISTRIBUTOR if name != ID}
    )
    return conform_to_schema(inferred, DISTRIBUTOR)
