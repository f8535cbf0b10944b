"""Distributor history: monthly snapshots, cohort retention and activity before the last order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    floor,
    last_day,
    lead,
    sequence,
    trunc,
)

from ebbwatch.functions.labels import status_name
from ebbwatch.operators.features import get_snapshot_date_column, with_recency
from ebbwatch.runtime import materialize
from ebbwatch.schemas import ID, LABEL


def monthly_rfm(sales: DataFrame) -> DataFrame:
    """Compute each distributor's RFM values and churn label as of the first day after each month with sales.

    Sales are aggregated by month once and forward-filled, rather than rescanned for each snapshot.
    """
    dated_sales = sales.filter("order_date IS NOT NULL").withColumn(
        "snapshot_date", date_add(last_day("order_date"), 1)
    )
    # One row per calendar month, which bounds both the window and the broadcasts below.
    months = (
        dated_sales.select("snapshot_date")
        .distinct()
        .selectExpr(
            "snapshot_date",
            "row_number() OVER (ORDER BY snapshot_date) AS month_no",
            "count(*) OVER () AS months",
        )
    )
    new_invoices = (
        dated_sales.filter("invoice_no IS NOT NULL")
        .groupBy(ID, "invoice_no")
        .agg(F.min("snapshot_date").alias("snapshot_date"))
    )
    events = dated_sales.drop("invoice_no").unionByName(
        new_invoices, allowMissingColumns=True
    )
    monthly_totals = events.groupBy(ID, "snapshot_date").agg(
        count("invoice_no").alias("invoices"),
        F.sum("order_value").alias("spend"),
        F.max("order_date").alias("last_order_date"),
    )

    running_window = Window.partitionBy(ID).orderBy("month_no")
    fill_end_month = coalesce(
        lead("month_no").over(running_window) - 1, col("months").cast("int")
    )
    intervals = monthly_totals.join(broadcast(months), "snapshot_date").select(
        ID,
        "last_order_date",
        F.sum("invoices").over(running_window).alias("frequency"),
        F.sum("spend").over(running_window).cast("decimal(18,2)").alias("monetary"),
        sequence("month_no", fill_end_month).alias("month_nos"),
    )
    filled = intervals.withColumn("month_no", explode("month_nos")).join(
        broadcast(months), "month_no"
    )
    history = with_recency(filled, col("snapshot_date"))
    return history.select(
        "snapshot_date", ID, "recency_days", "frequency", "monetary", LABEL
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for distributor cohorts, defined by first order month.

    Sales are first aggregated by distributor and month, so window sizes depend only on the number of months.
    """
    dated_sales = sales.filter("order_date IS NOT NULL")
    monthly_totals = dated_sales.groupBy(
        ID, trunc("order_date", "month").alias("month")
    ).agg(F.sum("order_value").alias("revenue"))
    cohort_month = F.min("month").over(Window.partitionBy(ID))
    cohort_groups = monthly_totals.withColumn("cohort_month", cohort_month).groupBy(
        "cohort_month", "month"
    )
    intervals = cohort_groups.agg(
        count("*").alias("buyers"), F.sum("revenue").alias("revenue")
    ).selectExpr(
        "*",
        "int(months_between(month, cohort_month)) AS first_no",
        "first(buyers) OVER (PARTITION BY cohort_month ORDER BY month) AS cohort_size",
        "lead(month) OVER (PARTITION BY cohort_month ORDER BY month) AS next_month",
        "add_months(max(month) OVER (), 1) AS end_month",
    )
    last_month_no = (
        "int(months_between(coalesce(next_month, end_month), cohort_month)) - 1"
    )
    return intervals.selectExpr(
        "*", f"explode(sequence(first_no, {last_month_no})) AS month_no"
    ).selectExpr(
        "cohort_month",
        "month_no",
        "cohort_size",
        "IF(month_no = first_no, buyers, 0) AS ordering_count",
        "ordering_count / cohort_size AS retention_rate",
        "CAST(IF(month_no = first_no, coalesce(revenue, 0), 0) AS decimal(18,2)) AS revenue",
    )


def activity_before_last_order(sales: DataFrame, period_days: int) -> DataFrame:
    """Summarize order activity, spend and SKUs by status for each full period before a distributor's last order.

    The join that attaches periods to sales includes `order_date` in its key to spread out skewed distributors.
    """
    dated_sales = sales.filter("order_date IS NOT NULL")
    window = Window.partitionBy(ID)
    date_bounds = {
        "first_order_date": F.min("order_date").over(window),
        "last_order_date": F.max("order_date").over(window),
    }
    order_dates = materialize(
        dated_sales.select(ID, "order_date").distinct().withColumns(date_bounds)
    )
    period_lookup = with_recency(
        order_dates, get_snapshot_date_column(order_dates)
    ).select(
        ID,
        "order_date",
        status_name(col(LABEL)).alias("status"),
        ceil(datediff("last_order_date", "order_date") / period_days)
        .cast("int")
        .alias("period_no"),
        floor(datediff("last_order_date", "first_order_date") / period_days)
        .cast("int")
        .alias("periods"),
    )
    lifespans = (
        period_lookup.filter("period_no = 0 AND periods > 0")
        .groupBy("status", "periods")
        .count()
    )
    lifespan_periods = lifespans.selectExpr(
        "status", "count", "explode(sequence(1, periods)) AS period_no"
    )
    distributor_counts = lifespan_periods.groupBy("status", "period_no").agg(
        F.sum("count").alias("distributor_count")
    )

    period_sales = dated_sales.join(
        period_lookup.filter("period_no BETWEEN 1 AND periods"), [ID, "order_date"]
    )
    distributor_totals = period_sales.groupBy("status", "period_no", ID).agg(
        F.sum("order_value").alias("spend"), count_distinct("product").alias("skus")
    )
    period_totals = distributor_totals.groupBy("status", "period_no").agg(
        count("*").alias("ordering_count"),
        F.sum("spend").alias("spend"),
        F.sum("skus").alias("skus"),
    )
    return distributor_counts.join(
        period_totals, ["status", "period_no"], "left"
    ).selectExpr(
        *distributor_counts.columns,
        "coalesce(ordering_count, 0) AS ordering_count",
        "CAST(coalesce(spend, 0) AS decimal(18,2)) AS total_spend",
        "double(total_spend) / distributor_count AS mean_spend",
        "coalesce(skus, 0) / distributor_count AS mean_skus",
    )
