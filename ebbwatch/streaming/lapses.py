"""Detect lapses: periods of more than 90 days in which a distributor placed no orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_set,
    date_add,
    date_sub,
    datediff,
    inline,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from ebbwatch.functions.labels import CHURN_DAYS
from ebbwatch.schemas import ID

ALERT_KEY = (ID, "last_order_date")


def order_histories(sales: DataFrame) -> DataFrame:
    """Return each distributor's latest `order_date` and closed `lapses`. Supports batch and streaming input.

    State holds only distinct order dates per distributor, so it is bounded by the date range, not the line count.
    """
    dated_sales = sales.filter("order_date IS NOT NULL")
    order_dates = dated_sales.groupBy(ID).agg(
        sort_array(collect_set("order_date")).alias("days")
    )
    gaps_expr = "transform(days, (day, at) -> named_struct('last_order_date', day, 'returned_on', get(days, at + 1)))"
    lapses_expr = f"filter({gaps_expr}, pause -> datediff(pause.returned_on, pause.last_order_date) > {CHURN_DAYS})"
    return order_dates.selectExpr(
        ID, "element_at(days, -1) AS order_date", f"{lapses_expr} AS lapses"
    )


def lapse_alerts(histories: DataFrame, snapshot: Column) -> DataFrame:
    """Return one alert per lapse. `returned_on` is null if the distributor is still inactive at the snapshot date."""
    open_gap = struct(
        col("order_date").alias("last_order_date"),
        lit(None).cast("date").alias("returned_on"),
    )
    gaps = histories.select(ID, inline(array_append("lapses", open_gap)))
    return with_durations(gaps, snapshot).filter(col("silent_days") > CHURN_DAYS)


def with_durations(gaps: DataFrame, snapshot: Column) -> DataFrame:
    """Project order gaps to the alert schema. `silent_days` grows daily for open gaps, so it is never stored."""
    return gaps.select(
        *ALERT_KEY,
        date_add("last_order_date", CHURN_DAYS + 1).alias("lapsed_on"),
        "returned_on",
        datediff(coalesce("returned_on", snapshot), "last_order_date").alias(
            "silent_days"
        ),
    )


def filter_newly_lapsed(
    histories: DataFrame, previous_snapshot: Column, snapshot: Column
) -> DataFrame:
    """Return the histories that crossed the inactivity threshold between two snapshot dates."""
    earliest = date_sub(previous_snapshot, CHURN_DAYS)
    latest = date_sub(snapshot, CHURN_DAYS + 1)
    return histories.filter(col("order_date").between(earliest, latest))


def alert_events(previous_alerts: DataFrame, current_alerts: DataFrame) -> DataFrame:
    """Diff two alert states and return the change events: 'raised', 'closed', 'corrected' or 'withdrawn'."""
    previous = previous_alerts.selectExpr(
        *ALERT_KEY, "true AS was_raised", "returned_on AS was_returned_on"
    )
    event = (
        when(isnull("was_raised"), "raised")
        .when(isnull("lapsed_on"), "withdrawn")
        .when(isnull("was_returned_on") & isnotnull("returned_on"), "closed")
        .when(col("was_returned_on") != col("returned_on"), "corrected")
    )
    joined = current_alerts.join(previous, list(ALERT_KEY), "full").select(
        *ALERT_KEY, "returned_on", event.alias("event")
    )
    return joined.filter("event IS NOT NULL")
