"""Tests for reports and metrics on small datasets with hand-computed expected results."""

import math
from datetime import date, datetime
from decimal import Decimal

from ebbwatch.plans import reports
from tests.helpers import assert_same_rows, write

NOON = datetime(2011, 3, 1, 12)


def line(
    line_id: int,
    buyer: str,
    day: str | None = "2011-03-01",
    product_code: str = "P",
    price: int = 1,
) -> tuple:
    return (
        line_id,
        "1",
        buyer,
        product_code,
        "Pen",
        1,
        day and datetime.fromisoformat(day),
        Decimal(price),
        None,
    )


def write_sheet(source: str, rows: list[tuple]) -> str:
    write(source, "sheet_year_one", rows)
    return write(source, "sheet_year_two", [])


def test_cohort_retention_includes_every_month_through_latest_order(spark, source):
    orders = [
        ("A", "2010-12-31"),
        ("B", "2010-12-01"),
        ("A", "2011-02-01"),
        ("C", "2011-03-31"),
        ("D", None),
    ]
    write(
        source,
        "order_lines",
        [line(line_id, *order) for line_id, order in enumerate([*orders, orders[2]])],
    )
    december_cohort = [
        (0, 2, 2, 1.0, 2),
        (1, 2, 0, 0.0, 0),
        (2, 2, 1, 0.5, 2),
        (3, 2, 0, 0.0, 0),
    ]
    expected = [
        *((date(2010, 12, 1), *month) for month in december_cohort),
        (date(2011, 3, 1), 0, 1, 1, 1.0, 1),
    ]
    assert_same_rows(reports.cohort_retention(spark, source), expected)


def test_pre_churn_trajectory_counts_only_complete_periods_before_last_order(
    spark, source
):
    churned = [
        ("2011-01-01", "P", 7),
        ("2011-01-21", "p", 2),
        ("2011-01-30", "P", 3),
        ("2011-01-31", "Q", 50),
    ]
    active = [
        line(10, "stayed", "2011-05-13"),
        line(11, "stayed", "2011-06-01"),
        line(12, "new", "2011-06-01"),
    ]
    write(
        source,
        "order_lines",
        [
            *(line(line_id, "faded", *order) for line_id, order in enumerate(churned)),
            *active,
        ],
    )
    expected = [
        ("Active", 1, 1, 0, 0, 0.0, 0.0),
        ("Churned", 1, 1, 1, 5, 5.0, 1.0),
        ("Churned", 2, 1, 0, 0, 0.0, 0.0),
        ("Churned", 3, 1, 1, 7, 7.0, 1.0),
    ]
    assert_same_rows(
        reports.pre_churn_trajectory(spark, source, period_days=10), expected
    )
