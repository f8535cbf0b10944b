"""Exact decimal arithmetic and null-safe handling of doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def rounded_ratio(
    numerator: str, denominator: str, scale: int, precision: int = 18
) -> Column:
    """Divide two exact SQL expressions, rounding once, half away from zero. Return null on division by zero.

    Spark's decimal division already rounds, to as few as six places for large sums, so rounding its result
    can cause double-rounding errors near ties. Integer division avoids the intermediate rounding.
    """
    dividend = f"CAST({numerator} AS decimal(30,4))"
    divisor = f"CAST({denominator} AS decimal(30,4))"
    unscaled = f"(abs({dividend}) * {2 * 10**scale} + abs({divisor})) div nullif(abs({divisor}) * 2, 0)"
    signed = f"IF(({dividend} < 0) = ({divisor} < 0), 1, -1) * ({unscaled})"
    return expr(f"CAST({signed} * 1E-{scale}BD AS decimal({precision},{scale}))")


def percentage(count: str, total: str, scale: int = 2) -> Column:
    """Return `count` as a percentage of `total`, rounded half up."""
    return rounded_ratio(f"({count}) * 100", total, scale, precision=3 + scale)


def finite_sql(name: str) -> str:
    """Return a SQL predicate for finite values. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"abs({name}) < double('inf')"


def double_literal(value: float) -> str:
    """Format a value as a SQL double literal without losing precision."""
    return f"double('{float(value)!r}')"


def clip(value: Column, lower: float | None, upper: float | None) -> Column:
    """Clip a value to the optional bounds. Unlike `least` and `greatest`, this preserves nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)
