"""Helpers for adding columns with large or expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so that Spark cannot inline their expressions into downstream filters.

    Inlining evaluates the expressions repeatedly and can make the generated code too large for the JVM to compile.
    """
    return df.select(
        "*",
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )
