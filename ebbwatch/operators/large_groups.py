"""Handle data skew by splitting hot keys into groups small enough for aggregations such as `collect_set`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when, xxhash64

# A group of this size averages ten sampled rows. One three times as large is missed about once in 100,000 times.
LARGE_GROUP_ROWS = 5_000
_SAMPLE_FRACTION = 0.002
# The hot key hashes are sent to every task. Above this limit, all groups are split instead.
MAX_LARGE_GROUPS = 20_000


def get_skew_split_keys(
    df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> list[Column]:
    """Return extra grouping columns that salt hot keys with a hash of `value_cols`, or [] if there are no hot keys.

    Hot keys are detected eagerly by scanning and sampling the key columns. The sample affects only how work
    is distributed: rows with the same key and values always end up in the same group.
    """
    key_hash = f"xxhash64({', '.join(key_cols)})"
    sample_counts = (
        df.select(*key_cols)
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(expr(key_hash))
        .count()
    )
    hot_keys = sample_counts.filter(
        col("count") >= LARGE_GROUP_ROWS * _SAMPLE_FRACTION
    ).take(MAX_LARGE_GROUPS + 1)
    if not hot_keys:
        return []
    hash_literals = ", ".join(f"{hash_value}L" for hash_value, _ in hot_keys)
    should_split = (
        "true"
        if len(hot_keys) > MAX_LARGE_GROUPS
        else f"{key_hash} IN ({hash_literals})"
    )
    return [when(expr(should_split), xxhash64(*value_cols)).alias("_piece")]
