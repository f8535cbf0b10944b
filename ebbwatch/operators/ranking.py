"""Exact ranks, quantiles and running totals over tables too large for one task.

A window with no partition key, or a low-cardinality one, sorts everything in one or a few tasks. These operators
range partition the rows instead, then combine per-partition summaries to find each partition's global offset.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from ebbwatch.runtime import materialize
from ebbwatch.schemas import ID

PARTITION_ID = "_part"

GroupSizes = Mapping[Hashable, int]


def with_rank(
    df: DataFrame, *order_by: Column, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number as `place`. Intended for small, already aggregated reports."""
    return df.withColumn(
        "place", row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    )


def with_sequential_ids(df: DataFrame, id_col: str, first_id: int = 1) -> DataFrame:
    """Assign consecutive IDs in arbitrary order, without shuffling the rows."""
    indexed = materialize(
        df.withColumns(
            {PARTITION_ID: spark_partition_id(), id_col: monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy(PARTITION_ID).agg(
        count("*").alias("_rows"), F.min(id_col).alias("_start")
    )
    offsets = partition_stats.selectExpr(
        PARTITION_ID,
        f"sum(_rows) OVER (ORDER BY {PARTITION_ID}) - _rows - _start AS _shift",
    )
    # The broadcast side has one row per partition.
    joined = indexed.join(broadcast(offsets), PARTITION_ID)
    return joined.select(
        (col(id_col) + col("_shift") + first_id).alias(id_col), *df.columns
    )


def get_rows_at_ranks(
    df: DataFrame,
    group: Column,
    value: Column,
    select_ranks: Callable[[GroupSizes], Mapping[Hashable, Iterable[int]]],
) -> tuple[GroupSizes, dict[tuple[Hashable, int], Row]]:
    """Collect the distributors at exact ranks within a small number of groups.

    Rows are ordered by value and then ID, so even a heavily repeated value spreads across partitions.
    `select_ranks` maps the group sizes to the 1-based ranks to fetch. Returns the group sizes and a mapping
    from (group, rank) to a row containing the `value` and ID.
    """
    keyed = df.select(group.alias("group"), value.alias("value"), ID)
    ordered = keyed.repartitionByRange(*keyed.columns).sortWithinPartitions(
        *keyed.columns
    )
    # Range boundaries are resampled on every evaluation, so materialize to keep the row IDs (`address`) stable.
    indexed = materialize(
        ordered.withColumns(
            {
                PARTITION_ID: spark_partition_id(),
                "address": monotonically_increasing_id(),
            }
        )
    )

    row_id_ranges = defaultdict(list)
    partition_stats = indexed.groupBy(PARTITION_ID, "group").agg(
        F.min("address"), count("*")
    )
    for _, key, start, length in sorted(partition_stats.collect()):
        row_id_ranges[key].append(range(start, start + length))
    sizes = {key: sum(map(len, ranges)) for key, ranges in row_id_ranges.items()}
    requested_ranks = [
        (key, rank) for key, ranks in select_ranks(sizes).items() for rank in ranks
    ]
    ranks_by_row_id = {
        _locate_rank(row_id_ranges[key], rank): (key, rank)
        for key, rank in requested_ranks
    }
    selected_rows = (
        indexed.filter(col("address").isin(*ranks_by_row_id)).collect()
        if ranks_by_row_id
        else []
    )
    return sizes, {ranks_by_row_id[row.address]: row for row in selected_rows}


def _locate_rank(row_id_ranges: Iterable[range], rank: int) -> int:
    for row_ids in row_id_ranges:
        if rank <= len(row_ids):
            return row_ids[rank - 1]
        rank -= len(row_ids)
    raise IndexError("rank beyond the end of its group")


def exact_quantiles(
    df: DataFrame, group: Column, value: Column, probabilities: Sequence[Decimal]
) -> dict[Hashable, list[Decimal]]:
    """Compute linearly interpolated quantiles of each group's non-null values.

    Spark's built-in exact `percentile` would hold every distinct value of a group in one task's memory.
    """

    def get_bounding_ranks(size: int, probability: Decimal) -> tuple[int, int]:
        return (
            math.floor((size - 1) * probability) + 1,
            math.ceil((size - 1) * probability) + 1,
        )

    def select_ranks(sizes: GroupSizes) -> dict[Hashable, list[int]]:
        return {
            key: [rank for p in probabilities for rank in get_bounding_ranks(size, p)]
            for key, size in sizes.items()
        }

    sizes, rows_by_rank = get_rows_at_ranks(
        df.filter(value.isNotNull()), group, value, select_ranks
    )

    def interpolate_quantile(key: Hashable, probability: Decimal) -> Decimal:
        lower, upper = (
            Decimal(rows_by_rank[key, rank].value)
            for rank in get_bounding_ranks(sizes[key], probability)
        )
        return lower + (upper - lower) * ((sizes[key] - 1) * probability % 1)

    return {key: [interpolate_quantile(key, p) for p in probabilities] for key in sizes}


class RankBuckets:
    """Split each group's distributors, ordered by value and ID, into buckets of exact sizes.

    Only the boundary rows are stored. Rows are assigned to buckets by comparison with those boundaries, so
    the table being scored needs no sort or join.
    """

    def __init__(
        self,
        df: DataFrame,
        group: Column,
        value: Column,
        get_bucket_sizes: Callable[[GroupSizes], Mapping[Hashable, Sequence[int]]],
    ):
        def get_boundary_ranks(sizes: GroupSizes) -> dict[Hashable, list[int]]:
            return {
                key: list(accumulate(bucket_sizes))[:-1]
                for key, bucket_sizes in get_bucket_sizes(sizes).items()
            }

        def select_ranks(sizes: GroupSizes) -> dict[Hashable, list[int]]:
            return {
                key: [rank for rank in ranks if rank > 0]
                for key, ranks in get_boundary_ranks(sizes).items()
            }

        sizes, rows_by_rank = get_rows_at_ranks(df, group, value, select_ranks)
        self._last_rows = {
            key: [rows_by_rank.get((key, rank)) for rank in ranks]
            for key, ranks in get_boundary_ranks(sizes).items()
        }

    def number(self, group: Hashable, value: Column) -> Column:
        """Return the 0-based bucket index for each row of the given group."""
        bucket_index, distributor_id = lit(0), col(ID)
        for boundary in self._last_rows.get(group, []):
            if boundary is None:
                bucket_index += 1
            else:
                bucket_index += (
                    (value > boundary.value)
                    | ((value == boundary.value) & (distributor_id > boundary[ID]))
                ).cast("int")
        return bucket_index


def even_bucket_sizes(
    size: int, num_buckets: int, remainder_start: int = 0
) -> list[int]:
    """Return `num_buckets` sizes that differ by at most 1, with the larger ones starting at `remainder_start`."""
    return [
        size // num_buckets + ((i - remainder_start) % num_buckets < size % num_buckets)
        for i in range(num_buckets)
    ]


def range_partition(df: DataFrame, by: Sequence[str], order_by: Column) -> DataFrame:
    """Range partition by group and sort key, and record each row's partition in the `PARTITION_ID` column."""
    return df.repartitionByRange(*by, order_by).withColumn(
        PARTITION_ID, spark_partition_id()
    )


def with_running_totals(
    df: DataFrame, by: Sequence[str], order_by: Column, count_cols: Sequence[str]
) -> DataFrame:
    """Add per-group `<name>_so_far` and `<name>_total` columns. The sort key must be unique within each group."""
    partitioned = materialize(range_partition(df, by, order_by))
    group_window = Window.partitionBy(*by)
    partition_totals = partitioned.groupBy(PARTITION_ID, *by).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    offsets = partition_totals.select(
        PARTITION_ID,
        *by,
        count("*").over(group_window).alias("_parts"),
        *(
            (F.sum(name).over(group_window.orderBy(PARTITION_ID)) - col(name)).alias(
                f"_{name}_before"
            )
            for name in count_cols
        ),
        *(
            (F.sum(name).over(group_window) - col(name)).alias(f"_{name}_outside")
            for name in count_cols
        ),
    )
    # Only a partition's first and last groups can span partitions, so at most two rows per partition are broadcast.
    joined = partitioned.join(
        broadcast(offsets.filter("_parts > 1")), [PARTITION_ID, *by], "left"
    )

    partition_window = Window.partitionBy(PARTITION_ID, *by)
    running_window = partition_window.orderBy(order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = []
    for name in count_cols:
        totals.append(
            (F.sum(name).over(running_window) + zeroifnull(f"_{name}_before")).alias(
                f"{name}_so_far"
            )
        )
        totals.append(
            (F.sum(name).over(partition_window) + zeroifnull(f"_{name}_outside")).alias(
                f"{name}_total"
            )
        )
    return joined.select(*df.columns, *totals)


def aggregate_by_quantile_bin(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    num_bins: int,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each group's values into roughly equal-frequency bins by exact rank. Tied values share a bin.

    Values are binned by midrank, so a heavily tied value gets its own bin and leaves others empty. Each bin has
    a 1-based `band_no`, its `lowest` and `highest` values, a `row_count` and the sums of `sum_cols`.
    """
    sums = [F.sum(name).alias(name) for name in sum_cols]
    value_counts = df.groupBy(*by, value).agg(count("*").alias("row_count"), *sums)
    bin_no = expr(
        f"int((2 * row_count_so_far - row_count) * {num_bins} div (2 * row_count_total)) + 1 AS band_no"
    )
    bin_stats = (
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
        F.sum("row_count").alias("row_count"),
    )
    return (
        with_running_totals(value_counts, by, col(value), ["row_count"])
        .groupBy(*by, bin_no)
        .agg(*bin_stats, *sums)
    )
