"""Distributed best-fit-decreasing bin packing.

Items of equal size are interchangeable, so the sequential algorithm can run on a size histogram and on ranges of
equally filled bins. Its cost then scales with the number of distinct sizes, not items. Spark counts items by size,
assigns row numbers within each size and joins them to the plan. The result matches a single global pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ebbwatch.llm.frames import with_group_row_number, compute_salt_count
from ebbwatch.llm.ordered_sets import OrderedSet


class Placement(NamedTuple):
    """Assigns items [`first_item`, `end_item`) of one size to consecutive bins, `per_bin` each, from offset `level`."""

    size: int
    first_item: int
    end_item: int
    first_bin: int
    per_bin: int
    level: int


class PackingPlan(NamedTuple):
    placements: list[Placement]
    item_count: int
    bin_count: int


def count_sizes(items: DataFrame) -> dict[int, int]:
    """Collect the item count per `size` to the driver. The caller must bound the number of distinct sizes."""
    return dict(items.groupBy("size").count().collect())


def plan_packing(
    size_counts: Mapping[int, int], capacity: int, free_space_index: OrderedSet
) -> PackingPlan:
    """Assign items of positive size, largest first, to the open bin with the least free space that fits them.

    `free_space_index` must be an empty set; it indexes open bins by remaining capacity. An oversized item gets its
    own bin. Each size splits at most two bin ranges, and filling a range at least halves its free space, so the
    plan has O(sizes x log capacity) placements.
    """
    open_bins: dict[int, list[range]] = {}

    def add_open_bins(free_space: int, bins: range) -> None:
        if free_space and bins:
            free_space_index.add(free_space)
            open_bins.setdefault(free_space, []).append(bins)

    def pop_open_bins(free_space: int) -> range:
        bins = open_bins[free_space].pop()
        if not open_bins[free_space]:
            free_space_index.remove(free_space)
            del open_bins[free_space]
        return bins

    placements, bin_count = [], 0
    for size, count in sorted(size_counts.items(), reverse=True):
        placed_count = 0
        while remaining := count - placed_count:
            if free_space := free_space_index.ceiling(size):
                bins = pop_open_bins(free_space)
            else:
                free_space = max(capacity, size)
                bins = range(
                    bin_count, bin_count + max(remaining // (free_space // size), 1)
                )
                bin_count = bins.stop
            per_bin = min(free_space // size, remaining)
            used_bin_count = min(len(bins), remaining // per_bin)
            end_item = placed_count + used_bin_count * per_bin
            placements.append(
                Placement(
                    size,
                    placed_count,
                    end_item,
                    bins.start,
                    per_bin,
                    max(capacity - free_space, 0),
                )
            )
            add_open_bins(free_space - per_bin * size, bins[:used_bin_count])
            add_open_bins(free_space, bins[used_bin_count:])
            placed_count = end_item
    return PackingPlan(placements, sum(size_counts.values()), bin_count)


def place(items: DataFrame, key_columns: Sequence[str], plan: PackingPlan) -> DataFrame:
    """Add each item's `bin` and its offset in that bin (`level`). `plan` must be built from these items' sizes."""
    matrix = np.array(plan.placements, np.int64).reshape(-1, len(Placement._fields))
    placements = items.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, matrix.T)))
    )
    return (
        with_group_row_number(
            items, "size", key_columns, "item", compute_salt_count(plan.item_count)
        )
        .join(broadcast(placements), "size")
        .filter("item >= first_item AND item < end_item")
        .select(
            *items.columns,
            expr("first_bin + (item - first_item) DIV per_bin").alias("bin"),
            expr("level + (item - first_item) % per_bin * size").alias("level"),
        )
    )
