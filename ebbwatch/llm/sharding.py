"""Assign documents to shards using best-fit-decreasing bin packing, without splitting groups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, length, lit, pmod, struct

from ebbwatch.llm import best_fit
from ebbwatch.llm.frames import (
    with_group_row_number,
    salted_join,
    compute_salt_count,
    store,
)
from ebbwatch.llm.ordered_sets import BalancedTree

# Group sizes are rounded up to this many significant bits. This wastes under 0.1% of a shard and limits
# the planner to fewer than 56,000 distinct sizes, regardless of corpus size.
SIZE_BITS = 11


def assign_shards(
    df: DataFrame,
    group_key: Column,
    size: Column,
    *,
    capacity: int | None = None,
    shard_count: int | None = None,
) -> DataFrame:
    """Add `shard` and `slot` (position within the shard), both consecutive from 0, to rows with a `doc_id`.

    Rows with the same `group_key` share a shard. Groups are placed largest first into the tightest-fitting shard,
    found through a balanced tree of remaining capacities. Pass `capacity` to get as few shards as the heuristic
    allows, or `shard_count` to search for the smallest capacity that fits that many shards, which makes their
    sizes nearly equal. A group that exceeds the capacity gets its own shard. Slots are ordered by a hash of the
    id, so each shard is read in shuffled order.

    Null keys form one group, null sizes count as 0, and duplicate rows get separate slots. Ties between groups of
    equal size are broken by hash. Other columns are preserved, but existing `shard` and `slot` columns are
    overwritten. With too few groups the trailing shards are unused, and empty input returns an empty DataFrame.
    """
    if (capacity is None) == (shard_count is None) or (
        capacity or shard_count or 0
    ) < 1:
        raise ValueError("give either a positive capacity or a positive shard count")
    keyed_rows = df.select(
        "doc_id",
        struct(group_key.alias("value")).alias("group"),
        coalesce(size.cast("long"), lit(0)).alias("size"),
        struct("*").dropFields("shard", "slot").alias("row"),
    )
    group_totals = keyed_rows.groupBy("group").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    groups = store(
        group_totals.withColumn("size", _round_up_size(greatest("size", lit(1))))
    )
    salt_count = compute_salt_count(groups.agg(F.sum("rows")).first()[0] or 0)

    size_counts = best_fit.count_sizes(groups)
    plan = (
        _plan_for_shard_count(size_counts, shard_count)
        if shard_count
        else best_fit.plan_packing(size_counts, capacity, BalancedTree())
    )
    group_shards = best_fit.place(groups, ["group"], plan).select(
        "group", col("bin").cast("int").alias("shard")
    )
    sharded_df = salted_join(keyed_rows, group_shards, "group", "doc_id", salt_count)
    return with_group_row_number(
        sharded_df, "shard", ["doc_id", "group"], "slot", salt_count
    ).select("row.*", "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by `shard`. A shard can span tasks; its file names sort in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")


def _round_up_size(size: Column) -> Column:
    excess_bits = greatest(length(F.bin(size)) - SIZE_BITS, lit(0))
    return size + pmod(-size, F.pow(lit(2), excess_bits).cast("long"))


def _plan_for_shard_count(
    size_counts: Mapping[int, int], shard_count: int
) -> best_fit.PackingPlan:
    """Build a plan as in MULTIFIT (Coffman et al. 1978), finding the capacity by exponential then binary search."""
    low = _capacity_lower_bound(size_counts, shard_count) - 1
    step = 1
    while (
        best_plan := best_fit.plan_packing(size_counts, low + step, BalancedTree())
    ).bin_count > shard_count:
        low, step = low + step, 4 * step
    high = low + step
    while high - low > 1:
        mid = (low + high) // 2
        candidate_plan = best_fit.plan_packing(size_counts, mid, BalancedTree())
        if candidate_plan.bin_count > shard_count:
            low = mid
        else:
            high, best_plan = mid, candidate_plan
    return best_plan


def _capacity_lower_bound(size_counts: Mapping[int, int], shard_count: int) -> int:
    """Return a lower bound on capacity: the mean shard load after giving each larger group its own shard."""
    total_size = sum(size * count for size, count in size_counts.items())
    for size, count in sorted(size_counts.items(), reverse=True):
        if size * shard_count <= total_size:
            break
        total_size = total_size - size * count
        shard_count = shard_count - count
    return max(-(-total_size // shard_count), 1)
