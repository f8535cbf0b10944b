from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ebbwatch.llm import best_fit
from ebbwatch.llm.ordered_sets import BalancedTree, SegmentTree

SET_FACTORIES = [BalancedTree, lambda: SegmentTree(64)]


def reference_best_fit(sizes, capacity: int) -> list[int]:
    """Return the sorted bin loads from naive best-fit-decreasing packing."""
    loads = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [i for i, load in enumerate(loads) if load + size <= capacity]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += size
        else:
            loads.append(size)
    return sorted(loads)


@pytest.mark.parametrize("new_set", SET_FACTORIES)
@given(values=st.lists(st.integers(1, 64), max_size=80))
def test_ceiling_returns_smallest_member_at_or_above_key(new_set, values):
    tree, members = new_set(), set()
    for value in values:
        (tree.remove if value in members else tree.add)(value)
        members ^= {value}
    for key in range(1, 66):
        assert tree.ceiling(key) == min(
            (member for member in members if member >= key), default=None
        )


def test_balanced_tree_height_stays_logarithmic():
    tree = BalancedTree()
    for value in range(1, 4096):
        tree.add(value)
    assert tree.height == 12
    for value in range(1, 4090):
        tree.remove(value)
    assert tree.height == 3


@pytest.mark.parametrize("new_set", SET_FACTORIES)
@given(counts=st.dictionaries(st.integers(1, 80), st.integers(1, 25), max_size=12))
def test_packing_plan_matches_reference_best_fit(new_set, counts):
    plan = best_fit.plan_packing(counts, 64, new_set())
    loads = defaultdict(int)
    placed_counts = Counter()
    for size, first_item, end_item, first_bin, per_bin, initial_load in plan.placements:
        assert first_item == placed_counts[size]
        placed_counts[size] = end_item
        for i in range(end_item - first_item):
            assert loads[first_bin + i // per_bin] == initial_load + i % per_bin * size
            loads[first_bin + i // per_bin] += size
    assert placed_counts == counts and sorted(loads) == list(range(plan.bin_count))
    assert sorted(loads.values()) == reference_best_fit(placed_counts.elements(), 64)


def test_packing_plan_stays_compact_for_trillions_of_pieces():
    counts = {size: 10**12 // (size + 7) for size in range(1, 2049)}
    assert (
        len(best_fit.plan_packing(counts, 2048, SegmentTree(2048)).placements)
        < 10 * 2048
    )
