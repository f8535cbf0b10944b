"""Ordered sets of positive integers with logarithmic-time ceiling queries (smallest member >= a given value)."""

from __future__ import annotations

from typing import NamedTuple, Protocol


class OrderedSet(Protocol):
    def add(self, value: int) -> None: ...

    def remove(self, value: int) -> None: ...

    def ceiling(self, value: int) -> int | None: ...


class SegmentTree:
    """An ordered set for small value ranges. Each value has a leaf, and each node stores its subtree's maximum."""

    def __init__(self, max_value: int):
        self._first_leaf = 1 << max_value.bit_length()
        self._largest = [0] * (2 * self._first_leaf)

    def add(self, value: int) -> None:
        self._set_leaf(value, value)

    def remove(self, value: int) -> None:
        self._set_leaf(value, 0)

    def ceiling(self, value: int) -> int | None:
        if self._largest[1] < value:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._largest[2 * node] < value)
        return self._largest[node]

    def _set_leaf(self, index: int, value: int) -> None:
        node = self._first_leaf + index
        self._largest[node] = value
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


class BalancedTree:
    """An ordered set for unbounded values, backed by an AVL tree. Memory use scales with the number of members."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, value: int) -> None:
        self._root = _insert(self._root, value)

    def remove(self, value: int) -> None:
        self._root = _delete(self._root, value)

    def ceiling(self, value: int) -> int | None:
        return _ceiling(self._root, value)


class _Node(NamedTuple):
    left: _Node | None
    value: int
    right: _Node | None
    height: int


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(left: _Node | None, value: int, right: _Node | None) -> _Node:
    return _Node(left, value, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _Node | None, value: int, right: _Node | None) -> _Node:
    """Build a node from two subtrees, rotating if their heights differ by two."""
    if _height(left) > _height(right) + 1:
        outer, inner = left.left, left.right
        if _height(outer) >= _height(inner):
            return _make_node(outer, left.value, _make_node(inner, value, right))
        return _make_node(
            _make_node(outer, left.value, inner.left),
            inner.value,
            _make_node(inner.right, value, right),
        )
    if _height(right) > _height(left) + 1:
        inner, outer = right.left, right.right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, value, inner), right.value, outer)
        return _make_node(
            _make_node(left, value, inner.left),
            inner.value,
            _make_node(inner.right, right.value, outer),
        )
    return _make_node(left, value, right)


def _ceiling(node: _Node | None, value: int) -> int | None:
    best = None
    while node:
        best, node = (
            (node.value, node.left) if node.value >= value else (best, node.right)
        )
    return best


def _insert(node: _Node | None, value: int) -> _Node:
    if node is None:
        return _make_node(None, value, None)
    if value < node.value:
        return _rebalance(_insert(node.left, value), node.value, node.right)
    if value > node.value:
        return _rebalance(node.left, node.value, _insert(node.right, value))
    return node


def _delete(node: _Node | None, value: int) -> _Node | None:
    if node is None:
        return None
    if value < node.value:
        return _rebalance(_delete(node.left, value), node.value, node.right)
    if value > node.value:
        return _rebalance(node.left, node.value, _delete(node.right, value))
    successor = _ceiling(node.right, value)
    return (
        node.left
        if successor is None
        else _rebalance(node.left, successor, _delete(node.right, successor))
    )
