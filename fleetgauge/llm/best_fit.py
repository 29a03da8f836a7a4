"""Best-fit-decreasing bin packing over a histogram of item sizes.

Items of equal size are interchangeable, and the best-fit bin for one remains the best fit until it
has no room for another. All items of a size can therefore be placed in bulk, with the same result
as placing them individually.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

# (size, item count) pairs, sorted by size in descending order.
Histogram = Sequence[tuple[int, int]]


class Run(NamedTuple):
    """Consecutive items, in descending size order, that are assigned to the same bin."""

    bin: int
    size: int


def best_fit_decreasing(histogram: Histogram, capacity: int) -> Iterator[Run]:
    """Assign each item to the fullest bin with room (the oldest on ties), or open a new bin.

    Bins are numbered from 0. An item that exceeds the capacity gets its own bin.
    """
    open_bins, num_bins = None, 0
    for size, count in histogram:
        while count:
            open_bins, best_bin = _pop_ceiling(open_bins, (size, 0))
            free_space, bin_id = best_bin or (max(capacity, size), num_bins)
            num_bins = max(num_bins, bin_id + 1)
            num_placed = min(count, free_space // size)
            yield Run(bin_id, num_placed * size)
            count -= num_placed
            if free_space > num_placed * size:
                open_bins = _insert(open_bins, (free_space - num_placed * size, bin_id))


def find_balanced_capacity(histogram: Histogram, num_bins: int) -> int:
    """Find a capacity that needs at most ``num_bins`` bins, searching up from an even split."""

    def is_feasible(capacity: int) -> bool:
        return all(
            run.bin < num_bins for run in best_fit_decreasing(histogram, capacity)
        )

    low = _capacity_lower_bound(histogram, num_bins) - 1
    step = 1
    while not is_feasible(low + step):
        low, step = low + step, step * 2
    while step > 1:
        step //= 2
        if not is_feasible(low + step):
            low += step
    return low + 1


def _capacity_lower_bound(histogram: Histogram, num_bins: int) -> int:
    """Return a lower bound on bin capacity, excluding items that need their own bin."""
    total = sum(size * count for size, count in histogram)
    for size, count in histogram:
        if size * num_bins <= total:
            break
        total = total - size * count
        num_bins = num_bins - count
    return max(-(-total // num_bins), 1)


_Key = tuple[int, int]


class _Tree(NamedTuple):
    """An AVL tree of open bins, ordered by free space and then by bin ID."""

    left: "_Tree | None"
    key: _Key
    right: "_Tree | None"
    height: int


def _height(tree: _Tree | None) -> int:
    return tree.height if tree else 0


def _make_node(left: _Tree | None, key: _Key, right: _Tree | None) -> _Tree:
    return _Tree(left, key, right, max(_height(left), _height(right)) + 1)


def _rebalance(left: _Tree | None, key: _Key, right: _Tree | None) -> _Tree:
    if _height(left) > _height(right) + 1:
        outer, inner = left.left, left.right
        if _height(outer) >= _height(inner):
            return _make_node(outer, left.key, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, left.key, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, outer = right.left, right.right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), right.key, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, right.key, outer),
        )
    return _make_node(left, key, right)


def _insert(tree: _Tree | None, key: _Key) -> _Tree:
    if tree is None:
        return _make_node(None, key, None)
    if key < tree.key:
        return _rebalance(_insert(tree.left, key), tree.key, tree.right)
    return _rebalance(tree.left, tree.key, _insert(tree.right, key))


def _pop_ceiling(tree: _Tree | None, min_key: _Key) -> tuple[_Tree | None, _Key | None]:
    """Remove the smallest key >= ``min_key``. Return the new tree and that key (None if absent)."""
    if tree is None:
        return None, None
    if tree.key < min_key:
        right, ceiling_key = _pop_ceiling(tree.right, min_key)
        return _rebalance(tree.left, tree.key, right), ceiling_key
    left, ceiling_key = _pop_ceiling(tree.left, min_key)
    if ceiling_key:
        return _rebalance(left, tree.key, tree.right), ceiling_key
    right, successor = _pop_ceiling(tree.right, min_key)
    return _rebalance(left, successor, right) if successor else left, tree.key
