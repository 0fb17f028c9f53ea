"""Space cut into boxes by repeated median splits: the partitioner behind the neighbour join."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from foldwise.functions.numeric import COMPARISON_DECIMALS

POINTS_PER_LEAF = 96
QUERIES_PER_STEP = 4_096
# Distances this close may compare as equal, so a search must reach that much further.
TIE_TOLERANCE = 2 * 10.0**-COMPARISON_DECIMALS
# From this many coordinates on, boxes rule out few pairs, and it pays to bound distances before computing them.
MIN_PREFILTER_DIMENSIONS = 12
# Keeps a bound below the true distance, whatever the rounding of a matrix product.
_BOUND_SHRINK = 1 - 1e-9


def norms(gaps: np.ndarray, p: float) -> np.ndarray:
    """Minkowski lengths along the last axis."""
    if p == 2:
        return np.sqrt(np.einsum("...i,...i->...", gaps, gaps))
    return np.einsum("...i->...", np.abs(gaps) if p == 1 else np.abs(gaps) ** p) ** (
        1 / p
    )


@dataclass(frozen=True)
class Boxes:
    """A binary tree of boxes. Node i splits on `axis[i]` at `cut[i]` into `child[i]` and the node after it.

    A leaf has child 0. `low` and `high` bound each node's box.
    """

    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def around(
        cls, points: np.ndarray, capacity: int, at_least: int, tight: bool
    ) -> "Boxes":
        """Split until a leaf holds at most `capacity` of the points, but never fewer than `at_least`.

        `tight` boxes hug their points. Otherwise the leaves tile all of space, as they must when the
        points are only a sample.
        """
        unbounded = np.full(points.shape[1], np.inf)
        pending = [(points, -unbounded, unbounded)]
        nodes = []
        while len(nodes) < len(pending):
            (members, low, high), pending[len(nodes)] = pending[len(nodes)], None
            if tight:
                low = members.min(axis=0)
                high = members.max(axis=0)
            split = (
                _median_split(members, at_least) if len(members) > capacity else None
            )
            if split is None:
                nodes.append((0, 0.0, 0, low, high))
                continue
            axis, cut = split
            nodes.append((axis, cut, len(pending), low, high))
            on_axis = np.arange(len(low)) == axis
            is_above = members[:, axis] >= cut
            pending.append((members[~is_above], low, np.where(on_axis, cut, high)))
            pending.append((members[is_above], np.where(on_axis, cut, low), high))
        return cls(*map(np.array, zip(*nodes)))

    def home(self, points: np.ndarray) -> np.ndarray:
        """The leaf into which each point falls."""
        nodes = np.zeros(len(points), dtype=np.int64)
        while (moving := np.flatnonzero(self.child[nodes])).size:
            at = nodes[moving]
            nodes[moving] = self.child[at] + (
                points[moving, self.axis[at]] >= self.cut[at]
            )
        return nodes

    def others_in_reach(
        self, points: np.ndarray, radii: np.ndarray, p: float, slack: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a point's index and a leaf, other than its home, within its radius divided by `1 + slack`."""
        homes = self.home(points)
        reach = radii / (1 + slack) + TIE_TOLERANCE
        owners = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=np.int64)
        found = [(owners[:0], nodes[:0])]
        while owners.size:
            at = points[owners]
            is_near = (
                norms(at - np.clip(at, self.low[nodes], self.high[nodes]), p)
                <= reach[owners]
            )
            is_leaf = self.child[nodes] == 0
            is_found = is_near & is_leaf & (nodes != homes[owners])
            found.append((owners[is_found], nodes[is_found]))
            owners = owners[is_near & ~is_leaf]
            children = self.child[nodes[is_near & ~is_leaf]]
            owners = np.tile(owners, 2)
            nodes = np.concatenate([children, children + 1])
        return tuple(map(np.concatenate, zip(*found)))


def _median_split(members: np.ndarray, at_least: int) -> tuple[int, float] | None:
    """The most even cut on the widest axis that leaves `at_least` points on each side, if there is one."""
    spreads = np.abs(members - members.mean(axis=0)).sum(axis=0)
    for axis in np.argsort(-spreads, kind="stable"):
        values = np.sort(members[:, axis])
        starts = np.flatnonzero(values[1:] > values[:-1]) + 1
        starts = starts[(starts >= at_least) & (starts <= len(values) - at_least)]
        if starts.size:
            return int(axis), float(
                values[starts[np.abs(starts - len(values) / 2).argmin()]]
            )
    return None


def nearest_pairs(
    queries: np.ndarray,
    radii: np.ndarray,
    points: np.ndarray,
    k: int,
    p: float,
    slack: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Inside a task: each query's `k` nearest points within its radius, as query index, point index and distance.

    The points are boxed once more, so a query is only compared with the few leaves around it. Ties go to
    the point that comes first.
    """
    leaves = Boxes.around(points, max(POINTS_PER_LEAF, 4 * k), k, tight=True)
    members = dict(_group_by_key(leaves.home(points), np.arange(len(points))))
    homes, radii = leaves.home(queries), radii.copy()

    def visit(
        leaf: int, owners: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = _compute_distances_within_radius(
            queries[owners], radii[owners] + TIE_TOLERANCE, points[members[leaf]], p
        )
        if len(members[leaf]) >= k:
            radii[owners] = np.minimum(
                radii[owners], np.partition(lengths, k - 1)[:, k - 1]
            )
        row, place = np.nonzero(lengths <= radii[owners, None] + TIE_TOLERANCE)
        return owners[row], members[leaf][place], lengths[row, place]

    for step in np.array_split(
        np.argsort(homes), math.ceil(len(queries) / QUERIES_PER_STEP)
    ):
        pairs = [visit(*group) for group in _group_by_key(homes[step], step)]
        owners, others = leaves.others_in_reach(queries[step], radii[step], p, slack)
        pairs += [visit(*group) for group in _group_by_key(others, step[owners])]
        yield _select_k_nearest(*map(np.concatenate, zip(*pairs)), k)


def _compute_distances_within_radius(
    queries: np.ndarray, reach: np.ndarray, points: np.ndarray, p: float
) -> np.ndarray:
    """The distances of queries by points. Those beyond a query's `reach` may be given as infinite.

    Sums of squared gaps, or of their fourth powers, expand into one matrix product, and bound the distance of
    any order of 2 or more from below. Only the pairs that this bound leaves are measured.
    """
    width = queries.shape[1]
    order = 2 if p == 2 else 4
    if p < 2 or width < MIN_PREFILTER_DIMENSIONS or np.isinf(reach).all():
        return norms(queries[:, None, :] - points, p)
    factors = [
        _BOUND_SHRINK,
        *(math.comb(order, power) for power in range(1, order)),
        _BOUND_SHRINK,
    ]
    with np.errstate(over="ignore", invalid="ignore"):
        terms = [
            factor * power
            for factor, power in zip(factors, reversed(_powers(-points, order)))
        ]
        sums = np.hstack(_powers(queries, order)) @ np.hstack(terms).T
        limits = (reach * width ** max(1 / order - 1 / p, 0)) ** order
    row, place = np.nonzero((sums <= limits[:, None]) | ~np.isfinite(sums))
    lengths = np.full(sums.shape, np.inf)
    lengths[row, place] = norms(queries[row] - points[place], p)
    return lengths


def _powers(values: np.ndarray, highest: int) -> list[np.ndarray]:
    return list(
        accumulate([values] * highest, np.multiply, initial=np.ones_like(values))
    )


def _group_by_key(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    distinct, starts = np.unique(keys[order], return_index=True)
    return zip(distinct.tolist(), np.split(values[order], starts[1:]))


def _select_k_nearest(
    owners: np.ndarray, neighbours: np.ndarray, lengths: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """The first `k` candidate pairs of each owner."""
    order = np.lexsort(
        (neighbours, np.rint(lengths * 10.0**COMPARISON_DECIMALS), owners)
    )
    kept = order[
        np.arange(len(order)) - np.searchsorted(owners[order], owners[order]) < k
    ]
    return owners[kept], neighbours[kept], lengths[kept]
