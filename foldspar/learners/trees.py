"""Histogram-based decision trees, grown by one step per pass over the shards.

Each row contributes a gradient (``pull``, its weighted label or residual), a Hessian
(``curvature``) and a weight (``mass``). A leaf's value is its gradient divided by its Hessian.
Split gain is the increase in squared gradient over weight, which is the Gini gain for sample
weights and the second-order gain when the weight is the Hessian. All of these statistics are sums
over rows, so tasks compute partial sums and Spark aggregates them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from foldspar.functions.matrices import take_unchecked
from foldspar.learners.binning import DEFAULT_BINS, MAX_BINS, Bins
from foldspar.learners.near_copies import NearDuplicateColumns

# A level with more histogram cells than this is processed in several steps; no leaf is skipped.
CELLS_PER_STEP = 2**20

ALL_ROWS = slice(0, None)

# A row goes to ``left`` if its bin is at most ``border``, otherwise to ``left + 1``. A leaf's
# ``left`` points to itself. A leaf is ``open`` while it is still eligible for splitting.
_NODE = np.dtype(
    [
        ("value", "f8"),
        ("mass", "f8"),
        ("gain", "f4"),
        ("feature", "i4"),
        ("left", "i4"),
        ("root", "i2"),
        ("depth", "i2"),
        ("border", "u1"),
        ("open", "?"),
    ]
)
_ROOT = (0.0, 0.0, 0.0, 0, 0, 0, 0, MAX_BINS, True)
_CHUNK_CELLS = 2**15
_LEVELS_AT_ONCE = 6
_ROUNDING = 1e-10

# With at least _MANY_ROWS rows, whole-column comparisons are faster than per-row lookups. Trees
# with at most _TABLED_SPLITS distinct splits map the outcomes through a lookup table; larger trees
# compare whole columns only for their first _COMPARED_SPLITS splits.
_MANY_ROWS = 4096
_TABLED_SPLITS = 10
_COMPARED_SPLITS = 63
# Minimum rows per cell for building a joint histogram over two columns.
_ROWS_PER_PAIR_CELL = 1.5
# Inactive rows are zero-padded rather than filtered out if at least this fraction is active.
_DENSE_SHARE = 0.8
# Near-duplicate columns reuse source histograms if at most this fraction of columns remains.
_ORIGINAL_SHARE = 0.9


@dataclass(frozen=True)
class GrowthParams:
    """Hyperparameters that control tree growth.

    ``order`` is ``level`` (each open leaf takes its best split), ``best`` (only the leaf with the
    highest gain is split) or ``symmetric`` (all leaves share one split). Each split considers
    ``columns`` features, resampled per ``tree``, ``level`` or ``node``. Tree size is limited only
    by ``depth`` and, if set, ``leaves``. Leaf values are clipped to ``largest_value`` in magnitude.
    """

    depth: int
    columns: int
    columns_per: str = "tree"
    order: str = "level"
    leaves: int | None = None
    split_rows: int = 2
    child_mass: float = 0.0
    least_gain: float = 0.0
    l2: float = 0.0
    rate: float = 1.0
    noise: float = 0.0
    largest_value: float = math.inf
    bins: int = DEFAULT_BINS


class Targets(NamedTuple):
    """Per-row training inputs: index in the shard, current leaf, gradient, Hessian and weight.

    ``count`` is the number of examples each row represents.
    """

    rows: np.ndarray
    leaf: np.ndarray
    pull: np.ndarray
    curvature: np.ndarray
    mass: np.ndarray
    count: np.ndarray | float = 1.0


class SplitStats(NamedTuple):
    """Views of a step's sums: four totals per node, and ``gradient + 1j * weight`` per cell."""

    pull: np.ndarray
    curvature: np.ndarray
    mass: np.ndarray
    count: np.ndarray
    histogram: np.ndarray


@dataclass(frozen=True)
class Tree:
    """One or more trees with the same growth parameters, stored with their root nodes first.

    For a pruned tree returned by ``stem``, ``cut_from`` holds the full tree's node count and first
    frontier leaf.
    """

    growth: GrowthParams
    seed: int
    nodes: np.ndarray
    cut_from: tuple[int, ...] = ()

    @classmethod
    def planted(cls, params: GrowthParams, seed: int, roots: int = 1) -> Tree:
        nodes = np.array([_ROOT], _NODE).repeat(roots)
        nodes["root"] = nodes["left"] = np.arange(roots)
        return cls(params, seed, nodes)

    @property
    def is_open(self) -> bool:
        return bool(self.nodes["open"].any())

    @property
    def frontier(self) -> np.ndarray:
        """The open leaves to evaluate next. Competing leaves must be evaluated in the same step."""
        params = self.growth
        leaves = np.flatnonzero(self.nodes["open"])
        leaves_per_step = max(CELLS_PER_STEP // (params.columns * params.bins), 1)
        return leaves[:leaves_per_step] if params.order == "level" else leaves

    @property
    def sums_bytes(self) -> int:
        n_cells = len(self.frontier) * self.growth.columns * self.growth.bins
        return 8 * (4 * len(self.nodes) + 2 * n_cells)

    def leaf_of(self, bins: np.ndarray, row_slice: slice = ALL_ROWS) -> np.ndarray:
        """Return the leaf index of each row in ``row_slice``."""
        splits = feature, threshold, left = self._splits()
        internal = np.flatnonzero(left != np.arange(len(left)))
        depths = self.nodes["depth"]
        rows = np.arange(*row_slice.indices(len(bins)))
        if len(rows) < _MANY_ROWS or not len(internal):
            return _traverse_deep(
                bins, rows, np.zeros_like(rows), *splits, depths.max()
            )

        split_keys, bits = np.unique(
            feature[internal] << 8 | threshold[internal], return_inverse=True
        )
        if len(split_keys) <= _TABLED_SPLITS:
            bitmask = np.zeros(
                len(rows), np.min_scalar_type((1 << len(split_keys)) - 1)
            )
            for column, split_bin in (
                divmod(key, 1 << 8) for key in reversed(split_keys.tolist())
            ):
                bitmask += bitmask
                bitmask += (bins[row_slice, column] > split_bin).view(np.uint8)
            outcomes = (
                np.arange(1 << len(split_keys))[:, None] >> np.arange(len(split_keys))
                & 1
            )
            node_bits = np.zeros_like(feature)
            roots = np.zeros(len(outcomes), np.intp)
            node_bits[internal] = bits
            is_leaf = left == np.arange(len(left))
            return take_unchecked(
                _traverse_all(outcomes, roots, node_bits, is_leaf, left, depths.max()),
                bitmask,
            )

        top_nodes = internal[:_COMPARED_SPLITS]
        other_nodes = internal[_COMPARED_SPLITS:]
        node_ids = np.zeros(len(rows), np.min_scalar_type(left[top_nodes].max() + 1))
        for node in top_nodes.tolist():
            goes_right = (bins[row_slice, feature[node]] > threshold[node]).view(
                np.uint8
            )
            node_ids += (node_ids == node).view(np.uint8) * (
                goes_right + node_ids.dtype.type(left[node] - node)
            )
        remaining_depth = depths.max() - depths[other_nodes].min(initial=depths.max())
        return _traverse_deep(
            bins, rows, node_ids.astype(np.intp), *splits, remaining_depth
        )

    def at_frontier(
        self, bins: np.ndarray, rows: np.ndarray, roots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and leaves of the rows that reach the frontier from their roots."""
        node_ids = _traverse_deep(
            bins, rows, roots, *self._splits(), int(self.nodes["depth"].max())
        )
        is_frontier = np.zeros(len(self.nodes), bool)
        is_frontier[self.frontier] = True
        positions = np.flatnonzero(take_unchecked(is_frontier, node_ids))
        return positions, take_unchecked(node_ids, positions)

    def stem(self) -> Tree:
        """Prune the tree for the next step by collapsing branches that have no frontier leaves.

        A tree with a leaf limit is not pruned, because it needs its full leaf count.
        """
        if self.growth.leaves:
            return replace(self, cut_from=self._stage)
        left = self.nodes["left"].astype(np.intp)
        parent = np.arange(len(self.nodes))
        internal = np.flatnonzero(left != parent)
        parent[left[internal]] = parent[left[internal] + 1] = internal
        on_path = np.zeros(len(left), bool)
        node_ids = self.frontier
        while len(node_ids := node_ids[~on_path[node_ids]]):
            on_path[node_ids] = True
            node_ids = parent[node_ids]
        retained = np.flatnonzero(on_path[parent] | (self.nodes["depth"] == 0))
        nodes = self.nodes.take(retained)
        is_pruned = ~on_path[retained]
        new_ids = np.empty_like(left)
        new_ids[retained] = np.arange(len(retained))
        nodes["left"] = new_ids[np.where(is_pruned, retained, left[retained])]
        nodes["border"][is_pruned], nodes["open"][is_pruned] = MAX_BINS, False
        return replace(self, nodes=nodes, cut_from=self._stage)

    def shoots(self, grown_tree: Tree) -> np.ndarray:
        """Return the nodes a step updated or added in this pruned tree, with full-tree indices."""
        added = np.arange(len(self.nodes), len(grown_tree.nodes))
        nodes = grown_tree.nodes.take(np.append(self.frontier, added))
        nodes["left"] += self.cut_from[0] - len(self.nodes)
        return nodes

    def grafted(self, node_updates: np.ndarray) -> Tree:
        """Return the full tree with the node updates from ``shoots`` merged in."""
        leaves, n_nodes = self.frontier, len(self.nodes)
        changed = node_updates[: len(leaves)]
        added = node_updates[len(leaves) :]
        nodes = np.append(self.nodes.view(np.uint8), added.view(np.uint8)).view(_NODE)
        nodes[leaves] = changed
        nodes["left"][leaves] = np.where(
            changed["left"] < n_nodes, leaves, changed["left"]
        )
        return replace(self, nodes=nodes)._closed_where_full()

    def measure(
        self,
        bins: np.ndarray,
        targets: Targets,
        copies: NearDuplicateColumns | None = None,
    ) -> np.ndarray:
        """Return a step's sums: node totals, then one cell per frontier leaf, column and bin."""
        rows, leaf, gradient, hessian, weight, count = targets
        columns = self._columns(bins.shape[1])
        sums = np.zeros(self.sums_bytes // 8)
        stats = self.unpack(sums)
        n_nodes = len(self.nodes)
        stats.pull[:] = np.bincount(leaf, gradient, n_nodes)
        stats.mass[:] = np.bincount(leaf, weight, n_nodes)
        stats.curvature[:] = (
            stats.mass if hessian is weight else np.bincount(leaf, hessian, n_nodes)
        )
        stats.count[:] = np.bincount(leaf, count * (weight > 0), n_nodes)

        # Pack gradient and weight into one complex number to accumulate them together.
        node_to_frontier, packed = np.full(n_nodes, -1), np.empty(len(rows), complex)
        node_to_frontier[self.frontier] = np.arange(len(columns))
        frontier_idx, packed.real, packed.imag = (
            take_unchecked(node_to_frontier, leaf),
            gradient,
            weight,
        )
        active = np.flatnonzero((frontier_idx >= 0) & (weight > 0))
        if len(active) < len(rows):
            rows, frontier_idx, packed = (
                take_unchecked(arr, active) for arr in (rows, frontier_idx, packed)
            )
        if len(active):
            by_column = (
                _fill_by_column
                if copies is None
                else partial(_fill_histogram_with_duplicates, copies)
            )
            fill = (
                _fill_histogram_by_row
                if self.growth.columns_per == "node"
                else by_column
            )
            fill(
                stats.histogram.reshape(*columns.shape, -1),
                bins,
                columns,
                rows,
                frontier_idx,
                packed,
            )
        return sums

    def unpack(self, sums: np.ndarray) -> SplitStats:
        n_totals = 4 * len(self.nodes)
        return SplitStats(
            *sums[:n_totals].reshape(4, -1), sums[n_totals:].view(complex)
        )

    def grown(self, sums: np.ndarray, width: int) -> Tree:
        """Return the tree with non-empty nodes updated and its frontier leaves split or closed."""
        params = self.growth
        nodes = self.nodes.copy()
        n_nodes = len(self.nodes)
        gradient, hessian, weight, count, histogram = self.unpack(sums)
        nonempty = np.flatnonzero(count)
        nodes["value"][nonempty] = self._value(gradient[nonempty], hessian[nonempty])
        nodes["mass"][nonempty] = weight[nonempty]

        leaves = self.frontier
        columns = self._columns(width)
        has_min_rows = count[leaves] >= params.split_rows
        histogram = histogram.reshape(*columns.shape, params.bins)
        nodes["open"][leaves] = False
        leaves = leaves[has_min_rows]
        columns = columns[has_min_rows]
        if not len(leaves):
            return replace(self, nodes=nodes)

        histogram = histogram if has_min_rows.all() else histogram[has_min_rows]
        column, threshold, gain, child_sums = self._best_splits(histogram)
        splittable = np.flatnonzero(gain > -np.inf)
        best_first = splittable[(-gain[splittable]).argsort(kind="stable")]
        selected = best_first[self._may_split(nodes["root"][leaves[best_first]])]
        parents = leaves[selected]

        children = np.array([_ROOT], _NODE).repeat(2 * len(selected)).reshape(-1, 2)
        children["left"] = n_nodes + np.arange(children.size).reshape(-1, 2)
        children["root"] = nodes["root"][parents, None]
        children["depth"] = nodes["depth"][parents, None] + 1
        children["mass"] = child_sums[selected].imag
        fractions = children["mass"] / weight[parents, None]
        children["value"] = self._value(
            child_sums[selected].real, fractions * hessian[parents, None]
        )
        children["open"] = children["depth"] < params.depth
        children["open"] &= (children["mass"] >= 2 * params.child_mass) & (
            children["mass"] > 0
        )

        nodes["open"][leaves[best_first]] = True
        nodes["open"][parents] = False
        nodes["feature"][parents] = columns[selected, column[selected]]
        nodes["border"][parents] = threshold[selected]
        nodes["gain"][parents] = gain[selected]
        nodes["left"][parents] = children["left"][:, 0]
        return replace(
            self, nodes=np.concatenate([nodes, children.ravel()])
        )._closed_where_full()

    def _closed_where_full(self) -> Tree:
        if self.growth.leaves:
            self.nodes["open"] &= self._room()[self.nodes["root"]] > 0
        return self

    @property
    def _stage(self) -> tuple[int, ...]:
        return self.cut_from or (len(self.nodes), *self.frontier[:1].tolist())

    def _splits(self) -> list[np.ndarray]:
        dtypes = {"feature": np.intp, "border": np.uint8, "left": np.intp}
        return [self.nodes[name].astype(dtype) for name, dtype in dtypes.items()]

    def _room(self) -> np.ndarray:
        """Return the remaining leaf budget for each root."""
        return self.growth.leaves - (np.bincount(self.nodes["root"]) + 1) // 2

    def _may_split(self, roots: np.ndarray) -> np.ndarray:
        """Return a mask of the leaves to split now, given their roots in descending gain order."""
        if self.growth.order != "best" and not self.growth.leaves:
            return np.ones(len(roots), bool)
        by_root = roots.argsort(kind="stable")
        rank = np.empty(len(roots), int)
        rank[by_root] = np.arange(len(roots)) - roots[by_root].searchsorted(
            roots[by_root]
        )
        return rank < (1 if self.growth.order == "best" else self._room()[roots])

    def _best_splits(self, histogram: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each leaf's best column, threshold, gain (``-inf`` if no split) and child sums."""
        params = self.growth
        leaves = np.arange(len(histogram))
        left = histogram.cumsum(axis=2)
        total = left[:, :1, -1]
        left = left.reshape(len(leaves), -1)
        parent_score = self._worth(total)
        min_weight = np.maximum(params.child_mass, _ROUNDING * total.imag)
        gain = np.empty(left.shape)
        is_valid = np.empty(left.shape, bool)
        step = max(_CHUNK_CELLS // 2 // left.shape[1], 1)
        for chunk in (
            slice(start, start + step) for start in range(0, len(leaves), step)
        ):
            right = total[chunk] - left[chunk]
            gain[chunk] = (
                self._worth(left[chunk]) + self._worth(right) - parent_score[chunk]
            )
            is_valid[chunk] = (
                np.minimum(left[chunk].imag, right.imag) >= min_weight[chunk]
            )

        if params.order == "symmetric":
            gain[~is_valid] = 0
            jitter = params.noise * self._random("level").standard_normal(gain.shape[1])
            score = np.where(is_valid.any(axis=0), gain.sum(axis=0) + jitter, -np.inf)
            best = np.full(
                len(leaves), np.isclose(score, score.max(), 1e-12, 0).argmax()
            )
            should_split = is_valid.any()
        else:
            # Compare gains in single precision so that rounding errors do not break ties.
            gain[~is_valid] = -np.inf
            best = (gain / total.imag).astype("f4").argmax(axis=1)
            should_split = (
                gain[leaves, best] > params.least_gain + _ROUNDING * parent_score[:, 0]
            )
        child_sums = np.stack(
            [left[leaves, best], total[:, 0] - left[leaves, best]], axis=1
        )
        gain = np.where(should_split, gain[leaves, best], -np.inf).astype("f4")
        return best // params.bins, best % params.bins, gain, child_sums

    def _worth(self, sums: np.ndarray) -> np.ndarray:
        return sums.real**2 / np.maximum(sums.imag + self.growth.l2, 1e-150)

    def _value(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        params = self.growth
        value = params.rate * gradient / np.maximum(hessian + params.l2, 1e-150)
        return value.clip(-params.largest_value, params.largest_value)

    def _columns(self, width: int) -> np.ndarray:
        """Sample candidate features for each frontier leaf; every task gets the same sample."""
        params, n_leaves = self.growth, len(self.frontier)
        if params.columns >= width:
            return np.tile(np.arange(width), (n_leaves, 1))
        draws = n_leaves if params.columns_per == "node" else 1
        sampled = _sample_columns(
            self._entropy(params.columns_per), draws, params.columns, width
        )
        return sampled if draws == n_leaves else sampled.repeat(n_leaves, axis=0)

    def _random(self, scope: str) -> np.random.Generator:
        return np.random.default_rng(self._entropy(scope))

    def _entropy(self, scope: str) -> tuple[int, ...]:
        return self.seed, *([0] if scope == "tree" else self._stage)


@dataclass(frozen=True)
class Ensemble:
    """Fitted trees stored as concatenated node arrays; ``gain`` is NaN at leaves."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    depth: int

    @classmethod
    def of(cls, trees: Sequence[Tree], bins: Bins | None = None) -> Ensemble:
        """Build an ensemble that scores raw features if ``bins`` is given, else bin indices."""
        nodes = np.frombuffer(b"".join(tree.nodes.tobytes() for tree in trees), _NODE)
        sizes = np.array([len(tree.nodes) for tree in trees], np.int32)
        offsets = (sizes.cumsum(dtype=np.int32) - sizes).repeat(sizes)
        left = nodes["left"] + offsets
        if nodes["root"].any():
            by_tree = (offsets + nodes["root"]).argsort(kind="stable")
            nodes, left = (
                nodes[by_tree],
                by_tree.argsort().astype(np.int32)[left[by_tree]],
            )
        feature, threshold, value = (
            nodes[name].copy() for name in ("feature", "border", "value")
        )
        gain = np.where(left == np.arange(len(left)), np.nan, nodes["gain"])
        if bins is not None:
            threshold = bins.borders[
                feature, np.minimum(threshold, bins.borders.shape[1] - 1)
            ]
        roots = np.flatnonzero(nodes["depth"] == 0)
        return cls(
            roots,
            feature,
            threshold,
            left,
            value,
            gain,
            int(nodes["depth"].max(initial=0)),
        )

    def __len__(self) -> int:
        return len(self.roots)

    def groups(self, size: int) -> Iterator[Ensemble]:
        """Yield sub-ensembles of about ``size`` bytes whose totals sum to this ensemble's."""
        arrays = self.feature, self.threshold, self.left, self.value, self.gain
        nodes_per_group = max(size // sum(arr.itemsize for arr in arrays), 1)
        _, group_starts = np.unique(self.roots // nodes_per_group, return_index=True)
        offsets = np.append(self.roots, len(self.left))
        for first_tree, end_tree in pairwise([*group_starts, len(self)]):
            start = int(offsets[first_tree])
            feature, threshold, left, value, gain = (
                arr[start : offsets[end_tree]] for arr in arrays
            )
            roots = self.roots[first_tree:end_tree] - start
            yield Ensemble(
                roots, feature, threshold, left - start, value, gain, self.depth
            )

    def total(self, x: np.ndarray) -> np.ndarray:
        """Return the sum of leaf values across all trees for each row."""
        totals = np.zeros(len(x))
        step = max(_CHUNK_CELLS // max(len(self), 1), 1)
        x = np.ascontiguousarray(x)
        for start in range(0, len(x), step):
            rows = np.arange(start, min(start + step, len(x)))
            splits = self.feature, self.threshold, self.left
            rows_and_roots = rows.repeat(len(self)), np.tile(self.roots, len(rows))
            leaves = _traverse_deep(x, *rows_and_roots, *splits, self.depth)
            totals[rows] = (
                self.value.take(leaves).reshape(len(rows), len(self)).sum(axis=1)
            )
        return totals


def tree_seed(seed: int, tree_idx: int) -> int:
    """Derive a tree's seed from the ensemble seed and the tree's index."""
    return (seed << 32) + tree_idx


@lru_cache(maxsize=128)
def _sample_columns(
    entropy: tuple[int, ...], draws: int, columns: int, width: int
) -> np.ndarray:
    """Sample sorted feature indices per draw. Cached because a task reuses them for every block."""
    order = np.random.default_rng(entropy).random((draws, width)).argpartition(columns)
    return np.sort(order[:, :columns])


def _fill_histogram_by_row(
    histogram: np.ndarray,
    bins: np.ndarray,
    columns: np.ndarray,
    rows: np.ndarray,
    place: np.ndarray,
    values: np.ndarray,
) -> None:
    """Add each row's value to its leaf's histograms; ``place`` is the leaf's frontier index.

    The gradient and ``weight - gradient`` are accumulated separately. In a random forest one of
    them is 0, so each row needs only one real addition.
    """
    n_leaves, _, n_bins = histogram.shape
    flat_bins, row_stride, column_stride = _flatten_with_strides(bins)
    offsets = columns.T.copy() * column_stride
    step = max(_CHUNK_CELLS // 2, 2 * n_leaves * n_bins)
    for chunk in (slice(start, start + step) for start in range(0, len(rows), step)):
        parts = values[chunk].view(float).copy()
        parts[1::2] -= parts[::2]
        nonzero = np.flatnonzero(parts != 0)
        frontier_idx = take_unchecked(place[chunk], nonzero >> 1)
        row_offsets = take_unchecked(rows[chunk], nonzero >> 1) * row_stride
        hist_offsets = frontier_idx * (2 * n_bins) + (nonzero & 1)
        parts = take_unchecked(parts, nonzero)
        for column, offset in enumerate(offsets):
            indices = take_unchecked(offset, frontier_idx)
            indices += row_offsets
            np.add(
                hist_offsets,
                take_unchecked(flat_bins, indices) * np.uint16(2),
                out=indices,
            )
            sums = np.bincount(indices, parts, 2 * n_leaves * n_bins)
            histogram[:, column] += sums.view(complex).reshape(n_leaves, n_bins)
    histogram.imag += histogram.real


def _fill_by_column(
    histogram: np.ndarray,
    bins: np.ndarray,
    columns: np.ndarray,
    rows: np.ndarray,
    place: np.ndarray,
    values: np.ndarray,
) -> None:
    """Fill the histogram by column. Requires ascending rows and the same columns for all leaves.

    With enough rows, columns are paired into joint histograms whose marginals are the per-column
    histograms. This halves the number of additions.
    """
    n_leaves, n_columns, n_bins = histogram.shape
    spans, rows = _slice_around_gap(bins, rows)
    length = rows[-1] + 1
    if _DENSE_SHARE * length <= len(rows) < length:
        padded = np.zeros(length, np.intp), np.zeros(length, complex)
        padded[0][rows], padded[1][rows] = place, values
        place, values = padded
    rows = rows if len(place) < length else None
    if len(place) >= max(_ROWS_PER_PAIR_CELL * n_leaves * n_bins**2, _MANY_ROWS):
        _add_pairs(histogram, spans, columns[0], rows, place, values)
        return

    step = min(max(_CHUNK_CELLS // max(len(place), n_leaves * n_bins), 1), n_columns)
    hist_offsets = (np.arange(step)[:, None] * n_leaves + place) * n_bins
    hist_offsets = hist_offsets.astype(np.min_scalar_type(step * n_leaves * n_bins))
    values = np.tile(values, step)
    indices = np.empty(hist_offsets.shape, np.intp)
    for start in range(0, n_columns, step):
        codes = np.hstack([span[columns[0, start : start + step]] for span in spans])
        codes = codes if rows is None else take_unchecked(codes, rows)
        indices[: len(codes)] = hist_offsets[: len(codes)] + codes
        sums = np.zeros((len(codes), n_leaves, n_bins), complex)
        np.add.at(sums.ravel(), indices[: len(codes)].ravel(), values[: codes.size])
        histogram[:, start : start + step] = sums.swapaxes(0, 1)


def _fill_histogram_with_duplicates(
    copies: NearDuplicateColumns,
    histogram: np.ndarray,
    bins: np.ndarray,
    columns: np.ndarray,
    rows: np.ndarray,
    place: np.ndarray,
    values: np.ndarray,
) -> None:
    """Fill the histogram like ``_fill_by_column``, reusing work for near-duplicate columns.

    Each near-duplicate copies its source column's histogram and corrects for the rows that differ.
    """
    (n_leaves, n_columns, n_bins), sources = histogram.shape, copies.sources(columns[0])
    unique_sources, inverse = np.unique(sources, return_inverse=True)
    if len(unique_sources) > _ORIGINAL_SHARE * n_columns or len(rows) < max(
        _MANY_ROWS, 8 * n_leaves * n_bins
    ):
        _fill_by_column(histogram, bins, columns, rows, place, values)
        return
    sums = np.empty((n_leaves, len(unique_sources), n_bins), complex)
    _fill_by_column(sums, bins, unique_sources[None], rows, place, values)
    sums.take(inverse, axis=1, out=histogram, mode="wrap")

    positions = np.full(len(bins), -1)
    duplicates = np.flatnonzero(sources != columns[0])
    positions[rows] = np.arange(len(rows))
    column, diff_idx = copies.differences(columns[0, duplicates])
    row_idx = take_unchecked(positions, take_unchecked(copies.rows, diff_idx))
    active = np.flatnonzero(row_idx >= 0)
    row_idx, column, diff_idx = (
        take_unchecked(arr, active) for arr in (row_idx, column, diff_idx)
    )
    hist_offsets = (
        take_unchecked(place, row_idx) * n_columns + take_unchecked(duplicates, column)
    ) * n_bins
    deltas = take_unchecked(values, row_idx)
    np.subtract.at(
        histogram.ravel(),
        hist_offsets + take_unchecked(copies.original_bins, diff_idx),
        deltas,
    )
    np.add.at(
        histogram.ravel(),
        hist_offsets + take_unchecked(copies.own_bins, diff_idx),
        deltas,
    )


def _slice_around_gap(
    bins: np.ndarray, rows: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return column slices that skip a long gap, such as a held-out fold, and reindexed rows."""
    diffs = np.diff(rows, prepend=rows[0])
    positions = rows - rows[0]
    if diffs[gap := diffs.argmax()] < _MANY_ROWS:
        return [bins.T[:, rows[0] : rows[-1] + 1]], positions
    positions[gap:] -= diffs[gap] - 1
    return [
        bins.T[:, segment[0] : segment[-1] + 1] for segment in np.split(rows, [gap])
    ], positions


def _add_pairs(
    histogram: np.ndarray,
    spans: Sequence[np.ndarray],
    columns: np.ndarray,
    rows: np.ndarray | None,
    place: np.ndarray,
    values: np.ndarray,
) -> None:
    """Fill per-column histograms from the marginals of each column pair's joint histogram."""
    n_leaves, n_columns, n_bins = histogram.shape
    dtype = np.min_scalar_type(n_leaves * n_bins**2)
    indices = np.empty(len(place), np.intp)
    hist_offsets = (place * n_bins).astype(dtype)
    joint = np.empty(n_leaves * n_bins**2, complex)
    by_first = joint.view(float).reshape(n_bins, -1)
    by_second = by_first.reshape(-1, 2 * n_bins)
    sum_over_first = np.ones(n_bins)
    sum_over_second = np.tile(np.eye(2), (n_bins, 1))
    sums = np.empty((n_columns, n_leaves, n_bins), complex)
    stride = dtype.type(n_leaves * n_bins)
    for first, second in zip(range((n_columns + 1) // 2), reversed(range(n_columns))):
        codes = np.concatenate([span[columns[first]] for span in spans], dtype=dtype)
        codes *= stride
        codes += np.concatenate([span[columns[second]] for span in spans], dtype=dtype)
        codes = codes if rows is None else take_unchecked(codes, rows)
        codes += hist_offsets
        indices[:] = codes
        by_first.fill(0)
        np.add.at(joint, indices, values)
        sums[second] = (
            (sum_over_first @ by_first).view(complex).reshape(n_leaves, n_bins)
        )
        sums[first] = (
            (by_second @ sum_over_second).view(complex).reshape(n_bins, n_leaves).T
        )
    histogram[:] = sums.swapaxes(0, 1)


def _flatten_with_strides(x: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Return a matrix flattened in memory order, with its row and column strides in elements."""
    return (
        (x.T.ravel(), 1, len(x)) if x.flags.f_contiguous else (x.ravel(), x.shape[1], 1)
    )


def _traverse_all(x: np.ndarray, node_ids: np.ndarray, *splits_and_depth) -> np.ndarray:
    return _traverse(x, np.arange(len(x)), node_ids, *splits_and_depth)


def _traverse_deep(
    x: np.ndarray,
    rows: np.ndarray,
    node_ids: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    left: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Traverse a few levels at a time, continuing only with rows that have not reached a leaf."""
    if depth <= 2 * _LEVELS_AT_ONCE:
        return _traverse(x, rows, node_ids, feature, threshold, left, depth)
    leaves, positions = np.empty(len(rows), np.intp), np.arange(len(rows))
    while len(positions):
        leaves[positions] = node_ids = _traverse(
            x, rows, node_ids, feature, threshold, left, _LEVELS_AT_ONCE
        )
        active = np.flatnonzero(take_unchecked(left, node_ids) != node_ids)
        positions, rows, node_ids = (
            take_unchecked(arr, active) for arr in (positions, rows, node_ids)
        )
    return leaves


def _traverse(
    x: np.ndarray,
    rows: np.ndarray,
    node_ids: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    left: np.ndarray,
    depth: int,
) -> np.ndarray:
    flat_x, row_stride, column_stride = _flatten_with_strides(x)
    row_offsets = rows * row_stride
    column_offsets = feature if column_stride == 1 else feature * np.intp(column_stride)
    for _ in range(depth):
        goes_right = take_unchecked(
            flat_x, row_offsets + take_unchecked(column_offsets, node_ids)
        ) > take_unchecked(threshold, node_ids)
        node_ids = take_unchecked(left, node_ids).astype(np.intp, copy=False)
        node_ids += goes_right
    return node_ids
