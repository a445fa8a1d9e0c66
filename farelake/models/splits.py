"""Executor-side histogram building and split finding for random forest training.

A cell aggregates rows whose features fall into the same bins. ``bins`` has one row per feature, and
the first two rows of ``totals`` hold weights and label sums; both have one column per cell.
The root is node 1, and the children of node ``n`` are ``2n`` and ``2n + 1``.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

ROOT, LEAF = 1, -1
NODE_DTYPE = np.dtype(
    [("node", "i8"), ("feature", "i1"), ("bin", "u2"), ("value", "f8")]
)

# Relative tolerance below which differences between means are treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-12
# Process cells in chunks that fit in the CPU cache.
_CELLS_PER_CHUNK = 12_000
# Minimum cell count for a node to get its own group, and the batch size for pooling smaller nodes.
_OWN_CELLS, _POOLED_NODES = 2_000, 12

# Sorted distinct keys and the totals for each key.
Histogram = tuple[np.ndarray, np.ndarray]
# All cells for a set of nodes: each cell's node index within its level, its bins and its totals.
# A large node's group uses a scalar index, which avoids a node lookup per cell.
Group = tuple[np.ndarray | int, np.ndarray, np.ndarray]

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Splitter:
    """Finds splits that minimize squared error, sampling ``tried`` of the ``features`` per node.

    For 0/1 labels, Gini impurity is twice the variance, so both criteria select the same splits.
    """

    features: int
    tried: int
    max_bins: int
    max_depth: int
    seed: int

    def candidates(self, tree_id: int, nodes: np.ndarray) -> np.ndarray:
        """Sample candidate features, one column per node, deterministically across tasks."""
        salts = np.random.SeedSequence([self.seed, tree_id]).generate_state(
            self.features, np.uint64
        )
        hashes = salts[:, None] + nodes.astype(np.uint64)
        for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            hashes = (hashes ^ hashes >> np.uint64(30)) * np.uint64(multiplier)
        return np.sort(np.argsort(hashes, axis=0)[: self.tried], axis=0)

    def split(
        self, nodes: np.ndarray, candidates: np.ndarray, histograms: Iterable[Histogram]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each node's best split and return the node records, child IDs and child totals.

        Expects one histogram per row of ``candidates``, keyed by node index and bin.
        A record's ``value`` is the split gain for an internal node, or the mean label for a leaf.
        """
        records, child_totals = leaves(nodes, 0), 0
        for features, (keys, totals) in zip(candidates, histograms):
            node_idx = keys // self.max_bins
            starts = np.searchsorted(node_idx, np.arange(len(nodes)))
            weight, label_sum = np.add.reduceat(totals[:2], starts, axis=1)
            mean = label_sum / weight
            parent_weight = weight[node_idx]
            left_weight = _segmented_cumsum(totals[0], starts, node_idx)
            residual = _segmented_cumsum(
                totals[1] - totals[0] * mean[node_idx], starts, node_idx
            )
            denom = left_weight * (parent_weight - left_weight) / parent_weight
            gains = np.divide(
                residual**2, denom, out=np.zeros(len(node_idx)), where=denom > 0
            )
            best_gain = np.maximum.reduceat(gains, starts)
            ties = np.flatnonzero(~(gains < best_gain[node_idx]))
            best_idx = ties[np.searchsorted(ties, starts)]
            is_better = (
                best_gain
                > records["value"] * (1 + _ROUNDING_TOLERANCE)
                + weight * (_ROUNDING_TOLERANCE * mean) ** 2
            )
            updates = {
                "feature": features,
                "bin": keys[best_idx] % self.max_bins,
                "value": best_gain,
            }
            for name, values in updates.items():
                records[name] = np.where(is_better, values, records[name])
            bounds = np.stack(
                [starts, np.minimum(best_idx + 1, len(node_idx) - 1)], axis=1
            ).ravel()
            child_totals = np.where(
                is_better.repeat(2),
                np.add.reduceat(totals, bounds, axis=1),
                child_totals,
            )
        is_split = records["feature"] != LEAF
        records["value"] = np.where(is_split, records["value"], mean)
        return (
            records,
            (2 * nodes[is_split, None] + [0, 1]).ravel(),
            child_totals[:, is_split.repeat(2)],
        )

    def subtree(
        self,
        tree_id: int,
        node: int,
        bins: Sequence[np.ndarray],
        totals: Sequence[np.ndarray],
    ) -> np.ndarray:
        """Build the subtree rooted at ``node`` from all its cells and return its node records."""
        nodes = np.array([node])
        groups = [_as_single_group(bins, totals)]
        levels = []
        node_totals = np.array([[row.sum(dtype=float)] for row in totals])
        bin_ranges = np.array([[[row.min(), row.max()] for row in bins]], np.intp).T
        for _ in range(depth(node), self.max_depth):
            candidates = self.candidates(tree_id, nodes)
            histograms = self._histograms(candidates, bin_ranges, groups)
            records, nodes, node_totals = self.split(nodes, candidates, histograms)
            levels.append(records)
            if not len(nodes) or depth(nodes[0]) == self.max_depth:
                break
            groups = list(_descend(groups, records))
            bin_ranges = bin_ranges.repeat(2 * (records["feature"] != LEAF), axis=2)
        return np.concatenate([*levels, leaves(nodes, node_totals[1] / node_totals[0])])

    def _histograms(
        self, candidates: np.ndarray, bin_ranges: np.ndarray, groups: Sequence[Group]
    ) -> Iterator[Histogram]:
        """Yield one histogram per row of ``candidates``, narrowing ``bin_ranges`` in place.

        ``bin_ranges`` bounds the observed bins per feature and node. Deep nodes are numerous but
        span few bins, so slots are allocated only within these ranges. If a dense histogram would
        still be mostly empty, a sort-based sparse aggregation is used instead.
        """

        def get_slots(
            row: int, node_idx: np.ndarray | int, cells: np.ndarray
        ) -> np.ndarray:
            if isinstance(node_idx, int):
                return cells[:, candidates[row, node_idx]] + offsets[row, node_idx]
            if self.tried == self.features:
                return gather(offsets[row], node_idx) + cells[:, row]
            return gather(offsets[row], node_idx) + _select_feature_bins(
                cells, candidates[row], node_idx
            )

        node_indices = np.arange(candidates.shape[1])
        lower_bins, upper_bins = bin_ranges[:, candidates, node_indices]
        ends = np.cumsum(upper_bins - lower_bins + 1, axis=1)
        offsets = ends - upper_bins - 1
        sizes = ends[:, -1]
        num_cells = sum(len(totals) for *_, totals in groups)
        dense_rows = np.flatnonzero(sizes <= max(2 * num_cells, _CELLS_PER_CHUNK))
        buffers = {row: np.zeros(sizes[row], complex) for row in dense_rows}
        for node_idx, cells, totals in _chunk_groups(groups):
            for row, buffer in buffers.items():
                np.add.at(buffer, get_slots(row, node_idx, cells), totals)
        for row, features in enumerate(candidates):
            if row in buffers:
                used_slots = np.flatnonzero(buffers[row].real > 0)
                sums = np.stack(
                    [buffers[row].real[used_slots], buffers[row].imag[used_slots]]
                )
            else:
                used_slots, sums = _sparse_histogram(
                    (get_slots(row, node_idx, cells), totals)
                    for node_idx, cells, totals in groups
                )
            stops = np.searchsorted(used_slots, ends[row])
            counts = np.diff(stops, prepend=0)
            used_bins = used_slots - offsets[row].repeat(counts)
            bin_ranges[:, features, node_indices] = (
                used_bins[stops - counts],
                used_bins[stops - 1],
            )
            yield (node_indices * self.max_bins).repeat(counts) + used_bins, sums


def gather(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Return the values at indices known to be valid. Bounds checking would triple the runtime."""
    return values.take(indices, axis, mode="wrap")


def histogram(keys: np.ndarray, totals: np.ndarray, size: int) -> Histogram:
    """Sum the totals by key. All keys must be less than ``size``."""
    keys = keys.astype(np.intp, copy=False)
    if size > 16 * len(keys):
        unique_keys, keys = np.unique(keys, return_inverse=True)
        return unique_keys, np.stack([np.bincount(keys, row) for row in totals])
    sums = [np.bincount(keys, row) for row in totals]
    unique_keys = np.flatnonzero(sums[0] > 0)
    return unique_keys, np.stack([row[unique_keys] for row in sums])


def leaves(nodes: np.ndarray, means: np.ndarray | float) -> np.ndarray:
    """Create leaf records for the given nodes."""
    records = np.zeros(len(nodes), NODE_DTYPE)
    records["node"], records["feature"], records["value"] = nodes, LEAF, means
    return records


def depth(node: int) -> int:
    """Return the depth of a node, where the root has depth 0."""
    return int(node).bit_length() - 1


def _segmented_cumsum(
    values: np.ndarray, starts: np.ndarray, node_idx: np.ndarray
) -> np.ndarray:
    """Compute cumulative sums that reset at each node boundary."""
    sums = np.cumsum(values)
    return sums - (sums[starts] - values[starts])[node_idx]


def _as_single_group(bins: Sequence[np.ndarray], totals: Sequence[np.ndarray]) -> Group:
    # Pack each cell's weight and label sum into a complex number to accumulate both in one step.
    packed_totals = np.empty(len(bins[0]), complex)
    packed_totals.real, packed_totals.imag = totals
    return 0, np.ascontiguousarray(np.stack(bins, axis=1)), packed_totals


def _chunk_groups(groups: Iterable[Group]) -> Iterator[Group]:
    for node_idx, cells, totals in groups:
        chunk_size = _CELLS_PER_CHUNK if isinstance(node_idx, int) else len(totals)
        for start in range(0, len(totals), chunk_size):
            yield node_idx, cells[start : start + chunk_size], totals[
                start : start + chunk_size
            ]


def _sparse_histogram(batches: Iterable[tuple[np.ndarray, np.ndarray]]) -> Histogram:
    """Sum complex-packed totals by key. Batches must have disjoint keys."""
    unique_keys, sums = [], []
    for keys, totals in batches:
        batch_keys, inverse = np.unique(keys, return_inverse=True)
        unique_keys.append(batch_keys)
        sums.append(
            [np.bincount(inverse, totals.real), np.bincount(inverse, totals.imag)]
        )
    unique_keys = np.concatenate(unique_keys)
    sums = np.concatenate(sums, axis=1)
    order = np.argsort(unique_keys)
    return gather(unique_keys, order), gather(sums, order, axis=1)


def _descend(groups: list[Group], records: np.ndarray) -> Iterator[Group]:
    """Partition cells into child nodes using the splits in ``records``, consuming ``groups``.

    Cells in leaf nodes are dropped. Cell order is preserved within each child.
    """
    features = records["feature"].astype(np.intp)
    thresholds = records["bin"].copy()
    is_split = features != LEAF
    left_children = 2 * np.cumsum(is_split) - 2
    small_groups = []
    while groups:
        node_idx, cells, totals = groups.pop()
        if not isinstance(node_idx, int):
            active_idx = np.flatnonzero(gather(is_split, node_idx))
            if len(active_idx) < len(node_idx):
                node_idx, cells, totals = (
                    gather(arr, active_idx, axis=0) for arr in (node_idx, cells, totals)
                )
            if len(node_idx):
                goes_right = _select_feature_bins(cells, features, node_idx) > gather(
                    thresholds, node_idx
                )
                yield gather(left_children, node_idx) + goes_right, cells, totals
        elif is_split[node_idx]:
            goes_right = cells[:, features[node_idx]] > thresholds[node_idx]
            partitions = map(np.flatnonzero, (~goes_right, goes_right))
            for child_idx, cell_idx in enumerate(
                partitions, start=int(left_children[node_idx])
            ):
                child_data = gather(cells, cell_idx, axis=0), gather(totals, cell_idx)
                if len(cell_idx) < _OWN_CELLS:
                    small_groups.append(
                        (np.full(len(cell_idx), child_idx), *child_data)
                    )
                else:
                    yield child_idx, *child_data
        if small_groups and (len(small_groups) >= _POOLED_NODES or not groups):
            yield tuple(map(np.concatenate, zip(*small_groups)))
            small_groups = []


def _select_feature_bins(
    cells: np.ndarray, features: np.ndarray, node_idx: np.ndarray
) -> np.ndarray:
    """Return each cell's bin for its node's feature. ``cells`` has one row per cell."""
    return gather(
        cells, gather(features, node_idx) + np.arange(0, cells.size, cells.shape[1])
    )
