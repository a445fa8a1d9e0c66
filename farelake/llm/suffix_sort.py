"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized over a shard's groups.

Suffixes are bucketed by their first two bytes, then sorted to a shallow depth with multikey
quicksort. Remaining ties share a long prefix, which makes quicksort slow, so they are resolved with
blind tries. A blind trie tests only the bits where its suffixes diverge, and needs just one full
comparison to place a suffix.
"""

from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from farelake.llm.arrays import find_runs

SHALLOW_DEPTH = 16

_KEY_BYTES = 8
_LEAF = np.iinfo(np.int32).max


def rank_suffixes(
    text: np.ndarray, starts: np.ndarray, group_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's rank, ordering by group and then by its first ``depth`` bytes.

    Tied suffixes share the lowest rank. Every suffix must have at least ``depth`` bytes, and no
    fewer than two. Group ids must be small non-negative integers.
    """
    text = np.concatenate([text, np.zeros(2 * _KEY_BYTES, np.uint8)])
    index_bits = len(starts).bit_length()
    buckets = (group_ids << 8 | text[starts]) << 8 | text[starts + 1]
    packed = np.sort(buckets << index_bits | np.arange(len(starts)))
    order = packed & (2**index_bits - 1)
    starts = starts[order]

    shallow_depth = min(SHALLOW_DEPTH, depth - depth % _KEY_BYTES)
    ranks = _multikey_quicksort(
        text, starts, *find_runs(packed >> index_bits), shallow_depth
    )
    tied = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    if len(tied) and shallow_depth < depth:
        ranks[tied] = _BlindTries(
            text, starts[tied] + shallow_depth, ranks[tied], depth - shallow_depth
        ).rows()
    ranks_in_input_order = np.empty_like(ranks)
    ranks_in_input_order[order] = ranks
    return ranks_in_input_order


def _multikey_quicksort(
    text: np.ndarray,
    starts: np.ndarray,
    base_ranks: np.ndarray,
    sizes: np.ndarray,
    max_depth: int,
) -> np.ndarray:
    """Rank suffixes by three-way partitioning, advancing one key in each equal partition."""
    keys = np.ndarray(len(text) - _KEY_BYTES + 1, ">u8", text, strides=1).astype(
        np.uint64
    )
    ranks = np.empty(len(starts), np.int64)
    suffixes = np.arange(len(starts))
    partition_ids = np.repeat(np.arange(len(sizes)), sizes)
    depths = np.zeros(len(sizes), np.int64)
    for level in count(1):
        ranks[suffixes] = base_ranks[partition_ids]
        unsorted = np.flatnonzero((sizes > 1) & (depths < max_depth))
        if not len(unsorted):
            return ranks
        new_ids = np.full(len(sizes), -1)
        new_ids[unsorted] = np.arange(len(unsorted))
        partition_ids = new_ids[partition_ids]
        active = np.flatnonzero(partition_ids >= 0)
        if level % 6 == 0:
            # The pivot is a partition's last element; shuffle to avoid bad pivots on sorted input.
            np.random.default_rng(level).shuffle(active)
        suffixes = suffixes[active]
        partition_ids = partition_ids[active]
        base_ranks = base_ranks[unsorted]
        depths = depths[unsorted]

        key = keys[starts[suffixes] + depths[partition_ids]]
        pivots = np.empty(len(unsorted), np.uint64)
        pivots[partition_ids] = key
        pivot = pivots[partition_ids]
        partition_ids = 3 * partition_ids + (key >= pivot) + (key > pivot)
        sizes = np.bincount(partition_ids, minlength=3 * len(unsorted))
        base_ranks = np.repeat(base_ranks, 3)
        depths = np.repeat(depths, 3)
        base_ranks[1::3] += sizes[::3]
        base_ranks[2::3] += sizes[::3] + sizes[1::3]
        depths[1::3] += _KEY_BYTES


class _BlindTries:
    """A forest of binary blind tries, one for each set of suffixes with the same base rank.

    Inserting suffix ``i`` may create leaf ``i`` and branch node ``size + i``, which tests one bit.
    ``edges[2 * i]`` and ``edges[2 * i + 1]`` point to that node's children, and entries from
    ``2 * size`` onward point to the roots.
    """

    def __init__(
        self, text: np.ndarray, starts: np.ndarray, base_ranks: np.ndarray, depth: int
    ):
        self.text = text
        self.starts = starts
        self.firsts = base_ranks
        self.size = len(starts)
        self.prefixes = sliding_window_view(text, depth)
        self.roots = 2 * self.size + base_ranks
        self.edges = np.empty(self.roots.max() + 1, np.int64)
        self.tested_bit = np.full(2 * self.size, _LEAF, np.int32)
        pending = np.arange(self.size)
        self.edges[self.roots] = pending
        self.leaves = self.edges[self.roots]
        pending = np.flatnonzero(self.leaves != pending)
        while len(pending := self._insert_some(pending)):
            self.leaves[pending] = self.edges[
                self._descend(pending, np.full(len(pending), _LEAF))
            ]

    def rows(self) -> np.ndarray:
        """Return each suffix's rank from a left-to-right traversal of its trie."""
        children = self.edges[: 2 * self.size].reshape(-1, 2)
        levels, nodes = [], self.edges[self.roots]
        while len(branches := np.unique(nodes[nodes >= self.size])):
            nodes = children[branches - self.size]
            levels.append((branches, *nodes.T))
        subtree_sizes = np.bincount(self.leaves, minlength=2 * self.size)
        for branches, left, right in reversed(levels):
            subtree_sizes[branches] = subtree_sizes[left] + subtree_sizes[right]
        ranks = np.tile(self.firsts, 2)
        for branches, left, right in levels:
            ranks[left], ranks[right] = (
                ranks[branches],
                ranks[branches] + subtree_sizes[left],
            )
        return ranks[self.leaves]

    def _insert_some(self, pending: np.ndarray) -> np.ndarray:
        """Insert at most one suffix per edge and return the suffixes that are still pending.

        Suffixes that match their current leaf share it and need no insertion.
        """
        suffix_starts = self.starts[pending]
        leaf_starts = self.starts[self.leaves[pending]]
        mismatch_pos = (
            self.prefixes[suffix_starts] != self.prefixes[leaf_starts]
        ).argmax(axis=1)
        byte_xor = (
            self.text[suffix_starts + mismatch_pos]
            ^ self.text[leaf_starts + mismatch_pos]
        )
        mismatched = np.flatnonzero(byte_xor)
        pending = pending[mismatched]
        bits = 8 * mismatch_pos[mismatched] + 8 - np.frexp(byte_xor[mismatched])[1]

        edges, selected = np.unique(self._descend(pending, bits), return_index=True)
        inserted, bits = pending[selected], bits[selected]
        side = self._bit(inserted, bits)
        self.tested_bit[self.size + inserted] = bits
        self.edges[2 * inserted + side] = self.leaves[inserted] = inserted
        self.edges[2 * inserted + 1 - side] = self.edges[edges]
        self.edges[edges] = self.size + inserted
        return np.delete(pending, selected)

    def _descend(self, suffixes: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Return the edge each suffix reaches by following branches that test bits below its limit."""
        edges = self.roots[suffixes]
        active = np.arange(len(suffixes))
        while len(active):
            nodes = self.edges[edges[active]]
            should_descend = self.tested_bit[nodes] < bit_limits[active]
            active = active[should_descend]
            nodes = nodes[should_descend]
            side = self._bit(suffixes[active], self.tested_bit[nodes])
            edges[active] = 2 * (nodes - self.size) + side
        return edges

    def _bit(self, suffixes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return self.text[self.starts[suffixes] + (bits >> 3)] >> (7 - (bits & 7)) & 1
