"""An FM-index (Ferragina and Manzini, 2000) over a shard's words, with vectorized batch search."""

import numpy as np

_NO_POSITION = np.iinfo(np.int32).max
_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A sequence stored as one packed bit vector per level, in a pointerless wavelet matrix.

    The tree is Huffman-shaped (Claude, Navarro and Ordóñez, 2015). The encoding is within
    one bit per symbol of the sequence's entropy, and rank queries are faster for frequent symbols.
    """

    def __init__(self, symbols: np.ndarray):
        counts = np.bincount(symbols)
        self.lengths = _huffman_code_lengths(np.maximum(counts, 1))
        self.codes = _matrix_codes(self.lengths)
        self.levels = []
        remaining = self.codes.take(symbols)
        for depth in range(self.lengths.max()):
            remaining = remaining[: counts.sum(where=self.lengths > depth)]
            bits = (remaining & 1).astype(bool)
            padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
            blocks = np.packbits(padded, bitorder="little").view("<u8")
            popcounts = np.bitwise_count(blocks)
            block_ranks = np.cumsum(popcounts, dtype=np.int32) - popcounts
            self.levels.append((blocks, block_ranks, len(bits) - int(popcounts.sum())))
            remaining = (
                np.concatenate([remaining.compress(~bits), remaining.compress(bits)])
                >> 1
            )
        leaf_starts = self._descend(np.arange(len(counts)), np.zeros_like(counts))
        self.shifts = np.cumsum(counts) - counts - leaf_starts

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: a symbol's rank at a position plus the count of smaller symbols."""
        return self._descend(symbols, positions) + self.shifts.take(symbols)

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions down to their symbols' leaves. Shorter codes finish at earlier levels."""
        lengths = self.lengths.take(symbols)
        order = np.argsort(lengths, kind="stable")
        codes = self.codes.take(symbols.take(order))
        mapped = positions.take(order, axis=-1)
        for depth, num_finished in enumerate(
            np.bincount(lengths).cumsum()[:-1].tolist()
        ):
            blocks, block_ranks, num_zeros = self.levels[depth]
            active_pos = mapped[..., num_finished:]
            block_idx = active_pos >> 6
            rank1 = block_ranks.take(block_idx)
            rank1 += np.bitwise_count(
                blocks.take(block_idx) & _LOW_BIT_MASKS.take(active_pos & 63)
            )
            active_pos -= rank1
            active_pos += -(codes[num_finished:] >> depth & 1) & (
                rank1 + num_zeros - active_pos
            )
        leaf_positions = np.empty_like(mapped)
        leaf_positions[..., order] = mapped
        return leaf_positions


class FMIndex:
    """The Burrows-Wheeler transform of a text in a wavelet tree. The text itself is not stored.

    Symbols are positive, and 0 terminates each passage. ``origins`` gives each symbol's position in
    the query stream; a tournament tree over these positions finds a match's first occurrence.
    """

    def __init__(self, text: np.ndarray, origins: np.ndarray):
        suffix_array = _build_suffix_array(text)
        self.size = len(text)
        self.transform = WaveletTree(text[suffix_array - 1])
        self.tournament = [origins[suffix_array].astype(np.int32)]
        while len(level := self.tournament[-1]) > 1:
            self.tournament.append(np.minimum(level[:-1:2], level[1::2]))

    def earliest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the minimum stream position in each row range, or ``_NO_POSITION`` if empty."""
        minima = np.full(len(low), _NO_POSITION)
        query_idx = np.arange(len(low))
        for level in self.tournament:
            non_empty = np.flatnonzero(low < high)
            if not len(non_empty):
                break
            query_idx = query_idx[non_empty]
            low = low[non_empty]
            high = high[non_empty]
            minima[query_idx] = np.minimum(
                minima[query_idx], np.minimum(level[low], level[high - 1])
            )
            low, high = (low + 1) >> 1, high >> 1
        return minima

    def long_matches(
        self, stream: np.ndarray, bounds: np.ndarray, min_length: int
    ) -> np.ndarray:
        """Find stream intervals (start, end) of at least ``min_length`` that also occur earlier.

        The matching statistic at a position is the length of the longest substring ending there
        that has an earlier occurrence. Backward search computes it one symbol at a time, vectorized
        over the passages delimited by ``bounds``, then resumes from the next end position whose
        window is not yet covered.
        """
        passage_starts = bounds[:-1]
        ends = bounds[1:].copy()
        starts = ends.copy()
        full_range = np.array([[0], [self.size]])
        row_ranges = np.repeat(full_range, len(ends), axis=1)
        matches = [np.empty((2, 0), np.int64)]
        while len(active := np.flatnonzero(ends - passage_starts >= min_length)):
            passage_starts = passage_starts[active]
            ends = ends[active]
            starts = starts[active]
            row_ranges = self.transform.sorted_rank(
                stream[starts - 1], row_ranges.take(active, axis=1)
            )
            extended = self.earliest(*row_ranges) < starts - 1
            starts -= extended
            done = np.flatnonzero(~extended | (starts == passage_starts))
            match_idx = done[ends[done] - starts[done] >= min_length]
            matches.append(np.stack([starts[match_idx], ends[match_idx]]))
            starts[done] = ends[done] = (
                np.minimum(ends[done], starts[done] + min_length) - 1
            )
            row_ranges[:, done] = full_range
        return np.concatenate(matches, axis=1)


def _huffman_code_lengths(counts: np.ndarray) -> np.ndarray:
    """Compute Huffman code lengths.

    Each pass pairs up all nodes whose weight is at most the sum of the two smallest weights.
    """
    weights = counts
    nodes = np.arange(len(counts))
    num_nodes = len(counts)
    merges = []
    while len(nodes) > 1:
        order = np.argsort(weights, kind="stable")
        weights, nodes = weights[order], nodes[order]
        num_paired = np.searchsorted(weights, weights[0] + weights[1], "right") // 2 * 2
        parents = num_nodes + np.arange(num_paired // 2)
        merges.append((nodes[:num_paired], parents))
        weights = np.append(
            weights[num_paired:], weights[:num_paired:2] + weights[1:num_paired:2]
        )
        nodes = np.append(nodes[num_paired:], parents)
        num_nodes = num_nodes + len(parents)
    depths = np.zeros(num_nodes, np.uint8)
    for children, parents in reversed(merges):
        depths[children] = np.repeat(depths[parents], 2) + 1
    return depths[: len(counts)]


def _matrix_codes(lengths: np.ndarray) -> np.ndarray:
    """Assign LSB-first codes. Codes that end at a level sort last, so they can be truncated."""
    codes = np.zeros(len(lengths), np.int64)
    internal_nodes = np.zeros(1, np.int64)
    for depth in range(lengths.max()):
        leaves = np.flatnonzero(lengths == depth + 1)
        children = np.append(internal_nodes, internal_nodes | 1 << depth)
        internal_nodes, codes[leaves] = np.split(
            children, [len(children) - len(leaves)]
        )
    return codes


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling.

    Each terminator is treated as a unique symbol, so passage length bounds the number of rounds.
    """
    size, is_terminator = len(text), text == 0
    keys = np.where(is_terminator, np.cumsum(is_terminator), text + is_terminator.sum())
    suffixes = np.arange(size)
    ranks = np.zeros(size, np.int64)
    tied, prefix_length = np.arange(size), 1
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied], keys = suffixes[tied[order]], keys[order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        ranks[suffixes[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = ranks[suffixes[tied]] * size + ranks[suffixes[tied] + prefix_length]
        prefix_length *= 2
    return suffixes
