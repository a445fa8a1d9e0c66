"""Partition-based signatures for an exact Jaccard similarity join (Deng et al., 2015).

Similar sets differ in a bounded number of tokens. Tokens are hashed into segments, and each segment
is either unconstrained, required to match exactly, or required to differ by at most one token. A
set that fails every constraint differs by at least 0, 1 or 2 tokens in those segments respectively.
By the pigeonhole principle, no match is missed if these lower bounds sum to more than the allowed
difference. The number of segments is fixed within each band of set sizes.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import bit_count, floor, get, least, lit, zip_with

from farelake.llm.arrays import (
    CACHE_BLOCK_BYTES,
    as_records,
    rebatch_by_bytes,
    flatten_bytes,
    ngram_codes,
    ngram_hashes,
    concat_ranges,
    find_runs,
    word_bounds,
    word_codes,
    word_hashes,
)
from farelake.llm.expressions import total
from farelake.llm.sieve import OWNER_RECORD_DTYPE

BAND_UPPER_BOUNDS = [int(4 * 1.5**band) for band in range(51)]
BAND_BITS = len(BAND_UPPER_BOUNDS).bit_length()

POSTING_DTYPE = np.dtype(
    [("key", "i8"), ("node", "i8"), ("spare", "i4"), ("lone", "i4"), ("segment", "i4")]
)
OTHER_BAND = -1

# Up to this combined size, comparing two texts with Python sets is faster than building arrays.
_SHORT_PAIR_BYTES = 2_500


@dataclass(frozen=True)
class SignatureScheme:
    """Signatures for sets of ``shingle_words``-word shingles at a Jaccard threshold of ``percent``.

    Each set probes its own size band and is indexed in every band that could hold a match of equal
    or greater size. A full segment has an even key. A one-deletion variant with the same content
    has that key + 1.
    """

    shingle_words: int
    percent: int

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word or more, and percent must be from 1 to 100"
            )

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the text's distinct shingles, with ASCII letters lowercased.

        A text with fewer than ``shingle_words`` words forms a single shingle.
        """
        words = text.lower().split()
        shifted = (words[i:] for i in range(min(self.shingle_words, len(words))))
        return set(map(b" ".join, zip(*shifted)))

    def token_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's ``shingles`` as sorted, distinct 64-bit hashes."""
        for batch in rebatch_by_bytes(
            [pa.record_batch({"text": texts})], "text", CACHE_BLOCK_BYTES
        ):
            tokenized, bounds = _tokenize_lowercase(batch["text"])
            words = word_hashes(*tokenized)
            ngrams = ngram_hashes(words, self.shingle_words)
            for start, end in zip(bounds, bounds[1:]):
                if end - start < self.shingle_words:
                    yield ngram_hashes(words[start:end], end - start)
                else:
                    yield _distinct(ngrams[start : end - self.shingle_words + 1])

    def exact_overlap(self, left: bytes, right: bytes) -> tuple[int, int]:
        """Return the intersection and union sizes of two texts' ``shingles``."""
        if len(left) + len(right) > _SHORT_PAIR_BYTES:
            return overlap(
                *self._coded_sets(pa.array([left, right], pa.large_binary()))
            )
        left_shingles = self.shingles(left)
        right_shingles = self.shingles(right)
        intersection_size = len(left_shingles & right_shingles)
        return (
            intersection_size,
            len(left_shingles) + len(right_shingles) - intersection_size,
        )

    def segments(self, band: int) -> int:
        """Return the number of segments for a band.

        This is 25% more than the maximum allowed difference, so probes can choose among segments.
        """
        return (
            5
            * (100 - self.percent)
            * BAND_UPPER_BOUNDS[band]
            // (2 * (100 + self.percent))
            + 2
        )

    def segment_records(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return each text's full segments in all its bands. ``owner`` packs the node and band."""
        entries = [
            (node, band, tokens)
            for node, tokens in zip(
                batch["node"].to_pylist(), self.token_sets(batch["text"])
            )
            if len(tokens)
            for band in range(
                _band_for_size(len(tokens)),
                _band_for_size(100 * len(tokens) // self.percent) + 1,
            )
        ]
        if not entries:
            return np.empty(0, OWNER_RECORD_DTYPE)
        nodes, bands, token_sets = zip(*entries)
        _, keys, counts = self._split(token_sets, bands)
        owners = (np.array(nodes) << BAND_BITS) + bands
        return as_records(OWNER_RECORD_DTYPE, keys, owner=owners.repeat(counts))

    def posting_records(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return postings for the full segments and one-deletion variants in each text's ``bands``.

        There are two constraints per segment. ``spare`` is how many in total a probing set may skip.
        """
        rows = batch.select(["node", "bands"]).to_pylist()
        entries = [
            (row["node"], entry["band"], entry["lone"], tokens)
            for row, tokens in zip(rows, self.token_sets(batch["text"]))
            for entry in row["bands"]
        ]
        nodes, bands, unmatched_counts, token_sets = zip(*entries)
        segment_ids, keys, counts = self._split(token_sets, bands)
        sizes = np.array([len(tokens) for tokens in token_sets])
        max_differences = 2 * sizes * (100 - self.percent) // (100 + self.percent)
        is_probe = np.searchsorted(BAND_UPPER_BOUNDS, sizes) == bands
        full_segments = as_records(
            POSTING_DTYPE,
            keys,
            node=np.repeat(nodes, counts),
            spare=np.repeat(2 * counts - max_differences - 1, counts),
            lone=np.repeat(unmatched_counts, counts),
            segment=np.where(
                is_probe.repeat(counts), concat_ranges(0, counts), OTHER_BAND
            ),
        )
        deletion_variants = full_segments.take(segment_ids)
        deletion_variants["key"] -= (2 * np.concatenate(token_sets) - 1).view(np.int64)
        return np.concatenate([full_segments, deletion_variants])

    def sketch(self, tokens: np.ndarray, size: int) -> np.ndarray:
        """Build a parity bitmap, sized for sets of about ``size``, where each token flips one bit.

        The Hamming distance between two bitmaps is a lower bound on the number of differing tokens.
        """
        num_bits = 64 * (size * (100 - self.percent) // (2 * (100 + self.percent)) + 1)
        flips = np.bincount(
            ((tokens >> 32) * num_bits >> 32).view(np.int64), minlength=num_bits
        )
        return np.packbits(flips & 1).view(np.int64)

    def may_link(self, smaller: Column, larger: Column) -> Column:
        """Return whether a pair of sets passes the ``size`` and ``sketch`` filters."""
        bit_diffs = zip_with(
            smaller.sketch, larger.sketch, lambda x, y: bit_count(x.bitwiseXOR(y))
        )
        within_distance = total(bit_diffs) <= self._allowed_difference(
            smaller.size, larger.size
        )
        return self.reaches(smaller.size, larger.size) & within_distance

    def segment_count(self, band: Column) -> Column:
        """Return ``segments`` as a column expression."""
        return get(
            lit([self.segments(band) for band in range(len(BAND_UPPER_BOUNDS))]), band
        )

    def band_top(self, band: Column) -> Column:
        """Return the maximum size of a set indexed in the band."""
        return get(lit(BAND_UPPER_BOUNDS), band)

    def may_have_partner(
        self, size: Column, band: Column, unmatched_count: Column
    ) -> Column:
        """Return whether a set with this many unmatched segments can still match in the band."""
        max_match_size = least(self.band_top(band), floor(size * 100.0 / self.percent))
        return unmatched_count <= self._allowed_difference(size, max_match_size)

    def reaches(self, intersection_size: Column, union_size: Column) -> Column:
        """Return whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        return 100 * intersection_size.cast("bigint") >= self.percent * union_size.cast(
            "bigint"
        )

    def _coded_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Like ``token_sets``, but yield collision-free codes valid only among these texts."""
        tokenized, bounds = _tokenize_lowercase(texts)
        words = word_codes(*tokenized).indices.to_numpy()
        short_text_codes = {}
        ngrams = ngram_codes(words, self.shingle_words)
        for start, end in zip(bounds, bounds[1:]):
            if end - start < self.shingle_words:
                code = short_text_codes.setdefault(
                    words[start:end].tobytes(), -1 - len(short_text_codes)
                )
                yield np.full(min(end - start, 1), code)
            else:
                yield _distinct(ngrams[start : end - self.shingle_words + 1])

    def _allowed_difference(self, size: Column, other_size: Column) -> Column:
        return floor(
            (size.cast("bigint") + other_size)
            * (100 - self.percent)
            / (100 + self.percent)
        )

    def _split(
        self, token_sets: Sequence[np.ndarray], bands: Sequence[int]
    ) -> tuple[np.ndarray, ...]:
        """Return flat arrays of the segment per token, key per segment and segment count per set.

        Keys are sums of hashes, so a token can be removed from a key by subtraction.
        """
        tokens, sizes = np.concatenate(token_sets), [
            len(tokens) for tokens in token_sets
        ]
        counts = np.array([self.segments(band) for band in bands])
        segment_ids = (
            (tokens >> 32) * counts.repeat(sizes).view(np.uint64) >> 32
        ).view(np.int64)
        segment_ids += (np.cumsum(counts) - counts).repeat(sizes)
        hash_sums = ngram_hashes(concat_ranges(np.array(bands) << 48, counts), 1)
        np.add.at(hash_sums, segment_ids, tokens)
        return segment_ids, 2 * hash_sums, counts


def meets_whole_segment(keys: np.ndarray) -> np.ndarray:
    """Flag the sorted keys that share content with another key, where either is a full segment."""
    run_starts, run_lengths = find_runs(keys >> 1)
    return np.repeat((run_lengths > 1) & (keys[run_starts] % 2 == 0), run_lengths)


def overlap(left: np.ndarray, right: np.ndarray) -> tuple[int, int]:
    """Return the intersection and union sizes of two arrays of distinct values."""
    combined = np.concatenate([left, right])
    combined.sort()
    intersection_size = int(np.count_nonzero(combined[1:] == combined[:-1]))
    return intersection_size, len(combined) - intersection_size


def _tokenize_lowercase(texts: pa.Array) -> tuple[tuple[np.ndarray, ...], list[int]]:
    """Return (lowercased bytes, word starts, word ends) and the text boundaries as word indices."""
    data, offsets = flatten_bytes(texts)
    data = data | (data - ord("A") < 26) * np.uint8(0x20)
    starts, ends = word_bounds(data, offsets)
    return (data, starts, ends), np.searchsorted(starts, offsets).tolist()


def _distinct(tokens: np.ndarray) -> np.ndarray:
    tokens = np.sort(tokens)
    (duplicate_indices,) = (tokens[1:] == tokens[:-1]).nonzero()
    return np.delete(tokens, duplicate_indices) if len(duplicate_indices) else tokens


def _band_for_size(size: int) -> int:
    return bisect_left(BAND_UPPER_BOUNDS, size)
