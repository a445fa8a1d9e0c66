"""Co-locate identical windows of a corpus in one shard so that a local index can find them.

A window is a fixed number of units (bytes or words). Its anchor is its minimizer, the shorter
n-gram within it that has the lowest hash, so identical windows have identical anchors. Adjacent
windows usually share an anchor and are shuffled together as one passage. The following steps find
every repeat:

1. Deduplicate the texts and drop passages whose anchor occurs only once.
2. Shard the remaining passages by anchor, in corpus order. The caller's index compares their
   actual content and flags the windows that occurred earlier.
3. Salt hot anchors across multiple shards instead. Windows that are first occurrences within their
   shard are compared individually in a second pass, sharded by a hash of the whole window.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    isnotnull,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from farelake.functions.rows import sum_or_zero
from farelake.llm.arrays import (
    as_records,
    rebatch_by_bytes,
    byte_slices,
    flatten_bytes,
    ngram_hashes,
    concat_ranges,
    find_runs,
    sliding_minimum,
    word_bounds,
    word_hashes,
)
from farelake.llm.corpus import (
    nest_row,
    distinct_texts,
    place,
    checkpoint_to_storage,
    text_digest,
)
from farelake.llm.sieve import TEXT_BYTES_PER_BATCH, filter_shared_keys
from farelake.operators.joins import salted_join

PASSAGES_PER_SALT = 2048

_SCAN_BITS = 15
_LOCATION_DTYPE = np.dtype(
    [("key", "i8"), ("node", "i8"), ("start", "i4"), ("offset", "i4"), ("length", "i4")]
)
_PASSAGE_SCHEMA = "key bigint, salt int, node bigint, place bigint, tie bigint, start int, content binary"
_KEY_COLUMNS = ("node", "place", "tie")


class ByteSequence:
    """Concatenated texts with bytes as units. ``bounds`` holds the text boundaries, in units."""

    typical_size = 1

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = flatten_bytes(texts)

    def symbols(self) -> np.ndarray:
        """Return an integer code for each unit, consistent across tasks."""
        return self.data

    def extent(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert unit ranges to byte ranges."""
        return starts, ends

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's start position and the index of the text that contains it."""
        counts = np.maximum(np.diff(self.bounds) - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )


class WordSequence(ByteSequence):
    """Concatenated texts with words as units."""

    typical_size = 5

    def __init__(self, texts: pa.Array):
        super().__init__(texts)
        self.starts, self.ends = word_bounds(self.data, self.bounds)
        self.bounds = np.searchsorted(self.starts, self.bounds)

    def symbols(self) -> np.ndarray:
        return word_hashes(self.data, self.starts, self.ends)

    def extent(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.starts[starts], self.ends[ends - 1]


@dataclass(frozen=True)
class SearchConfig:
    """Window settings and the index function used to find repeats.

    ``find_repeats(shard, units, width)`` receives passages sorted by ``key``, then corpus order.
    For each window in ``units.windows(width)``, it returns whether an identical window precedes it.
    """

    units: type[ByteSequence]
    width: int
    anchor: int
    shard_bytes: int
    find_repeats: Callable[[pa.RecordBatch, ByteSequence, int], np.ndarray]


def with_repeats(docs: DataFrame, search: SearchConfig) -> DataFrame:
    """Return each document as ``row``, with the ``repeats`` (start, end) matching earlier windows.

    The ranges are measured in units, are unordered and may overlap. ``repeats`` is null for a later
    exact duplicate of a text, since all of its windows occurred earlier.
    """
    texts = checkpoint_to_storage(
        distinct_texts(docs).withColumn("bytes", octet_length("text"))
    )
    first_pass = checkpoint_to_storage(
        _match_passages(_find_candidate_passages(texts, search), search)
    )
    unresolved = first_pass.filter(isnotnull("content")).drop("end")
    matches = first_pass.filter(isnotnull("end")).unionByName(
        _match_passages(unresolved, search)
    )
    repeats_by_text = matches.groupBy("node").agg(
        collect_list(struct("start", "end")).alias("repeats")
    )
    first_occurrences = texts.join(repeats_by_text, "node", "left").select(
        "digest", "place", coalesce("repeats", array()).alias("repeats")
    )
    rows = nest_row(docs, digest=text_digest(), place=place())
    return rows.join(first_occurrences, ["digest", "place"], "left")


def merge_spans(
    repeats: list[dict] | None, num_units: int, width: int
) -> list[tuple[int, int]]:
    """Merge a document's overlapping or adjacent ``repeats`` into sorted, disjoint spans."""
    if repeats is None:
        return [(0, num_units)] if num_units >= width else []
    spans = []
    for start, end in sorted((repeat["start"], repeat["end"]) for repeat in repeats):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


def remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove the given byte ranges from the text. They must be sorted and disjoint."""
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def _find_candidate_passages(texts: DataFrame, search: SearchConfig) -> DataFrame:
    """Return passages whose anchor occurs at least twice. ``salt`` is set only for hot anchors."""
    estimated_units = (
        texts.agg(sum_or_zero(col("bytes"))).first()[0] // search.units.typical_size
    )
    estimated_passages = 2 * estimated_units // (search.width - search.anchor + 2)
    locate = partial(_locate_passages, search)
    candidates = checkpoint_to_storage(
        filter_shared_keys(
            texts.select("node", "text"), locate, _LOCATION_DTYPE, estimated_passages
        )
    )
    hot_keys = (
        candidates.groupBy("key").count().filter(col("count") > PASSAGES_PER_SALT)
    )
    salt = pmod(xxhash64("node", "start"), ceil(col("count") / PASSAGES_PER_SALT))
    location = struct(
        "key", salt.cast("int").alias("salt"), "start", "offset", "length"
    )
    locations_by_text = (
        salted_join(candidates, hot_keys, ["key"], "left")
        .groupBy("node")
        .agg(collect_set(location).alias("wanted"))
    )
    source_texts = texts.select(
        "node", "place", xxhash64("digest").alias("tie"), "text"
    )
    return source_texts.join(locations_by_text, "node").mapInArrow(
        _extract_passages, _PASSAGE_SCHEMA
    )


def _locate_passages(search: SearchConfig, batch: pa.RecordBatch) -> np.ndarray:
    """Group each text's windows into passages. Any that may repeat internally are emitted twice."""
    units = search.units(batch["text"])
    if units.bounds[-1] < search.width:
        return np.empty(0, _LOCATION_DTYPE)
    starts, anchors, keys = _anchor_runs(units.symbols(), search)
    owners = np.searchsorted(units.bounds, anchors, "right") - 1
    ends = np.append(starts[1:] + search.width - 1, units.bounds[-1])
    starts = np.maximum(starts, units.bounds[owners])
    ends = np.minimum(ends, units.bounds[owners + 1])
    has_window = ends - starts >= search.width
    starts = starts[has_window]
    ends = ends[has_window]
    keys = keys[has_window]
    owners = owners[has_window]

    # Periodic text repeats the same anchor every period. Merge those runs, up to a bounded length.
    group_keys = np.stack([keys.view(np.int64), owners, starts // (4 * search.width)])
    key_changes = np.diff(group_keys, prepend=0)
    run_starts, run_lengths = find_runs(np.cumsum(key_changes.any(axis=0)))
    starts = starts[run_starts]
    ends = ends[run_starts + run_lengths - 1]
    owners = owners[run_starts]
    byte_starts, byte_ends = units.extent(starts, ends)
    records = as_records(
        _LOCATION_DTYPE,
        keys[run_starts] * np.uint64(2**32 + 1),
        node=batch["node"].to_numpy()[owners],
        start=starts - units.bounds[owners],
        offset=byte_starts - flatten_bytes(batch["text"])[1][owners],
        length=byte_ends - byte_starts,
    )
    return records.repeat(np.minimum(run_lengths, 2))


def _anchor_runs(symbols: np.ndarray, search: SearchConfig) -> list[np.ndarray]:
    """Return the first window, anchor position and anchor hash of each same-anchor window run."""
    block_size, runs = 2**_SCAN_BITS, []
    position_mask = np.uint64(2 ** (block_size + search.width).bit_length() - 1)
    for base in range(0, len(symbols) - search.width + 1, block_size):
        hashes = ngram_hashes(
            symbols[base : base + block_size + search.width - 1], search.anchor
        )
        sort_keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        minimizers = sliding_minimum(sort_keys, search.width - search.anchor + 1)
        starts, _ = find_runs(minimizers)
        anchors = (minimizers[starts] & position_mask).astype(np.int64)
        runs.append((base + starts, base + anchors, hashes[anchors]))
    return [np.concatenate(parts) for parts in zip(*runs)]


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text", TEXT_BYTES_PER_BATCH):
        data, text_offsets = flatten_bytes(batch["text"])
        key, salt, start, offset, length = batch["wanted"].flatten().flatten()
        owners = batch["wanted"].value_parent_indices().to_numpy()
        byte_starts = text_offsets[owners] + offset.to_numpy()
        key_cols = {name: batch[name].take(owners) for name in _KEY_COLUMNS}
        content = byte_slices(data, byte_starts, byte_starts + length.to_numpy())
        yield pa.record_batch(
            {"key": key, "salt": salt, **key_cols, "start": start, "content": content}
        )


def _match_passages(passages: DataFrame, search: SearchConfig) -> DataFrame:
    """Return repeated ranges (``end`` is set) and unresolved windows (``content`` is set)."""
    return (
        passages.repartition("key", "salt")
        .sortWithinPartitions("key", "place", "tie", "start")
        .mapInArrow(partial(_match_shards, search), f"{_PASSAGE_SCHEMA}, end int")
    )


def _match_shards(
    search: SearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index a partition's passages one shard at a time.

    The last key may continue into the next shard, so its passages are carried over if they contain
    the first occurrence of a window.
    """
    carryover = []
    for batch in rebatch_by_bytes(batches, "content", search.shard_bytes):
        shard = pa.concat_batches([*carryover, batch])
        units = search.units(shard["content"])
        starts, owners = units.windows(search.width)
        is_repeat = search.find_repeats(shard, units, search.width)
        shifts = shard["start"].to_numpy() - units.bounds[:-1]
        text_positions = (starts + shifts[owners]).astype(np.int32)

        matches = np.flatnonzero(is_repeat)
        run_starts, run_lengths = find_runs(starts[matches] - np.arange(len(matches)))
        matches = matches[run_starts]
        ends = (text_positions[matches] + run_lengths + search.width - 1).astype(
            np.int32
        )
        yield _build_match_batch(
            shard, owners[matches], start=text_positions[matches], end=ends
        )

        is_salted = shard["salt"].is_valid().to_numpy(zero_copy_only=False)
        unresolved = np.flatnonzero(~is_repeat & is_salted[owners])
        if len(unresolved):
            positions = starts[unresolved]
            yield _build_match_batch(
                shard,
                owners[unresolved],
                key=ngram_hashes(units.symbols(), search.width)[positions].view(
                    np.int64
                ),
                start=text_positions[unresolved],
                content=byte_slices(
                    units.data, *units.extent(positions, positions + search.width)
                ),
            )

        keys = shard["key"].to_numpy()
        has_new_window = np.bincount(owners[~is_repeat], minlength=len(keys)) > 0
        carryover = [
            shard.filter(pa.array(has_new_window & ~is_salted & (keys == keys[-1])))
        ]


def _build_match_batch(
    shard: pa.RecordBatch, owners: np.ndarray, **values
) -> pa.RecordBatch:
    schema = shard.schema.append(pa.field("end", pa.int32()))
    null_cols = {field.name: pa.nulls(len(owners), field.type) for field in schema}
    return pa.record_batch(
        null_cols | {name: shard[name].take(owners) for name in _KEY_COLUMNS} | values
    )
