"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The arrays made from this much text stay in a processor's cache.
CACHE_BLOCK_BYTES = 2**17

_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], name: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a text column holds about ``limit`` bytes. No row is split."""
    for batch in batches:
        if batch.num_rows:
            _, offsets = flatten_bytes(batch[name])
            for first, rows in zip(*find_runs(offsets[:-1] // limit)):
                yield batch.slice(first, rows)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], name: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches anew, so that none ends inside a run of equal values of a column."""
    held = []
    for batch in filter(len, batches):
        last = find_runs(batch[name].to_numpy())[0][-1]
        if last or (held and held[-1][name][0] != batch[name][0]):
            yield pa.concat_batches([*held, batch[:last]])
            held = []
        held.append(batch[last:])
    if held:
        yield pa.concat_batches(held)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, end to end, and the offsets that bound each text."""
    _, offsets, data = texts.buffers()
    kind = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    bounds = np.frombuffer(offsets, kind, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(int)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def byte_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given ranges of the bytes as a binary column."""
    whole = data.tobytes()
    return pa.array(
        [whole[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
    )


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal neighbours starts, and its length."""
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(values))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of many ranges, end to end."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of texts laid end to end start and end. ASCII white space parts words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _is_word_byte(data)
    joined = inside[1:] & inside[:-1]
    joined[offsets] = False
    return np.flatnonzero(inside[1:] & ~joined), np.flatnonzero(inside[:-1] & ~joined)


def word_split_offsets(texts: pa.Array, most: int) -> pa.StructArray:
    """Each text's ``size`` in words, and the byte offsets of the ``cuts`` after every ``most``."""
    sizes = [np.empty(0, np.int64)]
    cuts = [np.empty(0, np.int64)]
    for batch in rebatch_by_bytes(
        [pa.record_batch({"text": texts})], "text", CACHE_BLOCK_BYTES
    ):
        data, offsets = flatten_bytes(batch["text"])
        starts, _ = word_bounds(data, offsets)
        firsts = np.searchsorted(starts, offsets)
        sizes.append(np.diff(firsts))
        counts = np.maximum(sizes[-1] - 1, 0) // most
        words = firsts[:-1].repeat(counts) + most * concat_ranges(1, counts)
        cuts.append(starts[words] - offsets[:-1].repeat(counts))
    sizes = np.concatenate(sizes)
    bounds = np.append(0, np.cumsum(np.maximum(sizes - 1, 0) // most)).astype(np.int32)
    lists = pa.ListArray.from_arrays(bounds, np.concatenate(cuts).astype(np.int32))
    return pa.StructArray.from_arrays([sizes, lists], ["size", "cuts"])


def word_codes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.DictionaryArray:
    """All words that ``word_bounds`` found, as codes into their vocabulary."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[_is_word_byte(data)])]
    return pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word that is the same in every task.

    It is a sum over the word's 8-byte pieces, each mixed with its distance from the word's end.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    pieces = np.ndarray(len(data), "<u8", padded, strides=1)

    def mixed(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        hashes = pieces[at] & _PREFIX_BYTE_MASKS.take(left, mode="clip")
        hashes += left.astype(np.uint64) * np.uint64(_GOLDEN_RATIO)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            hashes ^= hashes >> np.uint64(shift)
            hashes *= np.uint64(factor)
        return hashes ^ hashes >> np.uint64(31)

    lengths = ends - starts
    hashes = mixed(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    counts = (lengths[long] - 1) // 8
    words = long.repeat(counts)
    skipped = 8 * concat_ranges(np.ones_like(counts), counts)
    np.add.at(hashes, words, mixed(starts[words] + skipped, lengths[words] - skipped))
    return hashes


def ngram_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each stretch of ``length`` symbols."""
    hashes = symbols.astype(np.uint64)
    for level, step in enumerate(_doubling_steps(length)):
        factor = np.uint64(pow(_GOLDEN_RATIO, 2**level, 2**64))
        hashes = hashes[:-step] * factor + hashes[step:]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(_GOLDEN_RATIO)
    return hashes


def ngram_codes(symbols: np.ndarray, length: int) -> np.ndarray:
    """A number for each stretch of ``length`` codes, which only equal stretches share."""
    codes = symbols.astype(np.int64)
    base = int(symbols.max(initial=0)) + 1
    for step in range(1, length):
        if codes.max(initial=0) >= 2**63 // base - 1:
            _, codes = np.unique(codes, return_inverse=True)
        codes = codes[:-1] * base + symbols[step:]
    return codes


def sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """The least of each stretch of ``length`` values."""
    for step in _doubling_steps(length):
        values = np.minimum(values[:-step], values[step:])
    return values


def as_records(
    layout: np.dtype, key: np.ndarray, **fields: np.ndarray | int
) -> np.ndarray:
    """A structured array with one record for each 64-bit ``key``."""
    records = np.empty(len(key), layout)
    records["key"] = key.view(np.int64)
    for name, values in fields.items():
        records[name] = values
    return records


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def _doubling_steps(length: int) -> Iterator[int]:
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        yield step
        covered += step
