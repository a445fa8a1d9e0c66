"""Filter out fingerprints that occur only once in a corpus before they become Spark rows.

A text yields a fingerprint every few words, and most are unique. They are shuffled as packed binary
payloads, which is much cheaper than one row each. Only potential duplicates are emitted as rows.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from farelake.llm.arrays import (
    rebatch_by_bytes,
    byte_slices,
    flatten_bytes,
    ngram_hashes,
    find_runs,
)
from farelake.session import get_shuffle_partitions

TEXT_BYTES_PER_BATCH = 2 * 2**20
RECORDS_AT_ONCE = 500_000
MAX_RECORDS_PER_KEY = 2
OWNER_RECORD_DTYPE = np.dtype([("key", "i8"), ("owner", "i8")])

# Overflow records bypass the filter and are distributed round-robin to buckets with negative ids.
_UNSEEN_PER_PAYLOAD = 256


def occurs_again(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that occur more than once. ``keys`` must be sorted."""
    _, lengths = find_runs(keys)
    return np.repeat(lengths > 1, lengths)


def filter_shared_keys(
    texts: DataFrame,
    fingerprint_fn: Callable[[pa.RecordBatch], np.ndarray],
    dtype: np.dtype,
    expected: int,
    has_match: Callable[[np.ndarray], np.ndarray] = occurs_again,
) -> DataFrame:
    """Return the records whose ``key`` has a match in the corpus, possibly with false positives.

    ``fingerprint_fn`` converts a batch of ``texts`` to records of ``dtype``, and ``expected`` is
    the estimated total record count. Keys are bucketed by their upper 32 bits, and ``has_match``
    receives each bucket's keys in sorted order.

    To limit skew, each map-side batch sends at most ``MAX_RECORDS_PER_KEY`` records per key to that
    bucket, and the rest bypass the filter. A bucket that still overflows applies the same cap, so
    no hot key can overload a task. ``texts`` must be materialized so that a retried task partitions
    its records the same way.
    """
    n_buckets = _bucket_count(texts, expected)
    return _filter_and_emit(
        texts, fingerprint_fn, dtype, n_buckets, has_match, _to_record_batch
    )


def count_shared(
    texts: DataFrame,
    fingerprint_fn: Callable[[pa.RecordBatch], np.ndarray],
    expected: int,
) -> DataFrame:
    """Count the records per ``owner`` that ``filter_shared_keys`` would return.

    Records must use ``OWNER_RECORD_DTYPE``. They are shuffled by owner as packed payloads, so only
    the counts become rows.
    """
    n_buckets = _bucket_count(texts, expected)

    def bucket_by_owner(records: np.ndarray) -> pa.RecordBatch:
        bucket_ids = (ngram_hashes(records["owner"], 1) >> 32) * n_buckets >> 32
        order = np.argsort(bucket_ids)
        return _serialize_buckets(records["owner"][order], bucket_ids[order])

    def count_by_owner(payloads: pa.Table) -> pa.Table:
        packed = np.concatenate(
            [flatten_bytes(chunk)[0] for chunk in payloads["parcel"].chunks]
        )
        owners, counts = np.unique(packed.view(np.int64), return_counts=True)
        return pa.table({"owner": owners, "count": counts})

    payloads_df = _filter_and_emit(
        texts,
        fingerprint_fn,
        OWNER_RECORD_DTYPE,
        n_buckets,
        occurs_again,
        bucket_by_owner,
    )
    return payloads_df.groupBy("bucket").applyInArrow(
        count_by_owner, "owner bigint, count bigint"
    )


def _bucket_count(texts: DataFrame, expected: int) -> int:
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    return n_partitions * (2 * expected // (n_partitions * RECORDS_AT_ONCE) + 1)


def _filter_and_emit(
    texts: DataFrame,
    fingerprint_fn: Callable[[pa.RecordBatch], np.ndarray],
    dtype: np.dtype,
    n_buckets: int,
    has_match: Callable[[np.ndarray], np.ndarray],
    emit_fn: Callable[[np.ndarray], pa.RecordBatch],
) -> DataFrame:
    """Filter the fingerprint records and convert those that pass to output with ``emit_fn``."""
    n_partitions = get_shuffle_partitions(texts.sparkSession)

    def partition_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in _rebatch_records(
            map(fingerprint_fn, rebatch_by_bytes(batches, "text", TEXT_BYTES_PER_BATCH))
        ):
            capped, overflow = _split_overflow(records)
            keys = capped["key"]
            yield _serialize_buckets(capped, ((keys >> 32) + 2**31) * n_buckets >> 32)
            round_robin_ids = (
                int(keys.sum()) % n_buckets
                + np.arange(len(overflow)) // _UNSEEN_PER_PAYLOAD
            )
            yield _serialize_buckets(overflow, -1 - round_robin_ids % n_buckets)

    def filter_bucket(
        bucket_key: tuple[pa.Scalar, ...], payloads: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks = _rebatch_records(
            flatten_bytes(batch["parcel"])[0].view(dtype) for batch in payloads
        )
        if bucket_key[0].as_py() < 0:
            yield from map(emit_fn, chunks)
            return
        buffered = next(chunks)
        for chunk in chunks:
            capped, overflow = _split_overflow(buffered)
            yield emit_fn(overflow)
            buffered = np.concatenate([capped, chunk])
        buffered = _sort_by_key(buffered)
        yield emit_fn(buffered.compress(has_match(buffered["key"])))

    schema = from_arrow_schema(emit_fn(np.empty(0, dtype)).schema)
    payloads_df = texts.mapInArrow(
        partition_records, "bucket int, parcel binary"
    ).repartitionById(n_partitions, "bucket")
    return payloads_df.groupBy("bucket").applyInArrow(filter_bucket, schema)


def _rebatch_records(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate record arrays into batches of about ``RECORDS_AT_ONCE`` records."""
    buffered, count = [], 0
    for part in parts:
        buffered.append(part)
        count += len(part)
        if count >= RECORDS_AT_ONCE:
            yield np.concatenate(buffered)
            buffered, count = [], 0
    if buffered:
        yield np.concatenate(buffered)


def _split_overflow(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by key and split into the first ``MAX_RECORDS_PER_KEY`` per key and the overflow."""
    records = _sort_by_key(records)
    keys = records["key"]
    is_overflow = np.zeros(len(records), bool)
    is_overflow[MAX_RECORDS_PER_KEY:] = (
        keys[MAX_RECORDS_PER_KEY:] == keys[:-MAX_RECORDS_PER_KEY]
    )
    return records.compress(~is_overflow), records.compress(is_overflow)


def _sort_by_key(records: np.ndarray) -> np.ndarray:
    return records.take(np.argsort(records["key"].copy()))


def _serialize_buckets(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    starts, lengths = find_runs(bucket_ids)
    record_size = records.itemsize
    payloads = byte_slices(
        records, starts * record_size, (starts + lengths) * record_size
    )
    return pa.record_batch(
        {"bucket": bucket_ids[starts].astype(np.int32), "parcel": payloads}
    )


def _to_record_batch(records: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({name: records[name].copy() for name in records.dtype.names})
