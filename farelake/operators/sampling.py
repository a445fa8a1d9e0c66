"""Exact-size uniform sampling and dataset splits.

Results depend only on the row values and the seed, not on row order or partitioning. Rows are
logically ordered by hash, and positions in that order are located from bucket counts alone. Shuffle
size therefore scales with the number of positions rather than the size of the table.
"""

import math
from collections.abc import Callable
from fractions import Fraction
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    get,
    lit,
    percentile_approx,
    shiftright,
    when,
)
from pyspark.sql.types import NumericType

from farelake.functions.hashing import SEED, TEST, TRAIN, row_hash
from farelake.operators.frames import create_small_dataframe
from farelake.operators.ordering import (
    number_duplicates,
    number_frequent_duplicates,
    number_rows,
)
from farelake.sources.storage import stage_as_parquet

# Initial number of hash buckets. Only the bucket counts are collected to the driver.
BUCKETS = 2**16
# Buckets are subdivided until they hold at most this many distinct rows per sampled position.
ROWS_PER_POSITION = 256
# Fraction of all rows to sort on either side of an estimated fold boundary.
FOLD_MARGIN = 0.002


def sample_numbered_rows(
    rows: DataFrame, size: int, replace: bool = False, seed: int = SEED
) -> DataFrame:
    """Sample ``size`` rows uniformly and number them in a ``draw`` column.

    Without replacement, all rows are returned if there are fewer than ``size``. Duplicate rows are
    sampled independently of each other.
    """

    def choose_positions(row_count: int) -> np.ndarray:
        sample_size = size if replace and row_count else min(size, row_count)
        return np.random.default_rng(seed).choice(
            row_count, sample_size, replace=replace
        )

    bucket, bucket_ids, offsets = locate_sample_positions(
        rows, row_hash(rows.columns, seed), choose_positions
    )
    bucketed = rows.withColumn("_bucket", bucket)
    sample_positions = broadcast(
        create_small_dataframe(
            rows.sparkSession,
            zip(range(1, len(bucket_ids) + 1), bucket_ids, offsets),
            "draw int, _bucket bigint, _offset bigint",
        )
    )
    bucket_window = (
        Window.partitionBy("_bucket")
        .orderBy(*rows.columns)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed.join(sample_positions, "_bucket", "left_semi")
        .groupBy("_bucket", *rows.columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_end", F.sum("_copies").over(bucket_window))
        .join(sample_positions, "_bucket")
        .filter(col("_offset").between(col("_end") - col("_copies"), col("_end") - 1))
        .select("draw", *rows.columns)
    )


def sample_rows(rows: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly ``min(size, n)`` of the n rows without replacement."""
    return sample_numbered_rows(rows, size, seed=seed).drop("draw")


def exact_split(
    rows: DataFrame, test_share: Fraction = Fraction(1, 5), seed: int = SEED
) -> DataFrame:
    """Add a ``side`` column: ``test`` for exactly ``ceil(test_share * n)`` rows, else ``train``.

    The test set is the first rows in hash order, so a row's hash determines its split. Only the
    small bucket containing the split boundary is sorted. Duplicates of a frequent row are
    distributed across both splits; duplicates of other rows stay together.
    """

    def last_test_position(row_count: int) -> np.ndarray:
        return np.array(range(math.ceil(row_count * test_share))[-1:], int)

    numbered = number_frequent_duplicates(rows, "_copy")
    hash_col = row_hash(numbered.columns, seed)
    bucket, bucket_ids, offsets = locate_sample_positions(
        numbered, hash_col, last_test_position
    )
    if not len(bucket_ids):
        return rows.withColumn("side", lit(TRAIN))
    boundary = int(bucket_ids[0])
    boundary_test_count = int(offsets[0]) + 1

    interior_split = numbered.filter(bucket != boundary).withColumn(
        "_is_test", bucket < boundary
    )
    boundary_rows = number_duplicates(
        stage_as_parquet(numbered.filter(bucket == boundary)), "_tie"
    )
    boundary_split = number_rows(
        boundary_rows, "_row", [hash_col, *boundary_rows.columns]
    ).select(*numbered.columns, (col("_row") <= boundary_test_count).alias("_is_test"))
    side = when(col("_is_test"), TEST).otherwise(TRAIN)
    return interior_split.unionByName(boundary_split).select(
        *rows.columns, side.alias("side")
    )


def assign_contiguous_folds(
    rows: DataFrame, order_by: str, num_folds: int
) -> DataFrame:
    """Add a 1-based ``fold`` column with contiguous, equal-sized folds in ``order_by`` order.

    If the rows don't divide evenly, the first folds get one extra row. The sort key is bucketed
    into ranges, split just before and after each estimated fold boundary, and each bucket is
    counted exactly. Only buckets containing an actual boundary are sorted; other rows are not
    shuffled.
    """
    sort_key = col(order_by)
    cutoff_flags = (
        when(sort_key >= cutoff, 1).otherwise(0)
        for cutoff in _estimate_fold_boundaries(rows, order_by, num_folds)
    )
    bucket = sum(cutoff_flags, lit(0))
    sizes = dict(sorted(rows.groupBy(bucket.alias("stretch")).count().collect()))
    starts = dict(zip(sizes, accumulate(sizes.values(), initial=0)))
    base_size, remainder = divmod(sum(sizes.values()), num_folds)
    fold_ends = [
        base_size * fold + min(fold, remainder) for fold in range(1, num_folds)
    ]
    boundary_buckets = [
        i for i in sizes if any(0 < end - starts[i] < sizes[i] for end in fold_ends)
    ]

    def with_fold(df: DataFrame, row_number: Column) -> DataFrame:
        bucket_offsets = lit(
            [starts.get(i, 0) for i in range(max(sizes, default=0) + 1)]
        )
        position = get(bucket_offsets, bucket).cast("bigint") + row_number
        fold = sum(((position > end).cast("int") for end in fold_ends), lit(1))
        return df.select(*rows.columns, fold.alias("fold"))

    interior_rows = with_fold(rows.filter(~bucket.isin(boundary_buckets)), lit(1))
    if not boundary_buckets:
        return interior_rows
    tiebreakers = [name for name in rows.columns if name != order_by]
    boundary_rows = number_duplicates(
        stage_as_parquet(rows.filter(bucket.isin(boundary_buckets))), "_copy"
    )
    numbered = number_rows(
        boundary_rows.withColumn("_stretch", bucket),
        "_row",
        [order_by, *tiebreakers, "_copy"],
        ["_stretch"],
    )
    return interior_rows.unionByName(with_fold(numbered, col("_row")))


def locate_sample_positions(
    rows: DataFrame, hash_col: Column, choose_positions: Callable[[int], np.ndarray]
) -> tuple[Column, np.ndarray, np.ndarray]:
    """Locate the positions from ``choose_positions(n)`` among n rows ordered by a 64-bit hash.

    Returns the bucket expression (the hash's leading bits), each position's bucket ID and its
    offset within that bucket. Each pass uses a longer hash prefix and counts only the buckets that
    contain a selected position.
    """
    shift = 64 - (BUCKETS.bit_length() - 1)
    buckets, starts, row_count, loads = _count_buckets(rows, hash_col, shift)
    positions = choose_positions(row_count)
    max_load = max(BUCKETS, ROWS_PER_POSITION * len(positions))
    while True:
        indices = np.searchsorted(starts, positions, side="right") - 1
        bucket_ids = buckets[indices]
        offsets = positions - starts[indices]
        selected = np.unique(indices)
        if loads[selected].sum() <= max_load:
            return shiftright(hash_col, shift), bucket_ids, offsets
        selected_buckets = broadcast(
            create_small_dataframe(
                rows.sparkSession, zip(buckets[selected]), "_bucket bigint"
            )
        )
        candidates = rows.join(
            selected_buckets, shiftright(hash_col, shift) == col("_bucket"), "left_semi"
        )
        extra_bits = min(shift, (max_load // len(selected)).bit_length() - 1)
        shift -= extra_bits
        buckets, starts, _, loads = _count_buckets(candidates, hash_col, shift)
        positions = starts[np.searchsorted(buckets, bucket_ids << extra_bits)] + offsets


def _estimate_fold_boundaries(rows: DataFrame, order_by: str, num_folds: int) -> list:
    """Return approximate quantiles just below and above each boundary between folds.

    The result is empty for non-numeric columns.
    """
    if num_folds < 2 or not isinstance(rows.schema[order_by].dataType, NumericType):
        return []
    fractions = np.arange(1, num_folds)[:, None] / num_folds + [
        -FOLD_MARGIN,
        FOLD_MARGIN,
    ]
    probs = fractions.clip(0, 1).ravel().tolist()
    return (
        rows.agg(percentile_approx(order_by, probs, round(4 / FOLD_MARGIN))).first()[0]
        or []
    )


def _count_buckets(
    rows: DataFrame, hash_col: Column, shift: int
) -> tuple[np.ndarray, np.ndarray, int, np.ndarray]:
    """Return sorted non-empty bucket IDs, their start offsets, the row count and bucket loads.

    A bucket's load is its row count, or 1 if all its rows are duplicates (share the same hash).
    """
    load = when(F.min("hash") == F.max("hash"), 1).otherwise(count("*"))
    bucket_stats = (
        rows.select(hash_col.alias("hash"))
        .groupBy(shiftright("hash", shift).alias("bucket"))
        .agg(count("*").alias("rows"), load.alias("load"))
        .toArrow()
        .sort_by("bucket")
    )
    buckets, counts, loads = (column.to_numpy() for column in bucket_stats.columns)
    return buckets, np.cumsum(counts) - counts, int(counts.sum()), loads
