"""Deterministic, hash-based pseudo-randomness that is stable across retries and file layouts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    isnull,
    lit,
    md5,
    substring,
    when,
    xxhash64,
)

SEED = 42
TRAIN, TEST = "train", "test"
TEST_PERCENT = 20


def holdout_side(identifier: Column, seed: int = SEED) -> Column:
    """Assign about 20% of identifiers to the ``test`` split and the rest to ``train``.

    Uses MD5 so that other tools can reproduce the split. Assignments are stable as the table grows.
    """
    digest = md5(concat(lit(f"{seed}:"), identifier.cast("string")))
    bucket = conv(substring(digest, 1, 8), 16, 10).cast("bigint") % 100
    return when(bucket < TEST_PERCENT, TEST).otherwise(TRAIN)


def row_hash(columns: Sequence[str], seed: int = SEED) -> Column:
    """Return a seeded 64-bit hash of the given columns."""
    # Spark's hash skips nulls, so without these flags (a, null) and (null, a) would collide.
    return xxhash64(lit(seed), *columns, *map(isnull, columns))
