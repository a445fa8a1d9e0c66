"""Equi-joins of a large table to a lookup table whose size is not known in advance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from farelake.functions.hashing import SEED
from farelake.functions.rows import sum_or_zero
from farelake.session import get_shuffle_partitions

BROADCAST_BYTES = 64 * 2**20
MAX_SALTS = 4096

_FIELD_BYTES = 8
_HOT_KEY_SAMPLE_FRACTION = 0.01


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``rows`` to ``lookup``, handling skewed join keys.

    The lookup is scanned first to estimate its size, so it should be stored or checkpointed. Up to
    ``BROADCAST_BYTES`` it is broadcast to avoid shuffling ``rows``; otherwise hot keys are salted.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated uncompressed size is at most ``BROADCAST_BYTES``."""
    row_bytes = sum((_field_bytes(field) for field in rows.schema), lit(_FIELD_BYTES))
    return rows.agg(sum_or_zero(row_bytes)).first()[0] <= BROADCAST_BYTES


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting the keys that exceed one task's share of ``rows``.

    Lookup rows are replicated for hot keys only. The salt is derived from the input partition ID,
    which is stable across task retries and also distributes duplicate rows.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is 'inner' or 'left', not {how!r}")
    num_salts = min(get_shuffle_partitions(rows.sparkSession), MAX_SALTS)
    key_hash = xxhash64(*(col(name).cast(rows.schema[name].dataType) for name in on))
    hot_keys = find_hot_keys(rows, key_hash, num_salts)
    if not hot_keys:
        # Skip salting so that a side already partitioned by the join key is not reshuffled.
        return rows.join(lookup, list(on), how)
    fan_out = when(key_hash.isin(hot_keys), num_salts).otherwise(1)
    salted = rows.withColumn("_salt", spark_partition_id() % fan_out)
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), fan_out - 1)))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def find_hot_keys(rows: DataFrame, key: Column, num_tasks: int) -> list[int]:
    """Return the keys (fewer than ``num_tasks``) found in over ``1 / num_tasks`` of sampled rows.

    Sampling is sufficient because it affects only the partitioning, never the join result.
    """
    sampled_keys = rows.sample(_HOT_KEY_SAMPLE_FRACTION, seed=SEED).select(
        key.alias("key")
    )
    counts = dict(
        sampled_keys.rollup("key").count().orderBy(desc("count")).take(num_tasks + 1)
    )
    total = counts.pop(None, 0)
    return [
        value
        for value, count in counts.items()
        if count > 1 and count * num_tasks > total
    ]


def _field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, ArrayType, MapType, StructType)):
        text_bytes = octet_length(col(field.name).cast("string")).cast("bigint")
        return coalesce(text_bytes, lit(0)) + _FIELD_BYTES
    return lit(_FIELD_BYTES)
