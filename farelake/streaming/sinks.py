"""Idempotent Parquet sinks for ``foreachBatch``.

On restart, Spark may replay the last micro-batch with the same batch ID. Both sinks handle that
replay without losing or duplicating rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from farelake.operators.frames import union_all
from farelake.sources.manifests import read_manifest, write_manifest
from farelake.sources.storage import exists, join_path

MAX_SEGMENTS = 12


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one partition per micro-batch."""

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch. On replay, skip a complete partition and overwrite a partial one."""
        partition_path = join_path(self.path, f"batch={batch_id}")
        if not exists(self.spark, join_path(partition_path, "_SUCCESS")):
            batch_df.write.mode("overwrite").parquet(partition_path)

    def read(self) -> DataFrame:
        """Return all rows written so far."""
        return _read_if_present(self.spark, self.path, self.schema)


@dataclass(frozen=True)
class KeyedTable:
    """A keyed merge-on-read table stored as Parquet segments, listed oldest first in a manifest.

    Each batch is written as a new segment, so write cost scales with batch size. On read,
    ``combine`` reduces the segments to one row per key; by default, the latest row is kept. Above
    ``MAX_SEGMENTS`` the newest segments are compacted, and an older one is included only once
    their combined size is comparable to its own.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    combine: Callable[[DataFrame], DataFrame] | None = None

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which must contain at most one row per key.

        The batch is committed when the manifest records its segment and batch ID. A replay
        therefore either finds that ID or retries against the unchanged table.
        """
        manifest = read_manifest(self.spark, self.path)
        if manifest.get("batch") == batch_id:
            # Force evaluation: a streaming aggregation only updates its state when the batch runs.
            updates_df.write.format("noop").mode("overwrite").save()
            return
        segments = manifest.get("segments", {})
        segments |= self._write(
            updates_df, taken=[*segments, *manifest.get("retired", [])]
        )
        to_compact = _select_segments_to_compact(segments)
        if to_compact:
            compacted = self._write(self._combined(to_compact), taken=[*segments])
            segments = {
                name: segments[name] for name in segments if name not in to_compact
            } | compacted
        new_manifest = {"batch": batch_id, "segments": segments, "retired": to_compact}
        write_manifest(self.spark, self.path, new_manifest)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._combined(
            list(read_manifest(self.spark, self.path).get("segments", {}))
        )

    def _write(self, df: DataFrame, taken: Sequence[str]) -> dict[str, int]:
        """Write a segment under the first name not in ``taken``; return its name and row count."""
        name = next(
            name
            for segment_id in count()
            if (name := f"segment-{segment_id}") not in taken
        )
        df.select(*self.schema.names).write.mode("overwrite").parquet(
            join_path(self.path, name)
        )
        return {name: self._stored([name]).count()}

    def _stored(self, segment_names: Sequence[str]) -> DataFrame:
        paths = (join_path(self.path, name) for name in segment_names)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _combined(self, segment_names: Sequence[str]) -> DataFrame:
        if len(segment_names) < 2:
            return self._stored(segment_names)
        if self.combine:
            return self.combine(self._stored(segment_names))
        versioned_df = union_all(
            self._stored([name]).withColumn("_order", lit(index))
            for index, name in enumerate(segment_names)
        )
        latest_row = max_by(struct(*self.schema.names), "_order").alias("_newest")
        return versioned_df.groupBy(*self.key).agg(latest_row).select("_newest.*")


def _select_segments_to_compact(segments: dict[str, int]) -> list[str]:
    """Return the segments to compact, or an empty list if there are at most ``MAX_SEGMENTS``.

    Start with the two newest and add older ones until the next is over twice the selected size.
    """
    names = list(segments)
    sizes = list(segments.values())
    if len(names) <= MAX_SEGMENTS:
        return []
    start = len(names) - 2
    while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
        start -= 1
    return names[start:]


def _read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    paths = [path] if exists(spark, path) else []
    return spark.read.schema(schema).parquet(*paths).select(*schema.names)
