"""Size-balanced sharding using fixed virtual slots and a versioned slot-to-shard map.

A record's slot is a stable hash of its text, so identical texts share a shard. Rebalancing only
updates the slot-to-shard map, so records move only when their entire slot is reassigned.
"""

import heapq
from bisect import bisect_left, insort
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    get,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from farelake.llm.corpus import text_or_empty
from farelake.llm.expressions import constant_array
from farelake.operators.frames import create_small_dataframe
from farelake.sources.storage import join_path

VIRTUAL_SLOTS = 8192
RECORD_OVERHEAD = 16


def record_bytes() -> Column:
    """Return a record's size in bytes: its UTF-8 text length (0 if null) plus a fixed header."""
    return octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards.

    ``spread`` lists the hot keys: hashes of texts whose duplicates would fill over half a shard.
    These are salted with ``doc_id`` to distribute them across all slots.
    """

    version: int
    shards: int
    owners: tuple[int, ...]
    spread: tuple[int, ...]

    @classmethod
    def plan(
        cls, docs: DataFrame, shards: int, slots: int = VIRTUAL_SLOTS
    ) -> "SlotMap":
        """Build the initial map by assigning slots, largest first, to the least loaded shard."""
        if not 0 < shards <= slots:
            raise ValueError(
                "There must be at least one shard, and no fewer slots than shards"
            )
        size = col("bytes")
        sizes_df = docs.groupBy(_text_hash().alias("hash")).agg(
            F.sum(record_bytes()).alias("bytes")
        )
        hot_keys_df = sizes_df.filter(
            size * 2 * shards > sizes_df.select(F.sum(size)).scalar()
        )
        unassigned_map = cls(
            1,
            shards,
            (0,) * slots,
            tuple(sorted(row.hash for row in hot_keys_df.collect())),
        )
        slot_bytes = unassigned_map.slot_bytes(docs)
        owners = [0] * slots
        load_heap = [(0, 0, shard) for shard in range(shards)]
        for slot in sorted(slot_bytes, key=lambda slot: (-slot_bytes[slot], slot)):
            load, slot_count, owners[slot] = load_heap[0]
            heapq.heapreplace(
                load_heap, (load + slot_bytes[slot], slot_count + 1, owners[slot])
            )
        for i, slot in enumerate(
            slot for slot in range(slots) if slot not in slot_bytes
        ):
            owners[slot] = i % shards
        return replace(unassigned_map, owners=tuple(owners))

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> "SlotMap":
        """Load a saved map, defaulting to the latest version."""
        versions_df = spark.read.parquet(path)
        matching_df = (
            versions_df
            if version is None
            else versions_df.filter(col("version") == version)
        )
        latest = matching_df.orderBy(desc("version")).first()
        if latest is None:
            raise FileNotFoundError(
                f"Version {version} of the slot map is absent from {path}"
            )
        return cls(
            latest.version, latest.shards, tuple(latest.owners), tuple(latest.spread)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this version under ``path``. Existing versions are never overwritten."""
        row = (self.shards, self.owners, self.spread)
        map_df = create_small_dataframe(
            spark, [row], "shards int, owners array<int>, spread array<bigint>"
        )
        map_df.write.parquet(join_path(path, f"version={self.version}"))

    def slot_bytes(self, docs: DataFrame) -> dict[int, int]:
        """Return the total size in bytes of each non-empty slot."""
        return dict(docs.groupBy(self._slot()).agg(F.sum(record_bytes())).collect())

    def rebalanced(
        self,
        slot_bytes: Mapping[int, int],
        shards: int | None = None,
        tolerance: float = 0.01,
    ) -> "SlotMap":
        """Return the next version for changed data or a new shard count, limiting data movement.

        Slots of removed shards are reassigned first. Slots then move from the most loaded shard to
        the least loaded until the gap is at most ``tolerance`` times the mean or no move helps.
        """
        shards = self.shards if shards is None else shards
        if not 0 < shards <= len(self.owners):
            raise ValueError(
                "There must be at least one shard, and no fewer slots than shards"
            )
        owners = [
            owner if owner < shards else slot % shards
            for slot, owner in enumerate(self.owners)
        ]
        slots_by_shard = [[] for _ in range(shards)]
        loads = [0] * shards
        for slot, size in slot_bytes.items():
            insort(slots_by_shard[owners[slot]], (size, slot))
            loads[owners[slot]] += size
        max_gap = tolerance * sum(loads) / shards
        source_shards = set(range(shards))
        while source_shards:
            source = max(source_shards, key=loads.__getitem__)
            target = loads.index(min(loads))
            gap = loads[source] - loads[target]
            if gap <= max_gap:
                break
            best_fit_idx = max(
                bisect_left(slots_by_shard[source], (gap // 2 + 1,)) - 1, 0
            )
            if slots_by_shard[source][best_fit_idx][0] >= gap:
                source_shards.remove(source)
                continue
            size, slot = slots_by_shard[source].pop(best_fit_idx)
            insort(slots_by_shard[target], (size, slot))
            owners[slot] = target
            loads[source] -= size
            loads[target] += size
        return replace(
            self, version=self.version + 1, shards=shards, owners=tuple(owners)
        )

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add each record's ``virtual_slot`` and ``shard`` without a shuffle.

        Null text is treated as empty, and records are never split, regardless of length. Rows with
        the same id and text are always co-located. See the package docstring for how extra columns
        and empty tables are handled.
        """
        owners = constant_array(self.owners, "int")
        with_slot_df = docs.withColumn("virtual_slot", self._slot())
        return with_slot_df.withColumn("shard", get(owners, col("virtual_slot")))

    def write(self, docs: DataFrame, path: str) -> None:
        """Write records to a new path, partitioned by ``shard``. Large shards span many tasks."""
        self.assign(docs).hint("rebalance", "shard").write.partitionBy("shard").parquet(
            path
        )

    def _slot(self) -> Column:
        salted_hash = xxhash64(_text_hash(), col("doc_id").cast("bigint"))
        slot_hash = when(_text_hash().isin(*self.spread), salted_hash).otherwise(
            _text_hash()
        )
        return pmod(slot_hash, lit(len(self.owners))).cast("int")


def _text_hash() -> Column:
    return xxhash64(text_or_empty())
