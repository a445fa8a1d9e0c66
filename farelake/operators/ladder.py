"""Bucket values into threshold levels and decompose level ranges into dyadic blocks.

Together these replace a range join on ``value <= threshold``, which would compare every value with
every threshold, with an equi-join of logarithmic fan-out.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    log2,
    pmod,
    sequence,
    when,
)

from farelake.operators.joins import join_lookup
from farelake.operators.ordering import with_running_totals
from farelake.sources.storage import checkpoint_dataframe

SHORT_LADDER = 10_000
BLOCK_KEY = ("block_start", "block_size")
_INFINITY = float("inf")


@dataclass(frozen=True)
class Ladder:
    """A column's distinct thresholds, indexed in ascending order as levels 1 to ``height``."""

    thresholds: DataFrame
    height: int
    collected: list[float] | None

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Ladder":
        """Index the thresholds, collecting them to the driver if there are at most ``SHORT_LADDER``."""
        thresholds = (
            df.select(col(column).cast("double").alias("_value")).dropna().distinct()
        )
        head = thresholds.take(SHORT_LADDER + 1)
        if len(head) <= SHORT_LADDER:
            return cls(thresholds, len(head), [value for (value,) in head])
        thresholds = checkpoint_dataframe(thresholds)
        return cls(thresholds, thresholds.count(), None)

    @property
    def is_short(self) -> bool:
        """Whether one row per level is guaranteed to fit in a single task."""
        return self.collected is not None

    def round_up(self, df: DataFrame, column: str) -> DataFrame:
        """Add the ``level`` of the lowest threshold >= the value, dropping unmatched rows."""
        return self._place(df, column, upwards=True)

    def round_down(self, df: DataFrame, column: str) -> DataFrame:
        """Add the ``level`` of the highest threshold <= the value, dropping unmatched rows."""
        return self._place(df, column, upwards=False)

    def _place(self, df: DataFrame, column: str, upwards: bool) -> DataFrame:
        non_null = df.dropna(subset=column).withColumn(
            "_value", col(column).cast("double")
        )
        bucketed = (
            self._search(non_null, upwards)
            if self.is_short
            else self._merge(non_null, upwards)
        )
        level = col("level").cast("bigint")
        return bucketed.filter(level.between(1, self.height)).select(*df.columns, level)

    def _search(self, df: DataFrame, upwards: bool) -> DataFrame:
        if not upwards:
            return with_bucket_index(df, "_value", self.collected, "level")
        # Negate both sides so that counting edges <= the value counts thresholds >= the original.
        negated = df.withColumn("_value", -col("_value"))
        bucketed = with_bucket_index(
            negated, "_value", (-value for value in self.collected), "_above"
        )
        return bucketed.withColumn("level", self.height + 1 - col("_above"))

    def _merge(self, df: DataFrame, upwards: bool) -> DataFrame:
        """Assign levels by a running count of thresholds, sorted with the distinct values."""
        is_threshold = col("is_threshold")
        threshold_count = col("passed")
        merged_values = (
            df.select("_value", lit(0).alias("is_threshold"))
            .unionByName(self.thresholds.withColumn("is_threshold", lit(1)))
            .groupBy("_value")
            .agg(F.max(is_threshold).alias("is_threshold"))
        )
        level = threshold_count + 1 - is_threshold if upwards else threshold_count
        running_counts = with_running_totals(
            merged_values, {"passed": is_threshold}, ["_value"]
        )
        lookup = checkpoint_dataframe(
            running_counts.select("_value", level.alias("level"))
        )
        return join_lookup(df, lookup, ["_value"])


def with_bucket_index(
    df: DataFrame, column: str, edges: Iterable[float], output_column: str
) -> DataFrame:
    """Add the number of distinct ``edges`` <= each value, computed by binary search."""
    distinct_edges = {edge + 0.0 for edge in edges}
    finite_edges = sorted(distinct_edges - {-_INFINITY, _INFINITY})
    offset = int(-_INFINITY in distinct_edges)
    if not finite_edges:
        return df.withColumn(output_column, lit(offset))
    bucketizer = Bucketizer(
        splits=[-_INFINITY, *finite_edges, _INFINITY],
        inputCol="_probe",
        outputCol=output_column,
    )
    # Adding zero, here and above, normalizes -0.0 to 0.0; Bucketizer treats them as distinct.
    bucketed = bucketizer.transform(df.withColumn("_probe", col(column) + 0.0))
    return bucketed.withColumn(
        output_column, col(output_column).cast("int") + offset
    ).drop("_probe")


def explode_range_to_blocks(
    df: DataFrame, start_column: str, stop_column: str
) -> DataFrame:
    """Explode each row into disjoint blocks that exactly cover its level range ``[start, stop)``.

    A block's size is a power of two and its start a multiple of its size. A range needs at most two
    blocks of each size: one at either end of the span covered by larger blocks.
    """
    size = col("block_size")
    low = col("_low")
    high = col("_high")
    aligned_ranges = _explode_block_sizes(
        df, col(stop_column) - col(start_column)
    ).withColumns(
        {
            "_low": col(start_column) + pmod(-col(start_column), size),
            "_high": col(stop_column) - col(stop_column) % size,
        }
    )
    block_starts = array(
        when(low % (size * 2) != 0, low), when(high % (size * 2) != 0, high - size)
    )
    return (
        aligned_ranges.filter(low < high)
        .withColumn("block_start", explode(block_starts))
        .dropna(subset="block_start")
        .drop(start_column, stop_column, "_low", "_high")
    )


def explode_enclosing_blocks(df: DataFrame) -> DataFrame:
    """Explode each row into the blocks that contain its ``level``, one per block size.

    The decomposition of any range containing the level includes exactly one of these blocks.
    """
    level = col("level")
    exploded = _explode_block_sizes(df, level)
    return exploded.withColumn("block_start", level - level % col("block_size"))


def split_blocks(df: DataFrame, max_size: int) -> DataFrame:
    """Split oversized blocks into one row per sub-block of ``max_size``, a power of two."""
    start = col("block_start")
    sub_block_starts = sequence(start, start + col("block_size") - 1, lit(max_size))
    sub_blocks = df.withColumn("block_start", explode(sub_block_starts))
    return sub_blocks.withColumn("block_size", least("block_size", lit(max_size)))


def _explode_block_sizes(df: DataFrame, max_size: Column) -> DataFrame:
    """Explode each row into one row per power-of-two ``block_size`` up to ``max_size``."""
    # Add 0.5 so floating-point error cannot floor an exact power of two to the previous exponent.
    max_exponent = floor(log2(max_size + 0.5))
    exponents = df.withColumn("block_size", explode(sequence(lit(0), max_exponent)))
    return exponents.withColumn("block_size", expr("shiftleft(1L, int(block_size))"))
