"""Branch-and-bound pruning of hotels that can't rank in the top k by normalized score.

The score is normalized by maxima that vary by budget level, so within a block of levels each hotel
has a lower and an upper score bound. A hotel is pruned from the block if the lower bounds of k
others outrank its upper bound. Remaining candidates are split into smaller blocks, where the bounds
are tighter. Pruning never drops a hotel that belongs in the top k.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from farelake.functions.numbers import round_half_even
from farelake.functions.rows import sum_or_zero
from farelake.operators.hotels import (
    SCORE_DECIMALS,
    SCORED_STATISTICS,
    ranking_order,
    weighted_score,
)
from farelake.operators.joins import join_lookup
from farelake.operators.ladder import BLOCK_KEY, split_blocks
from farelake.operators.ordering import top_n_per_group
from farelake.sources.storage import checkpoint_dataframe

PLACE_BLOCK_KEY = ["place", *BLOCK_KEY]
# Prune until the scoring join produces at most this many rows per original candidate row.
MAX_FAN_OUT = 8

_BRANCHING_FACTOR = 8
_ROUNDING_TOLERANCE = 1e-12


def shortlist(candidates: DataFrame, queries: DataFrame, top_k: int) -> DataFrame:
    """Prune candidates so their join to ``queries`` is linear in size, keeping all top-k hotels.

    ``queries`` holds the maxima for each searched place and level, one row per enclosing block.
    """
    candidate_count, join_size, _ = _compute_join_stats(candidates, queries)
    max_join_size = candidate_count * MAX_FAN_OUT
    if join_size <= max_join_size:
        return candidates
    scales = checkpoint_dataframe(
        queries.groupBy(*PLACE_BLOCK_KEY).agg(*_scale_ranges())
    )
    while True:
        candidates = checkpoint_dataframe(_prune_candidates(candidates, scales, top_k))
        _, join_size, block_size = _compute_join_stats(candidates, queries)
        if join_size <= max_join_size or block_size == 1:
            return candidates
        candidates = split_blocks(candidates, max(1, block_size // _BRANCHING_FACTOR))


def _compute_join_stats(
    candidates: DataFrame, queries: DataFrame
) -> tuple[int, int, int]:
    """Return the candidate count, the size of the join to ``queries`` and the max block size."""
    hotel_counts, level_counts = (
        df.groupBy(*PLACE_BLOCK_KEY).agg(count("*").alias(name))
        for name, df in (("hotels", candidates), ("levels", queries))
    )
    join_size = col("hotels") * col("levels")
    per_block = hotel_counts.join(level_counts, PLACE_BLOCK_KEY, "left")
    return per_block.agg(
        sum_or_zero("hotels"), sum_or_zero(join_size), F.max("block_size")
    ).first()


def _prune_candidates(
    candidates: DataFrame, scales: DataFrame, top_k: int
) -> DataFrame:
    with_bounds = join_lookup(candidates, scales, PLACE_BLOCK_KEY).withColumns(
        _score_bounds()
    )
    thresholds = (
        top_n_per_group(with_bounds, top_k, ranking_order("lowest"), PLACE_BLOCK_KEY)
        .filter(col("rank") == top_k)
        .select(*PLACE_BLOCK_KEY, _sort_key("lowest").alias("bar"))
    )
    return (
        join_lookup(
            with_bounds, checkpoint_dataframe(thresholds), PLACE_BLOCK_KEY, "left"
        )
        .filter(col("bar").isNull() | (_sort_key("highest") <= col("bar")))
        .select(*candidates.columns)
    )


def _scale_ranges() -> list[Column]:
    """Build aggregates for each statistic's ``1 / maximum`` range and whether all are non-null."""
    scales = {name: try_divide(lit(1.0), f"max_{name}") for name in SCORED_STATISTICS}
    return [
        *(F.min(scale).alias(f"low_{name}") for name, scale in scales.items()),
        *(F.max(scale).alias(f"high_{name}") for name, scale in scales.items()),
        bool_and(sum(scales.values()).isNotNull()).alias("always_scored"),
    ]


def _score_bounds() -> dict[str, Column]:
    """Return ``lowest`` and ``highest`` score bounds from ``_scale_ranges``; nulls become -inf."""
    lower, upper = {}, {}
    for name in SCORED_STATISTICS:
        endpoints = [col(name) * col(f"{prefix}_{name}") for prefix in ("low", "high")]
        tolerance = (
            1 + F.abs(endpoints[0]) + F.abs(endpoints[1])
        ) * _ROUNDING_TOLERANCE
        lower[name], upper[name] = (
            least(*endpoints) - tolerance,
            greatest(*endpoints) + tolerance,
        )
    min_score = weighted_score(upper["avg_price"], lower["bookings"], lower["avg_stay"])
    max_score = weighted_score(lower["avg_price"], upper["bookings"], upper["avg_stay"])
    bounds = {"lowest": when(col("always_scored"), min_score), "highest": max_score}
    return {
        name: coalesce(round_half_even(bound, SCORE_DECIMALS), lit(float("-inf")))
        for name, bound in bounds.items()
    }


def _sort_key(score_col: str) -> Column:
    """Return a struct whose ascending order matches ``ranking_order``."""
    return struct((0.0 - col(score_col)).alias("deficit"), "hotel_name")
