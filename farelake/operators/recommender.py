"""Batch top-N hotel recommendations without joining every search to every hotel.

A search considers only bookings within its budget, so hotel statistics vary by budget. These steps
share computation across searches while keeping results exact:

1. Index the distinct budgets as levels (see ``Ladder``). Aggregate bookings by hotel and by the
   lowest level whose budget covers their price.
2. Use running sums to compute each hotel's cumulative statistics (``standings``), which are
   constant over a range of levels. Decompose each range into a logarithmic number of blocks.
3. Prune each block to the hotels that can rank in the top N at one of its levels.
4. For each searched place and level, rank the candidates from the few enclosing blocks. All
   searches with that place and level share the result.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    get,
    lead,
    lit,
    size,
    sort_array,
    struct,
)

from farelake.operators import hotels
from farelake.operators.hotels import (
    HOTEL_KEY,
    COMPONENT_SCORES,
    SCORED_STATISTICS,
    STATISTICS,
    TOTAL_COLUMNS,
)
from farelake.operators.joins import join_lookup
from farelake.operators.ladder import (
    Ladder,
    explode_enclosing_blocks,
    explode_range_to_blocks,
)
from farelake.operators.ordering import with_running_totals, top_n_per_group, top_n_rows
from farelake.operators.shortlist import PLACE_BLOCK_KEY, shortlist
from farelake.sources.storage import checkpoint_dataframe, stage_as_parquet

LIST_SIZE = 5

_QUERY_KEY = ["place", "level"]


@dataclass(frozen=True)
class Recommender:
    """Ranks hotels from booking data for a batch of searches by ``place`` and ``budget``."""

    searches: DataFrame
    standings: DataFrame
    list_size: int

    @classmethod
    def from_bookings(
        cls, searches: DataFrame, bookings: DataFrame, list_size: int = LIST_SIZE
    ) -> "Recommender":
        """Build a recommender for the searches in one pass over the bookings."""
        budget_levels = Ladder.of(searches, "budget")
        return cls(
            budget_levels.round_up(searches, "budget"),
            _build_cumulative_stats(bookings, budget_levels),
            list_size,
        )

    def by_normalized_score(self) -> DataFrame:
        """Rank hotels for each search, normalizing scores by the maxima within its budget."""
        return _join_results_to_searches(self.searches, self._normalized_lists())

    def by_raw_score(self) -> DataFrame:
        """Rank hotels for each search by the dashboard's unnormalized score."""
        return _join_results_to_searches(self.searches, self._raw_lists())

    def agreement(self) -> DataFrame:
        """Compare the normalized and raw rankings for each search with at least one result."""
        normalized = col("normalized")
        raw = col("raw")
        rankings = _collect_ranked_names(self._normalized_lists(), "normalized").join(
            _collect_ranked_names(self._raw_lists(), "raw"), _QUERY_KEY
        )
        same_rank = F.filter(normalized, lambda name, index: name == get(raw, index))
        return _join_results_to_searches(
            self.searches,
            rankings.select(
                *_QUERY_KEY,
                normalized[0].alias("normalized_winner"),
                raw[0].alias("raw_winner"),
                (normalized[0] == raw[0]).alias("same_winner"),
                size(raw).alias("list_size"),
                size(array_intersect(normalized, raw)).alias("shared_hotels"),
                size(same_rank).alias("same_rank"),
            ),
        )

    def _raw_lists(self) -> DataFrame:
        top_hotels = _top_hotels_per_block(self.standings, self.list_size)
        return _merge_top_hotels(self.searches, top_hotels, self.list_size)

    def _normalized_lists(self) -> DataFrame:
        block_maxima = self.standings.groupBy(*PLACE_BLOCK_KEY).agg(
            *hotels.max_aggregates()
        )
        level_maxima = (
            _build_block_queries(self.searches)
            .join(block_maxima, PLACE_BLOCK_KEY)
            .groupBy(*_QUERY_KEY)
            .agg(*hotels.max_aggregates(prefix="max_"))
        )
        block_queries = explode_enclosing_blocks(checkpoint_dataframe(level_maxima))
        candidates = shortlist(self.standings, block_queries, self.list_size)
        scored = hotels.with_normalized_score(
            join_lookup(candidates, block_queries, PLACE_BLOCK_KEY)
        )
        rankings = top_n_per_group(
            scored, self.list_size, hotels.ranking_order(), _QUERY_KEY
        )
        return rankings.select(
            *_QUERY_KEY, "rank", "hotel_name", *STATISTICS, *COMPONENT_SCORES, "score"
        )


@dataclass(frozen=True)
class RawScoreIndex:
    """Materialized top hotels per block, covering any budget, for searches not known in advance.

    Rankings change only at booked prices, so those prices define the levels. The index size scales
    with the number of places and distinct prices, not with bookings or hotels.
    """

    ladder: Ladder
    leaders: DataFrame
    list_size: int

    @classmethod
    def build(cls, bookings: DataFrame, list_size: int = LIST_SIZE) -> "RawScoreIndex":
        """Index the bookings. This costs more than scoring one batch of searches directly."""
        price_levels = Ladder.of(bookings, "price")
        top_hotels = _top_hotels_per_block(
            _build_cumulative_stats(bookings, price_levels), list_size
        )
        return cls(price_levels, stage_as_parquet(top_hotels), list_size)

    def answer(self, searches: DataFrame) -> DataFrame:
        """Return the same result as ``Recommender.by_raw_score`` without scanning the bookings."""
        bucketed = self.ladder.round_down(searches, "budget")
        return _join_results_to_searches(
            bucketed, _merge_top_hotels(bucketed, self.leaders, self.list_size)
        )


def recommend(
    bookings: DataFrame, place: str, budget: float, list_size: int = LIST_SIZE
) -> DataFrame:
    """Return one search's top hotels by normalized score. Filters are pushed down to the scan."""
    matching_bookings = bookings.filter(
        (col("place") == place) & (col("price") <= budget)
    )
    top_hotels = top_n_rows(
        hotels.score_within_places(matching_bookings), list_size, hotels.ranking_order()
    )
    rank = col("position").alias("rank")
    return top_hotels.select(
        rank, "hotel_name", *STATISTICS, *COMPONENT_SCORES, "score"
    )


def with_trip_cost(recommendations: DataFrame) -> DataFrame:
    """Add ``trip_cost``: the hotel's average price times the requested number of nights."""
    return recommendations.withColumn("trip_cost", col("avg_price") * col("stay_days"))


def _build_cumulative_stats(bookings: DataFrame, levels: Ladder) -> DataFrame:
    """Compute cumulative hotel statistics at each level where they change, one row per block."""
    totals = hotels.aggregate_hotel_totals(levels.round_up(bookings, "price"), "level")
    if levels.is_short:
        hotel_window = Window.partitionBy(*HOTEL_KEY).orderBy("level")
        running_window = hotel_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_totals = {
            name: F.sum(name).over(running_window) for name in TOTAL_COLUMNS
        }
        ranges = totals.withColumns(
            {**running_totals, "stop": lead("level").over(hotel_window)}
        )
    else:
        measures = {name: col(name) for name in TOTAL_COLUMNS}
        cumulative_totals = with_running_totals(
            totals, {**measures, "step": lit(1)}, ["level"], HOTEL_KEY
        )
        next_levels = cumulative_totals.select(
            *HOTEL_KEY, (col("step") - 1).alias("step"), col("level").alias("stop")
        )
        ranges = cumulative_totals.join(next_levels, [*HOTEL_KEY, "step"], "left")
    stop = coalesce("stop", lit(levels.height + 1)).alias("stop")
    cumulative_stats = hotels.with_means(ranges).select(
        *HOTEL_KEY, "level", stop, *STATISTICS
    )
    return explode_range_to_blocks(
        checkpoint_dataframe(cumulative_stats), "level", "stop"
    )


def _build_block_queries(searches: DataFrame) -> DataFrame:
    """Return one row per enclosing block for each distinct searched place and level."""
    return explode_enclosing_blocks(searches.select(*_QUERY_KEY).distinct())


def _top_hotels_per_block(cumulative_stats: DataFrame, list_size: int) -> DataFrame:
    """Return each block's top hotels by raw score, which is constant across the block's levels."""
    scored = cumulative_stats.withColumn("score", hotels.raw_score())
    return top_n_per_group(scored, list_size, hotels.ranking_order(), PLACE_BLOCK_KEY)


def _merge_top_hotels(
    searches: DataFrame, top_hotels: DataFrame, list_size: int
) -> DataFrame:
    candidates = _build_block_queries(searches).join(top_hotels, PLACE_BLOCK_KEY)
    rankings = top_n_per_group(
        candidates, list_size, hotels.ranking_order(), _QUERY_KEY
    )
    return rankings.select(
        *_QUERY_KEY, "rank", "hotel_name", *SCORED_STATISTICS, "score"
    )


def _join_results_to_searches(searches: DataFrame, results: DataFrame) -> DataFrame:
    """Join results to searches on place and level. Popular searches can skew this join key."""
    return join_lookup(searches, checkpoint_dataframe(results), _QUERY_KEY).drop(
        "level"
    )


def _collect_ranked_names(rankings: DataFrame, name: str) -> DataFrame:
    ranked_hotels = sort_array(collect_list(struct("rank", "hotel_name")))
    return rankings.groupBy(*_QUERY_KEY).agg(ranked_hotels["hotel_name"].alias(name))
