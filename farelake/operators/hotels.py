"""Per-hotel statistics and the normalized and raw scoring formulas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc_nulls_last, lit, try_divide

from farelake.functions.numbers import round_half_even
from farelake.functions.rows import sum_or_zero
from farelake.operators.joins import join_lookup
from farelake.sources.storage import checkpoint_dataframe

# Score weights for popularity, low price and long stays.
BOOKING_WEIGHT = 0.5
PRICE_WEIGHT = 0.3
STAY_WEIGHT = 0.2
SCORE_DECIMALS = 4

HOTEL_KEY = ("place", "hotel_name")
TOTAL_COLUMNS = (
    "price_sum",
    "price_rows",
    "stay_sum",
    "stay_rows",
    "bookings",
    "total_revenue",
)
STATISTICS = ("avg_price", "bookings", "avg_stay", "total_revenue")
SCORED_STATISTICS = ("avg_price", "bookings", "avg_stay")
COMPONENT_SCORES = ("price_score", "booking_score", "stay_score")


def aggregate_hotel_totals(bookings: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute sums and counts per hotel, which unlike means are additive across budgets and batches."""
    return (
        bookings.dropna(subset=list(HOTEL_KEY))
        .groupBy(*HOTEL_KEY, *extra_keys)
        .agg(
            sum_or_zero("price").alias("price_sum"),
            count("price").alias("price_rows"),
            sum_or_zero("stay_days").alias("stay_sum"),
            count("stay_days").alias("stay_rows"),
            count("user_code").alias("bookings"),
            sum_or_zero("total").alias("total_revenue"),
        )
    )


def merge_hotel_totals(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates from ``aggregate_hotel_totals`` into one row per hotel."""
    return totals.groupBy(*HOTEL_KEY).agg(
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS)
    )


def with_means(totals: DataFrame) -> DataFrame:
    """Add ``avg_price`` and ``avg_stay`` to hotel totals, completing the ``STATISTICS`` columns."""
    return totals.withColumns(
        {
            "avg_price": try_divide("price_sum", "price_rows"),
            "avg_stay": try_divide("stay_sum", "stay_rows"),
        }
    )


def max_aggregates(prefix: str = "") -> list[Column]:
    """Return a ``max_NAME`` aggregate over column ``prefix + NAME`` for each scored statistic."""
    return [F.max(prefix + name).alias(f"max_{name}") for name in SCORED_STATISTICS]


def with_normalized_score(hotel_stats: DataFrame) -> DataFrame:
    """Add scores normalized by each row's ``max_NAME`` columns. A zero maximum yields null."""
    price, bookings, stay = (
        try_divide(name, f"max_{name}") for name in SCORED_STATISTICS
    )
    component_scores = dict(zip(COMPONENT_SCORES, (1 - price, bookings, stay)))
    score = round_half_even(weighted_score(price, bookings, stay), SCORE_DECIMALS)
    return hotel_stats.withColumns({**component_scores, "score": score})


def weighted_score(
    price_ratio: Column, booking_ratio: Column, stay_ratio: Column
) -> Column:
    """Return the unrounded normalized score, given each statistic's ratio to its maximum."""
    return (
        booking_ratio * BOOKING_WEIGHT
        + (1 - price_ratio) * PRICE_WEIGHT
        + stay_ratio * STAY_WEIGHT
    )


def raw_score() -> Column:
    """Return the dashboard's score. It is unnormalized, so the booking count dominates."""
    inverse_price = try_divide(lit(1.0), col("avg_price") + 1)
    return (
        col("bookings") * BOOKING_WEIGHT
        + inverse_price * PRICE_WEIGHT
        + col("avg_stay") * STAY_WEIGHT
    )


def ranking_order(score_column: str = "score") -> list[Column]:
    """Return the sort order for all hotel rankings: score descending, nulls last, then name."""
    return [desc_nulls_last(score_column), asc("hotel_name")]


def score_within_places(bookings: DataFrame) -> DataFrame:
    """Compute each hotel's statistics and scores, normalized within its place.

    The data may be heavily skewed by place, so the per-place maxima are aggregated and joined back
    rather than computed over a window.
    """
    hotel_stats = checkpoint_dataframe(
        with_means(aggregate_hotel_totals(bookings)).select(*HOTEL_KEY, *STATISTICS)
    )
    place_maxima = hotel_stats.groupBy("place").agg(*max_aggregates())
    return with_normalized_score(join_lookup(hotel_stats, place_maxima, ["place"]))
