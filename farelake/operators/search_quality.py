"""Hotel search quality metrics: match counts and recommendation precision on held-out bookings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    asc_nulls_first,
    col,
    collect_list,
    count,
    count_distinct,
    when,
    zeroifnull,
)

from farelake.functions.hashing import TEST, TRAIN, holdout_side
from farelake.operators.frames import union_all
from farelake.operators.hotels import HOTEL_KEY, ranking_order, score_within_places
from farelake.operators.joins import join_lookup
from farelake.operators.ladder import Ladder
from farelake.operators.ordering import with_running_totals, top_n_per_group
from farelake.operators.recommender import LIST_SIZE
from farelake.sources.storage import checkpoint_dataframe


def count_matches(searches: DataFrame, bookings: DataFrame) -> DataFrame:
    """Add ``matching_rows`` and ``matching_hotels`` counts for each search's place and budget.

    Both are running totals partitioned by place and ordered by price level. A booking is counted at
    its price and a hotel at its minimum price. Each search looks up the totals at its budget.
    """
    count_cols = ("matching_rows", "matching_hotels")
    budget_levels = Ladder.of(searches, "budget")
    booking_levels = budget_levels.round_up(bookings.dropna(subset="place"), "price")
    hotel_levels = booking_levels.dropna(subset="hotel_name")
    min_hotel_levels = hotel_levels.groupBy(*HOTEL_KEY).agg(
        F.min("level").alias("level")
    )
    budgets = budget_levels.round_up(
        searches.select("place", "budget").dropna().distinct(), "budget"
    )
    level_counts = (
        df.groupBy("place", "level").agg(count("*").alias(name))
        for name, df in zip(count_cols, (booking_levels, min_hotel_levels))
    )
    totals = with_running_totals(
        union_all([*level_counts, budgets]),
        {name: col(name) for name in count_cols},
        order_by=["level", asc_nulls_first("budget")],
        partition_by=["place"],
    )
    match_counts = checkpoint_dataframe(
        totals.dropna(subset="budget").select("place", "budget", *count_cols)
    )
    return join_lookup(searches, match_counts, ["place", "budget"], "left").fillna(
        0, list(count_cols)
    )


def compute_holdout_precision(bookings: DataFrame, top_k: int = LIST_SIZE) -> DataFrame:
    """Compute precision@k of hotel recommendations per place against users' held-out bookings."""
    valid_bookings = bookings.dropna(subset=[*HOTEL_KEY, "price"])
    split = holdout_side(col("booking_id"))
    scored = score_within_places(valid_bookings.filter(split == TRAIN))
    recommendations = checkpoint_dataframe(
        top_n_per_group(scored, top_k, ranking_order(), ["place"])
        .groupBy("place")
        .agg(collect_list("hotel_name").alias("names"))
    )
    test_bookings = valid_bookings.filter(
        (split == TEST) & col("user_code").isNotNull()
    )
    matched_hotel = when(array_contains("names", col("hotel_name")), col("hotel_name"))
    user_hits = (
        join_lookup(test_bookings, recommendations, ["place"], "left")
        .select(
            "place",
            zeroifnull(array_size("names")).alias("listed"),
            "user_code",
            matched_hotel.alias("hit"),
        )
        .distinct()
    )
    return (
        user_hits.groupBy("place", "listed")
        .agg(count_distinct("user_code").alias("cases"), count("hit").alias("hits"))
        .withColumn(f"precision_at_{top_k}", col("hits") / (col("cases") * top_k))
    )
