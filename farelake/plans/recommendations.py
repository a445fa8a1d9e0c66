"""Hotel statistics, recommendations for logged searches, and recommender evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from farelake.operators.hotels import (
    HOTEL_KEY,
    COMPONENT_SCORES,
    SCORED_STATISTICS,
    STATISTICS,
    score_within_places,
)
from farelake.operators.recommender import Recommender, with_trip_cost
from farelake.operators.search_quality import count_matches, compute_holdout_precision
from farelake.sources.storage import checkpoint_dataframe
from farelake.sources.tables import read_table
from farelake.workspace import Workspace

# Values of the dashboard's budget slider, in USD per night.
SLIDER_BUDGETS = range(50, 1001, 25)


def recommend_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hotels per search by normalized popularity, price and length of stay."""
    return (
        _build_search_recommender(spark, data_dir)
        .by_normalized_score()
        .select(
            "request_id", "rank", "hotel_name", *STATISTICS, *COMPONENT_SCORES, "score"
        )
    )


def recommend_hotels_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hotels per search by unnormalized dashboard score, with trip cost."""
    return with_trip_cost(
        _build_search_recommender(spark, data_dir).by_raw_score()
    ).select(
        "request_id", "rank", "hotel_name", *SCORED_STATISTICS, "score", "trip_cost"
    )


def recommendation_grid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard's top five hotels for every place and budget slider value."""
    workspace = Workspace.open(spark, data_dir, out_dir)
    bookings = workspace.table("hotels")
    places_df = checkpoint_dataframe(bookings.select("place").dropna().distinct())
    searches = places_df.withColumn("budget", explode(lit(list(SLIDER_BUDGETS))))
    grid_df = Recommender.from_bookings(searches, bookings).by_raw_score()
    return workspace.publish(
        "recommendation_grid",
        grid_df.select(
            "place", "budget", "rank", "hotel_name", *SCORED_STATISTICS, "score"
        ),
    )


def recommender_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the normalized and raw rankings per search by top-ranked hotel and list overlap."""
    return (
        _build_search_recommender(spark, data_dir)
        .agreement()
        .drop("place", "budget", "stay_days")
    )


def recommender_precision_at_5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@5 per place against users' held-out bookings."""
    return compute_holdout_precision(read_table(spark, data_dir, "hotels"))


def budget_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bookings and hotels matching each search's place and budget (zero if none)."""
    searches = read_table(spark, data_dir, "hotel_requests")
    match_counts_df = count_matches(searches, read_table(spark, data_dir, "hotels"))
    return match_counts_df.select("request_id", "matching_rows", "matching_hotels")


def hotel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hotel's mean price, booking count, mean stay and revenue.

    Includes component scores normalized within each place.
    """
    scored_df = score_within_places(read_table(spark, data_dir, "hotels"))
    return scored_df.select(*HOTEL_KEY, *STATISTICS, *COMPONENT_SCORES)


def _build_search_recommender(spark: SparkSession, data_dir: str) -> Recommender:
    searches = read_table(spark, data_dir, "hotel_requests")
    return Recommender.from_bookings(
        searches.select("request_id", "place", "budget", "stay_days"),
        read_table(spark, data_dir, "hotels"),
    )
