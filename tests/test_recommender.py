"""Test the recommender on a worked example and its components against brute-force results."""

import bisect
import random

import pytest
from pyspark.sql import functions as F

from farelake.operators import recommender, shortlist
from farelake.operators.frames import create_small_dataframe
from farelake.operators.ladder import (
    BLOCK_KEY,
    Ladder,
    explode_enclosing_blocks,
    split_blocks,
    explode_range_to_blocks,
)
from farelake.operators.recommender import (
    RawScoreIndex,
    Recommender,
    recommend,
    with_trip_cost,
)
from farelake.plans.recommendations import recommend_hotels
from farelake.plans.recommendations_sql import (
    NORMALIZED_RECOMMENDATIONS,
    RAW_RECOMMENDATIONS,
)
from farelake.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_parquet_file,
    make_dataframe,
    make_timestamp,
    get_executed_plan,
    run_sql,
)

BOOKINGS = [
    (1, 0, "A", "Port", 2, 100.0, 200.0),
    (2, 1, "A", "Port", 4, 100.0, 400.0),
    (3, 0, "B", "Port", 1, 500.0, 500.0),
    (4, 0, "B", "Port", 1, 500.0, 500.0),
    (5, 2, "B", "Port", 1, 500.0, 500.0),
    (6, 2, "B", "Port", 3, 600.0, 1800.0),
    (7, 9, "C", "Port", 3, 250.0, 750.0),
    (8, 0, "D", "Hill", 2, 300.0, 600.0),
]
SEARCHES = [(1, None, "Port", 500.0), (2, None, "Hill", 400.0), (3, None, "Hill", 50.0)]


def test_normalized_and_raw_scores_can_rank_different_hotels_first(spark):
    hotel_recommender = Recommender.from_bookings(
        make_dataframe(spark, "hotel_requests", SEARCHES),
        make_dataframe(spark, "hotels", BOOKINGS),
    )
    columns = ["request_id", "rank", "hotel_name", F.round("score", 4)]
    assert_same_rows(
        hotel_recommender.by_normalized_score().select(columns),
        [
            (1, 1, "A", 0.7733),
            (1, 2, "B", 0.5667),
            (1, 3, "C", 0.5167),
            (2, 1, "D", 0.7),
        ],
    )
    assert_same_rows(
        hotel_recommender.by_raw_score().select(columns),
        [
            (1, 1, "B", 1.7006),
            (1, 2, "A", 1.603),
            (1, 3, "C", 1.1012),
            (2, 1, "D", 0.901),
        ],
    )


def test_single_search_filters_bookings_before_averaging(spark, tmp_path):
    bookings = read_table(
        spark, append_parquet_file(tmp_path, "hotels", BOOKINGS), "hotels"
    )
    recommendations = recommend(bookings, "Port", 500, list_size=2)
    assert_same_rows(
        recommendations.select("rank", "hotel_name", "avg_price", "bookings", "score"),
        [(1, "A", 100.0, 2, 0.7733), (2, "B", 500.0, 3, 0.5667)],
    )
    assert recommend(bookings, "Hill", 50).count() == 0


def test_threshold_levels_match_bisect(spark, any_scale):
    thresholds = [-5.0, -0.0, 2.5, 3.0, 1e300]
    values = [
        -9.0,
        -5.0,
        -1e-300,
        -0.0,
        0.0,
        1e-300,
        2.5,
        2.75,
        3.0,
        1e300,
        2e300,
        None,
    ]
    thresholds_df, values_df = (
        create_small_dataframe(spark, [(value,) for value in column_values], "x double")
        for column_values in ([*thresholds, 0.0, 3.0, None], values)
    )
    threshold_index = Ladder.of(thresholds_df, "x")
    assert threshold_index.height == len(thresholds)
    expected_rounded_up = [
        (value, bisect.bisect_left(thresholds, value) + 1) for value in values[:-2]
    ]
    expected_rounded_down = [
        (value, bisect.bisect_right(thresholds, value)) for value in values[1:-1]
    ]
    assert_same_rows(threshold_index.round_up(values_df, "x"), expected_rounded_up)
    assert_same_rows(threshold_index.round_down(values_df, "x"), expected_rounded_down)


def test_raw_score_index_serves_any_budget_without_scanning_bookings(
    spark, awkward_data, any_scale
):
    index = RawScoreIndex.build(read_table(spark, awkward_data, "hotels"))
    assert not any("hotels.parquet" in path for path in index.leaders.inputFiles())
    recommendations = with_trip_cost(
        index.answer(read_table(spark, awkward_data, "hotel_requests"))
    )
    expected = run_sql(RAW_RECOMMENDATIONS, awkward_data)
    assert_same_rows(recommendations.select(expected.column_names), expected)


@pytest.mark.parametrize("largest_block", [1, 4, 64])
def test_block_join_matches_each_level_to_its_enclosing_ranges(spark, largest_block):
    ranges = [(start, stop) for stop in range(2, 36) for start in range(1, stop)]
    ranges_df = create_small_dataframe(spark, ranges, "a long, b long").selectExpr(
        "*", "a AS first", "b AS stop"
    )
    range_blocks = split_blocks(
        explode_range_to_blocks(ranges_df, "first", "stop"), largest_block
    )
    level_blocks = explode_enclosing_blocks(spark.range(1, 40).toDF("level"))
    assert_same_rows(
        range_blocks.join(level_blocks, list(BLOCK_KEY)).select("a", "b", "level"),
        [
            (start, stop, level)
            for start, stop in ranges
            for level in range(start, stop)
        ],
    )


def test_shortlist_limits_join_fan_out_without_changing_recommendations(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(3)
    bookings = [
        (
            i,
            1,
            f"Inn {i % 1500}",
            "Port",
            rng.randrange(1, 8),
            rng.uniform(30, 900),
            1.0,
        )
        for i in range(2500)
    ]
    searches = [
        (request_id, make_timestamp(0), "Port", rng.uniform(20, 950))
        for request_id in range(600)
    ]
    append_parquet_file(tmp_path, "hotels", bookings)
    data_dir = append_parquet_file(tmp_path, "hotel_requests", searches)
    row_counts = {}

    def shortlist_spy(hotel_stats, queries, list_size):
        candidates = shortlist.shortlist(hotel_stats, queries, list_size)
        row_counts["standings"] = hotel_stats.count()
        row_counts["all"] = hotel_stats.join(queries, shortlist.PLACE_BLOCK_KEY).count()
        row_counts["scored"] = candidates.join(
            queries, shortlist.PLACE_BLOCK_KEY
        ).count()
        return candidates

    monkeypatch.setattr(recommender, "shortlist", shortlist_spy)
    result = recommend_hotels(spark, data_dir)
    assert_matches_sql(result, NORMALIZED_RECOMMENDATIONS, data_dir)
    assert (
        row_counts["scored"]
        <= shortlist.MAX_FAN_OUT * row_counts["standings"]
        < row_counts["all"]
    )
    assert "NestedLoop" not in get_executed_plan(result)
