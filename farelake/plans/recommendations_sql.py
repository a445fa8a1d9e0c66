"""DuckDB reference queries for the recommendation jobs, evaluating each search independently."""

from farelake.plans.shared_sql import side

_HOTEL_AGGREGATES = """
    avg(hotels.price) AS avg_price, count(user_code) AS bookings,
    avg(hotels.stay_days) AS avg_stay, coalesce(sum(total), 0) AS total_revenue"""


def _stats_within_budget_sql(searches: str, group_key: str) -> str:
    return f"""
    SELECT {group_key}, hotel_name, {_HOTEL_AGGREGATES}
    FROM {searches} AS search JOIN hotels USING (place)
    WHERE price <= budget AND hotel_name IS NOT NULL GROUP BY ALL"""


def _stats_per_place_sql(condition: str) -> str:
    return f"""
    SELECT place, hotel_name, {_HOTEL_AGGREGATES}
    FROM hotels WHERE place IS NOT NULL AND hotel_name IS NOT NULL AND {condition} GROUP BY ALL"""


def _normalized_score_sql(stats_query: str, partition_key: str) -> str:
    return f"""
    SELECT *,
           round_even((booking_score * 0.5 + price_score * 0.3 + stay_score * 0.2) * 1e4, 0) / 1e4
           AS score
    FROM (SELECT *, 1 - avg_price / nullif(max(avg_price) OVER peers, 0) AS price_score,
                 bookings / nullif(max(bookings) OVER peers, 0) AS booking_score,
                 avg_stay / nullif(max(avg_stay) OVER peers, 0) AS stay_score
          FROM ({stats_query}) WINDOW peers AS (PARTITION BY {partition_key}))"""


def _raw_score_sql(stats_query: str) -> str:
    return f"""
    SELECT * EXCLUDE (total_revenue),
           bookings * 0.5e0 + (1 / nullif(avg_price + 1, 0)) * 0.3 + avg_stay * 0.2 AS score
    FROM ({stats_query})"""


def _top_five_sql(scored_query: str, partition_key: str) -> str:
    return f"""
    SELECT {partition_key},
           row_number() OVER (PARTITION BY {partition_key} ORDER BY score DESC NULLS LAST, hotel_name)::INT
           AS rank, * EXCLUDE ({partition_key})
    FROM ({scored_query}) QUALIFY rank <= 5"""


_SEARCH_STATS = _stats_within_budget_sql("hotel_requests", "request_id")
_BUDGET_GRID = """(
    SELECT place, unnest(range(50, 1001, 25))::INT AS budget
    FROM (SELECT DISTINCT place FROM hotels))"""

NORMALIZED_RECOMMENDATIONS = _top_five_sql(
    _normalized_score_sql(_SEARCH_STATS, "request_id"), "request_id"
)

RAW_RECOMMENDATIONS = f"""
SELECT listed.*, avg_price * stay_days AS trip_cost
FROM ({_top_five_sql(_raw_score_sql(_SEARCH_STATS), "request_id")}) AS listed
JOIN hotel_requests USING (request_id)"""

RECOMMENDATION_GRID = _top_five_sql(
    _raw_score_sql(_stats_within_budget_sql(_BUDGET_GRID, "place, budget")),
    "place, budget",
)

RECOMMENDER_AGREEMENT = f"""
WITH normalized AS ({NORMALIZED_RECOMMENDATIONS}), raw AS ({RAW_RECOMMENDATIONS})
SELECT request_id,
       max(normalized.hotel_name) FILTER (normalized.rank = 1) AS normalized_winner,
       max(raw.hotel_name) FILTER (raw.rank = 1) AS raw_winner,
       normalized_winner = raw_winner AS same_winner,
       max(raw.rank) AS list_size,
       count(*) FILTER (normalized.hotel_name = raw.hotel_name)::INT AS shared_hotels,
       count(*) FILTER (normalized.hotel_name = raw.hotel_name AND normalized.rank = raw.rank)::INT
       AS same_rank
FROM normalized JOIN raw USING (request_id)
GROUP BY request_id"""

HOTEL_STATS = f"SELECT * EXCLUDE (score) FROM ({_normalized_score_sql(_stats_per_place_sql('true'), 'place')})"

BUDGET_MATCHES = """
SELECT request_id, count(booking_id) AS matching_rows, count(DISTINCT hotel_name) AS matching_hotels
FROM hotel_requests AS search LEFT JOIN hotels ON hotels.place = search.place AND price <= budget
GROUP BY request_id"""

_TRAIN_STATS = _stats_per_place_sql(
    f"price IS NOT NULL AND {side('booking_id')} = 'train'"
)

PRECISION_AT_FIVE = f"""
WITH lists AS ({_top_five_sql(_normalized_score_sql(_TRAIN_STATS, "place"), "place")}),
stays AS (
    SELECT DISTINCT place, user_code, hotel_name FROM hotels
    WHERE COLUMNS(['place', 'hotel_name', 'price', 'user_code']) IS NOT NULL
      AND {side("booking_id")} = 'test')
SELECT place, (SELECT count(*) FROM lists WHERE lists.place = stays.place)::INT AS listed,
       count(DISTINCT user_code) AS cases, count(rank) AS hits, hits / (5 * cases) AS precision_at_5
FROM stays LEFT JOIN lists USING (place, hotel_name) GROUP BY stays.place"""
