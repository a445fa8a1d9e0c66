"""DuckDB SQL reference queries for the dashboard jobs."""

from farelake.plans.shared_sql import DATED_FLIGHTS_CTE


def _top_ten_sql(table: str, column: str, count_alias: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, {column})::INT AS position, {column},
           count(*) AS {count_alias}
    FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} QUALIFY position <= 10"""


TOP_FLIGHT_DESTINATIONS = _top_ten_sql("flights", "destination", "flights")
TOP_HOTEL_PLACES = _top_ten_sql("hotels", "place", "bookings")

OVERVIEW_KPIS = """
SELECT count(*) AS flights, (SELECT count(*) FROM hotels) AS bookings,
       (SELECT count(*) FROM users) AS users, count(DISTINCT destination) AS destinations
FROM flights"""

GENDER_AND_AGENCY_COUNTS = """
SELECT field, row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, label)::INT AS position,
       label, count(*) AS n
FROM (SELECT 'gender' AS field, gender AS label FROM users
      UNION ALL SELECT 'agency', agency FROM flights)
WHERE label IS NOT NULL GROUP BY field, label"""

FLIGHT_TYPE_SHARE = """
SELECT flight_type, count(*) AS n, round_even(1000 * n / sum(n) OVER (), 0) / 10 AS percent
FROM flights WHERE flight_type IS NOT NULL GROUP BY flight_type"""

MONTHLY_VOLUME = f"""
WITH {DATED_FLIGHTS_CTE}
SELECT month(day)::INT AS month, strftime(day, '%b') AS month_label, count(*) AS flights
FROM dated WHERE day IS NOT NULL GROUP BY ALL"""

PRICE_HISTOGRAM = """
WITH span AS (
    SELECT CASE WHEN min(price) = max(price) THEN 0.5 ELSE 0 END AS pad,
           min(price) - pad AS lo, max(price) + pad AS hi
    FROM flights HAVING count(price) > 0),
bins AS (
    SELECT bin, lo + (bin - 1) * ((hi - lo) / 50) AS lower_edge,
           CASE WHEN bin = 50 THEN hi ELSE lo + bin * ((hi - lo) / 50) END AS upper_edge
    FROM (SELECT *, unnest(range(1, 51))::INT AS bin FROM span))
SELECT bins.*, count(price) AS flights
FROM bins LEFT JOIN flights ON price >= lower_edge AND (price < upper_edge OR bin = 50)
GROUP BY ALL"""

MEAN_PRICES = """
SELECT dimension, label, count(*) AS flights, avg(price) AS avg_price
FROM flights UNPIVOT (label FOR dimension IN (agency, flight_type)) GROUP BY ALL"""

PRICE_HEATMAP = """
WITH sold AS (SELECT * FROM flights WHERE flight_type IS NOT NULL AND agency IS NOT NULL),
cells AS (
    SELECT flight_type, unnest((SELECT list(DISTINCT agency) FROM sold)) AS agency
    FROM (SELECT DISTINCT flight_type FROM sold))
SELECT row_number() OVER (ORDER BY flight_type, agency)::INT AS position, flight_type, agency,
       avg(price) AS avg_price
FROM cells LEFT JOIN sold USING (flight_type, agency) GROUP BY flight_type, agency"""

STAY_DISTRIBUTION = """
SELECT row_number() OVER (ORDER BY stay_days)::INT AS position, stay_days, count(*) AS bookings
FROM hotels WHERE stay_days IS NOT NULL GROUP BY stay_days"""

OVERVIEW_PAGE = f"""
SELECT 'flight_type' AS panel, flight_type AS label, n, percent FROM ({FLIGHT_TYPE_SHARE})
UNION ALL SELECT 'kpi', unnest(['flights', 'hotels', 'users', 'destinations']),
                 unnest([flights, bookings, users, destinations]), NULL
          FROM ({OVERVIEW_KPIS})
UNION ALL SELECT field, label, n, NULL FROM ({GENDER_AND_AGENCY_COUNTS})
UNION ALL SELECT 'month', month_label, flights, NULL FROM ({MONTHLY_VOLUME})
UNION ALL SELECT 'price_bin', bin::TEXT, flights, NULL FROM ({PRICE_HISTOGRAM})"""

INSIGHTS_PAGE = f"""
SELECT 'heatmap' AS panel, position, flight_type AS label, agency, avg_price AS value
FROM ({PRICE_HEATMAP})
UNION ALL SELECT 'type_price',
                 row_number() OVER (ORDER BY avg(price) DESC NULLS LAST, flight_type)::INT,
                 flight_type, NULL, avg(price)
          FROM flights WHERE flight_type IS NOT NULL GROUP BY flight_type
UNION ALL SELECT 'stay_days', position, stay_days::TEXT, NULL, bookings FROM ({STAY_DISTRIBUTION})
UNION ALL SELECT 'top_destination', position, destination, NULL, flights
          FROM ({TOP_FLIGHT_DESTINATIONS})"""
