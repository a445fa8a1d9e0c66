"""DuckDB reference queries for the exploration jobs."""

from farelake.plans.shared_sql import CALENDAR_COLUMNS, DATED_FLIGHTS_CTE
from farelake.sources.schemas import INPUT_TABLES, TABLE_SCHEMAS

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS position,
           '{data_type}' AS data_type, count(*) AS row_count,
           count(*) FILTER ({column} IS NULL) AS null_count
    FROM {table}"""
    for table in INPUT_TABLES
    for position, (column, data_type) in enumerate(
        TABLE_SCHEMAS[table].items(), start=1
    )
)

PRICE_AND_AGE_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
           min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM (SELECT {column}::DOUBLE AS x FROM {table})"""
    for table, column in (("flights", "price"), ("users", "age"))
)

EXPLORATION_REPORT = f"""
WITH profile AS ({COLUMN_PROFILE})
SELECT column_name AS section,
       unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']) AS item,
       unnest([n, mean, std, min_value, q1, median, q3, max_value]) AS value
FROM ({PRICE_AND_AGE_SUMMARY})
UNION ALL SELECT 'rows', table_name, max(row_count) FROM profile GROUP BY table_name
UNION ALL SELECT 'columns', table_name, count(*) FROM profile GROUP BY table_name
UNION ALL SELECT 'flight_nulls', column_name, null_count FROM profile WHERE table_name = 'flights'
UNION ALL SELECT 'gender', gender, count(*) FROM users WHERE gender IS NOT NULL GROUP BY gender
UNION ALL SELECT 'agency_price', agency, avg(price) FROM flights WHERE agency IS NOT NULL GROUP BY 2
UNION ALL (
    SELECT 'top_places', place, count(*) FROM hotels WHERE place IS NOT NULL
    GROUP BY place ORDER BY count(*) DESC, place LIMIT 10)"""

DISTINCT_CHOICES = """
SELECT *, row_number() OVER (PARTITION BY field ORDER BY label)::INT AS position
FROM (SELECT 'flight_type' AS field, flight_type AS label FROM flights
      UNION SELECT 'agency', agency FROM flights
      UNION SELECT 'place', place FROM hotels)
WHERE label IS NOT NULL"""


def _preview_sql(table: str) -> str:
    return f"""
SELECT row_number() OVER (
           ORDER BY {", ".join(f"{column} NULLS FIRST" for column in TABLE_SCHEMAS[table])}
       )::INT AS position, *
FROM {table} QUALIFY position <= 5"""


FLIGHT_PREVIEW = _preview_sql("flights")
HOTEL_PREVIEW = _preview_sql("hotels")
USER_PREVIEW = _preview_sql("users")

FLIGHT_CALENDAR = f"""
WITH {DATED_FLIGHTS_CTE}
SELECT flight_id, trip_date AS date_text,
       CASE WHEN date_text IS NULL THEN 'missing' WHEN day IS NULL THEN 'invalid'
            ELSE 'valid' END AS date_state,
       day AS trip_date, year(day)::INT AS year, {CALENDAR_COLUMNS},
       strftime(day, '%b') AS month_label, dayname(day) AS weekday_label
FROM dated"""

FLIGHTS_WITH_USERS = """
SELECT * FROM flights JOIN users ON user_code = code WHERE gender IS DISTINCT FROM 'none'"""

BOOKINGS_WITH_USERS = "SELECT * FROM hotels JOIN users ON user_code = code"

USER_JOIN_AUDIT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS input_rows,
           count(*) FILTER (user_code IS NULL) AS null_code_rows,
           count(*) FILTER (user_code IS NOT NULL AND matches = 0) AS unknown_rows,
           count(*) FILTER (matches = 1) AS single_rows,
           count(*) FILTER (matches > 1) AS multiplied_rows,
           (SELECT count(*) FROM {table} JOIN users ON user_code = code) AS joined_rows
    FROM (SELECT user_code, (SELECT count(*) FROM users WHERE code = user_code) AS matches
          FROM {table})""" for table in ("flights", "hotels"))
