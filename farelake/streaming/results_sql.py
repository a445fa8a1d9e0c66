"""DuckDB reference queries for the streaming output tables after all input is processed."""

from farelake.plans.recommendations_sql import HOTEL_STATS, RAW_RECOMMENDATIONS
from farelake.plans.serving_sql import (
    VALIDATED_GENDER_REQUESTS,
    VALIDATED_PRICE_REQUESTS,
)
from farelake.plans.shared_sql import (
    CALENDAR_COLUMNS,
    DATED_FLIGHTS_CTE,
    IQR_FENCES_CTE,
)

STREAMED_RECOMMENDATIONS = (
    f"SELECT * EXCLUDE (bookings, avg_stay) FROM ({RAW_RECOMMENDATIONS})"
)

CURRENT_HOTEL_STATS = f"""
SELECT * EXCLUDE (price_score, booking_score, stay_score) FROM ({HOTEL_STATS})"""

FLIGHT_VERDICTS = f"""
WITH {DATED_FLIGHTS_CTE}, {IQR_FENCES_CTE}
SELECT flight_id, price,
       CASE WHEN dated.trip_date IS NOT NULL AND day IS NULL THEN 'bad_date'
            WHEN price IS NULL THEN 'no_price'
            WHEN q1 IS NULL THEN 'outlier'
            ELSE 'kept' END AS verdict,
       day AS trip_date, {CALENDAR_COLUMNS}
FROM dated LEFT JOIN fences ON price BETWEEN lower_fence AND upper_fence"""

FLIGHT_TOTALS = f"""
WITH {DATED_FLIGHTS_CTE}
SELECT dimension, label, count(*) AS flights, avg(price) AS avg_price
FROM (SELECT *, strftime(day, '%b') AS month, 'all' AS "all" FROM dated)
     UNPIVOT (label FOR dimension IN (flight_type, agency, destination, month, "all"))
GROUP BY dimension, label"""

REQUEST_HEALTH = " UNION ALL ".join(
    f"""
    SELECT '{endpoint}' AS endpoint,
           to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
           count(*) AS requests, count(*) FILTER (status = 200) AS ok,
           count(*) FILTER (status = 400) AS incomplete, count(*) FILTER (status = 500) AS failed
    FROM {endpoint}_requests JOIN ({validation_sql}) USING (request_id) GROUP BY hour_start"""
    for endpoint, validation_sql in (
        ("price", VALIDATED_PRICE_REQUESTS),
        ("gender", VALIDATED_GENDER_REQUESTS),
    )
)
