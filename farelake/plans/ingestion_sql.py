"""DuckDB reference queries for the ingestion jobs."""

from farelake.plans.shared_sql import (
    CALENDAR_COLUMNS,
    DATED_FLIGHTS_CTE,
    IQR_FENCES_CTE,
    parse_double_sql,
    parse_integer_sql,
    parse_date_sql,
)

INPUT_COUNTS = """
SELECT 'flights' AS table_name, count(*) AS row_count, 10 AS column_count FROM flights
UNION ALL SELECT 'hotels', count(*), 8 FROM hotels
UNION ALL SELECT 'users', count(*), 3 FROM users"""

CLEANED_FLIGHTS = f"""
WITH {DATED_FLIGHTS_CTE}, {IQR_FENCES_CTE}
SELECT dated.* EXCLUDE (trip_date, day), day AS trip_date, {CALENDAR_COLUMNS}
FROM dated JOIN fences ON price BETWEEN lower_fence AND upper_fence
WHERE dated.trip_date IS NULL OR day IS NOT NULL"""

FLIGHTS_WITHIN_FENCES = f"""
WITH {IQR_FENCES_CTE}
SELECT flights.* FROM flights JOIN fences ON price BETWEEN lower_fence AND upper_fence"""

OUTLIER_AUDIT = f"""
WITH {IQR_FENCES_CTE}
SELECT *,
       (SELECT count(*) FROM flights) AS total_rows,
       (SELECT count(*) FROM flights WHERE price IS NULL) AS null_rows,
       (SELECT count(*) FROM flights WHERE price < lower_fence) AS below_rows,
       (SELECT count(*) FROM flights WHERE price > upper_fence) AS above_rows,
       (SELECT count(*) FROM flights WHERE price BETWEEN lower_fence AND upper_fence) AS kept_rows
FROM fences"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_SPLIT_LINES_CTE = f"""
split_lines AS (
    SELECT *, line_no > 1 AND line_text <> '' AS is_data,
           CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN [
               CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(',' || line_text, ',{_CSV_FIELD_PATTERN}', 1)] END AS fields
    FROM csv_lines),
lines AS (
    SELECT line.*, head.fields AS header, [
               if(field IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null', 'None'), NULL, field)
               FOR field IN line.fields] AS texts
    FROM split_lines AS line
    LEFT JOIN split_lines AS head
      ON head.file_id = line.file_id AND head.line_no = 1 AND head.line_text <> '')"""

# Dataset -> (column name, source header name, data type) for each column.
_CSV_SCHEMAS = {
    "flights": (
        ("user_code", "userCode", "BIGINT"),
        ("origin", "from", "TEXT"),
        ("destination", "to", "TEXT"),
        ("flight_type", "flightType", "TEXT"),
        ("price", "price", "DOUBLE"),
        ("duration", "time", "DOUBLE"),
        ("distance", "distance", "DOUBLE"),
        ("agency", "agency", "TEXT"),
        ("trip_date", "date", "DATE"),
    ),
    "hotels": (
        ("user_code", "userCode", "BIGINT"),
        ("hotel_name", "name", "TEXT"),
        ("place", "place", "TEXT"),
        ("stay_days", "days", "INT"),
        ("price", "price", "DOUBLE"),
        ("total", "total", "DOUBLE"),
        ("trip_date", "date", "DATE"),
    ),
    "users": (
        ("code", "code", "BIGINT"),
        ("gender", "gender", "TEXT"),
        ("age", "age", "INT"),
    ),
}


def _cast_sql(expr: str, data_type: str) -> str:
    integer_cast = parse_integer_sql(
        rf"regexp_replace({expr}, '([0-9])\.0( *)$', '\1\2')", data_type
    )
    casts_by_type = {
        "TEXT": expr,
        "DOUBLE": parse_double_sql(expr),
        "DATE": parse_date_sql(expr),
    }
    return casts_by_type.get(data_type, integer_cast)


def _validate_lines_sql(dataset: str) -> str:
    columns = []
    header_checks = []
    cast_failure_checks = []
    for column, header_name, data_type in _CSV_SCHEMAS[dataset]:
        raw_value = f"texts[list_position(header, '{header_name}')]"
        columns.append(f"{_cast_sql(raw_value, data_type)} AS {column}")
        header_checks.append(
            f"len([1 FOR field IN header IF field = '{header_name}']) = 1"
        )
        cast_failure_checks.append(f"({raw_value} IS NOT NULL AND {column} IS NULL)")
    return f"""
    SELECT file_id, line_no, {", ".join(columns)}, dataset, is_data,
           coalesce({" AND ".join(header_checks)}, false) AS header_ok,
           CASE WHEN NOT header_ok THEN 'bad_header'
                WHEN fields IS NULL OR len(fields) > len(header) THEN 'bad_shape'
                WHEN {" OR ".join(cast_failure_checks)} THEN 'bad_value'
                ELSE 'accepted' END AS verdict
    FROM lines WHERE dataset = '{dataset}'"""


def _load_dataset_sql(dataset: str) -> str:
    return f"""
    WITH {_SPLIT_LINES_CTE}
    SELECT * EXCLUDE (dataset, is_data, header_ok, verdict)
    FROM ({_validate_lines_sql(dataset)}) WHERE is_data AND verdict = 'accepted'"""


LOADED_FLIGHTS = _load_dataset_sql("flights")
LOADED_HOTELS = _load_dataset_sql("hotels")
LOADED_USERS = _load_dataset_sql("users")

DELIVERY_AUDIT = f"""
WITH {_SPLIT_LINES_CTE}
SELECT file_id, dataset, header_ok,
       count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (is_data AND verdict = 'bad_header') AS bad_header,
       count(*) FILTER (is_data AND verdict = 'bad_shape') AS bad_shape,
       count(*) FILTER (is_data AND verdict = 'bad_value') AS bad_value,
       count(*) FILTER (is_data AND verdict = 'accepted') AS accepted
FROM ({" UNION ALL BY NAME ".join(map(_validate_lines_sql, _CSV_SCHEMAS))})
GROUP BY ALL"""

FILE_SCHEMAS = f"""
WITH {_SPLIT_LINES_CTE},
cells AS (
    SELECT file_id, is_data, texts, generate_subscripts(header, 1)::INT AS position,
           unnest(header) AS column_name
    FROM lines WHERE (is_data OR line_no = 1) AND len(fields) <= len(header))
SELECT file_id, position, column_name,
       CASE WHEN NOT bool_or(is_data) THEN 'string'
            WHEN bool_and({parse_integer_sql("text", "BIGINT")} IS NOT NULL) FILTER (is_data) THEN 'bigint'
            WHEN count({parse_double_sql("text")}) = count(text) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (is_data) AS records,
       count(*) FILTER (is_data AND text IS NULL) AS missing
FROM (SELECT *, CASE WHEN is_data THEN texts[position] END AS text FROM cells)
GROUP BY file_id, position, column_name"""
