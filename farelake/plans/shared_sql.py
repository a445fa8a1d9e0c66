"""SQL fragments shared by the DuckDB reference queries in the ``*_sql`` modules.

The reference queries define each job's expected output, favoring simplicity over scalability.
Tests compare job results against them; the jobs themselves never run them.
"""


def parse_date_sql(expr: str) -> str:
    """Build SQL that parses an M/D/YYYY string as a date, or yields null if invalid."""
    return f"""
        CASE WHEN regexp_full_match({expr}, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}')
              AND NOT ends_with({expr}, '/0000')
             THEN try_strptime({expr}, '%m/%d/%Y')::DATE END"""


def side(id_column: str) -> str:
    """Build SQL that assigns a row to the train or test split by hashing its ID."""
    return f"""
        CASE WHEN ('0x' || left(md5('42:' || {id_column}), 8))::BIGINT % 100 < 20
             THEN 'test' ELSE 'train' END"""


def parse_double_sql(expr: str) -> str:
    """Build SQL that parses a string as a finite double, or yields null if invalid."""
    return rf"""
        CASE WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
              AND isfinite(try_cast({expr} AS DOUBLE))
             THEN try_cast({expr} AS DOUBLE) END"""


def parse_integer_sql(expr: str, data_type: str) -> str:
    """Build SQL that parses an integer string as ``data_type``, or yields null if invalid."""
    return f"""
        CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *')
             THEN try_cast({expr} AS {data_type}) END"""


DATED_FLIGHTS_CTE = (
    f"dated AS (SELECT *, {parse_date_sql('trip_date')} AS day FROM flights)"
)

CALENDAR_COLUMNS = "month(day)::INT AS month, (isodow(day) - 1)::INT AS dayofweek"

IQR_FENCES_CTE = """
fences AS (
    SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM flights)"""

EXAMPLES_CTES = f"""
{DATED_FLIGHTS_CTE},
price_examples AS (
    SELECT *, {CALENDAR_COLUMNS}, {side("flight_id")} AS side
    FROM dated
    WHERE COLUMNS(* EXCLUDE (user_code)) IS NOT NULL),
gender_examples AS (
    SELECT price_examples.*, gender, age, (gender = 'male')::INT AS gender_enc
    FROM price_examples JOIN users ON user_code = code
    WHERE gender IN ('female', 'male') AND age IS NOT NULL)"""
