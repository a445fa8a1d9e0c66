"""DuckDB reference queries for the request validation and feature encoding jobs."""

from farelake.plans.features_sql import GENDER_TRAIN_CTE, LABEL_CODES, Z_SCORES
from farelake.plans.shared_sql import parse_double_sql, parse_integer_sql

_REQUIRED_KEYS = {
    "price": [
        "from",
        "to",
        "flightType",
        "time",
        "distance",
        "agency",
        "month",
        "dayofweek",
    ],
    "gender": [
        "age",
        "from",
        "to",
        "flightType",
        "price",
        "time",
        "distance",
        "agency",
        "month",
    ],
}
_KEY_TO_COLUMN = {
    "from": "origin",
    "to": "destination",
    "flightType": "flight_type",
    "time": "duration",
}
_TEXT_KEYS = ("from", "to", "flightType", "agency")
_INTEGER_KEYS = ("month", "dayofweek")

# DuckDB accepts NaN, Infinity and trailing commas, so check for them outside string literals.
_JSON_KIND = r"""
    CASE WHEN json_valid(body) AND NOT regexp_matches(
                  regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
         THEN json_type(body) END"""


def _validate_requests_sql(endpoint: str) -> str:
    fields = {}
    for key in _REQUIRED_KEYS[endpoint]:
        value_type = (
            "text"
            if key in _TEXT_KEYS
            else "whole" if key in _INTEGER_KEYS else "number"
        )
        fields[_KEY_TO_COLUMN.get(key, key)] = (
            value_type,
            f"max({value_type}) FILTER (key = '{key}')",
        )
    numeric_exprs = [
        expr for value_type, expr in fields.values() if value_type != "text"
    ]
    has_invalid_number = " OR ".join(f"{expr} IS NULL" for expr in numeric_exprs)
    columns = (
        f"if(status = 200, {expr}, NULL) AS {name}"
        for name, (_, expr) in fields.items()
    )
    return f"""
    WITH bodies AS (SELECT request_id, body, {_JSON_KIND} AS kind FROM {endpoint}_requests),
    entries AS (
        SELECT request_id, key,
               CASE WHEN type = 'VARCHAR' THEN value ->> '$' END AS text,
               CASE type WHEN 'BOOLEAN' THEN (value::TEXT = 'true')::DOUBLE
                         ELSE {parse_double_sql("(value ->> '$')")} END AS number,
               CASE type WHEN 'VARCHAR' THEN {parse_integer_sql("text", "INT")}
                         ELSE try_cast(trunc(number) AS INT) END AS whole
        FROM bodies, json_each(CASE WHEN kind = 'OBJECT' THEN body END)
        QUALIFY id = max(id) OVER (PARTITION BY request_id, key)),
    gaps AS (
        SELECT request_id, kind,
               [name FOR name IN {_REQUIRED_KEYS[endpoint]} IF NOT list_contains(keys, name)] AS absent
        FROM (SELECT request_id, kind, list(key) AS keys
              FROM bodies LEFT JOIN entries USING (request_id) GROUP BY ALL))
    SELECT request_id,
           CASE WHEN kind IS NULL OR kind NOT IN ('OBJECT', 'ARRAY', 'VARCHAR') THEN 500
                WHEN len(absent) > 0 THEN 400 WHEN {has_invalid_number} THEN 500 ELSE 200 END AS status,
           CASE WHEN status = 400 THEN array_to_string(absent, ',') END AS missing_fields,
           {", ".join(columns)}
    FROM gaps LEFT JOIN entries USING (request_id) GROUP BY request_id, kind, absent"""


def _encode_requests_sql(endpoint: str) -> str:
    code_columns = {
        "origin": "from_enc",
        "destination": "to_enc",
        "flight_type": "flight_type_enc",
        "agency": "agency_enc",
    }
    lookups = (
        f"(SELECT code FROM codes WHERE field = '{field}' AND label = {field}) AS {field}_code"
        for field in code_columns
    )
    return f"""
    WITH codes AS (SELECT * FROM ({LABEL_CODES}) WHERE task = '{endpoint}')
    SELECT *,
           {", ".join(f"ifnull({field}_code, 0) {name}" for field, name in code_columns.items())},
           {" + ".join(f"({field}_code IS NULL)::INT" for field in code_columns)} AS unseen
    FROM (SELECT *, {", ".join(lookups)} FROM ({_validate_requests_sql(endpoint)}) WHERE status = 200)"""


VALIDATED_PRICE_REQUESTS = _validate_requests_sql("price")
VALIDATED_GENDER_REQUESTS = _validate_requests_sql("gender")

ENCODED_PRICE_REQUESTS = f"""
SELECT request_id, from_enc, to_enc, flight_type_enc, duration, distance, agency_enc, month,
       dayofweek, unseen
FROM ({_encode_requests_sql("price")})"""

ENCODED_GENDER_REQUESTS = f"""
WITH {GENDER_TRAIN_CTE}
SELECT request_id, {Z_SCORES} FROM ({_encode_requests_sql("gender")})"""

UNSEEN_CATEGORIES = f"""
WITH valid AS (
    SELECT *, count(*) OVER (PARTITION BY endpoint) AS valid_requests
    FROM (SELECT 'price' AS endpoint, * FROM ({VALIDATED_PRICE_REQUESTS})
          UNION ALL BY NAME SELECT 'gender' AS endpoint, * FROM ({VALIDATED_GENDER_REQUESTS}))
    WHERE status = 200)
SELECT endpoint, field, label, count(*) AS requests, requests / max(valid_requests) AS share
FROM (FROM valid UNPIVOT (label FOR field IN (origin, destination, flight_type, agency)))
ANTI JOIN (SELECT task AS endpoint, * FROM ({LABEL_CODES})) USING (endpoint, field, label)
GROUP BY endpoint, field, label"""
