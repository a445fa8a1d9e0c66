"""DuckDB reference queries for the training data jobs."""

from farelake.plans.shared_sql import EXAMPLES_CTES

# Standardized column -> source feature of the gender model.
_STANDARDIZED_FEATURES = {
    "age_z": "age",
    "from_z": "from_enc",
    "to_z": "to_enc",
    "flight_type_z": "flight_type_enc",
    "price_z": "price",
    "duration_z": "duration",
    "distance_z": "distance",
    "agency_z": "agency_enc",
    "month_z": "month",
}


def _label_encode_sql(table: str) -> str:
    return f"""(
    SELECT *, (dense_rank() OVER (ORDER BY origin) - 1)::INT AS from_enc,
           (dense_rank() OVER (ORDER BY destination) - 1)::INT AS to_enc,
           (dense_rank() OVER (ORDER BY flight_type) - 1)::INT AS flight_type_enc,
           (dense_rank() OVER (ORDER BY agency) - 1)::INT AS agency_enc
    FROM {table})"""


LABEL_CODES = f"""
WITH {EXAMPLES_CTES}
SELECT task, field, label,
       (row_number() OVER (PARTITION BY task, field ORDER BY label) - 1)::INT AS code, count(*) AS n
FROM (SELECT 'price' AS task, field, label
      FROM price_examples UNPIVOT (label FOR field IN (origin, destination, flight_type, agency))
      UNION ALL
      SELECT 'gender', field, label
      FROM gender_examples
           UNPIVOT (label FOR field IN (origin, destination, flight_type, agency, gender)))
GROUP BY task, field, label"""

PRICE_TRAINING_SET = f"""
WITH {EXAMPLES_CTES}
SELECT flight_id, side, from_enc, to_enc, flight_type_enc, duration, distance, agency_enc, month,
       dayofweek, price
FROM {_label_encode_sql("price_examples")}"""

GENDER_TRAINING_SET = f"""
WITH {EXAMPLES_CTES}
SELECT flight_id, side, age, from_enc, to_enc, flight_type_enc, price, duration, distance,
       agency_enc, month, gender_enc
FROM {_label_encode_sql("gender_examples")}"""

GENDER_TRAIN_CTE = (
    f"train AS (SELECT * FROM ({GENDER_TRAINING_SET}) WHERE side = 'train')"
)

Z_SCORES = ", ".join(
    f"""
    ({feature} - (SELECT avg({feature}) FROM train))
    / (SELECT coalesce(nullif(stddev_pop({feature}), 0), 1) FROM train) AS {column}"""
    for column, feature in _STANDARDIZED_FEATURES.items()
)

SCALED_GENDER_FEATURES = f"""
WITH {GENDER_TRAIN_CTE}
SELECT flight_id, side, {Z_SCORES}, gender_enc FROM ({GENDER_TRAINING_SET})"""

CLASS_BALANCE = f"""
WITH {EXAMPLES_CTES},
cells(side, gender, gender_enc) AS (
    VALUES ('train', 'female', 0), ('train', 'male', 1), ('test', 'female', 0), ('test', 'male', 1))
SELECT *, examples / nullif(sum(examples) OVER (PARTITION BY side), 0) AS share
FROM (SELECT cells.*, count(flight_id) AS examples
      FROM cells LEFT JOIN gender_examples USING (side, gender) GROUP BY ALL)"""
