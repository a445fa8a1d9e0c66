"""Test request validation against a reference implementation using Python's json module."""

import json
import math
import random
import re

import pytest

from farelake.operators.requests import (
    REQUIRED_FIELDS,
    get_valid_requests,
    validate_requests,
)
from tests.awkward_data import GENDER_BODY, PRICE_BODY, request_bodies
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_timestamp,
    get_executed_plan,
)

VALID_BODIES = {"price": PRICE_BODY, "gender": GENDER_BODY}
NUMERIC_PATTERNS = {
    "int": r" *[+-]?[0-9]+ *",
    "double": r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *",
}


def convert(value, data_type):
    if data_type == "string":
        return value if isinstance(value, str) else None
    if isinstance(value, str) and not re.fullmatch(NUMERIC_PATTERNS[data_type], value):
        raise ValueError(value)
    number = int(value) if data_type == "int" else float(value)
    if not math.isfinite(number) or (
        data_type == "int" and not -(2**31) <= number < 2**31
    ):
        raise ValueError(value)
    return number


def expected_row(body, fields):
    null_values = [None] * len(fields)
    try:
        payload = json.loads(body, parse_constant=int)
        if isinstance(payload, (list, str)):
            payload = {}
        if missing_keys := [field.key for field in fields if field.key not in payload]:
            return (400, ",".join(missing_keys), *null_values)
        return (
            200,
            None,
            *(convert(payload[field.key], field.data_type) for field in fields),
        )
    except (TypeError, ValueError, OverflowError):
        return (500, None, *null_values)


def make_corrupted_bodies(valid_body, count):
    """Yield randomly mutated JSON strings of a valid request body for fuzz testing."""
    rng = random.Random(1)
    for _ in range(count):
        text = json.dumps(valid_body, ensure_ascii=False)
        for _ in range(rng.randrange(1, 4)):
            position = rng.randrange(len(text) + 1)
            inserted_char = rng.choice(["", *'"\\,:{}[] \n0.e-~'])
            delete_count = rng.randrange(3)
            text = text[:position] + inserted_char + text[position + delete_count :]
        yield text


def make_requests_df(spark, bodies):
    return make_dataframe(
        spark,
        "price_requests",
        [(i, make_timestamp(0), body) for i, body in enumerate(bodies)],
    )


@pytest.mark.parametrize("endpoint", VALID_BODIES)
def test_statuses_and_values_match_python_reference(spark, endpoint):
    valid_body = VALID_BODIES[endpoint]
    bodies = [*request_bodies(valid_body), *make_corrupted_bodies(valid_body, 3000)]
    fields = REQUIRED_FIELDS[endpoint]
    expected = [(i, *expected_row(body, fields)) for i, body in enumerate(bodies)]
    assert {row[1] for row in expected} == {200, 400, 500}
    validated = validate_requests(make_requests_df(spark, bodies), endpoint)
    assert_same_rows(validated.drop("received_at", "body", "error"), expected)


def test_error_messages_describe_validation_failures(spark):
    incomplete_body = {
        key: value for key, value in PRICE_BODY.items() if key not in ("month", "to")
    }
    bodies = [
        *map(json.dumps, (PRICE_BODY, incomplete_body, {**PRICE_BODY, "time": None})),
        "{",
    ]
    validated = validate_requests(make_requests_df(spark, bodies), "price").orderBy(
        "request_id"
    )
    assert [row.error for row in validated.collect()] == [
        None,
        "Missing fields: ['to', 'month']",
        "Field 'time' is not a usable number",
        "The body is not a JSON object",
    ]


def test_body_is_parsed_once_when_filtering_valid_requests(spark):
    plan = get_executed_plan(
        get_valid_requests(make_requests_df(spark, ["{}"]), "price")
    )
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan and "Python" not in plan
