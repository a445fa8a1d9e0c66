"""Validation of the JSON request bodies sent to the two prediction services.

An invalid body never fails a job. It is assigned the HTTP status code the service would return.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    inline,
    isnull,
    lit,
    size,
    struct,
    when,
    window,
)

from farelake.functions.json_fields import (
    json_double,
    json_int,
    json_text,
    with_json_fields,
)
from farelake.functions.rows import evaluate_once

OK, INCOMPLETE, FAILED = 200, 400, 500


class Field(NamedTuple):
    """A required JSON key with its target column and data type."""

    key: str
    column: str
    data_type: str


# Required fields per endpoint, in the order in which missing keys are reported.
REQUIRED_FIELDS = {
    "price": (
        Field("from", "origin", "string"),
        Field("to", "destination", "string"),
        Field("flightType", "flight_type", "string"),
        Field("time", "duration", "double"),
        Field("distance", "distance", "double"),
        Field("agency", "agency", "string"),
        Field("month", "month", "int"),
        Field("dayofweek", "dayofweek", "int"),
    ),
    "gender": (
        Field("age", "age", "double"),
        Field("from", "origin", "string"),
        Field("to", "destination", "string"),
        Field("flightType", "flight_type", "string"),
        Field("price", "price", "double"),
        Field("time", "duration", "double"),
        Field("distance", "distance", "double"),
        Field("agency", "agency", "string"),
        Field("month", "month", "int"),
    ),
}

_CONVERTERS = {"string": json_text, "double": json_double, "int": json_int}


def validate_requests(requests: DataFrame, endpoint: str) -> DataFrame:
    """Parse ``body`` and add ``status``, ``missing_fields``, ``error`` and the typed fields.

    The status is ``FAILED`` if the body isn't a JSON object, else ``INCOMPLETE`` if keys are
    missing, else ``FAILED`` if a numeric field can't be parsed, else ``OK``. A non-string
    categorical value becomes null and is not an error. The typed fields are null unless the status
    is ``OK``. Supports both batch and streaming DataFrames.
    """
    fields = REQUIRED_FIELDS[endpoint]
    typed_cols = {
        name: _CONVERTERS[data_type](col(name)) for _, name, data_type in fields
    }
    numeric_fields = [field for field in fields if field.data_type != "string"]
    missing_keys = col("absent_keys")
    status = col("status")
    invalid_key = coalesce(*(when(isnull(f.column), f.key) for f in numeric_fields))
    missing_message = format_string(
        "Missing fields: ['%s']", array_join(missing_keys, "', '")
    )
    invalid_message = format_string("Field '%s' is not a usable number", invalid_key)
    validation_result = (
        when(
            missing_keys.isNull(),
            _status_struct(FAILED, "The body is not a JSON object"),
        )
        .when(size(missing_keys) > 0, _status_struct(INCOMPLETE, missing_message))
        .when(invalid_key.isNotNull(), _status_struct(FAILED, invalid_message))
        .otherwise(_status_struct(OK, None))
    )
    return (
        with_json_fields(
            requests, "body", {field.key: field.column for field in fields}
        )
        .select(*requests.columns, missing_keys, evaluate_once(**typed_cols))
        .select("*", inline(array(validation_result)))
        .select(
            *requests.columns,
            status,
            when(status == INCOMPLETE, array_join(missing_keys, ",")).alias(
                "missing_fields"
            ),
            "error",
            *(if_ok(col(name)).alias(name) for name in typed_cols),
        )
    )


def get_valid_requests(requests: DataFrame, endpoint: str) -> DataFrame:
    """Return the requests that pass validation, with their typed fields."""
    return validate_requests(requests, endpoint).filter(col("status") == OK)


def if_ok(value: Column) -> Column:
    """Return ``value`` if the request's status is ``OK``, otherwise null."""
    return when(col("status") == OK, value)


def aggregate_hourly_health(validated_requests: DataFrame) -> DataFrame:
    """Count requests per ``endpoint`` and UTC hour of ``received_at``, in total and by status."""
    statuses = {"ok": OK, "incomplete": INCOMPLETE, "failed": FAILED}
    return (
        validated_requests.groupBy("endpoint", window("received_at", "1 hour"))
        .agg(
            count("*").alias("requests"),
            *(
                count_if(col("status") == code).alias(name)
                for name, code in statuses.items()
            ),
        )
        .select(
            "endpoint", col("window.start").alias("hour_start"), "requests", *statuses
        )
    )


def _status_struct(status: int, error: Column | str | None) -> Column:
    return struct(lit(status).alias("status"), lit(error).cast("string").alias("error"))
