"""Strict parsing of top-level fields from untrusted JSON, using Spark's JSON reader.

``from_json`` ignores trailing text after the first value and does not distinguish ``"3.7"`` from
``3.7``. Two preprocessing steps fix both issues while still parsing only once:

* Every string in the payload is prefixed with a marker, which identifies it as a JSON string.
* The payload is wrapped in an array, followed by an unmarked sentinel that no payload can forge.
  The array has exactly those two elements only if the payload is a single JSON value.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    json_object_keys,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    substr,
    when,
)

from farelake.functions.numbers import finite_or_null, parse_double, parse_integer
from farelake.functions.rows import evaluate_once

_STRING_MARKER = "~"
_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_END_SENTINEL = '{"closing":true}'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def with_json_fields(
    df: DataFrame, json_col: str, key_to_column: Mapping[str, str]
) -> DataFrame:
    """Extract fields from ``json_col``. ``key_to_column`` maps JSON keys to new column names.

    Decode the new columns with ``json_text``, ``json_double`` or ``json_int``. For duplicate keys,
    the last value is used. ``absent_keys`` lists the missing keys in the given order. It contains
    all keys for a top-level array or string, and is null for malformed JSON or any other scalar.
    """
    payload = col(json_col)
    first_char = regexp_extract(payload, r"^[ \t\r\n]*+(.)", 1)
    wrapped = concat(
        when(first_char == "{", '{"objects":[').when(
            first_char.isin("[", '"'), '{"others":['
        ),
        regexp_replace(payload, _STRING, f'"{_STRING_MARKER}$1'),
        lit(f",{_END_SENTINEL}]}}"),
    )
    fields = ", ".join(f"`{_STRING_MARKER}{key}` string" for key in key_to_column)
    schema = f"objects array<struct<{fields}, closing boolean>>, others array<string>, corrupt string"

    objects = col("_json.objects")
    non_objects = col("_json.others")
    is_valid = col("_json.corrupt").isNull()
    is_object = is_valid & (size(objects) == 2) & get(objects, 1)["closing"]
    is_other = (
        is_valid & (size(non_objects) == 2) & (get(non_objects, 1) == _END_SENTINEL)
    )
    values = {
        name: get(objects, 0)[_STRING_MARKER + key]
        for key, name in key_to_column.items()
    }
    expected_keys = lit(list(key_to_column))
    # A null means either a missing key or a JSON null. List the keys only when that is ambiguous.
    all_non_null = reduce(and_, map(isnotnull, values))
    present_keys = when(all_non_null, expected_keys).otherwise(
        json_object_keys(payload)
    )
    absent_keys = when(
        col("_is_object"), array_except(expected_keys, present_keys)
    ).when(col("_is_other"), expected_keys)
    return (
        df.select(
            "*", evaluate_once(_json=from_json(wrapped, schema, _STRICT_JSON_OPTIONS))
        )
        .select(
            *df.columns,
            evaluate_once(_is_object=is_object, _is_other=is_other, **values),
        )
        .select(*df.columns, *values, evaluate_once(absent_keys=absent_keys))
    )


def json_text(value: Column) -> Column:
    """Return the value of a JSON string; null for any other JSON type."""
    return when(value.startswith(_STRING_MARKER), _strip_marker(value))


def json_double(value: Column) -> Column:
    """Convert a JSON number, boolean or numeric string to a finite double; otherwise null."""
    from_text = parse_double(_strip_marker(value))
    return when(value.startswith(_STRING_MARKER), from_text).otherwise(
        finite_or_null(_number_or_boolean(value))
    )


def json_int(value: Column) -> Column:
    """Convert a JSON number, boolean or integer string to an int; otherwise null.

    Numbers are truncated toward zero.
    """
    from_text = parse_integer(_strip_marker(value), "int")
    from_number = _number_or_boolean(value).try_cast("int")
    return when(value.startswith(_STRING_MARKER), from_text).otherwise(from_number)


def _strip_marker(value: Column) -> Column:
    return substr(value, lit(len(_STRING_MARKER) + 1))


def _number_or_boolean(value: Column) -> Column:
    from_boolean = when(value == "true", 1.0).when(value == "false", 0.0)
    return from_boolean.otherwise(value.try_cast("double"))
