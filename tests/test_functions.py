"""Test column expressions against hand-computed values and Python reference implementations."""

import csv
import hashlib
import itertools
from datetime import date
from functools import partial

import numpy as np
from pyspark.sql.functions import col, lit

from farelake.functions import display
from farelake.functions.csv_fields import split_fields
from farelake.functions.dates import calendar_parts, parse_trip_date
from farelake.functions.hashing import holdout_side, row_hash
from farelake.functions.numbers import (
    parse_double,
    parse_integer,
    parse_whole_number,
    round_half_even,
)
from farelake.operators.frames import create_small_dataframe


def assert_maps(spark, data_type, expression, expected: dict):
    df = create_small_dataframe(
        spark, [(value,) for value in expected], f"x {data_type}"
    )
    assert dict(df.select("x", expression(col("x"))).collect()) == expected


def test_trip_date_parsing_is_strict(spark):
    valid = {
        "9/5/2019": date(2019, 9, 5),
        "09/05/2019": date(2019, 9, 5),
        "2/29/2020": date(2020, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        "1/1/0001": date(1, 1, 1),
    }
    invalid = [
        *(
            "2/29/2100",
            "0/5/2019",
            "9/5/19",
            "9/5/0000",
            "9/5/02019",
            "009/5/2019",
            "2019-09-05",
        ),
        *(" 9/5/2019", "9/5/2019\n", "9/5/2019 00:00", "", None),
    ]
    assert_maps(spark, "string", parse_trip_date, {**valid, **dict.fromkeys(invalid)})


def test_dayofweek_is_zero_based_from_monday(spark):
    days = {date(2019, 9, 30): 0, date(2019, 9, 26): 3, date(2020, 9, 6): 6}
    assert_maps(spark, "date", lambda day: calendar_parts(day)["dayofweek"], days)


def test_double_parsing(spark):
    valid = {"1": 1.0, " -.5 ": -0.5, "+5.": 5.0, "1E3": 1000.0, "1e-999": 0.0}
    invalid = [
        "",
        ".",
        "1e",
        "1e999",
        "NaN",
        "inf",
        "1d",
        "0x1p3",
        "1\n",
        "\t1",
        "1 1",
        "١",
    ]
    assert_maps(spark, "string", parse_double, {**valid, **dict.fromkeys(invalid)})


def test_integer_parsing(spark):
    shared = {
        " +007 ": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "3.": None,
        "3.00": None,
    }
    for parse, parser_cases in (
        (parse_integer, {"3.0": None}),
        (parse_whole_number, {"3.0 ": 3}),
    ):
        assert_maps(
            spark, "string", partial(parse, data_type="int"), {**shared, **parser_cases}
        )


def test_rounding_matches_numpy(spark):
    values = [0.125, 0.375, 2.675, -0.125, 0.70005, 1e15 + 0.5]
    for decimals in (2, 4):
        expected = {value: float(np.round(value, decimals)) for value in values}
        assert_maps(
            spark, "double", partial(round_half_even, decimals=decimals), expected
        )


def test_holdout_split_is_reproducible_without_spark(spark):
    def get_split(identifier):
        digest = hashlib.md5(f"42:{identifier}".encode()).hexdigest()
        return "test" if int(digest[:8], 16) % 100 < 20 else "train"

    identifiers = [*range(-50, 500), 2**63 - 1]
    assert_maps(
        spark,
        "bigint",
        holdout_side,
        {value: get_split(value) for value in identifiers},
    )


def test_row_hash_distinguishes_null_positions(spark):
    df = create_small_dataframe(
        spark, [("a", None), (None, "a"), (None, None)], "x string, y string"
    )
    assert df.select(row_hash(["x", "y"])).distinct().count() == 3


def test_display_labels(spark):
    assert_maps(
        spark,
        "int",
        display.month_label,
        {1: "Jan", 12: "Dec", 0: None, -(2**31): None},
    )
    assert_maps(
        spark, "int", display.weekday_label, {0: "Monday", 6: "Sunday", 7: None}
    )
    distances = {1204.5: "1,204 km", 1205.5: "1,206 km", -0.4: "0 km"}
    assert_maps(spark, "double", display.distance_label, distances)
    assert_maps(spark, "double", display.price_label, {1204.5: "$1,204.50 USD"})
    emoji = "\U0001f3d6"
    routes = {emoji * 20: f"{emoji * 15}... → Aru...", "": "... → Aru...", None: None}
    assert_maps(
        spark, "string", lambda city: display.route_label(city, lit("Aru")), routes
    )


def test_split_fields_matches_strict_csv_parser_on_all_short_lines(spark):
    def parse_strict(line):
        """Return the parsed fields, or None if no valid quoting of them reproduces the line."""
        fields = next(csv.reader([line])) or [""]
        quoting_variants = [
            [
                '"' + field.replace('"', '""') + '"',
                *([] if set(field) & set('",') else [field]),
            ]
            for field in fields
        ]
        return (
            fields
            if line in map(",".join, itertools.product(*quoting_variants))
            else None
        )

    lines = [
        "".join(chars)
        for size in range(8)
        for chars in itertools.product('a",', repeat=size)
    ]
    assert_maps(
        spark, "string", split_fields, {line: parse_strict(line) for line in lines}
    )
