"""Small synthetic test tables covering edge cases and malformed input."""

import json
import random
from datetime import timedelta

from farelake.sources.schemas import TABLE_SCHEMAS
from tests.support import append_parquet_file, make_timestamp

# Variants in case, spacing and Unicode form; the last two sort differently as UTF-16.
CITIES = [
    "Aru",
    "aru",
    "Aru ",
    "Bél",
    "Be\u0301l",
    "",
    'Co,"ma"',
    "\uff5e",
    "\U0001f3d6",
]
DATES = [
    *(
        "1/2/2021",
        "01/02/2021",
        "2/29/2024",
        "12/31/2023",
        "7/4/2022",
        "10/9/1582",
        "1/1/0001",
    ),
    *(
        "2/29/2023",
        "13/1/2021",
        "1/1/0000",
        "1/1/21",
        " 1/2/2021",
        "1/2/2021\n",
        "",
        "٣/٣/2021",
    ),
]
PRICE_BODY = {
    "from": "Aru",
    "to": "Bél",
    "flightType": "economic",
    "time": 2.5,
    "distance": 700,
    "agency": "North",
    "month": 9,
    "dayofweek": 3,
}
GENDER_BODY = {**PRICE_BODY, "age": 30, "price": 500.0}

# Synthetic JSON values and request bodies that are deliberately unusual or malformed.
JSON_VALUES = [
    *(
        "3",
        "-3.7",
        "1e2",
        "1E400",
        "2147483647.9",
        "2147483648",
        "-2147483648.5",
        "-0.0",
        "null",
    ),
    *(
        "true",
        "false",
        "[3]",
        '{"a":1,"a":2}',
        '"3"',
        '" +3 "',
        '"3.7"',
        '"3."',
        '".5"',
        '"1e3"',
    ),
    *(
        '"true"',
        '"NaN"',
        '"inf"',
        '"1_0"',
        '"0x10"',
        '"3d"',
        '"\\t3"',
        '"3\\n"',
        '"٣"',
        '""',
    ),
    *(
        '"~"',
        '"Aru"',
        '"A\\u0072u"',
        '"\\"\\\\"',
        '"\\ud83c\\udfd6"',
        '"99999999999"',
        str(10**30),
    ),
    *(
        "NaN",
        "Infinity",
        "03",
        "+3",
        ".5",
        "3.",
        "'x'",
        '"\\x"',
        '"a\tb"',
        "tru",
        "[1,]",
    ),
]
RAW_BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "3",
        "true",
        '"text"',
        "[]",
        '["from"]',
        "{}",
        " \n{}\t",
        "{,}",
    ),
    *(
        "{} {}",
        "{},{}",
        "[1],[2]",
        '"a" "b"',
        "[1]]",
        '"a", "b": 1',
        "\ufeff{}",
        "{} // note",
    ),
    *(
        '{},{"closing":true}]}',
        '[],{"closing":true}]}',
        '{}],"objects":[{}',
        '{"corrupt":"x"}',
    ),
]
CSV_FIELDS = [
    *(
        "",
        "NA",
        '"None"',
        "none",
        "3",
        "3.0",
        " 3.0 ",
        '" 4"',
        "+5",
        "3.00",
        "3.",
        "1e3",
        "1e999",
    ),
    *(
        "2147483648",
        "9223372036854775808",
        "inf",
        "3 .0",
        " ",
        "x",
        '"a,b"',
        '"say ""hi"""',
        '""',
    ),
    *('""""', 'a"b', '"open', '"a"b', "1/2/2021", "2/30/2021", "旅館", "\\", '"\\"'),
]
CSV_SAMPLES = {
    "flights": {
        "userCode": "7",
        "from": "Aru",
        "to": "Bél",
        "flightType": "economic",
        "price": "10.5",
        "time": "1",
        "distance": "300",
        "agency": "North",
        "date": "01/02/2021",
    },
    "hotels": {
        "userCode": "7",
        "name": '"Inn, ""Old"""',
        "place": "Aru",
        "days": "2",
        "price": "80",
        "total": "160.0",
        "date": "1/1/0001",
    },
    "users": {"code": "7", "gender": "none", "age": "41"},
    "other": {"a": "1", "b": "2.5"},
}


def write_edge_case_tables(data_dir, seed: int = 0) -> str:
    rng = random.Random(seed)
    runs = _make_runs(rng)
    tables = {
        "flights": _make_flights(rng),
        "hotels": _make_hotels(rng),
        "users": _make_users(rng),
        "csv_lines": _make_csv_lines(rng),
        "price_requests": _make_requests(rng, PRICE_BODY),
        "gender_requests": _make_requests(rng, GENDER_BODY),
        "hotel_requests": _make_searches(rng),
        "tracked_runs": runs,
        "tracked_metrics": _make_metrics(rng, len(runs)),
    }
    for table, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            append_parquet_file(data_dir, table, rows[part::3])
    return str(data_dir)


def write_extreme_tables(data_dir) -> str:
    """Write a few rows per table with boundary values, very large fields and nulls."""
    long_max = 2**63 - 1
    int_max = 2**31 - 1
    now = make_timestamp(1)
    body_prefix = json.dumps(GENDER_BODY)[:-1]
    bodies = [
        None,
        "[" * 100_000,
        '"' + '\\"' * 300_000,
        body_prefix + ', "deep": ' + "[" * 500 + "]" * 500 + "}",
        body_prefix + ', "long": "' + '\\"a' * 700_000 + '"}',
        body_prefix + ', "distance": 1e308, "age": -1e308, "month": -2147483648}',
    ]
    requests = [(request_id, now, body) for request_id, body in enumerate(bodies)]
    tables = {
        "flights": [
            (
                long_max,
                long_max,
                "a",
                "b",
                "c",
                1e150,
                1e100,
                1e-300,
                "d",
                "12/31/9999",
            ),
            (
                -long_max - 1,
                long_max,
                "a",
                "b",
                "c",
                -1e150,
                0.0,
                -0.0,
                "d",
                "1/1/0001",
            ),
            (5, long_max, "a\0", "b\n", 'c"', 5e-324, 1.0, 1.0, "d", "1/1/2000"),
            (6,),
        ],
        "hotels": [
            (long_max, long_max, "h", "p", int_max, 1e150, 1e300),
            (long_max, long_max, "h", "p", int_max, -1e-300, -1e300),
            (1, long_max, "g", "p", -5, -3.0, 1.0),
            (2,),
        ],
        "users": [(long_max, "male", int_max), (long_max, "female", -int_max - 1), ()],
        "csv_lines": [
            (1, "users", 1, ""),
            (long_max, "users", 0, "1,a,2"),
            (long_max, "users", 1, "code,gender,age"),
            (long_max, "users", 5, "," * 50_000),
            (
                long_max,
                "users",
                long_max,
                '1,"' + 'x""' * 200_000 + '",' + "0" * 500 + "7",
            ),
        ],
        "price_requests": requests,
        "gender_requests": requests,
        "hotel_requests": [
            (1, now, "p", 1e308, int_max),
            (2, now, "p", -1.0, -1),
            (3, now),
        ],
        "tracked_runs": [(long_max, "e", None, "FINISHED", now, now, [], None, "")],
        "tracked_metrics": [
            (long_max, "r2_score", value, now) for value in (-0.0, 0.0, None)
        ],
    }
    for table, rows in tables.items():
        append_parquet_file(data_dir, table, rows)
    return str(data_dir)


def write_empty_tables(data_dir) -> str:
    for table in TABLE_SCHEMAS:
        append_parquet_file(data_dir, table, [])
    return str(data_dir)


def request_bodies(valid_body: dict) -> list[str | None]:
    """Return a valid body and variants with edge-case values, missing keys or malformed JSON."""
    valid_json = json.dumps(valid_body)
    overridden = [
        f'{valid_json[:-1]}, "{key}": {value}}}'
        for key in ("from", "time", "month", "extra")
        for value in JSON_VALUES
    ]
    incomplete = [
        json.dumps({k: v for k, v in valid_body.items() if k != key})
        for key in valid_body
    ]
    return [
        valid_json,
        json.dumps(valid_body, indent=1, ensure_ascii=False),
        json.dumps({**valid_body, "note": 'long "text" ' * 3000}),
        json.dumps({"nested": valid_body}),
        valid_json.replace('"from"', '"\\u0066rom"'),
        valid_json.replace('"from"', '"From"'),
        f'{{"month": "x", {valid_json[1:]}',
        *(
            valid_json[:-1],
            valid_json[:20],
            f"{valid_json} x",
            f"{valid_json}}}",
            f"[{valid_json}]",
            json.dumps(valid_json),
        ),
        *overridden,
        *incomplete,
        *RAW_BODIES,
    ]


def _maybe_null(rng, value, null_probability=0.04):
    return None if rng.random() < null_probability else value


def _make_flights(rng) -> list[tuple]:
    rows = []
    for _ in range(500):
        price = rng.choice([rng.randrange(200, 900) / 2] * 8 + [0.0, -300.0, 5000.0])
        values = (
            rng.choice([1, rng.randrange(25), rng.randrange(25)]),
            rng.choice(CITIES),
            rng.choice(CITIES + [f"Town {i}" for i in range(5)]),
            rng.choice(["economic", "premium", "Premium"]),
            price,
            rng.choice([0.5, 1.25, 3.0]),
            rng.choice([100.0, 450.5, 1200.0]),
            rng.choice(["North", "South"]),
            rng.choice(DATES[:7] * 3 + DATES),
        )
        rows.append(
            (rng.randrange(-20, 450), *(_maybe_null(rng, value) for value in values))
        )
    null_price_row = (
        900,
        1,
        "Aru",
        "aru",
        "standby",
        None,
        1.0,
        100.0,
        "West",
        "1/2/2021",
    )
    hot_key_row = (
        901,
        1,
        "Aru",
        "Bél",
        "economic",
        310.0,
        1.25,
        450.5,
        "North",
        "7/4/2022",
    )
    return [*rows, *rows[:20], null_price_row, *[hot_key_row] * 260]


def _make_hotels(rng) -> list[tuple]:
    rows = []
    for _ in range(900):
        values = (
            rng.choice([1, rng.randrange(25)]),
            rng.choice(
                ["Chain", *(f"Inn {rng.randrange(30)}" for _ in range(2)), *CITIES[-2:]]
            ),
            rng.choice(CITIES[:1] * 4 + CITIES[:5]),
            rng.choice([0, 1, 2, 3, 4, 30]),
            rng.choice(
                [
                    rng.randrange(40, 1100, 5),
                    rng.randrange(4000, 60000) / 100,
                    300,
                    0,
                    -1,
                    -40,
                ]
            ),
            rng.randrange(100, 3000) / 4,
            rng.choice(DATES),
        )
        rows.append(
            (rng.randrange(800), *(_maybe_null(rng, value, 0.08) for value in values))
        )
    for i in range(12):
        name = f"Twin {i}"
        rows.append((1000 + i, 3, name, "Tied", 2, 100.0, 200.0, None))
        rows.append((1100 + i, None, name, "No guests", 2, 50.0 + i, None, None))
        rows.append((1200 + i, 3, name, "Late stays", i // 10, 50.0 + 40 * i, 1.0))
    return [*rows, *rows[:30]]


def _make_users(rng) -> list[tuple]:
    genders = ["female", "male"] * 4 + ["none", "NONE", "Female", "male "]
    rows = [
        tuple(
            _maybe_null(rng, value, 0.08)
            for value in (code, rng.choice(genders), rng.randrange(-1, 90))
        )
        for code in [*range(2, 22), 4, 4, 9]
    ]
    return [*rows, *rows[:3], (1, "female", 40), (None, None, None)]


def _make_searches(rng) -> list[tuple]:
    places = [
        *CITIES[:1] * 5,
        *CITIES,
        "Tied",
        "No guests",
        "Late stays",
        "Late stays",
        "Nowhere",
    ]
    rows = []
    for request_id in range(400):
        budget = rng.choice(
            [300, rng.randrange(50, 1200, 25), rng.uniform(-60, 700), 0, -0.0, -1]
        )
        values = (rng.choice(places), budget, rng.randrange(1, 31), "female")
        rows.append(
            (
                request_id,
                make_timestamp(0),
                *(_maybe_null(rng, value) for value in values),
            )
        )
    return rows


def _make_requests(rng, valid_body: dict) -> list[tuple]:
    return [
        (
            request_id,
            make_timestamp(0) + timedelta(minutes=rng.randrange(0, 300, 15)),
            body,
        )
        for request_id, body in enumerate(request_bodies(valid_body))
    ]


def _make_csv_lines(rng) -> list[tuple]:
    rows = []
    for dataset, sample in CSV_SAMPLES.items():
        columns = list(sample)
        headers = [
            columns,
            rng.sample(columns, len(columns)),
            ["remark", *(f'"{name}"' for name in columns), "remark"],
            [*columns, columns[0]],
            [columns[0].upper(), *columns[1:]],
            [f'"{columns[0]}', *columns[1:]],
            [""],
        ]
        for header in headers:
            valid_row = [sample.get(name.strip('"'), "text") for name in header]
            records = [
                header,
                valid_row,
                valid_row,
                [""],
                valid_row[:-1],
                valid_row[:1],
                [*valid_row, ""],
                header,
            ]
            for field in CSV_FIELDS * (3 if header in headers[:2] else 0):
                index = rng.randrange(len(valid_row))
                records.append([*valid_row[:index], field, *valid_row[index + 1 :]])
            rows += _file(len(rows), dataset, records)
        valid_row = list(sample.values())
        rows += _file(len(rows), dataset, [columns])
        rows += _file(len(rows), dataset, [columns, valid_row, valid_row])
        rows += _file(len(rows), dataset, [columns, valid_row, ["NA"]])
        rows += _file(len(rows), dataset, [columns, valid_row])[1:]
    return rows


def _file(file_id: int, dataset: str, records: list[list[str]]) -> list[tuple]:
    lines = enumerate(map(",".join, records), start=1)
    return [(file_id, dataset, line_number, line) for line_number, line in lines]


def _make_runs(rng) -> list[tuple]:
    rows = []
    for run_id in range(150):
        params = [
            {
                "param": rng.choice(
                    ["model_type", "max_depth", "n_estimators", "Max_depth", None]
                ),
                "setting": rng.choice(["5", "None", "", None]),
            }
            for _ in range(rng.randrange(5))
        ]
        rows.append(
            (
                run_id,
                rng.choice(["main", "main", "side", "Side"]),
                _maybe_null(rng, "run"),
                rng.choice(["FINISHED"] * 4 + ["FAILED", "RUNNING"]),
                make_timestamp(0),
                _maybe_null(rng, make_timestamp(rng.randrange(1, 9)), 0.1),
                _maybe_null(rng, [_maybe_null(rng, entry) for entry in params], 0.1),
                _maybe_null(rng, f"models/{run_id}"),
                rng.choice(["fares", "fares", "Fares", None]),
            )
        )
    return rows


def _make_metrics(rng, num_runs: int) -> list[tuple]:
    metrics = ["r2_score", "r2_score", "accuracy", "rmse", "precision", "RMSE", "loss"]
    rows = [
        (
            rng.randrange(num_runs + 10),
            rng.choice(metrics),
            _maybe_null(rng, rng.randrange(-2, 10) / 10, 0.15),
            make_timestamp(rng.randrange(3)),
        )
        for _ in range(700)
    ]
    return [*rows, *rows[:40]]
