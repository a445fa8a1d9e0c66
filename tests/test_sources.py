"""Tests for file readers and writers and the shared scratch directory."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id

from farelake.errors import BadInputError
from farelake.plans import ingestion, ingestion_sql
from farelake.sources import storage
from farelake.sources.csv_files import write_csv
from farelake.sources.tables import read_inputs, read_table
from farelake.workspace import DEPTH_SETTING, Workspace
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_dataframe,
    make_timestamp,
    to_sorted_tuples,
)

# Synthetic hotel names that cover CSV edge cases.
NAMES = [
    "a,b",
    'say "hi"',
    '"',
    " padded ",
    "",
    None,
    "NA",
    "#1",
    "back\\slash\\",
    "旅館",
]
MULTILINE_NAMES = [
    "two\nlines",
    "dos\r\nlines",
    "old\rlines",
    "blank\n\nline",
    "booking_id,place\n",
]


def write_files(base_dir: Path, table: str, *contents: str) -> str:
    table_dir = base_dir / f"{table}.csv"
    table_dir.mkdir()
    for index, content in enumerate(contents):
        (table_dir / f"part {index}.csv").write_text(content, encoding="utf-8")
    return str(base_dir)


@pytest.mark.parametrize(
    "broken", [[], MULTILINE_NAMES, *([name] for name in MULTILINE_NAMES[:3])]
)
def test_csv_round_trip_preserves_rows(spark, tmp_path, broken):
    names = NAMES + broken
    rows = [
        (n, None, name, name, n, 0.1 * n, 1e300, "1/2/2021")
        for n, name in enumerate(names)
    ]
    hotels = make_dataframe(spark, "hotels", [*rows, (99,)])
    write_csv(hotels.repartition(3), str(tmp_path / "hotels.csv"))
    assert to_sorted_tuples(read_table(spark, tmp_path, "hotels")) == to_sorted_tuples(
        hotels
    )


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path, any_scale):
    input_dir = write_files(
        tmp_path,
        "users",
        "\ufeffcode,gender,age\r\n1,female,30\r\n\r\n2,none,x\r\n",
        'remark,"age",code,more,gender\n"a,b",41.0,3,,None\n,52\n',
        "gender,age,code\n",
        "",
    )
    expected = [(1, "female", 30), (2, "none", None), (3, None, 41), (None, None, 52)]
    assert_same_rows(read_table(spark, input_dir, "users"), expected)


def test_large_file_is_split_into_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    lines = "".join(f"{code % 90},{code},male\n" for code in range(1000))
    users = read_table(
        spark, write_files(tmp_path, "users", f"age,code,gender\n{lines}"), "users"
    )
    assert users.rdd.getNumPartitions() > 3
    assert to_sorted_tuples(users) == [
        (code, "male", code % 90) for code in range(1000)
    ]


def test_maps_source_headers_and_generates_flight_ids(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        "flights",
        "userCode,from,to,flightType,price,time,distance,agency,date\n"
        "0,Aru,Port,economic,400,0.5,250,NA,09/26/2019\n"
        "0,Port,Aru,economic,500,0.5,250,North,9/30/2019\n",
    )
    flights = read_table(spark, input_dir, "flights")
    assert flights.select("flight_id").dropna().distinct().count() == 2
    assert to_sorted_tuples(flights.drop("flight_id")) == [
        (0, "Aru", "Port", "economic", 400.0, 0.5, 250.0, None, "09/26/2019"),
        (0, "Port", "Aru", "economic", 500.0, 0.5, 250.0, "North", "9/30/2019"),
    ]


def test_missing_columns_error_includes_file_name(spark, tmp_path):
    input_dir = write_files(
        tmp_path, "users", "code,gender,age\n1,male,3\n", "code,Gender\n1,male\n"
    )
    with pytest.raises(
        ValueError, match="1.csv lacks these users columns: gender, age"
    ):
        read_table(spark, input_dir, "users")


def test_unclosed_quote_raises_instead_of_dropping_rows(spark, tmp_path):
    input_dir = write_files(tmp_path, "users", 'code,gender,age\n1,"male,3\n2,male,4\n')
    with pytest.raises(ValueError, match="0.csv has an unclosed quote"):
        read_table(spark, input_dir, "users")


@pytest.mark.parametrize(
    ("records", "fault"),
    [
        ('1,"male,3\n2,male,4\n3,male,5\n4,"male,6\n5,male,7\n', "broken quoting"),
        ('1,"ma"le,3\n', "broken quoting"),
        ("1,fe,male,3\n", "a record with more fields"),
        ('1,"two\nlines",3,4\n', "a record with more fields"),
    ],
)
def test_malformed_csv_error_includes_file_name(spark, tmp_path, records, fault):
    # The malformed records are synthetic.
    header = "code,gender,age\n"
    input_dir = write_files(
        tmp_path, "users", f'{header}9,"fe\nmale",1\n', header + records
    )
    with pytest.raises(BadInputError, match=f"1.csv has {fault}"):
        read_table(spark, input_dir, "users")


def test_single_line_csv_stays_splittable_alongside_multiline_csv(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    single_line = "".join(f"{code},male,30\n" for code in range(1000))
    multiline = "".join(f'{code},"a,\n""b",30\n' for code in range(1000, 1400))
    header = "code,gender,age\n"
    input_dir = write_files(tmp_path, "users", header + single_line, header + multiline)
    users = read_table(spark, input_dir, "users")
    assert (
        users.filter("code < 1000").select(spark_partition_id()).distinct().count() > 3
    )
    assert to_sorted_tuples(users) == [
        (n, "male" if n < 1000 else 'a,\n"b', 30) for n in range(1400)
    ]


def test_reads_requests_from_json_lines(spark, tmp_path):
    body = '{"from": "Aru",\n "to"'
    record = {"body": body, "request_id": 7, "received_at": "2025-01-01T03:30:00Z"}
    (tmp_path / "price_requests.json").write_text(json.dumps(record))
    assert to_sorted_tuples(read_table(spark, tmp_path, "price_requests")) == [
        (7, make_timestamp(3, 30), body)
    ]


def test_ingest_validate_returns_and_writes_csv_row_counts(
    spark, awkward_data, tmp_path
):
    for name, df in read_inputs(spark, awkward_data).items():
        write_csv(df, str(tmp_path / "in" / f"{name}.csv"))
    counts = ingestion.ingest_validate(spark, tmp_path / "in", tmp_path / "out")
    assert_matches_sql(counts, ingestion_sql.INPUT_COUNTS, awkward_data)
    assert_same_rows(spark.read.parquet(str(tmp_path / "out" / "input_counts")), counts)


def test_missing_or_empty_input_error_includes_table_name(spark, small_data, tmp_path):
    for name in ("flights", "hotels"):
        write_csv(read_table(spark, small_data, name), str(tmp_path / f"{name}.csv"))
    with pytest.raises(FileNotFoundError, match="users"):
        ingestion.ingest_validate(spark, tmp_path, tmp_path / "out")
    write_files(tmp_path, "users", "code,gender,age\n")
    with pytest.raises(ValueError, match="no rows: users"):
        ingestion.ingest_validate(spark, tmp_path, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_preprocessing_writes_cleaned_rows_and_audits_removed_rows(
    spark, awkward_data, tmp_path
):
    for _ in range(2):
        cleaned = ingestion.preprocess_flights(spark, awkward_data, tmp_path)
    written = spark.read.csv(
        str(tmp_path / "cleaned_flights.csv"),
        cleaned.schema,
        header=True,
        escape='"',
        nullValue="\1",
    )
    assert_same_rows(written, cleaned)
    counts = spark.read.parquet(str(tmp_path / "cleaning_counts")).first()
    invalid = spark.read.parquet(str(tmp_path / "invalid_date_flights"))
    flights = read_table(spark, awkward_data, "flights")
    assert (counts.kept_rows, counts.removed_rows) == (
        cleaned.count(),
        flights.count() - cleaned.count(),
    )
    assert invalid.count() == counts.bad_date_rows > 0
    assert invalid.exceptAll(flights).count() == 0


def test_rejected_lines_are_quarantined_with_their_reason(
    spark, awkward_data, tmp_path
):
    for _ in range(2):
        loaded = ingestion.load_hotel_files(spark, awkward_data, tmp_path)
    rejected = spark.read.parquet(str(tmp_path / "rejected_hotels_lines"))
    audit = ingestion.delivery_audit(spark, awkward_data).filter(
        col("dataset") == "hotels"
    )
    statuses = ["bad_header", "bad_shape", "bad_value", "accepted"]
    counts = dict(rejected.groupBy("reason").count().collect(), accepted=loaded.count())
    assert counts == dict(zip(statuses, audit.groupBy().sum(*statuses).first()))
    lines = read_table(spark, awkward_data, "csv_lines")
    assert (
        rejected.join(lines, ["file_id", "line_no", "line_text"], "left_anti").count()
        == 0
    )


def test_scratch_path_uses_configured_checkpoint_dir(spark, small_data, tmp_path):
    settings = {"spark.checkpoint.dir": str(tmp_path)}
    stub_session = SimpleNamespace(conf=settings, sparkContext=spark.sparkContext)
    assert Path(storage.new_scratch_path(stub_session)).is_relative_to(tmp_path)
    first, second = (Workspace.open(spark, small_data) for _ in range(2))
    assert first.out_dir != second.out_dir and first.model_dir == second.model_dir
    assert first.model_dir != Workspace.open(spark, tmp_path).model_dir


def test_model_dir_changes_with_input_data_or_tree_depth(spark, tmp_path, configure):
    part_file = tmp_path / "flights.json" / "day=1" / "part.json"
    part_file.parent.mkdir(parents=True)
    model_dirs = []
    for flight_id in (1, 22):
        part_file.write_text(json.dumps({"flight_id": flight_id}))
        model_dirs.append(Workspace.open(spark, tmp_path).model_dir)
    configure(DEPTH_SETTING, "3")
    assert len({*model_dirs, Workspace.open(spark, tmp_path).model_dir}) == 3


def test_cleaned_csv_uses_source_headers_when_configured(
    spark, small_data, tmp_path, configure
):
    configure(ingestion.DELIVERED_HEADERS_SETTING, "true")
    cleaned = ingestion.preprocess_flights(spark, small_data, tmp_path)
    written = spark.read.csv(str(tmp_path / "cleaned_flights.csv"), header=True)
    assert {"userCode", "from", "to", "flightType", "time", "date"} < set(
        written.columns
    )
    assert written.count() == cleaned.count() and "origin" in cleaned.columns


def test_cluster_requires_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=stub_context))
