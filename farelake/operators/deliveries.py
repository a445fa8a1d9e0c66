"""Parse and validate delivered CSV files from a DataFrame of raw lines.

Each file's header is reduced to one small row and joined to the file's lines, so even the largest
file is parsed in parallel, with one task per partition.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    bool_or,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from farelake.functions.csv_fields import parse_field, split_fields, null_if_missing
from farelake.functions.numbers import parse_double, parse_integer
from farelake.functions.rows import evaluate_once
from farelake.operators.frames import union_all
from farelake.operators.joins import join_lookup
from farelake.sources.schemas import SOURCE_COLUMN_MAPPINGS, INPUT_TABLES, TABLE_SCHEMAS
from farelake.sources.storage import checkpoint_dataframe

ACCEPTED = "accepted"
REJECTION_REASONS = ("bad_header", "bad_shape", "bad_value")


def get_target_schema(dataset: str) -> dict[str, str]:
    """Return the target column names and data types for a dataset."""
    column_types = {**TABLE_SCHEMAS[dataset], "trip_date": "date"}
    return {
        column: column_types[column]
        for column in SOURCE_COLUMN_MAPPINGS[dataset].values()
    }


def parse_data_lines(lines: DataFrame, dataset: str) -> DataFrame:
    """Parse the dataset's data lines into typed columns with a validation ``verdict``.

    ``line_text`` is populated for rejected lines only.
    """
    rejected_text = when(col("verdict") != ACCEPTED, col("line_text")).alias(
        "line_text"
    )
    return (
        _validate_lines(lines, dataset)
        .where(_is_data_line())
        .select(
            "file_id", "line_no", *get_target_schema(dataset), "verdict", rejected_text
        )
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its header validity and data line counts by verdict."""
    verdict = when(_is_data_line(), col("verdict"))
    return (
        union_all(_validate_lines(lines, dataset) for dataset in INPUT_TABLES)
        .groupBy("file_id", "dataset")
        .agg(
            bool_or(col("width").isNotNull()).alias("header_ok"),
            count(verdict).alias("data_lines"),
            *(
                count_if(verdict == name).alias(name)
                for name in (*REJECTION_REASONS, ACCEPTED)
            ),
        )
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) for each column of each file.

    An integer column with missing values is inferred as double, as in libraries such as pandas.
    """
    headers = checkpoint_dataframe(_parse_headers(lines).select("file_id", "header"))
    # Keep the header line, flagged as a non-record, so header-only files still list their columns.
    fields = (
        join_lookup(
            lines.where((col("line_no") == 1) | _is_data_line()), headers, ["file_id"]
        )
        .select("*", evaluate_once(fields=split_fields(col("line_text"))))
        .where(array_size("fields") <= array_size("header"))
        .select(
            "file_id",
            _is_data_line().alias("is_record"),
            "fields",
            posexplode("header").alias("index", "column_name"),
        )
    )
    raw_value = when(col("is_record"), null_if_missing(get("fields", "index")))
    record_count = count_if("is_record")
    non_null_count = count(raw_value)
    inferred_type = (
        when(record_count == 0, "string")
        .when(count(parse_integer(raw_value, "bigint")) == record_count, "bigint")
        .when(count(parse_double(raw_value)) == non_null_count, "double")
        .otherwise("string")
    )
    return fields.groupBy(
        "file_id", (col("index") + 1).alias("position"), "column_name"
    ).agg(
        inferred_type.alias("inferred_type"),
        record_count.alias("records"),
        (record_count - non_null_count).alias("missing"),
    )


def _is_data_line() -> Column:
    return (col("line_no") > 1) & (col("line_text") != "")


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Split each file's first line into fields, dropping empty or incorrectly quoted headers."""
    return (
        lines.where((col("line_no") == 1) & (col("line_text") != ""))
        .select("*", evaluate_once(header=split_fields(col("line_text"))))
        .dropna(subset="header")
    )


def _resolve_column_indexes(lines: DataFrame, dataset: str) -> DataFrame:
    """Return ``width`` and ``COLUMN_index`` for headers that list each expected column once."""
    header = col("header")
    column_mapping = SOURCE_COLUMN_MAPPINGS[dataset]
    known_names = F.filter(header, lambda name: name.isin(*column_mapping))
    indexes = (
        (array_position(header, source_name).cast("int") - 1).alias(
            f"{target_name}_index"
        )
        for source_name, target_name in column_mapping.items()
    )
    return (
        _parse_headers(lines)
        .where(sort_array(known_names) == lit(sorted(column_mapping)))
        .select("file_id", size(header).alias("width"), *indexes)
    )


def _validate_lines(lines: DataFrame, dataset: str) -> DataFrame:
    """Return all lines of the dataset's files with typed values and a validation ``verdict``."""
    dataset_lines = lines.where(col("dataset") == dataset)
    schema = get_target_schema(dataset)
    raw_values = {
        f"{name}_text": null_if_missing(get("fields", f"{name}_index"))
        for name in schema
    }
    parsed_values = {
        name: parse_field(col(f"{name}_text"), dtype) for name, dtype in schema.items()
    }
    parse_failed = reduce(
        or_, (isnotnull(f"{name}_text") & isnull(name) for name in schema)
    )
    bad_header, bad_shape, bad_value = REJECTION_REASONS
    verdict = (
        when(col("width").isNull(), bad_header)
        .when(col("fields").isNull() | (array_size("fields") > col("width")), bad_shape)
        .when(parse_failed, bad_value)
        .otherwise(ACCEPTED)
    )
    return (
        join_lookup(
            dataset_lines,
            checkpoint_dataframe(_resolve_column_indexes(dataset_lines, dataset)),
            ["file_id"],
            "left",
        )
        .select("*", evaluate_once(fields=split_fields(col("line_text"))))
        .select("*", evaluate_once(**raw_values))
        .select("*", evaluate_once(**parsed_values))
        .withColumn("verdict", verdict)
    )
