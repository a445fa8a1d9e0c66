"""Read CSV files by header name and write them so that values round-trip without loss."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    bool_and,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    nullifzero,
    octet_length,
    repeat,
    replace,
    size,
    trim,
    when,
)

from farelake.errors import BadInputError
from farelake.functions.csv_fields import parse_field, split_fields, null_if_missing
from farelake.functions.hashing import row_hash
from farelake.operators.joins import join_lookup
from farelake.sources.schemas import SOURCE_COLUMN_MAPPINGS, TABLE_SCHEMAS
from farelake.sources.storage import checkpoint_dataframe

# RFC 4180: embedded quotes are doubled, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# With a null marker that never occurs, Spark reads empty fields as null and "" as an empty string.
_UNUSED_NULL_MARKER = "\ufdd0"


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files with headers, overwriting ``path``. Dates are formatted as YYYY-MM-DD."""
    rows.write.mode("overwrite").options(**_CSV_OPTIONS).csv(
        path, dateFormat="yyyy-MM-dd"
    )


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a CSV file or directory as ``flights``, ``hotels`` or ``users``.

    Spark applies a schema by position and relies on the first header it reads. This reader uses
    each file's own header, so column order may differ between files and extra columns are ignored.

    Files may use either the table's column names or the source column names. With table names,
    strings are preserved as is; with source names, missing-value markers become null. Source files
    have no flight or booking ID, so a surrogate key is derived from a hash of the row. Unparseable
    numbers and missing trailing fields become null.

    Missing columns, malformed quoting or a record with more fields than the header would lose or
    corrupt rows, so they raise a ``BadInputError`` that names the file.
    """
    schema = TABLE_SCHEMAS[table]
    files_df = checkpoint_dataframe(_inspect_files(spark, path, table))
    # Safe to collect: Spark has already listed these file paths on the driver.
    multiline_paths = [
        row._file for row in files_df.filter("multiline").select("_file").collect()
    ]
    if multiline_paths:
        multiline_stats_df = _summarize_multiline_records(spark, path, multiline_paths)
        multiline_files_df = files_df.drop("sound", "widest").join(
            multiline_stats_df, "_file"
        )
        files_df = checkpoint_dataframe(
            files_df.filter(~col("multiline")).unionByName(multiline_files_df)
        )
    error = coalesce(
        "fault",
        when(~col("sound"), "has broken quoting"),
        when(
            col("widest") > col("width"),
            "has a record with more fields than its header",
        ),
    )
    error_message = concat("_file", lit(" "), error)
    max_columns, first_error = files_df.agg(
        F.max("width"), F.min(error_message)
    ).first()
    if first_error:
        raise BadInputError(first_error)

    raw_columns = [
        *schema,
        *(f"extra_{index}" for index in range(len(schema), max_columns or 0)),
    ]
    # Multiline mode makes files unsplittable, so use it only for files with embedded newlines.
    raw_df = _read_raw_records(spark, path, raw_columns, multiline=False).filter(
        ~col("_file").isin(multiline_paths)
    )
    if multiline_paths:
        multiline_df = _read_raw_records(
            spark, path, raw_columns, multiline=True
        ).filter(col("_file").isin(multiline_paths))
        raw_df = raw_df.union(multiline_df)
    joined_df = join_lookup(
        raw_df, files_df.select("_file", "positions", "delivered"), ["_file"]
    )
    typed_df = joined_df.select(
        *(
            parse_field(_field_text(index), data_type).alias(name)
            for index, (name, data_type) in enumerate(schema.items())
        )
    )
    mapped_columns = list(SOURCE_COLUMN_MAPPINGS[table].values())
    surrogate_keys = {
        name: coalesce(name, row_hash(mapped_columns))
        for name in schema
        if name not in mapped_columns
    }
    return typed_df.withColumns(surrogate_keys)


def _read_raw_records(
    spark: SparkSession, path: str, raw_columns: list[str], multiline: bool
) -> DataFrame:
    return (
        spark.read.options(**_CSV_OPTIONS)
        .schema(", ".join(f"{column} string" for column in raw_columns))
        .csv(path, nullValue=_UNUSED_NULL_MARKER, multiLine=multiline)
        .select(
            col("_metadata.file_path").alias("_file"),
            array(*raw_columns).alias("fields"),
        )
    )


def _field_text(index: int) -> Column:
    field = get("fields", col("positions")[index])
    return when(col("delivered"), null_if_missing(field)).otherwise(field)


def _count_occurrences(line: Column, character: str) -> Column:
    return octet_length(line) - octet_length(replace(line, lit(character)))


def _count_delimiters(line: Column) -> Column:
    """Count the field delimiters in a line, or return null if its quoting is malformed."""
    parsed_count = array_size(split_fields(line)) - 1
    return when(line.contains('"'), parsed_count).otherwise(
        _count_occurrences(line, ",")
    )


def _summarize_lines(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Return each non-empty file's ``header`` and line-level quoting and field count statistics.

    Only lines containing a column name keep their text, so partial aggregation collapses nearly all
    of a file's lines before the shuffle. A multiline value contributes two ``unpaired_lines``.
    """
    line = col("value")
    common_names = [
        name for name, column in SOURCE_COLUMN_MAPPINGS[table].items() if name == column
    ]
    in_first_split = col("_metadata.file_block_start") == 0
    return (
        spark.read.text(path)
        .filter(trim(line) != "")
        .select(
            col("_metadata.file_path").alias("_file"),
            when(reduce(or_, map(line.contains, common_names)), line).alias("text"),
            _count_delimiters(line).alias("separators"),
            when(in_first_split, monotonically_increasing_id()).alias("read_order"),
            (_count_occurrences(line, '"') % 2).alias("unpaired"),
        )
        .groupBy("_file", "text", "separators")
        .agg(
            F.min("read_order").alias("read_order"), F.sum("unpaired").alias("unpaired")
        )
        .groupBy("_file")
        .agg(
            coalesce(split_fields(min_by("text", "read_order")), array()).alias(
                "header"
            ),
            F.sum("unpaired").alias("unpaired_lines"),
            bool_and(isnotnull("separators")).alias("sound"),
            (F.max("separators") + 1).alias("widest"),
        )
    )


def _summarize_multiline_records(
    spark: SparkSession, path: str, multiline_paths: list[str]
) -> DataFrame:
    """Compute quoting validity (``sound``) and max field count (``widest``) per multiline file.

    Lines must be processed in order. A line that starts or ends inside a quoted value has its
    quotes balanced and is then validated like any other line.
    """
    line = col("value")
    unpaired = col("unpaired")
    in_quotes = col("inside")
    running_window = Window.partitionBy("_file").orderBy("block", "read_order")
    opening_quote, closing_quote = (
        repeat(lit('"'), count) for count in (in_quotes, (in_quotes + unpaired) % 2)
    )
    balanced_line = concat(opening_quote, line, closing_quote)
    return (
        spark.read.text(path)
        .filter(col("_metadata.file_path").isin(multiline_paths))
        .select(
            line,
            col("_metadata.file_path").alias("_file"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("read_order"),
            (_count_occurrences(line, '"') % 2).alias("unpaired"),
        )
        .withColumn(
            "inside",
            ((F.sum(unpaired).over(running_window) - unpaired) % 2).cast("int"),
        )
        .withColumns(
            {
                "record": F.sum(1 - in_quotes).over(running_window),
                "commas": _count_delimiters(balanced_line),
            }
        )
        .groupBy("_file", "record")
        .agg(
            bool_and(isnotnull("commas")).alias("sound"),
            F.sum("commas").alias("commas"),
        )
        .groupBy("_file")
        .agg(bool_and("sound").alias("sound"), (F.max("commas") + 1).alias("widest"))
    )


def _inspect_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Return each file's column positions, validation error and whether it uses source names."""
    source_names = {
        column: name for name, column in SOURCE_COLUMN_MAPPINGS[table].items()
    }
    positions = {
        column: coalesce(
            _header_index(column), _header_index(source_names.get(column, column))
        )
        for column in TABLE_SCHEMAS[table]
    }
    missing_columns = concat_ws(
        ", ", *(when(positions[name].isNull(), name) for name in source_names)
    )
    unpaired_lines = col("unpaired_lines")
    error = when(
        missing_columns != "",
        concat(lit(f"lacks these {table} columns: "), missing_columns),
    ).when(unpaired_lines % 2 == 1, "has an unclosed quote")
    return _summarize_lines(spark, path, table).select(
        "_file",
        "sound",
        "widest",
        (unpaired_lines > 0).alias("multiline"),
        size("header").alias("width"),
        array(*positions.values()).alias("positions"),
        error.alias("fault"),
        (size(array_except(lit(list(source_names.values())), "header")) == 0).alias(
            "delivered"
        ),
    )


def _header_index(name: str) -> Column:
    return (nullifzero(array_position("header", name)) - 1).cast("int")
