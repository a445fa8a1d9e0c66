"""Batch and streaming readers for input tables, and a Parquet writer for output tables."""

from pyspark.sql import DataFrame, SparkSession

from farelake.sources.csv_files import read_csv
from farelake.sources.schemas import INPUT_TABLES, table_schema
from farelake.sources.storage import exists, join_path

# By default, Spark's file source skips files over a week older than the latest one it has seen.
_MAX_FILE_AGE = "36500d"


def detect_table_format(spark: SparkSession, data_dir: str, table: str) -> str:
    """Detect a table's format by extension: Parquet, JSON or, for ``INPUT_TABLES`` only, CSV."""
    formats = (
        ("parquet", "json", "csv") if table in INPUT_TABLES else ("parquet", "json")
    )
    for file_format in formats:
        if exists(spark, join_path(data_dir, f"{table}.{file_format}")):
            return file_format
    raise FileNotFoundError(f"Input '{table}' is absent from {data_dir}")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a file or directory using its declared schema.

    JSON input must be newline-delimited. A record that doesn't match the schema fails the job.
    """
    file_format = detect_table_format(spark, data_dir, table)
    path = join_path(data_dir, f"{table}.{file_format}")
    if file_format == "csv":
        return read_csv(spark, path, table)
    return spark.read.load(path, file_format, table_schema(table), mode="FAILFAST")


def read_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the flights, hotels and users DataFrames, keyed by table name."""
    return {table: read_table(spark, data_dir, table) for table in INPUT_TABLES}


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read a Parquet or JSON table as a stream of existing and newly arriving files."""
    file_format = detect_table_format(spark, data_dir, table)
    if file_format == "csv":
        raise ValueError(
            f"Input '{table}' must be Parquet or JSON to be read as a stream"
        )
    # The streaming file source rejects a single-file path but accepts a glob that matches it.
    glob_pattern = join_path(data_dir, f"{{{table}.{file_format}}}")
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, mode="FAILFAST"
    )
    return reader.load(
        glob_pattern, file_format, table_schema(table), maxFileAge=_MAX_FILE_AGE
    )


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
