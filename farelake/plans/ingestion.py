"""Ingestion jobs: validate raw inputs, load source CSV files and clean flights."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from farelake.errors import BadInputError
from farelake.operators import cleaning, deliveries
from farelake.operators.cleaning import (
    KEPT,
    Fences,
    validate_flights,
    filter_valid_flights,
)
from farelake.operators.deliveries import ACCEPTED
from farelake.operators.frames import ensure_parallelism, create_small_dataframe
from farelake.session import run_concurrently
from farelake.sources.csv_files import write_csv
from farelake.sources.schemas import SOURCE_COLUMN_MAPPINGS
from farelake.sources.storage import stage_as_parquet
from farelake.sources.tables import read_inputs, read_table
from farelake.workspace import Workspace

# Set to "true" to write the cleaned CSV with the source files' header names, such as userCode.
DELIVERED_HEADERS_SETTING = "spark.farelake.csv.deliveredHeaders"


def ingest_validate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load flights, hotels and users, fail if any is missing or empty, and record their sizes."""
    workspace = Workspace.open(spark, data_dir, out_dir)
    return record_input_counts(workspace, read_inputs(spark, data_dir))


def preprocess_flights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse flight dates, drop price outliers, and overwrite the cleaned CSV with the valid rows."""
    workspace = Workspace.open(spark, data_dir, out_dir)
    valid_df, _ = write_cleaned_flights(workspace, workspace.table("flights"))
    return valid_df


def outlier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact price quartiles, the IQR bounds, and how many flights they would remove."""
    flights = read_table(spark, data_dir, "flights")
    return Fences.exact(flights, "price").audit(flights, "price")


def iqr_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights priced within the exact IQR bounds (inclusive), with values unchanged."""
    flights = read_table(spark, data_dir, "flights")
    return flights.filter(Fences.exact(flights, "price").admit("price"))


def approx_outlier_filter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write flights priced within approximate IQR bounds, and return the outlier audit."""
    workspace = Workspace.open(spark, data_dir, out_dir)
    flights = workspace.table("flights")
    bounds = Fences.approximate(flights, "price")
    workspace.publish("flights_within_fences", flights.filter(bounds.admit("price")))
    return bounds.audit(flights, "price")


def load_flight_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the source flight files into a typed table and quarantine malformed lines."""
    return _load_files(Workspace.open(spark, data_dir, out_dir), "flights")


def load_hotel_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the source booking files into a typed table and quarantine malformed lines."""
    return _load_files(Workspace.open(spark, data_dir, out_dir), "hotels")


def load_user_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the source user files into a typed table and quarantine malformed lines."""
    return _load_files(Workspace.open(spark, data_dir, out_dir), "users")


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source file's header validity, accepted line count and rejections by reason."""
    return deliveries.audit_files(
        ensure_parallelism(read_table(spark, data_dir, "csv_lines"))
    )


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each source file from all of its values."""
    return deliveries.infer_column_types(
        ensure_parallelism(read_table(spark, data_dir, "csv_lines"))
    )


def record_input_counts(
    workspace: Workspace, inputs: Mapping[str, DataFrame]
) -> DataFrame:
    """Publish ``input_counts``. An empty input raises an error before anything is written."""
    row_counts = run_concurrently(workspace.spark, [df.count for df in inputs.values()])
    counts_by_table = dict(zip(inputs, row_counts))
    empty_tables = [name for name, count in counts_by_table.items() if count == 0]
    if empty_tables:
        raise BadInputError(f"These inputs have no rows: {', '.join(empty_tables)}")
    counts_df = create_small_dataframe(
        workspace.spark,
        ((name, counts_by_table[name], len(df.columns)) for name, df in inputs.items()),
        "table_name string, row_count bigint, column_count int",
    )
    return workspace.publish("input_counts", counts_df.coalesce(1))


def write_cleaned_flights(
    workspace: Workspace, flights: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write the cleaned CSV, invalid-date rows and row counts; return the valid rows and counts.

    Each of the three outputs scans the flights independently, reading only what it needs. This is
    cheaper than materializing the validated table.
    """
    validated_df = validate_flights(flights, Fences.exact(flights, "price"))
    status = col("verdict")
    valid_df = filter_valid_flights(validated_df)
    invalid_dates_df = (
        validated_df.filter(status == "bad_date")
        .withColumn("trip_date", col("date_text"))
        .select(*flights.columns)
    )
    counts_df = validated_df.agg(
        count_if(status == KEPT).alias("kept_rows"),
        count_if(status != KEPT).alias("removed_rows"),
        *(
            count_if(status == reason).alias(f"{reason}_rows")
            for reason in cleaning.REJECTION_REASONS
        ),
    )
    export_df = valid_df
    if workspace.spark.conf.get(DELIVERED_HEADERS_SETTING, "false").lower() == "true":
        source_headers = {
            column: name for name, column in SOURCE_COLUMN_MAPPINGS["flights"].items()
        }
        export_df = valid_df.withColumnsRenamed(source_headers)
    *_, published_counts_df = run_concurrently(
        workspace.spark,
        [
            partial(write_csv, export_df, workspace.path("cleaned_flights.csv")),
            partial(workspace.publish, "invalid_date_flights", invalid_dates_df),
            partial(workspace.publish, "cleaning_counts", counts_df),
        ],
    )
    return valid_df, published_counts_df


def _load_files(workspace: Workspace, dataset: str) -> DataFrame:
    parsed_df = stage_as_parquet(
        deliveries.parse_data_lines(
            ensure_parallelism(workspace.table("csv_lines")), dataset
        )
    )
    is_accepted = col("verdict") == ACCEPTED
    accepted_df = parsed_df.filter(is_accepted).drop("verdict", "line_text")
    rejected_df = parsed_df.filter(~is_accepted).select(
        "file_id", "line_no", col("verdict").alias("reason"), "line_text"
    )
    loaded_df, _ = run_concurrently(
        workspace.spark,
        [
            partial(workspace.publish, f"loaded_{dataset}", accepted_df),
            partial(workspace.publish, f"rejected_{dataset}_lines", rejected_df),
        ],
    )
    return loaded_df
