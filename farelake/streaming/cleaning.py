"""Streaming validation and cleaning of flight records."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from farelake.operators.cleaning import (
    KEPT,
    Fences,
    validate_flights,
    filter_valid_flights,
)
from farelake.operators.frames import union_all
from farelake.sources.storage import read_text, write_text
from farelake.streaming.runner import read_stream, run_stream
from farelake.streaming.sinks import AppendTable
from farelake.workspace import Workspace


def stream_flight_cleaning(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append flights to the cleaned or quarantine table and return their validation results."""
    workspace = Workspace.open(spark, data_dir, out_dir)
    validated_df = validate_flights(
        read_stream(workspace, "flights"), _load_or_compute_fences(workspace)
    )
    cleaned_table = AppendTable(
        spark,
        workspace.path("streamed_flights"),
        filter_valid_flights(validated_df).schema,
    )
    quarantine_table = AppendTable(
        spark, workspace.path("quarantined_flights"), validated_df.schema
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        cleaned_table.append(filter_valid_flights(batch_df), batch_id)
        quarantine_table.append(batch_df.filter(col("verdict") != KEPT), batch_id)

    run_stream(workspace, "flight_cleaning", validated_df, route_batch)
    results_df = union_all(
        [cleaned_table.read().withColumn("verdict", lit(KEPT)), quarantine_table.read()]
    )
    return results_df.select(
        "flight_id", "price", "verdict", "trip_date", "month", "dayofweek"
    )


def _load_or_compute_fences(workspace: Workspace) -> Fences:
    """Load the saved IQR price fences, or compute them from the flights currently available.

    The fences are persisted so that outlier detection stays consistent across restarts.
    """
    path = workspace.path("price_fences.json")
    fences_json = read_text(workspace.spark, path)
    if fences_json:
        return Fences(**json.loads(fences_json))
    fences = Fences.exact(workspace.table("flights"), "price")
    if fences.q1 is not None:
        write_text(workspace.spark, path, json.dumps(asdict(fences)))
    return fences
