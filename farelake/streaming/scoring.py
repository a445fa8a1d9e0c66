"""Streaming model scoring and hotel recommendations."""

import itertools
from datetime import UTC, datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from farelake.models.evaluation import fit_and_measure
from farelake.models.model import Model
from farelake.models.served import fit_served_forest, read_training_set, served_model
from farelake.models.serving import score_requests, with_percent_columns
from farelake.models.tasks import GENDER, PRICE, Task
from farelake.models.tracking import REGISTERED_NAMES, RunLog
from farelake.operators.recommender import RawScoreIndex, Recommender, with_trip_cost
from farelake.streaming.runner import read_stream, run_stream
from farelake.streaming.sinks import AppendTable
from farelake.workspace import Workspace

_RECOMMENDATION_SCHEMA = (
    "request_id bigint, rank int, hotel_name string, "
    "avg_price double, score double, trip_cost double"
)


def stream_price_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the price request stream, loading the served model once."""
    return _serve_model(Workspace.open(spark, data_dir, out_dir), PRICE)


def stream_gender_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the gender request stream, loading the served model once."""
    return with_percent_columns(
        _serve_model(Workspace.open(spark, data_dir, out_dir), GENDER)
    )


def register_price_version(
    spark: SparkSession, data_dir: str, out_dir: str
) -> DataFrame:
    """Retrain the price forest, register it as the next version and return the model registry."""
    started_at = datetime.now(UTC)
    model = fit_and_measure(
        fit_served_forest, read_training_set(spark, data_dir, PRICE)
    )
    run_log = RunLog(spark, out_dir)
    run_log.record("Retraining", model, started_at, register=True)
    return run_log.versions()


def stream_versioned_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score new price requests with the latest registered model and tag them with its version.

    To deploy a new model, stop this stream, register a version and restart the stream. Existing
    responses are not rescored. If no version is registered, an initial one is trained.
    """
    workspace = Workspace.open(spark, data_dir, out_dir)
    run_log = RunLog(spark, workspace.out_dir)
    model_name = REGISTERED_NAMES[PRICE.name]
    latest = run_log.latest(model_name)
    if latest is None:
        register_price_version(spark, data_dir, workspace.out_dir)
        latest = run_log.latest(model_name)
    version, model_path = latest
    return _score_request_stream(
        workspace,
        "versioned_price_responses",
        Model.load(spark, model_path),
        model_version=version,
    ).select("request_id", "status", "model_version", "predicted_price")


def stream_hotel_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Generate hotel recommendations, including trip cost, for a stream of searches.

    The first micro-batch, which contains the backlog, is scored directly against the bookings. If
    more follow, the bookings are indexed once and the cached index is reused without rescanning.
    """
    workspace = Workspace.open(spark, data_dir, out_dir)
    bookings_df = workspace.table("hotels")
    name = "streamed_recommendations"
    table = AppendTable(
        spark, workspace.path(name), StructType.fromDDL(_RECOMMENDATION_SCHEMA)
    )
    batch_counter = itertools.count()
    get_index = cache(lambda: RawScoreIndex.build(bookings_df))

    def write_recommendations(searches_df: DataFrame, batch_id: int) -> None:
        if next(batch_counter) == 0:
            recommendations_df = Recommender.from_bookings(
                searches_df, bookings_df
            ).by_raw_score()
        else:
            recommendations_df = get_index().answer(searches_df)
        table.append(
            with_trip_cost(recommendations_df).select(*table.schema.names), batch_id
        )

    run_stream(
        workspace, name, read_stream(workspace, "hotel_requests"), write_recommendations
    )
    return table.read()


def _serve_model(workspace: Workspace, task: Task) -> DataFrame:
    model = served_model(workspace, task)
    return _score_request_stream(workspace, f"streamed_{task.name}_responses", model)


def _score_request_stream(
    workspace: Workspace, name: str, model: Model, **tags: int
) -> DataFrame:
    """Append the model's responses to the table ``name``, adding ``tags`` as literal columns.

    Scoring needs no shuffle, so each micro-batch writes one file per input split.
    """
    responses_df = score_requests(
        model, read_stream(workspace, f"{model.task.name}_requests")
    )
    tagged_df = responses_df.select(
        "*", *(lit(value).alias(tag) for tag, value in tags.items())
    )
    table = AppendTable(workspace.spark, workspace.path(name), tagged_df.schema)
    run_stream(workspace, name, tagged_df, table.append)
    return table.read()
