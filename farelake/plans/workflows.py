"""Multi-stage workflows: daily retraining, the release build and the full study."""

import logging
import time
from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from functools import partial
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, length, lit, size

from farelake.errors import BadInputError
from farelake.functions.hashing import TEST, TRAIN
from farelake.functions.rows import explode_records
from farelake.models import evaluation, learners, metrics
from farelake.models.evaluation import Learner, fit_and_measure
from farelake.models.features import TrainingSet
from farelake.models.metrics import round_metrics
from farelake.models.model import Model
from farelake.models.served import (
    fit_served_forest,
    model_path,
    read_training_set,
    retrain,
    served_models,
)
from farelake.models.serving import score_requests
from farelake.models.tasks import GENDER, GENDERS, PRICE, Task, task_examples
from farelake.operators.frames import create_small_dataframe, union_with_label
from farelake.operators.requests import INCOMPLETE, OK
from farelake.plans.exploration import exploration_report
from farelake.plans.ingestion import record_input_counts, write_cleaned_flights
from farelake.plans.recommendations import recommend_hotels
from farelake.plans.serving import read_requests
from farelake.session import run_concurrently
from farelake.sources.storage import stage_as_parquet, write_text
from farelake.sources.tables import read_inputs
from farelake.workspace import Workspace

MAX_RETRIES = 2
RETRY_DELAY_SETTING = "spark.farelake.retryDelaySeconds"

T = TypeVar("T")
_log = logging.getLogger(__name__)


def daily_retraining(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the inputs, clean the flights, retrain and save both models, and write a report.

    Both models train on raw flights; the cleaned flights are for downstream consumers. Each stage
    overwrites its outputs, so a failed stage is retried independently and a rerun never appends.
    """
    workspace = Workspace.open(spark, data_dir, out_dir)
    inputs, counts = with_retries(_ingest, workspace)
    processed_rows = with_retries(_clean, workspace, inputs["flights"])
    price_metrics, gender_metrics = run_concurrently(
        spark,
        [
            partial(with_retries, _train, workspace, task, inputs)
            for task in (PRICE, GENDER)
        ],
    )
    summary = {
        "flight_rows": counts["flights"],
        "hotel_rows": counts["hotels"],
        "user_rows": counts["users"],
        "processed_rows": processed_rows,
        **price_metrics,
        **gender_metrics,
    }
    with_retries(_write_report, workspace, summary)
    return create_small_dataframe(
        spark,
        [summary],
        "flight_rows bigint, hotel_rows bigint, user_rows bigint, processed_rows bigint, "
        "price_test_rows bigint, gender_test_rows bigint, "
        "rmse double, mae double, r2 double, accuracy double",
    )


def release_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check the served models by replaying all logged requests, then retrain the price model.

    Failed checks are counted and published, but do not block retraining.
    """
    workspace = Workspace.open(spark, data_dir, out_dir)
    checks_by_endpoint = {
        model.task.name: _run_service_checks(workspace, model)
        for model in served_models(workspace)
    }
    checks_df = workspace.publish(
        "release_checks", union_with_label(checks_by_endpoint, "endpoint")
    )
    model = retrain(workspace, read_training_set(spark, data_dir, PRICE))
    metrics_df = create_small_dataframe(
        spark, [round_metrics(model.metrics)], "rmse double, r2 double"
    )
    workspace.publish("release_metrics", metrics_df)
    return checks_df


def full_study_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run exploration, training, evaluation and recommendations, and return a summary."""
    workspace = Workspace.open(spark, data_dir, out_dir)
    (price_model, price_row), (gender_model, gender_row), *_ = run_concurrently(
        spark,
        [
            partial(_study_prices, workspace),
            partial(_study_genders, workspace),
            partial(exploration_report, spark, data_dir, workspace.out_dir),
            lambda: workspace.publish(
                "recommend_hotels", recommend_hotels(spark, data_dir)
            ),
        ],
    )
    workspace.publish(
        "feature_importances",
        evaluation.rank_features(spark, [price_model, gender_model]),
    )
    summary = create_small_dataframe(
        spark,
        [
            {
                "model_type": "Flight Price Regression",
                "key_metric": "R² Score",
                **price_row,
            },
            {
                "model_type": "Gender Classification",
                "key_metric": "Accuracy",
                **gender_row,
            },
            {"model_type": "Hotel Recommendation", "key_metric": "Precision@5"},
        ],
        "model_type string, key_metric string, train_rows bigint, test_rows bigint, "
        "baseline_score double, score double",
    )
    return workspace.publish("study_summary", summary)


def with_retries(stage: Callable[..., T], workspace: Workspace, *arguments: Any) -> T:
    """Run a stage, retrying up to ``MAX_RETRIES`` times on failure.

    Empty or malformed input fails fast because a retry would not help. Missing input is retried
    because it may arrive late.
    """
    delay_seconds = float(workspace.spark.conf.get(RETRY_DELAY_SETTING, "10"))
    for _ in range(MAX_RETRIES):
        try:
            return stage(workspace, *arguments)
        except BadInputError:
            raise
        except Exception:
            _log.exception(
                "Stage %s failed; retrying in %s seconds", stage.__name__, delay_seconds
            )
            time.sleep(delay_seconds)
    return stage(workspace, *arguments)


def _ingest(workspace: Workspace) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Return the inputs and row counts, staging reused tables as Parquet to avoid reparsing."""
    inputs = read_inputs(workspace.spark, workspace.data_dir)
    inputs.update(
        {name: stage_as_parquet(inputs[name]) for name in ("flights", "users")}
    )
    counts = record_input_counts(workspace, inputs).select("table_name", "row_count")
    return inputs, dict(counts.take(len(inputs)))


def _clean(workspace: Workspace, flights: DataFrame) -> int:
    _, counts = write_cleaned_flights(workspace, flights)
    return counts.first().kept_rows


def _train(
    workspace: Workspace, task: Task, inputs: Mapping[str, DataFrame]
) -> dict[str, Any]:
    data = TrainingSet.build(task, task_examples(task, inputs.get))
    data.require(TRAIN, TEST)
    scores = round_metrics(retrain(workspace, data).metrics)
    return {f"{task.name}_test_rows": data.sizes["test_rows"], **scores}


def _write_report(workspace: Workspace, summary: Mapping[str, Any]) -> None:
    lines = (
        f"Daily retraining, finished {datetime.now(UTC):%Y-%m-%d %H:%M:%S} UTC",
        "",
        "Input rows: {flight_rows:,} flights, {hotel_rows:,} hotel bookings, {user_rows:,} users",
        "Cleaned flights: {processed_rows:,}",
        "Price model on {price_test_rows:,} held-out flights: RMSE {rmse}, MAE {mae}, R² {r2}",
        "Gender model on {gender_test_rows:,} held-out examples: accuracy {accuracy}",
        "",
    )
    report = "\n".join(lines).format_map(summary)
    write_text(workspace.spark, workspace.path("retraining_report.txt"), report)


def _run_service_checks(workspace: Workspace, model: Model) -> DataFrame:
    """Count cases and failures for a service's metadata, valid-request and missing-field checks."""
    task, status = model.task, col("status")
    has_required_metadata = size("features") > 0
    if task.classes:
        is_valid_prediction = (
            col("predicted_gender").isin(*GENDERS)
            & col("confidence_percent").isNotNull()
        )
    else:
        is_valid_prediction = col("predicted_price") > 0
        has_required_metadata &= col("metrics.rmse").isNotNull()
    metadata_check = Model.saved_metadata(
        workspace.spark, model_path(workspace, task)
    ).agg(
        lit("metadata").alias("check_name"),
        lit(1).cast("bigint").alias("cases"),
        (count_if(has_required_metadata) == 0).cast("bigint").alias("failures"),
    )
    responses = score_requests(
        model, read_requests(workspace.spark, workspace.data_dir, task)
    )
    request_checks = [
        _check_aggregates("valid", status == OK, is_valid_prediction),
        _check_aggregates("missing_field", status == INCOMPLETE, length("error") > 0),
    ]
    return metadata_check.unionByName(responses.select(explode_records(request_checks)))


def _check_aggregates(
    name: str, case_filter: Column, pass_condition: Column
) -> dict[str, Any]:
    case_count = count_if(case_filter)
    return {
        "check_name": name,
        "cases": case_count,
        "failures": case_count - count_if(case_filter & pass_condition),
    }


def _study_prices(workspace: Workspace) -> tuple[Model, dict[str, Any]]:
    data = read_training_set(workspace.spark, workspace.data_dir, PRICE)
    model = retrain(workspace, data)
    workspace.publish(
        "actual_vs_predicted", evaluation.sample_fit_plot_points(model, data.test)
    )
    workspace.publish(
        "price_cross_validation", evaluation.cross_validate(fit_served_forest, data)
    )
    return model, _compare_to_baseline(model, learners.fit_least_squares, data, "r2")


def _study_genders(workspace: Workspace) -> tuple[Model, dict[str, Any]]:
    data = read_training_set(workspace.spark, workspace.data_dir, GENDER)
    model = retrain(workspace, data)
    confusion_matrix = workspace.publish(
        "gender_confusion_matrix",
        evaluation.compute_confusion_matrix(GENDER, model.predict(data.test)),
    )
    report = metrics.classification_report(confusion_matrix, GENDERS)
    workspace.publish("gender_classification_report", report)
    return model, _compare_to_baseline(model, learners.fit_logistic, data, "accuracy")


def _compare_to_baseline(
    model: Model, baseline: Learner, data: TrainingSet, metric: str
) -> dict[str, Any]:
    scores = {
        "baseline_score": fit_and_measure(baseline, data).metrics[metric],
        "score": model.metrics[metric],
    }
    return {**data.sizes, **round_metrics(scores)}
