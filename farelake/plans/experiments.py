"""Model comparison experiments on a shared train/test split, and experiment tracking reports."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from farelake.functions.hashing import TEST_PERCENT
from farelake.models import learners
from farelake.models.evaluation import Learner, fit_and_measure
from farelake.models.features import TrainingSet
from farelake.models.metrics import round_metrics
from farelake.models.model import Model
from farelake.models.served import fit_served_forest, read_training_set
from farelake.models.tasks import GENDER, PRICE
from farelake.models.tracking import EXPERIMENTS, REGISTERED_NAMES, RunLog
from farelake.operators import runs
from farelake.operators.frames import create_small_dataframe
from farelake.session import run_concurrently
from farelake.sources.tables import read_table
from farelake.workspace import Workspace


class RunConfig(NamedTuple):
    """Configuration for one run. The serving random forest is registered regardless of score."""

    run_name: str
    learner: Learner
    register: bool = False


PRICE_RUN_CONFIGS = (
    RunConfig("LinearRegression_Baseline", learners.fit_least_squares),
    RunConfig("RandomForest_n50", learners.fit_small_forest),
    RunConfig("RandomForest_n100_BEST", fit_served_forest, register=True),
    RunConfig("GradientBoosting", learners.fit_boosting),
)
GENDER_RUN_CONFIGS = (
    RunConfig("LogisticRegression_Baseline", learners.fit_logistic),
    RunConfig("RandomForest_Classifier_BEST", fit_served_forest, register=True),
)

_RUN_SCHEMA = "run_name string, experiment string, train_rows bigint, test_rows bigint"


def price_experiments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare four price models, log every run and register the 100-tree random forest."""
    results = run_experiment(
        Workspace.open(spark, data_dir, out_dir),
        read_training_set(spark, data_dir, PRICE),
        PRICE_RUN_CONFIGS,
    )
    metrics_schema = "depth_cap int, rmse double, mae double, r2 double"
    return create_small_dataframe(
        spark, results, f"{_RUN_SCHEMA}, {metrics_schema}, registered_name string"
    )


def gender_experiments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare logistic and random forest gender classifiers, log both and register the forest."""
    results = run_experiment(
        Workspace.open(spark, data_dir, out_dir),
        read_training_set(spark, data_dir, GENDER),
        GENDER_RUN_CONFIGS,
    )
    metrics_schema = (
        "accuracy double, macro_precision double, macro_recall double, macro_f1 double"
    )
    return create_small_dataframe(
        spark, results, f"{_RUN_SCHEMA}, {metrics_schema}, registered_name string"
    )


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logged runs with their parameters and latest metrics, ranked per experiment."""
    return runs.compare_runs(*_read_tracking_tables(spark, data_dir))


def run_setting_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each metric by experiment and logged parameter value."""
    return runs.summarize_params(*_read_tracking_tables(spark, data_dir))


def registered_model_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the model registry with each version's score and the previous version's score."""
    versions_df = runs.build_model_registry(*_read_tracking_tables(spark, data_dir))
    return Workspace.open(spark, data_dir, out_dir).publish(
        "model_registry", versions_df
    )


def run_experiment(
    workspace: Workspace, data: TrainingSet, run_configs: Sequence[RunConfig]
) -> list[dict]:
    """Fit the models concurrently, log the runs to the output directory and return run summaries."""
    started_at = datetime.now(UTC)
    fit_jobs = [
        partial(fit_and_measure, run_config.learner, data) for run_config in run_configs
    ]
    run_log = RunLog(workspace.spark, workspace.out_dir)
    results = []
    for run_config, model in zip(
        run_configs, run_concurrently(workspace.spark, fit_jobs)
    ):
        _log_run(run_log, run_config, model, data, started_at)
        registration_fields = {
            "depth_cap": model.settings.get("max_depth"),
            "registered_name": REGISTERED_NAMES[data.task.name],
        }
        results.append(
            {
                "run_name": run_config.run_name,
                "experiment": EXPERIMENTS[data.task.name],
                **data.sizes,
                **model.metrics,
                **(registration_fields if run_config.register else {}),
            }
        )
    run_log.publish_registry()
    return results


def _log_run(
    run_log: RunLog,
    run_config: RunConfig,
    model: Model,
    data: TrainingSet,
    started_at: datetime,
) -> None:
    params = {
        "features": ",".join(data.task.features),
        "test_size": TEST_PERCENT / 100,
        "training_rows": data.sizes["train_rows"],
    }
    importances = round_metrics(model.importances()) if run_config.register else {}
    importance_metrics = {
        f"importance_{feature}": value for feature, value in importances.items()
    }
    run_log.record(
        run_config.run_name,
        model,
        started_at,
        run_config.register,
        params,
        importance_metrics,
    )


def _read_tracking_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "tracked_runs"),
        read_table(spark, data_dir, "tracked_metrics"),
    )
