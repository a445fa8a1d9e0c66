"""Storage, loading and retraining of the served price and gender random forests."""

import threading
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelake.functions.hashing import TEST, holdout_side
from farelake.models.evaluation import fit_and_measure
from farelake.models.features import TrainingSet
from farelake.models.learners import DEPTH_CAP, fit_forest
from farelake.models.model import Model
from farelake.models.tasks import GENDER, PRICE, Task, task_examples
from farelake.session import run_concurrently
from farelake.sources.storage import join_path
from farelake.sources.tables import read_table
from farelake.workspace import DEPTH_SETTING, Workspace

_writer_locks = {}


def read_examples(spark: SparkSession, data_dir: str, task: Task) -> DataFrame:
    """Read the task's examples from an input directory."""
    return task_examples(task, partial(read_table, spark, data_dir))


def read_training_set(
    spark: SparkSession, data_dir: str, task: Task, stored: bool = True
) -> TrainingSet:
    """Read and featurize the task's examples from an input directory."""
    return TrainingSet.build(task, read_examples(spark, data_dir, task), stored)


def fit_served_forest(data: TrainingSet) -> Model:
    """Fit a forest with the serving hyperparameters. ``DEPTH_SETTING`` overrides the max depth."""
    max_depth = int(data.examples.sparkSession.conf.get(DEPTH_SETTING, str(DEPTH_CAP)))
    return fit_forest(data, max_depth=max_depth)


def model_path(workspace: Workspace, task: Task) -> str:
    """Return the path of the task's served model."""
    return join_path(workspace.model_dir, task.name)


def retrain(workspace: Workspace, data: TrainingSet) -> Model:
    """Fit and evaluate the task's forest, then overwrite the served model."""
    model = fit_and_measure(fit_served_forest, data)
    path = model_path(workspace, data.task)
    with _writer_lock(path):
        model.save(workspace.spark, path)
    return model


def ensure_trained(workspace: Workspace, task: Task) -> str:
    """Train the served model if it does not exist, and return its path."""
    path = model_path(workspace, task)
    with _writer_lock(path):
        if not Model.is_saved(workspace.spark, path):
            retrain(
                workspace, read_training_set(workspace.spark, workspace.data_dir, task)
            )
    return path


def served_model(workspace: Workspace, task: Task) -> Model:
    """Load the served model, training it first if it does not exist."""
    return Model.load(workspace.spark, ensure_trained(workspace, task))


def served_models(workspace: Workspace) -> list[Model]:
    """Load the served price and gender models concurrently."""
    loaders = [partial(served_model, workspace, task) for task in (PRICE, GENDER)]
    return run_concurrently(workspace.spark, loaders)


def held_out_examples(workspace: Workspace, task: Task) -> DataFrame:
    """Return the test split of the task's examples."""
    examples = read_examples(workspace.spark, workspace.data_dir, task)
    return examples.filter(holdout_side(col("flight_id")) == TEST)


def held_out_predictions(workspace: Workspace, model: Model) -> DataFrame:
    """Featurize the test split with the model's own codes and scales, and add ``prediction``."""
    return model.predict(
        model.featurizer.apply(held_out_examples(workspace, model.task))
    )


def _writer_lock(path: str) -> AbstractContextManager:
    """Return the lock that serializes writes to a model path within one application."""
    return _writer_locks.setdefault(path, threading.RLock())
