"""Training jobs for the two served random forests, their baselines and challenger models."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelake.functions.hashing import TEST, TRAIN
from farelake.models import learners
from farelake.models.features import TrainingSet
from farelake.models.metadata import read_metadata, write_metadata
from farelake.models.metrics import round_metrics
from farelake.models.model import Model
from farelake.models.served import ensure_trained, read_training_set, retrain
from farelake.models.tasks import GENDER, PRICE, Task
from farelake.operators.frames import create_small_dataframe, union_with_label
from farelake.session import run_concurrently
from farelake.workspace import Workspace

_FOREST_SCHEMA = "train_rows bigint, test_rows bigint, trees int, depth_cap int"


def train_price_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the price random forest, evaluate it on the test set and replace the served model."""
    data = read_training_set(spark, data_dir, PRICE)
    data.require(TRAIN, TEST)
    model = retrain(Workspace.open(spark, data_dir, out_dir), data)
    scores = round_metrics(model.metrics)
    return create_small_dataframe(
        spark,
        [
            (
                *_get_forest_metadata(model, data),
                scores["rmse"],
                scores["mae"],
                scores["r2"],
            )
        ],
        f"{_FOREST_SCHEMA}, rmse double, mae double, r2 double",
    )


def train_gender_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the gender random forest, evaluate it on the test set and replace the served model."""
    data = read_training_set(spark, data_dir, GENDER)
    model = retrain(Workspace.open(spark, data_dir, out_dir), data)
    scores = (model.metrics["majority_share"], round_metrics(model.metrics)["accuracy"])
    return create_small_dataframe(
        spark,
        [(*_get_forest_metadata(model, data), *scores)],
        f"{_FOREST_SCHEMA}, majority_share double, accuracy double",
    )


def model_metadata(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each served model's feature order, vocabularies and metrics as a JSON document.

    Model artifact paths change with every retraining, so services read ``models/TASK/metadata``.
    """
    workspace = Workspace.open(spark, data_dir, out_dir)

    def publish_metadata(task: Task) -> DataFrame:
        model_dir = workspace.path("models", task.name)
        write_metadata(
            Model.saved_metadata(spark, ensure_trained(workspace, task)), model_dir
        )
        return read_metadata(spark, model_dir)

    price_df, gender_df = run_concurrently(
        spark, [partial(publish_metadata, task) for task in (PRICE, GENDER)]
    )
    metadata_df = union_with_label(
        {"regression": price_df, "classification": gender_df}, "task"
    )
    return metadata_df.select("*", "metrics.*").drop("metrics")


def price_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the least-squares price baseline and return its coefficients."""
    data = read_training_set(spark, data_dir, PRICE)
    coefficients = _get_coefficients(learners.fit_least_squares(data))
    return create_small_dataframe(
        spark,
        (
            (term, value, data.sizes["train_rows"])
            for term, value in coefficients.items()
        ),
        "term string, coefficient double, train_rows bigint",
    )


def gender_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the regularized logistic gender baseline and return its coefficients and odds ratios."""
    data = read_training_set(spark, data_dir, GENDER)
    coefficients = _get_coefficients(learners.fit_logistic(data))
    return create_small_dataframe(
        spark,
        (
            (term, value, math.exp(value), data.sizes["train_rows"])
            for term, value in coefficients.items()
        ),
        "term string, coefficient double, odds_ratio double, train_rows bigint",
    )


def price_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set prices with the smaller random forest (50 trees, max depth 10)."""
    data = read_training_set(spark, data_dir, PRICE)
    return _predict_price_holdout(learners.fit_small_forest(data), data)


def price_boosted_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set prices with 100 gradient-boosted trees."""
    data = read_training_set(spark, data_dir, PRICE)
    return _predict_price_holdout(learners.fit_boosting(data), data)


def _get_forest_metadata(model: Model, data: TrainingSet) -> tuple[int, ...]:
    return (
        *data.sizes.values(),
        model.settings["n_estimators"],
        model.settings["max_depth"],
    )


def _get_coefficients(model: Model) -> dict[str, float]:
    (linear_model,) = model.members
    coefficients = dict(zip(model.task.inputs, linear_model.coefficients.toArray()))
    return {"intercept": linear_model.intercept, **coefficients}


def _predict_price_holdout(model: Model, data: TrainingSet) -> DataFrame:
    return model.predict(data.test).select(
        "flight_id", "price", col("prediction").alias("predicted_price")
    )
