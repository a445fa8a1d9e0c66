"""Model evaluation on held-out data."""

from collections.abc import Callable, Iterable
from dataclasses import replace
from functools import partial
from statistics import fmean, pstdev

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from farelake.functions.hashing import TEST, TRAIN
from farelake.models import metrics
from farelake.models.features import TrainingSet
from farelake.models.model import Model
from farelake.models.tasks import Task
from farelake.operators.frames import create_small_dataframe
from farelake.operators.sampling import assign_contiguous_folds, sample_numbered_rows
from farelake.session import run_concurrently
from farelake.sources.storage import stage_as_parquet

FOLDS = 5
FIT_PLOT_POINTS = 500
FIT_PLOT_SCHEMA = (
    "draw int, flight_id bigint, price double, predicted_price double, "
    "min_price double, max_price double"
)

Learner = Callable[[TrainingSet], Model]


def fit_and_measure(learner: Learner, data: TrainingSet) -> Model:
    """Fit on the training split and return the model with its test ``metrics``."""
    model = learner(data)
    test_metrics = compute_metrics(data.task, model.predict(data.test)).first()
    return replace(model, metrics=test_metrics.asDict())


def compute_metrics(task: Task, predictions: DataFrame) -> DataFrame:
    """Return a single row of unrounded metrics for a model's predictions."""
    if task.classes:
        return metrics.classification_summary(
            compute_confusion_matrix(task, predictions), task.classes
        )
    return predictions.agg(*metrics.regression_errors(task.target))


def compute_confusion_matrix(task: Task, predictions: DataFrame) -> DataFrame:
    """Return the confusion matrix for a classifier's predictions."""
    predicted = metrics.predicted_code(col("prediction"))
    return metrics.confusion_matrix(
        predictions, col(task.target), predicted, task.classes
    )


def cross_validate(
    learner: Learner, data: TrainingSet, folds: int = FOLDS
) -> DataFrame:
    """Cross-validate a regressor on contiguous ``flight_id`` ranges and return R-squared per fold.

    Flight IDs increase over time, so this also shows how well a model generalizes across periods.
    """
    folds_df = stage_as_parquet(
        assign_contiguous_folds(data.examples.drop("side"), "flight_id", folds)
    )

    def score_fold(fold: int) -> dict:
        side = when(col("fold") == fold, TEST).otherwise(TRAIN)
        fold_data = data.with_examples(folds_df.withColumn("side", side))
        id_range = fold_data.test.agg(
            F.min("flight_id").alias("first_flight_id"),
            F.max("flight_id").alias("last_flight_id"),
        )
        r2 = fit_and_measure(learner, fold_data).metrics["r2"]
        return {"fold": fold, **fold_data.sizes, **id_range.first().asDict(), "r2": r2}

    spark = folds_df.sparkSession
    scores = run_concurrently(
        spark, [partial(score_fold, fold + 1) for fold in range(folds)], at_once=2
    )
    valid_r2 = [row["r2"] for row in scores if row["r2"] is not None]
    summary = (
        {"mean_r2": fmean(valid_r2), "std_r2": pstdev(valid_r2)} if valid_r2 else {}
    )
    return create_small_dataframe(
        spark,
        [row | summary for row in scores],
        "fold int, train_rows bigint, test_rows bigint, first_flight_id bigint, "
        "last_flight_id bigint, r2 double, mean_r2 double, std_r2 double",
    )


def sample_fit_plot_points(
    model: Model, test_df: DataFrame, num_points: int = FIT_PLOT_POINTS
) -> DataFrame:
    """Sample test flights with replacement, adding predictions and the test set's price range."""
    df = test_df.select("flight_id", "price", *model.task.inputs)
    return model.predict(sample_numbered_rows(df, num_points, replace=True)).select(
        "draw",
        "flight_id",
        "price",
        col("prediction").alias("predicted_price"),
        df.select(F.min("price")).scalar().alias("min_price"),
        df.select(F.max("price")).scalar().alias("max_price"),
    )


def rank_features(spark: SparkSession, models: Iterable[Model]) -> DataFrame:
    """Rank each model's features by ascending importance."""
    ranked = (
        (model.task.name, feature, importance, position)
        for model in models
        for position, (importance, feature) in enumerate(
            sorted((value, name) for name, value in model.importances().items()),
            start=1,
        )
    )
    schema = "task string, feature string, importance double, position int"
    return create_small_dataframe(spark, ranked, schema)
