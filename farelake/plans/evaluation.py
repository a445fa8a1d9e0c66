"""Model evaluation jobs. Served random forests are loaded, or trained first if they don't exist."""

from functools import partial
from itertools import repeat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from farelake.functions.hashing import TEST
from farelake.functions.rows import explode_records
from farelake.models import evaluation, metrics
from farelake.models.evaluation import fit_and_measure
from farelake.models.features import TrainingSet
from farelake.models.learners import fit_least_squares
from farelake.models.model import Model
from farelake.models.served import (
    fit_served_forest,
    held_out_examples,
    held_out_predictions,
    read_training_set,
    served_model,
    served_models,
)
from farelake.models.tasks import GENDER, GENDERS, PRICE
from farelake.operators.cleaning import Fences
from farelake.operators.frames import create_small_dataframe, union_all
from farelake.session import run_concurrently
from farelake.sources.storage import checkpoint_dataframe
from farelake.sources.tables import read_table
from farelake.workspace import Workspace

# Display names of the price features on the performance page, in feature order.
IMPORTANCE_ITEMS = (
    "from_city",
    "to_city",
    "flight_type",
    "time",
    "distance",
    "agency",
    "month",
    "day_of_week",
)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the least-squares baseline's test errors overall, per flight type and per agency."""
    data = read_training_set(spark, data_dir, PRICE)
    segments = {
        "all": "all",
        "flight_type": col("flight_type"),
        "agency": col("agency"),
    }
    labels = explode_records(
        {"segment": name, "label": label} for name, label in segments.items()
    )
    return (
        fit_least_squares(data)
        .predict(data.test)
        .select("price", "prediction", labels)
        .groupBy("segment", "label")
        .agg(count("*").alias("n"), *metrics.regression_errors("price"))
        .withColumn("normalized_rmse", metrics.normalized_rmse(col("rmse")))
    )


def price_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price random forest's R-squared on five contiguous folds of all valid flights."""
    return evaluation.cross_validate(
        fit_served_forest, read_training_set(spark, data_dir, PRICE)
    )


def outlier_effect_on_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models trained with and without price outliers, evaluated on the full test set."""
    raw = read_training_set(spark, data_dir, PRICE)
    bounds = Fences.exact(read_table(spark, data_dir, "flights"), "price")
    cleaned = raw.with_examples(
        raw.examples.filter((col("side") == TEST) | bounds.admit("price"))
    )

    def evaluate(variant: str, data: TrainingSet) -> tuple:
        models = (
            fit_and_measure(fit, data) for fit in (fit_least_squares, fit_served_forest)
        )
        errors = [model.metrics[name] for model in models for name in ("rmse", "mae")]
        return (variant, *data.sizes.values(), *errors)

    return create_small_dataframe(
        spark,
        run_concurrently(
            spark,
            [partial(evaluate, "raw", raw), partial(evaluate, "cleaned", cleaned)],
        ),
        "variant string, train_rows bigint, test_rows bigint, "
        "linear_rmse double, linear_mae double, forest_rmse double, forest_mae double",
    )


def actual_vs_predicted(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return actual and predicted prices for 500 held-out flights, with the plot's axis range."""
    workspace = Workspace.for_models(spark, data_dir, model_dir)
    test_examples = held_out_examples(workspace, PRICE)
    if test_examples.isEmpty():
        return create_small_dataframe(spark, [], evaluation.FIT_PLOT_SCHEMA)
    model = served_model(workspace, PRICE)
    return evaluation.sample_fit_plot_points(
        model, model.featurizer.apply(test_examples)
    )


def feature_importances(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank the features of both served random forests by impurity-based importance."""
    models = served_models(Workspace.for_models(spark, data_dir, model_dir))
    return evaluation.rank_features(spark, models)


def gender_forest_predictions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the gender model's male probability and predicted label for each held-out example."""
    probability = col("prediction")
    return _predict_gender_holdout(
        Workspace.for_models(spark, data_dir, model_dir)
    ).select(
        "flight_id",
        "age",
        "gender",
        probability.alias("male_probability"),
        metrics.class_label(metrics.predicted_code(probability), GENDERS).alias(
            "predicted_gender"
        ),
    )


def gender_confusion_matrix(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the gender model's confusion matrix on held-out examples."""
    predictions = _predict_gender_holdout(
        Workspace.for_models(spark, data_dir, model_dir)
    )
    return evaluation.compute_confusion_matrix(GENDER, predictions)


def gender_classification_report(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the gender model's precision, recall, F1 and support per class and overall."""
    matrix = gender_confusion_matrix(spark, data_dir, model_dir)
    return metrics.classification_report(matrix, GENDERS)


def model_performance_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the performance page: price errors, gender precision and recall, and importances."""
    workspace = Workspace.open(spark, data_dir, out_dir)
    price_model, gender_model = served_models(workspace)
    importances = create_small_dataframe(
        spark,
        zip(repeat("importance"), IMPORTANCE_ITEMS, price_model.importances().values()),
        "section string, item string, value double",
    )
    sections = run_concurrently(
        spark,
        [
            partial(_build_price_section, workspace, price_model),
            partial(_build_gender_sections, workspace, gender_model),
        ],
    )
    return workspace.publish(
        "model_performance_dashboard", union_all([importances, *sections])
    )


def _predict_gender_holdout(workspace: Workspace) -> DataFrame:
    return held_out_predictions(workspace, served_model(workspace, GENDER))


def _build_price_section(workspace: Workspace, model: Model) -> DataFrame:
    errors = evaluation.compute_metrics(
        PRICE, held_out_predictions(workspace, model)
    ).withColumns(
        {
            "normalized_rmse": metrics.normalized_rmse(col("rmse")),
            "section": lit("price"),
        }
    )
    return errors.unpivot("section", None, "item", "value")


def _build_gender_sections(workspace: Workspace, model: Model) -> DataFrame:
    matrix = evaluation.compute_confusion_matrix(
        GENDER, held_out_predictions(workspace, model)
    )
    report = checkpoint_dataframe(metrics.classification_report(matrix, GENDERS))
    label = col("label")
    section = when(label.isin(*GENDERS), label).otherwise("gender")
    section_metrics = report.withColumn("section", section)
    class_metrics = section_metrics.filter(label.isin(*GENDERS, "macro avg"))
    accuracy = section_metrics.filter(label == "accuracy")
    return class_metrics.unpivot(
        "section", ["precision", "recall"], "item", "value"
    ).unionByName(
        accuracy.select("section", label.alias("item"), col("f1").alias("value"))
    )
