"""Evaluation metrics for prediction DataFrames, each computed in a single aggregation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    get,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from farelake.functions.numbers import ratio_or_zero
from farelake.functions.rows import explode_records, null

REPORT_DECIMALS = 4
# The dashboard normalizes RMSE by this dollar amount and shows a fixed bar at or above it.
RMSE_SCALE, OFF_SCALE_BAR = 1000, 0.99

_COUNTS = ("support", "predicted", "correct")
_RATES = ("precision", "recall", "f1")


def regression_errors(actual: str, predicted: str = "prediction") -> list[Column]:
    """Return ``rmse``, ``mae`` and ``r2`` aggregates; ``r2`` is null if ``actual`` is constant."""
    error = col(actual) - col(predicted)
    mse = avg(error * error)
    r2 = when(F.min(actual) < F.max(actual), 1 - try_divide(mse, var_pop(actual)))
    return [sqrt(mse).alias("rmse"), avg(F.abs(error)).alias("mae"), r2.alias("r2")]


def normalized_rmse(rmse: Column) -> Column:
    """Normalize RMSE for display next to R-squared on the dashboard."""
    return when(rmse >= RMSE_SCALE, OFF_SCALE_BAR).otherwise(1 - rmse / RMSE_SCALE)


def predicted_code(probability: Column) -> Column:
    """Convert the positive-class probability to a binary class code; ties resolve to 0."""
    return (probability > 0.5).cast("int")


def class_label(code: Column, classes: Sequence[str]) -> Column:
    """Map a class code to its label."""
    return get(lit(list(classes)), code)


def confusion_matrix(
    df: DataFrame, actual: Column, predicted: Column, classes: Sequence[str]
) -> DataFrame:
    """Count rows per ``actual`` and ``predicted`` class from class codes, including zero counts."""
    return df.select(
        explode_records(
            {
                "actual": actual_label,
                "predicted": predicted_label,
                "n": count_if(
                    (actual == actual_index) & (predicted == predicted_index)
                ),
                "actual_total": count_if(actual == actual_index),
            }
            for actual_index, actual_label in enumerate(classes)
            for predicted_index, predicted_label in enumerate(classes)
        )
    )


def classification_report(matrix: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return per-class counts, precision, recall and F1, plus accuracy and macro/weighted means."""
    per_class = {label: _class_metrics(label) for label in classes}
    all_stats = list(per_class.values())
    totals = {name: sum(stats[name] for stats in all_stats) for name in _COUNTS}
    accuracy = ratio_or_zero(totals["correct"], totals["support"])
    summaries = {
        "accuracy": {
            "precision": null("double"),
            "recall": null("double"),
            "f1": accuracy,
        },
        "macro avg": {
            name: sum(stats[name] for stats in all_stats) / len(classes)
            for name in _RATES
        },
        "weighted avg": {
            name: ratio_or_zero(
                sum(stats[name] * stats["support"] for stats in all_stats),
                totals["support"],
            )
            for name in _RATES
        },
    }
    return matrix.select(
        explode_records(
            [
                *({"label": label, **stats} for label, stats in per_class.items()),
                *(
                    {"label": label, **totals, **rates}
                    for label, rates in summaries.items()
                ),
            ]
        )
    )


def classification_summary(matrix: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return one row with accuracy, macro averages and the majority-class baseline accuracy."""
    report = classification_report(matrix, classes)
    label = col("label")
    is_macro = label == "macro avg"
    class_support = when(label.isin(*classes), col("support"))
    return report.agg(
        F.max(when(label == "accuracy", col("f1"))).alias("accuracy"),
        *(F.max(when(is_macro, col(name))).alias(f"macro_{name}") for name in _RATES),
        try_divide(F.max(class_support), F.sum(class_support)).alias("majority_share"),
    )


def round_metrics(metrics: Mapping[str, float | None]) -> dict[str, float | None]:
    """Round metrics to ``REPORT_DECIMALS`` places, preserving None values."""
    return {
        name: None if value is None else round(value, REPORT_DECIMALS)
        for name, value in metrics.items()
    }


def _class_metrics(label: str) -> dict[str, Column]:
    is_actual = col("actual") == label
    is_predicted = col("predicted") == label
    support, predicted, correct = (
        F.sum(when(condition, col("n")).otherwise(0))
        for condition in (is_actual, is_predicted, is_actual & is_predicted)
    )
    return {
        "support": support,
        "predicted": predicted,
        "correct": correct,
        "precision": ratio_or_zero(correct, predicted),
        "recall": ratio_or_zero(correct, support),
        "f1": ratio_or_zero(2 * correct, predicted + support),
    }
