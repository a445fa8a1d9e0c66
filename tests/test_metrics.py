"""Test evaluation metrics against hand-computed values."""

from pyspark.sql.functions import col

from farelake.models import metrics
from farelake.models.tasks import GENDERS
from farelake.operators.frames import create_small_dataframe
from tests.support import assert_same_rows


def build_confusion_matrix(spark, rows):
    df = create_small_dataframe(spark, rows, "label int, probability double")
    predicted = metrics.predicted_code(col("probability"))
    return metrics.confusion_matrix(df, col("label"), predicted, GENDERS)


def test_regression_errors(spark):
    varied_rows = [
        ("varied", 1, 1),
        ("varied", 2, 2),
        ("varied", 3, 3),
        ("varied", 4, 6),
    ]
    schema = "name string, y double, prediction double"
    df = create_small_dataframe(spark, [*varied_rows, ("flat", 5, 2005)], schema)
    errors = df.groupBy("name").agg(*metrics.regression_errors("y"))
    assert_same_rows(
        errors.withColumn("bar", metrics.normalized_rmse(col("rmse"))),
        [("varied", 1.0, 0.5, 0.2, 0.999), ("flat", 2000.0, 2000.0, None, 0.99)],
    )


def test_confusion_matrix_and_classification_metrics(spark):
    matrix = build_confusion_matrix(spark, [(0, 0.1), (0, 0.5), (0, 0.6), (1, 0.9)])
    assert_same_rows(
        matrix,
        [
            ("female", "female", 2, 3),
            ("female", "male", 1, 3),
            ("male", "female", 0, 1),
            ("male", "male", 1, 1),
        ],
    )
    assert_same_rows(
        metrics.classification_report(matrix, GENDERS),
        [
            ("female", 3, 2, 2, 1.0, 2 / 3, 0.8),
            ("male", 1, 2, 1, 0.5, 1.0, 2 / 3),
            ("accuracy", 4, 4, 3, None, None, 0.75),
            ("macro avg", 4, 4, 3, 0.75, 5 / 6, 11 / 15),
            ("weighted avg", 4, 4, 3, 0.875, 0.75, 23 / 30),
        ],
    )
    summary = metrics.classification_summary(matrix, GENDERS)
    assert_same_rows(summary, [(0.75, 0.75, 5 / 6, 11 / 15, 0.75)])


def test_class_with_no_support_scores_zero(spark):
    report = metrics.classification_report(
        build_confusion_matrix(spark, [(0, 0.2)]), GENDERS
    )
    assert_same_rows(
        report.filter("label = 'male'"), [("male", 0, 0, 0, 0.0, 0.0, 0.0)]
    )
