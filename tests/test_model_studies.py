"""Tests for jobs that train multiple full-size models, evaluated against exact baselines."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from farelake.cli import run_job
from farelake.models.learners import DEPTH_CAP
from farelake.models.model import Model
from farelake.models.tasks import PRICE
from farelake.plans.evaluation import (
    outlier_effect_on_price_model,
    price_cross_validation,
)
from farelake.plans.experiments import (
    gender_experiments,
    price_experiments,
    run_comparison,
)
from farelake.plans.exploration_sql import EXPLORATION_REPORT
from farelake.plans.recommendations_sql import NORMALIZED_RECOMMENDATIONS
from farelake.plans.training import price_boosted_predictions, price_forest_predictions
from farelake.plans.workflows import full_study_run
from tests import exact_fits
from tests.support import (
    assert_matches_sql,
    run_jobs_concurrently,
    stored,
    to_sorted_tuples,
)

JOBS = (
    full_study_run,
    price_cross_validation,
    price_experiments,
    price_boosted_predictions,
    outlier_effect_on_price_model,
    gender_experiments,
    price_forest_predictions,
)


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return {job: tmp_path_factory.mktemp(job.__name__) for job in JOBS}


@pytest.fixture(scope="module")
def result_of(spark, small_data, outputs):
    futures = run_jobs_concurrently(
        JOBS, lambda job: run_job(spark, job, small_data, outputs[job])
    )
    return lambda job: futures[job].result()


@pytest.mark.parametrize("job", [price_forest_predictions, price_boosted_predictions])
def test_tree_models_outperform_least_squares_on_test_set(result_of, small_data, job):
    train, test = exact_fits.load_price_splits(small_data)
    result = result_of(job).to_pandas()
    assert sorted(zip(result.flight_id, result.price)) == sorted(
        zip(test.flight_id, test.price)
    )
    rmse = exact_fits.compute_regression_metrics(result.price, result.predicted_price)[
        "rmse"
    ]
    assert rmse < exact_fits.least_squares_metrics(train, test)["rmse"] / 2


def test_each_cross_validation_fold_outperforms_least_squares(result_of, small_data):
    examples = pd.concat(exact_fits.load_price_splits(small_data)).sort_values(
        "flight_id", ignore_index=True
    )
    folds = result_of(price_cross_validation).to_pandas().sort_values("fold")
    fold_indices = np.array_split(np.arange(len(examples)), 5)
    assert list(folds.test_rows) == [len(indices) for indices in fold_indices]
    for r2, indices in zip(folds.r2, fold_indices):
        assert (
            r2
            > exact_fits.least_squares_metrics(
                examples.drop(indices), examples.loc[indices]
            )["r2"]
        )


def test_outlier_study_compares_raw_and_cleaned_training_sets(result_of, small_data):
    train, test = exact_fits.load_price_splits(small_data)
    q1, q3 = np.quantile(
        stored(small_data, "flights")["price"].drop_null(), [0.25, 0.75]
    )
    inlier_mask = train.price.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    training_sets = {"raw": train, "cleaned": train[inlier_mask]}
    variants = result_of(outlier_effect_on_price_model).to_pandas()
    assert sorted(variants.variant) == sorted(training_sets)
    for row in variants.itertuples():
        linear_metrics = exact_fits.least_squares_metrics(
            training_sets[row.variant], test
        )
        assert (row.train_rows, row.test_rows) == (
            len(training_sets[row.variant]),
            len(test),
        )
        assert (row.linear_rmse, row.linear_mae) == pytest.approx(
            (linear_metrics["rmse"], linear_metrics["mae"])
        )
        assert row.forest_mae <= row.forest_rmse < row.linear_rmse


def test_full_study_output_tables_are_consistent_with_summary(
    result_of, outputs, small_data
):
    price, gender, hotel = to_sorted_tuples(result_of(full_study_run))

    def read_output_table(name):
        return pq.read_table(outputs[full_study_run] / name)

    train, test = exact_fits.load_price_splits(small_data)
    baseline_r2 = exact_fits.least_squares_metrics(train, test)["r2"]
    assert price[1:5] == ("R² Score", len(train), len(test), round(baseline_r2, 4))
    assert price[5] > baseline_r2
    folds = read_output_table("price_cross_validation").to_pandas()
    assert sorted(folds.fold) == [1, 2, 3, 4, 5] and folds.r2.between(0.8, 1).all()
    assert folds.test_rows.sum() == len(train) + len(test)

    train, test = exact_fits.load_gender_splits(small_data)
    assert gender[1:4] == ("Accuracy", len(train), len(test))
    assert gender[4] == pytest.approx(
        exact_fits.logistic_accuracy(train, test), abs=0.005
    )
    correct_count = (
        read_output_table("gender_confusion_matrix")
        .to_pandas()
        .query("actual == predicted")
        .n.sum()
    )
    accuracy = (
        read_output_table("gender_classification_report")
        .to_pandas()
        .set_index("label")
        .f1["accuracy"]
    )
    assert gender[5] == round(correct_count / len(test), 4) == round(accuracy, 4)

    assert hotel == ("Hotel Recommendation", "Precision@5", None, None, None, None)
    assert (
        len(read_output_table("feature_importances")),
        len(read_output_table("actual_vs_predicted")),
    ) == (17, 500)
    assert_matches_sql(
        read_output_table("exploration_report"), EXPLORATION_REPORT, small_data
    )
    assert_matches_sql(
        read_output_table("recommend_hotels"), NORMALIZED_RECOMMENDATIONS, small_data
    )


def test_price_experiment_logs_match_returned_results(
    spark, result_of, outputs, small_data
):
    result = result_of(price_experiments)
    tracking_dir = outputs[price_experiments]
    baseline, *candidates = result.to_pylist()
    expected_metrics = exact_fits.least_squares_metrics(
        *exact_fits.load_price_splits(small_data)
    )
    assert {name: baseline[name] for name in expected_metrics} == pytest.approx(
        expected_metrics
    )
    assert all(candidate["r2"] > baseline["r2"] for candidate in candidates)
    assert to_sorted_tuples(
        result.select(["run_name", "depth_cap", "registered_name"])
    ) == [
        ("GradientBoosting", None, None),
        ("LinearRegression_Baseline", None, None),
        ("RandomForest_n100_BEST", DEPTH_CAP, "FlightPricePredictor"),
        ("RandomForest_n50", None, None),
    ]
    logged = run_comparison(spark, tracking_dir).select(
        "run_name", "experiment", "rmse", "mae", "r2_score"
    )
    assert to_sorted_tuples(logged) == to_sorted_tuples(
        result.select(["run_name", "experiment", "rmse", "mae", "r2"])
    )
    tracked_metrics = stored(tracking_dir, "tracked_metrics").to_pandas()
    importances = tracked_metrics[
        tracked_metrics.metric.str.startswith("importance_")
    ].reading
    assert len(importances) == len(PRICE.features) and importances.equals(
        importances.round(4)
    )
    model_paths = stored(tracking_dir, "tracked_runs")["model_path"].to_pylist()
    assert all(Model.is_saved(spark, path) for path in model_paths)


def test_gender_experiment_logs_match_returned_results(
    spark, result_of, outputs, small_data
):
    result = result_of(gender_experiments)
    tracking_dir = outputs[gender_experiments]
    baseline_accuracy, forest_accuracy = result["accuracy"].to_pylist()
    train, test = exact_fits.load_gender_splits(small_data)
    assert baseline_accuracy == pytest.approx(
        exact_fits.logistic_accuracy(train, test), abs=0.005
    )
    assert forest_accuracy > exact_fits.majority_share(test)
    logged = run_comparison(spark, tracking_dir).select(
        "accuracy", "precision", "recall", "f1_score"
    )
    returned = result.select(
        ["accuracy", "macro_precision", "macro_recall", "macro_f1"]
    )
    assert to_sorted_tuples(logged) == to_sorted_tuples(returned)
    registry = pq.read_table(tracking_dir / "model_registry").select(
        ["registered_name", "version", "score"]
    )
    assert to_sorted_tuples(registry) == [("GenderClassifier", 1, forest_accuracy)]
