"""Test baselines against exact solutions and tree models against baselines on held-out data."""

from functools import partial

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from farelake.functions.hashing import holdout_side
from farelake.models import learners
from farelake.models.evaluation import cross_validate, fit_and_measure
from farelake.models.features import TrainingSet, fit_scales
from farelake.models.model import Model
from farelake.models.served import read_examples, read_training_set
from farelake.models.tasks import GENDER, PRICE, gender_examples, valid_flights
from farelake.operators.frames import create_small_dataframe
from farelake.plans import evaluation, features, features_sql, training
from farelake.sources.tables import read_table
from tests import exact_fits
from tests.support import (
    assert_same_rows,
    inject_manifest_write_failure,
    make_dataframe,
    run_sql,
    to_sorted_tuples,
)

fit_small_forest = partial(learners.fit_forest, trees=5, max_depth=4)


@pytest.fixture(params=["small_data", "awkward_data"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def flights(spark, awkward_data):
    return read_table(spark, awkward_data, "flights")


def test_least_squares_coefficients(spark, folder):
    train, _ = exact_fits.load_price_splits(folder)
    terms = training.price_linear_model(spark, folder).collect()
    assert [row.term for row in terms] == ["intercept", *PRICE.features]
    assert [row.coefficient for row in terms] == pytest.approx(
        exact_fits.fit_least_squares(train)
    )
    assert {row.train_rows for row in terms} == {len(train)}


def test_least_squares_handles_constant_and_collinear_features(flights):
    degenerate = flights.withColumns(
        {"agency": lit("North"), "distance": col("duration") * 4}
    )
    data = TrainingSet.build(PRICE, valid_flights(degenerate))
    expected = exact_fits.least_squares_metrics(
        data.train.toPandas(), data.test.toPandas()
    )
    actual = fit_and_measure(learners.fit_least_squares, data).metrics
    assert actual["rmse"] == pytest.approx(expected["rmse"], rel=1e-5)


def test_logistic_coefficients(spark, folder):
    train, _ = exact_fits.load_gender_splits(folder)
    terms = training.gender_logistic_model(spark, folder).toPandas()
    assert list(terms.term) == ["intercept", *GENDER.inputs]
    assert list(terms.coefficient) == pytest.approx(
        exact_fits.fit_logistic(train), abs=1e-3
    )
    assert list(terms.odds_ratio) == pytest.approx(list(np.exp(terms.coefficient)))
    assert set(terms.train_rows) == {len(train)}


def test_logistic_fit_does_not_persist_or_checkpoint_input(
    spark, awkward_data, monkeypatch
):
    data = read_training_set(spark, awkward_data, GENDER)
    for name in ("checkpoint", "persist"):
        monkeypatch.setattr(
            type(data.examples), name, lambda *_: pytest.fail("rows were copied")
        )
    (member,) = learners.fit_logistic(data).members
    expected = exact_fits.fit_logistic(exact_fits.load_gender_splits(awkward_data)[0])
    assert [member.intercept, *member.coefficients] == pytest.approx(expected, abs=1e-3)


def test_baseline_errors_per_segment(spark, small_data):
    train, test = exact_fits.load_price_splits(small_data)
    groups = {"all": [test]}
    for segment in ("flight_type", "agency"):
        groups[segment] = [pdf for _, pdf in test.groupby(f"{segment}_enc")]
    weights = exact_fits.fit_least_squares(train)
    expected = [
        (
            segment,
            len(pdf),
            np.abs(pdf.price - exact_fits.design_matrix(pdf, PRICE) @ weights).mean(),
        )
        for segment, segment_groups in groups.items()
        for pdf in segment_groups
    ]
    result = evaluation.regression_metrics(spark, small_data)
    assert_same_rows(result.select("segment", "n", "mae"), expected)
    overall = result.where("segment = 'all'").select("rmse", "mae", "r2").first()
    assert overall.asDict() == pytest.approx(
        exact_fits.least_squares_metrics(train, test)
    )


def make_synthetic_flights(spark, num_rows, **overrides):
    """Build flights from default values, computing overridden columns from the flight ID."""
    defaults = dict(
        origin="Aru", destination="Port", flight_type="economic", agency="North"
    )
    defaults |= dict(
        user_code=1, price=500.0, duration=1.0, distance=400.0, trip_date="1/2/2021"
    )
    rows = (
        defaults
        | {"flight_id": flight_id}
        | {name: fn(flight_id) for name, fn in overrides.items()}
        for flight_id in range(num_rows)
    )
    return make_dataframe(spark, "flights", rows)


def distinct_predictions(model, data):
    return [
        row[0]
        for row in to_sorted_tuples(
            model.predict(data.test).select("prediction").distinct()
        )
    ]


def test_forest_predicts_mean_price_for_identical_features(spark):
    flights = make_synthetic_flights(
        spark, 5000, price=lambda flight_id: 1000.0 + flight_id % 2
    )
    data = TrainingSet.build(PRICE, valid_flights(flights))
    (prediction,) = distinct_predictions(learners.fit_forest(data), data)
    assert prediction == pytest.approx(1000.5, abs=0.05)


def test_forest_recovers_prices_determined_by_flight_type(spark):
    prices = [1000 + 1e-8, 1100.0, 1200.0]
    flights = make_synthetic_flights(
        spark,
        30_000,
        flight_type=lambda n: f"type {n % 3}",
        price=lambda n: prices[n % 3],
    )
    data = TrainingSet.build(PRICE, valid_flights(flights))
    assert distinct_predictions(learners.fit_forest(data), data) == pytest.approx(
        prices, abs=1e-9
    )


def test_forest_probabilities_match_class_proportions_in_large_groups(spark):
    flights = make_synthetic_flights(
        spark,
        60_000,
        price=lambda n: 100.0 + n % 20,
        user_code=lambda n: int(n // 20 % 10 > 0),
    )
    users = make_dataframe(spark, "users", [(0, "female", 40), (1, "male", 40)])
    data = TrainingSet.build(GENDER, gender_examples(flights, users))
    probabilities = distinct_predictions(learners.fit_forest(data), data)
    assert (min(probabilities), max(probabilities)) == pytest.approx(
        (0.9, 0.9), abs=0.015
    )


def test_boosting_step_scales_residual_by_learning_rate(spark):
    flights = make_synthetic_flights(
        spark,
        4000,
        flight_type=lambda n: f"type {n % 2}",
        agency=lambda n: f"agency {n // 2 % 2}",
        price=lambda n: 1000.0 * (n % 2) + 100 * (n // 2 % 2),
    )
    data = TrainingSet.build(PRICE, valid_flights(flights))
    model = learners.fit_boosting(data, trees=2, max_depth=1)
    # The first stump predicts 50 and 1050, leaving residuals of +/-50; the second adds 10% of that.
    assert distinct_predictions(model, data) == pytest.approx(
        [45, 55, 1045, 1055], abs=1.5
    )


def test_boosting_aggregates_identical_features_without_changing_predictions(
    spark, monkeypatch
):
    flights = make_synthetic_flights(
        spark,
        2000,
        flight_type=lambda n: f"type {n % 3}",
        agency=lambda n: f"agency {n % 4}",
        price=lambda n: 1000.0 * (n % 3) + 90 * (n % 4) ** 2 + n / 7,
    )
    data = TrainingSet.build(PRICE, valid_flights(flights))
    fit = GBTRegressor.fit
    row_counts = []

    def count_rows_and_fit(estimator, df):
        row_counts.append(df.count())
        return fit(estimator, df)

    monkeypatch.setattr(GBTRegressor, "fit", count_rows_and_fit)
    unaggregated = distinct_predictions(
        learners.fit_boosting(data, trees=3, max_depth=2), data
    )
    monkeypatch.setattr(learners, "ROWS_PER_TASK", 1000)
    aggregated = distinct_predictions(
        learners.fit_boosting(data, trees=3, max_depth=2), data
    )
    assert row_counts == [data.sizes["train_rows"], 12]
    assert aggregated == pytest.approx(unaggregated, rel=1e-9)


def test_forest_is_independent_of_partitioning_parallelism_and_test_labels(
    flights, configure, monkeypatch
):
    monkeypatch.setattr(learners, "ROWS_PER_TASK", 300)
    is_test = holdout_side(col("flight_id")) == "test"
    altered_price = col("price") * when(is_test, 9).otherwise(1)
    altered_df = flights.repartition(7).withColumn("price", altered_price)
    predictions = []
    for df, parallelism in ((flights, 2), (altered_df, 13)):
        configure("spark.sql.shuffle.partitions", parallelism)
        monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", parallelism)
        data = TrainingSet.build(PRICE, valid_flights(df))
        scored_df = fit_small_forest(data).predict(data.test)
        predictions.append(
            to_sorted_tuples(scored_df.select("flight_id", "prediction"))
        )
    assert predictions[0] == predictions[1]


def test_weighted_cells_preserve_train_row_count_and_label_sum(flights):
    data = TrainingSet.build(PRICE, valid_flights(flights))
    with learners.weighted_cells(data) as aggregated_df:
        assert aggregated_df.count() < data.sizes["train_rows"]
        totals = aggregated_df.agg(F.sum("weight"), F.sum(col("weight") * col("label")))
        assert_same_rows(totals, data.train.agg(count("*"), F.sum("price")))


def test_constant_feature_has_zero_importance(flights):
    data = TrainingSet.build(
        PRICE, valid_flights(flights.withColumn("agency", lit("North")))
    )
    model = fit_small_forest(data)
    assert sum(member.getNumTrees for member in model.members) == 5
    assert model.importances()["agency_enc"] == 0
    assert sum(model.importances().values()) == pytest.approx(1)


def test_single_class_fails_logistic_regression_but_not_forest(
    spark, awkward_data, flights
):
    female_users = read_table(spark, awkward_data, "users").where("gender = 'female'")
    data = TrainingSet.build(GENDER, gender_examples(flights, female_users))
    with pytest.raises(ValueError, match="both female and male"):
        learners.fit_logistic(data)
    assert fit_and_measure(fit_small_forest, data).metrics["accuracy"] == 1


def test_training_raises_on_empty_train_split(spark, empty_data):
    with pytest.raises(ValueError, match="train side of the price examples is empty"):
        training.train_price_model(spark, empty_data)


def test_scaling_uses_population_standard_deviation(spark):
    df = create_small_dataframe(
        spark, [(1, 0.1), (2, 0.1), (3, 0.1)], "varied int, constant double"
    )
    scales = fit_scales(df, ("varied", "constant"))
    assert scales["varied"] == pytest.approx((2, (2 / 3) ** 0.5))
    assert scales["constant"] == (0.1, 1)


def test_saved_label_codes_match_reference_sql(spark, awkward_data, tmp_path):
    features.label_codes(spark, awkward_data, tmp_path)
    saved_df = spark.read.parquet(str(tmp_path / "label_codes"))
    expected = run_sql(features_sql.LABEL_CODES, awkward_data)
    assert_same_rows(saved_df.select(expected.column_names), expected)


def test_saved_scaling_parameters_are_fitted_on_train_split(
    spark, small_data, tmp_path
):
    features.scaled_gender_features(spark, small_data, tmp_path)
    pdf = run_sql(features_sql.GENDER_TRAINING_SET, small_data).to_pandas()
    train = pdf[pdf.side == "train"]
    expected = [
        (name, train[name].mean(), train[name].std(ddof=0)) for name in GENDER.features
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "gender_scales")), expected)


def test_model_save_and_load_preserves_predictions(
    spark, awkward_data, tmp_path, any_scale
):
    data = read_training_set(spark, awkward_data, GENDER)
    model = fit_and_measure(fit_small_forest, data)
    model.save(spark, str(tmp_path))
    reloaded = Model.load(spark, str(tmp_path))
    assert (reloaded.metrics, reloaded.settings) == (model.metrics, model.settings)
    examples = read_examples(spark, awkward_data, GENDER)
    assert to_sorted_tuples(
        reloaded.score(examples).select("flight_id", "prediction")
    ) == to_sorted_tuples(model.predict(data.rows).select("flight_id", "prediction"))


def test_large_vocabulary_is_collected_only_on_demand(
    spark, flights, tmp_path, any_scale
):
    data = TrainingSet.build(PRICE, valid_flights(flights))
    learners.fit_least_squares(data).save(spark, str(tmp_path))
    assert any(tmp_path.glob("*/metadata")) == data.featurizer.codes.is_small
    origins = sorted(
        {row.origin for row in valid_flights(flights).select("origin").collect()}
    )
    assert Model.saved_metadata(spark, str(tmp_path)).first().from_cities == origins


def test_interrupted_save_preserves_previous_model(spark, flights, tmp_path):
    data = TrainingSet.build(PRICE, valid_flights(flights))
    path = str(tmp_path)
    linear = learners.fit_least_squares(data)
    forest = fit_small_forest(data)
    with pytest.raises(FileNotFoundError, match="no complete model"):
        Model.load(spark, path)
    linear.save(spark, path)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("farelake.models.model.write_metadata", lambda *_: 1 / 0)
        forest.save(spark, path)
    assert Model.load(spark, path).settings == linear.settings
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        inject_manifest_write_failure(patch)
        forest.save(spark, path)
    assert Model.load(spark, path).settings == linear.settings
    forest.save(spark, path)
    assert Model.load(spark, path).settings == forest.settings


def test_actual_vs_predicted_is_empty_without_test_rows(spark, empty_data):
    assert evaluation.actual_vs_predicted(spark, empty_data).count() == 0


def test_cross_validation_reports_out_of_fold_scores(spark, small_data):
    deduped_df = valid_flights(read_table(spark, small_data, "flights")).dropDuplicates(
        ["flight_id"]
    )
    data = TrainingSet.build(PRICE, deduped_df)
    pdf = data.rows.toPandas().sort_values("flight_id", ignore_index=True)
    expected = []
    for fold, test_indices in enumerate(
        np.array_split(np.arange(len(pdf)), 3), start=1
    ):
        train = pdf.drop(test_indices)
        test = pdf.loc[test_indices]
        r2 = exact_fits.least_squares_metrics(train, test)["r2"]
        expected.append(
            (fold, len(train), len(test), *test.flight_id.agg(["min", "max"]), r2)
        )
    scores = [row[-1] for row in expected]
    assert_same_rows(
        cross_validate(learners.fit_least_squares, data, folds=3),
        [(*row, np.mean(scores), np.std(scores)) for row in expected],
    )
