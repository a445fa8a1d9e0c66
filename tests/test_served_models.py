"""Tests for jobs that use the two served random forests, trained once with the serving configuration."""

import json
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import avg, lit

from farelake.cli import run_job
from farelake.models.learners import DEPTH_CAP
from farelake.models.served import read_examples, served_model
from farelake.models.serving import OFFER_COLUMNS, score_requests
from farelake.models.tasks import GENDER, PRICE, valid_flights
from farelake.plans import (
    evaluation,
    features_sql,
    serving,
    serving_sql,
    training,
    workflows,
)
from farelake.sources.manifests import read_manifest
from farelake.sources.tables import read_table
from farelake.streaming import scoring
from farelake.workspace import Workspace
from tests import exact_fits
from tests.support import (
    assert_same_rows,
    append_parquet_file,
    make_dataframe,
    make_timestamp,
    run_sql,
    stored,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def served(spark, small_data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("served")
    return SimpleNamespace(
        out=output_dir,
        run=lambda job, data_dir=small_data: run_job(spark, job, data_dir, output_dir),
        price=training.train_price_model(spark, small_data, output_dir).first(),
        gender=training.train_gender_model(spark, small_data, output_dir).first(),
    )


@pytest.fixture(scope="module")
def price_answers(served):
    return served.run(serving.score_price_requests).toArrow()


@pytest.fixture(scope="module")
def gender_predictions(served):
    return served.run(evaluation.gender_forest_predictions).toPandas()


def test_price_forest_outperforms_least_squares(served, small_data):
    train, test = exact_fits.load_price_splits(small_data)
    assert served.price[:4] == (len(train), len(test), 100, DEPTH_CAP)
    assert served.price.mae <= served.price.rmse
    assert served.price.r2 > max(
        0.9, exact_fits.least_squares_metrics(train, test)["r2"]
    )


def test_gender_forest_outperforms_majority_class_baseline(served, small_data):
    train, test = exact_fits.load_gender_splits(small_data)
    assert served.gender[:4] == (len(train), len(test), 100, DEPTH_CAP)
    assert served.gender.majority_share == pytest.approx(
        exact_fits.majority_share(test)
    )
    assert served.gender.accuracy > served.gender.majority_share


def test_metadata_matches_saved_models(served, small_data):
    metadata_by_task = {
        row.task: row for row in served.run(training.model_metadata).collect()
    }
    label_codes = (
        run_sql(features_sql.LABEL_CODES, small_data).to_pandas().sort_values("code")
    )
    for task, task_type in (("price", "regression"), ("gender", "classification")):
        metadata = metadata_by_task[task_type]
        labels = label_codes[label_codes.task == task].groupby("field").label.agg(list)
        assert list(metadata[2:7]) == [
            labels.get(field) for field in (*OFFER_COLUMNS, "gender")
        ]
    assert metadata_by_task["regression"].features[2:4] == ["flightType_enc", "time"]
    assert metadata_by_task["regression"][7:] == (*served.price[4:], None)
    assert metadata_by_task["classification"][7:] == (
        None,
        None,
        None,
        served.gender.accuracy,
    )
    (metadata_path,) = served.out.glob("models/gender/metadata/*.json")
    assert json.loads(metadata_path.read_bytes())["metrics"] == {
        "accuracy": served.gender.accuracy
    }


def test_rescoring_reproduces_test_rmse(served, small_data):
    train, test = exact_fits.load_price_splits(small_data)
    scored = served.run(serving.rescore_flights).toPandas()
    assert len(scored) == stored(small_data, "flights").num_rows
    assert (scored.scored == scored.predicted_price.notna()).all()
    assert scored[scored.price.isna()].scored.any()
    assert (
        scored.predicted_price.dropna()
        .between(train.price.min(), train.price.max())
        .all()
    )
    held_out = scored[scored.flight_id.isin(test.flight_id) & (scored.unseen == 0)]
    residuals = held_out.residual.dropna()
    assert np.sqrt(np.mean(residuals**2)) == pytest.approx(served.price.rmse, abs=1e-4)


def test_rescoring_handles_unseen_cities_and_missing_values(served, awkward_data):
    scored = served.run(serving.rescore_flights, awkward_data).toPandas()
    assert len(scored) == stored(awkward_data, "flights").num_rows
    assert set(scored.unseen) == {3, 4} and set(scored.scored) == {True, False}


def test_price_responses_match_validation_status(price_answers, small_data):
    validated = run_sql(serving_sql.VALIDATED_PRICE_REQUESTS, small_data)
    assert_same_rows(price_answers.select([0, 1]), validated.select([0, 1]))
    bodies = dict(
        to_sorted_tuples(
            stored(small_data, "price_requests").select(["request_id", "body"])
        )
    )
    for request_id, status, error, price, currency, body in to_sorted_tuples(
        price_answers
    ):
        if status == 200:
            assert (error, currency, body) == (None, "USD", bodies[request_id])
            assert price == round(price, 2)
        else:
            assert error and (price, currency, body) == (None, None, None)


def test_price_request_matches_offline_prediction(spark, served, small_data):
    model = served_model(Workspace.open(spark, small_data, served.out), PRICE)
    flights = model.score(valid_flights(read_table(spark, small_data, "flights")))
    flight = flights.where("from_enc = 0").first()
    body = {
        "dayofweek": str(flight.dayofweek),
        "month": flight.month + 0.9,
        "agency": flight.agency,
        "distance": flight.distance,
        "time": flight.duration,
        "flightType": flight.flight_type,
        "to": flight.destination,
    }
    origins = [flight.origin, "Atlantis", None, 7]
    bodies = (json.dumps({**body, "from": city}) for city in origins)
    requests = [
        (request_id, make_timestamp(0), body_json)
        for request_id, body_json in enumerate(bodies)
    ]
    responses = score_requests(
        model, make_dataframe(spark, "price_requests", requests)
    ).collect()
    assert [row.predicted_price for row in responses] == [
        round(flight.prediction, 2)
    ] * len(origins)


def test_gender_request_matches_offline_probabilities(
    spark, served, small_data, tmp_path
):
    model = served_model(Workspace.open(spark, small_data, served.out), GENDER)
    examples = model.score(read_examples(spark, small_data, GENDER)).take(50)
    key_to_column = {
        "from": "origin",
        "to": "destination",
        "flightType": "flight_type",
        "time": "duration",
    }
    key_to_column |= {
        name: name for name in ("age", "price", "distance", "agency", "month")
    }
    requests = [
        (
            request_id,
            make_timestamp(0),
            json.dumps({key: example[column] for key, column in key_to_column.items()}),
        )
        for request_id, example in enumerate(examples)
    ]
    data_dir = append_parquet_file(tmp_path, "gender_requests", requests)
    responses = served.run(serving.score_gender_requests, data_dir)
    male_percents = [
        row.male_percent for row in responses.orderBy("request_id").collect()
    ]
    assert male_percents == pytest.approx(
        [100 * example.prediction for example in examples], abs=0.0051
    )
    assert len(set(male_percents)) > 10


def test_quote_cards_show_predicted_price(served, price_answers):
    prices = {
        row[0]: row[3] for row in to_sorted_tuples(price_answers) if row[1] == 200
    }
    cards = served.run(serving.price_quote_cards).collect()
    assert {card.request_id: card.predicted_price for card in cards} == prices
    assert all(
        card.price_label == f"${card.predicted_price:,.2f} USD" for card in cards
    )


def test_gender_responses_are_consistent_for_valid_and_invalid_requests(
    spark, served, awkward_data
):
    responses = served.run(serving.score_gender_requests, awkward_data)
    validated = run_sql(serving_sql.VALIDATED_GENDER_REQUESTS, awkward_data)
    assert_same_rows(responses.select("request_id", "status"), validated.select([0, 1]))
    for row in responses.collect():
        if row.status != 200:
            assert row.error and set(row[3:]) == {None}
            continue
        assert row.female_percent + row.male_percent == pytest.approx(100, abs=0.011)
        assert row.confidence_percent == row[f"{row.predicted_gender}_percent"] >= 50
    saved_responses = spark.read.parquet(str(served.out / "gender_responses"))
    assert dict(saved_responses.dtypes)["probabilities"] == "map<string,double>"


@pytest.mark.parametrize(
    ("table", "batch_job", "stream_job"),
    [
        ("price_requests", serving.score_price_requests, scoring.stream_price_scoring),
        (
            "gender_requests",
            serving.score_gender_requests,
            scoring.stream_gender_scoring,
        ),
    ],
)
def test_restarted_stream_matches_batch_output(
    served, small_data, awkward_data, tmp_path, table, batch_job, stream_job
):
    for source_dir in (small_data, awkward_data):
        stream_output = served.run(
            stream_job, append_parquet_file(tmp_path, table, stored(source_dir, table))
        )
    assert to_sorted_tuples(stream_output) == to_sorted_tuples(
        served.run(batch_job, tmp_path)
    )


def test_fare_grid_covers_every_offer_month_and_weekday(spark, served, small_data):
    train, _ = exact_fits.load_price_splits(small_data)
    offers = served.run(serving.fare_grid)
    flights_by_offer = valid_flights(read_table(spark, small_data, "flights")).groupBy(
        *OFFER_COLUMNS
    )
    expected = flights_by_offer.agg(avg("duration"), avg("distance"), lit(84))
    assert_same_rows(
        offers.select(*OFFER_COLUMNS, "duration", "distance", "quotes"), expected
    )
    for *_, min_price, mean_price, max_price in offers.collect():
        assert (
            train.price.min()
            <= min_price
            <= mean_price
            <= max_price
            <= train.price.max()
        )
    grid = spark.read.parquet(str(served.out / "fare_grid"))
    month_weekday_pairs = [
        (month, weekday) for month in range(1, 13) for weekday in range(7)
    ]
    assert (
        to_sorted_tuples(grid.select("month", "dayofweek").distinct())
        == month_weekday_pairs
    )


def test_actual_vs_predicted_samples_from_test_set(served, small_data):
    _, test = exact_fits.load_price_splits(small_data)
    points = served.run(evaluation.actual_vs_predicted).toPandas()
    assert sorted(points.draw) == list(range(1, 501))
    assert set(zip(points.flight_id, points.price)) < set(
        zip(test.flight_id, test.price)
    )
    assert set(zip(points.min_price, points.max_price)) == {
        (test.price.min(), test.price.max())
    }
    assert (
        exact_fits.compute_regression_metrics(points.price, points.predicted_price)[
            "r2"
        ]
        > 0.9
    )


def test_feature_importances_are_sorted_and_sum_to_one(served):
    importances = served.run(evaluation.feature_importances).toPandas()
    for task in (PRICE, GENDER):
        task_importances = importances[importances.task == task.name].sort_values(
            "position"
        )
        assert sorted(task_importances.feature) == sorted(task.features)
        assert (
            task_importances.importance.is_monotonic_increasing
            and task_importances.importance.min() >= 0
        )
        assert task_importances.importance.sum() == pytest.approx(1)
    price_importances = (
        importances[importances.task == "price"].set_index("feature").importance
    )
    assert price_importances["flight_type_enc"] > price_importances["dayofweek"]


def test_gender_predictions_reproduce_reported_accuracy(served, gender_predictions):
    predictions = gender_predictions
    assert (
        len(predictions) == served.gender.test_rows
        and predictions.male_probability.between(0, 1).all()
    )
    assert (
        (predictions.male_probability > 0.5) == (predictions.predicted_gender == "male")
    ).all()
    assert (
        round((predictions.gender == predictions.predicted_gender).mean(), 4)
        == served.gender.accuracy
    )


def test_confusion_matrix_and_classification_report_match_predictions(
    served, gender_predictions
):
    confusion_counts = Counter(
        zip(gender_predictions.gender, gender_predictions.predicted_gender)
    )
    support = Counter(gender_predictions.gender)
    assert_same_rows(
        served.run(evaluation.gender_confusion_matrix),
        [
            (actual, predicted, n, support[actual])
            for (actual, predicted), n in confusion_counts.items()
        ],
    )
    rows = served.run(evaluation.gender_classification_report).collect()
    report = {row.label: row for row in rows}
    assert report["male"].recall == confusion_counts["male", "male"] / support["male"]
    assert round(report["accuracy"].f1, 4) == served.gender.accuracy


def test_performance_dashboard_matches_training_job_metrics(served):
    rows = to_sorted_tuples(served.run(evaluation.model_performance_dashboard))
    metrics = {(section, item): value for section, item, value in rows}
    assert len(rows) == len(metrics) == 19
    for name in ("rmse", "mae", "r2"):
        assert round(metrics["price", name], 4) == served.price[name]
    assert metrics["price", "normalized_rmse"] == 1 - metrics["price", "rmse"] / 1000
    assert round(metrics["gender", "accuracy"], 4) == served.gender.accuracy
    assert (
        metrics["gender", "recall"]
        == (metrics["female", "recall"] + metrics["male", "recall"]) / 2
    )
    assert sum(
        value for section, _, value in rows if section == "importance"
    ) == pytest.approx(1)


def test_release_build_replays_all_requests_then_retrains(spark, served, small_data):
    model_dir = str(served.out / "models" / "price")
    previous_version = read_manifest(spark, model_dir)["number"]
    expected = []
    for endpoint, query in (
        ("price", serving_sql.VALIDATED_PRICE_REQUESTS),
        ("gender", serving_sql.VALIDATED_GENDER_REQUESTS),
    ):
        status_counts = Counter(run_sql(query, small_data)["status"].to_pylist())
        case_counts = {
            "metadata": 1,
            "valid": status_counts[200],
            "missing_field": status_counts[400],
        }
        expected += [
            (endpoint, check, count, 0) for check, count in case_counts.items()
        ]
    assert_same_rows(served.run(workflows.release_build), expected)
    assert read_manifest(spark, model_dir)["number"] == previous_version + 1
    release_metrics = spark.read.parquet(str(served.out / "release_metrics"))
    assert to_sorted_tuples(release_metrics) == [(served.price.rmse, served.price.r2)]
