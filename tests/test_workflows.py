"""Tests for the daily retraining job, experiment tracking and the CLI."""

import re
from collections import Counter
from functools import partial
from types import SimpleNamespace

import pytest

from farelake import cli
from farelake.errors import BadInputError
from farelake.models import learners
from farelake.models.model import Model
from farelake.models.served import ensure_trained, read_training_set
from farelake.models.tasks import PRICE
from farelake.plans import dashboards_sql, experiments, ingestion_sql, workflows
from farelake.session import run_concurrently
from farelake.sources.csv_files import write_csv
from farelake.sources.tables import read_inputs
from farelake.workspace import DEPTH_SETTING, Workspace
from tests import exact_fits
from tests.support import (
    assert_matches_sql,
    append_parquet_file,
    run_sql,
    stored,
    to_sorted_tuples,
)


def read_output(spark, output_dir, name):
    return spark.read.parquet(str(output_dir / name))


def test_daily_retraining_retries_only_failed_stage(
    spark, small_data, empty_data, tmp_path, configure, monkeypatch
):
    for name, df in read_inputs(spark, small_data).items():
        write_csv(df, str(tmp_path / "in" / f"{name}.csv"))
    configure(workflows.RETRY_DELAY_SETTING, "0")
    attempts = Counter()
    original_retrain = workflows.retrain

    def flaky_retrain(workspace, training_set):
        attempts[training_set.task.name] += 1
        if training_set.task.name == "gender" and attempts["gender"] <= 2:
            raise OSError("made-up outage")
        return original_retrain(workspace, training_set)

    monkeypatch.setattr(workflows, "retrain", flaky_retrain)
    output_dir = tmp_path / "out"
    summary = workflows.daily_retraining(spark, tmp_path / "in", output_dir).first()

    assert attempts == {"price": 1, "gender": 3}
    price_train, price_test = exact_fits.load_price_splits(small_data)
    _, gender_test = exact_fits.load_gender_splits(small_data)
    cleaned_count = run_sql(ingestion_sql.CLEANED_FLIGHTS, small_data).num_rows
    assert summary[:6] == (
        3000,
        600,
        150,
        cleaned_count,
        len(price_test),
        len(gender_test),
    )
    assert summary.r2 > exact_fits.least_squares_metrics(price_train, price_test)["r2"]
    assert summary.accuracy > exact_fits.majority_share(gender_test)
    assert all(
        Model.is_saved(spark, str(output_dir / "models" / task))
        for task in ("price", "gender")
    )
    report = (output_dir / "retraining_report.txt").read_text(encoding="utf-8")
    assert all(str(value) in report for value in ("3,000 flights", *summary[6:]))

    with pytest.raises(ValueError, match="no rows"):
        workflows.daily_retraining(spark, empty_data, output_dir)
    assert (output_dir / "retraining_report.txt").read_text(encoding="utf-8") == report
    assert_matches_sql(
        read_output(spark, output_dir, "input_counts"),
        ingestion_sql.INPUT_COUNTS,
        small_data,
    )


def test_stage_raises_after_two_retries(spark, tmp_path, configure):
    configure(workflows.RETRY_DELAY_SETTING, "0")
    attempts = []

    def failing_stage(workspace):
        attempts.append(workspace)
        raise OSError("made-up outage")

    with pytest.raises(OSError):
        workflows.with_retries(failing_stage, Workspace.open(spark, tmp_path, tmp_path))
    assert len(attempts) == 3


def test_retry_reads_late_arriving_input(spark, small_data, tmp_path, monkeypatch):
    def write_input_on_sleep(seconds):
        append_parquet_file(tmp_path, "users", stored(small_data, "users"))

    monkeypatch.setattr(workflows, "time", SimpleNamespace(sleep=write_input_on_sleep))
    workspace = Workspace.open(spark, tmp_path)
    assert (
        workflows.with_retries(lambda ws: ws.table("users").count(), workspace) == 150
    )


@pytest.mark.parametrize(("error", "expected"), [(BadInputError, 1), (ValueError, 3)])
def test_only_bad_input_error_is_non_retryable(
    spark, tmp_path, configure, error, expected
):
    configure(workflows.RETRY_DELAY_SETTING, "0")
    attempts = []

    def failing_stage(workspace):
        attempts.append(workspace)
        raise error("made-up failure")

    with pytest.raises(error):
        workflows.with_retries(failing_stage, Workspace.open(spark, tmp_path))
    assert len(attempts) == expected


def test_repeated_experiment_appends_runs_and_model_versions(
    spark, awkward_data, tmp_path
):
    workspace = Workspace.open(spark, awkward_data, tmp_path)
    training_set = read_training_set(spark, awkward_data, PRICE)
    for num_trees in (2, 3):
        learner = partial(learners.fit_forest, trees=num_trees, max_depth=2)
        experiments.run_experiment(
            workspace, training_set, [experiments.RunConfig("trial", learner, True)]
        )
    versions = read_output(spark, tmp_path, "model_registry").join(
        experiments.run_comparison(spark, tmp_path), "run_id"
    )
    history = versions.select("version", "is_latest", "n_estimators")
    assert to_sorted_tuples(history) == [(1, False, "2"), (2, True, "3")]


def test_concurrent_jobs_train_missing_model_once(
    spark, awkward_data, tmp_path, configure
):
    configure(DEPTH_SETTING, "1")
    workspace = Workspace.open(spark, awkward_data, tmp_path)
    run_concurrently(spark, [partial(ensure_trained, workspace, PRICE)] * 3)
    assert [slot.name for slot in tmp_path.glob("models/price/*/")] == ["a"]


def test_cli_saves_read_only_job_result(spark, small_data, tmp_path, capsys):
    cli.main(["top_hotel_places", "--input", small_data, "--output", str(tmp_path)])
    assert "bookings" in capsys.readouterr().out
    saved = read_output(spark, tmp_path, "top_hotel_places")
    assert_matches_sql(saved, dashboards_sql.TOP_HOTEL_PLACES, small_data)


def test_cli_applies_conf_overrides(spark, awkward_data, tmp_path, configure):
    configure(DEPTH_SETTING, "9")
    path_args = ["--input", awkward_data, "--output", str(tmp_path)]
    cli.main(["score_price_requests", *path_args, "--conf", f"{DEPTH_SETTING}=2"])
    assert (
        Model.load(spark, str(tmp_path / "models" / "price")).settings["max_depth"] == 2
    )
    assert read_output(spark, tmp_path, "price_responses").count() > 0


def test_cli_prints_hotel_search_results(spark, small_data, capsys):
    place = Counter(stored(small_data, "hotels")["place"].to_pylist()).most_common(1)[
        0
    ][0]
    search_args = ["--place", place, "--budget", "900", "--rows", "3"]
    cli.main(["search_hotels", "--input", small_data, *search_args])
    assert re.findall(r"^\| +(\d+)\|", capsys.readouterr().out, re.MULTILINE) == [
        "1",
        "2",
        "3",
    ]


def test_cli_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert "daily_retraining" in help_text and "stream_hotel_stats" in help_text
    assert "with_retries" not in help_text
