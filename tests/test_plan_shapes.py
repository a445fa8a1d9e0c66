"""Check physical plans for regressions that slow jobs at scale without changing their results."""

import re

import pytest

from farelake.models.served import held_out_predictions, served_model
from farelake.models.serving import predict_flight_prices
from farelake.models.tasks import PRICE
from farelake.plans import (
    dashboards,
    experiments,
    exploration,
    features,
    ingestion,
    serving,
)
from farelake.workspace import DEPTH_SETTING, Workspace
from tests.support import as_if_large, get_executed_plan

# HotSpot does not JIT-compile larger methods, so they would be interpreted for every row.
JIT_LIMIT_BYTES = 8000


@pytest.mark.parametrize(
    "job",
    [
        ingestion.delivery_audit,
        serving.validate_price_requests,
        serving.encode_gender_requests,
    ],
)
def test_parser_codegen_stays_below_jit_limit(
    spark, small_data, configure, capsys, job
):
    configure("spark.sql.adaptive.enabled", "false")
    job(spark, small_data).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_LIMIT_BYTES


@pytest.mark.parametrize(
    "job",
    [
        ingestion.iqr_outlier_filter,
        exploration.flight_calendar,
        exploration.flights_with_users,
        features.price_training_set,
        features.gender_training_set,
    ],
)
def test_row_wise_jobs_do_not_shuffle(spark, small_data, job):
    assert not re.search(r"\bExchange", get_executed_plan(job(spark, small_data)))


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (dashboards.price_histogram, "price:double"),
        (dashboards.monthly_volume, "trip_date:string"),
        (dashboards.top_flight_destinations, "destination:string"),
        (ingestion.outlier_audit, "price:double"),
    ],
)
def test_scan_prunes_unused_columns(spark, small_data, job, columns):
    assert re.findall(
        r"ReadSchema: struct<(.*)>", get_executed_plan(job(spark, small_data))
    ) == [columns]


def test_outlier_filter_is_pushed_down_to_scan(spark, small_data, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    assert "LessThanOrEqual(price" in get_executed_plan(
        ingestion.iqr_outlier_filter(spark, small_data)
    )


@pytest.mark.parametrize(
    "job",
    [dashboards.price_pivot, experiments.run_comparison, features.train_test_split],
)
def test_pivots_and_ranking_avoid_cross_joins_and_single_partitions(
    spark, small_data, job
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition",
        get_executed_plan(job(spark, small_data)),
    )


def test_prediction_does_not_shuffle_large_tables(
    spark, small_data, tmp_path, configure
):
    configure(DEPTH_SETTING, "1")
    workspace = Workspace.open(spark, small_data, tmp_path)
    model = served_model(workspace, PRICE)
    with as_if_large(spark):
        rescored = predict_flight_prices(model, workspace.table("flights"))
        for scored in (held_out_predictions(workspace, model), rescored):
            assert not re.search(r"\bExchange", get_executed_plan(scored))
