"""Queries over training runs and their logged metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    avg,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    get,
    struct,
    when,
)

from farelake.operators.ordering import number_rows

FINISHED = "FINISHED"
COMPARED_PARAMS = ("model_type", "n_estimators", "max_depth")
COMPARED_METRICS = (
    "rmse",
    "mae",
    "r2_score",
    "accuracy",
    "precision",
    "recall",
    "f1_score",
)
# A run's score is the first of these metrics that is not null.
SCORE_METRICS = ("r2_score", "accuracy")


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest non-null reading per run and metric, breaking ties by highest value.

    Can be applied incrementally: running it on its own output plus newer readings gives the same
    result as a full recompute.
    """
    return (
        readings.dropna(subset="reading")
        .groupBy("run_id", "metric")
        .agg(F.max(struct("logged_at", "reading")).alias("latest"))
        .select("run_id", "metric", "latest.reading", "latest.logged_at")
    )


def compare_runs(runs: DataFrame, readings: DataFrame) -> DataFrame:
    """Return one row per run with its parameters, metrics and ``rank`` within its experiment.

    Only finished runs with a score are ranked. They sort first, so other runs don't affect ranks.
    """
    run_cols = ["run_id", "experiment", "run_name", "run_status"]
    score = when(col("run_status") == FINISHED, coalesce(*SCORE_METRICS))
    scored_runs = (
        runs.select(
            *run_cols, *(_param_value(name).alias(name) for name in COMPARED_PARAMS)
        )
        .join(_pivot_metrics(readings, COMPARED_METRICS), "run_id", "left")
        .withColumn("score", score)
    )
    order_by = [desc_nulls_last("score"), "run_id"]
    ranked = number_rows(scored_runs, "rank", order_by, ["experiment"])
    rank = when(col("score").isNotNull(), col("rank").cast("int"))
    return ranked.select(
        *run_cols, *COMPARED_PARAMS, *COMPARED_METRICS, rank.alias("rank")
    )


def summarize_params(runs: DataFrame, readings: DataFrame) -> DataFrame:
    """Aggregate the latest metrics of finished runs by experiment and parameter value."""
    param_metrics = (
        runs.filter(col("run_status") == FINISHED)
        .join(latest_readings(readings), "run_id")
        .withColumn("param", explode(array_distinct("params.param")))
        .withColumn("setting", _param_value(col("param")))
        .dropna(subset=["param", "setting"])
    )
    return param_metrics.groupBy("experiment", "param", "setting", "metric").agg(
        count("*").alias("runs"),
        F.min("reading").alias("min_reading"),
        avg("reading").alias("mean_reading"),
        F.max("reading").alias("max_reading"),
    )


def build_model_registry(runs: DataFrame, readings: DataFrame) -> DataFrame:
    """Build the model registry, versioning each registered model's finished runs by end time."""
    key, version = "registered_name", col("version")
    registered_runs = (
        runs.filter(col("run_status") == FINISHED)
        .dropna(subset=[key, "ended_at"])
        .join(_pivot_metrics(readings, SCORE_METRICS), "run_id", "left")
        .select(
            key,
            "ended_at",
            "run_id",
            "model_path",
            coalesce(*SCORE_METRICS).alias("score"),
        )
    )
    versions = number_rows(registered_runs, "version", ["ended_at", "run_id"], [key])
    previous_scores = versions.select(
        key, (version + 1).alias("version"), col("score").alias("previous_score")
    )
    return versions.join(previous_scores, [key, "version"], "left").select(
        key,
        version.cast("int"),
        "run_id",
        "model_path",
        (version == col("version_overall")).alias("is_latest"),
        "score",
        "previous_score",
    )


def _pivot_metrics(readings: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Pivot the latest readings to one column per metric, using a single shuffle on ``run_id``."""
    metric = col("metric")
    entry = struct("logged_at", "reading")
    return (
        readings.filter(metric.isin(*metrics) & col("reading").isNotNull())
        .groupBy("run_id")
        .agg(
            *(
                F.max(when(metric == name, entry))["reading"].alias(name)
                for name in metrics
            )
        )
    )


def _param_value(param: Column | str) -> Column:
    """Return the value of the first entry for ``param`` in the run's ``params`` array."""
    return get("params", array_position("params.param", param).cast("int") - 1)[
        "setting"
    ]
