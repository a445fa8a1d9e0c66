"""JSON metadata stored with each saved model that tells services how to call it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct, when

from farelake.models.features import Featurizer
from farelake.models.metrics import round_metrics
from farelake.sources.storage import join_path

# Published names for the vocabularies, and for features that are named differently in requests.
VOCABULARY_NAMES = {
    "origin": "from_cities",
    "destination": "to_cities",
    "flight_type": "flight_types",
    "agency": "agencies",
}
PUBLISHED_FEATURE_NAMES = {"flight_type_enc": "flightType_enc", "duration": "time"}
PUBLISHED_METRICS = ("rmse", "mae", "r2", "accuracy")

_FOLDER = "metadata"
_LISTS = ("features", *VOCABULARY_NAMES.values(), "genders")
_SCHEMA = ", ".join(
    [
        *(f"{name} array<string>" for name in _LISTS),
        f"metrics struct<{', '.join(f'{name}: double' for name in PUBLISHED_METRICS)}>",
    ]
)


def build_model_metadata(
    featurizer: Featurizer, metrics: Mapping[str, float | None]
) -> DataFrame:
    """Build a single row with the feature order, the vocabularies sorted by code, and the metrics."""
    task = featurizer.task
    features = [PUBLISHED_FEATURE_NAMES.get(name, name) for name in task.features]
    vocabularies = (
        sort_array(collect_list(when(col("field") == field, col("label")))).alias(name)
        for field, name in VOCABULARY_NAMES.items()
    )
    rounded = round_metrics(metrics)
    metric_columns = (
        lit(rounded.get(name)).cast("double").alias(name) for name in PUBLISHED_METRICS
    )
    return featurizer.codes.table.agg(
        lit(features).alias("features"),
        *vocabularies,
        lit(task.classes and list(task.classes)).cast("array<string>").alias("genders"),
        struct(*metric_columns).alias("metrics"),
    )


def write_metadata(document: DataFrame, model_path: str) -> None:
    """Overwrite the metadata in a model's directory."""
    document.write.mode("overwrite").json(join_path(model_path, _FOLDER))


def read_metadata(spark: SparkSession, model_path: str) -> DataFrame:
    """Read a model's metadata as a single row. Missing fields are null."""
    return spark.read.schema(_SCHEMA).json(join_path(model_path, _FOLDER))
