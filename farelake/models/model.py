"""Inference and persistence for a fitted model and its featurizer."""

from dataclasses import dataclass, field
from functools import partial
from typing import Any

import numpy as np
from pyspark.ml import PredictionModel
from pyspark.ml.classification import (
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    GBTRegressionModel,
    LinearRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, col, isnull, when

from farelake.models.encoding import CategoryCodes
from farelake.models.features import Featurizer, Scale
from farelake.models.forest import Forest
from farelake.models.metadata import build_model_metadata, read_metadata, write_metadata
from farelake.models.tasks import TASKS, Task
from farelake.session import run_concurrently
from farelake.sources.manifests import read_manifest, write_manifest
from farelake.sources.storage import join_path

_SLOTS = ("a", "b")
_MEMBER_TYPES = {
    member_type.__name__: member_type
    for member_type in (
        LinearRegressionModel,
        RandomForestRegressionModel,
        GBTRegressionModel,
        LogisticRegressionModel,
        RandomForestClassificationModel,
    )
}


@dataclass(frozen=True)
class Model:
    """A featurizer and an ensemble whose predictions are averaged with ``shares`` as weights.

    Each learner produces one member. A saved MLlib forest has one member per group of trees.
    """

    featurizer: Featurizer
    members: list[PredictionModel | Forest]
    shares: list[float]
    settings: dict[str, Any]
    metrics: dict[str, float | None] = field(default_factory=dict)

    @property
    def task(self) -> Task:
        """The task the model was trained for."""
        return self.featurizer.task

    def score(self, df: DataFrame) -> DataFrame:
        """Featurize rows with unencoded categorical columns, then call ``predict``."""
        return self.predict(self.featurizer.apply(df))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` to featurized rows: a regression value or positive-class probability.

        The prediction is null if any input is null. There is no shuffle, so streaming is supported.
        """
        output_cols = [f"_member_{index}" for index in range(len(self.members))]
        probability = vector_to_array(col("probability"))[1]
        value = probability if self.task.classes else col("prediction")
        scored = with_feature_vector(df, self.task)
        for member, output_col in zip(self.members, output_cols):
            if isinstance(member, Forest):
                scored = scored.withColumn(
                    output_col, member.prediction(self.task.inputs)
                )
            else:
                scored = member.transform(scored).select(
                    *scored.columns, value.alias(output_col)
                )
        mean = sum(col(name) * weight for name, weight in zip(output_cols, self.shares))
        has_all_inputs = ~array_contains(array(*map(isnull, self.task.inputs)), True)
        return scored.select(
            *df.columns, when(has_all_inputs, mean).alias("prediction")
        )

    def importances(self) -> dict[str, float]:
        """Return a tree model's normalized feature importances (mean decrease in impurity)."""
        per_member = [member.featureImportances.toArray() for member in self.members]
        mean = np.average(per_member, axis=0, weights=self.shares)
        return dict(zip(self.task.features, (mean / (mean.sum() or 1)).tolist()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite the model at ``path``, including its encoders, scales, metrics and metadata.

        Files are written to the inactive one of two slots, then committed with a new manifest.
        Until that commit, readers see the complete previous model, even if the save fails.

        Metadata stores each vocabulary in a single row, so it is skipped for large vocabularies.
        """
        active_slot = read_manifest(spark, path).get("slot")
        target_slot = next(name for name in _SLOTS if name != active_slot)
        slot_dir = join_path(path, target_slot)
        codes = self.featurizer.codes
        writers = [
            partial(codes.save, join_path(slot_dir, "codes")),
            *(
                partial(_save_member, spark, member, _member_path(slot_dir, index))
                for index, member in enumerate(self.members)
            ),
        ]
        if codes.is_small:
            metadata = build_model_metadata(self.featurizer, self.metrics)
            writers.append(partial(write_metadata, metadata, slot_dir))
        run_concurrently(spark, writers)
        manifest = {
            "task": self.task.name,
            "slot": target_slot,
            "large_vocabulary": not codes.is_small,
            "member_type": type(self.members[0]).__name__,
            "shares": self.shares,
            "classes": self.task.classes,
            "scales": {
                name: scale._asdict() for name, scale in self.featurizer.scales.items()
            },
            "settings": self.settings,
            "metrics": self.metrics,
        }
        write_manifest(spark, path, manifest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Model":
        """Load a saved model. The result is unaffected if its files are later overwritten."""
        manifest = _require_manifest(spark, path)
        slot_dir = join_path(path, manifest["slot"])
        weights = manifest["shares"]
        loader = partial(_load_member, spark, manifest["member_type"])
        codes, *members = run_concurrently(
            spark,
            [
                partial(CategoryCodes.load, spark, join_path(slot_dir, "codes")),
                *(
                    partial(loader, _member_path(slot_dir, index))
                    for index in range(len(weights))
                ),
            ],
        )
        scales = {name: Scale(**scale) for name, scale in manifest["scales"].items()}
        featurizer = Featurizer(TASKS[manifest["task"]], codes, scales)
        return cls(
            featurizer, members, weights, manifest["settings"], manifest["metrics"]
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a save to ``path`` has completed."""
        return bool(read_manifest(spark, path))

    @staticmethod
    def saved_metadata(spark: SparkSession, path: str) -> DataFrame:
        """Return a saved model's metadata as one row, building it if ``save`` skipped it."""
        manifest = _require_manifest(spark, path)
        if manifest.get("large_vocabulary"):
            model = Model.load(spark, path)
            return build_model_metadata(model.featurizer, model.metrics)
        return read_metadata(spark, join_path(path, manifest["slot"]))


def with_feature_vector(df: DataFrame, task: Task) -> DataFrame:
    """Assemble task inputs into MLlib's ``features`` vector, treating category codes as ordinal."""
    assembler = VectorAssembler(
        inputCols=list(task.inputs), outputCol="features", handleInvalid="keep"
    )
    return assembler.transform(df)


def _require_manifest(spark: SparkSession, path: str) -> dict[str, Any]:
    manifest = read_manifest(spark, path)
    if not manifest:
        raise FileNotFoundError(f"There is no complete model at {path}")
    return manifest


def _save_member(
    spark: SparkSession, member: PredictionModel | Forest, path: str
) -> None:
    if isinstance(member, Forest):
        member.save(spark, path)
    else:
        member.write().overwrite().save(path)


def _load_member(
    spark: SparkSession, member_type: str, path: str
) -> PredictionModel | Forest:
    if member_type == Forest.__name__:
        return Forest.load(spark, path)
    return _MEMBER_TYPES[member_type].load(path)


def _member_path(path: str, index: int) -> str:
    return join_path(path, f"member-{index}")
