"""Experiment tracking and the model registry.

The run log uses the schemas of the ``tracked_runs`` and ``tracked_metrics`` input tables, so run
comparison jobs can read an experiment's output directory directly.
"""

import secrets
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelake.models.model import Model
from farelake.operators.frames import create_small_dataframe
from farelake.operators.runs import FINISHED, build_model_registry
from farelake.sources.schemas import table_schema
from farelake.sources.storage import exists, join_path
from farelake.sources.tables import read_table, overwrite_table

# Each task's experiment name and the registered name of its served model.
EXPERIMENTS = {"price": "Flight_Price_Prediction", "gender": "Gender_Classification"}
REGISTERED_NAMES = {"price": "FlightPricePredictor", "gender": "GenderClassifier"}

# Model metric name -> logged metric name.
LOGGED_METRICS = {
    "rmse": "rmse",
    "mae": "mae",
    "r2": "r2_score",
    "accuracy": "accuracy",
    "macro_precision": "precision",
    "macro_recall": "recall",
    "macro_f1": "f1_score",
}


@dataclass(frozen=True)
class RunLog:
    """An append-only log of training runs and their model artifacts, stored in one directory."""

    spark: SparkSession
    folder: str

    def record(
        self,
        run_name: str,
        model: Model,
        started_at: datetime,
        register: bool = False,
        params: Mapping[str, Any] | None = None,
        extra_metrics: Mapping[str, float] | None = None,
    ) -> None:
        """Save the model and log its run, with any additional ``params`` and ``extra_metrics``.

        The run record is written last, so a logged run always has its model and metrics.
        A registered run becomes the next version of its task's registered model.
        """
        run_id = secrets.randbits(63)
        model_path = join_path(self.folder, "artifacts", str(run_id))
        model.save(self.spark, model_path)
        ended_at = datetime.now(UTC)
        metrics = {
            logged_name: model.metrics[name]
            for name, logged_name in LOGGED_METRICS.items()
            if name in model.metrics
        }
        metrics.update(extra_metrics or {})
        self._append(
            "tracked_metrics",
            [(run_id, *metric, ended_at) for metric in metrics.items()],
        )
        run_params = {**model.settings, **(params or {})}
        run = (
            run_id,
            EXPERIMENTS[model.task.name],
            run_name,
            FINISHED,
            started_at,
            ended_at,
            [
                {"param": name, "setting": str(value)}
                for name, value in run_params.items()
            ],
            model_path,
            REGISTERED_NAMES[model.task.name] if register else None,
        )
        self._append("tracked_runs", [run])

    def versions(self) -> DataFrame:
        """Return the numbered versions of every registered model."""
        return build_model_registry(
            read_table(self.spark, self.folder, "tracked_runs"),
            read_table(self.spark, self.folder, "tracked_metrics"),
        )

    def publish_registry(self) -> DataFrame:
        """Overwrite the ``model_registry`` table with the current ``versions``."""
        return overwrite_table(
            self.versions(), join_path(self.folder, "model_registry")
        )

    def latest(self, registered_name: str) -> tuple[int, str] | None:
        """Return a registered model's latest version number and path, or None if it has none."""
        if not exists(self.spark, self._table_path("tracked_runs")):
            return None
        latest_version = self.versions().filter(
            (col("registered_name") == registered_name) & col("is_latest")
        )
        return latest_version.select("version", "model_path").first()

    def _append(self, table: str, rows: list[tuple]) -> None:
        df = create_small_dataframe(self.spark, rows, table_schema(table))
        df.coalesce(1).write.mode("append").parquet(self._table_path(table))

    def _table_path(self, table: str) -> str:
        return join_path(self.folder, f"{table}.parquet")
