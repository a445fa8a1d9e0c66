"""Input, output and model locations for a job."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from farelake.sources.storage import (
    hash_file_metadata,
    join_path,
    new_scratch_path,
    get_checkpoint_dir,
)
from farelake.sources.tables import read_table, overwrite_table

DEPTH_SETTING = "spark.farelake.forest.maxDepth"

_TRAINING_FILES = [
    f"{table}.{extension}"
    for table in ("flights", "users")
    for extension in ("parquet", "json", "csv")
]


@dataclass(frozen=True)
class Workspace:
    """A job's directories for input, output and served models."""

    spark: SparkSession
    data_dir: str
    out_dir: str
    given_model_dir: str | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, out_dir: str | None = None
    ) -> "Workspace":
        """Open a workspace. Jobs with the same ``out_dir`` share tables, models and checkpoints.

        Without ``out_dir``, a job writes to a new directory under ``spark.checkpoint.dir`` and
        shares only the served models with other jobs in this application that use the same input.
        """
        if out_dir is None:
            return cls(spark, str(data_dir), new_scratch_path(spark))
        return cls(spark, str(data_dir), str(out_dir), join_path(out_dir, "models"))

    @classmethod
    def for_models(
        cls, spark: SparkSession, data_dir: str, model_dir: str | None = None
    ) -> "Workspace":
        """Open a workspace that uses the models in ``model_dir`` and a scratch output directory."""
        return cls(
            spark, str(data_dir), new_scratch_path(spark), model_dir and str(model_dir)
        )

    @cached_property
    def model_dir(self) -> str:
        """The explicit model directory, or one keyed by training file metadata and tree depth."""
        if self.given_model_dir:
            return self.given_model_dir
        input_paths = [join_path(self.data_dir, name) for name in _TRAINING_FILES]
        max_depth = self.spark.conf.get(DEPTH_SETTING, "default")
        name = f"models-{hash_file_metadata(self.spark, input_paths)}-depth-{max_depth}"
        return join_path(get_checkpoint_dir(self.spark), name)

    def table(self, name: str) -> DataFrame:
        """Read the input table ``name``."""
        return read_table(self.spark, self.data_dir, name)

    def path(self, *parts: str) -> str:
        """Return a path under the output directory."""
        return join_path(self.out_dir, *parts)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the output table ``name`` and return it."""
        return overwrite_table(df, self.path(name))
