"""Feature preparation: label encoding, standardization and the train/test split."""

from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    lit,
    nullifzero,
    stddev_pop,
    struct,
    when,
)

from farelake.errors import BadInputError
from farelake.functions.hashing import TEST, TRAIN, holdout_side
from farelake.models.encoding import CategoryCodes
from farelake.models.tasks import CODE_COLUMNS, Task
from farelake.sources.storage import stage_as_parquet


class Scale(NamedTuple):
    """Standardization parameters for a feature. The mean is None if there are no training rows."""

    mean: float | None
    deviation: float


@dataclass(frozen=True)
class Featurizer:
    """Fitted preprocessing steps. Training and scoring both go through ``apply``."""

    task: Task
    codes: CategoryCodes
    scales: dict[str, Scale]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the task's input columns and the number of ``unseen`` categories."""
        encoded_df = self.codes.encode(df, CODE_COLUMNS)
        standardized = {
            output: (col(name) - lit(scale.mean).cast("double")) / scale.deviation
            for (name, scale), output in zip(self.scales.items(), self.task.inputs)
        }
        return encoded_df.withColumns(standardized)


@dataclass(frozen=True)
class TrainingSet:
    """Examples tagged as train or test in ``side``, and the featurizer fitted on them."""

    featurizer: Featurizer
    examples: DataFrame

    @classmethod
    def build(
        cls, task: Task, examples: DataFrame, materialize: bool = True
    ) -> "TrainingSet":
        """Fit the encoders on all examples, and any scaling on the training split only.

        Learners scan the examples many times, so ``materialize`` first stages the required columns
        in shared storage. Disable it for jobs that read the result only once.
        """
        required_columns = {"flight_id", *CODE_COLUMNS, *task.features, task.target}
        df = examples.select(
            *(name for name in examples.columns if name in required_columns),
            holdout_side(col("flight_id")).alias("side"),
        )
        if materialize:
            df = stage_as_parquet(df)
        featurizer = Featurizer(
            task, CategoryCodes.fit(df, list(CODE_COLUMNS)), scales={}
        )
        if task.standardized:
            train_df = featurizer.apply(df.filter(col("side") == TRAIN))
            featurizer = replace(featurizer, scales=fit_scales(train_df, task.features))
        return cls(featurizer, df)

    @property
    def task(self) -> Task:
        """The prediction task for these examples."""
        return self.featurizer.task

    @cached_property
    def rows(self) -> DataFrame:
        """The featurized examples from both splits."""
        return self.featurizer.apply(self.examples)

    @property
    def train(self) -> DataFrame:
        """The featurized training split."""
        return self.rows.filter(col("side") == TRAIN)

    @property
    def test(self) -> DataFrame:
        """The featurized test split."""
        return self.rows.filter(col("side") == TEST)

    @cached_property
    def sizes(self) -> dict[str, int]:
        """Row counts per split, keyed by ``train_rows`` and ``test_rows``."""
        counts = (
            count_if(col("side") == split).alias(f"{split}_rows")
            for split in (TRAIN, TEST)
        )
        return self.examples.agg(*counts).first().asDict()

    def with_examples(self, examples: DataFrame) -> "TrainingSet":
        """Return a training set for ``examples`` that reuses the fitted featurizer."""
        return TrainingSet(self.featurizer, examples)

    def require(self, *splits: str) -> None:
        """Raise ``BadInputError`` if any of the given splits is empty."""
        for split in splits:
            if self.sizes[f"{split}_rows"] == 0:
                raise BadInputError(
                    f"The {split} side of the {self.task.name} examples is empty"
                )


def fit_scales(df: DataFrame, columns: tuple[str, ...]) -> dict[str, Scale]:
    """Compute each column's mean and population standard deviation (1 for constant columns).

    MLlib's ``StandardScaler`` would use the sample standard deviation, and map a constant column
    to 0 even when a scoring request has a different value.
    """
    scales = []
    for name in columns:
        has_variance = F.min(name) < F.max(name)
        mean = when(has_variance, avg(name)).otherwise(F.min(name))
        stddev = coalesce(when(has_variance, nullifzero(stddev_pop(name))), lit(1.0))
        scales.append(struct(mean, stddev))
    return {
        name: Scale(*scale) for name, scale in zip(columns, df.agg(*scales).first())
    }
