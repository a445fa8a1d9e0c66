"""Training functions for the five model types, each fitted on the full training split."""

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from farelake.errors import BadInputError
from farelake.functions.hashing import SEED, TRAIN, row_hash
from farelake.models.features import TrainingSet
from farelake.models.growth import grow_forest
from farelake.models.model import Model, with_feature_vector
from farelake.models.splits import Splitter
from farelake.models.tasks import Task
from farelake.sources.storage import stage_as_parquet

FOREST_TREES = 100
# Trees of unlimited depth grow with the training set, but the whole forest must fit in memory.
# Each level beyond this depth increases the forest's size by more than 50%.
DEPTH_CAP = 14
MAX_SUPPORTED_DEPTH = 30
# Candidate thresholds per feature: enough to separate any two routes by distance.
SPLIT_BINS = 512
# Every task shuffles one histogram per open node regardless of its size, so prefer few large tasks.
ROWS_PER_TASK = 250_000
# Boosting's shallow trees have few nodes, and each of its many short jobs should use all cores.
AVERAGED_CELLS_PER_TASK = 80_000


def fit_least_squares(data: TrainingSet) -> Model:
    """Fit ordinary least squares with an intercept, solving the normal equations in one pass."""
    data.require(TRAIN)
    # The iteration limits only matter when collinear features make MLlib fall back to L-BFGS.
    estimator = LinearRegression(
        labelCol=data.task.target, solver="normal", maxIter=1000, tol=1e-14
    )
    mllib_model = estimator.fit(with_feature_vector(data.train, data.task))
    return Model(
        data.featurizer, [mllib_model], [1.0], {"model_type": "LinearRegression"}
    )


def fit_logistic(data: TrainingSet, max_iterations: int = 500) -> Model:
    """Fit logistic regression on summed log loss + 0.5 * ||w||^2, with an unpenalized intercept."""
    weighted_df = _deduplicate_with_weights(data)
    totals = weighted_df.agg(F.sum("weight"), F.sum(col("weight") * col("label")))
    num_rows, num_positives = totals.first()
    if not 0 < num_positives < num_rows:
        raise BadInputError(
            f"The train side needs both {' and '.join(data.task.classes)} rows"
        )
    # MLlib averages the loss over the rows, so divide the penalty by the row count too.
    # MLlib caches the input itself, and row order doesn't affect the optimum.
    mllib_model = LogisticRegression(
        weightCol="weight",
        regParam=1 / num_rows,
        standardization=False,
        maxIter=max_iterations,
        tol=1e-9,
    ).fit(_as_vectors(weighted_df, data.task))
    settings = {"model_type": "LogisticRegression", "max_iter": max_iterations}
    return Model(data.featurizer, [mllib_model], [1.0], settings)


def fit_forest(
    data: TrainingSet,
    trees: int = FOREST_TREES,
    max_depth: int = DEPTH_CAP,
    seed: int = SEED,
) -> Model:
    """Fit a random forest, training each tree on its own bootstrap sample.

    Each split considers all n features for regression, or ceil(sqrt(n)) for classification.
    """
    if trees < 1 or not 0 <= max_depth <= MAX_SUPPORTED_DEPTH:
        raise ValueError(
            f"A forest needs a tree or more, of a depth from 0 to {MAX_SUPPORTED_DEPTH}"
        )
    data.require(TRAIN)
    task = data.task
    num_features = len(data.task.inputs)
    features_per_split = (
        math.ceil(math.sqrt(num_features)) if task.classes else num_features
    )
    splitter = Splitter(
        num_features, features_per_split, SPLIT_BINS, max_depth, seed % 2**64
    )
    train_df = data.train.select(
        *task.inputs, col(task.target).cast("double").alias("label")
    )
    forest = grow_forest(
        train_df, data.sizes["train_rows"], trees, splitter, ROWS_PER_TASK
    )
    settings = {
        "model_type": (
            "RandomForestClassifier" if task.classes else "RandomForestRegressor"
        ),
        "n_estimators": trees,
        "max_depth": max_depth,
        "random_state": seed,
    }
    return Model(data.featurizer, [forest], [1.0], settings)


def fit_small_forest(data: TrainingSet) -> Model:
    """Fit a cheaper alternative to the production forest: 50 trees with a maximum depth of 10."""
    return fit_forest(data, trees=50, max_depth=10)


def fit_boosting(
    data: TrainingSet,
    trees: int = 100,
    learning_rate: float = 0.1,
    max_depth: int = 5,
    seed: int = SEED,
) -> Model:
    """Fit gradient-boosted regression trees with squared error loss and no early stopping.

    MLlib starts from a first tree at full weight, not from the mean. Each subsequent tree adds its
    predicted residual scaled by ``learning_rate``.
    """
    estimator = GBTRegressor(
        maxIter=trees,
        # MLlib fits each tree to the gradient of the squared error, which is twice the residual.
        stepSize=learning_rate / 2,
        maxDepth=max_depth,
        maxBins=SPLIT_BINS,
        weightCol="weight",
        seed=seed,
    )
    # Averaging costs an extra shuffle, which only pays off when the rows span multiple tasks.
    aggregate_rows = (
        averaged_cells if data.sizes["train_rows"] > ROWS_PER_TASK else weighted_cells
    )
    with aggregate_rows(data) as train_df:
        mllib_model = estimator.fit(train_df)
    settings = {
        "model_type": "GradientBoostingRegressor",
        "n_estimators": trees,
        "learning_rate": learning_rate,
        "max_depth": max_depth,
        "random_state": seed,
    }
    return Model(data.featurizer, [mllib_model], [1.0], settings)


def weighted_cells(data: TrainingSet) -> AbstractContextManager[DataFrame]:
    """Deduplicate the training split on features and label, using the row counts as weights.

    A learner that does no random sampling fits the same model as on the original rows, while
    scanning fewer rows on each pass.
    """
    weighted_df = _deduplicate_with_weights(data)
    return _cached_training_rows(
        weighted_df, math.ceil(weighted_df.count() / ROWS_PER_TASK), data.task
    )


def averaged_cells(data: TrainingSet) -> AbstractContextManager[DataFrame]:
    """Aggregate training rows with identical features into one weighted row with their mean label.

    A tree cannot separate such rows, so split gains and leaf means are unchanged under squared
    error. Only ties between splits may be broken differently because of rounding.
    """
    inputs = data.task.inputs
    total_weight = F.sum("weight")
    mean = F.sum(col("weight") * col("label")) / total_weight
    # Sum the labels in sorted order so floating-point rounding is deterministic.
    sorted_df = (
        _deduplicate_with_weights(data)
        .repartition(*inputs)
        .sortWithinPartitions(*inputs, "label")
    )
    averaged_df = stage_as_parquet(
        sorted_df.groupBy(*inputs).agg(
            mean.alias("label"), total_weight.alias("weight")
        )
    )
    return _cached_training_rows(
        averaged_df, math.ceil(averaged_df.count() / AVERAGED_CELLS_PER_TASK), data.task
    )


def _deduplicate_with_weights(data: TrainingSet) -> DataFrame:
    """Return the distinct training inputs and ``label``, with their row count as ``weight``."""
    data.require(TRAIN)
    grouped = data.train.groupBy(
        *data.task.inputs, col(data.task.target).alias("label")
    )
    return stage_as_parquet(grouped.agg(count("*").alias("weight")))


@contextmanager
def _cached_training_rows(
    rows: DataFrame, tasks: int, task: Task
) -> Iterator[DataFrame]:
    """Yield the rows as cached MLlib input, hash-partitioned and sorted by value.

    This makes training deterministic regardless of file layout or cluster configuration.
    """
    partitioned_df = rows.repartition(tasks, row_hash(rows.columns))
    cached_df = _as_vectors(
        partitioned_df.sortWithinPartitions(*rows.columns), task
    ).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def _as_vectors(rows: DataFrame, task: Task) -> DataFrame:
    # Declare the classes in the label metadata so the model keeps both even if the data has only one.
    label_metadata = (
        {"ml_attr": {"type": "nominal", "vals": task.classes}} if task.classes else {}
    )
    label = col("label").cast("double").alias("label", metadata=label_metadata)
    return with_feature_vector(rows, task).select("features", label, "weight")
