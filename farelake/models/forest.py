"""A fitted random forest stored as flat arrays (13 bytes per node) and broadcast for inference."""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext, cloudpickle
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col

from farelake.models.splits import LEAF, depth, gather

# A tree holds its ``depth``, its feature ``importances`` and three per-node arrays: the split
# ``feature``, the ``right`` child index and a threshold ``value``. Rows below the threshold go to
# the left child, at ``right - 1``. A leaf is its own right child, and its value is the prediction.
Tree = dict[str, np.ndarray | int]
_ARRAY_FIELDS = ("importances", "feature", "right", "value")
_SCHEMA = (
    "tree bigint, depth bigint, importances array<double>, "
    "feature array<tinyint>, right array<int>, value array<double>"
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True, eq=False)
class Forest:
    """A tree ensemble that averages predictions. Property names match MLlib's tree models."""

    trees: list[Tree]

    @property
    def getNumTrees(self) -> int:
        """The number of trees in the ensemble."""
        return len(self.trees)

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of a tree's impurity decrease, averaged over the trees."""
        return DenseVector(_normalize(sum(tree["importances"] for tree in self.trees)))

    def prediction(self, input_columns: Sequence[str]) -> Column:
        """Return a column with the mean prediction across all trees."""
        broadcast_trees = self._broadcast

        def predict(*columns: pa.Array) -> pa.Array:
            values = [column.to_numpy(zero_copy_only=False) for column in columns]
            return pa.array(_predict_mean(broadcast_trees.value, values))

        return arrow_udf(predict, "double")(
            *(col(name).cast("double") for name in input_columns)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite the Parquet table at ``path`` with one row per tree.

        Executors write from the broadcast variable to avoid extra copies in driver memory.
        """
        broadcast_trees = self._broadcast

        def serialize_trees(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tree_id in (
                tree_id for batch in batches for tree_id in batch["id"].to_pylist()
            ):
                columns = {
                    name: [broadcast_trees.value[tree_id][name]]
                    for name in ("depth", *_ARRAY_FIELDS)
                }
                yield pa.record_batch({"tree": [tree_id], **columns})

        trees_df = spark.range(len(self.trees)).mapInArrow(serialize_trees, _SCHEMA)
        trees_df.write.parquet(path, "overwrite", compression="zstd")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        """Load a forest written by ``save``."""
        table = spark.read.schema(_SCHEMA).parquet(path).toArrow()
        return cls(
            [
                {"depth": table["depth"][index].as_py()}
                | {name: table[name][index].values.to_numpy() for name in _ARRAY_FIELDS}
                for index in np.argsort(table["tree"].to_numpy())
            ]
        )

    @cached_property
    def _broadcast(self) -> Broadcast:
        return SparkContext.getOrCreate().broadcast(self.trees)


def tree_from_records(records: np.ndarray, thresholds: Sequence[np.ndarray]) -> Tree:
    """Build a tree from its node records, converting bin indices back to threshold values."""
    records = records[np.argsort(records["node"])]
    nodes, features, values = (
        records[name].copy() for name in ("node", "feature", "value")
    )
    is_internal = features != LEAF
    gains = np.bincount(features[is_internal], values[is_internal], len(thresholds))
    for feature, edges in enumerate(thresholds):
        values[features == feature] = edges[records["bin"][features == feature]]
    right = np.where(
        is_internal, np.searchsorted(nodes, 2 * nodes + 1), np.arange(len(nodes))
    )
    return {
        "depth": depth(nodes[-1]),
        "importances": _normalize(gains),
        "feature": features,
        "right": right.astype(np.int32),
        "value": values,
    }


def _predict_mean(trees: Sequence[Tree], columns: Sequence[np.ndarray]) -> np.ndarray:
    # Prepend a NaN sentinel column for leaves to read. NaN compares false, so rows stay at a leaf.
    matrix = np.column_stack([np.full(len(columns[0]), np.nan), *columns])
    row_offsets = np.arange(len(matrix)) * matrix.shape[1] - LEAF
    mean = np.zeros(len(matrix))
    for tree_count, tree in enumerate(trees, start=1):
        features = tree["feature"].astype(np.intp)
        right = tree["right"].astype(np.intp)
        values = tree["value"]
        nodes = np.zeros(len(matrix), np.intp)
        for _ in range(tree["depth"]):
            goes_left = gather(matrix, row_offsets + gather(features, nodes)) < gather(
                values, nodes
            )
            nodes = gather(right, nodes)
            nodes -= goes_left
        mean += (gather(values, nodes) - mean) / tree_count
    return mean


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / (values.sum() or 1)
