"""Build a cosine nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

Points are rows of (``node``, ``space``, ``vector``, ``copies``) and are only compared within the
same space. The graph is an edge table (``node``, ``other``, ``cosine``, ``step``), where ``step``
is the iteration that found the edge. An edge whose similarity meets the threshold is called a link.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    greatest,
    lit,
    log2,
    posexplode,
    struct,
    when,
    xxhash64,
)

from farelake.functions.hashing import SEED
from farelake.llm.arrays import find_runs
from farelake.llm.corpus import checkpoint_to_storage
from farelake.operators.ordering import top_n_per_group

LEAF_POINTS = 128
TREES_PER_PASS = 6

_EDGE_SCHEMA = "node bigint, other bigint, cosine double"
_NUM_HYPERPLANES = 62
_CANDIDATES_PER_POINT = 2


class Vectors:
    """An Arrow column of non-zero, finite vectors, which may differ in length."""

    def __init__(self, column: pa.Array):
        self.values = column.values.to_numpy()
        self.offsets = column.offsets.to_numpy()
        self.lengths = np.diff(self.offsets)

    def units(self, rows: np.ndarray) -> np.ndarray:
        """Return the given rows, which must have equal length, as float64 unit vectors."""
        indices = self.offsets[rows, None] + np.arange(self.lengths[rows[0]])
        matrix = self.values[indices].astype(float)
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


@dataclass(frozen=True)
class NNDescent:
    """NN-descent steps for a given similarity threshold.

    A neighbour list holds ``neighbours`` edges. Its capacity doubles whenever all of them are
    links, up to ``most_neighbours``. A point with that many links is flagged as ``crowded``.
    """

    threshold: float
    neighbours: int = 4
    most_neighbours: int = 32

    def is_link(self) -> Column:
        """Return whether an edge's cosine similarity meets the threshold."""
        return col("cosine") >= self.threshold

    def from_trees(self, points: DataFrame, step: int) -> DataFrame:
        """Generate candidate edges from the leaves of new random projection trees.

        Each tree sorts the points by which side of each random hyperplane they fall on, then splits
        that order into leaves. This bounds the leaf size even when many points have the same path.
        """

        @arrow_udf("array<bigint>")
        def compute_paths(vectors: pa.Array) -> pa.Array:
            return _tree_paths(vectors, step)

        sort_keys = ("tree", "space", "path", "shuffle")
        with_paths = checkpoint_to_storage(
            points.select("*", compute_paths("vector").alias("paths"))
        )
        return (
            with_paths.select(
                "node", "space", "vector", posexplode("paths").alias("tree", "path")
            )
            .withColumn("shuffle", xxhash64("node", "tree", lit(step)))
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                _CandidateGenerator(self.threshold, self.most_neighbours).in_leaves,
                _EDGE_SCHEMA,
            )
        )

    def from_neighbours(
        self, points: DataFrame, graph: DataFrame, step: int
    ) -> DataFrame:
        """Generate candidate edges by a local join of each point's forward and reverse neighbours.

        Only neighbourhoods that gained an edge in ``step`` are joined, and ``crowded`` lists are
        skipped. Reverse neighbours are limited to the nearest ``neighbours`` to bound hub nodes.
        """
        edges = graph.filter(~col("crowded")).select("node", "other", "cosine", "step")
        reverse_edges = edges.toDF("other", "node", "cosine", "step")
        top_reverse = top_n_per_group(
            reverse_edges, self.neighbours, [desc("cosine"), "other"], ["node"]
        )
        vectors = points.select(col("node").alias("other"), "vector")
        return (
            edges.unionByName(top_reverse.drop("rank"))
            .join(vectors, "other")
            .groupBy("node")
            .agg(
                collect_list(struct("other", "vector")).alias("members"),
                F.max("step").alias("step"),
            )
            .filter(col("step") == step)
            .mapInArrow(
                _CandidateGenerator(self.threshold, self.most_neighbours).in_lists,
                _EDGE_SCHEMA,
            )
        )

    def merge(
        self, graph: DataFrame | None, candidates: DataFrame, step: int
    ) -> DataFrame:
        """Merge in candidates and checkpoint each node's best edges, with a ``crowded`` flag."""
        edges = candidates.withColumn("step", lit(step))
        if graph is not None:
            edges = edges.unionByName(graph.drop("crowded"))
        deduplicated = edges.groupBy("node", "other").agg(
            F.max("cosine").alias("cosine"), F.min("step").alias("step")
        )
        priority = when(self.is_link(), 3 - col("cosine")).otherwise(col("cosine"))
        top_edges = top_n_per_group(
            deduplicated, self.most_neighbours, [priority.desc(), "other"], ["node"]
        )
        node_window = Window.partitionBy("node")
        with_counts = top_edges.withColumn(
            "links", count_if(self.is_link()).over(node_window)
        )
        doublings = greatest(ceil(log2((col("links") + 1) / self.neighbours)), lit(0))
        pruned_graph = with_counts.filter(
            col("rank") <= self.neighbours * F.pow(lit(2), doublings)
        )
        is_crowded = col("links") == self.most_neighbours
        return checkpoint_to_storage(
            pruned_graph.select(*edges.columns, is_crowded.alias("crowded"))
        )


@dataclass(frozen=True)
class _CandidateGenerator:
    """Generates candidate edges by comparing small groups of points pairwise within a task."""

    threshold: float
    most_neighbours: int

    def in_leaves(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield candidate edges within each leaf. Points must be sorted in tree order."""
        for batch in batches:
            starts, lengths = find_runs(
                batch["space"].to_numpy() ^ batch["tree"].to_numpy()
            )
            leaves = (
                leaf
                for start, length in zip(starts, lengths)
                for leaf in np.array_split(
                    start + np.arange(length), -(-length // LEAF_POINTS)
                )
            )
            yield self._propose(
                batch["node"].to_numpy(), Vectors(batch["vector"]), leaves
            )

    def in_lists(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield candidate edges among the ``members`` of each row's neighbourhood."""
        for batch in batches:
            neighbour_ids, vectors = batch["members"].flatten().flatten()
            bounds = np.cumsum([0, *batch["members"].value_lengths().to_numpy()])
            nodes = neighbour_ids.to_numpy()
            groups = (
                start + np.unique(nodes[start:end], return_index=True)[1]
                for start, end in zip(bounds, bounds[1:])
            )
            yield self._propose(nodes, Vectors(vectors), groups)

    def _propose(
        self, nodes: np.ndarray, vectors: Vectors, groups: Iterable[np.ndarray]
    ) -> pa.RecordBatch:
        """Return each point's links and nearest neighbours within its group as candidate edges.

        If there are more links than fit in a neighbour list, the least similar take priority,
        because they keep a dense cluster connected.
        """
        edges = [(nodes[:0], nodes[:0], np.empty(0))]
        for rows in groups:
            unit_vectors = vectors.units(rows)
            cosines = unit_vectors @ unit_vectors.T
            priority = np.where(cosines >= self.threshold, 3 - cosines, cosines)
            np.fill_diagonal(priority, -np.inf)
            order = np.argsort(-priority)[:, : min(self.most_neighbours, len(rows) - 1)]
            top_cosines = cosines[np.arange(len(rows))[:, None], order]
            is_candidate = top_cosines >= self.threshold
            is_candidate[:, :_CANDIDATES_PER_POINT] = True
            members = nodes[rows]
            edges.append(
                (
                    members[is_candidate.nonzero()[0]],
                    members[order[is_candidate]],
                    top_cosines[is_candidate],
                )
            )
        node, neighbour, cosine = map(np.concatenate, zip(*edges))
        return pa.record_batch({"node": node, "other": neighbour, "cosine": cosine})


def _tree_paths(column: pa.Array, step: int) -> pa.Array:
    vectors = Vectors(column)
    paths = np.zeros((len(column), TREES_PER_PASS), np.int64)
    for dim in np.unique(vectors.lengths):
        planes = np.random.default_rng([SEED, step]).normal(
            size=(dim, TREES_PER_PASS * _NUM_HYPERPLANES)
        )
        rows = np.flatnonzero(vectors.lengths == dim)
        sign_bits = (vectors.units(rows) @ planes > 0).reshape(
            len(rows), TREES_PER_PASS, _NUM_HYPERPLANES
        )
        paths[rows] = sign_bits @ (1 << np.arange(_NUM_HYPERPLANES))
    return pa.array(list(paths), pa.list_(pa.int64()))
