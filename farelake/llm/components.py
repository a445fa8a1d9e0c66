"""Connected components by iterative graph contraction over bounded-size partitions."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    struct,
)

from farelake.llm.arrays import ngram_hashes
from farelake.llm.corpus import checkpoint_to_storage
from farelake.operators.joins import salted_join

LINKS_PER_TASK = 250_000


def symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    """Expand each edge (``a``, ``b``) into two rows (``node``, ``other``), one per direction."""
    pairs = (
        struct(col(x).alias("node"), col(y).alias("other")) for x, y in ("ab", "ba")
    )
    return edges_df.select(inline(array(*pairs)))


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by a representative node.

    ``edges_df`` has columns ``a`` and ``b`` and must already be materialized.

    In each iteration, a task contracts every local component in its partition to the node with the
    lowest hash. Nodes shared by several local components connect them, and only those edges pass
    to the next iteration. Reseeding the hash each time shrinks any graph, including long chains.
    No step joins or groups the neighbours of a high-degree node.
    """
    mappings, num_edges = [], edges_df.count()
    while num_edges or not mappings:
        num_partitions = max(math.ceil(num_edges / LINKS_PER_TASK), 1)
        contracted_df = checkpoint_to_storage(
            edges_df.select("a", "b")
            .repartition(num_partitions)
            .mapInArrow(
                partial(_contract_edges, len(mappings)), "node bigint, piece bigint"
            )
            .groupBy("node")
            .agg(
                F.min("piece").alias("component"), collect_set("piece").alias("pieces")
            )
        )
        mappings.append(contracted_df.select("node", "component"))
        pairs_df = contracted_df.select(
            col("component").alias("a"), explode("pieces").alias("b")
        )
        edges_df = pairs_df.filter(col("a") != col("b"))
        num_edges = edges_df.count()
    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        joined_df = salted_join(
            mapping_df, labels_df.toDF("component", "later"), ["component"], "left"
        )
        labels_df = checkpoint_to_storage(
            joined_df.select("node", coalesce("later", "component").alias("component"))
        )
    return labels_df


def with_component(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    joined_df = df.join(components_df, "node", "left")
    return joined_df.withColumn("component", coalesce("component", "node"))


def _contract_edges(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Attach each root to its lowest-hash neighbour and compress paths until no edges remain."""
    endpoints = np.hstack(
        [np.empty((2, 0), np.int64), *(np.stack(batch.columns) for batch in batches)]
    )
    hashes = ngram_hashes(
        endpoints.ravel().view(np.uint64) ^ ngram_hashes(np.array([seed + 1]), 1), 1
    )
    _, first_idx, edges = np.unique(
        ngram_hashes(hashes, 1), return_index=True, return_inverse=True
    )
    nodes = endpoints.ravel()[first_idx]
    edges = edges.reshape(2, -1)
    roots = np.arange(len(first_idx))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
        edges = roots[edges]
    yield pa.record_batch({"node": nodes, "piece": nodes[roots]})
