"""Find near-duplicate embeddings using an NN-descent graph with a recall audit."""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    array_max,
    array_min,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    first,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from farelake.functions.hashing import SEED
from farelake.functions.rows import sum_or_zero
from farelake.llm.components import (
    symmetrize_edges,
    connected_components,
    with_component,
)
from farelake.llm.corpus import (
    nest_row,
    sample_by_hash,
    unnest_row,
    checkpoint_to_storage,
)
from farelake.llm.expressions import let, total
from farelake.llm.neighbour_graph import NNDescent, Vectors
from farelake.operators.frames import union_all
from farelake.operators.joins import join_lookup, salted_join

BLOCK_POINTS = 512
CONVERGENCE_THRESHOLD = 0.001

_MAX_JOINS_PER_PASS = 10
_AUDIT_BLOCK_POINTS = 8000
_ROUNDING_MARGIN = 1e-9
_ANGLE_MARGIN = 1e-5


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.98,
    target_recall: float = 0.98,
    audit_size: int = 1000,
    max_passes: int = 5,
    min_linked: int = 100,
    max_audit_size: int = 64_000,
) -> DataFrame:
    """Group near-duplicate rows (``vec_id``, ``embedding``, ``label``) by cosine similarity.

    Rows are linked if they share a label and their similarity is at least ``threshold``. Adds
    ``n_links`` (the number of directly linked rows), ``component_id`` (the smallest id in the
    connected component) and ``kept`` (whether the row has that id). There are no false positives.

    Each pass seeds the graph from new trees and runs NN-descent until it converges. Recall is then
    measured against a brute-force search for ``audit_size`` sampled vectors, and passes repeat
    while ``audited_recall`` is below ``target_recall``. If a neighbour list overflows, the members
    and link counts of its component are computed exactly.

    The audit sample grows until ``min_linked`` of its vectors have a link or it covers the whole
    table. If it reaches ``max_audit_size`` without doing either, ``audited_recall`` is null and
    passes repeat until two in a row add almost no links, up to ``max_passes``. It is also null if
    no distinct vectors are linked.

    A row has no links if its label or vector is null, or if the vector is empty, all zeros or
    contains a null or non-finite value. Vectors of different dimensions never link. Identical
    vectors always do, including in duplicate rows. Rows with a null id are never kept, and a group
    with only null ids has a null ``component_id``. See the package docstring for the handling of
    extra columns and empty tables.
    """
    rows = nest_row(
        embeddings,
        space=_blocking_key(),
        vector=when(_is_valid_embedding(), col("embedding")),
    )
    points = checkpoint_to_storage(
        rows.filter(isnotnull("vector"))
        .groupBy("space", "vector")
        .agg(count("*").alias("copies"), F.min("row.vec_id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    descent = NNDescent(threshold)
    graph = None
    step = 0
    recall = None
    link_totals = []
    ground_truth = _sample_ground_truth(
        points, threshold, audit_size, min_linked, max_audit_size
    )
    for _ in range(max(max_passes, 1)):
        graph, step = _descend(descent, points, graph, step + 1)
        members = checkpoint_to_storage(_count_links(descent, points, graph))
        links = col("n_links") - col("copies") + 1
        if ground_truth is None:
            # Check two passes: when links are sparse, a single pass may add none by chance.
            link_totals.append(members.agg(sum_or_zero(links)).first()[0])
            done = (
                len(link_totals) > 2
                and link_totals[-1] - link_totals[-3]
                <= CONVERGENCE_THRESHOLD * link_totals[-1]
            )
        else:
            node_recall = least(links, "true_links") / col("true_links")
            (recall,) = (
                members.join(broadcast(ground_truth), "node")
                .agg(avg(node_recall))
                .first()
            )
            done = recall is None or recall >= target_recall
        if done:
            break

    group_ids = members.groupBy("component").agg(F.min("first_id").alias("group_id"))
    assignments = salted_join(members, group_ids, ["component"]).select(
        "space", "vector", "n_links", "group_id"
    )
    joined = salted_join(rows, assignments, ["space", "vector"], "left")
    component = coalesce("group_id", "row.vec_id")
    return unnest_row(
        joined,
        n_links=zeroifnull("n_links").cast("bigint"),
        component_id=component,
        kept=coalesce(component == col("row.vec_id"), lit(False)),
        audited_recall=lit(recall).cast("double"),
    )


def _descend(
    descent: NNDescent, points: DataFrame, graph: DataFrame | None, step: int
) -> tuple[DataFrame, int]:
    graph = descent.merge(graph, descent.from_trees(points, step), step)
    for step in range(step + 1, step + 1 + _MAX_JOINS_PER_PASS):
        graph = descent.merge(
            graph, descent.from_neighbours(points, graph, step - 1), step
        )
        links = graph.filter(descent.is_link() & ~col("crowded"))
        new_count, total_count = links.agg(
            count_if(col("step") == step), count("*")
        ).first()
        if new_count <= CONVERGENCE_THRESHOLD * total_count:
            break
    return graph, step


def _count_links(descent: NNDescent, points: DataFrame, graph: DataFrame) -> DataFrame:
    """Return each point with its ``component`` and ``n_links``.

    A ``crowded`` point has more links than its neighbour list can hold, so its component is treated
    as dense: it is merged with every component it links to, and its links are counted exactly.
    """
    links = graph.filter(descent.is_link()).select("node", "other").toDF("a", "b")
    components = connected_components(links)
    members = checkpoint_to_storage(with_component(points, components))
    weights = points.select(col("node").alias("other"), "copies")
    weighted_edges = symmetrize_edges(links).distinct().join(weights, "other")
    counts = weighted_edges.groupBy("node").agg(F.sum("copies").alias("links"))
    overflow_nodes = graph.filter("crowded").select("node")
    if not overflow_nodes.isEmpty():
        dense_components = (
            members.join(overflow_nodes.distinct(), "node")
            .select("component")
            .distinct()
        )
        dense_members, bridges = _expand_dense_components(
            members, checkpoint_to_storage(dense_components), descent.threshold
        )
        if not bridges.isEmpty():
            components = connected_components(bridges.union(components))
            members = with_component(points, components)
            dense_members = checkpoint_to_storage(
                with_component(dense_members.drop("component"), components)
            )
        exact_counts = _count_dense_links(dense_members, descent.threshold)
        counts = (
            counts.union(exact_counts)
            .groupBy("node")
            .agg(F.max("links").alias("links"))
        )
    n_links = zeroifnull("links") + col("copies") - 1
    return members.join(counts, "node", "left").withColumn("n_links", n_links)


def _expand_dense_components(
    members: DataFrame, dense_components: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return all members reachable from ``dense_components`` and the edges between components.

    Runs a breadth-first search over components, using exact comparisons to find the edges.
    """
    visited = []
    frontier = dense_components
    reached = []
    bridges = []
    while True:
        visited.append(frontier)
        reached.append(
            checkpoint_to_storage(salted_join(members, frontier, ["component"]))
        )
        bridges.append(
            checkpoint_to_storage(_find_bridges(reached[-1], members, threshold))
        )
        neighbours = bridges[-1].select(col("b").alias("component"))
        if (
            neighbours.isEmpty()
            or (
                frontier := checkpoint_to_storage(
                    neighbours.subtract(union_all(visited))
                )
            ).isEmpty()
        ):
            return union_all(reached), union_all(bridges)


def _find_bridges(
    sources: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Return one edge from each component ``a`` in ``sources`` to each linked component ``b``.

    By the triangle inequality, the angle between a linked point and the component's centroid is at
    most the component's radius plus the threshold angle. Every point in that range with the same
    blocking key is compared with all of the component's members.
    """
    cosine = coalesce(_dot(_l2_normalize(col("vector")), col("centre")), lit(-1.0))
    angle = acos(greatest(least(cosine, lit(1.0)), lit(-1.0)))
    # If the vectors sum to zero, the centroid is undefined and the radius is pi, so any point works.
    centroid = transform(first("centre"), lambda x: coalesce(x, lit(1.0)))
    balls = checkpoint_to_storage(
        salted_join(sources, _compute_centroids(sources), ["component"])
        .groupBy("space", col("component").alias("node"))
        .agg(centroid.alias("centre"), F.max(angle).alias("radius"))
    )
    points = members.select("space", "component", "node", "vector")
    schema = f"{points.drop('space').schema.toDDL()}, crowd bigint"
    nearby = checkpoint_to_storage(
        _compare_blocks(
            balls, points, "space", partial(_points_within_radius, threshold), schema
        )
    )
    source_points = sources.select(col("component").alias("crowd"), "node", "vector")
    find_links = partial(_linked_components, threshold)
    return _compare_blocks(
        source_points, nearby, "crowd", find_links, "a bigint, b bigint"
    ).distinct()


def _compare_blocks(
    left: DataFrame,
    right: DataFrame,
    key: str,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to every pair of ``left`` and ``right`` blocks with the same key.

    ``left`` should already be checkpointed.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        is_left = tile["host"].to_numpy()
        return compare(tile.filter(is_left), tile.filter(~is_left))

    def select_by_side(left_col: str, right_col: str) -> Column:
        return when(col("host"), col(left_col)).otherwise(col(right_col))

    rows = left.withColumn("host", lit(True)).unionByName(
        right.withColumn("host", lit(False)), allowMissingColumns=True
    )
    block_counts = rows.groupBy(key).agg(
        ceil(count_if("host") / BLOCK_POINTS).alias("host_blocks"),
        ceil(count_if(~col("host")) / BLOCK_POINTS).alias("guest_blocks"),
    )
    partner_blocks = sequence(lit(0), select_by_side("guest_blocks", "host_blocks") - 1)
    return (
        join_lookup(
            rows,
            checkpoint_to_storage(
                block_counts.filter("host_blocks > 0 AND guest_blocks > 0")
            ),
            [key],
        )
        .withColumn(
            "block",
            pmod(xxhash64("node"), select_by_side("host_blocks", "guest_blocks")),
        )
        .withColumn("partner", explode(partner_blocks))
        .groupBy(
            key, select_by_side("block", "partner"), select_by_side("partner", "block")
        )
        .applyInArrow(compare_tile, schema)
    )


def _points_within_radius(
    threshold: float, balls: pa.Table, points: pa.Table
) -> pa.Table:
    max_angle = (
        balls["radius"].to_numpy()
        + np.arccos(np.clip(threshold, -1, 1))
        + _ANGLE_MARGIN
    )
    min_cosine = np.where(max_angle < np.pi, np.cos(max_angle), -np.inf)
    in_range = (
        _unit_vectors(points["vector"]) @ _unit_vectors(balls["centre"]).T >= min_cosine
    )
    ball_components = balls["node"].to_numpy()
    point_idx, ball_idx = np.nonzero(
        in_range & (points["component"].to_numpy()[:, None] != ball_components)
    )
    matches = points.select(["component", "node", "vector"]).take(point_idx)
    return matches.append_column("crowd", pa.array(ball_components[ball_idx]))


def _linked_components(
    threshold: float, members: pa.Table, nearby: pa.Table
) -> pa.Table:
    linked = (
        _unit_vectors(nearby["vector"]) @ _unit_vectors(members["vector"]).T
        >= threshold
    )
    component_ids = np.unique(nearby["component"].to_numpy()[linked.any(axis=1)])
    return pa.table(
        {
            "a": np.full_like(component_ids, members["crowd"][0].as_py()),
            "b": component_ids,
        }
    )


def _unit_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    return Vectors(vectors.combine_chunks()).units(np.arange(len(vectors)))


def _count_dense_links(members: DataFrame, threshold: float) -> DataFrame:
    """Count each member's ``links`` within its component exactly, without materializing pairs.

    Core members lie within half the threshold angle of the centroid, so they all link to each other
    and need no comparison. The remaining (rim) members are compared with every member, in tiles of
    two blocks per task.
    """
    min_core_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
    near_centroid = _dot(_l2_normalize(col("vector")), col("centre")) >= min_core_cosine
    classified = checkpoint_to_storage(
        salted_join(members, _compute_centroids(members), ["component"]).select(
            "component",
            "node",
            "vector",
            "copies",
            coalesce(near_centroid, lit(False)).alias("core"),
        )
    )
    is_core = col("core")
    rim_blocks = col("rim_blocks")
    core_blocks = col("core_blocks")
    sizes = classified.groupBy("component").agg(
        ceil(count_if(~is_core) / BLOCK_POINTS).alias("rim_blocks"),
        ceil(count_if(is_core) / BLOCK_POINTS).alias("core_blocks"),
        F.sum(when(is_core, col("copies"))).alias("core_rows"),
    )
    node_hash = xxhash64("node")
    block = when(is_core, rim_blocks + pmod(node_hash, core_blocks)).otherwise(
        pmod(node_hash, rim_blocks)
    )
    blocked = salted_join(classified, sizes, ["component"]).withColumn("block", block)
    last_partner_block = (
        when(is_core, rim_blocks).otherwise(rim_blocks + core_blocks) - 1
    )
    tile_counts = (
        blocked.filter(rim_blocks > 0)
        .withColumn("partner", explode(sequence(lit(0), last_partner_block)))
        .groupBy("component", least("block", "partner"), greatest("block", "partner"))
        .applyInArrow(
            lambda tile: _count_tile_links(tile, threshold), "node bigint, links bigint"
        )
    )
    core_counts = blocked.filter(is_core).select(
        "node", col("core_rows") - col("copies")
    )
    return (
        tile_counts.union(core_counts)
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )


def _count_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    unit_vectors = _unit_vectors(tile["vector"])
    blocks = tile["block"].to_numpy()
    partner_blocks = tile["partner"].to_numpy()
    linked = (unit_vectors @ unit_vectors.T >= threshold) & (
        partner_blocks[:, None] == blocks
    )
    np.fill_diagonal(linked, False)
    return pa.table({"node": tile["node"], "links": linked @ tile["copies"].to_numpy()})


def _compute_centroids(members: DataFrame) -> DataFrame:
    sums = (
        members.select("component", posexplode(_l2_normalize(col("vector"))))
        .groupBy("component", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    vector_sum = sort_array(collect_list(struct("pos", "sum")))["sum"]
    return sums.groupBy("component").agg(_l2_normalize(vector_sum).alias("centre"))


def _sample_ground_truth(
    points: DataFrame, threshold: float, size: int, min_linked: int, max_size: int
) -> DataFrame | None:
    """Compute ``true_links`` for a sample grown in blocks; return None if too few have links."""
    sample_hash = xxhash64(lit(SEED), "space", "vector")
    hashed = points.select("node", "space", "vector", sample_hash.alias("draw"))
    remaining = hashed
    num_points = points.count()
    blocks = []
    num_audited = 0
    num_linked = 0
    while size > 0 and len(
        sample := sample_by_hash(remaining, col("draw"), size).toArrow()
    ):
        blocks.append(
            checkpoint_to_storage(_exact_link_counts(points, sample, threshold))
        )
        num_audited = num_audited + len(sample)
        num_linked = num_linked + blocks[-1].count()
        if num_linked >= max(min_linked, 1) or num_audited == num_points:
            return union_all(blocks)
        remaining = hashed.filter(col("draw") > max(sample["draw"].to_pylist()))
        size = min(3 * num_audited, _AUDIT_BLOCK_POINTS, max_size - num_audited)
    return None


def _exact_link_counts(
    points: DataFrame, sample: pa.Table, threshold: float
) -> DataFrame:
    """Count ``true_links`` for each sampled point by brute force, omitting points with none."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_nodes = sample["node"].to_numpy()
        query_spaces = sample["space"].to_numpy()
        queries = Vectors(sample["vector"].combine_chunks())
        links = np.zeros(len(sample), np.int64)
        for batch in batches:
            vectors = Vectors(batch["vector"])
            node, space, copies = (
                batch[name].to_numpy() for name in ("node", "space", "copies")
            )
            for key in np.intersect1d(query_spaces, space):
                query_idx = np.flatnonzero(query_spaces == key)
                batch_idx = np.flatnonzero(space == key)
                query_vectors = queries.units(query_idx)
                for block in np.array_split(
                    batch_idx, -(-len(batch_idx) // BLOCK_POINTS)
                ):
                    linked = query_vectors @ vectors.units(block).T >= threshold
                    links[query_idx] += (
                        linked & (query_nodes[query_idx, None] != node[block])
                    ) @ copies[block]
        yield pa.record_batch(
            {"node": query_nodes[links > 0], "links": links[links > 0]}
        )

    counts = points.mapInArrow(count_partition, "node bigint, links bigint")
    return counts.groupBy("node").agg(F.sum("links").alias("true_links"))


def _blocking_key() -> Column:
    return xxhash64("label", F.size("embedding"))


def _is_valid_embedding() -> Column:
    all_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False))
    )
    return isnotnull("label") & all_finite & exists("embedding", lambda x: x != 0)


def _l2_normalize(vector: Column) -> Column:
    """Normalize to unit length, first dividing by the largest absolute value to avoid overflow."""

    def divide(values: Column, scalar: Column) -> Column:
        return let(
            scalar, lambda divisor: transform(values, lambda x: try_divide(x, divisor))
        )

    scaled = divide(
        vector, greatest(array_max(vector), -array_min(vector)).cast("double")
    )
    return let(scaled, lambda values: divide(values, sqrt(_dot(values, values))))


def _dot(vector: Column, other: Column) -> Column:
    return total(zip_with(vector, other, lambda x, y: x * y), "double")
