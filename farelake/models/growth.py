"""Distributed random forest training that grows all trees together.

Rows are binned once and stored in blocks, where rows with identical feature bins form a cell.
Nodes with too many cells for one task are split using per-block histograms, one job per level. The
cells of a smaller node are shuffled to a single task, which builds its whole subtree. The many deep
nodes therefore need no extra jobs or histogram shuffles, and the work scales linearly with the rows.
"""

import heapq
import math
import pickle
import sys
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    every,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftleft,
    when,
)

from farelake.errors import BadInputError
from farelake.models.forest import Forest, tree_from_records
from farelake.models.splits import (
    LEAF,
    NODE_DTYPE,
    ROOT,
    Splitter,
    depth,
    gather,
    histogram,
    leaves,
)
from farelake.operators.ordering import with_running_totals
from farelake.session import get_parallelism
from farelake.sources.storage import checkpoint_dataframe, new_scratch_path

# Every block emits a histogram per large node. To limit their number, beyond this many blocks the
# task size grows instead of the task count, up to ``LARGEST_TASK`` times the base size.
AMPLE_BLOCKS, LARGEST_TASK = 48, 4
# Each level of large nodes scans all blocks. To avoid extra scans on larger inputs, the size limit
# for building a subtree in one task is one cell per ``AMPLE_NODES`` rows, capped at
# ``LARGEST_NODE`` times the base task size.
AMPLE_NODES, LARGEST_NODE = 12, 16
# Subtrees are built in batches of trees. This limits shuffle data on disk to this many cells per
# training row or ``SMALL_SHUFFLE`` cells, whichever is larger.
SHUFFLED_COPIES, SMALL_SHUFFLE = 4, 10_000_000
# Maximum number of distinct feature values to bin on the driver. Larger sets are ranked in Spark.
MAX_LOCAL_VALUES = 250_000

# Use indices instead of a mask when a node has fewer than one in this many of a block's cells.
_SPARSITY_FACTOR = 32
# Usable bits in a bigint, excluding the sign bit.
_KEY_BITS = 63
# Poisson(1) CDF scaled to 65,536, used to map uniform 16-bit draws to bootstrap weights.
_POISSON_THRESHOLDS = np.cumsum(
    [2**16 / math.e / math.factorial(k) for k in range(10)]
).round()

# Maps each internal node of a tree to its split feature and the last bin that goes left.
Splits = Mapping[int, tuple[int, int]]
# Location of a feature's bin in a cell's packed keys: (key index, bit offset, bit width).
BitField = tuple[int, int, int]

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def grow_forest(
    df: DataFrame, num_rows: int, trees: int, splitter: Splitter, rows_per_task: int
) -> Forest:
    """Fit a forest on ``num_rows`` rows of features and ``label``, with a bootstrap sample per tree.

    The result is deterministic regardless of file layout or cluster configuration.
    """
    task_rows = min(
        max(rows_per_task, num_rows // AMPLE_BLOCKS + 1), LARGEST_TASK * rows_per_task
    )
    max_subtree_cells = min(
        max(rows_per_task, num_rows // AMPLE_NODES), LARGEST_NODE * rows_per_task
    )
    thresholds = find_thresholds(df.drop("label"), splitter.max_bins)
    blocks = _store_blocks(
        df, thresholds, math.ceil(num_rows / task_rows), 2 * task_rows
    )
    num_cells, all_finite = blocks.agg(F.sum("cells"), every("finite")).first()
    if not all_finite:
        raise BadInputError("A forest can't be fitted on labels that are not finite")
    records = defaultdict(list)
    splits = defaultdict(dict)
    small_nodes = defaultdict(dict)
    frontier = [(tree, ROOT, num_cells) for tree in range(trees)]
    while frontier:
        large_nodes = defaultdict(dict)
        for tree, node, size in frontier:
            (large_nodes if size > max_subtree_cells else small_nodes)[tree][
                node
            ] = size
        frontier = []
        for result in _map_reduce_nodes(
            blocks, splitter, splits, large_nodes, _histograms, _split_node
        ):
            node_records = np.frombuffer(result.records, NODE_DTYPE)
            records[result.tree].append(node_records)
            splits[result.tree][result.node] = node_records[["feature", "bin"]][
                0
            ].item()
            frontier += [
                (result.tree, *child) for child in zip(result.children, result.cells)
            ]
    fitted_trees = []
    num_batches = math.ceil(
        trees / (max(SHUFFLED_COPIES * num_rows, SMALL_SHUFFLE) // num_cells)
    )
    for batch in batched(range(trees), math.ceil(trees / num_batches)):
        target_nodes = {tree: small_nodes[tree] for tree in batch if small_nodes[tree]}
        num_tasks = len(batch) * num_cells // (LARGEST_TASK * task_rows)
        for result in _map_reduce_nodes(
            blocks,
            splitter,
            splits,
            target_nodes,
            _gather_cells,
            _build_subtree,
            num_tasks,
        ):
            records[result.tree].append(np.frombuffer(result.records, NODE_DTYPE))
        fitted_trees += [
            tree_from_records(np.concatenate(records.pop(tree)), thresholds)
            for tree in batch
        ]
    return Forest(fitted_trees)


def find_thresholds(features: DataFrame, max_bins: int) -> list[np.ndarray]:
    """Return each column's bin thresholds: the lower edge of every bin except the first.

    Each distinct value gets its own bin if ``max_bins`` allows; otherwise quantile bins are used.
    """
    values = F.array(*(col(name).cast("double") for name in features.columns))
    exploded_df = features.select(posexplode(values).alias("feature", "value"))
    counts = checkpoint_dataframe(
        exploded_df.groupBy("feature", "value").agg(count("*").alias("n"))
    )
    head = counts.limit(MAX_LOCAL_VALUES + 1).toArrow()
    if len(head) <= MAX_LOCAL_VALUES:
        feature_ids, bin_mins, bin_maxs = _compute_bins_local(head, max_bins)
    else:
        feature_ids, bin_mins, bin_maxs = _compute_bins_distributed(counts, max_bins)
    if not np.isfinite([bin_mins, bin_maxs]).all():
        raise BadInputError("A forest can't be fitted on features that are not finite")
    midpoints = np.minimum(
        np.nextafter(bin_maxs[:-1] / 2 + bin_mins[1:] / 2, np.inf), bin_mins[1:]
    )
    return [
        midpoints[(feature_ids[:-1] == feature) & (feature_ids[1:] == feature)]
        for feature in range(len(features.columns))
    ]


def _compute_bins_distributed(
    counts: DataFrame, max_bins: int
) -> tuple[np.ndarray, ...]:
    """Return each bin's feature index, minimum and maximum, sorted by feature and bin."""
    ranked_df = with_running_totals(
        counts, {"rank": lit(1), "rows": col("n")}, ["value"], ["feature"]
    )
    quantile = floor((col("rows") - col("n") / 2) * max_bins / col("rows_overall"))
    bin_id = when(col("rank_overall") <= max_bins, col("rank")).otherwise(quantile)
    bin_ranges = ranked_df.groupBy("feature", bin_id).agg(
        F.min("value"), F.max("value")
    )
    feature_ids, _, bin_mins, bin_maxs = np.array(sorted(bin_ranges.collect()), float).T
    return feature_ids, bin_mins, bin_maxs


def _compute_bins_local(counts: pa.Table, max_bins: int) -> tuple[np.ndarray, ...]:
    """Compute the same bins as ``_compute_bins_distributed`` on the driver, without Spark jobs."""
    sorted_counts = counts.sort_by([("feature", "ascending"), ("value", "ascending")])
    feature_ids, values, row_counts = (
        column.to_numpy() for column in sorted_counts.columns
    )
    bin_ids = np.arange(len(row_counts))
    for feature in np.flatnonzero(np.bincount(feature_ids) > max_bins):
        freqs = row_counts[feature_ids == feature]
        bin_ids[feature_ids == feature] = np.floor(
            (freqs.cumsum() - freqs / 2) * max_bins / freqs.sum()
        )
    is_boundary = np.diff([feature_ids, bin_ids]).any(axis=0)
    is_first = np.append(True, is_boundary)
    is_last = np.append(is_boundary, True)
    return feature_ids[is_first], values[is_first], values[is_last]


def _store_blocks(
    df: DataFrame, thresholds: Sequence[np.ndarray], num_tasks: int, most_rows: int
) -> DataFrame:
    """Bin, count and sort the rows, then stage them as numbered blocks in shared storage."""
    features = df.drop("label").columns
    bin_columns = [f"bin_{name}" for name in features]
    # Bucketizer requires at least two bins, so a constant feature gets an extra empty bin.
    bucket_splits = [
        [-np.inf, *(edges.tolist() or [0.0]), np.inf] for edges in thresholds
    ]
    binned_df = Bucketizer(
        splitsArray=bucket_splits, inputCols=features, outputCols=bin_columns
    ).transform(df)
    bins = [col(name).cast("short") for name in bin_columns]
    fields = _bit_fields(thresholds)
    keys = _cell_keys(bins, fields)
    pack = partial(_pack_blocks, fields, most_rows)
    blocks = (
        binned_df.withColumns({"task": pmod(F.hash(*bins), lit(num_tasks)), **keys})
        .groupBy("task", *keys, "label")
        .count()
        .repartitionById(num_tasks, "task")
        .drop("task")
        .sortWithinPartitions(*keys, "label")
        .mapInArrow(pack, "cells bigint, finite boolean, data binary")
        .withColumn("block", monotonically_increasing_id())
    )
    path = new_scratch_path(df.sparkSession)
    blocks.write.parquet(path, compression="zstd")
    # Clean up shuffle files after each job. A separate session leaves concurrent jobs unaffected.
    session = df.sparkSession.newSession()
    session.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    session.conf.set("spark.sql.files.minPartitionNum", num_tasks)
    return session.read.schema(blocks.schema).parquet(path)


def _bit_fields(thresholds: Sequence[np.ndarray]) -> list[BitField]:
    """Allocate a bit field per feature in as few keys as possible, earlier features in higher bits."""
    fields, key, free_bits = [], 0, _KEY_BITS
    for edges in thresholds:
        width = max(len(edges), 1).bit_length()
        if width > free_bits:
            key, free_bits = key + 1, _KEY_BITS
        free_bits -= width
        fields.append((key, free_bits, width))
    return fields


def _cell_keys(bins: Sequence[Column], fields: Sequence[BitField]) -> dict[str, Column]:
    """Pack bins into order-preserving keys, which Spark groups and sorts faster than many columns."""
    keys = defaultdict(int)
    for bin_column, (key, shift, _) in zip(bins, fields):
        keys[f"cell_{key}"] += shiftleft(bin_column.cast("bigint"), shift)
    return dict(keys)


def _map_reduce_nodes(
    blocks: DataFrame,
    splitter: Splitter,
    splits: Mapping[int, Splits],
    target_nodes: Mapping[int, Mapping[int, int]],
    map_fn: Callable[..., list[np.ndarray]],
    reduce_fn: Callable[..., tuple[np.ndarray, list[int], list[int]]],
    num_tasks: int = 1,
) -> list[Row]:
    """Run one job that applies ``map_fn`` per block and target node, then ``reduce_fn`` per node.

    ``target_nodes`` maps each tree to its nodes' cell counts. Map outputs are concatenated in block
    order. Returns each node's new ``records``, and its unfinished ``children`` with their ``cells``.
    """
    if not target_nodes:
        return []
    parallelism = get_parallelism(blocks.sparkSession)
    num_tasks = min(
        sum(map(len, target_nodes.values())),
        max(num_tasks // parallelism, 1) * parallelism,
    )
    task_by_node = _assign_nodes_to_tasks(target_nodes, num_tasks)

    def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            *bins, cell_ids, labels, counts = pickle.loads(block["data"])
            seeds = ([splitter.seed, tree, block["block"] + 1] for tree in target_nodes)
            for tree, totals in zip(
                target_nodes, _bootstrap_totals(cell_ids, labels, counts, seeds)
            ):
                map_outputs = [
                    {
                        "task": task_by_node[tree, node],
                        "tree": tree,
                        "node": node,
                        "block": block["block"],
                        "data": _serialize_arrays(
                            map_fn(splitter, tree, node, bins, totals, members)
                        ),
                    }
                    for node, members in _route_to_nodes(
                        bins, totals[0], splits[tree], target_nodes[tree]
                    )
                ]
                if map_outputs:
                    yield pa.RecordBatch.from_pylist(map_outputs)

    def reduce_node(map_outputs: pa.Table) -> pa.Table:
        tree = map_outputs["tree"][0].as_py()
        node = map_outputs["node"][0].as_py()
        order = np.argsort(map_outputs["block"].to_numpy())
        payloads = [
            pickle.loads(map_outputs["data"][index].as_buffer()) for index in order
        ]
        arrays = [np.concatenate(parts) for parts in zip(*payloads)]
        records, children, cell_counts = reduce_fn(splitter, tree, node, arrays)
        list_columns = (
            pa.array([values], pa.list_(pa.int64()))
            for values in (children, cell_counts)
        )
        names = ["tree", "node", "records", "children", "cells"]
        return pa.table([[tree], [node], [records.tobytes()], *list_columns], names)

    schema = (
        "tree long, node long, records binary, children array<long>, cells array<long>"
    )
    return (
        blocks.select("block", "data")
        .mapInArrow(
            map_blocks, "task long, tree long, node long, block long, data binary"
        )
        .withColumn("task", col("task").cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", "tree", "node")
        .applyInArrow(reduce_node, schema)
        .collect()
    )


def _assign_nodes_to_tasks(
    target_nodes: Mapping[int, Mapping[int, int]], num_tasks: int
) -> dict[tuple[int, int], int]:
    """Assign each (tree, node) pair to a task, greedily balancing cell counts across tasks."""
    nodes = [
        (size, tree, node)
        for tree in target_nodes
        for node, size in target_nodes[tree].items()
    ]
    loads = [(0, task) for task in range(num_tasks)]
    task_by_node = {}
    for size, tree, node in sorted(nodes, reverse=True):
        load, task = loads[0]
        task_by_node[tree, node] = task
        heapq.heapreplace(loads, (load + size, task))
    return task_by_node


def _pack_blocks(
    fields: Sequence[BitField], most_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_block(table: pa.Table) -> pa.RecordBatch:
        *keys, labels, counts = (column.to_numpy() for column in table.columns)
        is_first = np.append(True, np.diff(keys).any(axis=0))
        cell_keys = [key_values[is_first] for key_values in keys]
        bins = (
            (cell_keys[key] >> shift) & (2**width - 1) for key, shift, width in fields
        )
        data = _serialize_arrays([*bins, np.cumsum(is_first) - 1, labels, counts])
        all_finite = bool(np.isfinite(labels).all())
        return pa.record_batch(
            {"cells": [int(is_first.sum())], "finite": [all_finite], "data": [data]}
        )

    buffer = None
    for batch in batches:
        buffer = (
            pa.concat_tables([buffer, pa.table(batch)]) if buffer else pa.table(batch)
        )
        while len(buffer) >= most_rows:
            yield build_block(buffer[:most_rows])
            buffer = buffer[most_rows:]
    if buffer:
        yield build_block(buffer)


def _bootstrap_totals(
    cell_ids: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    seeds: Iterable[list[int]],
) -> Iterator[np.ndarray]:
    """For each seed, yield per-cell weights and label sums from a row-level Poisson bootstrap."""
    is_extra = np.append(False, cell_ids[1:] == cell_ids[:-1])
    first_idx, extra_idx, duplicate_idx = map(
        np.flatnonzero, (~is_extra, is_extra, counts > 1)
    )
    first_labels = labels[first_idx].astype(float)
    extra_labels = labels[extra_idx].astype(float)
    extra_cell_ids = cell_ids[extra_idx].astype(np.intp)
    poisson_rates = counts[duplicate_idx].astype(float)
    weight_lookup = np.searchsorted(
        _POISSON_THRESHOLDS, np.arange(2**16), "right"
    ).astype(float)
    for rng in map(np.random.default_rng, seeds):
        weights = np.zeros(1)
        # Resample if all weights are zero, as can happen on tiny inputs: a tree needs at least one row.
        while not weights.max():
            weights = gather(
                weight_lookup, rng.integers(2**16, size=len(counts), dtype=np.uint16)
            )
            weights[duplicate_idx] = rng.poisson(poisson_rates)
        # Initialize each cell from its first row, so only its extra rows need the slower scatter-add.
        totals = np.empty((2, len(first_idx)))
        extra_weights = gather(weights, extra_idx)
        totals[0] = gather(weights, first_idx)
        np.multiply(totals[0], first_labels, out=totals[1])
        np.add.at(totals[0], extra_cell_ids, extra_weights)
        np.add.at(totals[1], extra_cell_ids, extra_weights * extra_labels)
        yield totals


def _route_to_nodes(
    bins: Sequence[np.ndarray],
    weights: np.ndarray,
    splits: Splits,
    target_nodes: Collection[int],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty target node with the indices of the sampled cells that reach it.

    A boolean mask is cheaper than indices while a node holds a large fraction of the block.
    """
    path_nodes = {
        node >> shift for node in target_nodes for shift in range(depth(node))
    }
    stack = [(ROOT, weights > 0)]
    while stack:
        node, members = stack.pop()
        is_mask = members.dtype == bool
        if is_mask and (
            node in target_nodes
            or _SPARSITY_FACTOR * np.count_nonzero(members) < len(members)
        ):
            members, is_mask = np.flatnonzero(members), False
        if not len(members):
            continue
        if node in target_nodes:
            yield node, members
            continue
        feature, split_bin = splits[node]
        goes_right = (
            bins[feature] if is_mask else gather(bins[feature], members)
        ) > split_bin
        for child, child_mask in ((2 * node, ~goes_right), (2 * node + 1, goes_right)):
            if child in path_nodes:
                stack.append(
                    (
                        child,
                        (
                            members & child_mask
                            if is_mask
                            else members.compress(child_mask)
                        ),
                    )
                )


def _histograms(
    splitter: Splitter,
    tree: int,
    node: int,
    bins: list,
    totals: np.ndarray,
    members: np.ndarray,
) -> list[np.ndarray]:
    """Return four arrays per candidate feature: bin indices, weights, label sums and cell counts."""
    cell_stats = [*gather(totals, members, axis=1), None]
    arrays = []
    for (feature,) in splitter.candidates(tree, np.array([node])):
        keys, sums = histogram(
            gather(bins[feature], members), cell_stats, splitter.max_bins
        )
        arrays += [keys, *sums]
    return arrays


def _split_node(
    splitter: Splitter, tree: int, node: int, lines: list[np.ndarray]
) -> tuple[np.ndarray, list[int], list[int]]:
    nodes = np.array([node])
    if depth(node) == splitter.max_depth:
        return leaves(nodes, lines[2].sum() / lines[1].sum()), [], []
    histograms = (
        histogram(keys, np.array(totals, float), splitter.max_bins)
        for keys, *totals in batched(lines, 4)
    )
    records, children, child_totals = splitter.split(
        nodes, splitter.candidates(tree, nodes), histograms
    )
    weights, sums, cell_counts = child_totals
    if records["feature"][0] == LEAF or depth(node) + 1 == splitter.max_depth:
        return np.concatenate([records, leaves(children, sums / weights)]), [], []
    return records, children.tolist(), cell_counts.astype(int).tolist()


def _gather_cells(
    splitter: Splitter,
    tree: int,
    node: int,
    bins: list,
    totals: np.ndarray,
    members: np.ndarray,
) -> list[np.ndarray]:
    return [gather(array, members) for array in (*bins, *totals)]


def _build_subtree(
    splitter: Splitter, tree: int, node: int, lines: list[np.ndarray]
) -> tuple[np.ndarray, list[int], list[int]]:
    return splitter.subtree(tree, node, lines[:-2], lines[-2:]), [], []


def _serialize_arrays(lines: Iterable[np.ndarray]) -> bytes:
    """Pickle the arrays, downcasting each to the smallest unsigned dtype where that is lossless."""

    def downcast(array: np.ndarray) -> np.ndarray:
        min_value, max_value = array.min(), array.max()
        if not 0 <= min_value <= max_value < 2**32:
            return array
        converted = array.astype(np.min_scalar_type(int(max_value)))
        return (
            converted
            if array.dtype.kind != "f" or (converted == array).all()
            else array
        )

    return pickle.dumps([downcast(array) for array in lines])
