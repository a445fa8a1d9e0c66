import math

import numpy as np
import pytest

from farelake.llm import embedding_dedup, neighbour_graph, queries
from farelake.llm.corpus import read_corpus_table
from farelake.llm.embedding_dedup import embedding_groups
from farelake.llm.neighbour_graph import NNDescent
from farelake.operators.frames import create_small_dataframe
from tests.llm.corpora import assert_preserves_extra_columns
from tests.llm.graphs import reference_components

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"
POINT_SCHEMA = "node bigint, space bigint, vector array<double>, copies bigint"
SIMILARITY_SCHEMA = "node bigint, other bigint, cosine double"


def clusters(sizes, noise, seed=0):
    rng = np.random.default_rng(seed)
    centres = np.repeat(rng.normal(size=(len(sizes), 32)), sizes, axis=0)
    return centres + noise * rng.normal(size=centres.shape)


def brute_force_components(rows):
    """Return each row's link count and component ID. Row IDs must equal their list indices."""
    unit_vectors = np.array([row[1] for row in rows], float)
    labels = np.array([row[2] for row in rows])
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    groups = reference_components(range(len(rows)), np.argwhere(adjacency).tolist())
    return {
        node: (adjacency[node].sum(), min(group)) for group in groups for node in group
    }


def collect_components(groups):
    rows = groups.collect()
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)
    return {row.vec_id: (row.n_links, row.component_id) for row in rows}


def test_small_and_dense_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_POINTS", 64)
    loose = clusters([1] * 600 + [2] * 60 + [5, 9, 20, 300], 0.11)
    tight = clusters([200], 0.01, 1)
    vectors = np.concatenate([loose, tight, loose[595:605], loose[-3:], tight[:1]])
    rows = [(n, vector, int(n % 11 == 0)) for n, vector in enumerate(vectors.tolist())]
    assert collect_components(
        embedding_groups(create_small_dataframe(spark, rows, EMBEDDING_SCHEMA))
    ) == brute_force_components(rows)


def test_finds_bridge_links_from_dense_clusters(spark):
    directions = np.random.default_rng(0).normal(size=(2500, 64))
    directions[:, :2] = 0
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    centre, bridge_axis = np.eye(64)[:2]
    radius, gap = 0.09, math.acos(0.98) - 0.0005

    def rotate(vector, direction, angle):
        return math.cos(angle) * vector + math.sin(angle) * direction

    first_cluster = rotate(centre, directions[:2000], radius)
    second_cluster = rotate(
        rotate(centre, bridge_axis, 2 * radius + gap), directions[2000:], radius
    )
    bridge = [rotate(centre, bridge_axis, radius + n * gap) for n in (0, 1)]
    outliers = [rotate(centre, directions[:30], radius + n * gap) for n in (1, 2)]
    vectors = np.vstack(
        [
            first_cluster,
            second_cluster,
            *bridge,
            *outliers,
            rotate(centre, directions[-1], 0.28),
        ]
    )
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    rows.append((len(rows), rows[0][1], 1))
    expected = brute_force_components(rows)
    assert len({component for _, component in expected.values()}) == 3
    actual = collect_components(
        embedding_groups(create_small_dataframe(spark, rows, EMBEDDING_SCHEMA))
    )
    assert sum(actual[node] != result for node, result in expected.items()) == 0


def test_dense_components_expand_through_links_missing_from_neighbour_lists(spark):
    chain = [(n, 0, [math.cos(0.2 * n), math.sin(0.2 * n)], 1, n) for n in (0, 1, 2, 4)]
    zero_centroid_rows = [
        (5, 1, [1.0, 0.0], 1, 5),
        (6, 1, [-1.0, 0.0], 1, 5),
        (7, 1, [-1.0, -0.1], 1, 7),
    ]
    members = create_small_dataframe(
        spark, chain + zero_centroid_rows, f"{POINT_SCHEMA}, component bigint"
    )
    dense_components = create_small_dataframe(spark, [(0,), (5,)], "component bigint")
    reached, _ = embedding_dedup._expand_dense_components(
        members, dense_components, 0.98
    )
    assert sorted(row.node for row in reached.collect()) == [0, 1, 2, 5, 6, 7]


def test_low_audited_recall_triggers_more_passes(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "TREES_PER_PASS", 2)
    monkeypatch.setattr(neighbour_graph, "LEAF_POINTS", 4)
    rows = [
        (n, vector, 0) for n, vector in enumerate(clusters([2] * 1000, 0.12).tolist())
    ]
    expected = brute_force_components(rows)
    recalls = []
    for passes in (1, 5):
        groups = embedding_groups(
            create_small_dataframe(spark, rows, EMBEDDING_SCHEMA),
            0.98,
            0.95,
            max_passes=passes,
        )
        actual = collect_components(groups)
        assert all(
            actual[node][0] <= n_links for node, (n_links, _) in expected.items()
        )
        recalls.append(
            sum(v[0] for v in actual.values()) / sum(v[0] for v in expected.values())
        )
        assert abs(groups.first().audited_recall - recalls[-1]) < 0.05
    assert recalls[0] < recalls[1] and recalls[1] >= 0.93


@pytest.fixture
def rare_pairs(monkeypatch):
    """Return sparsely linked rows, reducing tree count and leaf size so one pass misses links."""
    monkeypatch.setattr(neighbour_graph, "TREES_PER_PASS", 1)
    monkeypatch.setattr(neighbour_graph, "LEAF_POINTS", 4)
    vectors = clusters([1] * 2000 + [2] * 20, 0.12)
    return [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]


def true_recall(groups, rows):
    actual = collect_components(groups)
    expected = brute_force_components(rows)
    return sum(v[0] for v in actual.values()) / sum(v[0] for v in expected.values())


def test_audit_sample_grows_when_links_are_rare(spark, rare_pairs):
    groups = embedding_groups(
        create_small_dataframe(spark, rare_pairs, EMBEDDING_SCHEMA),
        audit_size=10,
        max_passes=1,
    )
    assert groups.first().audited_recall == pytest.approx(
        true_recall(groups, rare_pairs)
    )
    assert groups.first().audited_recall < 0.75


def test_insufficient_audit_sample_reports_null_recall_and_search_continues(
    spark, rare_pairs
):
    embeddings = create_small_dataframe(spark, rare_pairs, EMBEDDING_SCHEMA)
    groups = embedding_groups(embeddings, audit_size=10, max_audit_size=20)
    assert (
        groups.first().audited_recall is None and true_recall(groups, rare_pairs) > 0.75
    )


def test_nn_descent_finds_two_hop_neighbours_and_grows_saturated_lists(spark):
    vectors = clusters([12], 0.01).tolist()
    points = create_small_dataframe(
        spark, [(n, 0, vector, 1) for n, vector in enumerate(vectors)], POINT_SCHEMA
    )
    ring = [(n, (n + 1) % 12, 0.99) for n in range(12)]
    descent = NNDescent(0.98, neighbours=2)
    graph = descent.merge(
        None, create_small_dataframe(spark, ring, SIMILARITY_SCHEMA), 0
    )
    for step in range(4):
        graph = descent.merge(
            graph, descent.from_neighbours(points, graph, step), step + 1
        )
    assert graph.filter(descent.is_link()).count() == 12 * 11


def test_handles_invalid_vectors_nulls_and_duplicate_ids(spark):
    valid_vector = [1.0, 2.0]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, valid_vector, None),
        (21, valid_vector, None),
        (22, valid_vector, 2),
        (23, [*valid_vector, 0.0], 1),
    ]
    rows += [
        (30, valid_vector, 1),
        (30, valid_vector, 1),
        (None, valid_vector, 1),
        (31, [1e300, 2e300], 1),
        (None, [-1.0], 1),
    ]
    embeddings = create_small_dataframe(spark, rows, EMBEDDING_SCHEMA)
    actual = embedding_groups(embeddings).select(
        "vec_id", "n_links", "component_id", "kept"
    )
    singletons = [(n, 0, n, True) for n in (*range(12), 20, 21, 22, 23)] + [
        (None, 0, None, False)
    ]
    linked = [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (None, 3, 30, False),
        (31, 3, 30, False),
    ]
    assert sorted(map(tuple, actual.collect()), key=repr) == sorted(
        singletons + linked, key=repr
    )


def test_handles_empty_input_and_preserves_extra_columns(spark):
    assert (
        embedding_groups(create_small_dataframe(spark, [], EMBEDDING_SCHEMA)).collect()
        == []
    )
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.01], 0), (3, None, 0)]
    assert_preserves_extra_columns(
        embedding_groups, create_small_dataframe(spark, rows, EMBEDDING_SCHEMA)
    )


def test_report_matches_brute_force(spark, small_data):
    rows = (
        read_corpus_table(spark, small_data, "embeddings").orderBy("vec_id").collect()
    )
    assert collect_components(
        queries.embedding_duplicate_report(spark, small_data)
    ) == brute_force_components(rows)
