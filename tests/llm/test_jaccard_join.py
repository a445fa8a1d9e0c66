import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from farelake.llm import queries
from farelake.llm.components import connected_components
from farelake.llm.corpus import read_corpus_table
from farelake.llm.jaccard_join import (
    _select_cheapest_probes,
    _Index,
    _verify_against_leaders,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from farelake.llm.pigeonhole import SignatureScheme
from farelake.operators.frames import create_small_dataframe
from tests.llm.corpora import (
    assert_preserves_extra_columns,
    apply_random_edits,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    table,
    tokenize_words,
)
from tests.llm.graphs import reference_components


def shingle_set(text, length):
    words = tokenize_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - length + 1, 1)) if words else ()
    return {" ".join(words[start : start + length]) for start in starts}


def brute_force_similar_pairs(rows, length, percent):
    shingle_sets = [shingle_set(row[1], length) for row in rows]
    return [
        (i, j, len(a & b), len(a | b))
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if not a.isdisjoint(b) and 100 * len(a & b) >= percent * len(a | b)
    ]


def expected_groups(rows, length, percent):
    links = [link[:2] for link in brute_force_similar_pairs(rows, length, percent)]
    groups = reference_components(range(len(rows)), links)
    return sorted(
        (
            (rows[i][0], len(shingle_set(rows[i][1], length)), component_id)
            for group in groups
            for component_id in [
                min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
            ]
            for i in group
        ),
        key=repr,
    )


def collect_groups(groups):
    rows = groups.select("doc_id", "n_shingles", "component_id").collect()
    return sorted(map(tuple, rows), key=repr)


def make_near_threshold_rows():
    """Build near-duplicates of varied lengths on both sides of the threshold, plus a long chain."""
    texts = []
    for length in (6, 9, 14, 25, 47, 70, 105, 160, 400):
        base = generate_text(length, length)
        texts += [apply_random_edits(base, n, 1 + n * length // 600) for n in range(14)]
        texts += [
            " ".join(base.split()[: length * percent // 100])
            for percent in range(70, 101, 3)
        ]
    chain = generate_text("chain", 900).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 420, 7)]
    texts += [
        generate_text("notice", 90) + " " + generate_text(n, 4 + n) for n in range(30)
    ]
    texts = list(dict.fromkeys(texts))
    random.Random(0).shuffle(texts)
    return make_document_rows(texts)


@pytest.mark.parametrize(("length", "percent"), [(4, 85), (5, 80), (1, 50), (2, 100)])
def test_pairs_match_brute_force(spark, length, percent):
    rows = make_near_threshold_rows()
    actual = similar_pairs(table(spark, rows), length, percent).collect()
    assert sorted(map(tuple, actual)) == brute_force_similar_pairs(
        rows, length, percent
    )


@pytest.mark.parametrize(
    "rows",
    [make_near_threshold_rows(), make_edge_case_rows(), []],
    ids=["close", "odd", "empty"],
)
def test_groups_match_brute_force(spark, rows):
    groups = near_duplicate_groups(table(spark, rows), 4, 85)
    assert collect_groups(groups) == expected_groups(rows, 4, 85)


@pytest.mark.parametrize(
    ("edits", "per_text"), [(1, 15), (5, 30)], ids=["tight", "frayed"]
)
def test_large_group_is_connected_without_all_pairs_comparison(
    spark, monkeypatch, edits, per_text
):
    base = generate_text("base", 150)
    original_verify = _Index.verify
    comparison_counts = []
    rows = make_document_rows(
        apply_random_edits(base, n, n and 1 + n % edits) for n in range(1200)
    )

    def verify_spy(index, pairs):
        comparison_counts.append(index.circles.count() + pairs.count())
        return original_verify(index, pairs)

    monkeypatch.setattr(_Index, "verify", verify_spy)
    groups = near_duplicate_groups(table(spark, rows))
    assert collect_groups(groups) == expected_groups(rows, 5, 80)
    assert sum(comparison_counts) < per_text * len(rows)


def test_keeps_one_representative_per_group(spark):
    deduplicated = drop_near_duplicates(table(spark, make_edge_case_rows())).collect()
    assert sorted((row.doc_id for row in deduplicated), key=str) == [
        -8,
        1,
        2,
        3,
        4,
        6,
        7,
        7,
        9,
        None,
        None,
    ]


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_near_duplicates])
def test_preserves_extra_columns(spark, operator):
    assert_preserves_extra_columns(operator, table(spark, make_edge_case_rows()[:8]))


def test_report_matches_brute_force(spark, small_data):
    rows = read_corpus_table(spark, small_data, "documents").collect()
    report = queries.near_duplicate_report(spark, small_data)
    assert collect_groups(report) == expected_groups(rows, 4, 85)


@pytest.mark.parametrize("per_task", [150, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, monkeypatch, per_task
):
    monkeypatch.setattr("farelake.llm.components.LINKS_PER_TASK", per_task)
    rng = random.Random(1)
    links = [(n, n + 1) for n in range(200)] + [(1000, n) for n in range(1001, 1200)]
    links += [
        (rng.randrange(2000, 2300), rng.randrange(2300, 2600)) for _ in range(300)
    ]
    labels = connected_components(
        create_small_dataframe(spark, links, "a bigint, b bigint")
    ).collect()
    actual = {}
    for row in labels:
        actual.setdefault(row.component, set()).add(row.node)
    expected = reference_components({node for link in links for node in link}, links)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert all(component in members for component, members in actual.items())


def test_exact_comparison_runs_only_for_hash_matches(monkeypatch):
    texts = [
        generate_text(0, 100),
        generate_text(0, 100) + " ending",
        *(generate_text(n, 100) for n in range(1, 9)),
    ]
    texts, original_shingles, compared_texts = (
        [text.encode() for text in texts],
        SignatureScheme.shingles,
        [],
    )

    def shingles_spy(scheme, text):
        compared_texts.append(text)
        return original_shingles(scheme, text)

    monkeypatch.setattr(SignatureScheme, "shingles", shingles_spy)
    candidates = [
        {
            "leader": 0,
            "node": node,
            "probing": True,
            "leader_text": texts[0],
            "node_text": text,
        }
        for node, text in enumerate(texts)
    ]
    (verified,) = _verify_against_leaders(
        SignatureScheme(5, 80), [pa.RecordBatch.from_pylist(candidates)]
    )
    assert verified["linked"].to_pylist() == [True] * 2 + [False] * 8
    assert compared_texts == texts[:2]


def test_tokens_match_only_for_words_equal_ignoring_ascii_case():
    # Synthetic words that differ by one byte, by length or by chunk order.
    words = [
        "x" * n + suffix for n in range(26) for suffix in ("\0", "\0\0", *"@AZ[`az{éÉ")
    ]
    words += ["a" * 8 + "b" * 8, "b" * 8 + "a" * 8, "x" * 200_000, "X" * 200_000]
    tokens = [token for (token,) in SignatureScheme(1, 80).token_sets(pa.array(words))]
    lowercased = [word.encode().lower() for word in words]
    assert len(set(tokens)) == len(set(lowercased)) == len(set(zip(tokens, lowercased)))


@pytest.mark.parametrize("length", [1, 5, 12])
@pytest.mark.parametrize("vocabulary", [1, 3, 20_000])
def test_long_text_overlap_is_exact_without_building_shingle_strings(
    monkeypatch, length, vocabulary
):
    rng = random.Random(0)
    scheme = SignatureScheme(length, 80)
    words = [f"Wé{rng.randrange(vocabulary)}".encode() for _ in range(9000)]
    texts = [
        b" ".join(words),
        b"\n".join(words[500:]).lower(),
        b"x" * 3000,
        b"X" * 3000 + b" ",
    ]
    pairs = list(combinations([*texts, b" " * 3000, b"y " + b"x" * 3000], 2))
    shingle_sets = [map(scheme.shingles, pair) for pair in pairs]
    expected = [(len(left & right), len(left | right)) for left, right in shingle_sets]
    monkeypatch.delattr(SignatureScheme, "shingles")
    assert [scheme.exact_overlap(*pair) for pair in pairs] == expected


@pytest.mark.parametrize("per_batch", [1, 4, 6, 100])
def test_drops_most_expensive_probes_for_each_set(per_batch):
    probes = [(0, 1, 5), (0, 2, 0), (1, 1, 1), (1, 2, 2), (1, 2, 3), (2, 1, 4)]
    lookups = [
        {"node": node, "key": key, "leader": 0, "spare": node}
        | dict(zip(("segment", "demand", "others"), probe))
        for node in (1, 2, 3)
        for key, probe in enumerate(probes)
    ]
    batches = _select_cheapest_probes(
        pa.Table.from_pylist(lookups).to_batches(per_batch)
    )
    selected = [
        (row["node"], row["key"]) for batch in batches for row in batch.to_pylist()
    ]
    assert selected == [(1, 0), (1, 2), (1, 5), (2, 0), (2, 2), (2, 5), (3, 2), (3, 5)]
