import hashlib
import random

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm import passages, queries, queries_sql, substring_dedup, suffix_dedup
from farelake.llm.corpus import read_corpus_table
from farelake.llm.fm_index import FMIndex, WaveletTree
from farelake.llm.substring_dedup import remove_repeated_words
from farelake.llm.suffix_dedup import remove_repeated_bytes
from farelake.llm.suffix_sort import rank_suffixes
from tests.llm.corpora import (
    assert_preserves_extra_columns,
    apply_random_edits,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    table,
    tokenize_words,
)


def as_bytes(text):
    return (text or "").encode()


def as_words(text):
    return tuple(tokenize_words(text))


def brute_force_remove_repeats(rows, tokenize, width):
    """Return the retained tokens and removed spans for each (doc_id, text)."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda d: (d[0] is None, d[0] or 0)
    ):
        tokens = tokenize(text)
        removed = np.zeros(len(tokens) + 2, bool)
        for start in range(len(tokens) - width + 1):
            window = tokens[start : start + width]
            if window in seen:
                removed[start + 1 : start + width + 1] = True
            seen.add(window)
        spans = np.flatnonzero(np.diff(removed)).reshape(-1, 2).tolist()
        results[doc_id, text] = [
            token for token, is_removed in zip(tokens, removed[1:]) if not is_removed
        ], spans
    return results


def check_bytes(spark, rows, width=100):
    expected = brute_force_remove_repeats(rows, as_bytes, width)
    results = remove_repeated_bytes(table(spark, rows), width).collect()
    assert len(results) == len(rows)
    for row in results:
        actual = list(row.kept_bytes), [list(span) for span in row.removed_spans]
        assert actual == expected[row.doc_id, row.text], row.doc_id


def check_words(spark, rows, width=20):
    expected = brute_force_remove_repeats(rows, as_words, width)
    results = remove_repeated_words(table(spark, rows), width).collect()
    assert len(results) == len(rows)
    for row in results:
        actual = tokenize_words(row.kept_text), [
            list(span) for span in row.removed_spans
        ]
        assert actual == expected[row.doc_id, row.text], row.doc_id
        assert row.n_words == len(tokenize_words(row.text))


def repeat_edge_case_rows():
    """Build rows with a shared line, near-duplicates, periodic texts and common prefixes."""
    line = generate_text("line", 17)
    base = generate_text("base", 150)
    texts = [
        f"{generate_text(n, 9, 3)} {line} {generate_text(-n, 9, 3)}" for n in range(150)
    ]
    texts += [apply_random_edits(base, n, 1 + n % 5) for n in range(60)]
    texts += [
        "ab " * 700,
        "ab " * 34,
        "a" * 3000,
        "a" * 101,
        "x y z " * 90,
        "q" * 100,
        "r " * 20,
    ]
    texts += [base[:n] for n in (99, 100, 101, 400)] + [generate_text("few", 3000, 2)]
    random.Random(0).shuffle(texts)
    return make_document_rows(texts)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"ab" * 9, b"a" * 20]),
        max_size=60,
    ),
    st.integers(2, 50),
)
def test_suffix_ranks_match_naive_sort(parts, depth):
    text = b"".join(parts)
    starts = np.arange(max(len(text) - depth + 1, 0))
    keys = [(start % 2, text[start : start + depth]) for start in starts]
    sorted_keys = sorted(keys)
    ranks = rank_suffixes(np.frombuffer(text, np.uint8), starts, starts % 2, depth)
    assert ranks.tolist() == [sorted_keys.index(key) for key in keys]


@given(st.lists(st.integers(0, 40), min_size=1, max_size=200))
def test_wavelet_tree_ranks_match_stable_sort(symbols):
    symbols = np.array(symbols)
    ranks = WaveletTree(symbols).sorted_rank(symbols, np.arange(len(symbols)))
    assert ranks.tolist() == np.argsort(np.argsort(symbols, kind="stable")).tolist()


@given(st.lists(st.integers(0, 40), min_size=1, max_size=200))
def test_wavelet_tree_ranks_any_symbol_at_any_position(symbols):
    symbols = np.array(symbols)
    query_symbols, positions = np.indices(
        (symbols.max() + 1, len(symbols) + 1)
    ).reshape(2, -1, 1)
    sorts_before = (symbols < query_symbols) | (symbols == query_symbols) & (
        np.arange(len(symbols)) < positions
    )
    ranks = WaveletTree(symbols).sorted_rank(query_symbols.ravel(), positions.ravel())
    assert ranks.tolist() == sorts_before.sum(axis=1).tolist()


def test_wavelet_tree_size_is_close_to_entropy():
    symbols = np.random.default_rng(0).zipf(1.2, 200_000) % 30_000
    frequencies = np.unique_counts(symbols).counts / len(symbols)
    entropy = -(frequencies * np.log2(frequencies)).sum()
    bits_per_symbol = (
        8
        * sum(bitvector.nbytes for bitvector, _, _ in WaveletTree(symbols).levels)
        / len(symbols)
    )
    assert entropy <= bits_per_symbol < entropy + 0.2 < 0.6 * np.log2(30_000)


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), min_size=1, max_size=120), st.integers(1, 6))
def test_backward_search_reports_exactly_the_previously_seen_windows(symbols, width):
    index = FMIndex(np.array([*symbols, 0]), np.arange(len(symbols) + 1))
    starts, ends = index.long_matches(
        np.array(symbols), np.array([0, len(symbols)]), width
    )
    windows = [tuple(symbols[i : i + width]) for i in range(len(symbols) - width + 1)]
    actual = {
        i for start, end in zip(starts, ends) for i in range(start, end - width + 1)
    }
    assert actual == {i for i, window in enumerate(windows) if window in windows[:i]}


@pytest.mark.parametrize("check", [check_bytes, check_words])
class TestAgainstBruteForce:
    def test_edge_case_rows(self, spark, check):
        check(spark, make_edge_case_rows())

    def test_empty_table(self, spark, check):
        check(spark, [])

    def test_overlapping_repeats(self, spark, check):
        check(spark, repeat_edge_case_rows())

    def test_short_windows(self, spark, check):
        check(spark, repeat_edge_case_rows(), 5)

    @pytest.mark.parametrize("per_salt", [4, 10_000])
    def test_skewed_anchors_and_small_shards(self, spark, check, per_salt, monkeypatch):
        monkeypatch.setattr(passages, "PASSAGES_PER_SALT", per_salt)
        monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 1500)
        monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 1500)
        check(spark, repeat_edge_case_rows())


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_words])
def test_preserves_extra_columns(spark, operator):
    assert_preserves_extra_columns(operator, table(spark, make_edge_case_rows()[:12]))


def test_retained_words_preserve_whitespace(spark):
    rows = [(1, "b c d", None), (2, " a\tb c  d\ne\n", None)]
    kept_text = (
        remove_repeated_words(table(spark, rows), 3)
        .filter("doc_id = 2")
        .first()
        .kept_text
    )
    assert kept_text == " a\te\n"


def test_reports_match_brute_force(spark, small_data):
    rows = [
        row[:2] for row in read_corpus_table(spark, small_data, "documents").collect()
    ]
    expected_bytes_report = {
        (
            doc_id,
            len(as_bytes(text)),
            len(as_bytes(text)) - len(kept_bytes),
            len(spans),
            sha256_hex(bytes(kept_bytes)),
        )
        for (doc_id, text), (kept_bytes, spans) in brute_force_remove_repeats(
            rows, as_bytes, 100
        ).items()
    }
    expected_words_report = {
        (
            doc_id,
            len(as_words(text)),
            len(as_words(text)) - len(kept_words),
            sha256_hex(" ".join(kept_words).encode()),
        )
        for (doc_id, text), (kept_words, _) in brute_force_remove_repeats(
            rows, as_words, 20
        ).items()
    }
    assert (
        set(map(tuple, queries.repeated_bytes_report(spark, small_data).collect()))
        == expected_bytes_report
    )
    assert (
        set(map(tuple, queries.repeated_words_report(spark, small_data).collect()))
        == expected_words_report
    )
    documents = duckdb.read_parquet(f"{small_data}/documents.parquet")
    assert (
        set(documents.query("documents", queries_sql.REPEATED_WORDS).fetchall())
        == expected_words_report
    )


def sha256_hex(data):
    return hashlib.sha256(data).hexdigest()
