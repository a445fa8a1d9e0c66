from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from farelake.llm import packing, queries
from farelake.llm.corpus import read_corpus_table
from farelake.llm.packing import OpenBins, assemble_sequences, pack_documents
from tests.llm.corpora import (
    collect_multiset,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import get_executed_plan


def group_by_key(pieces, key):
    groups = {}
    for piece in pieces:
        groups.setdefault(key(piece), []).append(piece)
    return groups


def assert_valid_packing(pieces, rows, capacity, max_sources=4):
    """Assert each word is packed once within capacity and source limits; return the sequences."""
    expected = Counter(
        (doc_id, source, start // capacity, tuple(words[start : start + capacity]))
        for doc_id, text, source in rows
        for words in [tokenize_words(text)]
        for start in range(0, len(words), capacity)
    )
    assert (
        Counter(
            (p.doc_id, p.source, p.piece, tuple(tokenize_words(p.text))) for p in pieces
        )
        == expected
    )
    sequences = group_by_key(
        sorted(pieces, key=lambda p: p.offset), lambda p: p.sequence_id
    )
    for sequence in sequences.values():
        word_count = 0
        for piece in sequence:
            assert piece.offset == word_count and piece.n_words == len(
                tokenize_words(piece.text)
            )
            word_count += piece.n_words
        assert (
            word_count <= capacity
            and len({piece.source for piece in sequence}) <= max_sources
        )
    return sequences


@given(
    st.lists(
        st.tuples(st.integers(1, 20), st.integers(0, 3), st.integers(0, 5)), max_size=80
    )
)
def test_places_each_piece_in_best_fit_compatible_bin(pieces):
    bins, pieces_by_bin = OpenBins(20, 2), {}
    for size, source, cluster in pieces:
        bin_loads = [
            sum(piece[0] for piece in bin_pieces)
            for bin_pieces in pieces_by_bin.values()
            if all(piece[2] != cluster for piece in bin_pieces)
            and len({source, *(piece[1] for piece in bin_pieces)}) <= 2
        ]
        bin_id, offset = bins.place(size, 1 << source, 1 << cluster)
        assert offset == max(
            (load for load in bin_loads if load + size <= 20), default=0
        )
        assert offset == sum(piece[0] for piece in pieces_by_bin.setdefault(bin_id, []))
        pieces_by_bin[bin_id].append((size, source, cluster))


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_packs_edge_case_rows_regardless_of_extra_columns(spark, rows):
    pieces = pack_documents(table(spark, rows), capacity=300)
    assert_valid_packing(pieces.collect(), rows, 300)
    extended = with_conflicting_columns(table(spark, rows, 5))
    assert collect_multiset(pack_documents(extended, 300)) == collect_multiset(pieces)


def test_duplicates_never_share_a_sequence_in_any_pool(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_POOL", 200)
    rows = [(n, generate_text(n, 3 + n % 60), f"s{n % 7}") for n in range(600)]
    rows += [(1000, "a b c", "s0")] * 300
    pieces = pack_documents(table(spark, rows), capacity=100, max_sources=2)
    sequences = assert_valid_packing(pieces.collect(), rows, 100, 2)
    assert all(
        len({piece.text for piece in sequence}) == len(sequence)
        for sequence in sequences.values()
    )
    duplicates = pieces.filter("doc_id = 1000").collect()
    assert sorted(row.copy for row in duplicates) == list(range(1, 301))
    assert {
        row.sequence_id: row.text for row in assemble_sequences(pieces, "|").collect()
    } == {
        sequence_id: "|".join(piece.text for piece in sequence)
        for sequence_id, sequence in sequences.items()
    }


def test_texts_and_placements_are_each_shuffled_once(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [(n, generate_text(n, 25), "a") for n in range(20)]
    pieces = pack_documents(table(spark, rows).checkpoint(), capacity=10)
    pieces.explain()
    assert capsys.readouterr().out.count("Exchange ") == 2
    assert_valid_packing(pieces.collect(), rows, 10)


def test_documents_in_same_cluster_never_share_a_sequence(spark):
    rows = [(n, generate_text(n, 5), "a") for n in range(40)]
    pieces = pack_documents(table(spark, rows), cluster=col("doc_id") % 4).collect()
    for sequence in assert_valid_packing(pieces, rows, 2048).values():
        assert sorted(piece.doc_id % 4 for piece in sequence) == [0, 1, 2, 3]


def test_report_separates_near_duplicates_with_or_without_ids(spark, tmp_path):
    rows = [(n, f"{generate_text(1, 100)} ending{n}", "named") for n in range(6)]
    rows += [(None, f"{generate_text(2, 100)} ending{n}", "nameless") for n in range(6)]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    sequences = assert_valid_packing(
        queries.packing_report(spark, str(tmp_path)).collect(), rows, 2048
    )
    assert len(sequences) == 6
    for sequence in sequences.values():
        assert sorted(piece.source for piece in sequence) == ["named", "nameless"]


def test_report_round_trips_texts_with_high_packing_efficiency(spark, medium_data):
    docs = read_corpus_table(spark, medium_data, "documents")
    rows = docs.select("doc_id", "text", "source").collect()
    pieces = queries.packing_report(spark, medium_data).orderBy("piece").collect()
    sequences = assert_valid_packing(pieces, rows, 2048)
    assert sum(piece.n_words for piece in pieces) > 0.98 * 2048 * len(sequences)
    pieces_by_doc = group_by_key(pieces, lambda piece: piece.doc_id)
    assert all(
        "".join(piece.text for piece in pieces_by_doc[row.doc_id]) == row.text
        for row in rows
    )


def test_splitting_into_very_long_pieces_preserves_whitespace(spark):
    text = " \n" + "word \t" * 120_001
    pieces = (
        pack_documents(table(spark, [(1, text, "a")]), 60_000)
        .orderBy("piece")
        .collect()
    )
    assert [len(piece.text.split()) for piece in pieces] == [60_000, 60_000, 1]
    assert [piece.n_words for piece in pieces] == [60_000, 60_000, 1]
    assert "".join(piece.text for piece in pieces) == text


def test_splits_at_byte_offsets_without_regex_rescan(spark):
    rows = [(1, " é日本 b\tc\n\n😀 e ", "a"), (2, "x y", "a"), (3, None, "a")] * 2
    pieces = pack_documents(table(spark, rows), 2)
    assert "regexp" not in get_executed_plan(pieces)
    actual = pieces.orderBy("doc_id", "copy", "piece").collect()
    assert [piece.text for piece in actual] == [" é日本 b\t", "c\n\n😀 ", "e "] * 2 + [
        "x y"
    ] * 2
