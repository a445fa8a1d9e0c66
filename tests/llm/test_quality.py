import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import isnull, raise_error

from farelake.llm import byte_cnn, queries
from farelake.llm.arrays import flatten_bytes
from farelake.llm.byte_cnn import ByteCNN, Chunks
from farelake.llm.quality_classifier import classify, train_classifier
from farelake.llm.quality_rules import (
    RULES,
    CascadeStep,
    apply_rules,
    order_rules,
    plan_cascade,
)
from farelake.operators.frames import create_small_dataframe
from tests.llm.corpora import (
    assert_preserves_extra_columns,
    assert_no_shuffle_or_python,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    quality_by_id,
    table,
    texts_by_id,
    tokenize_words,
)

BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
DEFAULT_ORDER_STEPS = [CascadeStep(rule, 0.0, 0.0) for rule in RULES]


def make_chunks(*texts):
    return Chunks(*flatten_bytes(pa.array(texts, pa.binary())))


def reference_measures(text):
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated_positions = {
        i + k
        for i, window in enumerate(windows)
        if counts[window] > 1
        for k in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.mark.parametrize("length", [4, 95, 96, 97, 184, 185, 250])
def test_chunks_cover_every_filter_window(length):
    chunks = make_chunks(bytes(range(length)))
    width = byte_cnn.FILTER_BYTES
    chunk_indices = np.arange(chunks.counts[0])
    chunk_bytes = [
        bytes(chunk)
        for chunk in chunks.read(np.zeros_like(chunk_indices), chunk_indices).T.tolist()
    ]
    for start in range(length - width + 1):
        assert any(bytes(range(start, start + width)) in chunk for chunk in chunk_bytes)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = [
        w + rng.normal(0, 0.2, w.shape) for w in vars(ByteCNN.untrained(1)).values()
    ]
    chunks = make_chunks(*(rng.bytes(96) for _ in range(4)))
    labels = np.array([0.0, 1, 1, 0])

    def loss(params):
        scores = ByteCNN(*params).probabilities(chunks)
        return -np.log(np.where(labels == 1, scores, 1 - scores)).mean()

    gradients = ByteCNN(*weights).gradients(
        chunks.read(np.arange(4), np.zeros(4, int)), labels
    )
    for layer, gradient in enumerate(gradients):
        step = rng.normal(0, 1e-7, gradient.shape)
        perturbed = [
            array + step if i == layer else array for i, array in enumerate(weights)
        ]
        assert loss(perturbed) - loss(weights) == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_classifier_is_accurate_on_held_out_labels(spark, medium_data):
    labels = quality_by_id(spark, medium_data)
    report = queries.quality_score_report(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in report
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in report
    )
    held_out = [
        (labels[r.doc_id], r.predicted)
        for r in report
        if r.held_out and r.doc_id in labels
    ]
    assert np.mean([predicted for label, predicted in held_out if label == 1]) >= 0.98
    assert np.mean([predicted for label, predicted in held_out if label == 0]) <= 0.2
    training_ids = {
        row.doc_id for row in queries.training_labels(spark, medium_data).collect()
    }
    assert training_ids == {row.doc_id for row in report if not row.held_out} & set(
        labels
    )


def test_classifier_is_deterministic_on_edge_cases_and_scores_full_texts(spark):
    long_text = generate_text("long", 30_000)
    rows = make_edge_case_rows()
    rows += [
        (20, long_text, None),
        (21, long_text + " ###" * 3000, None),
        (22, "### " * 50, None),
    ]
    label_rows = [
        (1, 0),
        (6, 1),
        (6, 1),
        (7, 1),
        (7, None),
        (None, 0),
        (22, 0),
        (99, 1),
        (4, None),
    ]
    labels = create_small_dataframe(spark, label_rows, "doc_id bigint, quality int")
    model, retrained_model = (
        train_classifier(table(spark, rows, n), labels, steps=60) for n in (1, 5)
    )
    assert np.array_equal(model.filters, retrained_model.filters)
    scored = classify(table(spark, rows), model).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert (
        scores[1] == scores[2]
        and scores[22] < 0.3 < scores[6]
        and scores[21] < scores[20]
    )
    assert_preserves_extra_columns(
        lambda docs: classify(docs, model), table(spark, rows[:8])
    )


def test_classifier_without_training_data_returns_neutral_score(spark):
    labels = create_small_dataframe(spark, [], "doc_id bigint, quality int")
    model = train_classifier(table(spark, []), labels)
    assert classify(table(spark, []), model).collect() == []
    assert classify(table(spark, [(1, "any text", None)]), model).first()[-2:] == (
        0.5,
        1,
    )


def test_measures_match_reference_implementation(spark):
    texts = [
        "a " * 5,
        "a " * 6,
        "a b c d e x a b c d e",
        "x\n \nx\nx \n\n \nx",
        "<#> é😀 b",
    ]
    rows = make_edge_case_rows() + make_document_rows(
        texts + [generate_text(n, 200, 3) for n in range(20)]
    )
    results = apply_rules(table(spark, rows), report=BASE_MEASURES).collect()
    assert len(results) == len(rows)
    for row in results:
        assert tuple(row[name] for name in BASE_MEASURES) == reference_measures(
            row.text
        )
        assert row.kept == (row.rejected_by is None) and not (
            row.kept and row.n_words < 10
        )


def test_each_rule_rejects_matching_low_quality_text(spark):
    # The low-quality texts are synthetic.
    clean = generate_text("clean", 120)
    texts = {
        None: clean,
        "too_short": "only a few words",
        "repeated_windows": f"{clean} {clean}",
        "symbols": clean.replace(" ", "# "),
        "shouting": clean.upper(),
        "few_letters": " ".join(str(1000 + n) for n in range(50)),
        "word_length": " ".join(
            generate_text(n, 9).replace(" ", "") for n in range(20)
        ),
        "repeated_lines": clean + "\nmenu" * 4,
        "stutter": " ".join(f"{word} {word}" for word in clean.split()),
    }
    results = apply_rules(
        table(spark, make_document_rows(texts.values())), cascade=DEFAULT_ORDER_STEPS
    )
    assert {row.rejected_by: row.text for row in results.collect()} == texts


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    costs = {"dear": 10.0, "cheap": 1.0, "twin": 1.5, "idle": 0.5}
    outcomes = {
        frozenset({"cheap", "twin"}): 20,
        frozenset({"dear"}): 40,
        frozenset(): 40,
    }
    cascade = [(step.rule, step.selectivity) for step in order_rules(costs, outcomes)]
    assert cascade == [("cheap", 0.2), ("dear", 0.5), ("idle", 0), ("twin", 0)]


def test_cascade_starts_with_rejecting_rule(spark):
    texts = (
        generate_text(n, 60).upper() if n % 2 else generate_text(n, 60)
        for n in range(40)
    )
    docs = table(spark, make_document_rows(texts))
    first, *rest = plan_cascade(docs)
    assert (first.rule, first.selectivity, len(rest)) == (
        "shouting",
        0.5,
        len(RULES) - 1,
    )


def test_cascade_short_circuits_after_rejection(spark):
    rules = {
        "too_short": RULES["too_short"],
        "trap": lambda t: isnull(raise_error(t.text)),
    }
    cascade = [CascadeStep(rule, 0.0, 0.0) for rule in rules]
    results = apply_rules(table(spark, [(1, "short", None)]), rules, cascade=cascade)
    assert results.first().rejected_by == "too_short"


def test_rules_handle_empty_input_and_preserve_extra_columns(spark):
    assert apply_rules(table(spark, [])).collect() == []
    assert_preserves_extra_columns(
        lambda docs: apply_rules(
            docs, report=BASE_MEASURES, cascade=DEFAULT_ORDER_STEPS
        ),
        table(spark, make_edge_case_rows()[:12]),
    )


def test_rule_report_keeps_only_high_quality_documents(spark, medium_data):
    texts = texts_by_id(spark, medium_data)
    labels = quality_by_id(spark, medium_data)
    report = queries.quality_rule_report(spark, medium_data)
    assert_no_shuffle_or_python(report)
    rows = report.collect()
    for row in rows:
        assert row[1:6] == reference_measures(texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert not (row.kept and row.base_failed)
    labelled_rows = [
        row for row in rows if row.doc_id in labels and not row.base_failed
    ]
    assert np.mean([row.kept == labels[row.doc_id] for row in labelled_rows]) >= 0.99
