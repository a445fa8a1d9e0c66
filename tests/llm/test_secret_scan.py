"""All credentials in these tests are fake."""

import hashlib
import random
import re
import string
from functools import partial

import pytest
from pyspark.sql.functions import col, concat, lit

from farelake.llm import queries
from farelake.llm.corpus import read_corpus_table
from farelake.llm.markov import RandomnessModel, labelled_samples
from farelake.llm.secret_scan import MIN_LOG_RATIO, find_secrets, redact_secrets
from farelake.operators.frames import create_small_dataframe
from tests.llm.corpora import (
    assert_preserves_extra_columns,
    assert_no_shuffle_or_python,
    make_document_rows,
    make_edge_case_rows,
    table,
    texts_by_id,
)

ASSIGNMENT_REGEX = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
PATTERNS = {
    "assign": (re.compile(ASSIGNMENT_REGEX, re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}
IDENTIFIERS = (
    "getUserAccountBalanceById internationalization_settings MAXIMUM_CONNECTION_TIMEOUT "
    "usr/local/share/applications a-well-known-hyphenated-phrase AbstractSingletonProxyFactory "
    "customer_invoice_archive_2024 donaudampfschifffahrtsgesellschaft ------------------------"
).split()


@pytest.fixture(scope="module")
def model(spark, small_data):
    return RandomnessModel.fit(
        labelled_samples(read_corpus_table(spark, small_data, "documents"))
    )


def reference_spans(text):
    spans = [
        (match.start(), kind, match.end())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def secret_edge_case_rows():
    parts = [
        "token",
        "API_key",
        "PassWd",
        "ſecret",
        "=",
        " : ",
        "'",
        "abc",
        "0f" * 6,
        "AKIA",
    ]
    parts += ["Z9" * 4, " ", "😀", "\n", "token=", "a1b2c3d4e5f6", "secret:"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(120))) for _ in range(200)]
    texts += ["f" * 23, "f" * 24, "AKIA" + "X" * 15, "AKIA" + "X" * 16]
    texts += ["token=12345", "token=123456"]
    return make_edge_case_rows() + make_document_rows(
        [*texts, "é token=abcdef " * 5000, "0" * 200_000]
    )


def test_pattern_spans_match_regex_reference(spark, model):
    rows = find_secrets(table(spark, secret_edge_case_rows()), model).collect()
    assert len(rows) == len(secret_edge_case_rows())
    for row in rows:
        pattern_spans = [tuple(span) for span in row.secrets if span.kind != "random"]
        assert pattern_spans == reference_spans(row.text)


def test_redaction_replaces_exactly_the_merged_spans(spark, model):
    scanned_df = find_secrets(table(spark, secret_edge_case_rows()), model).withColumn(
        "before", col("text")
    )
    for row in redact_secrets(scanned_df, model).collect():
        masked_chars = list(row.before or "")
        for span in row.secrets:
            masked_chars[span.start : span.end] = "￾" * (span.end - span.start)
        assert row.text == (
            row.before and re.sub("￾+", "[SECRET]", "".join(masked_chars))
        )


def test_model_distinguishes_unseen_random_strings_from_identifiers(spark, model):
    rng = random.Random(1)
    chars = string.ascii_letters + string.digits
    alphabets = (chars, chars + "+/", chars[26:], "0123456789ABCDEF")
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(100)
    ]
    docs = table(
        spark, make_document_rows(f"see {token} here" for token in keys + IDENTIFIERS)
    )
    flagged = {
        row.text[span.start : span.end]
        for row in find_secrets(docs, model).collect()
        for span in row.secrets
    }
    assert len(flagged & set(keys)) >= 0.97 * len(keys)
    assert flagged <= set(keys)


def test_model_learns_from_custom_labels(spark):
    def fit_and_score(samples):
        labelled_df = create_small_dataframe(
            spark, samples, "sample string, is_random boolean"
        )
        fitted = RandomnessModel.fit(labelled_df)
        tokens = ("xyxy", "abab", "", "?")
        return (
            spark.range(1)
            .select(*(fitted.score(lit(token)) for token in tokens))
            .first()
        )

    samples = [
        ("xy" * 20, True),
        ("ab" * 20, False),
        (None, True),
        ("abab", None),
        ("", False),
    ]
    random_like, non_random, empty, single_char = fit_and_score(samples)
    assert random_like > MIN_LOG_RATIO > 0 > non_random and empty == single_char == 0
    assert set(fit_and_score(samples[:1])) == {0}


@pytest.mark.parametrize("distinct", [3, 1000])
def test_sampling_ignores_duplicates_and_tokenless_texts(spark, distinct):
    duplicates_df = spark.range(distinct * 1000).select(
        concat(lit("word"), col("id") % distinct).alias("text")
    )
    tokenless_df = create_small_dataframe(
        spark, [("?" * n,) for n in range(300)] + [(None,)], "text string"
    )
    samples = labelled_samples(duplicates_df.union(tokenless_df)).collect()
    assert sum(row.is_random for row in samples) == min(distinct, 200)
    assert sorted(samples) == sorted(
        labelled_samples(duplicates_df.distinct()).collect()
    )


def test_handles_empty_input_and_preserves_extra_columns(spark, model):
    empty_df = table(spark, [])
    assert (
        find_secrets(
            empty_df, RandomnessModel.fit(labelled_samples(empty_df))
        ).collect()
        == []
    )
    for operator in (find_secrets, redact_secrets):
        docs = table(spark, secret_edge_case_rows()[15:30])
        assert_preserves_extra_columns(partial(operator, model=model), docs)


def test_report_matches_regex_reference_and_does_not_flag_clean_documents(
    spark, medium_data
):
    texts = texts_by_id(spark, medium_data)
    report = queries.secret_report(spark, medium_data)
    assert_no_shuffle_or_python(report)
    for row in report.collect():
        spans = reference_spans(texts[row.doc_id])
        formatted_spans = [f"{kind}:{start}:{end}" for start, kind, end in spans]
        assert list(row[1:4]) == [
            sum(span[1] == kind for span in spans) for kind in PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(spans)
