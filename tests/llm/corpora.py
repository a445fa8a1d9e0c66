"""Small synthetic corpora and helpers for the operator tests."""

import random
import re
from collections import Counter

from farelake.llm.corpus import read_corpus_table
from farelake.operators.frames import create_small_dataframe
from tests.support import get_executed_plan

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row place digest node key size count first own repeats outcome shard copy score kept "
    "n_words spans component_id _salt"
).split()


def tokenize_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, vocab_size=5000):
    """Generate sentences of pronounceable pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu la me ni or pu ra se ti ön".split()
    words = []
    for _ in range(num_words):
        word_id = int(vocab_size ** rng.random())
        word = ""
        while word_id:
            word_id, digit = divmod(word_id, len(syllables))
            word += syllables[digit]
        words.append(word + rng.choice(["", "", "", "", "", "", "", "", ",", "."]))
    return " ".join(words)


def apply_random_edits(text, seed, num_edits):
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_word = f"edit{rng.randrange(10**6)}"
        words[index : index + 1] = rng.choice(
            [[new_word], [], [words[index], new_word]]
        )
    return " ".join(words)


def make_edge_case_rows():
    """Build rows with nulls in each column, empty and very long texts, and duplicate rows and IDs."""
    shared_text = generate_text("shared", 120)
    long_text = generate_text("long", 60_000)
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\n\x0b\x0c\r ", None),
        (4, "one", "b"),
        (5, "One", "b"),
        (6, shared_text, None),
        (6, shared_text, None),
        (7, generate_text("seven", 80) + " " + shared_text, "a"),
        (7, generate_text("other seven", 90), "b"),
        (None, shared_text, "a"),
        (None, generate_text("nameless", 70), "ü"),
        (None, None, None),
        (-8, "😀 naïve words stay\x00joined " * 30, "B"),
        (9, long_text + "\n" + long_text[5000:9000], "b"),
        (2**62, shared_text.replace(" ", " \n "), ""),
    ]


def texts_by_id(spark, data_dir):
    return dict(
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )


def quality_by_id(spark, data_dir):
    return dict(
        read_corpus_table(spark, data_dir, "labels")
        .select("doc_id", "quality")
        .collect()
    )


def table(spark, rows, num_partitions=3):
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).repartition(
        num_partitions
    )


def make_document_rows(texts):
    return [(doc_id, text, f"s{doc_id % 3}") for doc_id, text in enumerate(texts)]


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def assert_preserves_extra_columns(operator, df):
    """Assert that extra columns don't affect results and pass through unless shadowed by output."""
    baseline_df = operator(df)
    extended_df = operator(with_conflicting_columns(df))
    assert collect_multiset(
        extended_df.select(*baseline_df.columns)
    ) == collect_multiset(baseline_df)
    extra_columns = [
        f"`{name}`"
        for name in [*CONFLICTING_COLUMNS, "a.b"]
        if name not in baseline_df.columns
    ]
    assert set(extended_df.select(*extra_columns).distinct().first()) == {"mine"}


def collect_multiset(df):
    return Counter(repr(tuple(row)) for row in df.collect())


def assert_no_shuffle_or_python(df):
    """Assert that the executed plan contains no shuffles or Python UDFs."""
    assert not re.search("Exchange|Python|Arrow|Pandas", get_executed_plan(df))
