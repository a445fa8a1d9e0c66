import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from farelake.llm import queries
from farelake.llm.corpus import read_corpus_table
from farelake.llm.mixing import mix_sources, plan_mix
from farelake.operators.frames import create_small_dataframe
from tests.llm.corpora import (
    collect_multiset,
    assert_preserves_extra_columns,
    make_edge_case_rows,
    table,
    tokenize_words,
)
from tests.support import get_executed_plan


def reference_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(tokenize_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: 1 + i % 3 for i, source in enumerate(sorted_sources)
    }, {}
    while weights:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            s: 3 * sizes[s]
            for s in weights
            if weights[s] * words_per_weight > 3 * sizes[s]
        }
        targets |= capped or {
            source: weight * words_per_weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return sizes, targets


def assert_meets_targets(planned, rows):
    sizes, targets = reference_targets(rows)
    assert len(planned) == len(rows)
    for source, target in targets.items():
        source_rows = [row for row in planned if row.source == source]
        assert all(row.size == len(tokenize_words(row.text)) for row in source_rows)
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        tolerance = max(row.size for row in source_rows) / 2
        assert abs(sum(row.taken for row in source_rows) - target) <= tolerance + 1e-6
        copies = {row.taken / row.size for row in source_rows if row.size} or {0}
        assert copies <= {0, 1, 2, 3} and max(copies) - min(copies) <= 1


def make_skewed_rows():
    sources = (
        ["hot"] * 900 + ["Z"] * 4 + ["a"] * 150 + ["é"] * 60 + [None] * 200 + ["b"] * 90
    )
    return [(n, "word " * (1 + n * 7 % 40), source) for n, source in enumerate(sources)]


def make_weights_df(spark, **weights):
    return create_small_dataframe(
        spark, weights.items(), "source string, weight double"
    )


@pytest.mark.parametrize(
    "rows",
    [make_skewed_rows(), make_edge_case_rows(), []],
    ids=["skewed", "odd", "empty"],
)
def test_sources_meet_capped_targets(spark, rows, any_scale):
    docs = table(spark, rows)
    planned = plan_mix(docs, queries.cycling_weights(docs))
    assert_meets_targets(
        planned.withColumn("taken", expr("size * copies")).collect(), rows
    )


def test_heavily_duplicated_rows_are_sampled_individually(spark, any_scale):
    rows = (
        make_skewed_rows()
        + [(7, "the same five words again", "hot")] * 700
        + [(None, "x", "a")] * 90
    )

    def collect_plan(input_rows, num_partitions):
        docs = table(spark, input_rows, num_partitions)
        planned = plan_mix(docs, queries.cycling_weights(docs))
        return planned.withColumn("taken", expr("size * copies")).collect()

    planned = collect_plan(rows, 1)
    assert_meets_targets(planned, rows)
    assert {row.copies for row in planned if row.text.endswith("again")} == {0, 1}
    assert Counter(planned) == Counter(collect_plan(rows[::-1], 7))


def test_mix_depends_only_on_values_and_seed(spark):
    weights = make_weights_df(spark, hot=1.0, a=0.3, b=-1.0)
    rows = make_skewed_rows()
    mixed = collect_multiset(mix_sources(table(spark, rows, 1), weights))
    planned = plan_mix(table(spark, rows[::-1], 7), weights).collect()
    assert mixed == Counter(
        {repr(row[:3]): row.copies for row in planned if row.copies}
    )
    assert {row.source for row in planned if row.copies} == {"hot", "a"}
    assert mixed != collect_multiset(mix_sources(table(spark, rows), weights, seed=1))


def test_sampling_is_proportional_to_importance(spark):
    docs = table(spark, [(n, "one two", "a") for n in range(12_000)])
    planned = plan_mix(
        docs, make_weights_df(spark, a=1.0), 1.4, importance=1 + col("doc_id") % 3
    )
    copies = np.array([row.copies for row in planned.orderBy("doc_id").collect()])
    assert copies.sum() == 16_800
    assert copies.reshape(-1, 3).mean(axis=0) == pytest.approx(
        [1.2, 1.4, 1.6], abs=0.025
    )


@pytest.mark.parametrize("operator", [plan_mix, mix_sources])
def test_preserves_extra_columns(spark, operator):
    weights = make_weights_df(spark, a=1.0, b=2.0)
    docs = table(spark, make_edge_case_rows()[:12])
    assert_preserves_extra_columns(lambda df: operator(df, weights), docs)


def test_report_meets_targets_without_python_udfs(spark, small_data):
    docs = read_corpus_table(spark, small_data, "documents").select(
        "doc_id", "text", "source"
    )
    report = queries.source_mix_report(spark, small_data)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(report))
    assert_meets_targets(report.join(docs, "doc_id").collect(), docs.collect())
