from collections import Counter

import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from farelake.llm.corpus import read_corpus_table, checkpoint_to_storage
from tests.llm.corpora import (
    collect_multiset,
    make_edge_case_rows,
    quality_by_id,
    table,
    with_conflicting_columns,
)
from tests.llm.test_jaccard_join import expected_groups
from tests.llm.test_packing import assert_valid_packing
from tests.llm.test_secret_scan import reference_spans


def stage_results(spark, docs, data_dir):
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(checkpoint_to_storage(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


def triples(docs):
    return [tuple(row) for row in docs.select("doc_id", "text", "source").collect()]


def test_each_stage_processes_full_output_of_previous_stage(spark, medium_data):
    docs = read_corpus_table(spark, medium_data, "documents")
    *stage_dfs, packed = stage_results(spark, docs, medium_data)
    raw, filtered, deduplicated, redacted, mixed = map(triples, stage_dfs)
    labels = quality_by_id(spark, medium_data)

    passed_counts = Counter(labels.get(row[0]) for row in filtered)
    label_counts = Counter(labels.values())
    assert (
        set(filtered) < set(raw)
        and passed_counts[1] >= 0.97 * label_counts[1]
        and passed_counts[0] <= 0.2 * label_counts[0]
    )
    assert set(deduplicated) < set(filtered)
    component_ids = {
        component_id for *_, component_id in expected_groups(filtered, 5, 80)
    }
    assert sorted(row[0] for row in deduplicated) == sorted(component_ids)

    with_secrets = {row for row in deduplicated if reference_spans(row[1])}
    assert with_secrets and set(deduplicated) - set(redacted) == with_secrets
    assert len(redacted) == len(deduplicated) and not any(
        reference_spans(row[1]) for row in redacted
    )
    assert stage_dfs[3].filter(col("n_chars") != length("text")).isEmpty()

    assert set(mixed) < set(redacted) and 1 < max(Counter(mixed).values()) <= 3
    for sequence in assert_valid_packing(packed.collect(), mixed, 2048).values():
        assert len({piece.doc_id for piece in sequence}) == len(sequence)
    assert collect_multiset(
        corpus_pipeline.run(spark, medium_data)
    ) == collect_multiset(packed)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_extra_columns(
    spark, small_data, name, stage, rows
):
    docs = with_conflicting_columns(table(spark, rows)).withColumn(
        "n_chars", lit(None).cast("long")
    )
    result = stage(spark, docs, small_data)
    if name == "best_fit_packing":
        assert_valid_packing(result.collect(), rows, 2048)
    else:
        output_rows = collect_multiset(result.drop("n_chars"))
        assert result.dtypes == docs.dtypes and set(output_rows) <= set(
            collect_multiset(docs.drop("n_chars"))
        )
        assert bool(output_rows) == bool(rows)
