from collections import Counter

import numpy as np
import pytest

from farelake.llm import sieve
from farelake.llm.arrays import as_records, ngram_hashes
from farelake.llm.corpus import sample_by_hash
from farelake.llm.sieve import OWNER_RECORD_DTYPE
from farelake.session import configured

RECORD_DTYPE = np.dtype([("key", "i8"), ("id", "i8")])


@pytest.mark.parametrize("at_once", [40, 500_000])
def test_filter_shared_keys_returns_exactly_the_duplicates(spark, monkeypatch, at_once):
    monkeypatch.setattr(sieve, "RECORDS_AT_ONCE", at_once)
    monkeypatch.setattr(sieve, "TEXT_BYTES_PER_BATCH", 10)
    values = np.random.default_rng(0).integers(1, 6000, 6000) * (
        np.arange(6000) % 3 > 0
    )

    def fingerprint(batch):
        ids = batch["id"].to_numpy()
        return as_records(RECORD_DTYPE, ngram_hashes(values[ids], 1), id=ids)

    df = spark.range(6000).selectExpr("id", "'x' AS text")
    counts = Counter(values)
    with configured(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 25):
        actual_ids = [
            row.id
            for row in sieve.filter_shared_keys(
                df, fingerprint, RECORD_DTYPE, expected=0
            ).collect()
        ]
    assert sorted(actual_ids) == [
        i for i, value in enumerate(values) if counts[value] > 1
    ]


def test_sample_by_hash_returns_smallest_hashes(spark):
    df = spark.range(50_000).selectExpr("xxhash64(id) AS draw")
    assert sample_by_hash(df, df.draw, 30).collect() == df.orderBy("draw").take(30)


@pytest.mark.parametrize("at_once", [200, 500_000])
def test_count_shared_returns_one_duplicate_count_per_owner(
    spark, monkeypatch, at_once
):
    monkeypatch.setattr(sieve, "RECORDS_AT_ONCE", at_once)
    values = np.random.default_rng(0).integers(1, 3000, 3000) * (
        np.arange(3000) % 3 > 0
    )

    def fingerprint(batch):
        ids = batch["id"].to_numpy()
        return as_records(
            OWNER_RECORD_DTYPE, ngram_hashes(values[ids], 1), owner=ids % 70
        )

    df = spark.range(3000).selectExpr("id", "'x' AS text")
    counts = Counter(values)
    expected = Counter(i % 70 for i, value in enumerate(values) if counts[value] > 1)
    actual = sieve.count_shared(df, fingerprint, expected=3000).collect()
    assert sorted(map(tuple, actual)) == sorted(expected.items())
