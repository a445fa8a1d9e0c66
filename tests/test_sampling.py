"""Test samples and splits for exact size, uniformity, and independence from row order and partitioning."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, least, lit, when, xxhash64

from farelake.operators.ordering import number_frequent_duplicates, number_rows
from farelake.operators.sampling import (
    assign_contiguous_folds,
    sample_numbered_rows,
    exact_split,
    locate_sample_positions,
    sample_rows,
)
from farelake.plans.dashboards import distance_price_series, insights_dashboard
from farelake.plans.exploration import sample_flights
from farelake.plans.features import train_test_split
from farelake.sources.tables import read_table
from tests.support import stored, to_sorted_tuples

HOT_TICKET = 901


@pytest.fixture
def flights(spark, awkward_data):
    return read_table(spark, awkward_data, "flights")


def shares(values):
    counts = Counter(values)
    return Counter({value: count / counts.total() for value, count in counts.items()})


def test_flight_sample_matches_source_distribution(spark, medium_data):
    source_rows = to_sorted_tuples(stored(medium_data, "flights"))
    sample = to_sorted_tuples(sample_flights(spark, medium_data))
    assert len(sample) == 3000
    assert Counter(sample) <= Counter(source_rows)
    median_id = source_rows[len(source_rows) // 2][0]
    for key_fn in (
        lambda row: row[2],
        lambda row: row[4],
        lambda row: row[0] < median_id,
    ):
        sample_shares = shares(map(key_fn, sample))
        for value, source_share in shares(map(key_fn, source_rows)).items():
            assert sample_shares[value] == pytest.approx(source_share, abs=0.03)


def test_sample_larger_than_table_returns_all_rows(flights):
    assert to_sorted_tuples(sample_rows(flights, 10_000)) == to_sorted_tuples(flights)


def test_duplicate_rows_are_sampled_individually(flights):
    source_share = shares(row[0] for row in to_sorted_tuples(flights))[HOT_TICKET]
    sample_shares = shares(
        row[0] for row in to_sorted_tuples(sample_rows(flights, 400))
    )
    assert source_share > 0.3
    assert sample_shares[HOT_TICKET] == pytest.approx(source_share, abs=0.06)


def test_sampling_with_replacement_is_uniform(spark):
    draws = to_sorted_tuples(sample_numbered_rows(spark.range(4), 2000, replace=True))
    assert [draw for draw, _ in draws] == list(range(1, 2001))
    assert list(shares(row_id for _, row_id in draws).values()) == pytest.approx(
        [0.25] * 4, abs=0.04
    )


@pytest.mark.parametrize("operator", [lambda df: sample_rows(df, 100), exact_split])
def test_results_are_independent_of_row_order_and_partitioning(flights, operator):
    repartitioned = flights.repartition(5).sortWithinPartitions(desc("price"))
    assert to_sorted_tuples(operator(repartitioned)) == to_sorted_tuples(
        operator(flights)
    )


def test_different_seeds_produce_different_samples(flights):
    assert to_sorted_tuples(sample_rows(flights, 100, seed=7)) != to_sorted_tuples(
        sample_rows(flights, 100)
    )


def test_split_is_exact_and_distributes_duplicates_proportionally(
    spark, awkward_data, flights, any_scale
):
    split_rows = to_sorted_tuples(train_test_split(spark, awkward_data))
    assert [row[:-1] for row in split_rows] == to_sorted_tuples(flights)
    assert Counter(row[-1] for row in split_rows)["test"] == math.ceil(
        len(split_rows) / 5
    )
    hot_key_shares = shares(row[-1] for row in split_rows if row[0] == HOT_TICKET)
    assert hot_key_shares["test"] == pytest.approx(0.2, abs=0.07)


def test_split_is_exact_when_boundary_falls_within_bucket(spark, monkeypatch):
    monkeypatch.setattr("farelake.operators.sampling.BUCKETS", 3)
    for row_count in (1, 5, 101):
        split_counts = Counter(
            split for _, split in to_sorted_tuples(exact_split(spark.range(row_count)))
        )
        assert (split_counts["test"], split_counts.total()) == (
            math.ceil(row_count / 5),
            row_count,
        )


@pytest.mark.parametrize("rows", [10_000, 1_000_000])
def test_shuffle_size_scales_with_sample_size_not_table_size(spark, monkeypatch, rows):
    monkeypatch.setattr("farelake.operators.sampling.BUCKETS", 16)
    monkeypatch.setattr("farelake.operators.sampling.ROWS_PER_POSITION", 32)
    df = spark.range(rows).select(
        xxhash64(greatest("id", lit(rows // 3))).alias("hash")
    )
    positions = np.linspace(0, rows - 1, 20).astype(int)
    bucket_expr, bucket_ids, offsets = locate_sample_positions(
        df, col("hash"), lambda row_count: positions
    )
    candidates = (
        df.withColumn("bucket", bucket_expr)
        .where(col("bucket").isin(bucket_ids.tolist()))
        .toPandas()
    )
    assert candidates.hash.nunique() <= 32 * len(positions)
    sampled_hashes = [
        np.sort(candidates.hash[candidates.bucket == bucket_id])[offset]
        for bucket_id, offset in zip(bucket_ids, offsets)
    ]
    assert sampled_hashes == list(np.sort(df.toPandas().hash)[positions])


def test_only_frequent_duplicates_are_numbered(spark):
    df = spark.range(10_000).select(least(col("id") % 5000, lit(4980)).alias("value"))
    expected = [(value, 1) for value in range(4980)] * 2 + [
        (4980, n) for n in range(1, 41)
    ]
    assert to_sorted_tuples(number_frequent_duplicates(df, "copy")) == sorted(expected)


def test_folds_are_contiguous_and_evenly_sized(flights, any_scale):
    flight_ids = sorted(row[0] for row in to_sorted_tuples(flights))
    base_size, remainder = divmod(len(flight_ids), 5)
    expected_folds = [
        fold for fold in range(1, 6) for _ in range(base_size + (fold <= remainder))
    ]
    result = assign_contiguous_folds(flights, "flight_id", 5).select(
        "flight_id", "fold"
    )
    assert to_sorted_tuples(result) == list(zip(flight_ids, expected_folds))


def test_fold_assignment_sorts_only_rows_near_boundaries(spark, monkeypatch):
    sorted_row_counts = []

    def number_rows_spy(df, *args):
        sorted_row_counts.append(df.count())
        return number_rows(df, *args)

    monkeypatch.setattr("farelake.operators.sampling.number_rows", number_rows_spy)
    folds = assign_contiguous_folds(spark.range(100_002), "id", 4).groupBy("fold")
    assert to_sorted_tuples(folds.agg(F.min("id"), F.max("id"), F.count("*"))) == [
        (1, 0, 25_000, 25_001),
        (2, 25_001, 50_001, 25_001),
        (3, 50_002, 75_001, 25_000),
        (4, 75_002, 100_001, 25_000),
    ]
    assert sum(sorted_row_counts) < 2000


@pytest.mark.parametrize("kind", ["int", "string"])
def test_null_and_duplicate_keys_can_span_folds(spark, kind):
    df = spark.range(100).select(when(col("id") >= 30, 7).cast(kind).alias("key"))
    counts = Counter(map(tuple, assign_contiguous_folds(df, "key", 4).collect()))
    assert counts == {(None, 1): 25, (None, 2): 5} | {
        (7 if kind == "int" else "7", fold): size
        for fold, size in ((2, 20), (3, 25), (4, 25))
    }


def test_scatter_series_contain_sorted_points_per_flight_type(spark, medium_data):
    source_rows = to_sorted_tuples(
        stored(medium_data, "flights").select(["flight_type", "distance", "price"])
    )
    non_null_counts = Counter(row for row in source_rows if None not in row)
    series = distance_price_series(spark, medium_data).collect()
    assert {row.flight_type for row in series} == {row[0] for row in source_rows} - {
        None
    }
    for flight_type, count, points in series:
        assert count == len(points) and points == sorted(points)
        assert Counter((flight_type, *point) for point in points) <= non_null_counts
        source_count = sum(
            n for row, n in non_null_counts.items() if row[0] == flight_type
        )
        assert count / 5000 == pytest.approx(source_count / len(source_rows), abs=0.03)


def test_insights_dashboard_writes_scatter_series(spark, small_data, tmp_path):
    insights_dashboard(spark, small_data, tmp_path)
    saved = spark.read.parquet(str(tmp_path / "distance_price_series"))
    assert (
        to_sorted_tuples(saved)
        == to_sorted_tuples(distance_price_series(spark, small_data))
        != []
    )


def test_flight_type_without_points_has_empty_series(spark, awkward_data):
    assert ("standby", 0, []) in to_sorted_tuples(
        distance_price_series(spark, awkward_data)
    )


@pytest.mark.parametrize(
    "job", [sample_flights, train_test_split, distance_price_series]
)
def test_empty_input_returns_no_rows(spark, empty_data, job):
    assert job(spark, empty_data).count() == 0
