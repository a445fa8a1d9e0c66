"""Tests comparing approximate statistics with exact values, and histogram bins with NumPy."""

import numpy as np
import pytest

from farelake.operators.charts import compute_histogram
from farelake.operators.frames import create_small_dataframe
from farelake.plans.exploration import approx_describe_numeric, approx_distinct_counts
from farelake.plans.ingestion import approx_outlier_filter
from tests.support import assert_same_rows, stored, to_sorted_tuples


@pytest.fixture(params=["medium_data", "awkward_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_non_null_values(input_dir, table, column):
    return stored(input_dir, table)[column].drop_null().to_numpy()


def assert_near_quantile(estimate, values, probability):
    assert np.sum(values < estimate) <= (probability + 0.001) * len(values) + 1
    assert np.sum(values <= estimate) >= (probability - 0.001) * len(values) - 1


def test_approx_describe_numeric_matches_numpy(spark, folder):
    summaries = approx_describe_numeric(spark, folder).collect()
    assert len(summaries) == 7
    for row in summaries:
        values = read_non_null_values(folder, row.table_name, row.column_name)
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert (row.mean, row.std) == pytest.approx((values.mean(), values.std(ddof=1)))
        for estimate, probability in (
            (row.q1, 0.25),
            (row.median, 0.5),
            (row.q3, 0.75),
        ):
            assert_near_quantile(estimate, values, probability)


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    estimates = approx_distinct_counts(spark, folder).collect()
    assert len(estimates) == 6
    for row in estimates:
        values = read_non_null_values(folder, row.table_name, row.column_name)
        assert row.non_null_rows == len(values)
        assert row.distinct_estimate == pytest.approx(len(set(values)), rel=0.03)


def test_approx_iqr_bounds_are_applied_exactly(spark, folder, tmp_path):
    flights = to_sorted_tuples(stored(folder, "flights"))
    prices = read_non_null_values(folder, "flights", "price")
    audit = approx_outlier_filter(spark, folder, tmp_path).first()
    q1, q3, lower, upper = audit[:4]
    assert_near_quantile(q1, prices, 0.25)
    assert_near_quantile(q3, prices, 0.75)
    assert (lower, upper) == (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    inliers = [
        row for row in flights if row[5] is not None and lower <= row[5] <= upper
    ]
    outlier_counts = (np.sum(prices < lower), np.sum(prices > upper))
    assert audit[4:] == (
        len(flights),
        len(flights) - len(prices),
        *outlier_counts,
        len(inliers),
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "flights_within_fences")), inliers
    )


def test_summaries_handle_empty_input(spark, empty_data):
    summaries = to_sorted_tuples(approx_describe_numeric(spark, empty_data))
    assert {row[2:] for row in summaries} == {(0, *[None] * 7)}
    assert {
        row[2:] for row in to_sorted_tuples(approx_distinct_counts(spark, empty_data))
    } == {(0, 0)}
    assert to_sorted_tuples(approx_outlier_filter(spark, empty_data)) == [
        (*[None] * 4, *[0] * 5)
    ]


@pytest.mark.parametrize(
    "values",
    [
        [3.0, 3.0],
        [step / 10 for step in range(-25, 26)],
        [-0.0, 0.0, -1.0, 1.0],
        [0.1, 0.7, 1e9],
    ],
    ids=["constant", "on the edges", "signed zeros", "far outlier"],
)
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(values, bins=50)
    result = compute_histogram(
        create_small_dataframe(spark, [(value,) for value in values], "x double"), "x"
    )
    assert_same_rows(result, zip(range(1, 51), edges, edges[1:], counts))


@pytest.mark.parametrize("values", [[1e17, 1e17], [1.0, 1.0 + 2**-52, 1.0 + 2**-51]])
def test_histogram_counts_all_values_when_bin_width_is_below_float_precision(
    spark, values
):
    bins = to_sorted_tuples(
        compute_histogram(
            create_small_dataframe(spark, [(value,) for value in values], "x double"),
            "x",
        )
    )
    for bin_number, lower, upper, count in bins:
        assert count == sum(
            lower <= value and (value < upper or bin_number == 50) for value in values
        )
    assert sum(count for *_, count in bins) == len(values)
