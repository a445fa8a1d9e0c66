"""Data profiling: column metadata, null counts, distinct counts and summary statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    stddev_samp,
    when,
    xxhash64,
)

from farelake.functions.rows import explode_records
from farelake.operators.ordering import number_rows
from farelake.operators.quantiles import (
    QUARTILES,
    approximate_quantiles,
    exact_quantiles,
)

# Log2 of the HyperLogLog register count; gives distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14
SUMMARY_STATISTICS = (
    "n",
    "mean",
    "std",
    "min_value",
    "q1",
    "median",
    "q3",
    "max_value",
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type and null count, plus the row count, in one pass."""
    return df.select(
        explode_records(
            {
                "column_name": name,
                "position": position,
                "data_type": data_type,
                "row_count": count("*"),
                "null_count": count("*") - count(name),
            }
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        )
    )


def describe_approximately(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``SUMMARY_STATISTICS`` per column in one pass. Only the quartiles are approximate."""
    summaries = (
        {
            "column_name": name,
            **_summary_aggregates(name),
            **approximate_quantiles(name, QUARTILES),
        }
        for name in columns
    )
    return df.select(explode_records(summaries)).select(
        "column_name", *SUMMARY_STATISTICS
    )


def describe_exactly(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``SUMMARY_STATISTICS`` per column with exact, linearly interpolated quartiles."""
    stats = df.select(
        explode_records(
            {"column_name": name, **_summary_aggregates(name)} for name in columns
        )
    )
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    quartiles = exact_quantiles(unpivoted, "value", QUARTILES, by=["column_name"])
    return stats.join(quartiles, "column_name", "left").select(
        "column_name", *SUMMARY_STATISTICS
    )


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count and HyperLogLog distinct count estimate."""

    def estimate_cardinality(name: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        hashed = when(col(name).isNotNull(), xxhash64(name))
        return hll_sketch_estimate(hll_sketch_agg(hashed, SKETCH_PRECISION))

    return df.select(
        explode_records(
            {
                "column_name": name,
                "non_null_rows": count(name),
                "distinct_estimate": estimate_cardinality(name),
            }
            for name in columns
        )
    )


def count_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` for each ``field`` and non-null ``label`` in one pass."""
    return (
        df.unpivot([], list(columns), "field", "label")
        .dropna(subset="label")
        .groupBy("field", "label")
        .agg(count("*").alias("n"))
    )


def with_label_position(labels: DataFrame) -> DataFrame:
    """Add each label's 1-based ``position`` within its field, in code-point order."""
    numbered = number_rows(labels, "position", ["label"], ["field"])
    return numbered.select(*labels.columns, col("position").cast("int"))


def _summary_aggregates(column: str) -> dict[str, Column]:
    value = col(column).cast("double")
    return {
        "n": count(value),
        "mean": avg(value),
        "std": stddev_samp(value),
        "min_value": F.min(value),
        "max_value": F.max(value),
    }
