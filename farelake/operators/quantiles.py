"""Exact and approximate quantiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, percentile_approx, when

from farelake.operators.ordering import with_running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def value_frequencies(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each distinct non-null ``value`` of a numeric column with its ``frequency``."""
    return (
        df.dropna(subset=column)
        .groupBy(*by, col(column).cast("double").alias("value"))
        .agg(count("*").alias("frequency"))
    )


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the named quantiles by linear interpolation at sorted position ``p * (n - 1)``.

    Spark's ``percentile`` collects every distinct value in one task. This scans the table once,
    ranks the distinct values across the cluster, and selects the two adjacent to each position.
    """
    frequencies = value_frequencies(df, column, by)
    cumulative_counts = with_running_totals(
        frequencies, {"seen": col("frequency")}, ["value"], by
    )
    return cumulative_counts.groupBy(*by).agg(
        *(
            _interpolate(probability).alias(name)
            for name, probability in probabilities.items()
        )
    )


def approximate_quantiles(
    column: str, probabilities: Mapping[str, float]
) -> dict[str, Column]:
    """Return aggregate expressions for the named quantiles, sharing one bounded-size sketch."""
    quantiles = percentile_approx(
        col(column).cast("double"), list(probabilities.values()), SKETCH_ACCURACY
    )
    return {name: quantiles[index] for index, name in enumerate(probabilities)}


def _interpolate(probability: float) -> Column:
    position = (col("seen_overall") - 1) * probability
    lower, upper = (
        F.min(when(col("seen") > index, col("value")))
        for index in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * F.max(position - floor(position))
