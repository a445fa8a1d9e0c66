"""Aggregations for dashboard charts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    get,
    lit,
    rint,
    sort_array,
    struct,
)

from farelake.functions.dates import parse_trip_date
from farelake.functions.rows import explode_records
from farelake.operators.frames import create_small_dataframe
from farelake.operators.ladder import with_bucket_index
from farelake.operators.ordering import top_n_rows
from farelake.operators.profiling import count_labels, with_label_position
from farelake.operators.sampling import sample_rows
from farelake.sources.storage import checkpoint_dataframe

HISTOGRAM_BINS = 50
TOP_LIST_SIZE = 10


def count_by(df: DataFrame, column: str) -> DataFrame:
    """Return the row count ``n`` for each non-null value of the column."""
    return df.dropna(subset=column).groupBy(column).agg(count("*").alias("n"))


def most_frequent(df: DataFrame, column: str, limit: int = TOP_LIST_SIZE) -> DataFrame:
    """Return the most frequent values with their ``position``, breaking ties by ascending value."""
    return top_n_rows(count_by(df, column), limit, [desc("n"), column])


def with_percent(counts: DataFrame) -> DataFrame:
    """Add each count's percentage of the total, rounded half to even to one decimal place."""
    total = counts.select(F.sum("n")).scalar()
    return counts.withColumn("percent", rint(col("n") * 1000 / total) / 10)


def mean_price_by(df: DataFrame, *columns: str) -> DataFrame:
    """Return ``avg_price`` per group, excluding null keys; null for groups with no prices."""
    non_null_df = df.dropna(subset=list(columns))
    return non_null_df.groupBy(*columns).agg(avg("price").alias("avg_price"))


def sum_counts_by_month(counts: DataFrame, date_string: Column) -> DataFrame:
    """Roll up counts ``n`` from date strings to ``month``, dropping invalid dates.

    Using pre-aggregated counts parses each distinct string once instead of once per flight.
    """
    month = F.month(parse_trip_date(date_string)).alias("month")
    return counts.groupBy(month).agg(F.sum("n").alias("n")).dropna()


def aggregate_by_dimension(
    flights: DataFrame, dimensions: Mapping[str, Column]
) -> DataFrame:
    """Aggregate flight count and mean price per ``dimension`` and non-null ``label`` in one pass."""
    labels = explode_records(
        {"dimension": name, "label": label} for name, label in dimensions.items()
    )
    return (
        flights.select("price", labels)
        .dropna(subset="label")
        .groupBy("dimension", "label")
        .agg(count("*").alias("flights"), avg("price").alias("avg_price"))
    )


def compute_histogram(
    df: DataFrame, column: str, num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count values in equal-width bins between the column's min and max, including empty bins.

    Bins include their lower edge, and the last bin also includes its upper edge. Values are
    compared with the exact reported edges, so rounding can't move one into an adjacent bin.
    """
    values = df.select(col(column).cast("double")).dropna()
    edges = _equal_width_edges(
        *values.agg(F.min(column), F.max(column)).first(), num_bins
    )
    lower_edges = edges[:-1]
    # If a narrow range produces duplicate edges, values go to the last bin with that lower edge.
    bin_numbers = list(
        {edge: number for number, edge in enumerate(lower_edges, 1)}.values()
    )
    counts = (
        with_bucket_index(values, column, lower_edges, "passed")
        .groupBy(get(lit(bin_numbers), col("passed") - 1).cast("int").alias("bin"))
        .agg(count("*").alias("n"))
    )
    all_bins = create_small_dataframe(
        df.sparkSession,
        zip(range(1, num_bins + 1), lower_edges, edges[1:]),
        "bin int, lower_edge double, upper_edge double",
    )
    return all_bins.join(broadcast(counts), "bin", "left").fillna({"n": 0})


def price_heatmap(flights: DataFrame, down: str, across: str) -> DataFrame:
    """Return the mean price per cell of a ``down`` by ``across`` grid; null if it has no flights.

    ``position`` numbers the cells in row-major order. Cells are generated from their positions, so
    the cost scales with the output size and no labels are collected to the driver.
    """
    means = checkpoint_dataframe(mean_price_by(flights, down, across))
    labels = checkpoint_dataframe(
        with_label_position(count_labels(means, [down, across]))
    )
    axis_lengths = (count_if(col("field") == name) for name in (down, across))
    height, width = labels.agg(*axis_lengths).first()
    cells = flights.sparkSession.range(height * width).select(
        (col("id") + 1).cast("int").alias("position"),
        expr(f"int(id div {max(width, 1)} + 1)").alias(f"_{down}"),
        expr(f"int(id % {max(width, 1)} + 1)").alias(f"_{across}"),
    )
    for name in (down, across):
        axis = labels.filter(col("field") == name).select(
            col("position").alias(f"_{name}"), col("label").alias(name)
        )
        cells = cells.join(axis, f"_{name}")
    return cells.join(means, [down, across], "left").select(
        "position", down, across, "avg_price"
    )


def build_scatter_series(
    df: DataFrame, series: str, x: str, y: str, sample_size: int
) -> DataFrame:
    """Uniformly sample ``sample_size`` rows into one sorted array of points per ``series`` value.

    Every series in the input gets a row, even if none of its points are sampled.
    """
    points = (
        sample_rows(df.select(series, x, y), sample_size)
        .dropna()
        .select(series, struct(x, y).alias("point"))
    )
    all_series = df.select(series).dropna().distinct()
    return (
        points.unionByName(all_series, allowMissingColumns=True)
        .groupBy(series)
        .agg(
            count("point").alias("n_points"),
            sort_array(collect_list("point")).alias("points"),
        )
    )


def _equal_width_edges(
    low: float | None, high: float | None, num_bins: int
) -> list[float]:
    if low is None:
        return []
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / num_bins
    return [low, *(low + index * width for index in range(1, num_bins)), high]
